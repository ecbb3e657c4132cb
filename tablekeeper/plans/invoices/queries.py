"""Invoice reports, each computed from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablekeeper.plans.invoices import purchases
from tablekeeper.sources.tables import read_table


def approx_rolling_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct buyer counts per day and over the trailing 30 days."""
    return purchases.estimate_rolling_buyers(read_table(spark, folder, "invoices"))


def kept_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated invoices, excluding returned purchases."""
    return purchases.deduplicate_invoices(
        read_table(spark, folder, "invoices").filter(purchases.is_not_returned())
    )
