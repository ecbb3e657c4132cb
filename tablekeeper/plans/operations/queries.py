"""Entry points for the operational reports. Each reads its input tables from a folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablekeeper.operators.joins import union_all
from tablekeeper.plans import RUN_TIME
from tablekeeper.plans.operations.hot_keys import find_hot_keys
from tablekeeper.plans.operations.maintenance import Run, run_maintenance
from tablekeeper.sources.store import TableStore
from tablekeeper.sources.tables import read_table

MONITORED_KEYS = {
    "invoices": "customer_number",
    "contacts": "merchant_id",
    "promo_items": "promotion_code",
}


def maintenance_run_summary(
    spark: SparkSession, folder: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Run the four nightly jobs and report how many rows each affected."""
    return run_maintenance(Run(TableStore.scratch(spark, folder), as_of)).drop("as_of")


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the customers, merchants and promotion codes that account for roughly 1% or more of their table's rows."""
    reports = (
        find_hot_keys(read_table(spark, folder, table), key).select(
            lit(table).alias("source"), "*"
        )
        for table, key in MONITORED_KEYS.items()
    )
    return union_all(*reports)
