"""Entry points for the merchant reports. Each reads its input tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablekeeper.plans.merchants import network, spend
from tablekeeper.plans.merchants.contacts import Contacts
from tablekeeper.plans.rewards.campaign import TRACKER
from tablekeeper.sources.tables import read_table


def _read_contacts_and_table(
    spark: SparkSession, folder: str, table: str
) -> tuple[Contacts, DataFrame]:
    return Contacts(read_table(spark, folder, "contacts")), read_table(
        spark, folder, table
    )


def merchant_rolling_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each merchant's daily and trailing 30-day spend, with the day's top customer."""
    return spend.compute_rolling_spend(
        *_read_contacts_and_table(spark, folder, "invoices")
    )


def approx_merchant_spend_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of daily merchant spend per month, to help choose the award threshold."""
    return spend.estimate_spend_quantiles(
        *_read_contacts_and_table(spark, folder, "invoices")
    )


def merchant_linked_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group merchants by shared contacts to detect a single business collecting multiple awards."""
    return network.find_linked_groups(*_read_contacts_and_table(spark, folder, TRACKER))


def merchant_revocation_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each merchant's distance over shared contacts to the nearest merchant with a revoked award."""
    return network.compute_revocation_distance(
        *_read_contacts_and_table(spark, folder, TRACKER)
    )
