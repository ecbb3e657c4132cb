"""Entry points for the ledger jobs and reports. Each reads its input tables from a folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tablekeeper.operators.mutations import union_with_location
from tablekeeper.plans import RUN_TIME
from tablekeeper.plans.points import accounts, upkeep
from tablekeeper.plans.rewards.campaign import LEDGER
from tablekeeper.sources.store import TableStore
from tablekeeper.sources.tables import read_table


def point_balance_reconcile(
    spark: SparkSession, folder: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Reconcile the stored balances with the ledger and return those that were corrected."""
    return upkeep.run_reconciliation(TableStore.scratch(spark, folder), as_of)


def point_expiry_run(
    spark: SparkSession, folder: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Clear expired points and return the amount expired per account."""
    return upkeep.run_expiry(TableStore.scratch(spark, folder), as_of)


def point_ledger_archive(
    spark: SparkSession, folder: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Archive expired ledger rows with no remaining points, and return every row with its resulting location."""
    store = TableStore.scratch(spark, folder)
    upkeep.run_ledger_archive(store, as_of.date())
    entries = union_with_location(
        *store.snapshot().read_all(LEDGER, upkeep.LEDGER_HISTORY)
    )
    return entries.select(
        "transaction_number",
        "customer_number",
        "left_points",
        "expire_date",
        "location",
    )


def point_liability_rollup(
    spark: SparkSession, folder: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return the value of outstanding points, with subtotals."""
    return accounts.liability(read_table(spark, folder, LEDGER), as_of.date())


def point_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's point statement with a running total."""
    return accounts.build_statements(read_table(spark, folder, LEDGER))


def point_redemption_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate redeemed points to the credits they consumed, so each expense account is charged its share."""
    return accounts.allocate_redemptions(read_table(spark, folder, LEDGER))
