"""Change data feed for the tracker, ledger and profiles, so that downstream systems can avoid full reloads."""

from __future__ import annotations

from functools import partial
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tablekeeper.functions.columns import null_to_zero
from tablekeeper.operators.changes import apply_changes, checksum, compute_row_changes
from tablekeeper.operators.joins import union_all
from tablekeeper.plans.rewards.campaign import (
    TARGET_TABLES,
    LEDGER,
    PROFILE_KEY,
    PROFILES,
    TRACKER,
)
from tablekeeper.plans.rewards.daily import get_completed_days
from tablekeeper.session import run_concurrently
from tablekeeper.sources.store import Transaction, Snapshot, TableStore

# Metadata key for the run dates covered by the published changes.
FEED_DAYS = "rewards_feed_days"
# Primary keys used to match rows across snapshots. The tracker has none.
TABLE_KEYS = {TRACKER: [], LEDGER: ["transaction_number"], PROFILES: PROFILE_KEY}
# Summary columns for each table: transaction number, status and point balances.
_REPORT_COLUMNS = {
    TRACKER: ("point_trans_no", "point_status", []),
    LEDGER: ("transaction_number", "status", ["left_points"]),
    PROFILES: (None, None, ["pending_points", "active_points"]),
}


def feed_table_name(table: str) -> str:
    """Return the name of the change feed table for ``table``."""
    return f"{table}_changes"


def run_change_feed(store: TableStore, earlier: Snapshot, later: Snapshot) -> DataFrame:
    """Publish the changes between any two snapshots as full rows, and return one summary row per change.

    Nothing is published unless replaying the written changes on the earlier snapshot reproduces the later one.
    """
    with store.change("rewards change feed") as txn:
        for snapshot in (earlier, later):
            snapshot.check(*TARGET_TABLES)
        feeds = run_concurrently(
            store.spark,
            *(
                partial(_write_table_changes, txn, table, earlier, later)
                for table in TARGET_TABLES
            ),
        )
        txn.marks[FEED_DAYS] = [
            day
            for day in get_completed_days(later)
            if day not in get_completed_days(earlier)
        ]
    return union_all(*map(summarize, TARGET_TABLES, feeds))


def summarize(table: str, changes: DataFrame) -> DataFrame:
    """Return the customer, resulting status and points delta for each change."""
    transaction_column, status_column, balance_columns = _REPORT_COLUMNS[table]
    row = coalesce("later", "earlier")

    def sum_points(side: str) -> Column:
        return sum(
            (null_to_zero(col(side)[name]) for name in balance_columns),
            lit(0).cast("bigint"),
        )

    return changes.select(
        lit(table).alias("table_name"),
        "operation",
        *(row[name].alias(name) for name in PROFILE_KEY),
        (
            row[transaction_column] if transaction_column else lit(None).cast("bigint")
        ).alias("transaction_number"),
        (row[status_column] if status_column else lit(None).cast("string")).alias(
            "status"
        ),
        "changed_columns",
        (sum_points("later") - sum_points("earlier")).alias("points_change"),
    )


def read_unshared_files(snapshot: Snapshot, other: Snapshot, table: str) -> DataFrame:
    """Read a table, skipping files shared with the ``other`` snapshot because their rows cannot have changed."""
    full_table = snapshot.read(table)
    parts = snapshot.parts(table)
    other_parts = other.parts(table)
    shared_parts = [
        part
        for part, _ in takewhile(
            lambda pair: pair[0] == pair[1], zip(parts, other_parts)
        )
    ]
    # Upserts override rows without replacing their files, so keyed tables must be read in full.
    if not shared_parts or table in snapshot.keys or table in other.keys:
        return full_table
    unshared_parts = parts[len(shared_parts) :]
    other_unshared_parts = other_parts[len(shared_parts) :]
    other_replaced_files, replaced_files = (
        {name for part in side for name in part.replaces}
        for side in (other_unshared_parts, unshared_parts)
    )
    df = snapshot.store.scan(*shared_parts, file_column="_file").filter(
        col("_file").isin(other_replaced_files - replaced_files)
    )
    return (
        union_all(df, snapshot.store.scan(*unshared_parts)) if unshared_parts else df
    ).select(*full_table.columns)


def _write_table_changes(
    change: Transaction, table: str, earlier: Snapshot, later: Snapshot
) -> DataFrame:
    diff_inputs = read_unshared_files(earlier, later, table), read_unshared_files(
        later, earlier, table
    )
    change.replace(
        feed_table_name(table), compute_row_changes(*diff_inputs, TABLE_KEYS[table])
    )
    written_changes = change.written(feed_table_name(table))
    if checksum(
        apply_changes(earlier.read(table), written_changes, TABLE_KEYS[table])
    ) != checksum(later.read(table)):
        raise RuntimeError(
            f"the changes written for {table} do not lead from the earlier table to the later"
        )
    return written_changes
