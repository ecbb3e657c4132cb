"""Reverse a published run, such as one started with the wrong campaign settings, while preserving later updates.

The change feed records what the run wrote. Tracker and ledger rows are restored to their previous values. Balances are
adjusted by the inverse of the run's deltas, which preserves credits and debits made by other jobs since.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    when,
)

from tablekeeper.functions.columns import null_to_zero
from tablekeeper.operators.changes import apply_changes, find_missing_rows
from tablekeeper.operators.joins import broadcast_if_few, fits_broadcast, union_all
from tablekeeper.operators.mutations import update_audit_columns
from tablekeeper.operators.skew import salted_join
from tablekeeper.plans.drafts import KEY_ROW_BYTES, TableDraft, write_all
from tablekeeper.plans.rewards.campaign import (
    TARGET_TABLES,
    LEDGER,
    PROFILE_KEY,
    PROFILES,
    TRACKER,
)
from tablekeeper.plans.rewards.daily import COMPLETED_DAYS, get_completed_days
from tablekeeper.plans.rewards.feed import FEED_DAYS, TABLE_KEYS, feed_table_name
from tablekeeper.session import materialize
from tablekeeper.sources.store import Snapshot, TableStore

# Join keys used to look up the stored rows affected by a change.
_LOOKUP_KEYS = TABLE_KEYS | {TRACKER: ["customer_number"]}
_BALANCES = ("pending_points", "active_points")
_EXPIRY = "points_last_expire_date"


def run_reversal(
    store: TableStore, as_of: datetime, user: str = "Reversal"
) -> DataFrame:
    """Reverse the published change feed. Return each customer's ``changes`` count and any blocking table (``held_by``).

    Reversal is atomic per customer. A customer is blocked if a tracker or ledger row written by their changes has since
    been modified, or if a profile is missing or has too few points to deduct. Only blocked changes remain in the feed,
    so a rerun never reverses a change twice. Once the feed is empty, its days can be reprocessed.

    Only files containing a changed row are rewritten. The transaction numbers of reversed grants may be reused.
    Other tables are not modified, so a feed that spans a ledger archive is rejected: its rows would be duplicated.
    """
    with store.change("rewards reversal") as txn:
        if not txn.has(feed_table_name(TRACKER)):
            raise ValueError("there is no change feed to reverse")
        feeds = {table: txn.read(feed_table_name(table)) for table in TARGET_TABLES}
        if not feeds[LEDGER].filter(isnull("later")).isEmpty():
            raise ValueError(
                "the change feed deletes ledger rows, which no daily run does"
            )
        changes = {table: _with_keys(df, table) for table, df in feeds.items()}
        stored = {
            table: _read_affected_rows(txn, changes[table], table)
            for table in TARGET_TABLES
        }
        restore_plan = materialize(
            plan_profile_restores(
                changes[PROFILES], stored[PROFILES], update_audit_columns(user, as_of)
            )
        )
        conflicts = {
            table: _find_conflicting_customers(changes[table], stored[table])
            for table in (TRACKER, LEDGER)
        }
        outcomes = materialize(
            _summarise_reversal_outcomes(
                changes, conflicts | {PROFILES: restore_plan.filter("blocked")}
            )
        )
        blocked_customers = materialize(
            outcomes.dropna(subset="held_by").select("customer_number")
        )
        blocked_count = blocked_customers.count()

        def join_blocked(df: DataFrame, how: str) -> DataFrame:
            if fits_broadcast(blocked_count * KEY_ROW_BYTES):
                return df.join(broadcast(blocked_customers), "customer_number", how)
            return salted_join(df, blocked_customers, "customer_number", how)

        unblocked = join_blocked(restore_plan, how="left_anti")
        restored = unblocked.dropna(subset="restored").select("restored.*")
        drafts = [
            TableDraft.of(txn, PROFILES).exchange(
                unblocked.select(*PROFILE_KEY), restored
            )
        ]
        for table in (TRACKER, LEDGER):
            drafts.append(
                _revert_changes(
                    TableDraft.of(txn, table),
                    join_blocked(changes[table], how="left_anti"),
                )
            )
        for table, feed in feeds.items():
            txn.replace(
                feed_table_name(table),
                join_blocked(changes[table], how="left_semi").select(*feed.columns),
            )
        write_all(txn, *drafts)
        if not blocked_count:
            reversed_days = txn.marks.get(FEED_DAYS, [])
            txn.marks[COMPLETED_DAYS] = [
                day for day in get_completed_days(txn) if day not in reversed_days
            ]
            txn.marks[FEED_DAYS] = []
    return outcomes


def plan_profile_restores(
    changes: DataFrame, profiles: DataFrame, audit_columns: dict[str, Column]
) -> DataFrame:
    """Return the ``restored`` row, if any, and a ``blocked`` flag for each changed profile.

    A profile unmodified since the change reverts to its previous row, or is deleted if it had none. Otherwise its
    balance deltas are reversed and ``audit_columns`` are set. A restore that would lower a balance below zero is blocked.
    """
    earlier = col("earlier")
    later = col("later")
    current = col("current")
    updates = dict(audit_columns)
    blocked = current.isNull() | later.isNull()
    for name in _BALANCES:
        delta = null_to_zero(earlier[name]) - null_to_zero(later[name])
        updates[name] = when(delta == 0, current[name]).otherwise(
            null_to_zero(current[name]) + delta
        )
        blocked |= (delta < 0) & (null_to_zero(updates[name]) < 0)
    updates[_EXPIRY] = when(
        current[_EXPIRY].eqNullSafe(later[_EXPIRY]), earlier[_EXPIRY]
    ).otherwise(current[_EXPIRY])
    adjusted = struct(
        *(updates.get(name, current[name]).alias(name) for name in profiles.columns)
    )
    is_unmodified = current.eqNullSafe(later)
    return changes.join(
        profiles.select(*PROFILE_KEY, struct("*").alias("current")), PROFILE_KEY, "left"
    ).select(
        *PROFILE_KEY,
        when(is_unmodified, earlier).otherwise(adjusted).alias("restored"),
        (~is_unmodified & blocked).alias("blocked"),
    )


def _with_keys(changes: DataFrame, table: str) -> DataFrame:
    row = coalesce("later", "earlier")
    return changes.withColumns(
        {name: row[name] for name in ("customer_number", *_LOOKUP_KEYS[table])}
    )


def _read_affected_rows(
    snapshot: Snapshot, changes: DataFrame, table: str
) -> DataFrame:
    """Read only the stored rows matching a change's lookup key, to avoid shuffling unaffected rows."""
    keys = broadcast_if_few(
        changes.select(*_LOOKUP_KEYS[table]).distinct(), changes.count(), KEY_ROW_BYTES
    )
    # Prune files for the ledger only: a day's rows are clustered in a few files, while awards and profiles are scattered.
    df = snapshot.excerpt(table, keys).rows if table == LEDGER else snapshot.read(table)
    return df.join(keys, _LOOKUP_KEYS[table], "left_semi").select(*df.columns)


def _find_conflicting_customers(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Return customers for whom a row written by the changes is no longer in the table, accounting for duplicates."""
    return find_missing_rows(
        changes.dropna(subset="later").select("later.*"), stored, "customer_number"
    )


def _summarise_reversal_outcomes(
    changes: dict[str, DataFrame], conflicts: dict[str, DataFrame]
) -> DataFrame:
    events = union_all(
        *(df.select("customer_number", "operation") for df in changes.values()),
        *(
            df.select("customer_number", lit(table).alias("held_by"))
            for table, df in conflicts.items()
        ),
    )
    aggregations = count("operation").alias("changes"), F.min("held_by").alias(
        "held_by"
    )
    return events.groupBy("customer_number").agg(*aggregations)


def _revert_changes(draft: TableDraft, changes: DataFrame) -> TableDraft:
    inverse_changes = changes.selectExpr("later AS earlier", "earlier AS later")
    apply_inverse = partial(
        apply_changes, changes=inverse_changes, key=TABLE_KEYS[draft.table]
    )
    return draft.edit(
        changes.select(*_LOOKUP_KEYS[draft.table]).distinct(),
        changes.count(),
        apply_inverse,
    )
