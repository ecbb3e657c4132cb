"""Deduplicate awards to one per merchant. The daily run creates duplicates when several contacts sign up."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, expr, lit, nullif, when

from tablekeeper.functions.columns import nulls_last, null_to_zero
from tablekeeper.functions.dates import timestamp_literal
from tablekeeper.operators.joins import broadcast_if_few, union_all
from tablekeeper.operators.mutations import update_audit_columns, update_by_key
from tablekeeper.operators.ranking import first_per_key
from tablekeeper.plans.drafts import KEY_ROW_BYTES, TableDraft, write_all
from tablekeeper.plans.rewards.campaign import (
    ACTIVE,
    TARGET_TABLES,
    FAILED,
    PENDING,
    PROFILE_KEY,
    Campaign,
)
from tablekeeper.session import materialize
from tablekeeper.sources.store import TableStore

REMOVED = "removed_awards"
REFUSALS = "refused_deductions"

# Maps each profile balance to the status of the ledger rows that count toward it.
_STATUS_BY_BALANCE = {"pending": PENDING, "active": ACTIVE}
_LEDGER_JOIN_KEY = ["customer_number", "transaction_number"]


def run_duplicate_cleanup(
    store: TableStore, campaign: Campaign, as_of: datetime, user: str = "Cleanup"
) -> DataFrame:
    """Deduplicate the tracker by merchant and cancel unspent points referenced only by the removed rows.

    The row to keep is chosen by status (active, pending, failed, any other), then by lowest invoice number. Rows with
    no merchant are kept. Each balance deduction is all-or-nothing. The three target tables are committed atomically
    with two audit logs: ``removed_awards``, and ``refused_deductions`` for insufficient or missing balances.
    Returns one row per affected customer with the resulting balances. Idempotent: a rerun returns no rows.
    """
    audit_columns = update_audit_columns(user, as_of)
    with store.change("award cleanup") as txn:
        txn.check(*TARGET_TABLES)
        tracker, ledger, profiles = (
            TableDraft.of(txn, table) for table in TARGET_TABLES
        )
        tracker, removed = _deduplicate_awards(tracker)
        ledger, cancelled = _cancel_grants(
            ledger, removed, tracker.rows(), campaign, audit_columns
        )
        accounts = _compute_account_deductions(
            removed, cancelled, profiles.stored, campaign
        )
        write_all(
            txn, tracker, ledger, _apply_deductions(profiles, accounts, audit_columns)
        )
        for log_table, log_rows in (
            (REMOVED, removed),
            (REFUSALS, _find_rejected_deductions(accounts)),
        ):
            if not log_rows.isEmpty():
                txn.append(
                    log_table, log_rows.withColumn("as_of", timestamp_literal(as_of))
                )
    return accounts.withColumns(_deduction_assignments()).drop(
        "country_code", "has_profile"
    )


def _deduplicate_awards(tracker: TableDraft) -> tuple[TableDraft, DataFrame]:
    """Return the deduplicated tracker and the removed rows with a ``copies`` count. Only duplicates are shuffled."""
    stored = tracker.stored
    columns = tracker.stored.columns
    duplicate_keys = (
        stored.dropna(subset="merchant_id")
        .groupBy("merchant_id")
        .count()
        .filter("count > 1")
    )
    duplicate_keys = materialize(duplicate_keys.drop("count"))
    key_count = duplicate_keys.count()
    join_keys = broadcast_if_few(duplicate_keys, key_count)
    duplicates = stored.join(join_keys, "merchant_id", "left_semi")
    status_priority = nullif(
        array_position(lit([ACTIVE, PENDING, FAILED]), col("point_status")), lit(0)
    )
    sort_order = nulls_last(status_priority, "qualify_invoice_number", *columns)
    retained = materialize(first_per_key(duplicates, ["merchant_id"], sort_order))

    signed_counts = union_all(
        duplicates.withColumn("copies", lit(1)), retained.withColumn("copies", lit(-1))
    )
    removed = materialize(
        signed_counts.groupBy(*columns)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.join(join_keys, "merchant_id", "left_anti").unionByName(retained)

    return tracker.edit(duplicate_keys, key_count, deduplicate), removed


def _cancel_grants(
    ledger: TableDraft,
    removed: DataFrame,
    remaining: DataFrame,
    campaign: Campaign,
    audit_columns: dict[str, Column],
) -> tuple[TableDraft, DataFrame]:
    """Zero the unspent points of grants referenced only by removed rows. Return the updated ledger and those grants."""

    def select_ledger_keys(awards: DataFrame) -> DataFrame:
        return awards.select("customer_number", "point_trans_no").toDF(
            *_LEDGER_JOIN_KEY
        )

    max_keys = removed.count()
    removed_keys = select_ledger_keys(removed).distinct()
    referenced_keys = (
        select_ledger_keys(remaining)
        .join(broadcast_if_few(removed_keys, max_keys), _LEDGER_JOIN_KEY, "left_semi")
        .distinct()
    )
    orphaned_keys = broadcast_if_few(
        removed_keys.join(referenced_keys, _LEDGER_JOIN_KEY, "left_anti"), max_keys
    )
    is_cancellable = (
        campaign.is_award()
        & col("status").isin(*_STATUS_BY_BALANCE.values())
        & (col("left_points") > 0)
    )
    cancelled = ledger.stored.filter(is_cancellable).join(
        orphaned_keys, _LEDGER_JOIN_KEY, "left_semi"
    )
    cancelled = materialize(
        cancelled.select(*_LEDGER_JOIN_KEY, "status", "left_points")
    )
    cancelled_keys = cancelled.select("transaction_number")
    key_count = cancelled.count()
    assignments = {"left_points": lit(0), **audit_columns}
    clear_points = partial(
        update_by_key,
        changes=broadcast_if_few(cancelled_keys, key_count),
        key=cancelled_keys.columns,
        assignments=assignments,
    )
    return ledger.edit(cancelled_keys, key_count, clear_points), cancelled


def _compute_account_deductions(
    removed: DataFrame, cancelled: DataFrame, profiles: DataFrame, campaign: Campaign
) -> DataFrame:
    """Aggregate removed rows and cancelled points per customer, and join the current balances."""
    cancelled_totals = {
        kind: F.sum(when(col("status") == status, col("left_points")))
        for kind, status in _STATUS_BY_BALANCE.items()
    }
    deductions = union_all(
        removed.select("customer_number", "copies"), cancelled
    ).groupBy("customer_number")
    deductions = deductions.agg(
        F.sum("copies").alias("removed_rows"),
        count("transaction_number").alias("cancelled_grants"),
        *(
            null_to_zero(points).alias(f"{kind}_cancelled")
            for kind, points in cancelled_totals.items()
        ),
    )
    customers = broadcast_if_few(
        removed.select("customer_number").distinct(), removed.count()
    )
    balances = profiles.filter(campaign.in_country()).join(
        customers, "customer_number", "left_semi"
    )
    balances = balances.selectExpr(
        *PROFILE_KEY, "pending_points", "active_points", "true AS has_profile"
    )
    return materialize(deductions.join(balances, "customer_number", "left"))


def _has_sufficient_balance(kind: str) -> Column:
    return expr(f"{kind}_cancelled BETWEEN 1 AND {kind}_points").eqNullSafe(True)


def _deduction_assignments() -> dict[str, Column]:
    deductions = {
        kind: when(_has_sufficient_balance(kind), col(f"{kind}_cancelled")).otherwise(0)
        for kind in _STATUS_BY_BALANCE
    }
    return {
        f"{kind}_points": col(f"{kind}_points") - points
        for kind, points in deductions.items()
    }


def _apply_deductions(
    profiles: TableDraft, accounts: DataFrame, audit_columns: dict[str, Column]
) -> TableDraft:
    deductions = accounts.filter(
        _has_sufficient_balance("pending") | _has_sufficient_balance("active")
    )
    deductions, row_count = (
        deductions.select(*PROFILE_KEY, "pending_cancelled", "active_cancelled"),
        deductions.count(),
    )
    updates = broadcast_if_few(deductions, row_count, KEY_ROW_BYTES)
    deduct_points = partial(
        update_by_key,
        changes=updates,
        key=PROFILE_KEY,
        assignments=_deduction_assignments() | audit_columns,
    )
    return profiles.edit(deductions.select(*PROFILE_KEY), row_count, deduct_points)


def _find_rejected_deductions(accounts: DataFrame) -> DataFrame:
    def select_rejected(kind: str) -> DataFrame:
        return accounts.filter(
            (col(f"{kind}_cancelled") > 0) & ~_has_sufficient_balance(kind)
        ).selectExpr(
            "customer_number",
            f"'{kind}' AS balance",
            f"{kind}_cancelled AS points",
            f"{kind}_points AS stored_points",
            "IF(has_profile, 'short_balance', 'no_profile') AS reason",
        )

    return union_all(*map(select_rejected, _STATUS_BY_BALANCE))
