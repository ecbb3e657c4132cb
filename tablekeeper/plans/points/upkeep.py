"""Maintenance jobs for the point ledger and balances: reconciliation, expiry and archiving."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, when

from tablekeeper.functions.columns import null_to_zero, positive_part
from tablekeeper.operators.joins import broadcast_if_few
from tablekeeper.operators.mutations import (
    find_missing_rows,
    insert_audit_columns,
    update_audit_columns,
    update_by_key,
    update_where,
    upsert,
)
from tablekeeper.plans.drafts import KEY_ROW_BYTES, TableDraft, write_all
from tablekeeper.plans.rewards.campaign import (
    ACTIVE,
    LEDGER,
    LEDGER_HISTORY,
    PENDING,
    PROFILE_KEY,
    PROFILES,
    TRACKER,
)
from tablekeeper.session import materialize
from tablekeeper.sources.store import TableStore


def sum_unspent_points(status: str) -> Column:
    """Sum the unspent points on ledger rows with the given status, returning 0 if there are none."""
    return null_to_zero(
        F.sum(when(col("status") == status, positive_part("left_points")))
    )


def find_balance_drift(ledger: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the accounts whose profile balances differ from their ledger totals."""
    ledger_balances = ledger.dropna(subset="country_code").groupBy(*PROFILE_KEY)
    ledger_balances = ledger_balances.agg(
        sum_unspent_points(PENDING).alias("ledger_pending"),
        sum_unspent_points(ACTIVE).alias("ledger_active"),
    )
    profile_balances = profiles.selectExpr(
        *PROFILE_KEY,
        "pending_points AS profile_pending",
        "active_points AS profile_active",
        "true AS stored",
    )
    finding = (
        when(isnull("stored"), "no_profile")
        .when(isnull("ledger_pending"), "no_ledger")
        .otherwise("differs")
    )
    statuses = ("pending", "active")
    comparison = ledger_balances.join(profile_balances, PROFILE_KEY, "full").select(
        *PROFILE_KEY,
        *(
            null_to_zero(f"ledger_{status}").alias(f"ledger_{status}")
            for status in statuses
        ),
        *(f"profile_{status}" for status in statuses),
        *(
            (
                null_to_zero(f"profile_{status}") - null_to_zero(f"ledger_{status}")
            ).alias(f"{status}_gap")
            for status in statuses
        ),
        finding.alias("finding"),
    )
    return comparison.filter("pending_gap != 0 OR active_gap != 0")


def run_reconciliation(
    store: TableStore, as_of: datetime, user: str = "Reconciliation"
) -> DataFrame:
    """Upsert ledger balances into drifted or missing profiles and return the detected drift."""
    with store.change("point balance reconciliation") as txn:
        txn.check(LEDGER, PROFILES)
        ledger, profiles = txn.read_all(LEDGER, PROFILES)
        drift = materialize(find_balance_drift(ledger, profiles))
        balances = {
            "pending_points": col("ledger_pending"),
            "active_points": col("ledger_active"),
        }

        def upsert_balances(target: DataFrame) -> DataFrame:
            return upsert(
                target,
                drift,
                PROFILE_KEY,
                balances | update_audit_columns(user, as_of),
                insert_audit_columns(user, as_of),
            )

        TableDraft.of(txn, PROFILES).edit(
            drift.select(*PROFILE_KEY), drift.count(), upsert_balances
        ).write(txn)
    return drift


def run_expiry(store: TableStore, as_of: datetime, user: str = "Expiry") -> DataFrame:
    """Zero out active points past their expiry date and deduct them from the profile balances.

    A balance lower than the expired amount is left unchanged. Returns one row per account with expired points.
    Only files containing an expired row or an affected profile are rewritten.
    """
    is_expired = (
        (col("status") == ACTIVE)
        & (col("left_points") > 0)
        & (col("expire_date") < as_of.date())
    )
    has_sufficient_balance = expr("active_points >= expired_points")
    new_balance = expr("active_points - expired_points")
    audit_columns = update_audit_columns(user, as_of)
    with store.change("point expiry") as txn:
        txn.check(LEDGER, PROFILES)
        ledger, profiles = TableDraft.of(txn, LEDGER), TableDraft.of(txn, PROFILES)
        expired_entries = materialize(
            ledger.stored.filter(is_expired).select(
                "transaction_number", *PROFILE_KEY, "left_points"
            )
        )
        aggregates = count("*").alias("expired_rows"), F.sum("left_points").alias(
            "expired_points"
        )
        expired_totals = materialize(
            expired_entries.groupBy(*PROFILE_KEY).agg(*aggregates)
        )
        account_count, entry_count = expired_totals.agg(
            count("*"), null_to_zero(F.sum("expired_rows"))
        ).first()

        def deduct_expired_points(target: DataFrame) -> DataFrame:
            updates = broadcast_if_few(expired_totals, account_count, KEY_ROW_BYTES)
            return update_by_key(
                target,
                updates,
                PROFILE_KEY,
                {"active_points": new_balance, **audit_columns},
                guard=has_sufficient_balance,
            )

        clear_expired_points = partial(
            update_where,
            condition=is_expired,
            assignments={"left_points": lit(0), **audit_columns},
        )
        profiles = profiles.edit(
            expired_totals.select(*PROFILE_KEY), account_count, deduct_expired_points
        )
        write_all(
            txn,
            ledger.edit(
                expired_entries.select("transaction_number"),
                entry_count,
                clear_expired_points,
            ),
            profiles,
        )
    update_results = (
        profiles.rows()
        .dropna(subset="expired_points")
        .selectExpr(*PROFILE_KEY, "updated AS profile_updated", "active_points")
    )
    return expired_totals.join(update_results, PROFILE_KEY, "left").fillna(
        False, "profile_updated"
    )


def run_ledger_archive(store: TableStore, today: date) -> None:
    """Move expired, zero-balance ledger rows to ``point_ledger_history``, unless a pending award references them.

    Only ledger files containing a moved row are rewritten.
    """
    is_archivable = (col("left_points") == 0) & (col("expire_date") < today)
    with store.change("point ledger archive") as txn:
        txn.check(LEDGER, TRACKER)
        ledger, tracker = txn.read_all(LEDGER, TRACKER)
        referenced_keys = tracker.filter(col("point_status") == PENDING).selectExpr(
            "point_trans_no AS transaction_number"
        )
        rows_to_archive = find_missing_rows(
            ledger.filter(is_archivable), referenced_keys, ["transaction_number"]
        )
        txn.append(LEDGER_HISTORY, rows_to_archive.select(*ledger.columns))
        TableDraft.of(txn, LEDGER).exchange(
            txn.written(LEDGER_HISTORY).select("transaction_number")
        ).write(txn)
