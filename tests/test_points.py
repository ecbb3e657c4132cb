"""Tests for the tables written by the ledger jobs."""

from datetime import timedelta

from pyspark.sql import functions as F

from tablekeeper.plans.points import accounts, upkeep
from tablekeeper.plans.rewards.campaign import LEDGER, PROFILES
from tablekeeper.sources.schemas import SCHEMAS
from tablekeeper.sources.store import TableStore
from tests.building import NOW, TODAY, create_df
from tests.comparing import assert_same_rows


def entry(txn_number, customer=1, **overrides):
    return {
        "transaction_number": txn_number,
        "customer_number": customer,
        "country_code": "USB",
        "status": "A",
        **overrides,
    }


def test_reconciliation_updates_only_drifted_profiles(spark, odd_tables):
    store = TableStore.scratch(spark, odd_tables)
    before_df = store.read(PROFILES)
    drift_df = upkeep.run_reconciliation(store, NOW)
    assert store.read(PROFILES).exceptAll(before_df).count() == drift_df.count() > 0
    assert upkeep.run_reconciliation(store, NOW).isEmpty()


def test_expiry_clears_points_and_sets_audit_columns_idempotently(store_of):
    yesterday = TODAY - timedelta(days=1)
    ledger = [
        entry(1, left_points=70, expire_date=yesterday),
        entry(2, left_points=5, expire_date=TODAY),
    ]
    ledger += [
        entry(3, left_points=5),
        entry(4, 2, left_points=70, expire_date=yesterday),
    ]
    store = store_of(
        point_ledger=ledger, point_profiles=[(1, "USB", 1, 0, 70), (2, "USB", 1, 0, 69)]
    )
    assert_same_rows(
        upkeep.run_expiry(store, NOW),
        [(1, "USB", 1, 70, True, 0), (2, "USB", 1, 70, False, 69)],
    )
    assert upkeep.run_expiry(store, NOW).isEmpty()
    assert_same_rows(
        store.read(LEDGER).select("left_points", "last_edit_date"),
        [(0, NOW), (5, None), (5, None), (0, NOW)],
    )
    assert_same_rows(
        store.read(PROFILES).select("active_points", "last_edit_user"),
        [(0, "Expiry"), (69, None)],
    )


def test_ledger_archive_preserves_all_rows_and_moves_no_remaining_points(
    spark, odd_tables
):
    store = TableStore.scratch(spark, odd_tables)
    before_df = store.read(LEDGER)
    for _ in range(2):
        upkeep.run_ledger_archive(store, TODAY)
    live_df, history_df = store.snapshot().read_all(LEDGER, upkeep.LEDGER_HISTORY)
    assert_same_rows(live_df.unionByName(history_df), before_df)
    assert history_df.agg(F.max(F.abs("left_points"))).first()[0] == 0


def test_redemptions_allocate_credits_fifo_and_report_shortfall(spark):
    points = {1: -30, 2: 100, 3: 50, 4: -70, 5: -80, 6: -5, 7: 0}
    ledger = create_df(
        spark,
        SCHEMAS[LEDGER],
        [entry(number, init_points=amount) for number, amount in points.items()],
    )
    actual_df = accounts.allocate_redemptions(ledger).select(
        "debit_number", "credit_number", "points"
    )
    assert_same_rows(
        actual_df, [(1, 2, 30), (4, 2, 70), (5, 3, 50), (5, None, 30), (6, None, 5)]
    )
