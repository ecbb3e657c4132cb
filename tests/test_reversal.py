"""Tests for reversing a committed daily run of the sign-up bonus job."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit

from tablekeeper import cli
from tablekeeper.operators.mutations import update_where
from tablekeeper.plans.points.upkeep import run_ledger_archive
from tablekeeper.plans.rewards.campaign import TARGET_TABLES, LEDGER, PROFILES, TRACKER
from tablekeeper.plans.rewards.daily import get_completed_days, run_daily
from tablekeeper.plans.rewards.feed import run_change_feed
from tablekeeper.plans.rewards.reversal import run_reversal
from tablekeeper.plans.rewards.sql import TRACKER_AFTER_DAILY_RUN
from tablekeeper.sources.store import JobFailed, TableStore
from tests.building import NOW, TODAY
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.test_incremental import (
    get_rewritten_files,
    make_settled_shop,
    make_sharded_store,
)
from tests.test_rewards import CAMPAIGN


def run_with_feed(store, campaign=CAMPAIGN):
    base_snapshot = store.snapshot()
    run_daily(store, campaign, NOW)
    run_change_feed(store, base_snapshot, store.snapshot())
    return base_snapshot


def make_shop_with_due_awards(num_customers, due):
    table_rows = make_settled_shop(num_customers).rows
    for customer in due:
        table_rows[TRACKER][customer] |= {"point_status": "P", "active_date": TODAY}
        table_rows[LEDGER][customer] |= {"status": "P"}
        table_rows[PROFILES][customer] |= {"pending_points": 2500, "active_points": 0}
    return table_rows


def test_misconfigured_daily_run_can_be_reversed_and_rerun(
    spark, odd_tables, tmp_path, as_if_large, capsys
):
    store = TableStore(spark, tmp_path, odd_tables)
    command = ["do", "reverse-feed", "--input", odd_tables, "--output", str(tmp_path)]
    assert cli.main(command) == 1 and "no change feed" in capsys.readouterr().err
    base_snapshot = run_with_feed(store, replace(CAMPAIGN, points=25))
    assert cli.main(command) == 0
    for table in TARGET_TABLES:
        assert_same_rows(store.read(table), base_snapshot.read(table))
    assert run_daily(store, CAMPAIGN, NOW)
    tracker_df = store.read(TRACKER).drop("entered_date", "enrolled_date", "so_number")
    assert_matches_sql(tracker_df, odd_tables, TRACKER_AFTER_DAILY_RUN)


def test_reversal_preserves_later_updates_and_skips_customers_with_conflicts(
    spark, store_of
):
    store = store_of(**make_shop_with_due_awards(7, due=range(6)))
    run_with_feed(store)
    with store.change("later edits") as txn:

        def update_customer(df, customer, **values):
            assignments = {name: lit(value) for name, value in values.items()}
            return update_where(df, col("customer_number") == customer, assignments)

        profiles_df = update_customer(
            update_customer(txn.read(PROFILES), 1, active_points=2600),
            2,
            active_points=2499,
        )
        txn.replace(PROFILES, profiles_df.filter("customer_number != 3"))
        txn.replace(LEDGER, update_customer(txn.read(LEDGER), 4, left_points=10))
        txn.replace(TRACKER, update_customer(txn.read(TRACKER), 5, memo="reviewed"))

    # Each activation produces four changes: a tracker delete and insert, a ledger update and a profile update.
    conflicts = [(2, 4, PROFILES), (3, 4, PROFILES), (4, 4, LEDGER), (5, 4, TRACKER)]
    for expected in ([(0, 4, None), (1, 4, None), *conflicts], conflicts):
        assert_same_rows(run_reversal(store, NOW + timedelta(hours=1)), expected)
        assert_same_rows(
            store.read(TRACKER).select("customer_number", "point_status"),
            enumerate("PPAAAAA"),
        )
        assert_same_rows(
            store.read(LEDGER).select("customer_number", "status"), enumerate("PPAAAAA")
        )
        assert_same_rows(
            store.read(PROFILES).select(
                "customer_number", "pending_points", "active_points", "last_edit_user"
            ),
            [
                (0, 2500, 0, None),
                (1, 2500, 100, "Reversal"),
                (2, 0, 2499, "Courtesyjob"),
                (4, 0, 2500, "Courtesyjob"),
                (5, 0, 2500, "Courtesyjob"),
                (6, 0, 2500, None),
            ],
        )
    assert get_completed_days(store.snapshot()) == [TODAY.isoformat()]


def test_reversal_rejects_change_feed_spanning_ledger_archive(spark, store_of):
    spent_row = {
        "transaction_number": 1,
        "customer_number": 1,
        "left_points": 0,
        "expire_date": TODAY - timedelta(1),
    }
    store = store_of(point_ledger=[spent_row])
    base_snapshot = store.snapshot()
    run_ledger_archive(store, TODAY)
    run_change_feed(store, base_snapshot, store.snapshot())
    with pytest.raises(JobFailed, match="deletes ledger rows"):
        run_reversal(store, NOW)
    assert store.read(LEDGER).isEmpty()


def test_reversal_rewrites_only_affected_files(spark, tmp_path, as_if_large):
    store = make_sharded_store(spark, tmp_path, make_shop_with_due_awards(40, due=[17]))
    base_snapshot = run_with_feed(store)
    run_reversal(store, NOW)
    assert get_rewritten_files(store) == dict.fromkeys(TARGET_TABLES, {1})
    for table in TARGET_TABLES:
        assert_same_rows(store.read(table), base_snapshot.read(table))
