"""Later campaign days process only the relevant rows and produce the same results as a full-table run."""

from datetime import timedelta

import pytest

from tablekeeper.plans.rewards.campaign import LEDGER, PROFILES, TRACKER
from tablekeeper.plans.rewards.daily import prepare_day
from tablekeeper.plans.rewards.days import run_days
from tablekeeper.plans.rewards.inputs import RunInputs
from tablekeeper.plans.rewards.qualify import qualify
from tablekeeper.sources.tables import open_tables
from tests.building import NOW, TODAY
from tests.comparing import assert_same_rows, collect_task_metrics
from tests.test_incremental import make_settled_shop
from tests.test_rewards import CAMPAIGN, awarded


def test_later_days_avoid_full_invoice_scan_and_ledger_rewrite(
    spark, store_of, as_if_large
):
    scenario = make_settled_shop(300)
    old_invoice_count = 50_000
    days = [TODAY + timedelta(offset) for offset in range(3)]
    for _ in range(old_invoice_count):
        scenario.buys(299, 1, NOW - timedelta(90))
    # The refund keeps this merchant below the threshold until it falls outside the qualifying window.
    scenario.member(500).buys(500, -200, NOW).buys(500, 600, NOW + timedelta(2))
    for customer, day in enumerate(days):
        scenario.rows[TRACKER][customer] |= {"point_status": "P", "active_date": day}
        scenario.rows[LEDGER][customer] |= {
            "status": "P",
            "event_type": CAMPAIGN.event_type,
        }
        scenario.rows[PROFILES][customer] |= {"pending_points": 2500}
    scenario.rows[TRACKER].append(awarded(1, invoice_date=NOW))
    store, reports = store_of(**scenario.rows), []
    metrics = collect_task_metrics(
        spark,
        lambda: reports.append(
            run_days(store, CAMPAIGN, days[0], days[-1], NOW.time())
        ),
    )
    expected = [(day, customer, False, False, 1) for customer, day in enumerate(days)]
    assert_same_rows(
        reports[0].select(
            "run_date", "customer_number", "granted", "regranted", "activated"
        ),
        [*expected, (days[2], 1, True, True, 0), (days[2], 500, True, False, 0)],
    )
    assert metrics["read"] < 5 * old_invoice_count
    assert (
        store.read(LEDGER).count() == 302
        and store.scan(store.snapshot().parts(LEDGER)[-1]).count() < 30
    )


def test_pruned_inputs_qualify_same_merchants(spark, odd_tables):
    tables = open_tables(spark, odd_tables)
    shops = (
        RunInputs.since(tables, CAMPAIGN, NOW - timedelta(2)).shop,
        RunInputs.of(tables).shop,
    )
    actual_df, expected_df = (
        qualify(shop, tables.read(TRACKER), CAMPAIGN, NOW) for shop in shops
    )
    assert not expected_df.isEmpty()
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize("table", ["invoices", TRACKER])
def test_cached_inputs_are_invalidated_when_another_job_changes_a_table(
    store_of, table
):
    store = store_of(**make_settled_shop(2).rows)
    inputs = RunInputs.of(store.snapshot())
    assert RunInputs.of(store.snapshot(), inputs) is inputs
    with store.change("correction") as change:
        change.replace(table, change.read(table).filter("customer_number = 0"))
    assert (
        RunInputs.of(store.snapshot(), inputs) is not inputs
        and inputs.after_run(store.snapshot()) is None
    )


def test_work_list_excludes_rows_blocked_by_pending_bonus(spark, store_of):
    pending_entry = awarded(
        1, transaction_number=1, status="P", event_type=CAMPAIGN.event_type
    )
    store = store_of(award_tracker=[awarded(1)] * 500, point_ledger=[pending_entry])
    assert (
        collect_task_metrics(spark, lambda: prepare_day(store, CAMPAIGN, NOW))["wrote"]
        < 10
    )
