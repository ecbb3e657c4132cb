"""Tests for the sign-up bonus, using hand-calculated expected results."""

import json
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tablekeeper.plans.points.upkeep import run_ledger_archive
from tablekeeper.plans.rewards import daily, previews
from tablekeeper.plans.rewards.campaign import (
    TARGET_TABLES,
    LEDGER,
    PROFILES,
    TRACKER,
    Campaign,
    SourceTables,
)
from tablekeeper.plans.rewards.days import run_days
from tablekeeper.plans.rewards.grant import run_grant, run_grant_repair
from tablekeeper.plans.rewards.qualify import qualify, qualify_once_per_merchant
from tablekeeper.plans.rewards.queries import customer_eligibility
from tablekeeper.plans.rewards.settle import run_settlement
from tablekeeper.plans.rewards.validation import QUARANTINE_TABLE, run_validation
from tablekeeper.sources.store import TableStore
from tablekeeper.sources.tables import read_table
from tests.building import NOW, TODAY
from tests.comparing import assert_same_rows, collect_task_metrics

CAMPAIGN = Campaign()
MARCH_1 = datetime(2021, 3, 1)
YESTERDAY = datetime(2021, 3, 19)
DUE = datetime(2021, 4, 18, 6)


class Cases:
    """Build table rows for independent test cases. Case ``n`` uses merchant ``n`` and customers ``n`` and ``n + 1``."""

    def __init__(self):
        self.rows = defaultdict(list)

    def member(
        self, customer, merchant=None, joined=MARCH_1, until=datetime(2099, 12, 31)
    ):
        self.rows["customers"].append((customer, joined))
        self.rows["memberships"].append((customer, "A", "USB", joined, joined, until))
        return self.contact(customer, merchant or customer)

    def contact(self, customer, merchant):
        self.rows["contacts"].append((customer, merchant))
        return self

    def buys(self, customer, amount, invoice_date=YESTERDAY, rma=None):
        self.rows["invoices"].append(
            (
                len(self.rows["invoices"]),
                customer,
                Decimal(amount),
                invoice_date,
                None,
                rma,
            )
        )
        return self


def test_qualification_rules_and_award_counts(spark, tables):
    scenarios = Cases()
    scenarios.member(10).buys(10, "500.00")
    scenarios.member(20).buys(20, "500.01")
    scenarios.member(30).buys(30, 300, NOW).buys(30, 300)
    scenarios.member(40).buys(40, 600, datetime(2021, 3, 18, 23, 59))
    scenarios.member(50).buys(50, 600, datetime(2021, 3, 25), rma=9)
    scenarios.member(60, joined=datetime(2021, 2, 18)).buys(60, 600)
    scenarios.member(70, joined=datetime(2021, 2, 17, 23, 59)).buys(70, 600)
    scenarios.member(80, joined=datetime(2021, 3, 15)).buys(80, 600)
    scenarios.member(90, joined=datetime(2021, 3, 15, 0, 0, 1)).buys(90, 600)
    scenarios.member(100).contact(101, 100).buys(101, 600)
    scenarios.member(110).buys(110, 600).rows[TRACKER].append((111, 110))
    scenarios.member(120).member(121, 120).buys(120, 300)
    scenarios.member(130).member(131, 130).buys(130, 600)
    scenarios.member(140).member(150).contact(141, 140).contact(141, 150).buys(
        141, 100
    ).buys(140, 600)
    folder = tables(**scenarios.rows)
    inputs = (
        SourceTables.read(spark, folder),
        read_table(spark, folder, TRACKER),
        CAMPAIGN,
        NOW,
    )

    def count_awards(awards_df):
        return Counter(
            (row.merchant_id, row.customer_number) for row in awards_df.collect()
        )

    single_awards = dict.fromkeys(
        [(20, 20), (30, 30), (50, 50), (60, 60), (80, 80), (100, 101)], 1
    )
    awards_df = qualify(*inputs)
    assert count_awards(awards_df) == single_awards | {
        (120, 120): 4,
        (130, 130): 4,
        (140, 141): 2,
        (150, 141): 2,
    }
    assert count_awards(qualify_once_per_merchant(*inputs)) == single_awards | {
        (130, 130): 1,
        (140, 141): 1,
    }
    assert awards_df.filter("merchant_id = 30").first().invoice_date == NOW


def test_award_lifecycle_from_purchase_to_activation_or_revocation(store_of):
    scenarios = Cases()
    scenarios.member(10).buys(10, 600)
    scenarios.member(20, until=datetime(2021, 4, 1)).buys(20, 600)
    scenarios.member(30).member(31, 30).buys(30, 600)
    store = store_of(**scenarios.rows)

    daily.run_daily(store, CAMPAIGN, NOW)
    pending = ("P", 2500, date(2021, 4, 18), date(2021, 8, 16))
    assert_same_rows(
        store.read(LEDGER).select(
            "status", "left_points", "activate_date", "expire_date"
        ),
        [pending] * 3,
    )
    version = store.snapshot().version
    assert (
        daily.run_daily(store, CAMPAIGN, NOW.replace(hour=9)) is None
        and store.snapshot().version == version
    )

    daily.run_daily(store, CAMPAIGN, DUE)
    assert_same_rows(
        store.read(TRACKER)
        .dropna(subset="memo")
        .select("customer_number", "point_status", "memo"),
        [
            (10, "A", "; Insert Pending Point;Actived"),
            (20, "E", "; Insert Pending Point;Cust Not Qualify"),
            (30, "A", "; Insert Pending Point;Actived"),
        ],
    )
    ledger_df = store.read(LEDGER).select(
        "customer_number", "status", "left_points", "available_balance"
    )
    assert_same_rows(
        ledger_df, [(10, "A", 2500, 2500), (20, "P", 0, None), (30, "A", 2500, 2500)]
    )
    activated = (0, 2500, datetime(2021, 8, 16, 6))
    balances_df = store.read(PROFILES).select(
        "pending_points", "active_points", "points_last_expire_date"
    )
    assert_same_rows(balances_df, [activated, (0, None, None), activated])

    # The two sign-ups created duplicate tracker rows. One is granted as soon as the customer has no pending award.
    regranted_df, _ = run_grant(store, CAMPAIGN, DUE)
    assert_same_rows(
        regranted_df.select("customer_number", "transaction_number"), [(30, 4)]
    )


def test_interrupted_run_leaves_targets_unchanged_and_resumes_without_requalifying(
    spark, odd_tables, monkeypatch
):
    baseline_store, interrupted_store = (
        TableStore.scratch(spark, odd_tables) for _ in range(2)
    )
    parts_before = [
        interrupted_store.snapshot().parts(table) for table in TARGET_TABLES
    ]
    daily.run_daily(baseline_store, CAMPAIGN, NOW)
    daily.prepare_day(interrupted_store, CAMPAIGN, NOW)
    assert [
        interrupted_store.snapshot().parts(table) for table in TARGET_TABLES
    ] == parts_before

    monkeypatch.setattr(daily, "qualify", lambda *args: pytest.fail("qualified twice"))
    daily.run_daily(
        TableStore(spark, interrupted_store.root, odd_tables), CAMPAIGN, NOW
    )
    for table in TARGET_TABLES:
        assert_same_rows(interrupted_store.read(table), baseline_store.read(table))


def test_staging_tables_are_not_reused_after_campaign_config_changes(store_of):
    store = store_of(**Cases().member(10).buys(10, 600).rows)
    daily.prepare_day(store, CAMPAIGN, NOW)
    daily.run_daily(store, replace(CAMPAIGN, points=10, account_id=1), NOW)
    assert_same_rows(store.read(LEDGER).select("account_id", "init_points"), [(1, 10)])


def test_grant_is_idempotent(spark, odd_tables):
    store = TableStore.scratch(spark, odd_tables)
    assert [run_grant(store, CAMPAIGN, NOW)[0].isEmpty() for _ in range(2)] == [
        False,
        True,
    ]


def test_archived_transaction_number_is_not_reused(store_of):
    depleted_entry = {
        "transaction_number": 7,
        "customer_number": 1,
        "left_points": 0,
        "expire_date": date(2020, 1, 1),
    }
    store = store_of(point_ledger=[depleted_entry], award_tracker=[(2,)])
    run_ledger_archive(store, TODAY)
    assert run_grant(store, CAMPAIGN, NOW)[0].first().transaction_number == 8


def test_grant_repair_updates_only_one_duplicate_tracker_row(store_of):
    unmarked_award = {
        "customer_number": 1,
        "qualify_invoice_number": 5,
        "country_code": "USB",
    }
    grant = {
        "customer_number": 1,
        "invoice_number": 5,
        "country_code": "USB",
        "status": "P",
        "event_type": "CourtesyPoint",
    }
    ledger = [
        grant | {"transaction_number": 8},
        grant | {"transaction_number": 9, "activate_date": TODAY},
    ]
    store = store_of(award_tracker=[unmarked_award] * 3, point_ledger=ledger)
    parts_before = [store.snapshot().parts(table) for table in (LEDGER, PROFILES)]
    assert_same_rows(run_grant_repair(store, CAMPAIGN), [(1, 5, 9, TODAY, 2, 3)])
    assert run_grant_repair(store, CAMPAIGN).isEmpty()
    tracker_df = store.read(TRACKER).select(
        "point_status", "point_trans_no", "active_date"
    )
    assert_same_rows(tracker_df, [("P", 9, TODAY), *[(None, None, None)] * 2])
    assert [
        store.snapshot().parts(table) for table in (LEDGER, PROFILES)
    ] == parts_before


def test_validation_quarantines_row_for_each_failed_rule(store_of):
    store = store_of(customers=[(1,)], contacts=[(1, 1), (2, None), (2, None)])
    run_validation(store, TODAY)
    rows = store.read(QUARANTINE_TABLE).collect()
    assert {row.rule: row.failed_rows for row in rows} == {
        "unknown_customer": 2,
        "repeated_row": 1,
        "no_merchant": 2,
    }
    assert all(
        json.loads(row.record) == {"customer_number": 2, "merchant_id": None}
        for row in rows
    )


def awarded(customer, **columns):
    return {"customer_number": customer, "country_code": "USB", **columns}


def test_extra_tracker_row_is_granted_the_day_after_activation(store_of):
    scenarios = Cases()
    month_ago = NOW - timedelta(30)
    days = [TODAY + timedelta(i) for i in range(3)]
    scenarios.member(10).buys(10, 1).member(20).buys(20, 600)
    scenarios.rows[TRACKER] += [
        awarded(10, qualify_invoice_number=n, invoice_date=month_ago) for n in (7, 8, 9)
    ]
    scenarios.rows[TRACKER].append(awarded(30, point_status="P", active_date=days[1]))
    store = store_of(**scenarios.rows)
    assert_same_rows(
        run_days(store, CAMPAIGN, days[0], days[2], NOW.time()),
        [
            (days[0], 10, 0, True, 7, TODAY, False, 0, 1, 0, 2, 0, 2500),
            (days[0], 20, 1, True, 1, DUE.date(), False, 0, 0, 0, 0, 2500, None),
            (days[1], 10, 0, True, 8, TODAY, True, 0, 0, 0, 1, 2500, 2500),
            (days[1], 30, 0, False, None, None, False, 1, 0, 0, 0, None, None),
        ],
    )
    assert run_days(store, CAMPAIGN, days[0], days[2], NOW.time()).isEmpty()


def test_settlement_shuffles_only_customers_with_awards_due(
    spark, store_of, as_if_large
):
    def count_shuffled_rows(num_customers):
        scenarios = Cases()
        for customer in range(num_customers):
            scenarios.member(customer).buys(customer, 1)
            due = TODAY if customer < 3 else DUE.date()
            scenarios.rows[TRACKER].append(
                awarded(
                    customer, point_status="P", active_date=due, point_trans_no=customer
                )
            )
            scenarios.rows[LEDGER].append(
                awarded(
                    customer, transaction_number=customer, status="P", left_points=5
                )
            )
            scenarios.rows[PROFILES].append(awarded(customer, pending_points=2500))
        store = store_of(**scenarios.rows)
        metrics = collect_task_metrics(
            spark, lambda: run_settlement(store, CAMPAIGN, NOW)
        )
        assert store.read(TRACKER).filter("point_status = 'A'").count() == 3
        assert previews.awards_due(spark, store.source).count() == 3
        return metrics["shuffled"]

    assert count_shuffled_rows(2000) == count_shuffled_rows(3) > 0


def test_latest_bonus_filters_by_country_and_ignores_status(spark, tables):
    entries = [
        (10, 1, "USB", "CourtesyPoint", "P", 2500),
        (12, 1, "USB", "CourtesyPoint", "A", 2000),
        (13, 1, "CAN", "CourtesyPoint", "A", 7),
        (14, 1, "USB", "Order", "A", 30),
        (15, 1, "USB", "Redeem", "A", -5),
        (21, 2, "USB", "CourtesyPoint", None, None),
        (9, 2, "USB", "CourtesyPoint", "A", 0),
        (30, 3, "usb", "CourtesyPoint", "A", 7),
        (31, 3, "USB", "courtesypoint", "a", 7),
        (32, 3, None, "CourtesyPoint", "P", 7),
        (33, 3, "USB", None, "A", 4),
        (34, 3, "USB ", "CourtesyPoint", "P", 7),
        (-40, 4, "USB", "CourtesyPoint", "E", 7),
        (60, 6, "USB", "CourtesyPoint", "P", 7),
    ]
    columns = (
        "transaction_number",
        "customer_number",
        "country_code",
        "event_type",
        "status",
        "left_points",
    )
    scenarios = (
        Cases().member(1).buys(1, 0, rma=0).member(2, until=NOW).buys(2, 9, rma=5)
    )
    scenarios.member(3, until=NOW - timedelta(microseconds=1)).buys(3, 9).member(
        4, until=None
    ).member(5, joined=NOW)
    folder = tables(
        **scenarios.rows, point_ledger=[dict(zip(columns, entry)) for entry in entries]
    )
    assert_same_rows(
        previews.latest_bonuses(spark, folder), [(1, 12), (2, 21), (4, -40), (6, 60)]
    )
    assert_same_rows(
        customer_eligibility(spark, folder),
        [
            (1, True, True, True, 2030, 12),
            (2, True, False, False, 0, 21),
            (3, False, True, False, 4, None),
            (4, False, False, False, 0, -40),
            (5, True, False, False, 0, None),
        ],
    )
