"""Tests for nulls, ties and boundary conditions in reports, using synthetic rows and hand-computed results."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tablekeeper.plans.mail import queries as mail
from tablekeeper.plans.members import queries as members
from tablekeeper.plans.merchants import queries as merchants
from tablekeeper.plans.points.queries import point_liability_rollup
from tablekeeper.plans.promotions.queries import promo_archive_audit
from tablekeeper.plans.rewards import queries as rewards
from tests.building import TODAY, delivery
from tests.comparing import assert_same_rows

TICK = timedelta(microseconds=1)
FEBRUARY = date(2021, 2, 1)
MARCH = date(2021, 3, 1)


def at(month, day, hour=0):
    return datetime(2021, month, day, hour)


def message(*delivery_dates, **variables):
    pairs = [
        {"Name": f"#DV_{name}#", "Value": value} for name, value in variables.items()
    ]
    return json.dumps(pairs + [delivery(text) for text in delivery_dates])


def invoice(number, customer, amount, invoice_date=None, rma=None):
    return number, customer, amount and Decimal(amount), invoice_date, None, rma


def award(customer, status=None, txn_number=None, **overrides):
    return {
        "customer_number": customer,
        "point_status": status,
        "point_trans_no": txn_number,
        **overrides,
    }


def entry(txn_number, customer, **overrides):
    return {
        "transaction_number": txn_number,
        "customer_number": customer,
        "country_code": "USB",
        "status": "A",
        **overrides,
    }


def member(customer, enrolled=None, start=None, end=None, status="A", country="USB"):
    return customer, status, country, enrolled, start, end


@pytest.fixture
def check(spark, tables):
    return lambda query, expected, **table_rows: assert_same_rows(
        query(spark, tables(**table_rows)), expected
    )


def test_pivot_uses_last_valid_value_and_parses_numbers_from_raw_text(check):
    def make_totals_json(*numbers):
        return f"""[{",".join(f'{{"Name": "#dv_ordertotal#", "Value": {number}}}' for number in numbers)}, null]"""

    payloads = [
        make_totals_json("12345678.90"),
        make_totals_json('" $1,234.5 "', "1.500", "1e2"),
        message(
            CustomerNumber="1" * 19,
            SONumber=" 7 ",
            ShipMethod=" air",
            Warehouse=" ",
            Item=None,
        ),
        "{}",
    ]
    expected = [
        (0, None, None, None, None, Decimal("12345678.90"), 0),
        (1, None, None, None, None, Decimal("1234.50"), 0),
        (2, None, 7, "AIR", None, None, 1),
        (3, None, None, None, None, None, None),
    ]
    check(mail.mail_variables_pivot, expected, mail=list(enumerate(payloads)))


def test_catalog_counts_distinct_values_by_raw_text(check):
    payloads = [
        '[{"Name": "A", "Value": 1.50}, {"Name": "a", "Value": 1.5}, {"Name": "a", "Value": "1.5"}, {"Name": " a"}]',
        '[{"Name": "a", "Value": null}, null, {"Value": "nameless"}, {"Name": "b", "Value": "\\ud83d\\udce6"}]',
        '[{"Name": "a"}][]',
    ]
    expected = [
        ("a", 2, 4, 1, 1, 2, 4),
        (" a", 1, 1, 0, 1, 0, None),
        ("b", 1, 1, 0, 0, 1, 1),
    ]
    check(mail.mail_variable_catalog, expected, mail=list(enumerate(payloads)))


def test_lead_time_uses_latest_mail_and_earliest_invoice(check):
    deliveries = [(1, 20), (1, 9), (2, 11), (3, 13), (4, 19), (5, 12)]
    payloads = [
        message(f"2021-03-{day}", SONumber=order) for order, day in deliveries
    ] + [message("soon", SONumber=1)]
    invoice_dates = [(order, at(3, 10, 23)) for order in (1, 2, 3, 4)] + [
        (1, at(4, 1)),
        (1, None),
        (5, None),
    ]
    check(
        mail.mail_delivery_lead_time,
        [(MARCH, None, 4, 3.0, 1, 9)],
        mail=list(enumerate(payloads)),
        invoices=[
            (number, 1, None, ts, order)
            for number, (order, ts) in enumerate(invoice_dates)
        ],
    )


def test_delivery_changes_ignore_time_of_day(check):
    deliveries = [
        (1, "3/5/2021"),
        (1, "3/5/2021 23:59"),
        (1, "3/8/2021"),
        (1, "?"),
        (1, "3/4/2021"),
        (2, "3/5/2021"),
    ]
    rows = [
        (mail_id, message(text, SONumber=order), at(1, 1))
        for mail_id, (order, text) in enumerate(deliveries)
    ]
    check(
        mail.mail_delivery_changes,
        [(1, 4, 2, 1, date(2021, 3, 5), date(2021, 3, 4), -1)],
        mail=rows,
    )


def test_archive_audit_uses_null_safe_equality_but_never_marks_null_as_retired(check):
    check(
        promo_archive_audit,
        [
            ("A", True, 2, 2, 1, 2, 1, 5, 0),
            (None, False, 1, 1, 1, 0, 0, 0, 3),
            ("B", True, 0, 0, 0, 0, 0, 0, 0),
        ],
        promo_items=[(1, "A"), (2, "A", "x", Decimal(5)), (3, None)],
        promo_items_history=[(1, "A"), (1, "A"), (2, None, "x", Decimal(3))],
        retired_codes=[("A",), ("A",), ("B",), (None,)],
    )


def test_funnel_counts_drop_off_at_each_stage(check):
    start, last_valid_ts = at(2, 15), at(3, 18) - TICK
    check(
        rewards.rewards_campaign_funnel,
        [(start.date(), 5, 4, 3, 2, 1, 0.2), (date(2021, 3, 15), 1, 0, 0, 0, 0, 0.0)],
        customers=[
            *((n, start) for n in range(5)),
            (5, at(3, 15)),
            (6, at(3, 15) + TICK),
            (7, None),
        ],
        memberships=[
            member(0, start, country="usb"),
            *(member(n, start) for n in (1, 2, 3, 4, 4)),
        ],
        invoices=[invoice(0, 1, 0, start), invoice(1, 1, 9, last_valid_ts + TICK)]
        + [invoice(n, n, 9, last_valid_ts) for n in (2, 3, 4)],
        award_tracker=[award(1, "A"), award(3, "E"), award(4, "P"), award(4, "A")],
    )


def test_sweep_requires_spend_above_threshold_within_window(check):
    spend_by_window = {1: 500, 7: 500, 14: 1001, 30: 1001}
    expected = [
        (days, threshold, *((1, 2500, total) if total > threshold else (0, 0, 0)))
        for days, total in spend_by_window.items()
        for threshold in (250, 500, 1000, 2000)
    ]
    start = at(3, 1, 12)
    duplicate = invoice(2, 2, 500, at(3, 3) - TICK)
    check(
        rewards.rewards_threshold_sweep,
        expected,
        customers=[(1, start)],
        memberships=[member(1, start)],
        contacts=[(1, 10), (2, 10), (2, 10), (1, None)],
        invoices=[
            invoice(1, 1, 9000, start - TICK),
            duplicate,
            duplicate,
            invoice(3, 1, 501, at(3, 9)),
            invoice(4, 1, None),
        ],
    )


def test_advertised_terms_require_single_unreturned_invoice_of_at_least_500(check):
    enrolled = at(3, 1) - TICK
    purchases = [
        (1, "499.99", None),
        (2, 900, 7),
        (4, 500, 0),
        (3, 500, None),
        (3, 500, None),
    ]
    check(
        rewards.rewards_qualify_advertised_terms,
        [(10, 3, 2, enrolled, 500, 2, True)],
        customers=[(1, at(2, 14)), (3, at(2, 14))],
        memberships=[member(1, enrolled), member(3, at(3, 1))],
        contacts=[(1, 10), (2, 10), (3, 11)],
        invoices=[invoice(n, 2, amount, enrolled, rma) for n, amount, rma in purchases]
        + [invoice(5, 2, 600, at(3, 31)), invoice(6, 3, 600, at(3, 2))],
        award_tracker=[award(9, merchant_id=10)],
    )


def test_liability_rollup_distinguishes_null_keys_from_subtotals(check):
    expected = [
        (3, "USB", 1, MARCH, 0, 150, 1, 1.5),
        (2, "USB", 1, None, 0, 150, 1, 1.5),
        (1, "USB", None, None, 0, 150, 1, 1.5),
        *((depth, None, None, None, 25, 0, 1, 0.25) for depth in (3, 2, 1)),
        (0, None, None, None, 25, 150, 1, 1.75),
    ]
    ledger = [
        entry(1, 7, account_id=1, left_points=150, expire_date=TODAY),
        entry(2, 7, status="P", country_code=None, left_points=25),
        entry(3, 8, left_points=9, expire_date=TODAY - timedelta(1)),
        entry(4, 8, left_points=-9),
        entry(5, 8, status="a", left_points=9),
    ]
    check(point_liability_rollup, expected, point_ledger=ledger)


def test_rolling_spend_covers_30_days_and_breaks_ties_by_lowest_customer_number(check):
    daily_rows = [
        (MARCH, 2, 20, 20, 1),
        (date(2021, 3, 30), 1, -4, 16, 2),
        (date(2021, 3, 31), 1, 1, -3, 1),
    ]
    purchases = [
        (1, 2, 10, 1),
        (1, 2, 10, 1),
        (2, 1, 10, 1),
        (3, 2, -4, 30),
        (4, 1, 1, 31),
        (5, 1, None, 15),
    ]
    check(
        merchants.merchant_rolling_spend,
        [(10, *row) for row in daily_rows],
        contacts=[(1, 10), (1, 10), (2, 10), (2, None)],
        invoices=[
            invoice(number, customer, amount, at(3, day))
            for number, customer, amount, day in purchases
        ],
    )


def test_spend_quantiles_preserve_decimal_precision(check):
    total = Decimal("1234567890123456.78")
    expected = [(MARCH, percentile, 1, total) for percentile in (25, 50, 75, 90, 99)]
    table_rows = {"contacts": [(1, 10)], "invoices": [invoice(1, 1, total, at(3, 1))]}
    check(merchants.approx_merchant_spend_quantiles, expected, **table_rows)


def test_duplicate_award_audit_counts_each_linked_ledger_row_once(check):
    awards = [
        (1, "P", 1, 10),
        (1, "P", 1, 10),
        (2, "A", 2, 10),
        (3, "A", 3, 10),
        (4, None, None, 11),
    ]
    awards += [
        (4, None, None, 11),
        (5, "A", 3, 12),
        (6, None, None, None),
        (6, None, None, None),
    ]
    check(
        rewards.award_duplicate_audit,
        [(10, 4, 3, 0, 2, 2600, 100), (11, 2, 1, 2, 0, 0, 0)],
        award_tracker=[award(*row, merchant_id=merchant) for *row, merchant in awards],
        point_ledger=[
            entry(1, 1, init_points=2600),
            entry(2, 2),
            entry(3, 5, init_points=2500),
        ],
    )


def test_reconciliation_reports_first_applicable_mismatch(check):
    mismatches = [
        (1, None, "no_link", 2),
        (2, 9, "lost_row", 1),
        (3, 1, "other_customer", 1),
        (8, 1, "untracked", 0),
    ]
    awards = [
        (1, "E"),
        (1, "P"),
        (2, "A", 9),
        (3, "P", 1),
        (4, "P", 2),
        (5, "P", 3),
        (6, "E", 4),
        (7, None, 9),
    ]
    check(
        rewards.award_ledger_reconcile,
        [*mismatches, (4, 2, "other_country", 1), (5, 3, "status_differs", 1)],
        award_tracker=[award(*row) for row in awards],
        point_ledger=[
            entry(1, 8, event_type="CourtesyPoint"),
            entry(2, 4, country_code=None),
            entry(3, 5, status=None),
            entry(4, 6, event_type="CourtesyPoint"),
        ],
    )


def test_failure_reasons_normalize_truncated_messages_and_count_once_per_award(check):
    memos = [
        "; Insert Pending Point;Cust Not Qualify;Pr",
        ";Profile data erro; Profile data error ",
        ";;",
        None,
    ]
    reason_stats = [
        ("Cust Not Qualify", 1, 0.25),
        ("Profile data error", 2, 0.5),
        ("unknown", 2, 0.5),
    ]
    check(
        rewards.award_failure_reasons,
        [*((MARCH, *stats) for stats in reason_stats), (None, "pr", 1, 1.0)],
        award_tracker=[award(1, "E", memo=memo, active_date=TODAY) for memo in memos]
        + [award(2, "E", memo="pr"), award(3, "A", memo="Pr")],
    )


def test_only_positive_remaining_points_are_recoverable_for_returned_invoices(check):
    awards = [
        (1, "A", 1, 1),
        (1, "P", 1, 1),
        (1, "P", 2, 1),
        (2, "P", 1, 1),
        (3, "E", None, 1),
        (4, "A", None, 2),
    ]
    check(
        rewards.award_returned_invoices,
        [(1, 1, 600, 7, 2500, 40, 1), (2, 1, 600, 7, 0, 0, 0)],
        award_tracker=[
            award(*row, qualify_invoice_number=number) for *row, number in awards
        ],
        invoices=[
            invoice(1, 1, 600, rma=7),
            invoice(2, 1, 5, rma=0),
            invoice(2, 1, 5, rma=0),
        ],
        point_ledger=[
            entry(1, 1, init_points=2500, left_points=40),
            entry(2, 1, left_points=-3),
        ],
    )


def test_latest_membership_sorts_nulls_last(check):
    latest = member(1, at(3, 1), at(3, 2), at(3, 3), "B")
    null_country = member(1, country=None)
    lower_ranked = [
        member(1, None, at(4, 1)),
        member(1, at(3, 1), None, at(4, 1)),
        member(1, at(3, 1), at(3, 2)),
    ]
    lower_ranked += [member(1, *latest[3:], status) for status in ("a", None)]
    expected = [(1, "USB", "B", *latest[3:], 6), (1, None, "A", None, None, None, 1)]
    check(
        members.membership_latest,
        expected,
        memberships=[*lower_ranked, latest, null_country],
    )


def test_membership_periods_merge_when_overlapping_or_sharing_endpoint(check):
    periods = [
        (at(1, 1), at(2, 1)),
        (at(1, 1), at(2, 1)),
        (at(1, 5), at(1, 6)),
        (at(2, 1), at(3, 1)),
    ]
    periods += [(at(3, 1) + TICK, at(3, 2)), (at(3, 2), None), (at(5, 1), at(4, 1))]
    check(
        members.membership_periods_merge,
        [
            (1, "USB", at(1, 1), at(3, 1), 3, None),
            (1, "USB", at(3, 1) + TICK, at(3, 2), 1, 0),
        ],
        memberships=[member(1, None, *period) for period in periods]
        + [member(1, None, at(1, 1), at(9, 1), "I")],
    )


def test_daily_active_members_are_counted_as_of_6am(spark, tables):
    periods = [
        (1, at(3, 1, 6), at(3, 2, 6)),
        (1, at(3, 2), at(3, 3)),
        (2, at(3, 1, 6) + TICK, at(3, 2, 6) - TICK),
    ]
    periods += [(3, None, at(3, 9))]
    actual_df = members.members_active_daily(
        spark, tables(memberships=[member(n, None, *span) for n, *span in periods])
    )
    expected = [
        (date(2021, 3, day), "USB", *counts)
        for day, *counts in [(1, 1, 1, 0), (2, 1, 0, 0), (3, 0, 0, 1)]
    ]
    assert_same_rows(actual_df.filter("members + lost > 0"), expected)
    assert actual_df.count() == 201


def test_invoice_joins_to_active_or_last_expired_membership(check):
    periods = [(at(1, 1), at(2, 1)), (at(1, 10), at(2, 1)), (at(3, 1), None)]
    expected = [
        (0, 1, at(1, 1) - TICK, "none", None, None),
        (1, 1, at(1, 1), "member", *periods[0]),
        (2, 1, at(2, 1), "member", *periods[1]),
        (3, 1, at(3, 5), "lapsed", *periods[1]),
        (4, 1, None, "none", None, None),
        (5, None, at(1, 5), "none", None, None),
    ]
    check(
        members.invoice_membership_at_purchase,
        expected,
        invoices=[
            invoice(number, customer, 1, invoice_date)
            for number, customer, invoice_date, *_ in expected * 2
        ],
        memberships=[member(1, None, *period) for period in periods],
    )


def test_cohort_spend_counts_unreturned_purchases_since_first_enrolment(check):
    enrolled = at(2, 28)
    purchases = [
        (9, enrolled - TICK, None),
        (5, enrolled, 0),
        (7, at(3, 1), None),
        (9, at(3, 1), 4),
        (-9, at(3, 1), None),
    ]
    check(
        members.enrolment_cohort_spend,
        [(FEBRUARY, False, 0, 2, 1, 5, 0.5), (FEBRUARY, False, 1, 2, 1, 7, 0.5)],
        memberships=[
            member(1, enrolled, status="C"),
            member(1, at(3, 9)),
            member(2, enrolled),
            member(3, enrolled),
        ],
        invoices=[
            invoice(number, 1, *purchase) for number, purchase in enumerate(purchases)
        ]
        * 2,
        award_tracker=[award(1, "E"), award(3, "P")],
    )
