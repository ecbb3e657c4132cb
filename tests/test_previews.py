"""What each step of the nightly jobs finds, on tables small enough to work through by hand."""

import json
from datetime import datetime, timedelta
from decimal import Decimal

from tablekeeper.plans.invoices.queries import kept_purchases
from tablekeeper.plans.mail import queries as mail
from tablekeeper.plans.members.queries import current_memberships, programme_memberships
from tablekeeper.plans.promotions.archive import ArchiveLimits
from tablekeeper.plans.promotions.queries import archive_candidates, archive_schedule
from tablekeeper.plans.rewards import previews
from tablekeeper.plans.rewards.campaign import LEDGER, PROFILES, TRACKER
from tests.building import NOW, TODAY, delivery
from tests.comparing import assert_same_rows, run_subtests
from tests.test_rewards import MARCH_1, CAMPAIGN, YESTERDAY, Cases, awarded

TICK = timedelta(microseconds=1)


def assert_previews(spark, subtests, folder, expected):
    """``expected`` gives for each query some of its columns and their rows."""

    def check(query, columns, rows):
        assert_same_rows(query(spark, folder).select(*columns.split()), rows)

    run_subtests(
        subtests,
        check,
        {query.__name__: (query, *shown) for query, shown in expected.items()},
    )


def test_from_new_accounts_to_new_awards(spark, subtests, tables):
    begin, cases = CAMPAIGN.begin, Cases()
    cases.member(1, 10).contact(1, 10).contact(1, 20).contact(7, 10).buys(7, 450).buys(
        1, 100
    )
    cases.member(2, 20, joined=begin).buys(2, 999, YESTERDAY - TICK)
    cases.member(3, 30, joined=begin - TICK).buys(3, "500.01", rma=4)
    cases.rows["memberships"] += [
        (1, "A", "USB", datetime(2021, 3, 2)),
        (3, "I", "USB"),
        (3, "A", "usb"),
    ]
    cases.rows["invoices"].append(cases.rows["invoices"][1])
    cases.rows[TRACKER].append((2, 99))
    # Two memberships and two contact rows make four sign-ups for merchant 10, and so sixteen tracker rows.
    appended = [
        (7, 10, enrolled, 0, "USB", NOW, "B2B Courtesyjob")
        for enrolled in (MARCH_1, datetime(2021, 3, 2))
    ] * 8
    customer = "customer_number"
    assert_previews(
        spark,
        subtests,
        tables(**cases.rows),
        {
            previews.campaign_accounts: (
                f"{customer} entered_date",
                [(1, MARCH_1), (2, begin)],
            ),
            programme_memberships: (customer, [(1,), (1,), (2,), (3,)]),
            current_memberships: (customer, [(1,), (2,), (3,)]),
            previews.merchant_sign_ups: (
                f"{customer} merchant_id enrolled_date",
                [(1, 10, MARCH_1), (1, 20, MARCH_1), (2, 20, begin)],
            ),
            previews.untracked_sign_ups: (f"{customer} enrolled_date", [(1, MARCH_1)]),
            previews.participating_contacts: (
                f"merchant_id {customer} since",
                [(10, 1, MARCH_1), (10, 7, MARCH_1), (20, 1, begin), (20, 2, begin)],
            ),
            previews.invoices_of_the_run: (
                "qualify_invoice_number copies",
                [(0, 1), (1, 2), (3, 1)],
            ),
            kept_purchases: ("invoice_number", [(0,), (1,), (2,)]),
            previews.big_spenders: (
                f"merchant_id {customer} qualify_invoice_number spend",
                [(10, 7, 0, 550), (30, 3, 3, Decimal("500.01"))],
            ),
            previews.contenders: (
                "merchant_id since spend short_of",
                [(10, MARCH_1, 550, 0), (20, MARCH_1, 100, 400)],
            ),
            previews.tracker_after_qualification: (
                f"{customer} merchant_id enrolled_date qualify_invoice_number country_code in_date in_user",
                [(2, 99, None, None, None, None, None), *appended],
            ),
        },
    )


def test_from_stored_awards_to_their_settlement(spark, subtests, tables):
    def pending(customer, due, **columns):
        return awarded(
            customer,
            point_status="P",
            active_date=due,
            point_trans_no=customer,
            **columns,
        )

    cases = Cases().member(1).buys(1, 5).member(2).buys(2, 5, rma=1)
    cases.rows[TRACKER] += [
        pending(1, TODAY, memo="m"),
        *[pending(2, TODAY)] * 2,
        pending(3, TODAY - timedelta(2)),
    ]
    cases.rows[TRACKER] += [
        awarded(own, qualify_invoice_number=number)
        for own, number in ((1, 3), (4, None), (4, 8))
    ]
    cases.rows[LEDGER].append(
        awarded(1, transaction_number=1, status="P", event_type=CAMPAIGN.event_type)
    )
    cases.rows[PROFILES] += [
        awarded(customer, pending_points=2500) for customer in (1, 2)
    ]
    revoked = ";Cust Not Qualify;Point Transaction update fail"
    assert_previews(
        spark,
        subtests,
        tables(**cases.rows),
        {
            previews.awards_waiting_for_points: (
                "customer_number qualify_invoice_number",
                [(4, 8)],
            ),
            previews.ledger_after_grants: (
                "transaction_number customer_number invoice_number left_points item_number so_date",
                [(1, 1, None, None, None, None), (2, 4, 8, 2500, "", NOW)],
            ),
            previews.pending_awards_by_wait: ("days_to_wait awards", [(0, 3), (-2, 1)]),
            previews.awards_due: ("customer_number", [(1,), (2,), (2,)]),
            previews.eligibility_of_due: (
                "customer_number due_awards valid_member kept_invoice eligible",
                [(1, 1, True, True, True), (2, 2, True, False, False)],
            ),
            previews.settlement_outcomes: (
                "ledger_updated profile_updated message awards",
                [
                    (True, True, ";Actived", 1),
                    (False, True, revoked, 1),
                    (False, False, f"{revoked};Pr", 1),
                ],
            ),
            previews.tracker_after_settlement: (
                "customer_number point_status memo last_edit_date",
                [
                    (1, "A", "m;Actived", NOW),
                    *[(2, "E", None, NOW)] * 2,
                    (3, "P", None, None),
                ]
                + [(customer, None, None, None) for customer in (1, 4, 4)],
            ),
        },
    )


def test_from_variables_to_delivery_times(spark, subtests, tables):
    name, label = "#DV_DeliveryDate#", "Delivery Date: "
    pairs = [
        delivery("3/4/2021 3:15 PM", name.lower()),
        {"Name": "other"},
        {"Name": name, "Value": "short"},
    ]
    mails = [
        (1, json.dumps(pairs)),
        (2, json.dumps([delivery("soon")]), NOW),
        (3, None),
    ]
    dated = f"{label}3/4/2021 3:15 PM"
    assert_previews(
        spark,
        subtests,
        tables(mail=mails),
        {
            mail.variable_lists: (
                "id names texts",
                [
                    (1, [name.lower(), "other", name], [dated, None, "short"]),
                    (2, [name], [f"{label}soon"]),
                ]
                + [(3, None, None)],
            ),
            mail.delivery_values: (
                "id occurrence value",
                [(1, 0, dated), (1, 1, "short"), (2, 0, f"{label}soon")],
            ),
            mail.delivery_labels: (
                "label uses highest_text",
                [(label, 2, "soon"), (None, 1, None)],
            ),
            mail.delivery_readings: (
                "id occurrence date_text read_as",
                [
                    (1, 0, "3/4/2021 3:15 PM", "2021-03-04 15:15:00"),
                    (1, 1, None, None),
                    (2, 0, "soon", None),
                ],
            ),
        },
    )


def test_from_retired_codes_to_runs_and_batches(spark, tables):
    live = [(number, "A") for number in (9, 7, 5, 3, 1)] + [(2, "a"), (4, None)]
    folder = tables(promo_items=live, retired_codes=[("A",), ("A",), (None,)])
    assert_same_rows(
        archive_candidates(spark, folder).select(
            "transaction_number", "promotion_code"
        ),
        live[:5],
    )
    planned = archive_schedule(spark, folder, ArchiveLimits(batch_size=2, cap=3))
    expected = [(1, 1, 1), (3, 1, 1), (5, 1, 2), (7, 1, 2), (9, 2, 1)]
    assert_same_rows(
        planned.select("transaction_number", "run_no", "batch_no"), expected
    )
