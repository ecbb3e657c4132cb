"""Compare set-based settlement and replay with Python reference implementations that loop over awards or days."""

from datetime import date, datetime, time, timedelta

import pytest

from tablekeeper.plans.rewards.campaign import TARGET_TABLES, SOURCE_TABLES, Campaign
from tablekeeper.plans.rewards.replay import run_replay
from tablekeeper.plans.rewards.settle import run_settlement
from tablekeeper.sources.store import TableStore
from tests.building import NOW, TODAY, generate_skewed_shop, read_rows
from tests.comparing import assert_same_rows

CAMPAIGN = Campaign()


def filter_programme_memberships(memberships):
    return [
        row
        for row in memberships
        if (row["status"], row["country_code"]) == ("A", "USB")
    ]


def between(value, low, high):
    return None not in (value, low, high) and low <= value <= high


def settle_overdue(tracker, ledger, profiles, memberships, invoices):
    """Update tracker, ledger and profiles in place. Return the number of awards missing a ledger or profile match."""
    purchasers = {row["customer_number"] for row in invoices if not row["rma_number"]}
    overdue = [
        row
        for row in tracker
        if row["point_status"] == "P" and (row["active_date"] or TODAY) < TODAY
    ]
    overdue.sort(
        key=lambda row: [
            (value is None, value)
            for value in (row["active_date"], row["point_trans_no"], *row.values())
        ]
    )
    unmatched_count = 0
    for award in overdue:
        account, now = (award["customer_number"], "USB"), datetime.combine(
            award["active_date"], NOW.time()
        )
        entries, balances, periods = (
            [
                row
                for row in rows
                if (row["customer_number"], row["country_code"]) == account
            ]
            for rows in (ledger, profiles, filter_programme_memberships(memberships))
        )
        matched_entries = [
            row
            for row in entries
            if row["transaction_number"] == award["point_trans_no"]
        ]
        balances = [row for row in balances if (row["pending_points"] or 0) >= 2500]
        if account[0] in purchasers and any(
            between(now, row["start_date"], row["expiration_date"]) for row in periods
        ):
            matched_entries = [row for row in matched_entries if row["status"] == "P"]
            balances = [row for row in balances if (row["active_points"] or 0) >= 0]
            available_points = sum(
                max(row["left_points"] or 0, 0)
                for row in entries
                if row["status"] == "A"
            )
            updates = {"status": "A", "available_balance": available_points + 2500}
            note = ";Active Courtesy Points"
            for row in balances:
                row.update(
                    active_points=(row["active_points"] or 0) + 2500,
                    points_last_expire_date=now + timedelta(120),
                )
            message = ";Point Transaction update fail;" * (
                not matched_entries
            ) + ";Profile data error" * (not balances)
        else:
            updates = {"left_points": 0}
            note = ";Cust Not Qualify"
            message = (
                note
                + ";Point Transaction update fail" * (not matched_entries)
                + ";Profile data erro" * (not balances)
            )[:50]

        audit_fields = {"last_edit_date": now, "last_edit_user": "Courtesyjob"}
        for row in matched_entries:
            row.update(
                updates | audit_fields,
                memo=row["memo"] and row["memo"] + note,
                last_edit_user="B2B Courtesyjob",
            )
        for row in balances:
            row.update(audit_fields, pending_points=row["pending_points"] - 2500)
        if award["country_code"] == "USB":
            memo = award["memo"] and award["memo"] + (message or ";Actived")
            award.update(audit_fields, point_status="E" if message else "A", memo=memo)
        unmatched_count += not (matched_entries and balances)
    return unmatched_count


@pytest.mark.parametrize("seed, large", [(2, False), (3, True)])
def test_overdue_settlement_matches_row_by_row_reference(
    store_of, request, seed, large
):
    if large:
        request.getfixturevalue("as_if_large")
    rows = generate_skewed_shop(seed)
    # Customer 999 has membership gaps, so activations and revocations update the same ledger rows.
    account = {"customer_number": 999, "country_code": "USB", "memo": "memo"}
    rows["memberships"].append(
        (999, "A", "USB", None, NOW - timedelta(11), NOW - timedelta(9))
    )
    rows["memberships"].append(
        (999, "A", "USB", None, NOW - timedelta(2), NOW - timedelta(2))
    )
    rows["invoices"].append((9999, 999))
    rows["point_profiles"].append((999, "USB", None, 12_000))
    for number, status, days_overdue in [
        (9001, "P", (20, 10, 10, 5)),
        (9002, "P", (9, 5)),
        (9003, "A", (5,)),
        (9004, "P", (2,)),
    ]:
        rows["point_ledger"].append(
            account
            | {"transaction_number": number, "status": status, "left_points": number}
        )
        award = account | {"point_status": "P", "point_trans_no": number}
        rows["award_tracker"] += [
            award | {"active_date": TODAY - timedelta(days)} for days in days_overdue
        ]
    store = store_of(**rows)
    reference_tables = [
        read_rows(store.source.removeprefix("file:"), table)
        for table in (*TARGET_TABLES, "memberships", "invoices")
    ]
    unmatched_count = settle_overdue(*reference_tables)
    memos = "|".join(row["memo"] or "" for row in reference_tables[1])
    assert "Qualify;Active" in memos and "Points;Cust" in memos

    run_settlement(store, CAMPAIGN, NOW, "overdue")
    for table, expected in zip(TARGET_TABLES, reference_tables):
        assert_same_rows(store.read(table), [tuple(row.values()) for row in expected])
    assert store.read("settlement_misses").count() == unmatched_count


def replay(customers, memberships, contacts, invoices):
    signups = {
        row["customer_number"]
        for row in customers
        if between(row["entered_date"], CAMPAIGN.begin, CAMPAIGN.end)
    }
    customers_by_merchant = {}
    for row in contacts:
        if row["merchant_id"] is not None:
            customers_by_merchant.setdefault(row["merchant_id"], set()).add(
                row["customer_number"]
            )
    awards = {}
    for day in (
        CAMPAIGN.begin + timedelta(days)
        for days in range((NOW - CAMPAIGN.begin).days + 1)
    ):
        now, awarded_customers = day.replace(hour=6), {
            award[2] for award in awards.values()
        }
        bounds = max(CAMPAIGN.begin, day - timedelta(30)), min(CAMPAIGN.end, now)
        enrolled = {
            row["customer_number"]
            for row in filter_programme_memberships(memberships)
            if between(row["enrolled_date"], *bounds)
        }
        window_invoices = {
            (row["invoice_number"], row["customer_number"], row["invoice_amount"] or 0)
            for row in invoices
            if between(row["invoice_date"], day - timedelta(1), now)
        }
        for merchant, merchant_customers in customers_by_merchant.items():
            if (
                merchant not in awards
                and merchant_customers & enrolled & signups - awarded_customers
            ):
                merchant_invoices = sorted(
                    invoice
                    for invoice in window_invoices
                    if invoice[1] in merchant_customers
                )
                if (spend := sum(invoice[2] for invoice in merchant_invoices)) > 500:
                    awards[merchant] = (
                        merchant,
                        day.date(),
                        merchant_invoices[0][1],
                        merchant_invoices[0][0],
                        spend,
                    )
    return awards.values()


def test_replay_matches_day_by_day_reference(spark, data):
    folder = data / "sf0.01"
    actual_df = run_replay(
        TableStore.scratch(spark, str(folder)),
        CAMPAIGN,
        CAMPAIGN.begin.date(),
        TODAY,
        time(6),
    )
    assert_same_rows(
        actual_df, replay(*(read_rows(folder, table) for table in SOURCE_TABLES))
    )


def test_interrupted_replay_resumes_from_last_committed_day(
    spark, odd_tables, as_if_large
):
    store = TableStore.scratch(spark, odd_tables)
    initial_files = set(
        run_replay(
            store, CAMPAIGN, CAMPAIGN.begin.date(), date(2021, 2, 24), time(6)
        ).inputFiles()
    )
    actual_df = run_replay(store, CAMPAIGN, CAMPAIGN.begin.date(), TODAY, time(6))
    assert_same_rows(
        actual_df, replay(*(read_rows(odd_tables, table) for table in SOURCE_TABLES))
    )
    assert initial_files < set(actual_df.inputFiles()) and all(
        "/run_date=" in file for file in initial_files
    )
