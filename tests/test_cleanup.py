"""Tests for deduplicating awards per merchant, with hand-computed expected results."""

from tablekeeper.plans.rewards.audits import find_duplicate_awards
from tablekeeper.plans.rewards.campaign import TARGET_TABLES, LEDGER, PROFILES, TRACKER
from tablekeeper.plans.rewards.cleanup import REFUSALS, REMOVED, run_duplicate_cleanup
from tablekeeper.sources.store import TableStore
from tests.building import NOW
from tests.comparing import assert_same_rows
from tests.test_incremental import (
    get_rewritten_files,
    make_settled_shop,
    make_sharded_store,
)
from tests.test_rewards import CAMPAIGN, awarded


def award(customer, merchant_id, status=None, transaction_number=None, invoice=None):
    return awarded(
        customer,
        merchant_id=merchant_id,
        point_status=status,
        point_trans_no=transaction_number,
        qualify_invoice_number=invoice,
    )


def make_bonus_row(
    customer,
    transaction_number,
    status,
    remaining_points=2500,
    event_type=CAMPAIGN.event_type,
):
    return awarded(
        customer,
        transaction_number=transaction_number,
        status=status,
        left_points=remaining_points,
        event_type=event_type,
    )


def test_cleanup_keeps_highest_priority_award_per_merchant(store_of):
    retained_awards = [
        award(1, 10, "A", invoice=9),
        award(1, 20, "E"),
        award(2, 30, "x", invoice=1),
        award(1, 40, invoice=5),
    ]
    duplicate_awards = [
        award(2, 10, "P", invoice=1),
        award(2, 20, invoice=1),
        award(1, 30),
        award(2, 40, invoice=5),
        retained_awards[0],
    ]
    store = store_of(
        award_tracker=duplicate_awards + retained_awards + [award(3, None)] * 2
    )
    expected_summary = [(1, 2, 0, 0, 0, None, None), (2, 3, 0, 0, 0, None, None)]
    assert_same_rows(run_duplicate_cleanup(store, CAMPAIGN, NOW), expected_summary)
    assert_same_rows(
        store.read(TRACKER),
        store_of(award_tracker=retained_awards + [award(3, None)] * 2).read(TRACKER),
    )
    assert_same_rows(
        store.read(REMOVED).drop("copies", "as_of"),
        store_of(award_tracker=duplicate_awards).read(TRACKER),
    )


def test_cleanup_reverses_points_and_records_rejected_debits(store_of):
    transactions_by_customer = {
        1: [11, 11, 12, 13],
        2: [21, 22],
        3: [31],
        4: [41, 42, 43, 44, 11],
        5: [51],
    }
    duplicate_awards = [
        award(customer, 7, "P", transaction)
        for customer, transactions in transactions_by_customer.items()
        for transaction in transactions
    ]
    ledger = [
        make_bonus_row(1, 11, "P"),
        make_bonus_row(1, 12, "P", 100),
        make_bonus_row(1, 13, "A", 70),
        make_bonus_row(2, 21, "P"),
        make_bonus_row(2, 22, "A"),
    ]
    ledger += [make_bonus_row(3, 31, "A"), make_bonus_row(5, 51, "P")]
    ledger += [
        make_bonus_row(4, 41, "P"),
        make_bonus_row(4, 42, "P", 0),
        make_bonus_row(4, 43, "P", event_type="Order"),
        make_bonus_row(4, 44, "p"),
    ]
    store = store_of(
        award_tracker=[award(9, 7, "A"), *duplicate_awards, award(4, None, "P", 41)],
        point_ledger=ledger,
        point_profiles=[
            (1, "USB", 0, 2600, 99),
            (2, "USB", 0, 2499, 2500),
            (3, "CAN", 0, 9999, 9999),
            (5, "USB"),
        ],
    )
    assert_same_rows(
        run_duplicate_cleanup(store, CAMPAIGN, NOW),
        [
            (1, 4, 3, 2600, 70, 0, 29),
            (2, 2, 2, 2500, 2500, 2499, 0),
            (3, 1, 1, 0, 2500, None, None),
            (4, 5, 0, 0, 0, None, None),
            (5, 1, 1, 2500, 0, None, None),
        ],
    )
    audit_columns = "last_edit_date", "last_edit_user"
    ledger, profiles = (
        store.read(table).dropna(subset=audit_columns) for table in (LEDGER, PROFILES)
    )
    zeroed_entries = [
        (11, "P"),
        (12, "P"),
        (13, "A"),
        (21, "P"),
        (22, "A"),
        (31, "A"),
        (51, "P"),
    ]
    assert_same_rows(
        ledger.select("transaction_number", "status", "left_points", *audit_columns),
        [(*entry, 0, NOW, "Cleanup") for entry in zeroed_entries],
    )
    assert_same_rows(
        profiles.select("customer_number", "pending_points", "active_points"),
        [(1, 0, 29), (2, 2499, 0)],
    )
    assert_same_rows(
        store.read(REFUSALS),
        [
            (2, "pending", 2500, 2499, "short_balance", NOW),
            (3, "active", 2500, None, "no_profile", NOW),
            (5, "pending", 2500, None, "short_balance", NOW),
        ],
    )


def test_cleanup_removes_all_duplicates_and_is_idempotent(spark, odd_tables):
    store = TableStore.scratch(spark, odd_tables)
    assert not run_duplicate_cleanup(store, CAMPAIGN, NOW).isEmpty()
    cleaned_snapshot = store.snapshot()
    assert find_duplicate_awards(
        *cleaned_snapshot.read_all(TRACKER, LEDGER), CAMPAIGN
    ).isEmpty()
    assert (
        run_duplicate_cleanup(store, CAMPAIGN, NOW).isEmpty()
        and store.snapshot().version == cleaned_snapshot.version
    )


def test_cleanup_rewrites_only_files_with_duplicate_awards(
    spark, tmp_path, as_if_large
):
    shop = make_settled_shop(50)
    shop.rows[TRACKER][27] |= {"merchant_id": 21}
    shop.rows[LEDGER][27] |= {"event_type": CAMPAIGN.event_type}
    store = make_sharded_store(spark, tmp_path, shop.rows)
    assert_same_rows(
        run_duplicate_cleanup(store, CAMPAIGN, NOW), [(27, 1, 1, 0, 2500, 0, 0)]
    )
    assert get_rewritten_files(store) == dict.fromkeys(TARGET_TABLES, {2})
    assert [store.read(table).count() for table in TARGET_TABLES] == [49, 50, 50]
