"""Tests for streaming jobs with late data, duplicates, restarts and replayed micro-batches."""

import re
import threading
import time
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tablekeeper import session
from tablekeeper.operators import skew
from tablekeeper.plans.invoices.loading import LOADED
from tablekeeper.plans.mail.backfill import read_backfill_results, run_backfill
from tablekeeper.plans.mail.sql import DELIVERY_BACKFILL
from tablekeeper.plans.promotions.archive import HISTORY, LIVE
from tablekeeper.plans.rewards.campaign import LEDGER, PROFILES, TRACKER
from tablekeeper.plans.workbooks import loading
from tablekeeper.sources import files
from tablekeeper.sources.store import Transaction, TableStore
from tablekeeper.streaming import feeds, ingest, points, rewards
from tablekeeper.streaming.feeds import Feed
from tests.building import NOW, create_df, read_rows, workbook, write_rows
from tests.comparing import assert_matches_sql, assert_same_rows


class Inbox:
    """A streaming source folder for one table, read one file per micro-batch."""

    def __init__(self, folder: Path, table: str):
        self.folder = folder / table
        self.table = table
        self.numbers = count()
        self.folder.mkdir()
        self.feed = Feed(str(self.folder), files_per_batch=1)

    def receive(self, *batches: list) -> None:
        for rows in batches:
            write_rows(self.folder / ".arriving", self.table, rows)
            (self.folder / ".arriving").rename(
                self.folder / f"{next(self.numbers)}.parquet"
            )


@pytest.fixture
def store(spark):
    return TableStore.scratch(spark)


@pytest.fixture
def crash_and_restart(monkeypatch):
    """Run a stream three times: crash just before its first commit, crash just after it, then run to completion."""
    original_commit = Transaction.commit

    def crash(txn, after_commit):
        if after_commit:
            original_commit(txn)
        raise OSError("power cut")

    def run(start_query):
        for after_commit in (False, True):
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="power cut"
            ):
                patch.setattr(
                    Transaction,
                    "commit",
                    lambda txn, after_commit=after_commit: crash(txn, after_commit),
                )
                start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def invoice(invoice_number, customer, amount, day):
    return invoice_number, customer, Decimal(amount), day and datetime(2021, 3, day)


def count_input_rows(query) -> int:
    """Return the number of rows a query read from its source files. A row is counted each time it is read."""
    return sum(progress.numInputRows for progress in query.recentProgress)


def test_incoming_mail_is_backfilled_exactly_once(
    store, tmp_path, odd_tables, crash_and_restart
):
    inbox = Inbox(tmp_path, "mail")
    mail_rows = read_rows(odd_tables, "mail")
    inbox.receive(mail_rows[100:], mail_rows[:100])
    crash_and_restart(partial(ingest.start_mail_backfill, store, inbox.feed))
    assert_matches_sql(read_backfill_results(store), odd_tables, DELIVERY_BACKFILL)
    assert run_backfill(store).isEmpty()


def test_processing_time_trigger_routes_promotions_as_they_arrive(
    spark, store, tmp_path
):
    inbox = Inbox(tmp_path, LIVE)
    retired_df = create_df(spark, "promotion_code string", [("A",), ("A",), (None,)])
    query = ingest.start_promo_routing(
        store, Feed(str(inbox.folder), interval="100 milliseconds"), retired_df
    )
    for version, rows in enumerate([[(1, "A"), (2, "a")], [(3, None), (4, "A")]]):
        inbox.receive(rows)
        deadline = time.monotonic() + 60
        while store.snapshot().version == version and time.monotonic() < deadline:
            query.processAllAvailable()
    query.stop()
    for table, expected in {HISTORY: [(1,), (4,)], LIVE: [(2,), (3,)]}.items():
        assert_same_rows(store.read(table).select("transaction_number"), expected)


def test_stream_can_be_stopped_mid_write(store, tmp_path):
    def write_batch(batch_df, txn, delay_ms=0):
        sleep_expr = (
            f"java_method('java.lang.Thread', 'sleep', id * {delay_ms}) AS paused"
        )
        txn.append("copy", batch_df.selectExpr("id", sleep_expr))
        write_started.set()

    inbox = Inbox(tmp_path, "mail")
    write_started = threading.Event()
    inbox.receive([(1,)])
    start_query = partial(
        feeds.start, store, "copy", inbox.feed, inbox.feed.rows(store.spark, "mail")
    )
    query = start_query(partial(write_batch, delay_ms=20_000))
    assert write_started.wait(60)
    time.sleep(2)
    query.stop()
    assert not query.isActive and not store.snapshot().has("copy")

    start_query(write_batch).awaitTermination()
    assert store.read("copy").count() == 1


def test_invoice_dedup_drops_late_duplicates_and_keeps_null_dates(
    store, tmp_path, crash_and_restart
):
    inbox = Inbox(tmp_path, "invoices")
    old = invoice(1, 1, 1, 1)
    undated = invoice(2, None, 1, None)
    new = invoice(4, 1, 1, 30)
    late = invoice(3, 1, 1, 1)
    inbox.receive([old, old, undated], [new], [], [late, undated, old])
    crash_and_restart(partial(ingest.start_invoice_dedup, store, inbox.feed))
    assert_same_rows(
        store.read(LOADED).drop("so_number", "rma_number", "invoice_day"),
        [old, undated, new, late],
    )


def test_each_workbook_is_logged_once_even_if_empty_or_hidden(
    store, tmp_path, crash_and_restart
):
    start_query = partial(
        ingest.start_workbook_ingest, store, Feed(str(tmp_path), files_per_batch=2)
    )
    (tmp_path / "a 1.xlsx").write_bytes(workbook([["n"], [1], [2]], []))
    (tmp_path / "empty 1.xlsx").write_bytes(b"")
    start_query().awaitTermination()
    (tmp_path / "_march").mkdir()
    new_paths = ["empty+2.xlsx", "_b.xlsx", "_march/.c.xlsx"]
    for path in new_paths:
        (tmp_path / path).write_bytes(b"")
    crash_and_restart(start_query)
    start_query().awaitTermination()
    unreadable = [
        (path, "unreadable", None, None, 0) for path in ("empty 1.xlsx", *new_paths)
    ]
    assert_same_rows(
        store.read(loading.LOG), [("a 1.xlsx", "loaded", 2, "tab0", 2), *unreadable]
    )
    assert_same_rows(
        store.read(loading.ROWS).select("path", "row_index"),
        [("a 1.xlsx", 2), ("a 1.xlsx", 3)],
    )


def test_point_totals_count_replayed_batch_once(store, tmp_path, crash_and_restart):
    inbox = Inbox(tmp_path, LEDGER)
    order = {
        "transaction_number": 1,
        "customer_number": 7,
        "init_points": 100,
        "event_type": "Order",
    }
    inbox.receive([(9, None, 7, -30), (8, None, 6, None)], [order])
    crash_and_restart(partial(points.start_point_totals, store, inbox.feed))
    assert_same_rows(
        store.read(points.TOTALS),
        [(7, None, 2, 100, 30, 70, 9, None), (6, None, 1, 0, 0, 0, 8, None)],
    )


def test_late_invoice_or_ledger_entry_updates_match(store, tmp_path, crash_and_restart):
    def make_ledger_entry(number, invoice_number, event="Order"):
        return {
            "transaction_number": number,
            "invoice_number": invoice_number,
            "init_points": 10,
            "event_type": event,
        }

    invoice_inbox = Inbox(tmp_path, "invoices")
    ledger_inbox = Inbox(tmp_path, LEDGER)
    start_query = partial(
        points.start_invoice_matching, store, invoice_inbox.feed, ledger_inbox.feed
    )
    invoice_inbox.receive([invoice(1, 1, 5, 1)])
    ledger_inbox.receive(
        [
            make_ledger_entry(1, 2),
            make_ledger_entry(2, 1, "Return"),
            make_ledger_entry(3, None),
        ]
    )
    start_query().awaitTermination()
    assert_same_rows(
        store.read(points.MATCHES),
        [(1, "no_points", 5, 0, 0), (2, "no_invoice", None, 1, 10)],
    )

    invoice_inbox.receive([invoice(1, 1, 5, 1), invoice(2, 1, 6, 1)])
    ledger_inbox.receive([make_ledger_entry(4, 1), make_ledger_entry(5, 1)])
    crash_and_restart(start_query)
    assert_same_rows(
        store.read(points.MATCHES), [(1, "matched", 5, 2, 20), (2, "matched", 6, 1, 10)]
    )


def test_late_credit_note_clears_window_threshold_flag(
    store_of, tmp_path, crash_and_restart
):
    store = store_of(contacts=[(1, 10), (1, 10), (2, 10), (2, None)])
    inbox = Inbox(tmp_path, "invoices")
    inbox.receive(
        [invoice(5, 1, 600, 10)], [invoice(5, 1, 600, 10), invoice(4, 2, -100, 9)]
    )
    crash_and_restart(partial(rewards.start_spend_windows, store, inbox.feed))
    windows = [(8, -100, 1, 4, False), (9, 500, 2, 4, False), (10, 600, 1, 5, True)]
    assert_same_rows(
        store.read(rewards.WINDOWS),
        [(10, date(2021, 3, day), *totals) for day, *totals in windows],
    )


@pytest.mark.parametrize("large", [False, True])
def test_spend_windows_read_each_batch_once_regardless_of_contents(
    store_of, tmp_path, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    store = store_of(
        contacts=[(1, 10), (1, 10), (1, 11), (2, 10), (3, None), (None, 10)]
    )
    first = invoice(5, 1, 600, 10)
    lower_id = invoice(4, 2, 1, 11)
    credit = invoice(6, 1, -600, 10)
    incomplete = [
        invoice(None, 1, 9, 10),
        invoice(7, None, 9, 10),
        (8, 1, None, NOW),
        invoice(9, 1, 9, None),
    ]
    same_id = invoice(5, 2, 70, 10)
    batches = [
        [],
        [first, first, *incomplete],
        [first, same_id, lower_id, invoice(10, 3, 9, 10)],
        [first],
        [credit],
    ]
    inbox = Inbox(tmp_path, "invoices")
    inbox.receive(*batches)
    query = rewards.start_spend_windows(store, inbox.feed)
    query.awaitTermination()
    windows = [
        (10, 9, 0, 2, 5),
        (10, 10, 1, 3, 4),
        (10, 11, 1, 1, 4),
        (11, 9, 0, 2, 5),
        (11, 10, 0, 2, 5),
    ]
    assert_same_rows(
        store.read(rewards.WINDOWS),
        [
            (merchant, date(2021, 3, day), *totals, False)
            for merchant, day, *totals in windows
        ],
    )
    assert count_input_rows(query) == sum(map(len, batches))
    assert store.spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_small_spend_batch_writes_one_file_and_shuffles_only_affected_windows(
    store_of, tmp_path, monkeypatch
):
    def capture_plan(store, table, df, split_by=None):
        plans[table] = df._jdf.queryExecution().executedPlan().toString()
        return original_stage(store, table, df, split_by)

    store = store_of(contacts=[(1, 10)])
    inbox = Inbox(tmp_path, "invoices")
    plans, original_stage = {}, TableStore.stage
    monkeypatch.setattr(TableStore, "stage", capture_plan)
    inbox.receive(
        [invoice(0, 1, 1, 1)], [invoice(day, 1, 1, day) for day in range(1, 30)]
    )
    rewards.start_spend_windows(store, inbox.feed).awaitTermination()
    assert len(store.read(rewards.COUNTED).inputFiles()) == 2
    assert re.search(
        "BroadcastHashJoin .*window_start.* LeftSemi", plans[rewards.WINDOWS]
    )


def test_late_invoice_moves_award_to_earlier_date(
    store_of, tmp_path, crash_and_restart
):
    signup_date = datetime(2021, 3, 2)
    store = store_of(
        customers=[(1, signup_date)],
        memberships=[(1, "A", "USB", signup_date)],
        contacts=[(1, 10), (2, 10)],
    )
    inbox = Inbox(tmp_path, "invoices")
    start_query = partial(rewards.start_qualification, store, inbox.feed)
    inbox.receive(
        [
            invoice(1, 1, 900, 1),
            invoice(2, 1, 500, 5),
            invoice(3, 2, 50, 9),
            invoice(4, 2, 70, 12),
        ]
    )
    start_query().awaitTermination()
    assert_same_rows(
        store.read(rewards.AWARDS), [(10, 3, 2, datetime(2021, 3, 9), 550)]
    )

    inbox.receive([invoice(2, 1, 500, 5), invoice(5, 2, 1, 3), invoice(6, 2, -9, 3)])
    crash_and_restart(start_query)
    assert_same_rows(
        store.read(rewards.AWARDS), [(10, 2, 1, datetime(2021, 3, 5), 501)]
    )
    assert len(store.read(rewards.PROGRESS).first().counted) == 2


def test_qualification_reads_each_batch_once_and_measures_window_skew_once(
    store_of, tmp_path, as_if_large, monkeypatch
):
    signup_date = datetime(2021, 3, 2)
    measured_columns = []
    measure_skew = skew.measure_skew
    store = store_of(
        customers=[(1, signup_date), (None, signup_date)],
        memberships=[(1, "A", "USB", signup_date), (None, "A", "USB", signup_date)],
        contacts=[
            (2, None),
            (None, 10),
            (None, 99),
            *[(1, merchant) for merchant in range(10, 20)] * 2,
        ],
    )
    monkeypatch.setattr(
        skew,
        "measure_skew",
        lambda df, key: measured_columns.append(df.columns) or measure_skew(df, key),
    )
    first = invoice(1, 1, 300, 5)
    second = invoice(2, 1, 201, 6)
    incomplete = [
        invoice(7, None, 900, 5),
        (8, 1, None, signup_date),
        invoice(9, 1, 900, None),
    ]
    batches = [
        [],
        [first, first, *incomplete],
        [first, second, invoice(None, 1, 1, 4), invoice(3, 2, 900, 5)],
    ]
    inbox = Inbox(tmp_path, "invoices")
    inbox.receive(*batches)
    query = rewards.start_qualification(store, inbox.feed)
    query.awaitTermination()
    assert_same_rows(
        store.read(rewards.AWARDS),
        [(merchant, 2, 1, second[3], 502) for merchant in range(10, 20)],
    )
    assert count_input_rows(query) <= sum(map(len, batches))
    assert sum("until" in columns for columns in measured_columns) == 1
    assert store.spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_grant_stream_skips_customers_with_pending_grant(
    store_of, tmp_path, crash_and_restart
):
    pending_grant = {
        "transaction_number": 5,
        "customer_number": 3,
        "event_type": "CourtesyPoint",
        "country_code": "USB",
        "status": "P",
    }
    store = store_of(
        point_ledger=[pending_grant],
        point_profiles=[(1, "USB", 1, 40), (1, "CAN", 1, 7)],
    )
    inbox = Inbox(tmp_path, TRACKER)
    inbox.receive(
        [(1,), (1,), (3,)], [(2,), (1,), {"customer_number": 4, "point_status": "A"}]
    )
    crash_and_restart(
        partial(rewards.start_granting, store, inbox.feed, clock=lambda: NOW)
    )
    assert_same_rows(
        rewards.build_grant_report(store.snapshot()),
        [(1, True, 1, 2540), (2, True, 1, 2500), (3, False, 1, None)],
    )
    assert_same_rows(
        store.read(LEDGER).select("transaction_number"), [(5,), (6,), (7,)]
    )
    assert store.read(PROFILES).count() == 3


def test_long_grant_stream_cleans_up_intermediates_and_avoids_ledger_and_log_scans(
    store_of, tmp_path, monkeypatch
):
    store = store_of(point_ledger=[(5, None, 99)])
    inbox = Inbox(tmp_path, TRACKER)
    tables_read = set()
    start_query = partial(rewards.start_granting, awards=inbox.feed, clock=lambda: NOW)
    shared_path = tmp_path / "shared"
    original_read = Transaction.read
    monkeypatch.setattr(session, "shared_folder", lambda spark: str(shared_path))
    inbox.receive([(0,)])
    start_query(store).awaitTermination()
    inbox.receive(*([(customer,), (customer + 1,)] for customer in range(30)))
    with monkeypatch.context() as patch:
        patch.delattr(files, "matching")
        patch.setattr(
            Transaction,
            "read",
            lambda txn, table: tables_read.add(table) or original_read(txn, table),
        )
        start_query(TableStore(store.spark, store.root)).awaitTermination()
    assert tables_read == {PROFILES} and not list(shared_path.iterdir())

    with store.change("activation by another job") as txn:
        txn.replace(LEDGER, txn.read(LEDGER).replace("P", "A", "status"))
    inbox.receive([(3,)])
    start_query(store).awaitTermination()
    expected = [(5, 99), *((6 + customer, customer) for customer in range(31)), (37, 3)]
    assert_same_rows(
        store.read(LEDGER).select("transaction_number", "customer_number"), expected
    )
