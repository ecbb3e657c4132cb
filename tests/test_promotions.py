"""Tests for the live and history tables written by the promotion jobs."""

from datetime import datetime
from pathlib import Path

import pytest

from tablekeeper.plans.operations.housekeeping import find_unreferenced_folders
from tablekeeper.plans.promotions import history
from tablekeeper.plans.promotions.archive import (
    HISTORY,
    LIVE,
    ArchiveLimits,
    ArchiveRun,
    run_archive,
    run_drain,
)
from tablekeeper.plans.promotions.queries import promo_archive_candidate_count
from tablekeeper.sources.store import Transaction, JobFailed, TableStore
from tests.comparing import assert_same_rows

TWO_BATCH_LIMITS = ArchiveLimits(batch_size=2, cap=3)


@pytest.fixture
def store(store_of):
    return store_of(
        promo_items=[
            (7, "A"),
            (1, "A"),
            (2, "A"),
            (3, "a"),
            (4, None),
            (5, "A"),
            (6, "A"),
        ],
        promo_items_history=[(1, "A")],
        retired_codes=[("A",), ("A",), (None,)],
    )


def numbers(store):
    return [
        sorted(row.transaction_number for row in df.collect())
        for df in store.snapshot().read_all(LIVE, HISTORY)
    ]


def test_archive_rounds_cap_up_to_full_batches_and_defers_remaining_rows(
    store, as_if_large
):
    run = run_archive(store, TWO_BATCH_LIMITS)
    assert_same_rows(
        run.moved.select("transaction_number", "batch_no"),
        [(1, 1), (2, 1), (5, 2), (6, 2)],
    )
    assert numbers(store) == [[3, 4, 7], [1, 1, 2, 5, 6]]
    assert [run_archive(store, TWO_BATCH_LIMITS).candidates for _ in range(2)] == [1, 0]
    assert numbers(store) == [[3, 4], [1, 1, 2, 5, 6, 7]]
    assert store.snapshot().version == 2


def test_uncommitted_archive_is_invisible_and_retry_adds_no_duplicates(store):
    before = numbers(store)
    ArchiveRun(store.begin(), TWO_BATCH_LIMITS).write_history()
    assert numbers(store) == before
    run_archive(store, TWO_BATCH_LIMITS)
    assert numbers(store) == [[3, 4, 7], [1, 1, 2, 5, 6]]


def test_archive_rejects_schema_mismatch(store):
    with store.change("narrowing") as txn:
        txn.replace(HISTORY, txn.read(HISTORY).drop("payload"))
    with pytest.raises(JobFailed, match="promotion archive failed.*payload is missing"):
        run_archive(store)


def test_drain_commits_each_run_and_logs_each_batch(store):
    expected_log = [(1, 1, 2, 1, 2, 3, 3), (1, 2, 2, 5, 6, 1, 5), (2, 1, 1, 7, 7, 0, 6)]
    assert_same_rows(run_drain(store, TWO_BATCH_LIMITS), expected_log)
    assert_same_rows(store.read("promo_archive_log"), expected_log)
    assert find_unreferenced_folders(store) == []
    assert numbers(store) == [[3, 4], [1, 1, 2, 5, 6, 7]]
    assert store.snapshot().version == 2


def test_drain_commit_file_size_stays_bounded_across_runs(store_of):
    store = store_of(
        promo_items=[(number, "A") for number in range(1000)], retired_codes=[("A",)]
    )
    assert run_drain(store, ArchiveLimits(batch_size=1, cap=1)).count() == 1000
    sizes = [
        file.stat().st_size
        for file in Path(store.root.removeprefix("file:"), "_commits").glob("*.json")
    ]
    assert len(sizes) == 1000 and max(sizes) < 3000
    assert numbers(TableStore(store.spark, store.root)) == [[], list(range(1000))]


def test_interrupted_drain_leaves_tables_consistent_and_can_resume(store, monkeypatch):
    original_commit = Transaction.commit

    def fail_after_first_commit(txn):
        if txn.version:
            raise OSError("stopped")
        original_commit(txn)

    with monkeypatch.context() as patch, pytest.raises(JobFailed, match="run 2 of 2"):
        patch.setattr(Transaction, "commit", fail_after_first_commit)
        run_drain(store, TWO_BATCH_LIMITS)
    assert numbers(store) == [[3, 4, 7], [1, 1, 2, 5, 6]]
    run_drain(store, TWO_BATCH_LIMITS)
    assert numbers(store) == [[3, 4], [1, 1, 2, 5, 6, 7]]
    assert_same_rows(
        store.read("promo_archive_log").select("run_no", "batch_no"),
        [(1, 1), (1, 2), (2, 1)],
    )


def test_restore_uses_latest_version_and_skips_conflicts(store_of):
    old_ts = datetime(2020, 1, 1)
    new_ts = datetime(2021, 1, 1)
    archived = [
        (1, "B"),
        (2, "B", "x", None, old_ts),
        (2, "C", "y", None, new_ts),
        (2, "B"),
        (2, "A"),
        (3, None),
    ]
    store = store_of(
        promo_items=[(1, "B")],
        promo_items_history=archived,
        retired_codes=[("A",), (None,)],
    )
    history.run_restore(store)
    assert_same_rows(
        store.read(LIVE).select("transaction_number", "promotion_code"),
        [(1, "B"), (2, "C")],
    )
    assert_same_rows(
        store.read(HISTORY).select("transaction_number", "promotion_code"),
        [(1, "B"), (2, "A"), (3, None)],
    )
    assert_same_rows(
        history.run_restore(store).select("transaction_number", "action"),
        [(1, "conflict")],
    )
    assert store.read("promo_restore_conflicts").count() == 1


def test_compaction_writes_one_file_per_month_partition_and_allows_appends(
    spark, odd_tables
):
    store = TableStore.scratch(spark, odd_tables)
    distinct_df = store.read(HISTORY).distinct()
    history.run_compaction(store)
    partition_dirs = sorted(
        file.split("/")[-2] for file in store.read(HISTORY).inputFiles()
    )
    assert partition_dirs == [
        "entry_month=2021-01",
        "entry_month=2021-03",
        "entry_month=unknown",
    ]
    archived_df = run_archive(store).moved.drop("batch_no")
    assert_same_rows(store.read(HISTORY), distinct_df.union(archived_df))


def test_compaction_is_not_committed_on_row_count_mismatch(store, monkeypatch):
    original_distinct_history = history.distinct_history
    monkeypatch.setattr(
        history, "distinct_history", lambda df: original_distinct_history(df).limit(0)
    )
    with pytest.raises(JobFailed, match="stands for 0 rows, but history has 1"):
        history.run_compaction(store)
    assert store.read(HISTORY).count() == 1


def test_duplicate_retired_codes_affect_only_backlog_join_count(spark, tables):
    codes = ["A", "A", "A", "B", "", "a", "A ", "live", None, None]
    retired = [("A",), ("A",), ("B",), ("",), ("unused",), (None,), (None,)]
    folder = tables(promo_items=list(enumerate(codes)), retired_codes=retired)
    assert promo_archive_candidate_count(spark, folder).collect() == [
        (8, 5, 3, 5, 1, 1)
    ]


def test_backlog_excludes_null_codes(spark, tables):
    folder = tables(promo_items=[(1, None)], retired_codes=[(None,)])
    assert promo_archive_candidate_count(spark, folder).collect() == [
        (0, 0, 0, 0, 0, 0)
    ]


@pytest.mark.parametrize(
    "rows, next_run, batches, runs",
    [
        (500, 500, 1, 1),
        (501, 501, 2, 1),
        (199_999, 199_999, 400, 1),
        (200_000, 200_000, 400, 1),
        (200_001, 200_000, 400, 2),
    ],
)
def test_backlog_counts_at_batch_and_run_boundaries(
    spark, tables, rows, next_run, batches, runs
):
    folder = tables(
        promo_items=[(number, "A") for number in range(rows)],
        retired_codes=[("A",)] * 2,
    )
    assert promo_archive_candidate_count(spark, folder).collect() == [
        (2 * rows, rows, 1, next_run, batches, runs)
    ]
