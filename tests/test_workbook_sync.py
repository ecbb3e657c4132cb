"""Tests that incremental sync matches a full load and processes only changed files. The corrupt files are synthetic."""

import pytest
from pyspark.sql.functions import input_file_name

from tablekeeper import cli
from tablekeeper.operators import joins
from tablekeeper.plans.workbooks.loading import (
    LOG,
    REJECTS,
    ROWS,
    build_tables_from_workbooks,
    run_folder_load,
    run_workbook_load,
)
from tablekeeper.plans.workbooks.sync import run_folder_sync, run_workbook_sync
from tablekeeper.sources.schemas import SCHEMAS
from tablekeeper.sources.store import Transaction, JobFailed, TableStore
from tablekeeper.sources.uploads import ListingReader
from tablekeeper.sources.workbooks import (
    list_uploads,
    read_listed_sheets,
    extract_sheet_rows,
)
from tests.building import NOW, create_df, workbook
from tests.comparing import assert_same_rows
from tests.test_uploads import read_paths, upload


def make_list_workbook(*values):
    return workbook([["n"], *([value] for value in values)])


def uploaded(spark, contents: dict):
    return create_df(
        spark,
        SCHEMAS["workbooks"],
        [(path, NOW, content) for path, content in contents.items()],
    )


def texts(store):
    return store.read(ROWS).select("path", "row_text")


@pytest.mark.parametrize("tasks", [1, 3, 50])
def test_tasks_list_each_file_once_and_planning_scans_only_top_levels(tmp_path, tasks):
    nested_paths = [
        f"2021/{month}/_{day}/list.xlsx" for month in range(4) for day in range(3)
    ]
    for path in ["top.xlsx", "2021/.year.XLSX", "2021/notes.txt", *nested_paths]:
        upload(tmp_path, path, b"")
    reader = ListingReader({"path": str(tmp_path), "tasks": str(tasks)})
    partitions = reader.partitions()
    assert read_paths(reader, partitions) == sorted(
        ["top.xlsx", "2021/.year.XLSX", *nested_paths]
    )
    assert (
        sum(len(partition.value[0]) for partition in partitions)
        == {1: 0, 3: 2, 50: 14}[tasks]
    )


def test_listing_filter_selects_files_to_read(spark, tmp_path):
    upload(tmp_path, "old.xlsx", make_list_workbook(1), second=0)
    upload(tmp_path, "a/new.xlsx", make_list_workbook(2, 3), second=86_400)
    recent_df = list_uploads(spark, tmp_path).filter(
        "modified_at >= TIMESTAMP_NTZ '1970-01-02'"
    )
    rows_df = extract_sheet_rows(read_listed_sheets(recent_df, tmp_path))
    assert_same_rows(
        rows_df.select("path", "row_text"), [("a/new.xlsx", "2"), ("a/new.xlsx", "3")]
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_incremental_sync_matches_full_load(
    spark, as_if_large, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    store = TableStore.scratch(spark)
    unchanged = {
        "same": make_list_workbook(1, 1),
        "still bad": b"",
        "bare": make_list_workbook(),
    }
    before = {
        "shorter": make_list_workbook(1, 2, 3),
        "mended": b"PK",
        "spoilt": make_list_workbook(4),
        "gone": make_list_workbook(5),
        "bad, gone": b"",
    }
    after = {
        "shorter": make_list_workbook(9),
        "mended": make_list_workbook(6),
        "spoilt": b"PK",
        "é/new": make_list_workbook(7),
        "new, bad": b"",
    }
    run_workbook_sync(store, uploaded(spark, unchanged | before))
    uploads_df = uploaded(spark, unchanged | after)
    expected = [(path, "changed") for path in ("shorter", "mended", "spoilt")]
    expected += [
        ("gone", "removed"),
        ("bad, gone", "removed"),
        ("é/new", "added"),
        ("new, bad", "added"),
    ]
    assert_same_rows(run_workbook_sync(store, uploads_df), expected)
    for table, expected_df in build_tables_from_workbooks(uploads_df).items():
        assert_same_rows(store.read(table), expected_df)
    assert (
        run_workbook_sync(store, uploads_df).isEmpty() and store.snapshot().version == 2
    )


def test_unchanged_files_are_neither_opened_nor_rewritten(spark, tmp_path, as_if_large):
    store = TableStore.scratch(spark)
    inbox = tmp_path / "in box"
    upload(inbox, "kept.xlsx", original_content := make_list_workbook(1))
    run_folder_sync(store, inbox)
    original_data_files = store.read(ROWS).select(input_file_name()).collect()
    upload(inbox, "_march/edited.xlsx", make_list_workbook(2, 3), second=50)
    upload(inbox, "renamed.xlsx", make_list_workbook(4))
    run_folder_sync(store, inbox)

    # Corrupt the file but keep its size and mtime; it would be rejected if the sync opened it.
    upload(inbox, "kept.xlsx", bytes(len(original_content)))
    upload(inbox, "_march/edited.xlsx", make_list_workbook(5, 6), second=40)
    (inbox / "renamed.xlsx").rename(inbox / "named.xlsx")
    expected = [
        ("_march/edited.xlsx", "changed"),
        ("renamed.xlsx", "removed"),
        ("named.xlsx", "added"),
    ]
    assert_same_rows(run_folder_sync(store, inbox), expected)
    edited_rows = [("_march/edited.xlsx", "5"), ("_march/edited.xlsx", "6")]
    assert_same_rows(
        texts(store), [("kept.xlsx", "1"), *edited_rows, ("named.xlsx", "4")]
    )
    assert_same_rows(
        store.read(ROWS).filter("path = 'kept.xlsx'").select(input_file_name()),
        original_data_files,
    )


def test_sync_detects_changes_from_intervening_full_load(spark):
    store = TableStore.scratch(spark)
    initial_df = uploaded(spark, {"a": make_list_workbook(1)})
    run_workbook_sync(store, initial_df)
    run_workbook_load(
        store, uploaded(spark, {"a": make_list_workbook(2), "b": make_list_workbook(3)})
    )
    assert_same_rows(
        run_workbook_sync(store, initial_df), [("a", "changed"), ("b", "removed")]
    )
    assert_same_rows(texts(store), [("a", "1")])


def test_empty_input_yields_empty_tables_on_initial_and_later_syncs(spark):
    store = TableStore.scratch(spark)
    for contents in ({}, {"a": make_list_workbook(1), "b": b""}, {}):
        run_workbook_sync(store, uploaded(spark, contents))
        assert [store.read(table).count() for table in (ROWS, LOG, REJECTS)] == (
            [1, 2, 1] if contents else [0, 0, 0]
        )


def test_missing_folder_or_failed_commit_leaves_tables_unchanged(
    spark, tmp_path, tables, monkeypatch, capsys
):
    def failing_commit(transaction):
        raise OSError("stopped")

    source_dir, inbox = tables(), tmp_path / "inbox"
    store = TableStore(spark, tmp_path / "store", source_dir)
    upload(inbox, "a.xlsx", make_list_workbook(1))
    run_folder_load(store, inbox)
    upload(inbox, "b.xlsx", make_list_workbook(2))
    with pytest.raises(JobFailed, match="nowhere"):
        run_folder_sync(store, tmp_path / "nowhere")
    with monkeypatch.context() as patch, pytest.raises(JobFailed, match="stopped"):
        patch.setattr(Transaction, "commit", failing_commit)
        run_folder_sync(store, inbox)
    assert_same_rows(texts(store), [("a.xlsx", "1")])

    path_args = [
        "--input",
        source_dir,
        "--output",
        str(tmp_path / "store"),
        "--workbook-folder",
        str(inbox),
    ]
    assert (
        cli.main(["do", "sync-workbooks", *path_args]) == 0
        and "added" in capsys.readouterr().out
    )
    assert_same_rows(texts(store), [("a.xlsx", "1"), ("b.xlsx", "2")])
