"""Tests for the upload folder data source. The corrupt files used here are synthetic."""

import os
from datetime import datetime
from xml.etree.ElementTree import ParseError

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from tablekeeper.plans.workbooks import loading
from tablekeeper.sources import xlsx
from tablekeeper.sources.store import TableStore
from tablekeeper.sources.uploads import FolderStreamReader, FolderReader
from tablekeeper.sources.workbooks import (
    read_sheets,
    read_workbook_folder,
    register_formats,
    parse_sheet_blocks,
)
from tablekeeper.streaming.feeds import Feed
from tablekeeper.streaming.ingest import start_workbook_ingest
from tests.building import workbook
from tests.comparing import assert_same_rows

SAMPLE_WORKBOOK = workbook([["n"], [1], [2]], [["other"], ["x"]])


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in box=1").mkdir()
    return tmp_path / "in box=1"


def upload(inbox, path, content=SAMPLE_WORKBOOK, second=0):
    (inbox / path).parent.mkdir(parents=True, exist_ok=True)
    (inbox / path).write_bytes(content)
    os.utime(inbox / path, (second, second))


def read_paths(reader, partitions):
    return sorted(
        path
        for partition in partitions
        for batch in reader.read(partition)
        for path in batch["path"].to_pylist()
    )


def test_reads_one_row_per_upload_regardless_of_name_or_size(spark, inbox):
    contents = {
        "a.xlsx": SAMPLE_WORKBOOK,
        "_b.XLSX": b"",
        ".c/_d/.e 100%+é.xlsx": b"text",
        "f.xlsx/g.xlsx": b"\0",
    }
    for path, content in {**contents, "notes.txt": b"no upload"}.items():
        upload(inbox, path, content, second=90)
    register_formats(spark)
    assert_same_rows(
        spark.read.format("uploads").load(str(inbox)),
        [
            (path, datetime(1970, 1, 1, 0, 1, 30), content)
            for path, content in contents.items()
        ],
    )


@pytest.mark.parametrize("sheet", [0, 1, None])
def test_read_sheets_matches_parse_sheet_blocks_without_shuffle(spark, inbox, sheet):
    for path, content in {
        "a.xlsx": SAMPLE_WORKBOOK,
        "_march/.b.xlsx": SAMPLE_WORKBOOK,
        "cut.xlsx": SAMPLE_WORKBOOK[:99],
        "empty.xlsx": b"",
    }.items():
        upload(inbox, path, content)
    blocks_df = read_sheets(spark, inbox, sheet)
    assert_same_rows(
        blocks_df, parse_sheet_blocks(read_workbook_folder(spark, inbox), sheet)
    )
    assert blocks_df.count() == (4 if sheet is not None else 6)
    assert "Exchange" not in blocks_df._jdf.queryExecution().executedPlan().toString()


def test_empty_folder_returns_no_rows_and_missing_folder_raises(spark, inbox):
    assert (
        read_sheets(spark, inbox).collect()
        == read_workbook_folder(spark, inbox).collect()
        == []
    )
    with pytest.raises(PySparkException, match="nowhere"):
        read_sheets(spark, inbox / "nowhere").collect()


def test_flat_folder_partition_count_scales_with_total_size(inbox):
    file_sizes = {f"{i}.xlsx": 1000 * i for i in range(200)}
    for path, size in file_sizes.items():
        upload(inbox, path, bytes(size))
    assert len(FolderReader({"path": str(inbox), "tasks": "3"}, iter).partitions()) == 3
    reader = FolderReader(
        {"path": str(inbox), "tasks": "3", "bytesPerTask": "2000000"}, iter
    )
    partition_sizes = [
        sum(map(file_sizes.get, read_paths(reader, [partition])))
        for partition in reader.partitions()
    ]
    assert (
        len(partition_sizes) == 12
        and max(partition_sizes) < 1.2 * min(partition_sizes)
        and sum(partition_sizes) == sum(file_sizes.values())
    )


def test_offsets_are_stable_across_restarts_and_include_late_arriving_files(
    inbox, tmp_path
):
    options = {
        "path": str(inbox),
        "journal": str(tmp_path / "a=b" / "journal"),
        "maxFilesPerTrigger": "2",
    }
    for mtime, path in enumerate(["c.xlsx", "b.xlsx", "a.xlsx"], start=10):
        upload(inbox, path, second=mtime)
    original_reader = FolderStreamReader(options, iter)
    initial_offset = original_reader.initialOffset()
    first_offset = original_reader.latestOffset()
    upload(inbox, "late.xlsx", second=1)
    upload(inbox, "c.xlsx", second=99)

    reader = FolderStreamReader(options, iter)
    assert read_paths(reader, reader.partitions(initial_offset, first_offset)) == [
        "b.xlsx",
        "c.xlsx",
    ]
    second_offset = reader.latestOffset()
    assert read_paths(reader, reader.partitions(first_offset, second_offset)) == [
        "a.xlsx",
        "late.xlsx",
    ]
    assert reader.latestOffset() == second_offset


def test_stream_ingests_new_files_and_skips_batch_loaded_files(spark, inbox):
    store = TableStore.scratch(spark)
    upload(inbox, "nightly.xlsx")
    loading.run_folder_load(store, inbox)
    query = start_workbook_ingest(store, Feed(str(inbox), interval="100 milliseconds"))
    try:
        query.processAllAvailable()
        upload(inbox, "later.part")
        (inbox / "later.part").rename(inbox / "_later.xlsx")
        while store.read(loading.LOG).count() < 2:
            query.processAllAvailable()
    finally:
        query.stop()
    expected = [
        (path, row_index)
        for path in ("nightly.xlsx", "_later.xlsx")
        for row_index in (2, 3)
    ]
    assert_same_rows(store.read(loading.ROWS).select("path", "row_index"), expected)


def make_parser_oom_error():
    error = ParseError("out of memory")
    error.code = 1
    return error


@pytest.mark.parametrize(
    "error", [MemoryError(), make_parser_oom_error()], ids=["python", "parser"]
)
def test_out_of_memory_fails_task_instead_of_rejecting_file(monkeypatch, error):
    def failing_rows(self, member):
        raise error

    monkeypatch.setattr(xlsx.Workbook, "rows", failing_rows)
    batch = pa.record_batch({"path": ["large.xlsx"], "content": [SAMPLE_WORKBOOK]})
    with pytest.raises(MemoryError, match="large.xlsx"):
        list(xlsx.unpack([batch], pa.schema({"error": pa.string()}), sheet=0))
