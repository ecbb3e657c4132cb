"""Incrementally sync the loaded sheets with the uploads, at a cost that scales with the changed files.

A sync produces the same tables as a full load, but parses only new or modified files and rewrites only the Parquet
files that contain rows from a modified or removed file. The uploads themselves are never modified.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    octet_length,
    sha2,
    when,
)

from tablekeeper.operators.joins import (
    KEY_BYTES,
    fits_broadcast,
    measure_size_bytes,
    split_by_bloom_filter,
)
from tablekeeper.plans.drafts import TableDraft, write_all
from tablekeeper.plans.workbooks.loading import (
    LOG,
    VERSIONS_TABLE,
    build_tables_from_blocks,
    uploads,
)
from tablekeeper.session import materialize
from tablekeeper.sources.store import Transaction, Snapshot, TableStore
from tablekeeper.sources.workbooks import (
    list_uploads,
    read_listed_sheets,
    parse_sheet_blocks,
)

ADDED = "added"
CHANGED = "changed"
REMOVED = "removed"


def run_folder_sync(store: TableStore, folder: str) -> DataFrame:
    """Sync the loaded tables with a folder. Return the ``path`` and ``action`` from :func:`detect_file_changes`.

    Files are versioned by modification time and size, so unchanged files are not opened. A file modified between
    listing and reading is reloaded by the next sync. An edit that preserves both time and size requires a full load.
    """
    version = concat_ws(" ", "modified_at", "size")
    with store.change("workbook sync") as txn:
        current_files = list_uploads(store.spark, folder).withColumn("version", version)
        return _sync(txn, current_files, partial(read_listed_sheets, folder=folder))


def run_workbook_sync(
    store: TableStore, workbooks: DataFrame | None = None
) -> DataFrame:
    """Like :func:`run_folder_sync`, for a table of files with unique paths, by default the store's ``workbooks``.

    Files are versioned by the SHA-256 of their content.
    """
    with store.change("workbook sync") as txn:
        files = uploads(txn, workbooks).select("path", "content")

        def parse_files(files_to_load: DataFrame) -> DataFrame:
            return parse_sheet_blocks(
                _filter_by_paths(files, files_to_load.select("path"))
                if txn.has(LOG)
                else files
            )

        return _sync(
            txn,
            files.select("path", sha2("content", 256).alias("version")),
            parse_files,
        )


def get_loaded_versions(snapshot: Snapshot) -> DataFrame:
    """Return each logged file's ``path`` and ``version``. The version is null for files from a full or streaming load."""
    empty_df = snapshot.store.spark.createDataFrame(
        [], "path string, version string"
    ).limit(0)
    versions = (
        snapshot.read(VERSIONS_TABLE) if snapshot.has(VERSIONS_TABLE) else empty_df
    )
    return (
        snapshot.read(LOG).select("path").join(versions, "path", "left")
        if snapshot.has(LOG)
        else empty_df
    )


def detect_file_changes(loaded_files: DataFrame, current_files: DataFrame) -> DataFrame:
    """Return files whose ``version`` differs from the loaded one, with the ``current_files`` columns and an ``action``.

    The action is added, changed or removed. A file whose loaded version is unknown counts as changed.
    """
    loaded_versions = loaded_files.selectExpr(
        "path", "version AS loaded_version", "true AS loaded"
    )
    action = (
        when(isnull("loaded"), ADDED)
        .when(isnull("version"), REMOVED)
        .when(~col("version").eqNullSafe(col("loaded_version")), CHANGED)
    )
    return (
        current_files.join(loaded_versions, "path", "full")
        .select(*current_files.columns, action.alias("action"))
        .dropna(subset="action")
    )


def _filter_by_paths(files: DataFrame, paths: DataFrame) -> DataFrame:
    """Filter ``files`` to ``paths``. Non-matching files are shuffled only if they are Bloom filter false positives."""
    if fits_broadcast(measure_size_bytes(paths)):
        return files.join(broadcast(paths), "path", "left_semi")
    return split_by_bloom_filter(files, paths, ["path"])[0].join(
        paths, "path", "left_semi"
    )


def _sync(
    txn: Transaction,
    current_files: DataFrame,
    parse_files: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    changes = materialize(detect_file_changes(get_loaded_versions(txn), current_files))
    needs_load = col("action") != REMOVED
    is_stale = col("action") != ADDED
    change_count, load_count, max_path_bytes = changes.agg(
        count("*"), count_if(needs_load), F.max(octet_length("path"))
    ).first()
    if change_count or not txn.has(LOG):
        files_to_load = changes.filter(needs_load)
        stale_paths = changes.filter(is_stale).select("path")
        drafts = []
        tables = build_tables_from_blocks(materialize(parse_files(files_to_load))) | {
            VERSIONS_TABLE: files_to_load.select("path", "version")
        }
        for table, df in tables.items():
            if txn.has(table):
                draft = TableDraft.of(txn, table, KEY_BYTES + max_path_bytes).exchange(
                    stale_paths
                )
                drafts.append(draft.append(df) if load_count else draft)
            else:
                txn.replace(table, df)
        write_all(txn, *drafts)
    return changes.select("path", "action")
