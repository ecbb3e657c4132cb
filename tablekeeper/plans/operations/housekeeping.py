"""Table compaction and cleanup. Each append adds a folder, and each rewrite leaves unreferenced folders behind."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.functions import spark_partition_id, xxhash64

from tablekeeper.sources import files
from tablekeeper.sources.store import TableStore


def run_rewrite(store: TableStore, table: str, sort_cols: Sequence[str] = ()) -> None:
    """Compact a table into one folder of well-sized files, preserving its rows and partition column.

    With ``sort_cols``, each file covers a narrow range of those columns. Rows that are updated together, such as
    awards with the same due date, are then clustered in a few files, and later jobs rewrite only those. A skewed
    value is split across as many files as needed. Partitioned tables cannot be sorted.
    """
    with store.change(f"rewrite of {table}") as txn:
        df = txn.read(table)
        partition_col = txn.parts(table)[0].split_by
        if partition_col in df.columns:
            if sort_cols:
                raise ValueError(
                    f"table {table} is kept in subfolders by {partition_col}"
                )
            txn.replace(table, df, split_by=partition_col)
        elif sort_cols:
            # Include the Spark partition ID in the hash so the sort can split duplicate rows across tasks.
            txn.replace(
                table,
                df.orderBy(*sort_cols, xxhash64(spark_partition_id(), *df.columns)),
            )
        else:
            txn.replace(table, df.hint("rebalance"))


def find_unreferenced_folders(store: TableStore) -> list[str]:
    """List the folders that no table references. They are safe to delete once no job or reader is running."""
    snapshot = store.snapshot()
    referenced = {
        part.folder
        for table in snapshot.written_tables()
        for part in snapshot.parts(table)
    }
    referenced |= {folder.rpartition("/")[0] for folder in referenced}
    return [
        folder
        for folder in files.matching(store.spark, store.root, "*/part=*")
        if folder not in referenced
    ]
