"""Read the shop's tables from a table store or a folder of ``<table>.parquet`` datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablekeeper.sources.store import Snapshot, TableStore


def open_tables(spark: SparkSession, folder: str) -> Snapshot:
    """Return the current snapshot of the tables in a folder."""
    return TableStore(spark, folder, source=folder).snapshot()


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    return open_tables(spark, folder).read(table)


def read_tables(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    """Read multiple tables from the same snapshot and return them in the order given."""
    return open_tables(spark, folder).read_all(*tables)
