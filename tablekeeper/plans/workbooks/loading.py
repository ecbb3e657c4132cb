"""Load the first sheet of each uploaded workbook as raw rows or as a typed table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, upper, when
from pyspark.sql.types import DataType, DateType, LongType, StringType

from tablekeeper.functions.text import strict_cast
from tablekeeper.operators.mutations import first_failed_check, split_rejects
from tablekeeper.session import materialize
from tablekeeper.sources.store import Transaction, TableStore
from tablekeeper.sources.workbooks import (
    select_columns_by_header,
    read_sheets,
    parse_sheet_blocks,
    extract_sheet_rows,
    extract_sheets,
)

ROWS = "workbook_rows"
LOG = "workbook_load_log"
REJECTS = "workbook_rejects"
# Tracks which version of each file the tables above contain, for files recorded by a sync.
VERSIONS_TABLE = "workbook_versions"


def unreadable(blocks: DataFrame) -> DataFrame:
    """Return the ``path`` and ``error`` of files that could not be parsed."""
    return blocks.select("path", "error").dropna()


def build_tables_from_workbooks(workbooks: DataFrame) -> dict[str, DataFrame]:
    """Parse workbooks into sheet rows, a per-file load log and unreadable files, keyed by table name."""
    return build_tables_from_blocks(
        materialize(parse_sheet_blocks(workbooks.select("path", "content")))
    )


def build_tables_from_blocks(blocks: DataFrame) -> dict[str, DataFrame]:
    """Like :func:`build_tables_from_workbooks`, for already parsed files. ``blocks`` is scanned once per table."""
    status = when(isnull("error"), "loaded").otherwise("unreadable").alias("status")
    return {
        ROWS: extract_sheet_rows(blocks),
        LOG: extract_sheets(blocks).select(
            "path",
            status,
            "sheet_count",
            "sheet_name",
            col("row_count").alias("rows_loaded"),
        ),
        REJECTS: unreadable(blocks),
    }


def run_workbook_load(store: TableStore, workbooks: DataFrame | None = None) -> None:
    """Load ``workbooks``, defaulting to the store's table of that name. Unreadable files never fail the job."""
    with store.change("workbook load") as txn:
        _replace_tables(txn, build_tables_from_workbooks(uploads(txn, workbooks)))


def run_folder_load(store: TableStore, folder: str) -> None:
    """Like :func:`run_workbook_load`, for the ``.xlsx`` files under a folder."""
    with store.change("workbook load") as txn:
        _replace_tables(
            txn, build_tables_from_blocks(materialize(read_sheets(store.spark, folder)))
        )


def _replace_tables(txn: Transaction, tables: dict[str, DataFrame]) -> None:
    for table, df in tables.items():
        txn.replace(table, df)
    if txn.has(VERSIONS_TABLE):
        txn.replace(VERSIONS_TABLE, txn.read(VERSIONS_TABLE).limit(0))


def uploads(txn: Transaction, workbooks: DataFrame | None) -> DataFrame:
    """Return ``workbooks`` if provided; otherwise validate and read the ``workbooks`` table."""
    if workbooks is not None:
        return workbooks
    txn.check("workbooks")
    return txn.read("workbooks")


@dataclass(frozen=True)
class Field:
    """A column of a typed table, populated from the sheet column with the matching header.

    A sheet is loaded only if it has the headers of all ``required`` fields. A row is rejected with ``reason``
    if the cell cannot be cast, is required but empty, or fails the ``accept`` predicate.
    """

    name: str
    type: DataType
    required: bool = False
    reason: str | None = None
    accept: Callable[[Column], Column] = isnotnull
    finish: Callable[[Column], Column] | None = None


POINT_GRANT_FIELDS = (
    Field("customer_number", LongType(), required=True, reason="bad_customer"),
    Field(
        "points",
        LongType(),
        required=True,
        accept=lambda points: points.between(1, 2**31 - 1),
    ),
    Field(
        "country_code",
        StringType(),
        finish=lambda code: coalesce(upper(code), lit("USB")),
    ),
    Field("grant_date", DateType(), reason="bad_date"),
)


def parse_typed_rows(workbooks: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Cast sheet rows to ``fields``, returning them with the first ``reject_reason`` and the original ``cells``."""
    required, optional = (
        [field.name for field in fields if field.required == is_required]
        for is_required in (True, False)
    )
    raw_rows = select_columns_by_header(
        parse_sheet_blocks(workbooks.select("path", "content")), required, optional
    )
    typed_cols, reject_conditions = [], {}
    for field in fields:
        text = col("text")[field.name]
        value = strict_cast(text, field.type)
        typed_cols.append(
            (field.finish(value) if field.finish else value).alias(field.name)
        )
        reason = field.reason or f"bad_{field.name}"
        is_invalid = (text.isNotNull() | field.required) & ~field.accept(
            value
        ).eqNullSafe(True)
        reject_conditions[reason] = is_invalid | reject_conditions.get(reason, False)
    return raw_rows.select(
        "path",
        "row_index",
        *typed_cols,
        first_failed_check(reject_conditions).alias("reject_reason"),
        "cells",
    )


def build_quarantine_records(rejected: DataFrame) -> DataFrame:
    """Select the source location, reject reason and raw cells of each rejected row."""
    return rejected.select("path", "row_index", "reject_reason", "cells")


def run_typed_load(
    store: TableStore,
    table: str,
    fields: Sequence[Field],
    workbooks: DataFrame | None = None,
) -> DataFrame:
    """Write accepted rows to ``table`` and rejected rows to ``<table>_quarantine``. Return all rows."""
    with store.change(f"typed load of {table}") as txn:
        typed_rows = materialize(parse_typed_rows(uploads(txn, workbooks), fields))
        accepted, rejected = split_rejects(typed_rows)
        txn.replace(table, accepted.drop("cells"))
        txn.replace(f"{table}_quarantine", build_quarantine_records(rejected))
    return typed_rows.drop("cells")
