"""Entry points that run the workbook jobs and reports against a folder of tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tablekeeper.plans import RUN_TIME
from tablekeeper.plans.rewards.campaign import Campaign
from tablekeeper.plans.workbooks import lists, loading, profiling
from tablekeeper.sources.store import TableStore
from tablekeeper.sources.tables import read_table
from tablekeeper.sources.workbooks import (
    extract_header_cells,
    parse_sheet_blocks,
    extract_sheet_rows,
)


def workbook_first_sheet_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the first sheet of every workbook as rows, with row 1 as the header."""
    store = TableStore.scratch(spark, folder)
    loading.run_workbook_load(store)
    return store.read(loading.ROWS)


def workbook_header_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the header cells of every sheet in every workbook."""
    return extract_header_cells(
        parse_sheet_blocks(
            read_table(spark, folder, "workbooks"), sheet=None, with_rows=False
        )
    )


def workbook_typed_load(
    spark: SparkSession,
    folder: str,
    fields: Sequence[loading.Field] = loading.POINT_GRANT_FIELDS,
) -> DataFrame:
    """Load uploaded lists into a typed table by header name, quarantining the rows that fail validation."""
    return loading.run_typed_load(
        TableStore.scratch(spark, folder), "uploaded_lists", fields
    )


def workbook_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the type of each column from its cells."""
    return profiling.infer_column_types(read_table(spark, folder, "workbooks"))


def workbook_layout_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each upload's header with the most common layout in its folder."""
    return profiling.detect_layout_drift(read_table(spark, folder, "workbooks"))


def workbook_point_grants_upsert(
    spark: SparkSession, folder: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Grant points to the customers on uploaded lists and return all profiles after the upsert."""
    profiles = lists.run_point_grants(
        TableStore.scratch(spark, folder), Campaign(), as_of
    )
    return profiles.select(
        "customer_number",
        "country_code",
        "granted_points",
        "pending_points",
        "active_points",
        "action",
    )


def workbook_invoice_corrections_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge uploaded corrections into the invoices, applying the latest instruction per invoice."""
    invoices = lists.run_invoice_corrections(TableStore.scratch(spark, folder))
    return invoices.select(
        "invoice_number",
        "customer_number",
        "invoice_amount",
        "corrected",
        "source_path",
    )


def workbook_retired_codes_append(spark: SparkSession, folder: str) -> DataFrame:
    """Retire the confirmed codes in uploaded lists and return the number of rows to be archived per code."""
    return lists.run_code_retirement(TableStore.scratch(spark, folder))


def all_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows of every sheet, to help find lists that are not on the first sheet."""
    return extract_sheet_rows(
        parse_sheet_blocks(read_table(spark, folder, "workbooks"), sheet=None)
    )


def unreadable_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the uploads that a load would reject, each with its error."""
    return loading.unreadable(
        parse_sheet_blocks(read_table(spark, folder, "workbooks"), with_rows=False)
    )
