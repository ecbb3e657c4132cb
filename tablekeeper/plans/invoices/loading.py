"""Load a clean invoice table from a source with duplicate, late-arriving or incomplete records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnotnull, isnull

from tablekeeper.functions.dates import truncate_to_day
from tablekeeper.operators.joins import broadcast_if_few, null_safe_join
from tablekeeper.operators.mutations import first_failed_check, split_rejects
from tablekeeper.session import materialize
from tablekeeper.sources.extracts import UNPARSED_COLUMN, read_extracts
from tablekeeper.sources.schemas import SCHEMAS, get_column_names
from tablekeeper.sources.store import Transaction, Snapshot, TableStore

LOADED = "invoices_by_day"
QUARANTINE = "invoice_quarantine"


def find_new_invoices(incoming: DataFrame, snapshot: Snapshot, table: str) -> DataFrame:
    """Return the ``incoming`` invoices that are not yet in ``table``, with an ``invoice_day`` column.

    Duplicates are exact copies, so only the days in the incoming batch are scanned and only duplicates are shuffled.
    """
    incoming = incoming.withColumn("invoice_day", truncate_to_day("invoice_date"))
    if not snapshot.has(table):
        return incoming
    number = col("invoice_number")
    day = col("invoice_day")
    min_number, max_number, days, count = incoming.agg(
        F.min(number), F.max(number), collect_set(day), F.count("*")
    ).first()
    existing = snapshot.read(table).filter(
        (day.isin(days) | isnull(day)) & number.between(min_number, max_number)
    )
    duplicates = existing.join(
        broadcast_if_few(incoming.select(number), count), "invoice_number", "left_semi"
    )
    # Materializing tells Spark how few duplicates there are, so it broadcasts them instead of shuffling both sides.
    return incoming.join(
        materialize(duplicates.select(number)), "invoice_number", "left_anti"
    )


def append_invoices(txn: Transaction, incoming: DataFrame) -> None:
    """Append new invoices to ``invoices_by_day``, partitioned by day. ``incoming`` must already be deduplicated."""
    txn.append(LOADED, find_new_invoices(incoming, txn, LOADED), split_by="invoice_day")


def run_extract_load(
    store: TableStore, extracts_path: str, delimiter: str = ","
) -> DataFrame:
    """Load CSV extracts and return each distinct record with its ``copies`` count and any ``reject_reason``.

    The load is idempotent: accepted invoices and quarantined records are each stored only once.
    """
    raw_df = read_extracts(store.spark, extracts_path, SCHEMAS["invoices"], delimiter)
    reject_reason = first_failed_check(
        {
            "unparsable": isnotnull(UNPARSED_COLUMN),
            "no_number": isnull("invoice_number"),
            "no_customer": isnull("customer_number"),
            "no_amount": isnull("invoice_amount"),
            "no_date": isnull("invoice_date"),
        }
    )
    with store.change("invoice extract load") as txn:
        records = materialize(
            raw_df.groupBy(*raw_df.columns)
            .agg(F.count("*").alias("copies"))
            .withColumn("reject_reason", reject_reason),
            split_by="reject_reason",
        )
        accepted, rejected = split_rejects(records)
        append_invoices(txn, accepted.select(*get_column_names("invoices")))
        if txn.has(QUARANTINE):
            rejected = null_safe_join(
                rejected, txn.read(QUARANTINE), raw_df.columns, "left_anti"
            )
        txn.append(QUARANTINE, rejected)
    return records.drop(UNPARSED_COLUMN)
