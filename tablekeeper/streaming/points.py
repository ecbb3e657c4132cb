"""Streaming aggregations over the point ledger. Rows can arrive arbitrarily late, so state never expires."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, when
from pyspark.sql.streaming import StreamingQuery

from tablekeeper.functions.columns import null_to_zero, positive_part
from tablekeeper.plans.points.accounts import ACCOUNT_KEY
from tablekeeper.plans.rewards.campaign import LEDGER
from tablekeeper.sources.store import Transaction, TableStore
from tablekeeper.streaming.feeds import Feed, start

TOTALS = "point_totals"
MATCHES = "invoice_point_matches"


def _start_upsert_stream(
    store: TableStore, table: str, feed: Feed, agg_df: DataFrame, key: list[str]
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        txn.upsert(table, batch_df, key)

    return start(store, table, feed, agg_df, process_batch, aggregated=True)


def start_point_totals(store: TableStore, ledger: Feed) -> StreamingQuery:
    """Maintain ``point_totals``: each account's lifetime earned and spent points, and its latest transaction."""
    totals = (
        ledger.rows(store.spark, LEDGER)
        .groupBy(*ACCOUNT_KEY)
        .agg(
            count("*").alias("transactions"),
            F.sum(positive_part("init_points")).alias("earned_points"),
            F.sum(positive_part(-col("init_points"))).alias("spent_points"),
            F.sum(null_to_zero("init_points")).alias("net_points"),
            F.max("transaction_number").alias("last_transaction"),
            max_by("event_type", "transaction_number").alias("last_event_type"),
        )
    )
    return _start_upsert_stream(store, TOTALS, ledger, totals, ACCOUNT_KEY)


def start_invoice_matching(
    store: TableStore, invoices: Feed, ledger: Feed
) -> StreamingQuery:
    """Maintain ``invoice_point_matches``, which reconciles each invoice number with its order points in the ledger.

    A stream-stream join would keep every row of both sides in state indefinitely and could not retract an
    unmatched row. Aggregating the union keeps and updates one small state row per invoice number.
    """
    issued_invoices = invoices.rows(store.spark, "invoices").selectExpr(
        "invoice_number", "invoice_amount", "true AS issued"
    )
    orders = ledger.rows(store.spark, LEDGER).filter(
        "event_type = 'Order' AND invoice_number IS NOT NULL"
    )
    order_points = orders.select(
        "invoice_number", null_to_zero("init_points").alias("points")
    )
    match_status = (
        when(count("issued") == 0, "no_invoice")
        .when(count("points") == 0, "no_points")
        .otherwise("matched")
    )
    matches = (
        issued_invoices.unionByName(order_points, allowMissingColumns=True)
        .groupBy("invoice_number")
        .agg(
            match_status.alias("state"),
            F.max("invoice_amount").alias("invoice_amount"),
            count("points").alias("ledger_rows"),
            null_to_zero(F.sum("points")).alias("points"),
        )
    )
    return _start_upsert_stream(store, MATCHES, invoices, matches, ["invoice_number"])
