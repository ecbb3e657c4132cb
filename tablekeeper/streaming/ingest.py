"""Streaming queries that clean, route or load incoming rows and append them to tables."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tablekeeper.operators.joins import broadcast_if_few
from tablekeeper.plans.invoices.loading import append_invoices
from tablekeeper.plans.mail.backfill import BackfillRule, backfill, write_backfilled
from tablekeeper.plans.promotions.archive import HISTORY, LIVE
from tablekeeper.plans.promotions.history import with_retired_flag
from tablekeeper.plans.workbooks.loading import LOG, build_tables_from_blocks
from tablekeeper.session import materialize
from tablekeeper.sources.schemas import SCHEMAS
from tablekeeper.sources.store import Transaction, TableStore
from tablekeeper.sources.workbooks import extract_sheets, stream_sheets
from tablekeeper.streaming.feeds import Feed, get_checkpoint_folder, start

# Maximum path length on common file systems.
_PATH_BYTES = 4096


def start_mail_backfill(
    store: TableStore, feed: Feed, rule: BackfillRule = BackfillRule()
) -> StreamingQuery:
    """Append incoming mail to ``mail`` with delivery times backfilled, and record errors in ``mail_rejects``."""

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        txn.append("mail", write_backfilled(txn, batch_df, rule).only(SCHEMAS["mail"]))

    return start(
        store,
        "mail_backfill",
        feed,
        backfill(feed.rows(store.spark, "mail"), rule),
        process_batch,
    )


def start_promo_routing(
    store: TableStore, feed: Feed, retired_codes: DataFrame
) -> StreamingQuery:
    """Append each incoming promotion row to history if its code is retired, and otherwise to the live table."""

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        flagged_df = with_retired_flag(batch_df, retired_codes)
        txn.append(HISTORY, flagged_df.filter("retired").select(*batch_df.columns))
        txn.append(LIVE, flagged_df.filter("NOT retired").select(*batch_df.columns))

    return start(
        store, "promo_routing", feed, feed.rows(store.spark, LIVE), process_batch
    )


def start_invoice_dedup(store: TableStore, feed: Feed) -> StreamingQuery:
    """Deduplicate incoming invoices and append them to ``invoices_by_day``.

    A watermark would expire state and drop late invoices, so deduplicate against the target table instead.
    """

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        append_invoices(txn, batch_df.distinct())

    return start(
        store, "invoice_dedup", feed, feed.rows(store.spark, "invoices"), process_batch
    )


def start_workbook_ingest(store: TableStore, feed: Feed) -> StreamingQuery:
    """Load the first sheet of each incoming ``.xlsx`` file once, and log every file, including unreadable ones.

    Files already in the log, e.g. from a nightly load, are skipped. Without a trigger interval, this blocks and
    returns a stopped query, since Spark does not support the ``availableNow`` trigger for Python data sources.
    """
    stream_name = "workbook_sheets"
    keep_polling = bool(feed.interval)

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        blocks = materialize(batch_df)
        if txn.has(LOG):
            paths = extract_sheets(blocks).select("path")
            maybe_broadcast = partial(
                broadcast_if_few, count=paths.count(), row_bytes=_PATH_BYTES
            )
            blocks = blocks.join(
                maybe_broadcast(
                    txn.read(LOG).join(maybe_broadcast(paths), "path", "left_semi")
                ),
                "path",
                "left_anti",
            )
        for table, df in build_tables_from_blocks(blocks).items():
            txn.append(table, df)

    sheets = stream_sheets(
        store.spark,
        feed.folder,
        get_checkpoint_folder(store, f"{stream_name}_journal"),
        feed.files_per_batch,
        keep_polling,
    )
    query = start(
        store,
        stream_name,
        replace(feed, interval=feed.interval or "0 seconds"),
        sheets,
        process_batch,
    )
    if not keep_polling:
        query.processAllAvailable()
        query.stop()
    return query
