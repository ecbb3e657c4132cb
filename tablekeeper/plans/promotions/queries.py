"""Entry points that run the promotion jobs and reports against a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tablekeeper.operators.mutations import union_with_location
from tablekeeper.plans.promotions import archive, audits, history
from tablekeeper.plans.promotions.archive import HISTORY, KEY, LIVE, ArchiveLimits
from tablekeeper.sources.store import TableStore
from tablekeeper.sources.tables import read_table, read_tables


def promo_archive_run(
    spark: SparkSession, folder: str, limits: ArchiveLimits = ArchiveLimits()
) -> DataFrame:
    """Run the archive job once and return the live and history rows, with the batch number of each moved row."""
    store = TableStore.scratch(spark, folder)
    initial_history = store.read(HISTORY)
    run = archive.run_archive(store, limits)
    rows = union_with_location(
        store.read(LIVE),
        initial_history.unionByName(run.moved, allowMissingColumns=True),
    )
    return rows.select("location", *initial_history.columns, "batch_no")


def promo_archive_resume(
    spark: SparkSession, folder: str, limits: ArchiveLimits = ArchiveLimits()
) -> DataFrame:
    """Simulate a crash between the two archive writes, retry, and return live and history row counts per key."""
    store = TableStore.scratch(spark, folder)
    archive.ArchiveRun(store.begin(), limits).write_history()

    reopened_store = TableStore(spark, store.root, folder)
    archive.run_archive(reopened_store, limits)
    rows = union_with_location(*reopened_store.snapshot().read_all(LIVE, HISTORY))
    return rows.groupBy(KEY).agg(
        *(
            count_if(col("location") == location).alias(f"{location}_rows")
            for location in ("live", "history")
        )
    )


def promo_archive_drain(
    spark: SparkSession, folder: str, limits: ArchiveLimits = ArchiveLimits()
) -> DataFrame:
    """Repeat capped archive runs until the backlog is empty and return the batch log."""
    return archive.run_drain(TableStore.scratch(spark, folder), limits)


def promo_archive_candidate_count(
    spark: SparkSession, folder: str, limits: ArchiveLimits = ArchiveLimits()
) -> DataFrame:
    """Summarise the archive backlog without moving any rows."""
    return archive.summarise_backlog(
        *read_tables(spark, folder, LIVE, "retired_codes"), limits
    )


def promo_archive_restore(spark: SparkSession, folder: str) -> DataFrame:
    """Move archived rows back to the live table if their code is no longer retired."""
    return history.run_restore(TableStore.scratch(spark, folder))


def promo_history_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate history, rewrite it partitioned by month and return the result."""
    return history.run_compaction(TableStore.scratch(spark, folder))


def promo_archive_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report live totals, archived totals and mismatches per promotion code."""
    return audits.audit_archive(
        *read_tables(spark, folder, LIVE, "retired_codes", HISTORY)
    )


def promo_history_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a reproducible random sample of archived transactions per code for manual audit."""
    return audits.draw_audit_sample(read_table(spark, folder, HISTORY))


def approx_promo_item_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct item count per code in the live and history tables."""
    return audits.estimate_distinct_items(*read_tables(spark, folder, LIVE, HISTORY))


def archive_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the live rows eligible for archiving."""
    return archive.candidates(*read_tables(spark, folder, LIVE, "retired_codes"))


def archive_schedule(
    spark: SparkSession, folder: str, limits: ArchiveLimits = ArchiveLimits()
) -> DataFrame:
    """Return the planned run and batch number for each archive candidate."""
    return archive.build_archive_schedule(
        *read_tables(spark, folder, LIVE, "retired_codes"), limits
    ).rows
