"""Move rows with retired promotion codes from the live table to history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit

from tablekeeper.functions.columns import null_to_zero
from tablekeeper.operators.joins import broadcast_if_few
from tablekeeper.operators.mutations import move_rows
from tablekeeper.operators.ranking import (
    NumberedRows,
    assign_ids,
    chunk_number,
    take_lowest,
)
from tablekeeper.operators.skew import salted_join
from tablekeeper.session import run_concurrently
from tablekeeper.sources.schemas import SCHEMAS, validate_schema
from tablekeeper.sources.store import Transaction, Snapshot, TableStore

LIVE = "promo_items"
HISTORY = "promo_items_history"
LOG = "promo_archive_log"
KEY = "transaction_number"


@dataclass(frozen=True)
class ArchiveLimits:
    """Batch size and row cap for an archive run. A run moves whole batches until it reaches the cap."""

    batch_size: int = 500
    cap: int = 200_000

    def __post_init__(self) -> None:
        if min(self.batch_size, self.cap) < 1:
            raise ValueError("batch_size and cap must be positive")

    @property
    def rows_per_run(self) -> int:
        """The cap, rounded up to whole batches."""
        return -(-self.cap // self.batch_size) * self.batch_size


def candidates(live: DataFrame, retired_codes: DataFrame) -> DataFrame:
    """Return the live rows with a retired code. Duplicate retired codes do not produce duplicate rows."""
    return salted_join(
        live, retired_codes.distinct(), "promotion_code", "left_semi"
    ).select(*live.columns)


def _candidate_numbers(live: DataFrame, retired_codes: DataFrame) -> DataFrame:
    return candidates(live.select(KEY, "promotion_code"), retired_codes).select(KEY)


def summarise_backlog(
    live: DataFrame, retired_codes: DataFrame, limits: ArchiveLimits = ArchiveLimits()
) -> DataFrame:
    """Return a one-row backlog summary. ``matched_pairs`` counts a row once per matching retired code entry."""
    live_counts, retired_counts = (
        df.groupBy("promotion_code").count() for df in (live, retired_codes)
    )
    totals = live_counts.join(
        retired_counts.withColumnRenamed("count", "listings"), "promotion_code"
    ).agg(
        null_to_zero(F.sum(col("count") * col("listings"))).alias("matched_pairs"),
        null_to_zero(F.sum("count")).alias("candidate_rows"),
        count("*").alias("candidate_codes"),
    )
    rows_next_run = least("candidate_rows", lit(limits.rows_per_run))
    return totals.withColumns(
        {
            "rows_next_run": rows_next_run,
            "batches_next_run": chunk_number(rows_next_run, limits.batch_size),
            "runs_needed": chunk_number("candidate_rows", limits.rows_per_run),
        }
    )


def build_archive_schedule(
    live: DataFrame, retired_codes: DataFrame, limits: ArchiveLimits
) -> NumberedRows:
    """Assign each candidate a row number (``place``), ``run_no`` and ``batch_no`` in ascending key order."""
    ranked = assign_ids(_candidate_numbers(live, retired_codes), [KEY], "place")
    position_in_run = (col("place") - 1) % limits.rows_per_run + 1
    schedule_columns = {
        "run_no": chunk_number("place", limits.rows_per_run),
        "batch_no": chunk_number(position_in_run, limits.batch_size),
    }
    return NumberedRows(ranked.rows.withColumns(schedule_columns), ranked.count)


def _read_validated_inputs(snapshot: Snapshot) -> tuple[DataFrame, DataFrame]:
    """Validate the history schema against the live schema, then return the live rows and retired codes."""
    snapshot.check(LIVE, HISTORY, "retired_codes")
    live, history, retired_codes = snapshot.read_all(LIVE, HISTORY, "retired_codes")
    validate_schema(HISTORY, history.schema, live.schema)
    return live, retired_codes


class ArchiveRun:
    """The live and history writes of one capped run. Neither is visible until the transaction commits.

    Candidate selection scans only two live table columns, and only files containing moved rows are rewritten.
    """

    def __init__(self, txn: Transaction, limits: ArchiveLimits = ArchiveLimits()):
        candidate_keys = _candidate_numbers(*_read_validated_inputs(txn))
        ranked, self.candidates = take_lowest(
            candidate_keys, KEY, limits.rows_per_run, "place"
        )
        batches = ranked.rows.select(
            KEY, chunk_number("place", limits.batch_size).alias("batch_no")
        )
        batches = broadcast_if_few(batches, ranked.count)
        self._change = txn
        self._affected = txn.excerpt(LIVE, batches.select(KEY))
        self._kept, self.moved = move_rows(self._affected.rows, batches, KEY)

    def write_history(self) -> None:
        """Append the moved rows to history and update ``moved`` to read from the written files."""
        staged = self._change.store.stage(HISTORY, self.moved)
        self._change.append(HISTORY, staged.only(SCHEMAS[HISTORY]))
        self.moved = self._change.store.scan(staged)

    def write_live(self) -> None:
        """Write the live table without the moved rows."""
        self._change.replace_excerpt(self._affected, self._kept)


def run_archive(
    store: TableStore, limits: ArchiveLimits = ArchiveLimits()
) -> ArchiveRun:
    """Move up to ``limits.rows_per_run`` candidates to history. Writes nothing if there are no candidates.

    An interrupted run commits nothing, so a retry moves the same rows exactly once.
    """
    with store.change("promotion archive") as txn:
        run = ArchiveRun(txn, limits)
        if run.candidates:
            run.write_live()
            run.write_history()
    return run


def run_drain(store: TableStore, limits: ArchiveLimits = ArchiveLimits()) -> DataFrame:
    """Archive all candidates in capped runs, committing after each, and return the batch log.

    Rewriting the live table for every run would take quadratic time, so it is split once into retained rows and
    rows to archive. Each commit only advances the high-water mark up to which the latter belong to history.
    """
    snapshot = store.snapshot()
    schedule = build_archive_schedule(*_read_validated_inputs(snapshot), limits)
    previous_run_count = snapshot.marks.get("drain_runs", 0)
    batch_log = _build_batch_log(schedule, snapshot.read(HISTORY).count()).withColumn(
        "run_no", col("run_no") + previous_run_count
    )
    if not schedule.count:
        return batch_log
    retained_rows, rows_to_archive = move_rows(
        snapshot.read(LIVE),
        broadcast_if_few(schedule.rows.select(KEY), schedule.count),
        KEY,
    )
    staged_live, staged_history, staged_log = run_concurrently(
        store.spark,
        lambda: store.stage(LIVE, retained_rows),
        lambda: store.stage(HISTORY, rows_to_archive),
        lambda: store.stage(LOG, batch_log),
    )
    run_count, table_parts = -(-schedule.count // limits.rows_per_run), {
        table: snapshot.parts(table) for table in (LIVE, HISTORY, LOG)
    }
    high_water_marks = (
        store.scan(staged_log)
        .groupBy("run_no")
        .agg(F.max("last_number"))
        .orderBy("run_no")
    )
    for run_index, (run_no, high_water_mark) in enumerate(
        high_water_marks.collect(), start=1
    ):
        with store.change(f"promotion archive, run {run_index} of {run_count}") as txn:
            if any(txn.parts(table) != parts for table, parts in table_parts.items()):
                raise RuntimeError(
                    "another job has changed the promotion tables since the runs were planned"
                )
            table_parts = {
                LIVE: (
                    [staged_live, staged_history.where(f"{KEY} > {high_water_mark}")]
                    if run_index < run_count
                    else [staged_live]
                ),
                HISTORY: [
                    *snapshot.parts(HISTORY),
                    staged_history.where(f"{KEY} <= {high_water_mark}"),
                ],
                LOG: [*snapshot.parts(LOG), staged_log.where(f"run_no <= {run_no}")],
            }
            for table, parts in table_parts.items():
                txn.replace(table, *parts)
            txn.marks["drain_runs"] = run_no
    return store.scan(staged_log)


def _build_batch_log(schedule: NumberedRows, history_count: int) -> DataFrame:
    return schedule.rows.groupBy("run_no", "batch_no").agg(
        count("*").alias("moved_rows"),
        F.min(KEY).alias("first_number"),
        F.max(KEY).alias("last_number"),
        (schedule.count - F.max("place")).alias("remaining"),
        (history_count + F.max("place")).alias("history_rows"),
    )
