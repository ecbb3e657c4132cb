"""Nightly maintenance jobs: backfill, archive, rewards and workbook load, with a summary of what each wrote."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablekeeper.plans.mail.backfill import BackfillRule, run_backfill
from tablekeeper.plans.promotions.archive import (
    HISTORY,
    LIVE,
    ArchiveLimits,
    run_archive,
)
from tablekeeper.plans.rewards.campaign import (
    ACTIVE,
    TARGET_TABLES,
    SOURCE_TABLES,
    Campaign,
)
from tablekeeper.plans.rewards.daily import run_daily
from tablekeeper.plans.workbooks.loading import LOG, run_folder_load, run_workbook_load
from tablekeeper.session import run_in_background
from tablekeeper.settings import Settings
from tablekeeper.sources.store import JobFailed, TableStore
from tablekeeper.sources.workbooks import read_workbook_folder

SUMMARY_TABLE = "run_summary"
_SUMMARY_SCHEMA = "as_of timestamp_ntz, job string, measure string, row_count bigint"


@dataclass(frozen=True)
class Run:
    """The inputs to a job: the table store, the run time and the settings, with defaults applied."""

    store: TableStore
    as_of: datetime
    settings: Settings = field(default_factory=Settings)

    @property
    def rule(self) -> BackfillRule:
        """The ``backfill.*`` settings."""
        return self.settings.section("backfill", BackfillRule())

    @property
    def limits(self) -> ArchiveLimits:
        """The ``archive.*`` settings."""
        return self.settings.section("archive", ArchiveLimits())

    @property
    def campaign(self) -> Campaign:
        """The ``rewards.*`` settings."""
        return self.settings.section("rewards", Campaign())

    @property
    def workbooks(self) -> DataFrame | None:
        """The files under ``workbook.folder``, or None to use the ``workbooks`` table."""
        folder = self.settings.get("workbook.folder", "")
        return read_workbook_folder(self.store.spark, folder) if folder else None


def _count_by_condition(rows: DataFrame, **conditions: str) -> dict[str, int]:
    return (
        rows.selectExpr(
            *(
                f"count_if({condition}) AS {name}"
                for name, condition in conditions.items()
            )
        )
        .first()
        .asDict()
    )


def _run_backfill_job(run: Run) -> dict[str, int]:
    attempted = run_backfill(run.store, run.rule)
    return _count_by_condition(
        attempted,
        selected="true",
        filled="delivery_time IS NOT NULL",
        rejected="reject_reason IS NOT NULL",
    )


def _run_archive_job(run: Run) -> dict[str, int]:
    result = run_archive(run.store, run.limits)
    return {"candidates": result.candidates, "moved": result.moved.count()}


def _run_rewards_job(run: Run) -> dict[str, int]:
    outcomes = {
        "revoked": "NOT eligible",
        "activated": f"point_status = '{ACTIVE}'",
        "failed": f"eligible AND point_status != '{ACTIVE}'",
    }
    result = run_daily(run.store, run.campaign, run.as_of)
    if result is None:
        return dict.fromkeys(("qualified", "granted", *outcomes), 0)
    return {
        "qualified": result.qualified.count(),
        "granted": result.granted.count(),
        **_count_by_condition(result.turns, **outcomes),
    }


def _run_workbook_job(run: Run) -> dict[str, int]:
    if folder := run.settings.get("workbook.folder", ""):
        run_folder_load(run.store, folder)
    else:
        run_workbook_load(run.store)
    totals = (
        "count(*) AS files",
        "count_if(status = 'unreadable') AS unreadable",
        "coalesce(sum(rows_loaded), 0) AS rows",
    )
    return run.store.read(LOG).selectExpr(*totals).first().asDict()


# Job name -> (function, input tables). Each function computes its row counts from the files it wrote.
JOBS: dict[str, tuple[Callable[[Run], dict[str, int]], tuple[str, ...]]] = {
    "backfill": (_run_backfill_job, ("mail",)),
    "archive": (_run_archive_job, (LIVE, HISTORY, "retired_codes")),
    "rewards": (_run_rewards_job, (*SOURCE_TABLES, *TARGET_TABLES)),
    "workbook": (_run_workbook_job, ("workbooks",)),
}


def run_maintenance(run: Run, jobs: Sequence[str] = tuple(JOBS)) -> DataFrame:
    """Run the jobs concurrently, since they share no tables, and append their counts to ``run_summary``.

    All inputs are validated before anything is written. A failing job does not block the others: their output
    is committed and summarised, and then :class:`JobFailed` is raised with the names of the failed jobs.
    """
    inputs = {table for job in jobs for table in JOBS[job][1]}
    run.store.snapshot().check(
        *(inputs - {"workbooks"} if run.settings.get("workbook.folder", "") else inputs)
    )
    spark = run.store.spark
    futures = {
        job: run_in_background(spark, lambda job=job: JOBS[job][0](run))
        for job in dict.fromkeys(jobs)
    }
    failures = {
        job: future.exception() for job, future in futures.items() if future.exception()
    }
    counts = [
        {"as_of": run.as_of, "job": job, "measure": measure, "row_count": row_count}
        for job, future in futures.items()
        if job not in failures
        for measure, row_count in future.result().items()
    ]
    with run.store.change("run summary") as txn:
        schema = StructType.fromDDL(_SUMMARY_SCHEMA)
        summary = spark.createDataFrame(
            pa.Table.from_pylist(counts, to_arrow_schema(schema)), schema
        )
        txn.append(SUMMARY_TABLE, summary.hint("rebalance"))
    if failures:
        details = "; ".join(
            f"job {job} failed: {error}" for job, error in failures.items()
        )
        raise JobFailed(details) from next(iter(failures.values()))
    return txn.written(SUMMARY_TABLE)
