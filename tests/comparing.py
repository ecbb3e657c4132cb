"""Helpers for comparing Spark results with DuckDB results and with each other, as multisets of rows."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tablekeeper.sources.schemas import SCHEMAS

_SPARK_TYPES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
    "varchar[]": "array<string>",
}


def connect_duckdb(folder) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(folder) / f"{table}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def fetch(folder, sql: str) -> list[tuple]:
    with connect_duckdb(folder) as connection:
        return connection.sql(sql).fetchall()


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    def normalize(value):
        if isinstance(value, (list, tuple)):
            return tuple(map(normalize, value))
        return round(value, 9) if isinstance(value, float) else value

    return Counter(
        map(normalize, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual, expected = to_multiset(actual), to_multiset(expected)
    extra, missing = (
        sorted((a - b).items(), key=repr)
        for a, b in ((actual, expected), (expected, actual))
    )
    assert (
        not extra and not missing
    ), f"{len(extra)} unexpected: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def assert_matches_sql(actual: DataFrame, folder, sql: str) -> None:
    """Assert that a DataFrame has the same column names, column order, types and rows as a DuckDB query result."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        types = [str(dtype).lower() for dtype in expected.types]
        assert actual.dtypes == [
            (name, _SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(expected.columns, types)
        ]
        assert_same_rows(actual, expected.fetchall())


def collect_task_metrics(spark, action) -> Counter:
    """Run an action and return the number of rows its tasks ``read`` from files, ``shuffled`` and ``wrote``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    totals = Counter()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In a long session, Spark soon evicts skipped stages from the status store.
    for stage in map(
        status_store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids)
    ):
        totals.update(
            read=stage.inputRecords(),
            shuffled=stage.shuffleWriteRecords(),
            wrote=stage.outputRecords(),
        )
    return totals


def run_subtests(subtests, check, cases: dict) -> None:
    """Run ``check(*case)`` for each case concurrently, and report each as a named subtest."""
    with ThreadPoolExecutor(max_workers=5) as pool:
        for name, future in {
            name: pool.submit(check, *case) for name, case in cases.items()
        }.items():
            with subtests.test(name):
                future.result()
