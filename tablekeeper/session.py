"""Spark session setup and helpers for materializing intermediate results in a shared folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tablekeeper.sources.files import locate

T = TypeVar("T")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The remaining settings reduce query planning overhead, which adds up in jobs with many short steps.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
}

# Concurrent writers let a task skip sorting by the partition column when its cardinality is low.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

# Folders created by ``materialize``, tracked per DataFrame and for the current ``temporary_steps`` scope.
_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_TEMPORARY_FOLDERS: ContextVar[list[str]] = ContextVar("temporary_folders")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session tuned for these jobs. The tuning does not affect their results."""
    builder = SparkSession.builder.appName("tablekeeper").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply runtime settings for the duration of a ``with`` block."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """The folder, visible to every executor, that ``spark.checkpoint.dir`` names.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablekeeper-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, split_by: str | None = None) -> DataFrame:
    """Write ``rows`` to the shared folder as Parquet and read them back. The files are deleted on application exit.

    The data survives executor loss. Written files also have a known size, whereas a checkpoint inherits
    the size estimate of the plan it replaces, so Spark chooses better join strategies.
    ``split_by`` is an optional low-cardinality partition column, which must be the last column. Filters on it benefit
    from partition pruning. Its values become folder names, so an empty string is read back as null.
    """
    spark = rows.sparkSession
    folder = new_temp_path(spark, "step")
    if split_by:
        with session_settings(spark, _CONCURRENT_WRITER_CONF):
            rows.write.partitionBy(split_by).parquet(folder)
    else:
        rows.write.parquet(folder)
    fs, path = locate(spark, folder)
    fs.deleteOnExit(path)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _MATERIALIZED_FOLDERS[materialized_df] = folder
    _TEMPORARY_FOLDERS.get([]).append(folder)
    return materialized_df


def replace_materialized(earlier: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize the next iteration of a loop and release ``earlier``, which must come from ``materialize``."""
    materialized_df = materialize(rows)
    release(earlier)
    return materialized_df


def release(materialized_df: DataFrame) -> None:
    """Delete the files backing a DataFrame returned by ``materialize``. It must not be read afterwards."""
    _remove_materialized_folder(
        materialized_df.sparkSession, _MATERIALIZED_FOLDERS.pop(materialized_df)
    )


def materialize_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``job`` and clean up its intermediate results, even if it fails."""
    outer_context = copy_context()
    with temporary_steps(spark):
        return outer_context.run(materialize, job())


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in a ``with`` block on exit, so that a long-running job does not fill the disk."""
    folders: list[str] = []
    token = _TEMPORARY_FOLDERS.set(folders)
    try:
        yield
    finally:
        _TEMPORARY_FOLDERS.reset(token)
        for folder in folders:
            _remove_materialized_folder(spark, folder)


def _remove_materialized_folder(spark: SparkSession, folder: str) -> None:
    fs, path = locate(spark, folder)
    fs.delete(path, True)
    fs.cancelDeleteOnExit(path)


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` on executor disks for the duration of a ``with`` block, so its jobs compute them only once.

    Partitions on a lost executor are recomputed, so this suits DataFrames with a short lineage.
    """
    # Let AQE coalesce the cached output; otherwise even a few rows would stay spread over all shuffle partitions.
    with session_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_background(spark: SparkSession, action: Callable[[], T]) -> Future[T]:
    """Submit a Spark action asynchronously, so that independent actions share the cluster."""
    pool = ThreadPoolExecutor(max_workers=1)
    future = pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
    pool.shutdown(wait=False)
    return future


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results. A failure is raised only after all finish."""
    futures = [run_in_background(spark, action) for action in actions]
    wait(futures)
    return [future.result() for future in futures]
