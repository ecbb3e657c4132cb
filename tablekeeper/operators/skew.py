"""Detect data skew and distribute hot keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from tablekeeper.functions.columns import ColumnOrName, column
from tablekeeper.session import get_shuffle_partitions

# A key with fewer rows is never worth splitting, regardless of its share of the table.
MIN_HOT_ROWS = 2_000
# Expected number of sampled rows for a key right at the hot key threshold.
_SAMPLED_PER_HOT_KEY = 50
_COPIES_PER_CHUNK = 10_000
_MIN_BYTES_PER_TASK = 128 * 1024


@dataclass(frozen=True)
class Skew:
    """The hot values of a key column and the target number of rows per task for each."""

    values: tuple = ()
    task_rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.values)

    def covers(self, key: ColumnOrName) -> Column:
        """Return a predicate matching rows with a hot key. Null can be a hot key."""
        is_hot_key = column(key).isin(
            [value for value in self.values if value is not None]
        )
        return is_hot_key | isnull(key) if None in self.values else is_hot_key


NO_SKEW = Skew()


def measure_skew(rows: DataFrame, key: str, total: int | None = None) -> Skew:
    """Sample ``rows`` to find the values of ``key`` that would fill at least half a shuffle partition.

    There are at most about two such values per partition, so the list stays small at any table size.
    It only affects how work is distributed, never the results. Pass the ``total`` row count if it is known.
    """
    keys = rows.select(key)
    total = keys.count() if total is None else total
    rows_per_task = max(
        total // (2 * get_shuffle_partitions(rows.sparkSession)), MIN_HOT_ROWS
    )
    if total <= rows_per_task:
        return NO_SKEW
    threshold = min(_SAMPLED_PER_HOT_KEY, rows_per_task)
    hot_keys = (
        keys.sample(threshold / rows_per_task, seed=0)
        .groupBy(key)
        .count()
        .filter(col("count") >= threshold)
        .collect()
    )
    return Skew(tuple(row[key] for row in hot_keys), rows_per_task)


def measure_join_skew(rows: DataFrame, key: str) -> Skew:
    """Run :func:`measure_skew` unless the table is broadcastable, in which case its join needs no skew handling."""
    return NO_SKEW if is_broadcastable(rows) else measure_skew(rows, key)


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark would auto-broadcast ``rows``. At that size, an extra optimization job does not pay off."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without triggering a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    skew: Skew | None = None,
) -> DataFrame:
    """Equi-join two DataFrames, salting the hot values of ``left``'s first join key to spread them across all tasks.

    Matching ``right`` rows are replicated to every task, so the first key should be one with few rows per value
    in ``right``. Pass ``skew`` when ``left`` is expensive to compute and its source table has the same skew.
    Spark's built-in skew handling is not enough: it skips a join if one side was just aggregated by the join key.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join cannot be salted, as it keeps unmatched rows of the copied side"
        )
    join_keys = [on] if isinstance(on, str) else list(on)
    if skew is None and not is_broadcastable(right):
        skew = measure_join_skew(left, join_keys[0])
    if not skew:
        return left.join(right, join_keys, how)
    num_partitions = get_shuffle_partitions(left.sparkSession)
    num_salts = 2 * num_partitions
    is_hot_key = skew.covers(join_keys[0])
    # The partition ID spreads identical rows read by different tasks. A random salt would change on a task retry.
    salt = pmod(F.hash(spark_partition_id(), *left.columns), lit(num_salts))
    salted = left.withColumn("_salt", when(is_hot_key, salt).otherwise(0))
    replicated = right.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot_key, num_salts - 1).otherwise(0)))
    )
    # Repartition explicitly, or Spark would coalesce partitions by input size regardless of the join's output size.
    return (
        salted.repartition(num_partitions, *join_keys, "_salt")
        .join(replicated, [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def repeat_rows(rows: DataFrame, count: str) -> DataFrame:
    """Repeat each row the number of times given in its ``count`` column, and drop that column.

    Large counts are split into chunks first, so that multiple tasks generate the copies of a single row.
    """
    value_cols = [name for name in rows.columns if name != count]
    chunk_starts = sequence(lit(1), col(count), lit(_COPIES_PER_CHUNK))
    chunks = rows.filter(col(count) > 0).withColumn("_start", explode(chunk_starts))
    copy_numbers = sequence(
        col("_start"), least(count, col("_start") + (_COPIES_PER_CHUNK - 1))
    )
    return (
        chunks.repartition(
            get_shuffle_partitions(rows.sparkSession), *value_cols, "_start"
        )
        .withColumn("_copy", explode(copy_numbers))
        .select(*value_cols)
    )


def repartition_if_small(rows: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a small table across cores before expensive per-row work. Large tables are returned unchanged.

    Spark splits scans by size, so a few megabytes of JSON or zip files end up on a single core.
    Passing a unique key avoids the sort that Spark performs before round-robin repartitioning.
    """
    spark = rows.sparkSession
    size_bytes = estimate_size_bytes(rows)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
    )
    num_scan_partitions = (
        size_bytes
        // spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        + 1
    )
    return (
        rows.repartition(num_partitions, *unique_key)
        if num_partitions > num_scan_partitions
        else rows
    )


def repartition_for_write(rows: DataFrame, key: str) -> DataFrame:
    """Colocate each key's rows in a few tasks before a write partitioned by that key.

    The rebalance hint still splits large keys. However, it would coalesce a small table into one task that writes
    every partition directory sequentially, so small tables are repartitioned across the cores instead.
    """
    if is_broadcastable(rows):
        return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, key)
    return rows.hint("rebalance", key)
