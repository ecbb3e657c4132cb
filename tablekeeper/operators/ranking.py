"""Select and number rows by an explicit sort order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    percentile_approx,
    shiftright,
    struct,
)

from tablekeeper.functions.columns import ColumnOrName, column, sort_key
from tablekeeper.operators.skew import is_broadcastable
from tablekeeper.session import materialize

# monotonically_increasing_id() stores the row offset in this many low bits and the partition ID in the high bits.
_ROW_OFFSET_BITS = 33
_QUANTILE_ACCURACY = 2**12


@dataclass(frozen=True)
class NumberedRows:
    """A materialized DataFrame of consecutively numbered rows, with its row count."""

    rows: DataFrame
    count: int


def first_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *aggregates: Column,
) -> DataFrame:
    """Return the first row per key (ascending, nulls first), with any ``aggregates`` over its group.

    Uses an aggregation rather than a window, so each task shuffles only one row per key.
    """
    return _one_per_key(df, key, min_by, order_by, aggregates)


def last_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *aggregates: Column,
) -> DataFrame:
    """Return the last row per key. Otherwise behaves like :func:`first_per_key`."""
    return _one_per_key(df, key, max_by, order_by, aggregates)


def _one_per_key(df, key, select_fn, order_by, aggregates) -> DataFrame:
    values = struct(*(name for name in df.columns if name not in key))
    aggregated = df.groupBy(*key).agg(
        select_fn(values, sort_key(*order_by)).alias("_row"), *aggregates
    )
    return aggregated.select(
        *("_row.*" if name == "_row" else name for name in aggregated.columns)
    )


def assign_ids(
    df: DataFrame, order_by: Sequence[ColumnOrName], id_col: str, start: int = 1
) -> NumberedRows:
    """Assign consecutive IDs from ``start`` in the given order, without moving all rows to a single partition.

    Rows are range-partitioned and numbered within each partition. Only the partition sizes are collected.
    The result is materialized, so the IDs stay stable across multiple writes and executor loss.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(id_col, monotonically_increasing_id())
    )
    partition_id = shiftright(id_col, _ROW_OFFSET_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    start_ids = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=start,
    )
    start_id = expr(f"array({', '.join(f'{number}L' for number in start_ids)})")[
        partition_id
    ]
    return NumberedRows(
        sorted_df.withColumn(id_col, start_id + col(id_col) % 2**_ROW_OFFSET_BITS),
        sum(row_counts.values()),
    )


def take_lowest(
    df: DataFrame, key: str, count: int, rank_col: str
) -> tuple[NumberedRows, int]:
    """Return the ``count`` rows with the lowest numeric key, numbered from 1, and the input row count.

    ``limit`` would send ``count`` rows from every task to a single task. Instead, approximate quantiles give a
    cutoff key with enough rows below it, and only those rows are sorted.
    """
    if is_broadcastable(df):
        numbered = assign_ids(df, [key], rank_col)
        total = numbered.count
    else:
        candidates, total = _prune_high_keys(df, key, count)
        numbered = assign_ids(candidates, [key], rank_col)
    return (
        NumberedRows(numbered.rows.filter(col(rank_col) <= count), min(total, count)),
        total,
    )


def _prune_high_keys(df: DataFrame, key: str, count: int) -> tuple[DataFrame, int]:
    probabilities = [
        2**exponent / _QUANTILE_ACCURACY
        for exponent in range(1, _QUANTILE_ACCURACY.bit_length())
    ]
    total, quantiles = df.agg(
        F.count("*"), percentile_approx(key, probabilities, _QUANTILE_ACCURACY)
    ).first()
    cutoffs = (
        q
        for p, q in zip(probabilities, quantiles or [])
        if (p - 1 / _QUANTILE_ACCURACY) * total > count + 1
    )
    if (cutoff := next(cutoffs, None)) is not None:
        # The quantile summary stores keys as doubles, so a very large key may have been rounded down.
        df = df.filter(col(key) <= min(cutoff + (abs(cutoff) >> 50), 2**63 - 1))
    return df, total


def chunk_number(row_number: ColumnOrName, size: int) -> Column:
    """Return the 1-based chunk number for ``row_number``, given ``size`` rows per chunk."""
    return call_function("div", column(row_number) + (size - 1), lit(size))


def with_row_ids(df: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Add a unique row ID and materialize the result, so that duplicate rows can be referenced individually."""
    return materialize(df.withColumn(id_col, monotonically_increasing_id()))
