"""Running aggregates over ordered groups of any size.

A window function processes each group in a single task. This module splits skewed groups into consecutive
segments instead. Each segment is scanned independently, then combined with the aggregate of the preceding segments.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    greatest,
    lag,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tablekeeper.functions.columns import ColumnOrName, null_to_zero, sort_key
from tablekeeper.operators.joins import null_safe_join
from tablekeeper.operators.skew import Skew, measure_skew

# Sampled boundaries produce uneven segments, so each task gets several to balance the load.
_SEGMENTS_PER_TASK = 8
_MAX_BOUNDARIES = 20_000
_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class RunningMeasure:
    """An aggregate over preceding rows, defined in the stages needed to compute it by segment."""

    scan: Callable[[WindowSpec], Column]
    summarise: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: ColumnOrName) -> RunningMeasure:
    """Build a running sum over the group's preceding rows (0 if there are none)."""
    return RunningMeasure(
        scan=lambda window: null_to_zero(
            F.sum(value).over(_preceding_rows_frame(window))
        ),
        summarise=lambda order_key: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(
            _preceding_rows_frame(window)
        ),
        combine=lambda local_sum, carried_sum: local_sum + null_to_zero(carried_sum),
    )


def max_before(value: ColumnOrName) -> RunningMeasure:
    """Build a running maximum over the group's preceding rows (null if there are none)."""
    return _extreme_before(value, F.max, greatest)


def min_before(value: ColumnOrName) -> RunningMeasure:
    """Build a running minimum over the group's preceding rows (null if there are none)."""
    return _extreme_before(value, F.min, least)


def _extreme_before(
    value: ColumnOrName, aggregate: Callable, combine: Callable
) -> RunningMeasure:
    return RunningMeasure(
        scan=lambda window: aggregate(value).over(_preceding_rows_frame(window)),
        summarise=lambda order_key: aggregate(value),
        carry=lambda summary, window: aggregate(summary).over(
            _preceding_rows_frame(window)
        ),
        combine=combine,
    )


def previous_row(*columns: str) -> RunningMeasure:
    """Build a lag measure returning the previous row's ``columns`` as a struct (null for a group's first row)."""
    return RunningMeasure(
        scan=lambda window: lag(struct(*columns)).over(window),
        summarise=lambda order_key: max_by(struct(*columns), order_key),
        carry=lambda summary, window: lag(summary).over(window),
        combine=coalesce,
    )


def with_running_measures(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: Mapping[str, RunningMeasure],
    skew: Skew | None = None,
) -> DataFrame:
    """Add one column per measure, computed over the preceding rows in each row's group.

    Rows are grouped by ``group_by``, treating null as a regular value. ``order_by`` is ascending with nulls first
    and should have few ties, since tied rows stay in the same segment.
    ``skew`` describes the first ``group_by`` column and is measured if omitted. With hot keys, ``df`` is
    read three times, so it should be materialized or cheap to compute.
    """
    skew = measure_skew(df, group_by[0]) if skew is None else skew
    if not skew:
        window = Window.partitionBy(*group_by).orderBy(*order_by)
        return df.withColumns(
            {name: measure.scan(window) for name, measure in measures.items()}
        )

    is_hot_key = skew.covers(group_by[0])
    order_key = sort_key(*group_by, *order_by)
    segment = when(
        is_hot_key,
        _segment_number(
            df.filter(is_hot_key), order_key, skew.task_rows // _SEGMENTS_PER_TASK
        ),
    )
    carry_window = Window.partitionBy(*group_by).orderBy("_segment")
    carry_exprs = (
        measure.carry(col(name), carry_window).alias(name)
        for name, measure in measures.items()
    )
    carry_df = (
        df.filter(is_hot_key)
        .groupBy(*group_by, segment.alias("_segment"))
        .agg(
            *(
                measure.summarise(order_key).alias(name)
                for name, measure in measures.items()
            )
        )
        .select(
            *group_by,
            "_segment",
            row_number().over(carry_window).alias("_nth"),
            struct(*carry_exprs).alias("_carried"),
        )
        .filter(col("_nth") > 1)
    )
    segment_window = Window.partitionBy(*group_by, "_segment").orderBy(*order_by)
    scan_exprs = {
        name: measure.scan(segment_window) for name, measure in measures.items()
    }
    combine_exprs = {
        name: measure.combine(col(name), col("_carried")[name])
        for name, measure in measures.items()
    }
    scanned = df.withColumn("_segment", segment).withColumns(scan_exprs)
    # Only groups that span a segment boundary carry values over, so at most one row per boundary is broadcast.
    joined = null_safe_join(
        scanned, broadcast(carry_df), [*group_by, "_segment"], "left"
    )
    return joined.withColumns(combine_exprs).select(*df.columns, *measures)


def _segment_number(df: DataFrame, order_key: Column, rows_per_segment: int) -> Column:
    """Build an expression that maps ``order_key`` to a segment of about ``rows_per_segment`` consecutive rows.

    Segment boundaries are sampled from the sort keys, so they adapt to any data distribution.
    They are embedded as a literal of bounded size, which is binary searched for each row.
    """
    order_keys = df.select(order_key.alias("cut"))
    sample_hash = xxhash64("cut")
    sample = (
        order_keys.filter(pmod(sample_hash, lit(max(rows_per_segment, 1))) == 0)
        .distinct()
        .orderBy(sample_hash)
    )
    json_keys = [
        text
        for (text,) in sample.limit(_MAX_BOUNDARIES)
        .select(to_json("cut", _LOSSLESS_JSON_OPTIONS))
        .collect()
    ]
    boundaries = from_json(
        lit(f"[{','.join(json_keys)}]"),
        ArrayType(order_keys.schema["cut"].dataType),
        _LOSSLESS_JSON_OPTIONS,
    )

    def advance_search(index: Column, stride: Column) -> Column:
        boundary_reached = (
            try_element_at(sort_array(boundaries), index + stride) <= order_key
        )
        return when(boundary_reached, index + stride).otherwise(index)

    strides = [2**power for power in reversed(range(len(json_keys).bit_length() + 1))]
    return F.aggregate(lit(strides), lit(0), advance_search)
