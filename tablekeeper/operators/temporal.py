"""Temporal joins and aggregations that use an ordered scan per key instead of a many-to-many join."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from tablekeeper.functions.dates import latest_first_sort_key
from tablekeeper.operators.joins import union_all
from tablekeeper.operators.ranking import with_row_ids
from tablekeeper.operators.running import (
    RunningMeasure,
    max_before,
    min_before,
    with_running_measures,
    sum_before,
)
from tablekeeper.operators.skew import Skew, is_broadcastable, salted_join
from tablekeeper.session import materialize


def merge_periods(
    periods: DataFrame,
    group_by: Sequence[str],
    start_col: str,
    end_col: str,
    skew: Skew,
) -> DataFrame:
    """Merge the periods in each group that overlap or share an endpoint, directly or transitively.

    Returns one row per merged period: the ``group_by`` columns, ``period_start``, ``period_end``, ``terms`` (the
    number of distinct periods merged) and ``previous_end`` (the end of the group's previous merged period).
    """
    order_by = [start_col, end_col]
    df = with_running_measures(
        periods.select(*group_by, start_col, end_col).distinct(),
        group_by,
        order_by,
        {"reach": max_before(end_col)},
        skew,
    )
    starts_new_period = isnull("reach") | (col(start_col) > col("reach"))
    df = df.withColumn("opening", when(starts_new_period, col(start_col)))
    df = with_running_measures(
        materialize(df) if skew else df,
        group_by,
        order_by,
        {"opened": max_before("opening")},
        skew,
    )
    return df.groupBy(
        *group_by, coalesce("opening", "opened").alias("period_start")
    ).agg(
        F.max(end_col).alias("period_end"),
        count("*").alias("terms"),
        F.max(when(isnotnull("opening"), col("reach"))).alias("previous_end"),
    )


def join_latest_ending_period(
    df: DataFrame,
    time_col: str,
    periods: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    skew: Skew,
) -> DataFrame:
    """Add ``start_col`` and ``end_col`` from the latest-ending period that starts at or before each row's ``time_col``.

    If any of the key's periods covers the timestamp, the selected one does. Otherwise it is the most recently expired.
    Ties are broken by the latest start. Both columns are null if no period has started.
    """
    facts = periods.select(
        key,
        col(start_col).alias("_position"),
        struct(end_col, start_col).alias("_period"),
    )
    joined = _with_measures_as_of(
        df.withColumn("_position", col(time_col)),
        facts,
        key,
        {"_best": max_before("_period")},
        skew,
    )
    return joined.select(*df.columns, f"_best.{start_col}", f"_best.{end_col}")


def aggregate_events_in_windows(
    windows: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    amount_col: str,
    skew: Skew,
) -> DataFrame:
    """Aggregate each key's events per window, from ``since`` (inclusive) to ``until`` (exclusive).

    ``windows`` must have no duplicate rows. Non-empty windows are returned with ``events`` (the event count),
    ``total`` (the sum of ``amount_col``) and ``earliest`` (a struct of the first event's columns, with ties broken
    by those columns in order). The cost is linear even when one key has many windows and many events.
    """
    # Scan in descending time order, so each window bound aggregates the events at or after it.
    value_cols = [name for name in events.columns if name not in (key, time_col)]
    facts = events.select(
        key,
        latest_first_sort_key(time_col).alias("_position"),
        struct(time_col, *value_cols).alias("_event"),
    )
    bounds = windows.withColumn("_sign", explode(lit([1, -1])))
    is_start = col("_sign") == 1
    bounds = bounds.withColumn(
        "_position",
        latest_first_sort_key(when(is_start, col("since")).otherwise(col("until"))),
    )
    measures = {
        "_events": sum_before(isnotnull("_event").cast("bigint")),
        "_total": sum_before(f"_event.{amount_col}"),
        "_earliest": min_before("_event"),
    }
    return (
        _with_measures_as_of(bounds, facts, key, measures, skew)
        .groupBy(*windows.columns)
        .agg(
            F.sum(col("_sign") * col("_events")).alias("events"),
            F.sum(when(is_start, col("_total")).otherwise(-col("_total"))).alias(
                "total"
            ),
            F.min(when(is_start, col("_earliest"))).alias("earliest"),
        )
        .filter(col("events") > 0)
    )


def join_events_until_total(
    windows: DataFrame,
    events: DataFrame,
    key: str,
    order_by: Sequence[str],
    amount_col: str,
    threshold: Decimal,
    skew: Skew,
    window_skew: Skew | None = None,
) -> DataFrame:
    """Join each window to its key's events from ``since``, at least until their running total exceeds ``threshold``.

    ``order_by`` is the event time, then the event ID. Amounts must be positive. Events at or after ``until`` are
    excluded. With hot keys, each key's running total is split into buckets of width ``threshold``, so a window
    joins to only two buckets instead of all of its key's events.
    ``skew`` describes the events. Pass ``window_skew`` to avoid measuring skew again for reused windows.
    """
    in_window = (col(order_by[0]) >= col("since")) & (col(order_by[0]) < col("until"))
    if not skew:
        return salted_join(
            windows, events, key, skew=None if is_broadcastable(events) else window_skew
        ).filter(in_window)
    combined = with_row_ids(
        union_all(windows.withColumn(order_by[0], col("since")), events), "_id"
    )
    combined = materialize(
        with_running_measures(
            combined,
            [key],
            [*order_by, "_id"],
            {"_before": sum_before(amount_col)},
            skew,
        )
    )
    bucket_index = floor(col("_before") / max(threshold, 1)).cast("bigint")
    current_bucket, next_bucket = (
        xxhash64(key, bucket_index + offset) for offset in (0, 1)
    )
    bucketed_windows = combined.dropna(subset="since").select(
        *windows.columns, explode(array(current_bucket, next_bucket)).alias("_stretch")
    )
    bucketed_events = combined.dropna(subset=amount_col).select(
        *events.columns, current_bucket.alias("_stretch")
    )
    return (
        salted_join(bucketed_windows, bucketed_events, ["_stretch", key])
        .filter(in_window)
        .drop("_stretch")
    )


def _with_measures_as_of(
    probes: DataFrame,
    facts: DataFrame,
    key: str,
    measures: Mapping[str, RunningMeasure],
    skew: Skew,
) -> DataFrame:
    """Add ``measures`` to each probe row, computed over its key's facts at or before its ``_position``."""
    combined = union_all(
        probes.withColumn("_probe", lit(True)), facts.dropna(subset=[key, "_position"])
    )
    order_by = ["_position", "_probe"]
    if skew:
        # Break ties by row ID so that many rows at the same position can still be split into segments.
        combined = with_row_ids(combined, "_id")
        order_by = [*order_by, "_id"]
    return with_running_measures(combined, [key], order_by, measures, skew).filter(
        "_probe"
    )
