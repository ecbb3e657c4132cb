"""Test the generic operators against the plain Spark equivalents they replace."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from tablekeeper.operators import mutations, temporal
from tablekeeper.operators.ranking import assign_ids, first_per_key, take_lowest
from tablekeeper.operators.running import (
    max_before,
    min_before,
    previous_row,
    with_running_measures,
    sum_before,
)
from tablekeeper.operators.skew import (
    NO_SKEW,
    Skew,
    measure_skew,
    repeat_rows,
    salted_join,
)
from tablekeeper.session import session_settings
from tests.building import create_df
from tests.comparing import assert_same_rows

ROW_COUNT = 60_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with a pseudorandom sort column, where a third of the keys are 7 and a sixth are null."""
    key = expr("CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 != 1 THEN id % 5000 END")
    df = spark.range(ROW_COUNT, numPartitions=4).select(
        "id", key.alias("key"), xxhash64("id").alias("at")
    )
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield df.withColumn("value", expr("nullif(id % 11, 3) - 5"))


def max_partition_size(df) -> int:
    return (
        df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def test_measure_skew_flags_only_keys_that_would_overload_a_task(skewed):
    assert set(measure_skew(skewed, "key").values) == {7, None}
    assert not measure_skew(skewed, "id")
    assert not measure_skew(skewed.limit(500), "key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    right_df = create_df(
        spark, "key bigint, label string", [(7, "a"), (7, "b"), (8, "c"), (None, "d")]
    )
    assert_same_rows(
        salted_join(skewed, right_df, "key", how), skewed.join(right_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    right_df = spark.range(5000).selectExpr("id AS key")
    assert max_partition_size(skewed.join(right_df, "key", "left")) > ROW_COUNT / 3
    assert (
        max_partition_size(salted_join(skewed, right_df, "key", "left")) < ROW_COUNT / 4
    )


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="cannot be salted"):
        salted_join(skewed, skewed, "key", "full")


def test_running_measures_match_window_functions_and_split_skewed_groups(skewed):
    window = Window.partitionBy("key").orderBy("at")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        coalesce(F.sum("value").over(preceding_window), lit(0)),
        F.max("id").over(preceding_window),
        F.min("id").over(preceding_window),
        lag(struct("value")).over(window),
    )
    measures = {
        "sum": sum_before("value"),
        "max": max_before("id"),
        "min": min_before("id"),
        "lag": previous_row("value"),
    }
    actual_df = with_running_measures(skewed, ["key"], ["at"], measures)
    assert_same_rows(actual_df, expected_df)
    assert max_partition_size(actual_df.filter("sum > -1e9")) < ROW_COUNT / 3


def test_assign_ids_generates_consecutive_ordered_ids_in_parallel(skewed):
    numbered = assign_ids(skewed, ["at"], "number", start=5_000_000_000)
    assert numbered.count == ROW_COUNT
    assert [row.number for row in numbered.rows.orderBy("at").collect()] == list(
        range(5_000_000_000, 5_000_000_000 + ROW_COUNT)
    )
    assert len(numbered.rows.inputFiles()) == 8


@pytest.mark.parametrize("count", [0, 1, 900, ROW_COUNT - 1, ROW_COUNT + 1])
def test_take_lowest_limits_number_of_rows_sorted(spark, skewed, count):
    # Consecutive keys of this magnitude are indistinguishable at double precision.
    df = skewed.select((col("id") + 2**62).alias("id"))
    lowest, total_count = take_lowest(df, "id", count, "place")
    assert (lowest.count, total_count) == (min(count, ROW_COUNT), ROW_COUNT)
    assert_same_rows(
        lowest.rows, [(2**62 + index, index + 1) for index in range(lowest.count)]
    )
    assert spark.read.parquet(*lowest.rows.inputFiles()).count() <= 2 * count + 5000


def test_repeat_rows_distributes_copies_across_partitions(spark):
    counts = {"none": 0, "one": 1, "chunk": 10_000, "more": 10_001, "many": 400_000}
    copies_df = repeat_rows(
        create_df(spark, "name string, times bigint", list(counts.items())), "times"
    )
    assert dict(copies_df.groupBy("name").count().collect()) == {
        name: count for name, count in counts.items() if count
    }
    assert max_partition_size(copies_df) < 150_000


def test_first_per_key_preserves_nulls_in_first_row(spark):
    df = create_df(
        spark,
        "key int, at int, text string",
        [(1, 2, "b"), (1, 1, None), (None, 5, "c"), (None, 5, "c")],
    )
    assert_same_rows(
        first_per_key(df, ["key"], ["at"], F.count("*").alias("n")),
        [(1, 1, None, 2), (None, 5, "c", 2)],
    )


def test_update_by_key_reads_original_values_and_respects_guard(spark):
    target_df = create_df(
        spark,
        "key int, a int, b int",
        [(1, 1, 2), (2, -1, 2), (3, None, 2), (4, 1, 2), (None, 1, 2)],
    )
    changes_df = create_df(spark, "key int", [(1,), (2,), (3,), (9,), (None,)])
    updated_df = mutations.update_by_key(
        target_df,
        changes_df,
        ["key"],
        {"a": col("b"), "b": col("a")},
        guard=col("a") > 0,
    )
    assert_same_rows(
        updated_df,
        [
            (1, 2, 1, True),
            (2, -1, 2, False),
            (3, None, 2, False),
            (4, 1, 2, False),
            (None, 1, 2, False),
        ],
    )


def test_append_rows_allows_missing_columns_and_rejects_extra_columns(spark):
    target_df = create_df(spark, "key bigint, text string", [(1, "a")])
    assert_same_rows(
        mutations.append_rows(target_df, create_df(spark, "key int", [(1,)])),
        [(1, "a"), (1, None)],
    )
    with pytest.raises(ValueError, match="no column other"):
        mutations.append_rows(target_df, create_df(spark, "other int", []))


@pytest.fixture
def timeline(spark):
    """Return windows and events over few distinct hours, skewed toward key 0, and the expected events per window."""
    rng = random.Random(0)
    start_time = datetime(2021, 3, 13)
    hours = [start_time + timedelta(hours=hour) for hour in range(60)]
    windows = [
        (window_id, rng.choice([0, 0, 1, 2]), *sorted(rng.sample(hours, 2)))
        for window_id in range(120)
    ]
    events = [
        (rng.choice([0, 0, 1, None]), rng.choice(hours), event_id, rng.randint(1, 9))
        for event_id in range(400)
    ]
    events_by_window = {
        window_id: sorted(
            (ts, event_id, amount)
            for event_key, ts, event_id, amount in events
            if event_key == key and start <= ts < end
        )
        for window_id, key, start, end in windows
    }
    return (
        create_df(
            spark,
            "window int, key int, since timestamp_ntz, until timestamp_ntz",
            windows,
        ),
        create_df(spark, "key int, at timestamp_ntz, event int, amount int", events),
        events_by_window,
    )


@pytest.mark.parametrize("skew", [NO_SKEW, Skew((0,), 40)], ids=["even", "hot"])
def test_aggregate_events_in_windows_returns_count_total_and_earliest_event(
    timeline, skew
):
    windows_df, events_df, events_by_window = timeline
    actual_df = temporal.aggregate_events_in_windows(
        windows_df, events_df, "key", "at", "amount", skew
    )
    expected = [
        (window_id, len(events), sum(event[2] for event in events), events[0])
        for window_id, events in events_by_window.items()
        if events
    ]
    assert_same_rows(
        actual_df.select("window", "events", "total", "earliest"), expected
    )


def test_join_events_until_total_joins_only_events_needed_to_exceed_threshold(timeline):
    windows_df, events_df, events_by_window = timeline
    joined_df = temporal.join_events_until_total(
        windows_df,
        events_df,
        "key",
        ["at", "event"],
        "amount",
        Decimal(20),
        Skew((0,), 40),
    )
    rows = joined_df.select("window", "at", "event", "amount").collect()
    for window_id, window_events in events_by_window.items():
        joined_events = sorted(
            tuple(row[1:]) for row in rows if row.window == window_id
        )
        total = sum(event[2] for event in joined_events)
        assert joined_events == window_events[: len(joined_events)]
        assert (joined_events == window_events or total > 20) and total < 2 * 20 + 9
