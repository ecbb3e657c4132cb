"""Consolidate membership history, handling adjacent periods, overlaps and gaps between renewals."""

from __future__ import annotations

from datetime import date, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from tablekeeper.functions.columns import nulls_last
from tablekeeper.functions.dates import (
    days_between,
    first_run_on_or_after,
    last_run_on_or_before,
    latest_first_sort_key,
)
from tablekeeper.operators.ranking import first_per_key
from tablekeeper.operators.skew import NO_SKEW, measure_skew
from tablekeeper.operators.temporal import merge_periods
from tablekeeper.plans.members.validity import END, START, filter_active_periods

MEMBER_KEY = ["customer_number", "country_code"]


def get_latest_memberships(memberships: DataFrame) -> DataFrame:
    """Return the latest membership for each customer and country.

    Rows are ranked by enrolment, start and end date descending, with ties broken by the lowest status.
    """
    sort_keys = nulls_last(
        *(latest_first_sort_key(name) for name in ("enrolled_date", START, END)),
        "status",
    )
    return first_per_key(
        memberships, MEMBER_KEY, sort_keys, count("*").alias("source_rows")
    )


def merge_membership_periods(memberships: DataFrame) -> DataFrame:
    """Merge renewals into continuous periods and add the gap in days since the previous period."""
    periods = filter_active_periods(memberships)
    merged = merge_periods(
        periods, MEMBER_KEY, START, END, measure_skew(periods, "customer_number")
    )
    return merged.withColumn(
        "lapse_days", days_between("previous_end", "period_start")
    ).drop("previous_end")


def count_daily_members(
    memberships: DataFrame, first_date: date, last_date: date, clock: time
) -> DataFrame:
    """Count valid members per country at the daily run time ``clock``, with day-over-day gains and losses.

    Rather than being exploded into daily rows, each period contributes one gain and one loss to a running sum.
    """
    baseline_date = first_date - timedelta(days=1)
    periods = (
        filter_active_periods(memberships)
        .dropna(subset="country_code")
        .select(
            *MEMBER_KEY,
            greatest(first_run_on_or_after(START, clock), lit(baseline_date)).alias(
                "joins"
            ),
            date_add(least(last_run_on_or_before(END, clock), lit(last_date)), 1).alias(
                "leaves"
            ),
        )
    )
    # Pre-aggregate so that each member has at most one period starting on each report date.
    periods = (
        periods.filter("joins < leaves")
        .groupBy(*MEMBER_KEY, "joins")
        .agg(F.max("leaves").alias("leaves"))
    )
    deltas = merge_periods(periods, MEMBER_KEY, "joins", "leaves", NO_SKEW).selectExpr(
        "country_code",
        "stack(2, period_start, 1, 0, period_end, 0, 1) AS (run_date, gained, lost)",
    )
    countries = memberships.select("country_code").dropna().distinct()
    date_spine = countries.select(
        "country_code",
        explode(sequence(lit(first_date), lit(last_date))),
        lit(0),
        lit(0),
    )
    daily_deltas = (
        deltas.union(date_spine)
        .groupBy("run_date", "country_code")
        .agg(F.sum("gained").alias("gained"), F.sum("lost").alias("lost"))
    )
    member_count = F.sum(col("gained") - col("lost")).over(
        Window.partitionBy("country_code").orderBy("run_date")
    )
    daily_counts = daily_deltas.select(
        "run_date", "country_code", member_count.alias("members"), "gained", "lost"
    )
    return daily_counts.filter(col("run_date").between(first_date, last_date))
