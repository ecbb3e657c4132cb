"""Campaign performance reports and what-if analysis for alternative campaign terms."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tablekeeper.functions.columns import ColumnOrName, sum_money
from tablekeeper.functions.dates import (
    at_time,
    truncate_to_day,
    days_after,
    timestamp_literal,
)
from tablekeeper.operators.joins import flag_matches, union_all
from tablekeeper.operators.skew import NO_SKEW, measure_skew
from tablekeeper.operators.temporal import aggregate_events_in_windows, merge_periods
from tablekeeper.plans.invoices.purchases import deduplicate_invoices, is_not_returned
from tablekeeper.plans.rewards.campaign import (
    Campaign,
    SourceTables,
    get_first_sign_ups,
    is_live_award,
    get_merchant_start_times,
    filter_new_accounts,
    sign_ups,
)

# The sign-up period advertised to customers differs from the one the daily job uses.
ADVERTISED_CAMPAIGN = replace(
    Campaign(),
    begin=datetime(2021, 2, 14),
    end=datetime(2021, 2, 28, 23, 59, 59, 999_999),
)


def window_end(start: ColumnOrName, days: int | Column) -> Column:
    """Return the exclusive end timestamp of a window extending ``days`` calendar days after ``start``."""
    return at_time(days_after(start, days + 1))


def filter_invoices_in_range(
    invoices: DataFrame, campaign: Campaign, days: int
) -> DataFrame:
    """Filter to invoices that could fall within ``days`` after a sign-up. Literal bounds allow predicate pushdown."""
    invoice_date = col("invoice_date")
    return invoices.filter(
        (invoice_date >= timestamp_literal(campaign.begin))
        & (invoice_date < timestamp_literal(campaign.end.date() + timedelta(days + 1)))
    )


def _aggregate_window_purchases(
    sources: SourceTables, windows: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Aggregate purchases per merchant window and contact."""
    join_key = "customer_number"
    skew = measure_skew(union_all(invoices, sources.contacts.rows), join_key)
    contact_windows = sources.contacts.to_customers(windows)
    return aggregate_events_in_windows(
        contact_windows,
        deduplicate_invoices(invoices),
        join_key,
        "invoice_date",
        "invoice_amount",
        skew,
    )


def find_merchants_owed_as_advertised(
    sources: SourceTables, tracker: DataFrame, campaign: Campaign = ADVERTISED_CAMPAIGN
) -> DataFrame:
    """Find merchants that qualify under the advertised terms and flag those already in the tracker.

    A merchant qualifies with one non-returned purchase at or above the threshold within a sign-up's enrolment window.
    """
    days = campaign.enrolment_days

    def get_earliest_window_per_day(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key, "until").agg(F.min("since").alias("since"))

    # Same-day sign-ups share a window end, so each customer or merchant has at most one window per campaign day.
    windows = sign_ups(sources.memberships, campaign).withColumnRenamed(
        "enrolled_date", "since"
    )
    windows = get_earliest_window_per_day(
        windows.withColumn("until", window_end("since", days)), "customer_number"
    )
    windows = sources.contacts.to_merchants(
        windows.join(
            filter_new_accounts(sources.customers, campaign), "customer_number"
        )
    )
    windows = merge_periods(
        get_earliest_window_per_day(windows, "merchant_id"),
        ["merchant_id"],
        "since",
        "until",
        NO_SKEW,
    )
    windows = windows.selectExpr(
        "merchant_id", "period_start AS since", "period_end AS until"
    )

    qualifying_invoices = filter_invoices_in_range(
        sources.invoices, campaign, days
    ).filter(is_not_returned() & (col("invoice_amount") >= campaign.threshold))
    owed_merchants = (
        _aggregate_window_purchases(sources, windows, qualifying_invoices)
        .groupBy("merchant_id")
        .agg(
            F.min(struct("earliest.*", "customer_number")).alias("first"),
            F.sum("events").alias("purchases"),
        )
    )
    first_invoice_columns = [
        f"first.{name}"
        for name in (
            "invoice_number",
            "customer_number",
            "invoice_date",
            "invoice_amount",
        )
    ]
    return flag_matches(
        owed_merchants.select("merchant_id", *first_invoice_columns, "purchases"),
        tracker,
        "merchant_id",
        "tracked",
    )


def sweep_thresholds(
    sources: SourceTables,
    campaign: Campaign,
    window_days: Sequence[int] = (1, 7, 14, 30),
    thresholds: Sequence[int] = (250, 500, 1000, 2000),
) -> DataFrame:
    """Compute the campaign cost for each purchase window and spend threshold in one pass over the invoices."""
    windows = get_merchant_start_times(
        sources.customers, sources.memberships, sources.contacts, campaign
    )
    windows = windows.withColumn("days", explode(lit(sorted(set(window_days)))))
    windows = windows.withColumn("until", window_end("since", col("days")))
    spend = (
        _aggregate_window_purchases(
            sources,
            windows,
            filter_invoices_in_range(sources.invoices, campaign, max(window_days)),
        )
        .groupBy("merchant_id", "days")
        .agg(F.sum("total").alias("spend"))
    )

    def build_scenario(days: int, threshold: int) -> Column:
        qualifies = (col("days") == days) & (col("spend") > threshold)
        return struct(
            lit(days).alias("window_days"),
            lit(threshold).alias("threshold"),
            count_if(qualifies).alias("merchants"),
            F.sum(when(qualifies, col("spend"))).alias("spend"),
        )

    scenarios = array(
        *(
            build_scenario(days, threshold)
            for days in window_days
            for threshold in thresholds
        )
    )
    points = (col("merchants") * campaign.points).alias("points")
    scenario_totals = spend.agg(scenarios.alias("scenarios")).select(
        inline("scenarios")
    )
    return scenario_totals.select(
        "window_days",
        "threshold",
        "merchants",
        points,
        sum_money("spend").alias("spend"),
    )


def build_conversion_funnel(
    customers: DataFrame,
    memberships: DataFrame,
    invoices: DataFrame,
    tracker: DataFrame,
    campaign: Campaign,
) -> DataFrame:
    """Count each day's new accounts at every funnel stage: created, enrolled, purchased, tracked and granted."""
    enrolled = get_first_sign_ups(customers, memberships, campaign).drop("entered_date")
    purchases = filter_invoices_in_range(
        invoices, campaign, campaign.enrolment_days
    ).filter(col("invoice_amount") > 0)
    # Only the latest purchase per day is needed: if any purchase that day follows the enrolment, the latest does too.
    latest_daily_purchases = purchases.groupBy(
        "customer_number", truncate_to_day("invoice_date")
    ).agg(F.max("invoice_date").alias("bought"))
    purchased_at = col("bought")
    is_in_window = (purchased_at >= col("enrolled_date")) & (
        purchased_at < window_end("enrolled_date", campaign.enrolment_days)
    )
    members = enrolled.join(latest_daily_purchases, "customer_number", "left").groupBy(
        "customer_number"
    )
    members = members.agg((count_if(is_in_window) > 0).alias("purchased"))
    awards = tracker.groupBy("customer_number").agg(
        (count_if(is_live_award()) > 0).alias("granted")
    )
    return (
        filter_new_accounts(customers, campaign)
        .join(members, "customer_number", "left")
        .join(awards, "customer_number", "left")
        .groupBy(truncate_to_day("entered_date").alias("entered_day"))
        .agg(
            count("*").alias("created"),
            count("purchased").alias("enrolled"),
            count_if("purchased").alias("purchased"),
            count_if(col("purchased") & isnotnull("granted")).alias("tracked"),
            count_if(col("purchased") & col("granted")).alias("granted"),
        )
        .withColumn("conversion", col("granted") / col("created"))
    )
