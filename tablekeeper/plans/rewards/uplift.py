"""Estimate the incremental spend caused by the bonus.

Awards were not randomly assigned, so each awarded merchant is compared only with merchants that had a comparable event
in the same week and have similar spend and account age. This is coarsened exact matching (Iacus, King and Porro, 2012),
with a regression adjustment on spend for residual imbalance. It needs only group aggregates, with no pairwise matching.
Repeating the comparison on the weeks before the matching window is a placebo test: the bonus cannot have affected them.
"""

from __future__ import annotations

from datetime import date, timedelta
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    concat_ws,
    count_if,
    datediff,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    nullif,
    regr_sxy,
    sqrt,
    struct,
    to_json,
    trunc,
    try_divide,
    unix_date,
    var_samp,
    when,
)

from tablekeeper.functions.columns import null_to_zero, positive_part
from tablekeeper.functions.dates import truncate_to_day, days_between, truncate_to_month
from tablekeeper.functions.text import normalize_name
from tablekeeper.operators.joins import flag_matches, null_safe_join
from tablekeeper.operators.mutations import find_missing_rows
from tablekeeper.operators.skew import salted_join
from tablekeeper.plans.members.validity import filter_active_memberships
from tablekeeper.plans.merchants.contacts import Contacts
from tablekeeper.plans.merchants.spend import compute_daily_spend
from tablekeeper.plans.rewards.campaign import Campaign, SourceTables
from tablekeeper.session import materialize

PILOT_TABLES = ("pilot_merchants", "pilot_contacts", "pilot_awards", "pilot_invoices")
PILOT_END = date(2020, 8, 31)
_MIN_FOLLOW_UP_DAYS = 7
_MIN_EFFECTIVE_CONTROLS = 30
_MAX_EXCLUDED_FRACTION = 0.25
_MAX_PLACEBO_STD_ERRORS = 3


def estimate_spend_uplift(
    sources: SourceTables,
    tracker: DataFrame,
    campaign: Campaign,
    today: date,
    days: int = 28,
) -> DataFrame:
    """Estimate the spend uplift in the ``days`` after the bonus was earned, per month and overall (null month).

    Treatment and control events share one inclusion rule: a day on which the merchant made a purchase. For an awarded
    merchant, this is the day that earned its first granted award, even if later revoked. For a control, it is any
    purchase day of a merchant that was never tracked. Spend regresses to the mean after a large purchase, rewarded or
    not, so events are also matched on same-day spend, and merchants on size and membership. An award with no same-day
    purchase stays unmatched. See :func:`_estimate`.
    """
    spend = materialize(
        compute_daily_spend(sources.contacts, sources.invoices).select(
            "merchant_id", "invoice_day", "spend"
        )
    )
    purchases = spend.filter("spend > 0").withColumnRenamed("spend", "day_spend")
    awards = tracker.dropna(subset=["merchant_id", "point_status"]).groupBy(
        "merchant_id"
    )
    awards = awards.agg(
        F.min(truncate_to_day("invoice_date")).alias("invoice_day"),
        lit(True).alias("awarded"),
    )
    controls = find_missing_rows(purchases, tracker, ["merchant_id"]).withColumn(
        "awarded", lit(False)
    )
    events = awards.join(purchases, ["merchant_id", "invoice_day"], "left").unionByName(
        controls
    )

    day_spend = col("day_spend").cast("double")
    is_member = (truncate_to_day("enrolled") <= col("invoice_day")).eqNullSafe(True)
    match_key = struct(
        _log_bucket(col("contacts") - 1, 3.0),
        is_member,
        _log_bucket(day_spend / 50, 2.0),
        day_spend > campaign.threshold,
    )
    events = events.join(
        _build_merchant_features(sources, campaign), "merchant_id", "left"
    )
    events = events.withColumns(
        {
            "segment": truncate_to_month("invoice_day"),
            "kind": match_key,
            "day_spend": day_spend,
        }
    )
    observations = _build_observations(events, spend, today, days, "day_spend")
    return _estimate_with_placebo(
        observations, ["before", "day_spend"]
    ).withColumnRenamed("segment", "award_month")


def estimate_pilot_uplift(
    merchants: DataFrame,
    contacts: DataFrame,
    awards: DataFrame,
    invoices: DataFrame,
    days: int = 30,
) -> DataFrame:
    """Estimate the spend uplift in the ``days`` after enrolment, per pilot campaign and overall (null campaign).

    The pilot granted the bonus on enrolment to only some merchants, so the rest are the controls. See :func:`_estimate`.
    """
    spend = materialize(
        compute_daily_spend(Contacts(contacts), invoices).select(
            "merchant_id", "invoice_day", "spend"
        )
    )
    events = flag_matches(
        merchants, awards.dropna(subset="point_status"), "merchant_id", "awarded"
    ).withColumns(
        {
            "invoice_day": truncate_to_day("enrolled_date"),
            "opened": col("entered_date"),
            "segment": normalize_name("campaign"),
        }
    )
    observations = _build_observations(
        events.withColumn("kind", lit(0)), spend, PILOT_END + timedelta(1), days
    )
    return _estimate_with_placebo(observations, ["before"]).withColumnRenamed(
        "segment", "campaign"
    )


def _build_merchant_features(sources: SourceTables, campaign: Campaign) -> DataFrame:
    """Return each merchant's number of ``contacts`` and their earliest account ``opened`` and ``enrolled`` dates."""
    enrolments = filter_active_memberships(
        sources.memberships, campaign.country
    ).groupBy("customer_number")
    accounts = sources.customers.join(
        enrolments.agg(F.min("enrolled_date").alias("enrolled_date")),
        "customer_number",
        "left",
    )
    return (
        sources.contacts.to_merchants(accounts)
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("contacts"),
            F.min("entered_date").alias("opened"),
            F.min("enrolled_date").alias("enrolled"),
        )
    )


def _log_bucket(value: Column, base: float) -> Column:
    return floor(log(base, positive_part(value) + 1))


def _build_observations(
    events: DataFrame, spend: DataFrame, today: date, days: int, *extra_cols: str
) -> DataFrame:
    """Assign each event a ``stratum`` and compute spend in its ``after``, ``before`` and ``earlier`` (placebo) windows.

    Spend is averaged per observed day and scaled to ``days``. Days before the account opened or the data starts are
    unobserved, as are days from ``today`` onward. ``after`` and ``earlier`` are null if too few days were observed.
    """
    day, (data_start_date,) = (
        col("invoice_day"),
        spend.agg(F.min("invoice_day")).first(),
    )
    merchant_window = Window.partitionBy("merchant_id").orderBy(unix_date(day))
    # A purchase before the recorded opening date means the account is older, so use the earlier date.
    opened = when(
        isnotnull("opened"),
        least(truncate_to_day("opened"), F.min(day).over(merchant_window)),
    )
    history_days = datediff(day, greatest(opened, lit(data_start_date).cast("date")))

    def compute_spend_rate(
        start_offset: int, observed_days: Column, min_days: int
    ) -> Column:
        capped_days = least(observed_days, lit(days))
        total = null_to_zero(
            F.sum("spend").over(
                merchant_window.rangeBetween(start_offset, start_offset + days - 1)
            )
        )
        return when(
            observed_days >= min(min_days, days),
            total.cast("double") * days / capped_days,
        )

    rates = {
        "earlier": compute_spend_rate(
            -2 * days, history_days - days, _MIN_FOLLOW_UP_DAYS
        ),
        "before": compute_spend_rate(-days, history_days, 1),
        "after": compute_spend_rate(
            1, datediff(lit(today), day) - 1, _MIN_FOLLOW_UP_DAYS
        ),
    }
    stratum_key = struct(
        "segment",
        "kind",
        trunc(day, "week"),
        when(col("days_before") > 0, _log_bucket(col("before") / 100, 3.0)),
        _log_bucket(col("days_before"), 7.0),
        _log_bucket(days_between("opened", day) / 30, 3.0),
    )
    timeline = events.unionByName(spend.filter(day < today), allowMissingColumns=True)
    observations = timeline.withColumns(
        {**rates, "days_before": least(positive_part(history_days), lit(days))}
    )
    observations = observations.dropna(subset="awarded").withColumn(
        "stratum", to_json(stratum_key)
    )
    observations = observations.withColumn("dated", isnotnull(day)).fillna(0, "before")
    return materialize(
        observations.select(
            "merchant_id", "awarded", "segment", "stratum", "dated", *rates, *extra_cols
        )
    )


def _estimate_with_placebo(observations: DataFrame, covariates: list[str]) -> DataFrame:
    """Run :func:`_estimate` and add a placebo estimate for the merchants observed in the ``earlier`` window."""
    placebo = _estimate(observations.withColumn("after", col("earlier")), covariates)
    placebo = placebo.selectExpr(
        "segment",
        "uplift_per_merchant AS placebo_uplift",
        "standard_error AS placebo_error",
    )
    placebo_failed = F.abs("placebo_uplift") > _MAX_PLACEBO_STD_ERRORS * col(
        "placebo_error"
    )
    caution = concat_ws(
        "; ",
        "caution",
        when(placebo_failed, "the sides already differed in earlier weeks"),
    )
    estimates = null_safe_join(
        _estimate(observations, covariates), placebo, ["segment"], "left"
    )
    return estimates.withColumn("caution", nullif(caution, lit("")))


def _estimate(observations: DataFrame, covariates: list[str]) -> DataFrame:
    """Estimate uplift, returning one row per ``segment`` with an award plus an overall row.

    Each of the ``awarded_merchants`` is classified as undated, too recent, unmatched (fewer than two controls in its
    stratum) or matched. ``uplift_per_merchant`` is the mean over matched merchants. The treatment and control means
    show covariate balance. A control merchant may contribute several days, so ``standard_error`` is clustered by
    merchant. ``caution`` explains why an estimate is unreliable, and is null otherwise.
    """
    measures = [*covariates, "after"]
    moments = {
        f"{covariate}_with_{measure}": regr_sxy(covariate, measure)
        for covariate, measure in product(covariates, measures)
    }
    group_stats = observations.dropna(subset="after").groupBy("stratum", "awarded")
    group_stats = group_stats.agg(
        F.count("*").alias("size"),
        *(avg(name).alias(f"usual_{name}") for name in measures),
        *(moment.alias(name) for name, moment in moments.items()),
    )
    group_stats = materialize(group_stats)
    pooled_moments = np.reshape(
        group_stats.agg(*(null_to_zero(F.sum(name)) for name in moments)).first(),
        (len(covariates), -1),
    )
    slopes = np.linalg.lstsq(pooled_moments[:, :-1], pooled_moments[:, -1], rcond=None)[
        0
    ].tolist()
    strata = group_stats.filter("NOT awarded AND size > 1").drop("awarded", *moments)
    strata = strata.join(
        group_stats.filter("awarded").selectExpr("stratum", "size AS awards"), "stratum"
    )

    is_awarded = col("awarded")
    is_matched = F.expr("after IS NOT NULL AND size IS NOT NULL")
    match_status = (
        when(is_matched, "matched")
        .when(isnotnull("after"), "unmatched")
        .when(col("dated"), "too_recent")
    )
    weight = when(
        is_matched, when(is_awarded, 1.0).otherwise(col("awards") / col("size"))
    )
    *covariate_diffs, outcome_diff = (
        col(name) - col(f"usual_{name}") for name in measures
    )
    residual = outcome_diff - sum(
        slope * diff for slope, diff in zip(slopes, covariate_diffs)
    )
    # Apply Bessel's correction: each control contributes to its own stratum mean, which shrinks its residual.
    residual = when(is_awarded, residual).otherwise(
        residual * F.expr("sqrt(size / (size - 1))")
    )
    merchant_totals = (
        salted_join(observations, strata, "stratum", "left")
        .filter(is_awarded | is_matched)
        .withColumn("segment", explode(array_distinct(array("segment", lit(None)))))
        .groupBy(
            "segment",
            "merchant_id",
            "awarded",
            match_status.otherwise("undated").alias("fate"),
        )
        .agg(
            F.sum(weight).alias("weight"),
            F.sum(weight * residual).alias("excess"),
            *(F.sum(weight * col(name)).alias(name) for name in measures),
        )
    )

    def sum_if(condition: Column, expr: str) -> Column:
        return F.sum(when(condition, F.expr(expr)))

    match_statuses = ("undated", "too_recent", "unmatched", "matched")
    counts = {
        f"{name}_merchants": count_if(is_awarded & (col("fate") == name))
        for name in match_statuses
    }
    matched_count = counts["matched_merchants"]
    variance = matched_count * var_samp(when(is_awarded, col("excess"))) + sum_if(
        ~is_awarded, "excess * excess"
    )
    numerators = {
        f"{name}_{measure}": sum_if(in_group, measure)
        for measure in measures
        for name, in_group in (("awarded", is_awarded), ("control", ~is_awarded))
    }
    numerators |= {
        "uplift_per_merchant": sum_if(is_awarded, "excess"),
        "standard_error": sqrt(variance),
    }
    effective_controls = try_divide(
        matched_count * matched_count, sum_if(~is_awarded, "weight * weight")
    )
    caution = when(
        matched_count < (1 - _MAX_EXCLUDED_FRACTION) * count_if(is_awarded),
        "many awarded merchants are left out",
    ).when(
        effective_controls < _MIN_EFFECTIVE_CONTROLS,
        "the comparison rests on very few merchants",
    )
    return merchant_totals.groupBy("segment").agg(
        count_if(is_awarded).alias("awarded_merchants"),
        *(count.alias(name) for name, count in counts.items()),
        count_if(~is_awarded).alias("control_merchants"),
        *(
            F.round(try_divide(value, matched_count), 2).alias(name)
            for name, value in numerators.items()
        ),
        F.round(sum_if(is_awarded, "excess"), 2).alias("total_uplift"),
        caution.alias("caution"),
    )
