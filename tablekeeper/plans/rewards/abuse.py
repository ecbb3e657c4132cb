"""Rank awards for fraud review."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, desc, isnull, when

from tablekeeper.functions.dates import truncate_to_day
from tablekeeper.operators.joins import union_all
from tablekeeper.operators.ranking import assign_ids
from tablekeeper.operators.skew import measure_join_skew, salted_join
from tablekeeper.plans.invoices.purchases import is_not_returned
from tablekeeper.plans.members.validity import filter_active_memberships
from tablekeeper.plans.rewards.campaign import Campaign, SourceTables, is_live_award
from tablekeeper.session import materialize

AWARD_KEY = ["customer_number", "merchant_id", "qualify_invoice_number"]


def _signal_conditions(campaign: Campaign) -> dict[str, Column]:
    amount = col("invoice_amount")
    return {
        "shared_contact": col("merchants") > 1,
        "several_awards": col("awards") > 1,
        "just_over_threshold": (amount > campaign.threshold)
        & (amount <= campaign.threshold * Decimal("1.05")),
        "purchase_returned": col("returned"),
        "mostly_returns": (col("returns") > 1)
        & (col("returns") * 2 >= col("purchases")),
        "account_burst": col("accounts_in_a_day") >= 3,
        "not_a_member": isnull("memberships"),
    }


def rank_awards_by_abuse_score(
    sources: SourceTables, tracker: DataFrame, campaign: Campaign
) -> DataFrame:
    """Return each award with its abuse ``signals``, ``score`` and ``review_rank`` (1 is the most anomalous).

    Each signal is weighted by its log inverse frequency across all awards, so common signals contribute little
    and awards with several rare signals rank highest. No labelled fraud data is required.
    """
    signals = _signal_conditions(campaign)
    flags = (
        condition.eqNullSafe(True).alias(name) for name, condition in signals.items()
    )
    awards = materialize(
        _build_abuse_features(sources, tracker, campaign).select(
            *AWARD_KEY, "invoice_amount", "points_granted", *flags
        )
    )
    signal_counts = awards.agg(
        count("*").alias("all"), *(count_if(name).alias(name) for name in signals)
    ).first()
    weights = {
        name: math.log((signal_counts["all"] + 1) / max(signal_counts[name], 1))
        for name in signals
    }
    scored = awards.select(
        *AWARD_KEY,
        "invoice_amount",
        "points_granted",
        concat_ws(", ", *(when(col(name), name) for name in signals)).alias("signals"),
        F.round(
            sum(col(name).cast("double") * weight for name, weight in weights.items()),
            4,
        ).alias("score"),
    )
    ranked = assign_ids(
        scored, [desc("score"), desc("points_granted"), *AWARD_KEY], "review_rank"
    ).rows
    return ranked.select("review_rank", *scored.columns)


def _build_abuse_features(
    sources: SourceTables, tracker: DataFrame, campaign: Campaign
) -> DataFrame:
    """Join each distinct award to its customer, merchant and invoice features."""
    awards = tracker.groupBy(*AWARD_KEY).agg(
        (count_if(is_live_award()) > 0).alias("points_granted")
    )
    invoice_number = col("invoice_number").alias("qualify_invoice_number")
    is_returned = (~is_not_returned()).alias("returned")
    invoices = sources.invoices.select(
        invoice_number, "customer_number", "invoice_amount", is_returned
    ).distinct()
    features_by_key = {
        "customer_number": _compute_customer_stats(sources, awards, invoices, campaign),
        "merchant_id": _count_peak_daily_accounts(sources),
        "qualify_invoice_number": invoices.drop("customer_number"),
    }
    for join_key, features in features_by_key.items():
        awards = salted_join(
            awards, features, join_key, "left", measure_join_skew(tracker, join_key)
        )
    return awards


def _compute_customer_stats(
    sources: SourceTables, awards: DataFrame, invoices: DataFrame, campaign: Campaign
) -> DataFrame:
    """Count awards, purchases, returns, merchants and active memberships per customer."""
    metrics = union_all(
        awards.selectExpr("customer_number", "1 AS awards"),
        invoices.selectExpr(
            "customer_number", "1 AS purchases", "int(returned) AS returns"
        ),
        sources.contacts.links.selectExpr("customer_number", "1 AS merchants"),
        filter_active_memberships(sources.memberships, campaign.country).selectExpr(
            "customer_number", "1 AS memberships"
        ),
    )
    return metrics.groupBy("customer_number").agg(
        *(F.sum(name).alias(name) for name in metrics.columns[1:])
    )


def _count_peak_daily_accounts(sources: SourceTables) -> DataFrame:
    """Return the maximum number of accounts opened by each merchant's contacts in a single day."""
    accounts = sources.contacts.to_merchants(sources.customers.dropna())
    daily_counts = accounts.groupBy(
        "merchant_id", truncate_to_day("entered_date")
    ).count()
    return daily_counts.groupBy("merchant_id").agg(
        F.max("count").alias("accounts_in_a_day")
    )
