"""Audit checks for existing awards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    posexplode_outer,
    split,
    transform,
    trim,
    trunc,
    when,
)

from tablekeeper.functions.columns import null_to_zero, positive_part
from tablekeeper.operators.mutations import find_missing_rows, first_failed_check
from tablekeeper.operators.skew import measure_join_skew, salted_join
from tablekeeper.plans.invoices.purchases import is_not_returned
from tablekeeper.plans.rewards import campaign as terms
from tablekeeper.plans.rewards.campaign import FAILED, Campaign, is_live_award

LEDGER_JOIN_KEY = ["customer_number", "transaction_number"]


def _with_ledger_join_key(tracker: DataFrame) -> DataFrame:
    return tracker.withColumnRenamed("point_trans_no", "transaction_number")


def _join_ledger_entries(
    ledger_refs: DataFrame, tracker: DataFrame, ledger_entries: DataFrame
) -> DataFrame:
    """Left join each reference to its ledger entry on transaction number and customer number."""
    skew = measure_join_skew(tracker, "point_trans_no")
    return salted_join(
        ledger_refs,
        ledger_entries,
        ["transaction_number", "customer_number"],
        "left",
        skew,
    )


def find_duplicate_awards(
    tracker: DataFrame, ledger: DataFrame, campaign: Campaign
) -> DataFrame:
    """Return merchants with multiple tracker rows and the points granted to them in excess of one bonus."""
    ledger_refs = (
        _with_ledger_join_key(tracker)
        .dropna(subset="merchant_id")
        .groupBy("merchant_id", *LEDGER_JOIN_KEY)
        .agg(
            count("*").alias("tracker_rows"),
            count_if(isnull("point_status")).alias("ungranted_rows"),
        )
    )
    ledger_points = ledger.select(
        *LEDGER_JOIN_KEY, null_to_zero("init_points").alias("points")
    )
    return (
        _join_ledger_entries(ledger_refs, tracker, ledger_points)
        .groupBy("merchant_id")
        .agg(
            F.sum("tracker_rows").alias("tracker_rows"),
            count_distinct("customer_number").alias("customers"),
            F.sum("ungranted_rows").alias("ungranted_rows"),
            count("points").alias("grants"),
            null_to_zero(F.sum("points")).alias("granted_points"),
        )
        .filter(col("tracker_rows") > 1)
        .withColumn(
            "excess_points", positive_part(col("granted_points") - campaign.points)
        )
    )


def find_ledger_mismatches(
    tracker: DataFrame, ledger: DataFrame, campaign: Campaign
) -> DataFrame:
    """Return awards with a missing or inconsistent ledger entry, and ledger bonuses that no award references."""
    ledger_refs = (
        _with_ledger_join_key(tracker)
        .dropna(subset="point_status")
        .groupBy(*LEDGER_JOIN_KEY, "point_status")
        .count()
    )
    ledger_entries = ledger.selectExpr(
        "transaction_number", "customer_number AS owner", "country_code", "status"
    )
    finding = first_failed_check(
        {
            "no_link": isnull("transaction_number"),
            "lost_row": isnull("owner"),
            "other_customer": col("owner") != col("customer_number"),
            "other_country": ~col("country_code").eqNullSafe(campaign.country),
            "status_differs": is_live_award()
            & ~col("status").eqNullSafe(col("point_status")),
        }
    )
    mismatches = (
        salted_join(
            ledger_refs,
            ledger_entries,
            "transaction_number",
            "left",
            measure_join_skew(tracker, "point_trans_no"),
        )
        .withColumn("finding", finding)
        .dropna(subset="finding")
        .groupBy(*LEDGER_JOIN_KEY, "finding")
        .agg(F.sum("count").alias("tracker_rows"))
    )
    bonuses = ledger.filter(col("event_type") == campaign.event_type).select(
        *LEDGER_JOIN_KEY
    )
    untracked = find_missing_rows(
        bonuses, _with_ledger_join_key(tracker), LEDGER_JOIN_KEY
    )
    return mismatches.unionByName(
        untracked.selectExpr(
            *LEDGER_JOIN_KEY, "'untracked' AS finding", "0L AS tracker_rows"
        )
    )


def count_failure_reasons(tracker: DataFrame) -> DataFrame:
    """Count failed awards by due month and by each failure reason parsed from the memo."""
    granted_memo = terms.MEMO_GRANTED.strip("; ")
    truncated_memos = ["Pr", terms.MEMO_REVOKE_PROFILE_MISS.strip(";")]

    def normalise_reason(token: Column) -> Column:
        text = trim(token)
        return when(
            text.isin(truncated_memos), terms.MEMO_ACTIVATE_PROFILE_MISS.strip(";")
        ).otherwise(text)

    reasons = array_except(
        transform(split("memo", ";"), normalise_reason), lit(["", granted_memo])
    )
    exploded_reasons = tracker.filter(col("point_status") == FAILED).select(
        trunc("active_date", "month").alias("due_month"),
        posexplode_outer(reasons).alias("place", "reason"),
    )
    counts = exploded_reasons.groupBy(
        "due_month", coalesce("reason", lit("unknown")).alias("reason")
    ).agg(
        count("*").alias("awards"),
        count_if(null_to_zero("place") == 0).alias("named_first"),
    )
    # Each award has exactly one first reason, so it counts once. The job writes few reasons, so the window is small.
    monthly_failures = F.sum("named_first").over(Window.partitionBy("due_month"))
    return counts.select(
        "due_month",
        "reason",
        "awards",
        (col("awards") / monthly_failures).alias("share"),
    )


def find_awards_with_returns(
    tracker: DataFrame, invoices: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Find live awards whose qualifying invoice was returned, along with their unspent points."""
    award_key = ["customer_number", "qualify_invoice_number"]
    customer_skew = measure_join_skew(tracker, "customer_number")
    ledger_refs = (
        _with_ledger_join_key(tracker)
        .filter(is_live_award())
        .select(*award_key, "transaction_number")
        .dropna(subset=award_key)
    )
    returned_invoices = invoices.filter(~is_not_returned()).selectExpr(
        "invoice_number AS qualify_invoice_number", "invoice_amount", "rma_number"
    )
    awards_with_returns = salted_join(
        ledger_refs.distinct(),
        returned_invoices.distinct(),
        award_key[1],
        skew=measure_join_skew(ledger_refs, award_key[1]),
    )
    award_totals = (
        _join_ledger_entries(
            awards_with_returns,
            tracker,
            ledger.select(*LEDGER_JOIN_KEY, "init_points", "left_points"),
        )
        .groupBy(*award_key, "invoice_amount", "rma_number")
        .agg(
            null_to_zero(F.sum("init_points")).alias("granted_points"),
            F.sum(positive_part("left_points")).alias("recoverable_points"),
        )
    )
    unreturned_counts = (
        invoices.filter(is_not_returned())
        .groupBy("customer_number")
        .agg(count_distinct("invoice_number").alias("kept_invoices"))
    )
    return salted_join(
        award_totals, unreturned_counts, "customer_number", "left", customer_skew
    ).fillna(0, "kept_invoices")
