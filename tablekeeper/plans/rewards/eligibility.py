"""Eligibility checks for point activation: a customer needs a valid membership and at least one unreturned purchase."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tablekeeper.functions.columns import null_to_zero
from tablekeeper.functions.dates import at_time
from tablekeeper.operators.joins import flag_matches
from tablekeeper.operators.skew import measure_skew
from tablekeeper.plans.invoices.purchases import is_not_returned
from tablekeeper.plans.members.validity import (
    with_membership_as_of,
    filter_valid_memberships,
)
from tablekeeper.plans.rewards.campaign import ACTIVE, Campaign


def with_eligibility(
    customers: DataFrame,
    memberships: DataFrame,
    invoices: DataFrame,
    campaign: Campaign,
    as_of: datetime,
) -> DataFrame:
    """Add ``valid_member``, ``kept_invoice`` and ``eligible`` flags to a DataFrame with few rows per customer."""
    valid_memberships = filter_valid_memberships(memberships, campaign.country, as_of)
    return _with_purchase_eligibility(
        flag_matches(customers, valid_memberships, "customer_number", "valid_member"),
        invoices,
    )


def with_eligibility_when_due(
    awards: DataFrame,
    memberships: DataFrame,
    invoices: DataFrame,
    campaign: Campaign,
    clock: time,
) -> DataFrame:
    """Like :func:`with_eligibility`, but evaluate membership as of ``clock`` on each row's ``active_date``."""
    awards_with_due_time = awards.withColumn("due_at", at_time("active_date", clock))
    awards_with_membership = with_membership_as_of(
        awards_with_due_time,
        "due_at",
        memberships,
        campaign.country,
        measure_skew(memberships, "customer_number"),
    )
    return _with_purchase_eligibility(
        awards_with_membership.select(
            *awards.columns, expr("standing = 'member' AS valid_member")
        ),
        invoices,
    )


def _with_purchase_eligibility(df: DataFrame, invoices: DataFrame) -> DataFrame:
    flagged = flag_matches(
        df, invoices.filter(is_not_returned()), "customer_number", "kept_invoice"
    )
    return flagged.withColumn("eligible", col("valid_member") & col("kept_invoice"))


def compute_active_balances(ledger: DataFrame, campaign: Campaign) -> DataFrame:
    """Sum the spendable points per customer in the campaign's country, omitting customers with none."""
    spendable = ledger.filter(
        campaign.in_country() & (col("status") == ACTIVE) & (col("left_points") > 0)
    )
    return spendable.groupBy("customer_number").agg(
        F.sum("left_points").alias("active_balance")
    )


def get_latest_awards(ledger: DataFrame, campaign: Campaign) -> DataFrame:
    """Return the transaction number of each customer's latest award in the ledger."""
    awards = ledger.filter(campaign.is_award())
    return awards.groupBy("customer_number").agg(
        F.max("transaction_number").alias("last_award_number")
    )


def build_eligibility_report(
    customers: DataFrame,
    memberships: DataFrame,
    invoices: DataFrame,
    ledger: DataFrame,
    campaign: Campaign,
    as_of: datetime,
) -> DataFrame:
    """Return each customer's eligibility at ``as_of``, with their spendable balance and latest award."""
    return (
        with_eligibility(
            customers.select("customer_number"), memberships, invoices, campaign, as_of
        )
        .join(compute_active_balances(ledger, campaign), "customer_number", "left")
        .join(get_latest_awards(ledger, campaign), "customer_number", "left")
        .withColumn("active_balance", null_to_zero("active_balance"))
    )
