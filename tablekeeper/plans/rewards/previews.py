"""Read-only previews of each rewards job phase, for debugging why an award was or was not made.

Previews read the stored tables and commit nothing, so they do not see writes from earlier phases of the same run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, greatest, lit

from tablekeeper.functions.dates import days_between, is_recent, timestamp_literal
from tablekeeper.operators.mutations import find_missing_rows, append_rows
from tablekeeper.plans import RUN_TIME
from tablekeeper.plans.rewards import campaign as terms
from tablekeeper.plans.rewards import eligibility, grant, qualify, settle
from tablekeeper.plans.rewards.campaign import (
    LEDGER,
    PENDING,
    TRACKER,
    Campaign,
    SourceTables,
)
from tablekeeper.plans.rewards.queries import DEFAULT_CAMPAIGN
from tablekeeper.sources.schemas import get_column_names
from tablekeeper.sources.tables import open_tables, read_table, read_tables


def campaign_accounts(
    spark: SparkSession, folder: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return the accounts created during the campaign."""
    return terms.filter_new_accounts(read_table(spark, folder, "customers"), campaign)


def merchant_sign_ups(
    spark: SparkSession, folder: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return each new account's first sign-up, with one row per linked merchant."""
    sources = SourceTables.read(spark, folder)
    return sources.contacts.to_merchants(
        terms.get_first_sign_ups(sources.customers, sources.memberships, campaign)
    )


def untracked_sign_ups(
    spark: SparkSession, folder: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return the new accounts that signed up and have no award yet."""
    customers, memberships, tracker = read_tables(
        spark, folder, "customers", "memberships", TRACKER
    )
    return find_missing_rows(
        terms.get_first_sign_ups(customers, memberships, campaign),
        tracker,
        ["customer_number"],
    )


def participating_contacts(
    spark: SparkSession, folder: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return all contacts of merchants with a sign-up, and the time from which their purchases count."""
    sources = SourceTables.read(spark, folder)
    return sources.contacts.to_customers(
        terms.get_merchant_start_times(
            sources.customers, sources.memberships, sources.contacts, campaign
        )
    )


def invoices_of_the_run(
    spark: SparkSession,
    folder: str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Return the invoices within this run's lookback window."""
    return qualify.get_recent_invoices(
        read_table(spark, folder, "invoices"), campaign, as_of
    )


def big_spenders(
    spark: SparkSession,
    folder: str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Return merchants over the spend threshold, enrolled or not, each with its lowest-numbered recent invoice."""
    return qualify.find_merchants_over_threshold(
        SourceTables.read(spark, folder), campaign, as_of
    )


def contenders(
    spark: SparkSession,
    folder: str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Return recently enrolled merchants with recent invoices, and their threshold shortfall in ``short_of``."""
    sources = SourceTables.read(spark, folder)
    recent_memberships = sources.memberships.filter(
        is_recent("enrolled_date", campaign.enrolment_days, as_of)
    )
    enrolled_merchants = terms.get_merchant_start_times(
        sources.customers, recent_memberships, sources.contacts, campaign
    )
    spend = (
        qualify.compute_recent_spend(sources, campaign, as_of)
        .select("merchant_id", "spend")
        .dropna()
    )
    shortfall = greatest(campaign.threshold - col("spend"), lit(0)).cast(
        "decimal(28,2)"
    )
    return enrolled_merchants.join(spend, "merchant_id").withColumn(
        "short_of", shortfall
    )


def tracker_after_qualification(
    spark: SparkSession,
    folder: str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Return the full tracker with newly qualified awards appended, which is the input to the grant phase."""
    tracker = read_table(spark, folder, TRACKER)
    awards = qualify.qualify(SourceTables.read(spark, folder), tracker, campaign, as_of)
    return append_rows(tracker, qualify.tracker_rows(awards, campaign, as_of))


def awards_waiting_for_points(
    spark: SparkSession, folder: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return the stored tracker rows that the next grant would post to the ledger, one per customer."""
    tables = open_tables(spark, folder)
    return grant.select_awards_to_grant(
        tables.read(TRACKER), grant.LedgerState.read(tables, campaign).pending
    )


def ledger_after_grants(
    spark: SparkSession,
    folder: str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Return all ledger rows and columns after granting the stored awards."""
    tables = open_tables(spark, folder)
    tracker, ledger = tables.read_all(TRACKER, LEDGER)
    grants = grant.plan_grants(
        tracker, grant.LedgerState.read(tables, campaign), campaign, as_of
    )
    return append_rows(ledger, grants.rows.drop("row_id"))


def pending_awards_by_wait(
    spark: SparkSession, folder: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Count pending awards by days until due. A negative ``days_to_wait`` means the awards are overdue."""
    pending_awards = read_table(spark, folder, TRACKER).filter(
        col("point_status") == PENDING
    )
    return pending_awards.groupBy(
        days_between(timestamp_literal(as_of), "active_date").alias("days_to_wait")
    ).agg(count("*").alias("awards"))


def awards_due(
    spark: SparkSession, folder: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return the stored tracker rows due today, which a standalone settlement would process.

    A daily run may settle more, since an old award can become due as soon as that run grants it.
    """
    return read_table(spark, folder, TRACKER).filter(settle.is_due(as_of))


def eligibility_of_due(
    spark: SparkSession,
    folder: str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Evaluate both activation conditions for each customer with a stored award due."""
    due_counts = (
        awards_due(spark, folder, as_of)
        .groupBy("customer_number")
        .agg(count("*").alias("due_awards"))
    )
    return eligibility.with_eligibility(
        due_counts,
        *read_tables(spark, folder, "memberships", "invoices"),
        campaign,
        as_of,
    )


def spendable_balances(
    spark: SparkSession, folder: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return each customer's spendable points, which activation uses to compute the available balance."""
    return eligibility.compute_active_balances(
        read_table(spark, folder, LEDGER), campaign
    )


def latest_bonuses(
    spark: SparkSession, folder: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return the ledger transaction number of each customer's latest bonus."""
    return eligibility.get_latest_awards(read_table(spark, folder, LEDGER), campaign)


def settlement_outcomes(
    spark: SparkSession,
    folder: str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Count the stored due awards by settlement outcome. There are eight possible outcomes."""
    settled_awards = settle.settle_stored(
        open_tables(spark, folder), campaign, as_of
    ).turns
    return settled_awards.groupBy(
        "eligible", "ledger_updated", "profile_updated", "point_status", "message"
    ).agg(count("*").alias("awards"))


def tracker_after_settlement(
    spark: SparkSession,
    folder: str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Return all tracker rows and columns after updating the status, memo and audit columns of stored due awards."""
    target_tables = settle.settle_stored(
        open_tables(spark, folder), campaign, as_of
    ).books
    return target_tables.whole_tracker().selectExpr(*get_column_names(TRACKER))
