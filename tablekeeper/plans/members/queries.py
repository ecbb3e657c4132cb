"""Entry points for the membership reports. Each reads its input tables from a folder."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tablekeeper.operators.joins import union_all
from tablekeeper.operators.skew import measure_skew
from tablekeeper.plans import RUN_TIME
from tablekeeper.plans.members import cohorts, history, validity
from tablekeeper.plans.rewards.campaign import TRACKER, Campaign
from tablekeeper.sources.tables import read_table, read_tables


def membership_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest membership for each customer and country."""
    return history.get_latest_memberships(read_table(spark, folder, "memberships"))


def membership_periods_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return continuous membership periods and the gaps between them."""
    return history.merge_membership_periods(read_table(spark, folder, "memberships"))


def members_active_daily(
    spark: SparkSession,
    folder: str,
    first: date = date(2020, 9, 1),
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Count valid members per country at each day's run time, with gains and losses."""
    return history.count_daily_members(
        read_table(spark, folder, "memberships"), first, as_of.date(), as_of.time()
    )


def invoice_membership_at_purchase(
    spark: SparkSession, folder: str, country: str = Campaign.country
) -> DataFrame:
    """Join each invoice to the valid or most recently expired membership as of the invoice date."""
    invoices, memberships = read_tables(spark, folder, "invoices", "memberships")
    skew = measure_skew(union_all(invoices, memberships), "customer_number")
    distinct_invoices = invoices.select(
        "invoice_number", "customer_number", "invoice_date"
    ).distinct()
    return validity.with_membership_as_of(
        distinct_invoices, "invoice_date", memberships, country, skew
    )


def enrolment_cohort_spend(
    spark: SparkSession, folder: str, country: str = Campaign.country
) -> DataFrame:
    """Compute monthly retention and spend by enrolment cohort, for members with and without an award."""
    return cohorts.compute_cohort_spend(
        *read_tables(spark, folder, "memberships", "invoices", TRACKER), country
    )


def programme_memberships(
    spark: SparkSession, folder: str, country: str = Campaign.country
) -> DataFrame:
    """Return the active memberships for a country."""
    return validity.filter_active_memberships(
        read_table(spark, folder, "memberships"), country
    )


def current_memberships(
    spark: SparkSession,
    folder: str,
    country: str = Campaign.country,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Return a country's active memberships that are valid at ``as_of``."""
    return validity.filter_valid_memberships(
        read_table(spark, folder, "memberships"), country, as_of
    )
