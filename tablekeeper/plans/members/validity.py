"""Membership validity filters and point-in-time lookups."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from tablekeeper.functions.dates import is_valid_at
from tablekeeper.operators.skew import Skew
from tablekeeper.operators.temporal import join_latest_ending_period

START, END = "start_date", "expiration_date"


def filter_active_memberships(
    memberships: DataFrame, country: str | None = None
) -> DataFrame:
    """Return memberships with active status, optionally filtered by country. Codes must match exactly."""
    active = memberships.filter(col("status") == "A")
    return active.filter(col("country_code") == country) if country else active


def filter_active_periods(
    memberships: DataFrame, country: str | None = None
) -> DataFrame:
    """Return active memberships whose start and end dates are non-null and in chronological order."""
    return filter_active_memberships(memberships, country).filter(
        col(START) <= col(END)
    )


def filter_valid_memberships(
    memberships: DataFrame, country: str, as_of: datetime
) -> DataFrame:
    """Return active memberships whose validity period contains ``as_of``."""
    return filter_active_memberships(memberships, country).filter(
        is_valid_at(START, END, as_of)
    )


def with_membership_as_of(
    df: DataFrame, time_col: str, memberships: DataFrame, country: str, skew: Skew
) -> DataFrame:
    """Add each row's membership status as of ``time_col``, along with the matched validity period.

    ``standing`` is ``member`` during a period, ``lapsed`` after one, and ``none`` otherwise. The join never fans out.
    """
    joined = join_latest_ending_period(
        df,
        time_col,
        filter_active_periods(memberships, country),
        "customer_number",
        START,
        END,
        skew,
    )
    membership_status = (
        when(col(END) >= col(time_col), "member")
        .when(isnotnull(END), "lapsed")
        .otherwise("none")
    )
    return joined.select(*df.columns, membership_status.alias("standing"), START, END)
