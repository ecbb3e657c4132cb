"""Merchant spend aggregations. An invoice counts once, in full, for each merchant linked to its customer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    min_by,
    percentile_approx,
    posexplode,
    unix_date,
)

from tablekeeper.functions.columns import sum_money, sort_key
from tablekeeper.functions.dates import truncate_to_day, truncate_to_month
from tablekeeper.plans.invoices.purchases import deduplicate_invoices
from tablekeeper.plans.merchants.contacts import Contacts
from tablekeeper.session import materialize


def compute_daily_spend(
    contacts: Contacts, invoices: DataFrame, copies: bool = True
) -> DataFrame:
    """Compute ``invoices``, ``spend``, ``first_invoice`` and ``top_customer`` per merchant and day.

    Invoices are pre-aggregated by customer and day, so even a high-volume customer contributes only one row per
    day to the contacts join. The daily grain also keeps per-merchant window partitions small.
    Pass ``copies=False`` to skip the deduplication shuffle when the invoices are known to have no duplicates.
    """
    valid_invoices = invoices.dropna(
        subset=["customer_number", "invoice_date", "invoice_amount"]
    )
    customer_totals = (
        (deduplicate_invoices(valid_invoices) if copies else valid_invoices)
        .groupBy(
            "customer_number", truncate_to_day("invoice_date").alias("invoice_day")
        )
        .agg(
            count("*").alias("invoices"),
            F.sum("invoice_amount").alias("bought"),
            F.min("invoice_number").alias("first"),
        )
    )
    return (
        contacts.to_merchants(customer_totals)
        .groupBy("merchant_id", "invoice_day")
        .agg(
            F.sum("invoices").alias("invoices"),
            sum_money(F.sum("bought")).alias("spend"),
            F.min("first").alias("first_invoice"),
            min_by(
                "customer_number", sort_key(-col("bought"), "customer_number")
            ).alias("top_customer"),
        )
    )


def compute_rolling_spend(contacts: Contacts, invoices: DataFrame) -> DataFrame:
    """Compute each merchant's daily and trailing 30-day spend, with the day's top customer."""
    window = (
        Window.partitionBy("merchant_id")
        .orderBy(unix_date("invoice_day"))
        .rangeBetween(-29, 0)
    )
    rolling_spend = sum_money(F.sum("spend").over(window)).alias("spend_30_days")
    return compute_daily_spend(contacts, invoices).select(
        "merchant_id", "invoice_day", "invoices", "spend", rolling_spend, "top_customer"
    )


def estimate_spend_quantiles(
    contacts: Contacts,
    invoices: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of daily merchant spend per month, using a mergeable sketch with 0.1% rank error.

    The sketch stores doubles, which lose cent precision on large totals, so the nearest actual total is returned.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    daily_spend = materialize(
        compute_daily_spend(contacts, invoices).select(
            truncate_to_month("invoice_day").alias("spend_month"), "spend"
        )
    )
    monthly_quantiles = daily_spend.groupBy("spend_month").agg(
        percentile_approx("spend", quantiles, 1000).alias("pivots")
    )
    # Safe to broadcast: there is only one row per month.
    joined = daily_spend.join(broadcast(monthly_quantiles), "spend_month").select(
        "*", posexplode("pivots").alias("place", "pivot")
    )
    return joined.groupBy(
        "spend_month", lit(list(percentiles))[col("place")].alias("percentile")
    ).agg(
        count("*").alias("merchant_days"),
        min_by("spend", sort_key(F.abs(col("spend") - col("pivot")), "spend")).alias(
            "spend"
        ),
    )
