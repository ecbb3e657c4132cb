"""Identify purchases and estimate distinct buyer counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    sequence,
    when,
)

from tablekeeper.functions.dates import truncate_to_day


def is_not_returned() -> Column:
    """Return a predicate matching unreturned invoices, whose RMA number is null or 0."""
    return isnull("rma_number") | (col("rma_number") == 0)


def deduplicate_invoices(invoices: DataFrame) -> DataFrame:
    """Return the number, customer, amount and date of each distinct invoice. Rows sharing a number are duplicates."""
    return invoices.select(
        "invoice_number", "customer_number", "invoice_amount", "invoice_date"
    ).distinct()


def estimate_rolling_buyers(invoices: DataFrame) -> DataFrame:
    """Estimate distinct buyers per day and over the trailing 30 days, with a standard error under 1%.

    A single scan builds one HyperLogLog sketch per day. The sketches are then merged for each rolling window.
    """
    by_day = invoices.dropna(subset=["customer_number", "invoice_date"]).groupBy(
        truncate_to_day("invoice_date").alias("day")
    )
    sketches = by_day.agg(hll_sketch_agg("customer_number", 14).alias("sketch"))
    daily_buyers = when(col("day") == col("invoice_day"), hll_sketch_estimate("sketch"))
    return (
        sketches.withColumn(
            "invoice_day", explode(sequence("day", date_add("day", 29)))
        )
        .groupBy("invoice_day")
        .agg(
            F.max(daily_buyers).alias("buyers"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers_30_days"),
        )
        .dropna(subset="buyers")
    )
