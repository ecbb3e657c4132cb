"""Order delivery metrics derived from mail variables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, max_by, min_by, when

from tablekeeper.functions.dates import truncate_to_day, days_between, truncate_to_month
from tablekeeper.operators.ranking import last_per_key
from tablekeeper.operators.running import previous_row, with_running_measures
from tablekeeper.plans.mail.backfill import extract_delivery_time
from tablekeeper.plans.mail.variables import promoted_columns, with_pairs
from tablekeeper.session import materialize


def extract_shipments(mail: DataFrame, *extra_variables: str) -> DataFrame:
    """Return each mail's backfilled ``delivery_time``, ``so_number`` and the requested promoted variables.

    The narrow result is materialized so that downstream filters and joins do not reparse the JSON.
    """
    delivery_time = coalesce(
        "delivery_time", extract_delivery_time(col("pairs"))["time"]
    )
    return materialize(
        with_pairs(mail).select(
            "id",
            delivery_time.alias("delivery_time"),
            *promoted_columns("so_number", *extra_variables),
        )
    )


def get_order_dates(invoices: DataFrame) -> DataFrame:
    """Return the earliest invoice date for each sales order."""
    valid_invoices = invoices.dropna(subset=["so_number", "invoice_date"])
    return valid_invoices.groupBy("so_number").agg(
        truncate_to_day(F.min("invoice_date")).alias("order_day")
    )


def compute_lead_times(mail: DataFrame, invoices: DataFrame) -> DataFrame:
    """Aggregate days from invoice to delivery by month and shipping method, using each order's latest mail.

    Percentiles are exact and are computed from a histogram with one row per lead time in days.
    """
    shipments = extract_shipments(mail, "ship_method").dropna(
        subset=["so_number", "delivery_time"]
    )
    orders = last_per_key(shipments, ["so_number"], ["id"]).join(
        get_order_dates(invoices), "so_number"
    )
    histogram = orders.groupBy(
        truncate_to_month("order_day").alias("order_month"),
        "ship_method",
        days_between("order_day", "delivery_time").alias("days"),
    ).agg(count("*").alias("orders"))
    window = Window.partitionBy("order_month", "ship_method")
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("orders").over(window.orderBy("days")),
            "total": F.sum("orders").over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("up_to") * 100 >= col("total") * percent, col("days")))

    return cumulative.groupBy("order_month", "ship_method").agg(
        F.sum("orders").alias("orders"),
        (F.sum(col("days") * col("orders")) / F.sum("orders")).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )


def find_delivery_changes(mail: DataFrame) -> DataFrame:
    """Return the orders whose announced delivery date changed between mails, with the net change in days."""
    delivery_date = truncate_to_day(extract_delivery_time(col("pairs"))["time"])
    shipments = materialize(
        with_pairs(mail).select(
            "id", delivery_date.alias("day"), *promoted_columns("so_number")
        )
    ).dropna()
    return (
        with_running_measures(
            shipments, ["so_number"], ["id"], {"before": previous_row("day")}
        )
        .groupBy("so_number")
        .agg(
            count("*").alias("mails"),
            count_if(col("day") != col("before.day")).alias("changes"),
            count_if(col("day") > col("before.day")).alias("delays"),
            min_by("day", "id").alias("first_day"),
            max_by("day", "id").alias("last_day"),
        )
        .filter(col("changes") > 0)
        .withColumn("slip_days", days_between("first_day", "last_day"))
    )
