"""Estimate days to delivery for mail records that cannot be backfilled.

The model is a table of medians, which minimise the absolute error. A shipping method and warehouse pair with
too few examples falls back to the method's median, and then to the global median.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    isnotnull,
    min_by,
    percentile,
    posexplode,
    to_json,
)

from tablekeeper.functions.dates import days_between
from tablekeeper.operators.skew import salted_join, repartition_if_small
from tablekeeper.plans.mail.deliveries import get_order_dates, extract_shipments
from tablekeeper.session import materialize
from tablekeeper.sources.store import TableStore

MODEL = "delivery_days_model"
ESTIMATES = "delivery_days_estimates"
ROUTE_COLUMNS = ("ship_method", "warehouse")
_MIN_EXAMPLES = 5


def _route_key(size: int = len(ROUTE_COLUMNS)) -> Column:
    """Build the model's lookup key from the first ``size`` route columns."""
    return to_json(F.slice(array(*ROUTE_COLUMNS), 1, size))


def _with_fallback_routes(df: DataFrame) -> DataFrame:
    """Explode each row into one row per applicable ``route``; ``level`` 0 is the most specific."""
    routes = array(*map(_route_key, reversed(range(len(ROUTE_COLUMNS) + 1))))
    return df.select("*", posexplode(routes).alias("level", "route"))


def fit(examples: DataFrame) -> DataFrame:
    """Compute the median ``actual_days`` for each route with enough examples, plus the global median."""
    histogram = _with_fallback_routes(
        examples.groupBy(*ROUTE_COLUMNS, "actual_days").count()
    )
    median = percentile("actual_days", 0.5, col("count"))
    medians = histogram.groupBy("level", "route").agg(
        median.alias("days"), F.sum("count").alias("examples")
    )
    return medians.filter(
        (col("examples") >= _MIN_EXAMPLES) | (col("level") == len(ROUTE_COLUMNS))
    ).drop("level")


def predict(shipments: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_days``, defaulting to 0 if the model had no training data."""
    matched_routes = _with_fallback_routes(
        shipments.select(*ROUTE_COLUMNS).distinct()
    ).join(model, "route")
    predictions = matched_routes.groupBy(_route_key().alias("route")).agg(
        min_by("days", "level").alias("predicted_days")
    )
    return (
        salted_join(
            shipments.withColumn("route", _route_key()), predictions, "route", "left"
        )
        .drop("route")
        .fillna(0, "predicted_days")
    )


def run_delivery_model(store: TableStore, train_cutoff: date) -> DataFrame:
    """Train on delivered orders placed before ``train_cutoff`` and score the rest. The mail table is not modified."""
    with store.change("delivery days model") as txn:
        shipments = extract_shipments(
            repartition_if_small(txn.read("mail"), "id"), *ROUTE_COLUMNS
        )
        shipments = salted_join(
            shipments, get_order_dates(txn.read("invoices")), "so_number"
        )
        shipments = materialize(
            shipments.select(
                "id",
                "order_day",
                days_between("order_day", "delivery_time").alias("actual_days"),
                *ROUTE_COLUMNS,
            )
        )
        is_train = isnotnull("actual_days") & (col("order_day") < train_cutoff)
        txn.replace(MODEL, fit(shipments.filter(is_train)))
        txn.replace(
            ESTIMATES,
            predict(shipments.filter(~is_train), txn.written(MODEL)).drop(
                *ROUTE_COLUMNS
            ),
        )
    return txn.written(ESTIMATES)
