"""Merchant segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    log1p,
    posexplode,
    stddev_pop,
)

from tablekeeper.functions.columns import sum_money
from tablekeeper.functions.dates import days_between, timestamp_literal
from tablekeeper.plans.invoices.purchases import deduplicate_invoices
from tablekeeper.plans.merchants.contacts import Contacts
from tablekeeper.session import materialize
from tablekeeper.sources.store import TableStore

MODEL = "merchant_segment_centres"
SEGMENTS = "merchant_segments"
FEATURES = ("recency_days", "invoices", "spend")
_MERCHANTS_PER_TASK = 1_000_000
_DECIMALS = 8


@dataclass(frozen=True)
class SegmentModel:
    """The mean and standard deviation of each log-transformed feature, and the standardised segment centroids."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def from_table(cls, df: DataFrame) -> SegmentModel:
        """Load the model from ``merchant_segment_centres``, which has one row per segment."""
        rows = df.orderBy("segment").collect()
        return cls(rows[0].means, rows[0].deviations, [row.centre for row in rows])

    def position(self) -> list[Column]:
        """Return the log-transformed, standardised feature columns."""
        feature_stats = zip(FEATURES, self.means, self.deviations)
        return [
            (log1p(name) - mean) / stddev if stddev else lit(0.0)
            for name, mean, stddev in feature_stats
        ]

    def assign(self, merchants: DataFrame) -> DataFrame:
        """Add ``segment``, the index of the nearest centroid."""
        scaled_features = self.position()
        distances = array(
            *(
                sum((x - c) ** 2 for x, c in zip(scaled_features, centroid))
                for centroid in self.centres
            )
        )
        return merchants.withColumn(
            "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
        )


def build_rfm_features(
    contacts: Contacts, invoices: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute days since the latest purchase, purchase count and total spend per merchant."""
    purchases = invoices.filter(
        (col("invoice_amount") > 0) & (col("invoice_date") <= timestamp_literal(as_of))
    )
    customers = deduplicate_invoices(purchases).groupBy("customer_number")
    customers = customers.agg(
        F.max("invoice_date").alias("latest"),
        F.count("*").alias("count"),
        F.sum("invoice_amount").alias("bought"),
    )
    return (
        contacts.to_merchants(customers)
        .groupBy("merchant_id")
        .agg(
            days_between(F.max("latest"), timestamp_literal(as_of)).alias(
                "recency_days"
            ),
            F.sum("count").alias("invoices"),
            sum_money(F.sum("bought")).alias("spend"),
        )
    )


def fit(merchants: DataFrame, num_segments: int = 4) -> SegmentModel:
    """Cluster merchants with k-means, numbering the segments by ascending mean spend."""
    log_features = [log1p(name) for name in FEATURES]
    statistics = (
        array(*(F.round(agg_func(feature), _DECIMALS) for feature in log_features))
        for agg_func in (avg, stddev_pop)
    )
    count, means, stddevs = merchants.agg(F.count("*"), *statistics).first()
    if not any(stddevs):
        origin = [0.0] * len(FEATURES)
        return SegmentModel(origin, origin, [origin])
    model = SegmentModel(means, stddevs, [])
    # Seeded initialisation depends on partitioning and row order, so make both deterministic.
    repartitioned = merchants.repartition(
        8 + count // _MERCHANTS_PER_TASK, "merchant_id"
    ).sortWithinPartitions("merchant_id")
    vectors = repartitioned.select(
        array_to_vector(array(*model.position())).alias("features")
    )
    kmeans_model = KMeans(k=num_segments, seed=0, initSteps=4, tol=0.01).fit(vectors)
    model = replace(
        model,
        centres=[
            centroid.round(_DECIMALS).tolist()
            for centroid in kmeans_model.clusterCenters()
        ],
    )
    mean_spend = dict(
        model.assign(merchants).groupBy("segment").agg(avg("spend")).collect()
    )
    return replace(
        model,
        centres=[
            model.centres[segment]
            for segment in sorted(sorted(mean_spend), key=mean_spend.get)
        ],
    )


def run_segmentation(store: TableStore, as_of: datetime) -> DataFrame:
    """Segment all merchants, and publish the scaling parameters and centroids needed to assign new ones."""
    with store.change("merchant segmentation") as txn:
        merchants = materialize(
            build_rfm_features(
                Contacts(txn.read("contacts")), txn.read("invoices"), as_of
            )
        )
        model = fit(merchants)
        scaling = lit(model.means).alias("means"), lit(model.deviations).alias(
            "deviations"
        )
        centroids = posexplode(lit(model.centres)).alias("segment", "centre")
        txn.replace(
            MODEL, store.spark.range(1, numPartitions=1).select(centroids, *scaling)
        )
        txn.replace(SEGMENTS, model.assign(merchants))
    return txn.written(SEGMENTS)
