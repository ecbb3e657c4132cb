"""Entry points for the models. Each trains a model on a folder of tables and returns its scores."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tablekeeper.plans import RUN_TIME
from tablekeeper.plans.models.delivery import run_delivery_model
from tablekeeper.plans.models.returns import run_return_model
from tablekeeper.plans.models.revocations import run_revocation_model
from tablekeeper.plans.models.segments import run_segmentation
from tablekeeper.plans.rewards.campaign import Campaign
from tablekeeper.sources.store import TableStore


def invoice_return_model(
    spark: SparkSession, folder: str, train_cutoff: date = date(2021, 2, 15)
) -> DataFrame:
    """Train on invoices before the cutoff and predict the return probability of later ones."""
    return run_return_model(TableStore.scratch(spark, folder), train_cutoff)


def award_revocation_model(
    spark: SparkSession, folder: str, train_cutoff: date = date(2021, 1, 15)
) -> DataFrame:
    """Train on awards before the cutoff and predict the revocation or failure probability of later or pending ones."""
    return run_revocation_model(
        TableStore.scratch(spark, folder), Campaign(), train_cutoff, RUN_TIME.time()
    )


def delivery_days_model(
    spark: SparkSession, folder: str, train_cutoff: date = date(2021, 2, 15)
) -> DataFrame:
    """Train on orders before the cutoff and predict days to delivery for later or unfilled mail records."""
    return run_delivery_model(TableStore.scratch(spark, folder), train_cutoff)


def merchant_spend_segments(
    spark: SparkSession, folder: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return each merchant's RFM features and segment, for campaign targeting."""
    return run_segmentation(TableStore.scratch(spark, folder), as_of)
