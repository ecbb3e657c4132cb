"""Predict which awards will be revoked or fail, and forecast how many pending points will be paid out."""

from __future__ import annotations

from datetime import date, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from tablekeeper.functions.columns import null_to_zero
from tablekeeper.functions.dates import at_time, days_after
from tablekeeper.operators.joins import flag_matches
from tablekeeper.operators.skew import measure_skew
from tablekeeper.plans.invoices.purchases import is_not_returned
from tablekeeper.plans.members.validity import with_membership_as_of
from tablekeeper.plans.models import classifier
from tablekeeper.plans.rewards.campaign import (
    ACTIVE,
    FAILED,
    PENDING,
    TRACKER,
    Campaign,
)
from tablekeeper.session import materialize
from tablekeeper.sources.store import TableStore

MODEL_TABLE = "award_revocation_model"
AWARD_KEY = ["customer_number", "active_date"]
FEATURES = {
    "valid_member": "standing = 'member'",
    "ever_enrolled": "enrolled",
    "kept_a_purchase": "first_kept <= due_at",
    "returned_on_award_day": "returned",
}


def build_award_features(
    tracker: DataFrame,
    memberships: DataFrame,
    invoices: DataFrame,
    campaign: Campaign,
    clock: time,
) -> DataFrame:
    """Build the ``failed`` label (null while pending) and features that do not use it, per customer and due date."""
    status = col("point_status")
    awards = (
        tracker.filter(status.isin(PENDING, ACTIVE, FAILED))
        .dropna(subset="active_date")
        .groupBy(*AWARD_KEY)
    )
    awards = awards.agg(
        F.max(when(status != PENDING, status == FAILED)).alias("failed")
    )
    awards = awards.withColumn("due_at", at_time("active_date", clock))
    awards = with_membership_as_of(
        awards,
        "due_at",
        memberships,
        campaign.country,
        measure_skew(memberships, "customer_number"),
    )
    first_unreturned = (
        invoices.filter(is_not_returned())
        .groupBy("customer_number")
        .agg(F.min("invoice_date").alias("first_kept"))
    )
    returns = invoices.filter(~is_not_returned()).select(
        "customer_number",
        days_after("invoice_date", campaign.activate_days).alias("active_date"),
        lit(True).alias("returned"),
    )
    enriched = flag_matches(awards, memberships, "customer_number", "enrolled")
    enriched = enriched.join(first_unreturned, "customer_number", "left").join(
        returns.distinct(), AWARD_KEY, "left"
    )
    return enriched.selectExpr(
        *AWARD_KEY,
        "failed",
        *(
            f"int(({condition}) IS TRUE) AS {name}"
            for name, condition in FEATURES.items()
        ),
    )


def run_revocation_model(
    store: TableStore, campaign: Campaign, train_cutoff: date, clock: time
) -> DataFrame:
    """Train on settled awards due before ``train_cutoff`` and score all others.

    Publishes the model, the scores and ``award_points_forecast``, the points expected to be activated.
    """
    with store.change("award revocation model") as txn:
        awards = materialize(
            build_award_features(
                *txn.read_all(TRACKER, "memberships", "invoices"), campaign, clock
            )
        )
        is_train = isnotnull("failed") & (col("active_date") < train_cutoff)
        model = classifier.fit(awards.filter(is_train), list(FEATURES), "failed")
        scores = awards.filter(~is_train).select(
            *AWARD_KEY, "failed", classifier.probability(model)
        )
        forecast = scores.filter(isnull("failed")).agg(
            count("*").alias("pending_awards"),
            (count("*") * campaign.points).alias("pending_points"),
            F.round(null_to_zero(F.sum(1 - col("probability"))) * campaign.points)
            .cast("bigint")
            .alias("expected_points"),
        )
        txn.replace("award_revocation_scores", scores)
        txn.replace("award_points_forecast", forecast)
        classifier.save(txn, MODEL_TABLE, model)
    return txn.written("award_revocation_scores")
