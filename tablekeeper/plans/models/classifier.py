"""Logistic regression on numeric columns, trained with MLlib and scored with a column expression."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, floor

from tablekeeper.session import materialize
from tablekeeper.sources.store import Transaction, Snapshot

# Round the weights to remove nondeterminism caused by floating-point summation order.
_WEIGHT_DECIMALS = 6
_SCORE_BINS = 10_000


def fit(examples: DataFrame, features: Sequence[str], label: str) -> PipelineModel:
    """Train a classifier that predicts the boolean ``label`` from numeric features.

    Identical examples are aggregated into weighted rows in one pass, so each iteration reads them only once.
    A missing class gets one all-zero placeholder example, so even empty input produces a model.
    """
    numeric_df = examples.selectExpr(
        f"double({label}) AS label", *(f"double({name}) AS {name}" for name in features)
    )
    weighted_df = materialize(numeric_df.groupBy(*numeric_df.columns).count())
    for missing_label in {0.0, 1.0} - {
        value for (value,) in weighted_df.select("label").distinct().collect()
    }:
        placeholder_df = numeric_df.sparkSession.range(1, numPartitions=1).selectExpr(
            f"{missing_label}D", *("0D" for _ in features), "1L"
        )
        weighted_df = weighted_df.union(placeholder_df)
    regression = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-5)
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="features"),
            regression,
        ]
    ).fit(weighted_df)


def probability(model: PipelineModel) -> Column:
    """Build an expression that computes the positive-class probability from a row's feature columns."""
    assembler, regression = model.stages
    weights = zip(
        assembler.getInputCols(),
        regression.coefficients.toArray().round(_WEIGHT_DECIMALS).tolist(),
    )
    log_odds = sum(
        (col(name) * weight for name, weight in weights),
        round(regression.intercept, _WEIGHT_DECIMALS),
    )
    return (1 / (1 + exp(-log_odds))).alias("probability")


def save(txn: Transaction, name: str, model: PipelineModel) -> None:
    """Save a model alongside the tables. It replaces the previous version when the transaction commits."""
    txn.marks[name] = f"{txn.store.root}/{name}/{uuid.uuid4().hex}"
    model.save(txn.marks[name])


def load(snapshot: Snapshot, name: str) -> PipelineModel:
    """Load the latest model saved under ``name``."""
    return PipelineModel.load(snapshot.marks[name])


def quality(scores: DataFrame, label: str) -> DataFrame:
    """Return one row of metrics for the labelled scores: count, mean probability, positive rate and ROC AUC."""
    bins = scores.dropna(subset=label).groupBy(
        floor(col("probability") * _SCORE_BINS).alias("bin")
    )
    bins = bins.agg(
        count_if(label).alias("yes"),
        count_if(~col(label)).alias("no"),
        F.sum("probability").alias("expected"),
    )
    # Mann-Whitney U: each positive outranks the negatives in lower bins and ties with those in its own bin.
    u_statistic = """aggregate(
        sort_array(collect_list(struct(bin, yes, no))), named_struct('seen', 0D, 'wins', 0D),
        (done, bin) -> named_struct('seen', done.seen + bin.no, 'wins', done.wins + bin.yes * (done.seen + bin.no / 2))
    ).wins"""
    return bins.selectExpr(
        "coalesce(sum(yes + no), 0) AS scored",
        "try_divide(sum(expected), sum(yes + no)) AS mean_probability",
        "try_divide(sum(yes), sum(yes + no)) AS true_share",
        f"try_divide({u_statistic}, double(sum(yes)) * sum(no)) AS area_under_roc",
    )
