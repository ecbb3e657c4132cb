"""Predict purchase returns from the invoice amount and the customer's return history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, log, log1p

from tablekeeper.functions.columns import null_to_zero
from tablekeeper.functions.dates import timestamp_literal
from tablekeeper.operators.skew import measure_join_skew, salted_join
from tablekeeper.plans.invoices.purchases import is_not_returned
from tablekeeper.plans.models import classifier
from tablekeeper.session import materialize
from tablekeeper.sources.store import TableStore

MODEL_TABLE = "invoice_return_model"
FEATURES = ("log_amount", "no_amount", "customer_log_odds")
# Pseudo-counts that smooth each customer's return rate, so a short history carries little weight.
_PRIOR_INVOICES, _PRIOR_RETURNS = 10, 1


def with_features(invoices: DataFrame, customer_history: DataFrame) -> DataFrame:
    """Add the model's features, using leave-one-out customer counts for training invoices (``known``)."""
    joined = salted_join(
        invoices,
        customer_history,
        "customer_number",
        "left",
        measure_join_skew(invoices, "customer_number"),
    )
    in_history = col("known") & isnotnull("purchases")
    returns = (
        null_to_zero("returns")
        - (in_history & col("returned")).cast("int")
        + _PRIOR_RETURNS
    )
    purchases = null_to_zero("purchases") - in_history.cast("int") + _PRIOR_INVOICES
    return joined.withColumns(
        {
            "log_amount": log1p(F.abs(null_to_zero("invoice_amount"))),
            "no_amount": isnull("invoice_amount").cast("int"),
            "customer_log_odds": log(returns / (purchases - returns)),
        }
    )


def run_return_model(store: TableStore, train_cutoff: date) -> DataFrame:
    """Train on invoices dated before ``train_cutoff`` and score the later ones.

    Publishes the model, the customer history it depends on, the scores and their evaluation metrics.
    """
    with store.change("invoice return model") as txn:
        dated_invoices = txn.read("invoices").dropna(subset="invoice_date")
        is_train = (col("invoice_date") < timestamp_literal(train_cutoff)).alias(
            "known"
        )
        invoices = dated_invoices.select(
            "invoice_number",
            "customer_number",
            "invoice_amount",
            (~is_not_returned()).alias("returned"),
            is_train,
        )
        invoices = materialize(invoices.distinct())
        by_customer = invoices.filter("known").groupBy("customer_number")
        txn.replace(
            "invoice_return_records",
            by_customer.agg(
                count("*").alias("purchases"), count_if("returned").alias("returns")
            ),
        )

        examples = with_features(invoices, txn.written("invoice_return_records"))
        model = classifier.fit(examples.filter("known"), FEATURES, "returned")
        scores = examples.filter("NOT known").select(
            "invoice_number", "returned", classifier.probability(model)
        )
        txn.replace("invoice_return_scores", scores)
        classifier.save(txn, MODEL_TABLE, model)
        txn.replace(
            "invoice_return_quality",
            classifier.quality(txn.written("invoice_return_scores"), "returned"),
        )
    return txn.written("invoice_return_scores")
