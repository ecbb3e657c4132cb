"""Entry points for the mail jobs and reports. Each reads its input tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, posexplode, substring, when

from tablekeeper.functions.dates import try_parse_datetime
from tablekeeper.functions.variables import get_variable_values, parse_variables
from tablekeeper.operators.skew import repartition_if_small
from tablekeeper.plans.mail import deliveries, variables
from tablekeeper.plans.mail.backfill import (
    BackfillRule,
    read_backfill_results,
    read_first_backfill_results,
    run_backfill,
    filter_unprocessed,
    find_unattempted_mail,
)
from tablekeeper.sources.store import TableStore
from tablekeeper.sources.tables import open_tables, read_table


def _read_mail(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(read_table(spark, folder, "mail"), "id")


def mail_delivery_backfill(
    spark: SparkSession, folder: str, rule: BackfillRule = BackfillRule()
) -> DataFrame:
    """Backfill missing delivery times from the JSON variables without failing on bad records."""
    store = TableStore.scratch(spark, folder)
    has_prior_attempts = store.snapshot().has("mail_attempts")
    run_backfill(store, rule)
    return (
        read_backfill_results(store, rule)
        if has_prior_attempts
        else read_first_backfill_results(store)
    )


def mail_backfill_rejects(
    spark: SparkSession, folder: str, rule: BackfillRule = BackfillRule()
) -> DataFrame:
    """Run the backfill and return its error log, with one row per rejected mail."""
    store = TableStore.scratch(spark, folder)
    run_backfill(store, rule)
    return store.read("mail_rejects").filter(col("rule") == rule.name).drop("rule")


def mail_backfill_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate crash recovery: commit half of the backfill, leave a write uncommitted, then resume in a second run."""
    store = TableStore.scratch(spark, folder)
    run_backfill(store, limit=filter_unprocessed(store.read("mail")).count() // 2)
    uncommitted_txn = store.begin()
    uncommitted_txn.replace("mail", filter_unprocessed(uncommitted_txn.read("mail")))
    uncommitted_txn.wait()

    reopened_store = TableStore(spark, store.root, folder)
    run_backfill(reopened_store)
    return reopened_store.read("mail_attempts").select(
        "id", "run_no", "delivery_time", "outcome"
    )


def mail_variables_explode(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each mail's variables into name/value rows with their positions."""
    return variables.explode_variables(_read_mail(spark, folder))


def mail_variables_serialize(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each valid variable list as compact, canonical JSON."""
    return variables.standardise_variables(_read_mail(spark, folder))


def mail_variables_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot each mail's customer, order, shipping and total variables into typed columns."""
    return variables.pivot_variables(_read_mail(spark, folder))


def mail_variable_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the mail variables to help identify other backfill candidates."""
    return variables.variable_catalog(_read_mail(spark, folder))


def mail_delivery_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate days from invoice to delivery by month and shipping method."""
    return deliveries.compute_lead_times(
        _read_mail(spark, folder), read_table(spark, folder, "invoices")
    )


def mail_delivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders whose announced delivery date changed between mails."""
    return deliveries.find_delivery_changes(_read_mail(spark, folder))


def unprocessed_mail(
    spark: SparkSession, folder: str, rule: BackfillRule = BackfillRule()
) -> DataFrame:
    """Return the mails that the next backfill would process."""
    return find_unattempted_mail(open_tables(spark, folder), rule).select(
        "id", "data_variables"
    )


def variable_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return each mail's variable names and values as parallel arrays; both are null for malformed JSON."""
    return variables.with_pairs(_read_mail(spark, folder)).selectExpr(
        "id", "pairs.Name AS names", "pairs.Value AS texts"
    )


def delivery_values(
    spark: SparkSession, folder: str, rule: BackfillRule = BackfillRule()
) -> DataFrame:
    """Return each value of the delivery variable with its occurrence index within the mail."""
    values = get_variable_values(parse_variables("data_variables"), rule.variable)
    return _read_mail(spark, folder).select(
        "id", posexplode(values).alias("occurrence", "value")
    )


def delivery_labels(
    spark: SparkSession, folder: str, rule: BackfillRule = BackfillRule()
) -> DataFrame:
    """Profile the label prefixes that the backfill strips from delivery values without validation.

    An unexpected label suggests that the mail template has changed.
    """
    date_text = rule.date_text(col("value"))
    label = when(date_text.isNotNull(), substring("value", 1, rule.label_length))
    values_by_label = delivery_values(spark, folder, rule).groupBy(label.alias("label"))
    return values_by_label.agg(
        count("*").alias("uses"),
        F.min(date_text).alias("lowest_text"),
        F.max(date_text).alias("highest_text"),
    )


def delivery_readings(
    spark: SparkSession, folder: str, rule: BackfillRule = BackfillRule()
) -> DataFrame:
    """Return each delivery date string with its parsed timestamp, for debugging backfill outcomes."""
    date_texts = delivery_values(spark, folder, rule).withColumn(
        "date_text", rule.date_text(col("value"))
    )
    return date_texts.select(
        "id",
        "occurrence",
        "date_text",
        try_parse_datetime("date_text").cast("string").alias("read_as"),
    )
