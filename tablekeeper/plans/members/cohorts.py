"""Member retention and spend by enrolment cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, months_between

from tablekeeper.functions.columns import sum_money
from tablekeeper.functions.dates import truncate_to_month
from tablekeeper.operators.joins import flag_matches
from tablekeeper.operators.skew import measure_join_skew, salted_join
from tablekeeper.plans.invoices.purchases import deduplicate_invoices, is_not_returned
from tablekeeper.plans.rewards.campaign import is_live_award


def compute_cohort_spend(
    memberships: DataFrame, invoices: DataFrame, tracker: DataFrame, country: str
) -> DataFrame:
    """Compute buyers, spend and retention per month since enrolment, by enrolment month and award status."""
    cohort_keys = ["cohort_month", "awarded"]
    enrolled = memberships.filter(col("country_code") == country).dropna(
        subset="enrolled_date"
    )
    members = enrolled.groupBy("customer_number").agg(
        F.min("enrolled_date").alias("enrolled_date")
    )
    members = flag_matches(
        members, tracker.filter(is_live_award()), "customer_number", "awarded"
    )
    members = members.withColumn("cohort_month", truncate_to_month("enrolled_date"))

    purchases = invoices.filter(is_not_returned() & (col("invoice_amount") > 0))
    month_no = months_between(truncate_to_month("invoice_date"), "cohort_month").cast(
        "int"
    )
    monthly_totals = (
        salted_join(
            deduplicate_invoices(purchases),
            members,
            "customer_number",
            skew=measure_join_skew(purchases, "customer_number"),
        )
        .filter(col("invoice_date") >= col("enrolled_date"))
        .groupBy(*cohort_keys, month_no.alias("month_no"))
        .agg(
            count_distinct("customer_number").alias("buyers"),
            sum_money(F.sum("invoice_amount")).alias("spend"),
        )
    )
    cohort_sizes = members.groupBy(*cohort_keys).agg(count("*").alias("cohort_size"))
    retention = (col("buyers") / col("cohort_size")).alias("retention")
    return monthly_totals.join(cohort_sizes, cohort_keys).select(
        *cohort_keys, "month_no", "cohort_size", "buyers", "spend", retention
    )
