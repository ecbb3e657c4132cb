"""Data quality checks for the keys and referential integrity that the daily run relies on."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    isnull,
    least,
    lit,
    struct,
    to_json,
    when,
)

from tablekeeper.operators.joins import flag_matches, union_all
from tablekeeper.operators.skew import measure_join_skew
from tablekeeper.plans.rewards.campaign import (
    ACTIVE,
    TARGET_TABLES,
    LEDGER,
    PENDING,
    PROFILES,
    SOURCE_TABLES,
    TRACKER,
)
from tablekeeper.sources.store import TableStore

QUARANTINE_TABLE = "rewards_input_quarantine"
_RECORD_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _build_rules(today: date) -> dict[str, dict[str, Column]]:
    """Build an expression per table and rule that counts how many of a row's ``copies`` fail."""

    def fail_if(condition: Column) -> Column:
        return when(condition, col("copies"))

    def fail_unless(condition: Column) -> Column:
        return fail_if(~condition.eqNullSafe(True))

    keyed_rules = {"unknown_customer": fail_unless(col("known_customer"))}
    unkeyed_rules = {**keyed_rules, "repeated_row": col("copies") - 1}
    missed_activation = (col("point_status") == PENDING) & (
        isnull("active_date") | (col("active_date") < today)
    )
    return {
        "memberships": {
            **unkeyed_rules,
            "bad_period": fail_unless(col("start_date") <= col("expiration_date")),
        },
        "contacts": {**unkeyed_rules, "no_merchant": fail_if(isnull("merchant_id"))},
        "invoices": {
            **unkeyed_rules,
            "incomplete": fail_if(isnull("invoice_amount") | isnull("invoice_date")),
        },
        TRACKER: {**unkeyed_rules, "never_due": fail_if(missed_activation)},
        LEDGER: {
            **keyed_rules,
            "bad_status": fail_unless(col("status").isin(PENDING, ACTIVE)),
        },
        PROFILES: {
            **keyed_rules,
            "negative_balance": fail_if(least("pending_points", "active_points") < 0),
        },
    }


def _find_failed_records(
    table_name: str, df: DataFrame, customers: DataFrame, rules: dict[str, Column]
) -> DataFrame:
    if "repeated_row" in rules:
        rows = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    else:
        rows = df.withColumn("copies", lit(1).cast("bigint"))
    rows = flag_matches(
        rows,
        customers,
        "customer_number",
        "known_customer",
        measure_join_skew(df, "customer_number"),
    )
    rule_results = array(
        *(
            struct(lit(rule).alias("rule"), failure_count.alias("failed_rows"))
            for rule, failure_count in rules.items()
        )
    )
    record = to_json(struct(*df.columns), _RECORD_JSON_OPTIONS)
    failures = rows.select("*", inline(rule_results)).filter(col("failed_rows") > 0)
    return failures.select(
        lit(table_name).alias("table_name"),
        "rule",
        "failed_rows",
        record.alias("record"),
    )


def run_validation(store: TableStore, today: date) -> DataFrame:
    """Count the rows that fail each rule and write them as JSON records to ``rewards_input_quarantine``.

    A schema mismatch (a missing column or wrong type) fails the job instead.
    """
    rules = _build_rules(today)
    with store.change("rewards input validation") as txn:
        txn.check(*SOURCE_TABLES, *TARGET_TABLES)
        customers = txn.read("customers")
        tables = {name: txn.read(name) for name in rules}
        failures = (
            _find_failed_records(name, df, customers, rules[name])
            for name, df in tables.items()
        )
        txn.replace(QUARANTINE_TABLE, union_all(*failures), split_by="table_name")

    row_counts = (
        df.agg(count("*").alias("checked_rows")).select(
            lit(name).alias("table_name"),
            explode(lit(list(rules[name]))).alias("rule"),
            "checked_rows",
        )
        for name, df in tables.items()
    )
    failure_counts = (
        txn.written(QUARANTINE_TABLE)
        .groupBy("table_name", "rule")
        .agg(F.sum("failed_rows").alias("failed_rows"))
    )
    return (
        union_all(*row_counts)
        .join(failure_counts, ["table_name", "rule"], "left")
        .fillna(0, "failed_rows")
    )
