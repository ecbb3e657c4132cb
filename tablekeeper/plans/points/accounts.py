"""Point ledger reports. High-volume accounts are split across multiple tasks to handle skew."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count_distinct,
    expr,
    grouping_id,
    isnull,
    lit,
    struct,
    trunc,
    when,
)

from tablekeeper.functions.columns import sum_money, nulls_last, null_to_zero
from tablekeeper.functions.dates import days_between
from tablekeeper.operators.running import (
    max_before,
    previous_row,
    with_running_measures,
    sum_before,
)
from tablekeeper.operators.skew import measure_skew
from tablekeeper.plans.points.upkeep import sum_unspent_points
from tablekeeper.plans.rewards.campaign import ACTIVE, PENDING
from tablekeeper.session import materialize

ACCOUNT_KEY = ["customer_number", "country_code"]
POINTS_PER_CURRENCY_UNIT = 100
_MAX_BIGINT = 2**63 - 1


def build_statements(ledger: DataFrame) -> DataFrame:
    """Build account statements with one line per ledger row, numbered in booking order, and a running total."""
    lines = ledger.select(
        "transaction_number",
        *ACCOUNT_KEY,
        "in_date",
        null_to_zero("init_points").alias("points"),
    )
    measures = {
        "lines": sum_before(lit(1)),
        "total": sum_before("points"),
        "previous": previous_row("in_date"),
    }
    return with_running_measures(
        lines, ACCOUNT_KEY, [*nulls_last("in_date"), "transaction_number"], measures
    ).select(
        "transaction_number",
        *ACCOUNT_KEY,
        (col("lines") + 1).alias("line_no"),
        "in_date",
        "points",
        (col("total") + col("points")).alias("running_points"),
        days_between("previous.in_date", "in_date").alias("days_since_previous"),
    )


def allocate_redemptions(ledger: DataFrame) -> DataFrame:
    """Allocate each debit's points to credits in FIFO order. A shortfall has a null ``credit_number``.

    Separate running totals turn an account's credits and debits into consecutive intervals. A debit consumes a
    credit by the length of their overlap. To find the overlaps, each interval is matched with the latest
    preceding interval of the opposite type.
    """
    entries = ledger.filter(
        (col("status") == ACTIVE) & (col("init_points") != 0)
    ).selectExpr(
        *ACCOUNT_KEY,
        "transaction_number AS number",
        "account_id",
        "init_points < 0 AS debit",
        "abs(init_points) AS size",
    )
    skew = measure_skew(entries, "customer_number")
    intervals = with_running_measures(
        entries,
        [*ACCOUNT_KEY, "debit"],
        ["number"],
        {"start": sum_before("size")},
        skew,
    )
    # Append an unbounded sentinel credit with a null number to absorb debits that the real credits cannot cover.
    shortfalls = entries.groupBy(*ACCOUNT_KEY).agg(
        expr("sum(IF(debit, 0, size)) AS start"),
        expr("sum(IF(debit, size, 0)) AS spent"),
    )
    shortfalls = shortfalls.filter("spent > start").selectExpr(
        *ACCOUNT_KEY, "false AS debit", "start", f"{_MAX_BIGINT} AS end"
    )
    intervals = (
        intervals.withColumn("end", expr("start + size"))
        .drop("size")
        .unionByName(shortfalls, allowMissingColumns=True)
    )

    is_debit = col("debit")
    current_entry = struct("end", "number", "account_id")
    measures = {
        "open_debit": max_before(when(is_debit, current_entry)),
        "open_credit": max_before(when(~is_debit, current_entry)),
    }
    paired = with_running_measures(
        materialize(intervals) if skew else intervals,
        ACCOUNT_KEY,
        ["start", "debit"],
        measures,
        skew,
    ).withColumns(
        {
            "taker": when(is_debit, current_entry).otherwise(col("open_debit")),
            "giver": when(is_debit, col("open_credit")).otherwise(current_entry),
        }
    )
    return paired.filter("taker.end > start AND giver.end > start").selectExpr(
        "taker.number AS debit_number",
        "giver.number AS credit_number",
        *ACCOUNT_KEY,
        "giver.account_id",
        "least(taker.end, giver.end) - start AS points",
    )


def liability(ledger: DataFrame, today: date) -> DataFrame:
    """Roll up the value of outstanding points by country, expense account and expiry month, with all subtotals."""
    group_cols = ["country_code", "account_id", "expire_month"]
    is_unexpired = isnull("expire_date") | (col("expire_date") >= today)
    balances = (
        ledger.filter(
            col("status").isin(PENDING, ACTIVE)
            & (col("left_points") > 0)
            & is_unexpired
        )
        .withColumn("expire_month", trunc("expire_date", "month"))
        .groupBy(*group_cols, "customer_number")
        .agg(
            sum_unspent_points(PENDING).alias("pending"),
            sum_unspent_points(ACTIVE).alias("active"),
        )
    )
    totals = [
        null_to_zero(F.sum("pending")).alias("pending_points"),
        null_to_zero(F.sum("active")).alias("active_points"),
        count_distinct("customer_number").alias("customers"),
    ]
    depth = (len(group_cols) - bit_count(grouping_id())).alias("depth")
    subtotals = balances.groupingSets(
        [group_cols[:size] for size in (3, 2, 1)], *group_cols
    ).agg(depth, *totals)
    # Compute the grand total separately: unlike a rollup, a global aggregate returns a row even for empty input.
    rollup = subtotals.unionByName(
        balances.agg(lit(0).alias("depth"), *totals), allowMissingColumns=True
    )
    value = sum_money(
        expr("pending_points + active_points").cast("decimal(20,0)")
        / POINTS_PER_CURRENCY_UNIT
    )
    return rollup.select(
        "depth",
        *group_cols,
        "pending_points",
        "active_points",
        "customers",
        value.alias("liability"),
    )
