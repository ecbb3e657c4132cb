"""Reports that compare and sample live and archived promotion rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    isnotnull,
    least,
    lit,
    row_number,
    when,
    xxhash64,
)

from tablekeeper.functions.columns import sum_money, null_to_zero
from tablekeeper.operators.joins import null_safe_join, union_all
from tablekeeper.operators.skew import salted_join
from tablekeeper.plans.promotions.archive import KEY
from tablekeeper.session import materialize

CODE_COLUMN = "promotion_code"


def audit_archive(
    live: DataFrame, retired_codes: DataFrame, history: DataFrame
) -> DataFrame:
    """Report live and archived totals per promotion code, with counts of overlapping and mismatched rows."""
    # Compare full rows only for keys present in both tables, so no other payload is shuffled.
    shared_keys = materialize(
        live.select(KEY).join(history.select(KEY).distinct(), KEY, "left_semi")
    )
    archived = (
        salted_join(history, shared_keys, KEY, "left_semi")
        .distinct()
        .withColumn("same", lit(True))
    )
    overlap = null_safe_join(
        live.join(shared_keys, KEY, "left_semi"), archived, live.columns, "left"
    )
    metrics = union_all(
        live.selectExpr(
            CODE_COLUMN, "1 AS live_rows", "discount_amount AS live_discount"
        ),
        overlap.selectExpr(
            CODE_COLUMN, "1 AS also_in_history", "int(same IS NULL) AS differing"
        ),
        history.groupBy(CODE_COLUMN, KEY).agg(
            count("*").alias("history_rows"),
            lit(1).alias("history_numbers"),
            F.sum("discount_amount").alias("history_discount"),
        ),
        retired_codes.withColumn("retired", isnotnull(CODE_COLUMN)),
    )
    count_columns = (
        "live_rows",
        "history_rows",
        "history_numbers",
        "also_in_history",
        "differing",
    )
    return metrics.groupBy(CODE_COLUMN).agg(
        (count_if("retired") > 0).alias("retired"),
        *(null_to_zero(F.sum(name)).alias(name) for name in count_columns),
        *(
            sum_money(F.sum(name)).alias(name)
            for name in ("live_discount", "history_discount")
        ),
    )


def estimate_distinct_items(live: DataFrame, history: DataFrame) -> DataFrame:
    """Estimate the distinct item count per code using HyperLogLog sketches (about 1% standard error)."""
    all_rows = live.withColumn("live", lit(True)).unionByName(
        history.withColumn("live", lit(False))
    )
    # Hash the item number first because the sketch ignores empty strings.
    item_hash = xxhash64("item_number")
    sketches = (
        all_rows.dropna(subset=[CODE_COLUMN, "item_number"])
        .groupBy(CODE_COLUMN)
        .agg(
            hll_sketch_agg(when(col("live"), item_hash), 13).alias("live"),
            hll_sketch_agg(when(~col("live"), item_hash), 13).alias("archived"),
            count("*").alias("row_count"),
        )
    )
    return sketches.select(
        CODE_COLUMN,
        hll_sketch_estimate("live").alias("live_items"),
        hll_sketch_estimate("archived").alias("history_items"),
        hll_sketch_estimate(hll_union("live", "archived")).alias("all_items"),
        "row_count",
    )


def draw_audit_sample(history: DataFrame, size: int = 5, seed: int = 0) -> DataFrame:
    """Draw a stratified sample of up to ``size`` transaction numbers per code, with sampling weights.

    Keys are ranked by a seeded hash, so the sample is unaffected by row order or duplicates.
    Spark applies the rank limit before the shuffle, so each task sends at most ``size`` rows per code.
    """
    distinct_keys = history.select(CODE_COLUMN, KEY).distinct()
    sample_window = Window.partitionBy(CODE_COLUMN).orderBy(
        xxhash64(lit(seed), CODE_COLUMN, KEY), KEY
    )
    sample = distinct_keys.withColumn("draw", row_number().over(sample_window)).filter(
        col("draw") <= size
    )
    population_sizes = distinct_keys.groupBy(CODE_COLUMN).agg(
        count("*").alias("population")
    )
    weight = col("population") / least("population", lit(size))
    return null_safe_join(sample, population_sizes, [CODE_COLUMN]).select(
        CODE_COLUMN, KEY, "population", weight.alias("weight")
    )
