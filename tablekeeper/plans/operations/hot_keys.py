"""Detection of hot keys that can cause join skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, col, count, inline, lit


def find_hot_keys(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Find, in one pass, every key that accounts for at least ``min_share`` of the rows with a non-null key.

    The result is approximate, but never includes keys below half of that threshold.
    Each task keeps a fixed-size frequent-items sketch, with an error of at most a fifth of ``min_share``.
    """
    sketch = call_function(
        "approx_top_k", col(key), lit(round(2 / min_share)), lit(round(15 / min_share))
    )
    summary = df.dropna(subset=key).agg(
        sketch.alias("top"), count("*").alias("source_rows")
    )
    return (
        summary.select(inline("top"), "source_rows")
        .filter(col("count") >= col("source_rows") * min_share * 0.75)
        .selectExpr(
            "string(item) AS key_value", "count AS estimated_rows", "source_rows"
        )
    )
