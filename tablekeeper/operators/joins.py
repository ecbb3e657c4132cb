"""Join and union helpers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from tablekeeper.operators.skew import NO_SKEW, Skew, salted_join

MAX_BROADCAST_BYTES = 128 * 2**20
# Size of a row with one or two numeric columns in a broadcast table.
KEY_BYTES = 48
# The Bloom filter uses one 64-bit word for every few keys, capped so that it fits on every executor.
MAX_SIEVE_WORDS = 2**21
_KEYS_PER_WORD = 4


def broadcast_if_few(
    rows: DataFrame, count: int, row_bytes: int = KEY_BYTES
) -> DataFrame:
    """Add a broadcast hint to ``rows`` if it fits the size limit. ``count`` is an upper bound on its row count.

    Broadcasting avoids shuffling the large side of a join. Above the limit, Spark chooses the join strategy.
    """
    return broadcast(rows) if fits_broadcast(count * row_bytes) else rows


def fits_broadcast(size: int) -> bool:
    """Return whether a table of ``size`` bytes is small enough to broadcast."""
    return size <= MAX_BROADCAST_BYTES


def measure_size_bytes(rows: DataFrame) -> int:
    """Estimate the broadcast size of ``rows`` in one scan. Nested values are measured by their length as strings."""
    fixed_width_types = (
        NumericType,
        BooleanType,
        DateType,
        TimestampType,
        TimestampNTZType,
    )
    variable_width_cols = [
        col(f"`{field.name}`")
        for field in rows.schema
        if not isinstance(field.dataType, fixed_width_types)
    ]
    lengths = (
        coalesce(octet_length(column.cast("string")), lit(0))
        for column in variable_width_cols
    )
    return (
        rows.agg(
            F.sum(sum(lengths, lit(KEY_BYTES + 16 * len(rows.columns)).cast("bigint")))
        ).first()[0]
        or 0
    )


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str] = ("key",)
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches for ``keys`` on the ``on`` columns and the rest.

    Uses a blocked Bloom filter of bounded size. The false positive rate is about 1% and rises once the keys exceed its
    capacity. Only the possible matches need to be shuffled for an exact join, and the query plan is the same at every
    input size. Both inputs are read twice.
    """
    # Equal values only hash equally if they have the same type. Collated strings may not even then, so skip them.
    common_dtypes = rows.select(*on).union(keys.select(*on)).dtypes
    hash_cols = [
        col(name).cast(dtype) for name, dtype in common_dtypes if "collate" not in dtype
    ] or [lit(0)]
    digest = xxhash64(*hash_cols)
    num_words = min(keys.count() // _KEYS_PER_WORD + 1, MAX_SIEVE_WORDS)
    word_index = pmod(shiftright(digest, 24), lit(num_words)).alias("_word")
    bit_positions = (
        shiftright(digest, 6 * i).bitwiseAND(63).cast("int") for i in range(4)
    )
    mask = reduce(
        lambda acc, pos: acc.bitwiseOR(call_function("shiftleft", expr("1L"), pos)),
        bit_positions,
        expr("0L"),
    )
    bloom_filter = broadcast(keys.groupBy(word_index).agg(bit_or(mask).alias("_bits")))
    joined = rows.select("*", word_index).join(bloom_filter, "_word", "left")
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(might_match).drop("_word", "_bits"), joined.filter(
        ~might_match
    ).drop("_word", "_bits")


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping the join key columns of ``left``."""
    aliases = {name: f"_right_{name}" for name in on}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def flag_matches(
    rows: DataFrame, other: DataFrame, key: str, flag_col: str, skew: Skew = NO_SKEW
) -> DataFrame:
    """Add a non-null boolean column ``flag_col`` indicating whether each row's ``key`` exists in ``other``."""
    other_keys = other.select(key).distinct().withColumn(flag_col, lit(True))
    return salted_join(rows, other_keys, key, "left", skew).withColumn(
        flag_col, isnotnull(flag_col)
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
