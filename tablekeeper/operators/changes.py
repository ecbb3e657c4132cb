"""Change data capture: diff two snapshots of a table and apply the changes to another copy of it.

Tables are multisets: duplicates count, nulls compare equal and strings match exactly. Rows are compared by a 128-bit
digest, so only digests are shuffled for unchanged rows, which are usually the vast majority.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    lit,
    struct,
    when,
    xxhash64,
)

from tablekeeper.operators.joins import (
    broadcast_if_few,
    fits_broadcast,
    split_by_bloom_filter,
    union_all,
)
from tablekeeper.operators.skew import repeat_rows
from tablekeeper.session import materialize

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

_DIGEST_COLUMNS = ["_high", "_low"]
_DIGEST_ROW_BYTES = 80


def diff_row_counts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each ``row`` (a struct) whose count differs between snapshots, with the signed change as ``copies``."""
    sides = {-1: old_df, 1: new_df.select(*_quote_columns(old_df.columns))}
    signed_digests = (
        df.select(*_row_digest(df.columns), lit(sign).alias("_copies"))
        for sign, df in sides.items()
    )
    net_counts = (
        union_all(*signed_digests)
        .groupBy(*_DIGEST_COLUMNS)
        .agg(F.sum("_copies").alias("_copies"))
    )
    net_counts = materialize(net_counts.filter("_copies != 0"))

    def get_changed_rows(sign: int, df: DataFrame) -> DataFrame:
        digests = net_counts.filter(col("_copies") * sign > 0)
        return _split(df, digests, digests.count())[0].selectExpr(
            "row", "_copies AS copies"
        )

    return materialize(
        union_all(
            *(get_changed_rows(sign, df) for sign, df in sides.items())
        ).distinct()
    )


def compute_row_changes(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str] = ()
) -> DataFrame:
    """Return one row per change with ``operation``, the ``earlier`` and ``later`` row structs, and ``changed_columns``.

    Added and removed rows become inserts and deletes, one per occurrence. If a ``key`` has exactly one delete and one
    insert, they are merged into an update that lists the changed columns in schema order. Without a key there are no
    updates.
    """
    net_counts = diff_row_counts(old_df, new_df)
    is_deleted = col("copies") < 0
    sides = {
        "earlier": when(is_deleted, col("row")),
        "later": when(~is_deleted, col("row")),
    }
    changes = net_counts.select(
        *(side.alias(name) for name, side in sides.items()),
        F.abs("copies").alias("copies"),
    )
    updates = []
    if key:
        changes = changes.withColumn(
            "key", struct(*(coalesce(*sides)[name] for name in key))
        )
        pairs = changes.groupBy("key").agg(
            *(any_value(name, ignoreNulls=True).alias(name) for name in sides),
            F.sum("copies").alias("copies"),
        )
        pairs = pairs.filter("copies = 2").dropna(subset=list(sides))
        changes = changes.join(pairs, "key", "left_anti").drop("key")
        updates = [pairs.select(*sides)]

    before, after = col("earlier"), col("later")
    operation = (
        when(before.isNull(), INSERT).when(after.isNull(), DELETE).otherwise(UPDATE)
    )
    changed_cols = [
        when((operation == UPDATE) & ~before[name].eqNullSafe(after[name]), name)
        for name in old_df.columns
    ]
    return union_all(repeat_rows(changes, "copies"), *updates).select(
        operation.alias("operation"),
        before,
        after,
        array_compact(array(*changed_cols)).alias("changed_columns"),
    )


def apply_changes(
    table: DataFrame, changes: DataFrame, key: Sequence[str] = ()
) -> DataFrame:
    """Remove one occurrence of each change's ``earlier`` row from ``table``, if present, and add the ``later`` rows.

    Unaffected rows are rarely shuffled. Counting duplicates of the affected rows requires a second scan, which is
    skipped if the ``key`` columns show that there are none. The key need not be unique.
    """
    deletes, inserts = (
        changes.dropna(subset=side).select(f"{side}.*") for side in ("earlier", "later")
    )
    key_hash = xxhash64(lit(0), *_quote_columns(key)).alias("_key")
    deletes = (
        deletes.select(key_hash, *_row_digest(table.columns))
        .groupBy("_key", *_DIGEST_COLUMNS)
        .agg(F.count("*").alias("_copies"))
    )
    deletes = materialize(deletes)
    count = deletes.count()
    matched, retained = _split(table, deletes.drop("_key"), count)
    matched_keys = table.select(key_hash).join(
        broadcast_if_few(deletes.select("_key"), count), "_key", "left_semi"
    )
    if (
        not key
        or not matched_keys.groupBy("_key").count().filter("count > 1").isEmpty()
    ):
        remaining_counts = matched.groupBy("row").agg(
            (F.count("*") - F.max("_copies")).alias("copies")
        )
        retained = retained.union(
            repeat_rows(remaining_counts, "copies").select("row.*")
        )
    return retained.unionByName(inserts)


def find_missing_rows(
    expected_df: DataFrame, table: DataFrame, output_col: str
) -> DataFrame:
    """Return ``output_col`` for each distinct row that occurs fewer times in ``table`` than in ``expected_df``."""
    sides = {1: expected_df, -1: table}
    signed_digests = (
        df.select(output_col, *_row_digest(table.columns), lit(sign).alias("_copies"))
        for sign, df in sides.items()
    )
    net_counts = (
        union_all(*signed_digests)
        .groupBy(output_col, *_DIGEST_COLUMNS)
        .agg(F.sum("_copies").alias("_copies"))
    )
    return net_counts.filter("_copies > 0").select(output_col)


def checksum(df: DataFrame) -> tuple:
    """Compute an order-independent checksum of the rows. Collisions are extremely unlikely."""
    sums = (
        F.sum(col(digest_col).cast("decimal(20)")) for digest_col in _DIGEST_COLUMNS
    )
    return tuple(
        df.select(*_row_digest(sorted(df.columns))).agg(F.count("*"), *sums).first()
    )


def _split(
    df: DataFrame, digests: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows matching one of the ``count`` digests (``row`` struct and ``_copies``) and the rest."""
    data_cols = _quote_columns(df.columns)
    with_digests = df.select("*", *_row_digest(df.columns))
    if fits_broadcast(count * _DIGEST_ROW_BYTES):
        candidates, non_candidates, digests = with_digests, [], broadcast(digests)
    else:
        candidates, *non_candidates = split_by_bloom_filter(
            with_digests, digests, _DIGEST_COLUMNS
        )
    matched = candidates.join(digests, _DIGEST_COLUMNS).select(
        struct(*data_cols).alias("row"), "_copies"
    )
    return matched, union_all(
        *(
            part.select(*data_cols)
            for part in (
                candidates.join(digests, _DIGEST_COLUMNS, "left_anti"),
                *non_candidates,
            )
        )
    )


def _row_digest(columns: Sequence[str]) -> list[Column]:
    # Spark's hash skips nulls, so add null flags to keep (1, null) and (null, 1) from colliding.
    parts = [
        part for value in _quote_columns(columns) for part in (value.isNull(), value)
    ]
    return [
        xxhash64(lit(digest_col), *parts).alias(digest_col)
        for digest_col in _DIGEST_COLUMNS
    ]


def _quote_columns(columns: Sequence[str]) -> list[Column]:
    return [col(f"`{name}`") for name in columns]
