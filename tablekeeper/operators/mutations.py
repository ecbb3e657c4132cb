"""Insert, update and move operations on immutable tables. Each returns new DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, isnotnull, isnull, lit, when
from pyspark.sql.types import StructType

from tablekeeper.functions.dates import timestamp_literal
from tablekeeper.operators.joins import (
    fits_broadcast,
    measure_size_bytes,
    split_by_bloom_filter,
    union_all,
)


def insert_audit_columns(user: str, as_of: datetime) -> dict[str, Column]:
    """Return the audit columns for an inserted row."""
    return {"in_date": timestamp_literal(as_of), "in_user": lit(user)}


def update_audit_columns(user: str, as_of: datetime | Column) -> dict[str, Column]:
    """Return the audit columns for an updated row."""
    return {
        "last_edit_date": (
            as_of if isinstance(as_of, Column) else timestamp_literal(as_of)
        ),
        "last_edit_user": lit(user),
    }


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast exactly the columns of ``schema``, filling missing columns with null."""
    existing_columns = set(rows.columns)
    return rows.selectExpr(
        *(
            f"CAST({f'`{field.name}`' if field.name in existing_columns else 'NULL'} AS {field.dataType.simpleString()})"
            f" AS `{field.name}`"
            for field in schema
        )
    )


def append_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Append ``rows`` to ``target``. Missing columns become null; extra columns raise ``ValueError``."""
    extra_columns = sorted(set(rows.columns) - set(target.columns))
    if extra_columns:
        raise ValueError(f"the target has no column {', '.join(extra_columns)}")
    return target.unionByName(conform_to_schema(rows, target.schema))


def find_missing_rows(
    rows: DataFrame, target: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose key does not exist in ``target``."""
    return rows.join(target.select(*key).distinct(), list(key), "left_anti")


def update_where(
    rows: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply ``assignments`` to the rows matching ``condition``. All assignments read the pre-update values."""
    return rows.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def update_by_key(
    target: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    assignments: Mapping[str, Column],
    guard: Column | None = None,
) -> DataFrame:
    """Update the ``target`` rows that match ``changes`` on ``key`` and whose pre-update values satisfy ``guard``.

    ``changes`` must have one row per key. Its other columns are available to ``assignments`` and ``guard`` and are
    kept in the result. The ``updated`` column flags the updated rows.
    """
    should_update = isnotnull("updated")
    if guard is not None:
        should_update = should_update & coalesce(guard, lit(False))
    joined = target.join(changes.withColumn("updated", lit(True)), list(key), "left")
    return update_where(
        joined.withColumn("updated", should_update), col("updated"), assignments
    )


def upsert(
    target: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    assignments: Mapping[str, Column],
    on_insert: Mapping[str, Column],
    size: int | None = None,
) -> DataFrame:
    """Update the ``target`` rows that match ``changes`` on ``key`` and insert rows for the unmatched keys.

    Inserted rows default to null before ``assignments`` and ``on_insert`` are applied. The result keeps the columns of
    ``changes`` and adds ``action``: updated, inserted or unchanged. Both inputs must have one row per key, and null
    keys never match.

    An outer join cannot broadcast its preserved side. Small change sets are therefore broadcast in a left join, and
    the matched keys are broadcast in an anti join to find the inserts, which avoids a shuffle. For large change sets,
    a Bloom filter on their keys selects the candidate target rows, and the other target rows skip the shuffle. Both
    inputs are read several times. Pass the ``size`` of ``changes`` in bytes, or an upper bound, to skip the scan that
    measures it.
    """
    key = list(key)
    existing = target.withColumn("_stored", lit(True))
    incoming = changes.withColumn("_named", lit(True))
    if fits_broadcast(measure_size_bytes(changes) if size is None else size):
        matched_keys = target.select(*key).join(broadcast(incoming), key, "left_semi")
        merged = union_all(
            existing.join(broadcast(incoming), key, "left"),
            incoming.join(broadcast(matched_keys), key, "left_anti"),
        )
    else:
        candidates, unmatched = split_by_bloom_filter(existing, changes, key)
        merged = union_all(candidates.join(incoming, key, "full"), unmatched)
    in_changes = isnotnull("_named")
    is_new = isnull("_stored")
    upserted = update_where(
        update_where(merged, in_changes, assignments), is_new, on_insert
    )
    action = when(is_new, "inserted").when(in_changes, "updated").otherwise("unchanged")
    return upserted.withColumn("action", action).drop("_stored", "_named")


def move_rows(
    source: DataFrame, selected: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``source`` into remaining and moved rows. Moved rows match ``selected`` on the unique ``key``.

    The moved rows also get the other columns of ``selected``.
    """
    return source.join(selected, key, "left_anti"), source.join(selected, key)


def union_with_location(live: DataFrame, archived: DataFrame) -> DataFrame:
    """Union a live table with its history table, recording each row's source in ``location``."""
    return live.withColumn("location", lit("live")).unionByName(
        archived.withColumn("location", lit("history")), allowMissingColumns=True
    )


def split_rejects(
    rows: DataFrame, reason_col: str = "reject_reason"
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into accepted and rejected rows. Accepted rows have a null ``reason_col``, which is dropped."""
    return rows.filter(isnull(reason_col)).drop(reason_col), rows.filter(
        isnotnull(reason_col)
    )


def first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check whose failure condition is true, or null if there is none."""
    return coalesce(
        *(when(condition, reason) for reason, condition in checks.items()),
        lit(None).cast("string"),
    )
