"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    greatest,
    isnull,
    lit,
    struct,
    transform,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it repeatedly."""
    return transform(array(value), func)[0]


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def positive_part(value: ColumnOrName) -> Column:
    """Replace null and negative values with 0."""
    return greatest(value, lit(0))


def sum_money(value: ColumnOrName) -> Column:
    """Cast a monetary total to the decimal type shared by all reports, replacing null with 0."""
    return null_to_zero(value).cast("decimal(28,2)")


def nulls_last(*cols: ColumnOrName) -> list[Column]:
    """Build sort keys that order nulls last, even when compared inside a struct."""
    return [key for col in map(column, cols) for key in (isnull(col), col)]


def sort_key(*cols: ColumnOrName) -> Column:
    """Build a composite sort key that orders rows by ``cols``, ascending with nulls first."""
    return struct(*(column(col).alias(f"key{i}") for i, col in enumerate(cols)))
