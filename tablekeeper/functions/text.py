"""Strict string casts and formatting helpers for job messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    format_string,
    lit,
    lower,
    nullif,
    substring,
    trim,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    TimestampNTZType,
)

from tablekeeper.functions.columns import ColumnOrName, column

_ISO_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def normalize_name(text: ColumnOrName) -> Column:
    """Trim and lowercase a name for comparison."""
    return lower(trim(text))


def cast_matching(
    text: ColumnOrName, pattern: str, data_type: DataType | str
) -> Column:
    """Cast a string if it fully matches ``pattern``; otherwise return null."""
    text = column(text)
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def strict_cast(text: ColumnOrName, data_type: DataType) -> Column:
    """Cast a string only if it is in the target type's standard format; otherwise return null.

    A regular cast would round ``1.005`` to two decimal places and parse ``2021`` as a date.
    """
    if isinstance(data_type, IntegralType):
        return cast_matching(text, r"-?\d{1,18}", data_type)
    if isinstance(data_type, DecimalType):
        fraction_pattern = rf"(\.\d{{1,{data_type.scale}}})?" if data_type.scale else ""
        integer_digits = max(data_type.precision - data_type.scale, 1)
        return cast_matching(
            text, rf"-?\d{{1,{integer_digits}}}{fraction_pattern}", data_type
        )
    if isinstance(data_type, (DateType, TimestampNTZType)):
        return cast_matching(text, _ISO_TIMESTAMP_PATTERN, data_type)
    return column(text).try_cast(data_type)


def compose_message(*parts: Column, width: int) -> Column:
    """Concatenate the non-null parts and truncate to ``width`` characters."""
    return substring(concat_ws("", *parts), 1, width)


def append_memo(memo: ColumnOrName, message: Column) -> Column:
    """Append a message to a memo. A null memo stays null."""
    return concat(memo, message)


def format_error(row_id: ColumnOrName, reason: ColumnOrName) -> Column:
    """Format the error log entry for a failed row."""
    return format_string("ID:%s, Ex:%s", row_id, reason)
