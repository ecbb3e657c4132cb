"""Date arithmetic and parsing for timestamps without a time zone (``TIMESTAMP_NTZ``).

Nothing here depends on the session time zone or the current time.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    datediff,
    expr,
    find_in_set,
    lit,
    lower,
    make_dt_interval,
    regexp_replace,
    split,
    substring,
    trim,
    trunc,
    try_make_timestamp_ntz,
    upper,
    when,
)

from tablekeeper.functions.columns import ColumnOrName, column, let

# English month and weekday names. Three-letter abbreviations are also accepted.
MONTHS = "january february march april may june july august september october november december".split()
WEEKDAYS = "monday tuesday wednesday thursday friday saturday sunday".split()


def timestamp_literal(value: date | datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal. A date is interpreted as midnight."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def truncate_to_day(col: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return column(col).cast("date")


def truncate_to_month(col: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(truncate_to_day(col), "month")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count calendar days from ``start`` to ``end``; negative if ``end`` is on an earlier date."""
    return datediff(truncate_to_day(end), truncate_to_day(start))


def days_after(col: ColumnOrName, days: int | Column) -> Column:
    """Add ``days`` to the date part of ``col``."""
    return date_add(truncate_to_day(col), days)


def at_time(day: ColumnOrName, clock: time = time()) -> Column:
    """Combine the date part of ``day`` with the time of day ``clock`` (midnight by default)."""
    return truncate_to_day(day).cast("timestamp_ntz") + expr(
        f"INTERVAL '{clock.isoformat()}' HOUR TO SECOND"
    )


def first_run_on_or_after(col: ColumnOrName, clock: time) -> Column:
    """Return the date of the first run at or after a timestamp, for a job scheduled daily at ``clock``."""
    return days_after(col, (column(col) > at_time(col, clock)).cast("int"))


def last_run_on_or_before(col: ColumnOrName, clock: time) -> Column:
    """Return the date of the last run at or before a timestamp, for a job scheduled daily at ``clock``."""
    return days_after(col, -(column(col) < at_time(col, clock)).cast("int"))


def latest_first_sort_key(col: ColumnOrName) -> Column:
    """Build an ascending sort key that orders timestamps from latest to earliest."""
    return timestamp_literal(date(1970, 1, 1)) - column(col)


def is_in_period(col: ColumnOrName, start: datetime, end: datetime) -> Column:
    """Check whether a timestamp is between ``start`` and ``end``, inclusive."""
    return column(col).between(timestamp_literal(start), timestamp_literal(end))


def is_valid_at(start: ColumnOrName, end: ColumnOrName, as_of: datetime) -> Column:
    """Check whether ``as_of`` is within a row's validity period, inclusive. A null bound never matches."""
    return timestamp_literal(as_of).between(column(start), column(end))


def is_recent(col: ColumnOrName, days: int, as_of: datetime) -> Column:
    """Check whether a timestamp is at most ``days`` calendar days old. Future dates count as recent.

    Comparing the column directly with a literal allows predicate pushdown, so Parquet scans can skip old row groups.
    """
    return column(col) >= timestamp_literal(as_of.date() - timedelta(days=days))


def _build_name_pattern(names: list[str]) -> str:
    return "|".join(names + [name[:3] for name in names])


_DATETIME_PATTERN = rf"""(?isx) \A (?:
    (?: (?=\D) (?:{_build_name_pattern(WEEKDAYS)}) ,\ )?
    (?: (?<y1>\d{{4}}) - (?<m1>\d\d?) - (?<d1>\d\d?)
      | (?<m2>\d\d?) / (?<d2>\d\d?) / (?<y2>\d{{4}})
      | (?<name>{_build_name_pattern(MONTHS)}) \ (?<d3>\d\d?) ,\ (?<y3>\d{{4}}) )
    (?: \ (?<h1>\d\d?) : (?<n1>\d\d) (?: : (?<s1>[0-5]\d) )? (?: \ ? (?<half>[AP]M) )?
      | (?<=-\d\d-\d\d) T (?<h2>\d\d) : (?<n2>\d\d)
        (?: : (?<s2>[0-5]\d) (?: [.,] (?<fraction>\d{{1,6}}) \d* )? )?
        (?: Z | (?<sign>[+-]) (?<zh>[01]\d|2[0-3]) (?: :? (?<zn>[0-5]\d) )? )? )?
    \z | .* )"""

# Replacement templates for each datetime part, whichever format matched. Leading zeros make missing parts parse as 0.
_DATETIME_PART_TEMPLATES = {
    "year": "0${y1}${y2}${y3}",
    "month": "0${m1}${m2}",
    "month_name": "${name}",
    "day": "0${d1}${d2}${d3}",
    "hour": "0${h1}${h2}",
    "minute": "0${n1}${n2}",
    "second": "0${s1}${s2}.${fraction}0",
    "half": "${half}",
    "offset_hours": "${sign}0${zh}",
    "offset_minutes": "${sign}0${zn}",
}


def try_parse_datetime(text: ColumnOrName) -> Column:
    """Parse a date with an optional time, returning null for unsupported formats and invalid dates.

    Supports ``2021-3-4``, ``3/4/2021`` and ``March 4, 2021``, each with an optional leading weekday
    and trailing 12-hour or 24-hour time, plus ISO 8601, whose offsets are converted to UTC. One regex
    covers all formats, so each value needs a single match instead of one parse attempt per format.
    """
    normalized = regexp_replace(
        trim(text), _DATETIME_PATTERN, ";".join(_DATETIME_PART_TEMPLATES.values())
    )
    return let(split(normalized, ";"), _timestamp_from_parts)


def _timestamp_from_parts(values: Column) -> Column:
    parts = {name: values[i] for i, name in enumerate(_DATETIME_PART_TEMPLATES)}
    year = parts["year"].cast("int")
    hour = parts["hour"].cast("int")
    am_pm = upper(parts["half"])
    month_abbrs = lit(",".join(name[:3] for name in MONTHS))
    month_from_name = find_in_set(
        lower(substring(parts["month_name"], 1, 3)), month_abbrs
    )
    hour_of_day = (
        when(am_pm == "AM", when(hour <= 12, hour % 12))
        .when((am_pm == "PM") & (hour < 12), hour + 12)
        .otherwise(hour)
    )
    local_ts = try_make_timestamp_ntz(
        when(year > 0, year),
        parts["month"].cast("int") + month_from_name,
        parts["day"].cast("int"),
        hour_of_day,
        parts["minute"].cast("int"),
        parts["second"].cast("decimal(16,6)"),
    )
    utc_offset = make_dt_interval(
        hours=parts["offset_hours"].cast("int"),
        mins=parts["offset_minutes"].cast("int"),
    )
    return let(
        local_ts - utc_offset,
        lambda utc_ts: when(utc_ts <= timestamp_literal(datetime.max), utc_ts),
    )
