"""Tests for column expressions. The malformed dates and JSON are synthetic test data."""

import json
from datetime import date, datetime, time
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import DateType, DecimalType, LongType

from tablekeeper.functions.dates import (
    at_time,
    days_between,
    first_run_on_or_after,
    last_run_on_or_before,
    try_parse_datetime,
)
from tablekeeper.functions.text import strict_cast
from tablekeeper.functions.variables import parse_variables, serialize_variables
from tests.building import create_df

few_large_examples = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def apply(spark, column_fn, values, data_type="string"):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", column_fn(col("value"))).collect())


def test_parses_all_supported_date_formats(spark):
    expected = {
        "2021-3-4": datetime(2021, 3, 4),
        "  03/04/2021 ": datetime(2021, 3, 4),
        "3/4/2021 3:15 PM": datetime(2021, 3, 4, 15, 15),
        "3/4/2021 12:00:01 AM": datetime(2021, 3, 4, 0, 0, 1),
        "3/4/2021 12:30 pm": datetime(2021, 3, 4, 12, 30),
        "Thursday, March 4, 2021 23:59:59": datetime(2021, 3, 4, 23, 59, 59),
        "Thursday, 2021-03-04": datetime(2021, 3, 4),
        "Feb 29, 2020": datetime(2020, 2, 29),
        "May 1, 1700": datetime(1700, 5, 1),
        "2021-03-14 2:30": datetime(2021, 3, 14, 2, 30),
        "2021-03-04T15:15": datetime(2021, 3, 4, 15, 15),
        "2021-03-04T23:15:00-08:00": datetime(2021, 3, 5, 7, 15),
        "2021-03-04T01:00:00.25+05:30": datetime(2021, 3, 3, 19, 30, 0, 250_000),
        "2021-03-04T01:00:00-00:30": datetime(2021, 3, 4, 1, 30),
        "2021-03-04T01:00:00.1234567Z": datetime(2021, 3, 4, 1, 0, 0, 123_456),
    }
    assert apply(spark, try_parse_datetime, expected) == expected


def test_unsupported_formats_and_invalid_dates_return_null(spark):
    inputs = [
        None,
        "",
        "soon",
        "2021",
        "3/4/21",
        "2021-02-30",
        "13/1/2021",
        "0000-01-01",
        "Marc 4, 2021",
        "a;b;c",
    ]
    inputs += [
        "3/4/2021 24:00",
        "3/4/2021 13:00 AM",
        "3/4/2021 1:60",
        "3/4/2021 1:00:60",
        "3/4/2021T10:00",
    ]
    inputs += [
        "2021-03-04\n",
        "by 2021-03-04",
        "2021-03-04 or so",
        "9999-12-31T23:00:00-08:00",
    ]
    assert apply(spark, try_parse_datetime, inputs) == dict.fromkeys(inputs)


@few_large_examples
@given(st.lists(st.datetimes(datetime(1000, 1, 1)), min_size=40))
def test_formatted_dates_round_trip(spark, timestamps):
    formats = [
        "%Y-%m-%d %H:%M:%S",
        "%m/%d/%Y %I:%M:%S %p",
        "%A, %B %d, %Y %H:%M:%S",
        "%b %d, %Y %I:%M:%S %p",
    ]
    expected = {
        ts.strftime(fmt): ts.replace(microsecond=0)
        for ts in timestamps
        for fmt in formats
    }
    expected |= {ts.isoformat(): ts for ts in timestamps}
    assert apply(spark, try_parse_datetime, expected) == expected


def test_calendar_arithmetic_ignores_daylight_saving(spark):
    before_run, at_run, after_run = (
        datetime(2021, 3, 14, *time_parts)
        for time_parts in ((2, 30), (6,), (6, 0, 0, 1))
    )
    saturday, sunday, monday = (date(2021, 3, day) for day in (13, 14, 15))

    def build_schedule(value):
        return struct(
            last_run_on_or_before(value, time(6)),
            first_run_on_or_after(value, time(6)),
            at_time(value, time(2, 30)),
        )

    assert apply(
        spark, build_schedule, [before_run, at_run, after_run], "timestamp_ntz"
    ) == {
        before_run: (saturday, sunday, before_run),
        at_run: (sunday, sunday, before_run),
        after_run: (sunday, monday, before_run),
    }
    late_saturday = datetime(2021, 3, 13, 23, 59)
    assert apply(
        spark,
        lambda value: days_between(value, lit(sunday)),
        [late_saturday],
        "timestamp_ntz",
    ) == {late_saturday: 1}


def test_strict_cast_rejects_values_plain_cast_would_coerce(spark):
    cases = {
        LongType(): {"-007": -7, "1.0": None, "+1": None, "1" * 19: None, "1\n": None},
        DecimalType(18, 2): {
            "-3.5": Decimal("-3.50"),
            "1.005": None,
            "1e3": None,
            ".5": None,
        },
        DateType(): {
            "2021-03-04 10:00:00": date(2021, 3, 4),
            "2021": None,
            "2021-02-30": None,
            "2021-03-04 25:00:00": None,
        },
    }
    for data_type, expected in cases.items():
        assert (
            apply(spark, lambda text: strict_cast(text, data_type), expected)
            == expected
        )


def test_parse_variables_requires_array_of_objects_or_nulls(spark):
    expected = {
        "[]": [],
        ' [null, {}, {"Name": "a"}]\n': [None, (None, None), ("a", None)],
        '[{"NAME": "a", "Kind": [1], "value": 12}, {"Value": true, "Name": "a"}]': [
            ("a", "12"),
            ("a", "true"),
        ],
        '[{"Name": "a", "Value": "x", "name": "b", "Value": null}]': [("b", None)],
        "[{Name: 'a', /* note */ Value: '2021-03-04T00:00:00Z'}]": [
            ("a", "2021-03-04T00:00:00Z")
        ],
        **dict.fromkeys(
            [
                None,
                "",
                "null",
                '{"Name": "a"}',
                '[{"Name": "a"}',
                "[1]",
                '[{}, "a"]',
                "[[]]",
                "[] x",
            ]
        ),
    }
    assert apply(spark, parse_variables, expected) == expected


def test_parse_variables_rejects_partially_valid_json(spark):
    inputs = [
        '[{"Name": "a"}][{"Name": "b"}]',
        '[{"Name": "a"}] junk ]',
        "[] ]",
        "[],[]",
        '[],[{"seal": "42"}]]',
    ]
    inputs += ["[]/*", '[{"Name": a}]', '[{"Value": 1.}]', '[{"Value": 01.5}]']
    assert apply(spark, parse_variables, inputs) == dict.fromkeys(inputs)


def test_parse_variables_preserves_numeric_literals(spark):
    numbers = ["12345678.90", "1.50", "-1e2", "2.5E+400", "-0", "0.0", "9" * 30]
    expected = {
        f"[{{'Name': '\"1.0', /* 2.0' */ Value:{number}}}]": [('"1.0', number)]
        for number in numbers
    }
    long_name = '\\": 1.50, ' * 50_000
    expected[f'[{{"Name": "{long_name}", "Value": 1.10}}]'] = [
        (long_name.replace("\\", ""), "1.10")
    ]
    assert apply(spark, parse_variables, expected) == expected


texts = st.none() | st.text()
pair_lists = st.lists(
    st.none() | st.fixed_dictionaries({"Name": texts, "Value": texts}), max_size=4
)


@few_large_examples
@given(st.lists(pair_lists, min_size=25))
def test_variables_round_trip_is_lossless_and_idempotent(spark, variable_lists):
    def round_trip(text):
        return serialize_variables(parse_variables(text))

    serialized = apply(
        spark, round_trip, [json.dumps(pairs, indent=1) for pairs in variable_lists]
    )
    assert all(
        json.loads(before) == json.loads(after) for before, after in serialized.items()
    )
    assert all(
        before == after
        for before, after in apply(spark, round_trip, serialized.values()).items()
    )
