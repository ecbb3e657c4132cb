"""Tests for the mail backfill on files and in a database. The malformed JSON is synthetic test data."""

import json
import uuid
from dataclasses import replace
from datetime import datetime

import pytest

from tablekeeper.plans.mail.backfill import (
    BackfillRule,
    backfill,
    read_backfill_results,
    run_backfill,
)
from tablekeeper.plans.mail.queries import (
    mail_delivery_backfill,
    mail_variables_explode,
    unprocessed_mail,
)
from tablekeeper.sources.schemas import SCHEMAS
from tablekeeper.sources.store import TableStore
from tablekeeper.sources.tables import read_table
from tests.building import NOW, delivery, create_df
from tests.comparing import assert_same_rows

FIFTEENTH = datetime(2021, 2, 15)
TWENTIETH = datetime(2021, 2, 20)
SHORT_DELIVERY_DATE_PAIR = {"Name": "#DV_DeliveryDate#", "Value": "short"}


def test_backfill_uses_last_valid_date_and_reports_first_error(spark):
    cases = [
        (
            [delivery("2/15/2021 3:04 PM", "#dv_deliverydate#")],
            datetime(2021, 2, 15, 15, 4),
            None,
            None,
        ),
        ([delivery("2021-02-15"), delivery("2021-02-20")], TWENTIETH, None, None),
        (
            [delivery("2021-02-15"), delivery("soon"), {"Name": "other"}],
            FIFTEENTH,
            None,
            None,
        ),
        ([], None, None, None),
        (
            [
                delivery(""),
                delivery("2021-02-30"),
                delivery("2021-02-15", " #DV_DeliveryDate#"),
            ],
            None,
            None,
            None,
        ),
        (
            [delivery("1752-12-31"), delivery("2021-02-15"), SHORT_DELIVERY_DATE_PAIR],
            FIFTEENTH,
            "out_of_range",
            0,
        ),
        ([delivery("1753-01-01")], datetime(1753, 1, 1), None, None),
        ([{"Name": "#DV_DeliveryDate#"}], None, "bad_value", 0),
        (
            [delivery("2021-02-15"), SHORT_DELIVERY_DATE_PAIR, delivery("2021-02-20")],
            FIFTEENTH,
            "bad_value",
            1,
        ),
        ([{"Name": "other"}, None, delivery("2021-02-20")], None, "null_name", 1),
        ([{"Value": "x"}], None, "null_name", 0),
        (delivery("2021-02-15"), None, "bad_json", None),
        (None, None, "bad_json", None),
    ]
    rows = [(mail_id, json.dumps(case[0])) for mail_id, case in enumerate(cases)] + [
        (-1, "[{", NOW),
        (-2, None),
    ]
    actual_df = backfill(create_df(spark, SCHEMAS["mail"], rows)).select(
        "id", "delivery_time", "reject_reason", "position"
    )
    expected = [(mail_id, *case[1:]) for mail_id, case in enumerate(cases)]
    assert_same_rows(
        actual_df, [*expected, (-1, NOW, None, None), (-2, None, "bad_json", None)]
    )


def test_batched_backfill_matches_single_run_and_processes_all_rows(spark, odd_tables):
    single_run_store, batched_store = (
        TableStore.scratch(spark, odd_tables) for _ in range(2)
    )
    processed_count = run_backfill(single_run_store).count()
    assert [
        run_backfill(batched_store, limit=limit).count() for limit in (50, None, None)
    ] == [50, processed_count - 50, 0]
    for table in ("mail", "mail_rejects"):
        assert_same_rows(batched_store.read(table), single_run_store.read(table))
    assert_same_rows(
        single_run_store.read("mail").drop("delivery_time"),
        read_table(spark, odd_tables, "mail").drop("delivery_time"),
    )


def test_new_rule_retries_mail_with_null_delivery_time(store_of):
    store = store_of(
        mail=[(1, json.dumps([{"Name": "eta", "Value": "on 2021-02-15"}]))]
    )
    run_backfill(store)
    run_backfill(store, BackfillRule("ETA", label_length=3))
    assert store.read("mail").first().delivery_time == FIFTEENTH


def test_rejects_and_progress_are_tracked_per_rule(spark, store_of):
    store = store_of(mail=[(1, "["), (2, json.dumps([SHORT_DELIVERY_DATE_PAIR]))])
    short_label_rule = BackfillRule(label_length=5)
    run_backfill(store)
    assert unprocessed_mail(spark, store.root).isEmpty()
    assert (
        unprocessed_mail(spark, store.root, short_label_rule).count()
        == run_backfill(store, short_label_rule).count()
        == 2
    )
    assert_same_rows(
        read_backfill_results(store, short_label_rule),
        [(1, None, "bad_json"), (2, None, None)],
    )
    assert_same_rows(
        mail_delivery_backfill(spark, store.root),
        [(1, None, "bad_json"), (2, None, "bad_value")],
    )


def test_explode_returns_one_row_per_element_with_position(spark, tables):
    json_by_id = {
        1: '[{"Name": "a", "Value": "1"}, null, {}, {"Name": "a", "Value": "1"}, {"Name": "A", "Value": null}]',
        2: '[{"name": "first", "NAME": "last", "vAlUe": " kept ", "Other": "ignored"}, {"Value": "nameless"}]',
        3: r'[{"Name": "t\u00e9\n", "Value": "\"\ud83d\udce6\\"}, {"Name": "e\u0301", "Value": ""}]',
        4: '[{"Name": 7, "Value": -12345678901234567890}, {"Name": "b", "Value": true}]',
        5: '[{"Name": "d", "Value": "2021-03-04T15:15:00-08:00"}, {"Name": "x", "Value": "y", "value": null}]',
        6: "[null]",
    }
    assert_same_rows(
        mail_variables_explode(spark, tables(mail=list(json_by_id.items()))),
        [
            (1, 0, "a", "1"),
            (1, 1, None, None),
            (1, 2, None, None),
            (1, 3, "a", "1"),
            (1, 4, "A", None),
            (2, 0, "last", " kept "),
            (2, 1, None, "nameless"),
            (3, 0, "té\n", '"📦\\'),
            (3, 1, "e\u0301", ""),
            (4, 0, "7", "-12345678901234567890"),
            (4, 1, "b", "true"),
            (5, 0, "d", "2021-03-04T15:15:00-08:00"),
            (5, 1, "x", None),
            (6, 0, None, None),
        ],
    )


def test_explode_skips_input_that_is_not_an_array_of_pairs(spark, tables):
    pair = '{"Name": "a", "Value": "1"}'
    malformed = [
        f"[{pair}",
        f"[{pair}, {pair[:-3]}",
        f"[{pair} {pair}]",
        f"[{pair}] and more",
        f"[{pair}]]",
        "words",
    ]
    other_json = [
        pair,
        "null",
        "[]",
        "7",
        '"text"',
        f"[{pair}, 1]",
        f'[{pair}, "b"]',
        f"[[{pair}]]",
    ]
    inputs = [f"[{pair}]", None, "", " ", *malformed, *other_json]
    assert mail_variables_explode(
        spark, tables(mail=list(enumerate(inputs)))
    ).collect() == [(0, 0, "a", "1")]
