"""Tests for parsing workbooks and applying their rows to target tables. The corrupt files used here are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql.types import BooleanType, DecimalType

from tablekeeper.plans.rewards.campaign import PROFILES, Campaign
from tablekeeper.plans.workbooks import lists, loading, profiling, queries
from tablekeeper.plans.workbooks.loading import Field
from tablekeeper.sources import xlsx
from tablekeeper.sources.schemas import SCHEMAS
from tablekeeper.sources.store import TableStore
from tablekeeper.sources.workbooks import (
    extract_header_cells,
    read_workbook_folder,
    parse_sheet_blocks,
    extract_sheet_rows,
)
from tests.building import NOW, RawCell, create_df, workbook
from tests.comparing import assert_same_rows

ERROR_CELL = RawCell('t="e"><v>#REF!</v>')
EARLIER = NOW - timedelta(days=1)


def files(spark, **contents):
    return create_df(
        spark,
        SCHEMAS["workbooks"],
        [(path, NOW, content) for path, content in contents.items()],
    )


def test_parses_each_cell_type_as_text(spark):
    shared_strings = "<si><t>plain</t></si><si><r><t>ri</t></r><r><rPr><b/></rPr><t>ch 岚</t></r><rPh><t>hint</t></rPh></si>"
    cases = [
        (" padded ", " padded "),
        ("line_x000D_break", "line\rbreak"),
        (RawCell('t="s"><v>1</v>'), "rich 岚"),
        (RawCell('s="3"><v>1.50</v>'), "1.50"),
        (RawCell("><f>2*3</f><v>6</v>"), "6"),
        (RawCell('t="str"><f>A1</f><v>result</v>'), "result"),
        (RawCell('s="2"><v>44259</v>'), "2021-03-04 00:00:00"),
        (RawCell('s="1"><v>59</v>'), "1900-02-28 00:00:00"),
        (RawCell('t="d"><v>2021-03-04T10:00:00Z</v>'), "2021-03-04 10:00:00"),
        (datetime(2021, 3, 4, 23, 59, 59), "2021-03-04 23:59:59"),
        (ERROR_CELL, None),
        (RawCell('s="1">'), None),
        (None, None),
        (False, "False"),
    ]
    date1904_workbook = workbook(
        [[], [RawCell('s="1"><v>1.5</v>')]], settings='<workbookPr date1904="1"/>'
    )
    uploads_df = files(
        spark,
        all=workbook([["header"], [cell for cell, _ in cases]], shared=shared_strings),
        old=date1904_workbook,
    )
    cells_by_path = dict(
        extract_sheet_rows(parse_sheet_blocks(uploads_df))
        .select("path", "cells")
        .collect()
    )
    assert cells_by_path == {
        "all": [text for _, text in cases],
        "old": ["1904-01-02 12:00:00"],
    }


def test_assigns_unique_names_to_used_columns_in_every_sheet(spark):
    first_sheet = [
        ["id", None, "id", "ID", "id"],
        ["a", None, 3],
        [],
        [ERROR_CELL],
        [None] * 5 + [True, ERROR_CELL],
    ]
    uploads_df = files(spark, book=workbook(first_sheet, [], [[7, ERROR_CELL, " x"]]))
    column_names = ["id", "_c1", "id_1", "ID", "id_2", "_c5"]
    assert_same_rows(
        extract_sheet_rows(parse_sheet_blocks(uploads_df)).drop("path"),
        [
            ("tab0", 2, column_names, ["a", None, "3", None, None, None], "a3"),
            ("tab0", 5, column_names, [None] * 5 + ["True"], "True"),
        ],
    )
    headers_df = extract_header_cells(
        parse_sheet_blocks(uploads_df, sheet=None, with_rows=False)
    ).drop("path")
    assert_same_rows(
        headers_df,
        [
            (0, "tab0", i, header, name)
            for i, (header, name) in enumerate(
                zip([*first_sheet[0], None], column_names)
            )
        ]
        + [
            (2, "tab2", 0, "7", "7"),
            (2, "tab2", 1, None, "_c1"),
            (2, "tab2", 2, " x", " x"),
        ],
    )


def test_sheet_exceeding_cell_buffer_is_reread_with_same_result(spark, monkeypatch):
    rows = [["n"], *([i] for i in range(2 * xlsx.ROWS_PER_BLOCK)), [1, None, "wide"]]
    uploads_df = files(
        spark,
        large=workbook(rows, [["m"], [5]]),
        spoilt=workbook([*rows, [RawCell("><v>")]]),
    )
    expected = parse_sheet_blocks(uploads_df, sheet=None).collect()
    monkeypatch.setattr(xlsx, "_KEPT_CELLS", 10)
    assert_same_rows(parse_sheet_blocks(uploads_df, sheet=None), expected)


def test_table_round_trips_through_workbook_folder(spark, tmp_path):
    rng = random.Random(0)
    values = [None, "x", " <&> ", "é📦", 7, -1.25, True, NOW]
    row_counts = {
        "a.xlsx": 2 * xlsx.ROWS_PER_BLOCK + 1,
        "in/deep/b +1 100%.XLSX": 3,
        "header only.xlsx": 0,
    }
    row_counts |= {"_b.xlsx": 1, "_march/c.xlsx": 2, ".d/.e.xlsx": 1}
    sheets = {
        path: [[i, *rng.choices(values, k=2)] for i in range(count)]
        for path, count in row_counts.items()
    }
    contents = {
        path: workbook([["n", "a", "b"], *rows], [["ignored"], [1]])
        for path, rows in sheets.items()
    }
    corrupt_files = {
        "in/empty +é 5%.xlsx": b"",
        "cut.xlsx": contents["a.xlsx"][:900],
        "text.xlsx": b"n,a,b",
        "bad last row.xlsx": workbook([["n"], [1], [RawCell("><v>")]]),
    }
    for path, content in {
        **contents,
        **corrupt_files,
        "notes.txt": b"not an upload",
    }.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)

    store = TableStore.scratch(spark)
    loading.run_workbook_load(store, read_workbook_folder(spark, tmp_path))
    assert_same_rows(
        store.read(loading.ROWS).select("path", "row_index", "cells"),
        [
            (path, row[0] + 2, [None if cell is None else str(cell) for cell in row])
            for path in sheets
            for row in sheets[path]
        ],
    )
    assert_same_rows(
        store.read(loading.LOG),
        [(path, "loaded", 2, "tab0", count) for path, count in row_counts.items()]
        + [(path, "unreadable", None, None, 0) for path in corrupt_files],
    )
    assert {row.path for row in store.read(loading.REJECTS).dropna().collect()} == set(
        corrupt_files
    )


def test_infers_column_types_from_stored_cell_types(spark):
    rows = [
        ["a", "b", "c", "d", "e", "f"],
        *[["1", 1, NOW, True, 1, ERROR_CELL]] * (xlsx.ROWS_PER_BLOCK + 1),
        [None] * 4 + ["x"],
    ]
    actual_df = profiling.infer_column_types(
        files(spark, book=workbook(rows), empty=workbook([]), broken=b"")
    ).drop("path")
    cell_count = xlsx.ROWS_PER_BLOCK + 1
    assert_same_rows(
        actual_df,
        [
            (0, cell_count, 0, 0, 0, "text"),
            (1, 0, cell_count, 0, 0, "number"),
            (2, 0, 0, cell_count, 0, "date"),
            (3, 0, 0, 0, cell_count, "boolean"),
            (4, 1, cell_count, 0, 0, "mixed"),
            (5, 0, 0, 0, 0, "empty"),
        ],
    )


def test_detects_drift_from_most_common_layout_per_folder(spark):
    cases = {
        "a/1": (["y", "x"], "a", "rearranged", [], []),
        "a/2": (["x", "y"], "a", "usual", [], []),
        "a/z/3": ([" X", None, " ", "Y "], "a", "usual", [], []),
        "a/4": (["z", "x", "b", "z"], "a", "changed", ["y"], ["b", "z"]),
        "a/5": ([], "a", "changed", ["x", "y"], []),
        "B": (["p"], "", "usual", [], []),
        "b": (["p", "p"], "", "rearranged", [], []),
    }
    uploads_df = files(
        spark,
        **{path: workbook([case[0]]) for path, case in cases.items()},
        **{"c/1": b"", "a/0": b""}
    )
    expected = [(path, *case[1:]) for path, case in cases.items()]
    expected += [
        ("c/1", "c", "unreadable", None, None),
        ("a/0", "a", "unreadable", None, None),
    ]
    assert_same_rows(profiling.detect_layout_drift(uploads_df), expected)


def test_typed_load_resolves_columns_by_name_and_quarantines_invalid_rows(store_of):
    sheet = [
        [" Points", "grant_date", "CUSTOMER_NUMBER", "points", "country_code"],
        [5, NOW, " 1 ", "ignored", " can"],
        [2**31 - 1, " ", -2],
        [0, "soon", "x"],
        [2**31, "soon", 3],
        [1.5, None, 3],
        [5, "2021-02-30", 3],
    ]
    other_uploads = [
        ("short", NOW, workbook([["customer_number", "points"], [4, 1]])),
        ("other", NOW, workbook([["points"], [1]])),
    ]
    store = store_of(workbooks=[("list", NOW, workbook(sheet)), *other_uploads])
    assert_same_rows(
        loading.run_typed_load(store, "grants", loading.POINT_GRANT_FIELDS),
        [
            ("list", 2, 1, 5, "CAN", date(2021, 3, 20), None),
            ("list", 3, -2, 2**31 - 1, "USB", None, None),
            ("list", 4, None, 0, "USB", None, "bad_customer"),
            ("list", 5, 3, 2**31, "USB", None, "bad_points"),
            ("list", 6, 3, None, "USB", None, "bad_points"),
            ("list", 7, 3, 5, "USB", None, "bad_date"),
            ("short", 2, 4, 1, "USB", None, None),
        ],
    )
    assert store.read("grants").count() == 3
    assert store.read("grants_quarantine").filter("row_index = 4").first() == (
        "list",
        4,
        "bad_customer",
        ["0", "soon", "x"],
    )


def test_typed_load_supports_arbitrary_target_schema(spark):
    fields = [
        Field("Price", DecimalType(5, 2), required=True),
        Field("open", BooleanType()),
    ]
    uploads_df = files(
        spark,
        book=workbook([["open", "price"], [True, 1.5], ["maybe", 2], [None, 1000]]),
    )
    actual_df = loading.parse_typed_rows(uploads_df, fields).select(
        "Price", "open", "reject_reason"
    )
    assert_same_rows(
        actual_df,
        [
            (Decimal("1.5"), True, None),
            (2, None, "bad_open"),
            (None, None, "bad_Price"),
        ],
    )


def test_point_grants_deduplicate_uploads_by_content(spark, store_of):
    content = workbook(
        [
            ["customer_number", "points", "country_code"],
            [1, 5],
            [1, 5],
            [1, 7, "can"],
            [9, 5],
            [2, -1],
        ]
    )
    store = store_of(
        workbooks=[("b", NOW, content), ("a", NOW, content)],
        customers=[(1,), (2,)],
        point_profiles=[(1, "USB", 1, None, 3), (2, "USB", 1, None, None)],
    )
    columns = [
        "customer_number",
        "country_code",
        "granted_points",
        "pending_points",
        "active_points",
        "action",
    ]
    assert_same_rows(
        lists.run_point_grants(store, Campaign(), NOW).select(*columns),
        [
            (1, "USB", 10, 10, 3, "updated"),
            (1, "CAN", 7, 7, None, "inserted"),
            (2, "USB", 0, None, None, "unchanged"),
        ],
    )
    first_run_df = store.read(PROFILES)
    lists.run_point_grants(
        store, Campaign(), NOW, files(spark, a=content, renamed=content)
    )
    assert_same_rows(store.read(PROFILES), first_run_df)
    assert_same_rows(
        store.read("point_grant_quarantine").drop("cells"),
        [("a", 5, "unknown_customer"), ("a", 6, "bad_points")],
    )


def test_applies_latest_valid_correction_per_invoice(store_of):
    def make_corrections_workbook(*rows):
        return workbook([["Invoice_Number", "invoice_amount", " action"], *rows])

    uploads = [
        (
            "z",
            EARLIER,
            make_corrections_workbook(
                [1, None, "delete"], [2, 1, "update"], [4, None, " DELETE "]
            ),
        ),
        (
            "a",
            NOW,
            make_corrections_workbook(
                [1, -2.5, "Update"], [2, 2, "update"], [9, 1, "update"]
            ),
        ),
        (
            "b",
            NOW,
            make_corrections_workbook(
                [2, 3, "update"],
                [2, 4, "update"],
                [2, 1.005, "update"],
                [3, 1, "void"],
                [-3, 1, "delete"],
            ),
        ),
    ]
    store = store_of(
        workbooks=uploads,
        invoices=[(number, 7, Decimal(9)) for number in (1, 2, 2, 3, 3, 4)],
    )
    for _ in range(2):
        merged_df = lists.run_invoice_corrections(store).select(
            "invoice_number", "invoice_amount", "corrected", "source_path"
        )
        assert_same_rows(
            merged_df,
            [(1, Decimal("-2.5"), True, "a"), (2, 4, True, "b"), (3, 9, False, None)],
        )
        assert_same_rows(
            store.read("invoice_correction_quarantine").drop("cells"),
            [
                ("a", 4, "unknown_invoice"),
                ("b", 4, "bad_amount"),
                ("b", 5, "bad_action"),
                ("b", 6, "bad_invoice_number"),
            ],
        )


def test_confirmed_codes_are_retired_once(store_of):
    sheet = [
        ["confirmed", "promotion_code"],
        [True, " N "],
        ["YES", "n"],
        ["no", "X"],
        [None, "Y"],
        [True, "A"],
        [True, " "],
    ]
    store = store_of(
        workbooks=[("a", NOW, workbook(sheet)), ("b", EARLIER, workbook(sheet[:2]))],
        retired_codes=[("A",), ("A",), (None,)],
        promo_items=[(1, "N"), (2, "N"), (3, "N ")],
    )
    assert_same_rows(
        lists.run_code_retirement(store), [("N", 2, EARLIER, 2), ("n", 1, NOW, 0)]
    )
    assert lists.run_code_retirement(store).isEmpty()
    assert_same_rows(
        store.read("retired_codes"), [("A",), ("A",), (None,), ("N",), ("n",)]
    )


def test_reports_are_consistent_on_sample_uploads(spark, data):
    data_dir = str(data / "sf0.01")
    rows_df = queries.workbook_first_sheet_load(spark, data_dir)
    cell_count_df = queries.workbook_column_types(spark, data_dir).selectExpr(
        "sum(text_cells + number_cells + date_cells + boolean_cells)"
    )
    assert (
        cell_count_df.first()[0]
        == rows_df.selectExpr("sum(size(array_compact(cells)))").first()[0]
        > 0
    )
    assert rows_df.exceptAll(queries.all_sheet_rows(spark, data_dir)).isEmpty()
    unreadable_df = queries.workbook_layout_drift(spark, data_dir).filter(
        "finding = 'unreadable'"
    )
    assert_same_rows(
        queries.unreadable_workbooks(spark, data_dir).select("path"),
        unreadable_df.select("path"),
    )
