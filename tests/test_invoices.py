"""Tests for loading invoice extracts. The malformed records are synthetic test data."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tablekeeper.plans.invoices.loading import LOADED, QUARANTINE, run_extract_load
from tablekeeper.sources.store import JobFailed, TableStore
from tests.comparing import assert_same_rows

HEADER = (
    "invoice_number,customer_number,invoice_amount,invoice_date,so_number,rma_number"
)
VALID_CSV_ROW = "1,7,5.00,2021-03-04T00:00:00,,"


def test_load_deduplicates_partitions_by_day_and_quarantines_invalid_records(
    spark, tmp_path
):
    valid_lines = [
        "1,7,-0.01,2021-03-14T02:30:00.000001,,0",
        "2,7,5.00,2099-01-01T00:00:00,3,",
    ]
    invalid_lines = [
        "3,,,,,",
        "4,7,,2021-03-04T00:00:00,,",
        "5,7,1,,,",
        ",7,1,2021-03-04T00:00:00,,",
        "6,7,lots,,,",
        "8,7",
    ]
    (tmp_path / "a.csv").write_text("\n".join([HEADER, *valid_lines, *invalid_lines]))
    (tmp_path / "b.csv").write_text(
        "\n".join([HEADER, valid_lines[0], invalid_lines[0]])
    )
    store = TableStore.scratch(spark)
    for _ in range(2):
        assert (
            run_extract_load(store, str(tmp_path)).selectExpr("sum(copies)").first()[0]
            == 10
        )
        assert_same_rows(
            store.read(LOADED),
            [
                (
                    1,
                    7,
                    Decimal("-0.01"),
                    datetime(2021, 3, 14, 2, 30, 0, 1),
                    None,
                    0,
                    date(2021, 3, 14),
                ),
                (2, 7, 5, datetime(2099, 1, 1), 3, None, date(2099, 1, 1)),
            ],
        )
        assert_same_rows(
            store.read(QUARANTINE).select("reject_reason", "unparsed_record"),
            [
                (reason, None)
                for reason in ("no_customer", "no_amount", "no_date", "no_number")
            ]
            + [("unparsable", record) for record in invalid_lines[-2:]],
        )
    assert {file.split("/")[-2] for file in store.read(LOADED).inputFiles()} == {
        "invoice_day=2021-03-14",
        "invoice_day=2099-01-01",
    }


@pytest.mark.parametrize(
    "lines, reasons",
    [
        ([], []),
        ([VALID_CSV_ROW, VALID_CSV_ROW], [(None, 2)]),
        ([",,,,,", ",,,,,", "x"], [("no_number", 2), ("unparsable", 1)]),
        (
            [VALID_CSV_ROW, "1,,5.00,2021-03-04T00:00:00,,"],
            [(None, 1), ("no_customer", 1)],
        ),
    ],
)
def test_each_table_write_uses_partition_pruning(
    spark, tmp_path, monkeypatch, lines, reasons
):
    def capture_plan(store, table, df, split_by=None):
        plans[table] = df._jdf.queryExecution().executedPlan().toString()
        return original_stage(store, table, df, split_by)

    store = TableStore.scratch(spark)
    plans = {}
    original_stage = TableStore.stage
    monkeypatch.setattr(TableStore, "stage", capture_plan)
    (tmp_path / "a.csv").write_text("\n".join([HEADER, *lines]))
    records_df = run_extract_load(store, str(tmp_path))
    assert records_df.columns == [*HEADER.split(","), "copies", "reject_reason"]
    assert_same_rows(records_df.select("reject_reason", "copies"), reasons)
    assert_same_rows(
        store.read(QUARANTINE).select("reject_reason", "copies"),
        [row for row in reasons if row[0]],
    )
    assert store.read(LOADED).count() == sum(reason is None for reason, _ in reasons)
    if lines:
        assert "PartitionFilters: [isnull(reject_reason" in plans[LOADED]
        assert "PartitionFilters: [isnotnull(reject_reason" in plans[QUARANTINE]


def test_incremental_load_appends_only_new_records_to_each_table(spark, tmp_path):
    store = TableStore.scratch(spark)
    (tmp_path / "a.csv").write_text("\n".join([HEADER, "2,,,,,"]))
    run_extract_load(store, str(tmp_path))
    (tmp_path / "b.csv").write_text(
        "\n".join([HEADER, VALID_CSV_ROW, VALID_CSV_ROW, "2,,,,,", "3,7,,,,"])
    )
    records_df = run_extract_load(store, str(tmp_path))
    assert_same_rows(
        records_df.select("invoice_number", "copies", "reject_reason"),
        [(1, 2, None), (2, 2, "no_customer"), (3, 1, "no_amount")],
    )
    assert_same_rows(store.read(LOADED).select("invoice_number"), [(1,)])
    assert_same_rows(store.read(QUARANTINE).select("invoice_number"), [(2,), (3,)])
    assert len({file.split("/")[-2] for file in records_df.inputFiles()}) == 3


def test_rejects_extract_with_reordered_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        ",".join(reversed(HEADER.split(","))) + "\n1,2,3,4,5,6"
    )
    store = TableStore.scratch(spark)
    with pytest.raises(JobFailed, match="header"):
        run_extract_load(store, str(tmp_path))
    assert not store.snapshot().has(LOADED)
