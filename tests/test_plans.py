"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tablekeeper import cli
from tablekeeper.plans.mail.backfill import backfill
from tablekeeper.plans.mail.variables import (
    explode_variables,
    pivot_variables,
    variable_catalog,
)
from tablekeeper.plans.points.queries import point_statement
from tablekeeper.plans.promotions.queries import promo_history_audit_sample
from tablekeeper.plans.rewards.queries import rewards_qualify_one_per_merchant
from tablekeeper.session import session_settings
from tablekeeper.sources.tables import read_table
from tablekeeper.sources.workbooks import parse_sheet_blocks, extract_sheet_rows
from tests.comparing import run_subtests


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with session_settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "5000",
            "spark.sql.debug.maxToStringFields": "500",
        },
    ):
        yield


def test_queries_avoid_cross_joins_and_use_python_udfs_only_for_workbooks(
    spark, subtests, odd_tables, monkeypatch
):
    def check_plan(df):
        assert not re.findall(
            "CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan(df)
        )
        assert not re.findall(
            r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan(df)
        )
        assert "MapInArrow" not in plan(df) or "workbooks.parquet" in plan(df)

    write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: check_plan(writer._df) or write(writer, path),
    )
    run_subtests(
        subtests,
        lambda query: check_plan(query(spark, odd_tables)),
        {name: (query,) for name, query in cli.discover_reports().items()},
    )


@pytest.mark.parametrize(
    "reader", [backfill, explode_variables, pivot_variables, variable_catalog]
)
def test_json_is_parsed_once(spark, odd_tables, reader):
    assert plan(reader(read_table(spark, odd_tables, "mail"))).count("from_json(") == 1


def test_backfill_and_sheet_extraction_avoid_shuffles(spark, odd_tables):
    assert "Exchange" not in plan(backfill(read_table(spark, odd_tables, "mail")))
    assert "Exchange" not in plan(
        extract_sheet_rows(
            parse_sheet_blocks(read_table(spark, odd_tables, "workbooks"))
        )
    )


def test_qualification_pushes_down_invoice_date_filter(spark, odd_tables):
    scans = [
        line
        for line in plan(
            rewards_qualify_one_per_merchant(spark, odd_tables)
        ).splitlines()
        if "invoices.parquet" in line
    ]
    assert len(scans) == 1
    assert (
        "GreaterThanOrEqual(invoice_date,2021-03-19T00:00)" in scans[0]
        and "rma_number" not in scans[0]
    )


def test_audit_sample_applies_group_limit_before_shuffle(spark, odd_tables):
    assert re.search(
        "WindowGroupLimit .* Partial",
        plan(promo_history_audit_sample(spark, odd_tables)),
    )


def test_plan_size_for_skewed_groups_is_independent_of_shuffle_partitions(spark, data):
    def count_plan_lines(num_partitions: int) -> int:
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            return len(plan(point_statement(spark, str(data / "sf0.1"))).splitlines())

    assert count_plan_lines(20_000) == count_plan_lines(16) > 10
