"""Tests for the command-line interface and its configuration options."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablekeeper import cli
from tablekeeper.plans.mail.sql import BACKFILL_ATTEMPTS, BACKFILL_REJECTS
from tablekeeper.plans.operations.maintenance import SUMMARY_TABLE
from tablekeeper.plans.promotions.sql import ARCHIVE_CANDIDATES
from tablekeeper.plans.rewards.sql import DAILY_RUN_CTES, QUALIFIED
from tablekeeper.sources.store import TableStore
from tests.building import NOW, generate_skewed_shop, workbook
from tests.comparing import assert_same_rows, run_subtests, fetch


def test_nightly_run_records_row_counts_per_job(spark, tables, tmp_path):
    input_dir = tables(
        **generate_skewed_shop(seed=4),
        workbooks=[("a", NOW, workbook([["n"], [1], [2], [3]])), ("b", NOW, b"")],
    )
    assert (
        cli.main(
            [
                "run",
                "--input",
                input_dir,
                "--output",
                str(tmp_path),
                "--as-of",
                NOW.isoformat(),
            ]
        )
        == 0
    )
    sql_by_measure = {
        ("backfill", "selected"): BACKFILL_ATTEMPTS,
        ("backfill", "filled"): f"FROM ({BACKFILL_ATTEMPTS}) WHERE outcome = 'filled'",
        ("backfill", "rejected"): BACKFILL_REJECTS,
        ("archive", "candidates"): ARCHIVE_CANDIDATES,
        ("archive", "moved"): ARCHIVE_CANDIDATES,
        ("rewards", "qualified"): QUALIFIED,
        ("rewards", "granted"): f"{DAILY_RUN_CTES} FROM grants",
        ("rewards", "revoked"): f"{DAILY_RUN_CTES} FROM turns WHERE NOT eligible",
        (
            "rewards",
            "activated",
        ): f"{DAILY_RUN_CTES} FROM turns WHERE point_status = 'A'",
        (
            "rewards",
            "failed",
        ): f"{DAILY_RUN_CTES} FROM turns WHERE eligible AND point_status = 'E'",
    }
    expected = [
        (NOW, *measure, len(fetch(input_dir, sql)))
        for measure, sql in sql_by_measure.items()
    ]
    expected += [
        (NOW, "workbook", "files", 2),
        (NOW, "workbook", "unreadable", 1),
        (NOW, "workbook", "rows", 3),
    ]
    assert_same_rows(TableStore(spark, tmp_path).read(SUMMARY_TABLE), expected)


def test_failed_job_is_reported_and_does_not_block_other_jobs(
    spark, odd_tables, tmp_path, capsys
):
    command = [
        "run",
        "--input",
        odd_tables,
        "--output",
        str(tmp_path),
        "--jobs",
        "rewards",
        "archive",
        "--points",
        "0",
    ]
    assert (
        cli.main([*command, "--set", "archive.cap=4", "--set", "archive.batch_size=3"])
        == 1
    )
    assert "job rewards failed: points must be positive" in capsys.readouterr().err
    assert (
        TableStore(spark, tmp_path)
        .read(SUMMARY_TABLE)
        .filter("measure = 'moved'")
        .first()
        .row_count
        == 6
    )


def test_writes_nothing_when_input_schema_validation_fails(
    spark, tables, tmp_path, capsys
):
    input_dir = tables(mail=[(1, "[]")])
    pq.write_table(pa.table({"code": ["A"]}), f"{input_dir}/retired_codes.parquet")
    assert cli.main(["run", "--input", input_dir, "--output", str(tmp_path)]) == 1
    assert "retired_codes: promotion_code is missing" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_writes_report_for_given_as_of_date(spark, odd_tables, tmp_path):
    output_dir = str(tmp_path / "due")
    assert (
        cli.main(
            [
                "report",
                "awards_due",
                "--input",
                odd_tables,
                "--output",
                output_dir,
                "--as-of",
                "2021-03-19",
            ]
        )
        == 0
    )
    expected = fetch(
        odd_tables,
        "FROM award_tracker WHERE point_status = 'P' AND active_date = '2021-03-19'",
    )
    assert_same_rows(spark.read.parquet(output_dir), expected)


def test_other_jobs_and_streaming_jobs_exit_successfully(
    spark, subtests, odd_tables, tmp_path
):
    def assert_command_succeeds(*command):
        assert (
            cli.main(
                [
                    *command,
                    "--input",
                    odd_tables,
                    "--output",
                    str(tmp_path / "-".join(command[:2])),
                ]
            )
            == 0
        )

    inbox = tmp_path / "inbox"
    inbox.mkdir()
    job_commands = {
        name: (
            "do",
            name,
            "--set",
            f"extracts.folder={inbox}",
            "--set",
            "rewrite.table=mail",
        )
        for name in cli.OTHER_JOBS
        if name not in ("database-backfill", "reverse-feed")
    }
    stream_commands = {
        name: (
            "stream",
            name,
            "--inbox",
            *[str(inbox)] * (1 + (name == "point-matches")),
        )
        for name in cli.STREAMING_JOBS
    }
    run_subtests(subtests, assert_command_succeeds, job_commands)
    for command in stream_commands.values():
        assert_command_succeeds(*command)
