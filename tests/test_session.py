import time
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tablekeeper.session import (
    run_concurrently,
    materialize,
    materialize_result,
    release,
    temporary_steps,
)


def get_materialized_folder(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_materialize_result_releases_intermediates_and_keeps_result_until_scope_exit(
    spark,
):
    folders = []

    def job():
        intermediate_df = materialize(spark.range(5))
        folders.append(get_materialized_folder(intermediate_df))
        return intermediate_df.filter("id > 2")

    with temporary_steps(spark):
        result_df = materialize_result(spark, job)
        folders.append(get_materialized_folder(result_df))
        assert [folder.exists() for folder in folders] == [
            False,
            True,
        ] and result_df.count() == 2
    assert not folders[1].exists()


def test_release_does_not_delete_source_table(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    with pytest.raises(KeyError):
        release(source_df)
    assert source_df.count() == 5


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []

    def slow_action():
        time.sleep(0.3)
        completed.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert completed
