"""Tests for atomic multi-table commits and the shared folder for intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablekeeper.plans.operations.housekeeping import (
    run_rewrite,
    find_unreferenced_folders,
)
from tablekeeper.session import (
    run_concurrently,
    materialize,
    shared_folder,
    temporary_steps,
)
from tablekeeper.sources import files
from tablekeeper.sources import store as store_module
from tablekeeper.sources.schemas import SchemaError
from tablekeeper.sources.store import JobFailed, TableStore
from tablekeeper.sources.tables import read_tables
from tests.building import create_df, write_rows
from tests.comparing import assert_same_rows


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path / "a store")


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, "key int, text string", list(values))


def test_writes_are_visible_only_after_commit_and_old_snapshots_stay_readable(
    store, rows
):
    with store.change("first") as txn:
        txn.replace("left", rows((1, "a")))
    old_snapshot = store.snapshot()
    txn = store.begin()
    txn.replace("left", rows())
    txn.append("right", txn.read("left"))
    txn.wait()
    assert store.read("left").count() == 1 and not store.snapshot().has("right")

    txn.commit()
    assert [df.count() for df in store.snapshot().read_all("left", "right")] == [0, 1]
    assert old_snapshot.read("left").count() == 1


def test_failed_write_aborts_transaction_and_reports_job_name(store, rows):
    with pytest.raises(
        JobFailed, match="the job failed, and .* stays at commit 0"
    ), store.change("the job") as txn:
        txn.replace("good", rows((1, "a")))
        txn.replace(
            "bad", rows((1, "a")).selectExpr("string(raise_error('disk full')) AS text")
        )
        txn.marks["done"] = True
    assert not store.snapshot().has("good") and not store.snapshot().marks


def test_concurrent_transactions_on_different_tables_both_commit(store, rows):
    first_txn = store.begin()
    second_txn = store.begin()
    for name, txn in (("first", first_txn), ("second", second_txn)):
        txn.replace(name, rows((1, name)))
        txn.marks[name] = 1
        txn.commit()
    assert store.snapshot().has("first") and store.snapshot().marks == {
        "first": 1,
        "second": 1,
    }


def test_transaction_fails_on_read_write_conflict(store, rows):
    with store.change("setup") as txn:
        txn.replace("source", rows((1, "a")))
    with pytest.raises(JobFailed, match="meanwhile changed source"), store.change(
        "slow"
    ) as slow_txn:
        slow_txn.replace("copy", slow_txn.read("source"))
        with store.change("fast") as fast_txn:
            fast_txn.append("source", rows((2, "b")))
    assert not store.snapshot().has("copy")


def test_append_extends_source_table_and_enforces_schema(spark, store_of):
    store = store_of(retired_codes=[("A",)])
    with store.change("append") as txn:
        txn.append("retired_codes", create_df(spark, "promotion_code string", [("B",)]))
    assert_same_rows(
        TableStore(spark, store.root).read("retired_codes"), [("A",), ("B",)]
    )
    with pytest.raises(SchemaError, match="promotion_code is int, not string"):
        store.begin().append(
            "retired_codes", create_df(spark, "promotion_code int", [])
        )


def test_store_is_readable_by_path_and_isolated_from_scratch_copy(spark, store_of):
    store = store_of(retired_codes=[("A",)], customers=[(1,)])
    with store.change("append") as txn:
        txn.append("retired_codes", txn.read("retired_codes"))
    scratch_store = TableStore.scratch(spark, store.root)
    with scratch_store.change("trial") as txn:
        txn.append("retired_codes", txn.read("retired_codes"))
    for folder, expected in ((store.root, [2, 1]), (scratch_store.root, [4, 1])):
        assert [
            df.count()
            for df in read_tables(spark, folder, "retired_codes", "customers")
        ] == expected


def test_partitioned_and_unpartitioned_parts_read_as_one_table(store, rows):
    for partition_col in ("key", None, "key"):
        with store.change("append") as txn:
            txn.append("mixed", rows((1, "a"), (None, "b")), partition_col)
    assert_same_rows(store.read("mixed"), [(1, "a"), (None, "b")] * 3)


@pytest.mark.parametrize("split_by", [None, "key"])
def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(
    store, rows, split_by
):
    for _ in range(3):
        with store.change("append") as txn:
            txn.append("log", rows((1, "a")), split_by)
    old_folders = sorted(part.folder for part in store.snapshot().parts("log"))
    assert find_unreferenced_folders(store) == []
    run_rewrite(store, "log")
    assert_same_rows(store.read("log"), [(1, "a")] * 3)
    assert (
        len(store.read("log").inputFiles()) == 1
        and find_unreferenced_folders(store) == old_folders
    )


def test_rewrites_only_affected_files_until_replaced_file_limit(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(store_module, "MAX_REPLACED_FILES", 2)
    for name, customers in {
        "a 100%.parquet": (1, 2),
        "b.parquet": (3, 4),
        "c.parquet": (5, 6),
    }.items():
        write_rows(
            tmp_path / "customers.parquet" / name,
            "customers",
            [(customer,) for customer in customers],
        )
    store = TableStore.scratch(spark, str(tmp_path))
    remaining_customers = {1, 2, 3, 4, 5, 6}
    for customer, expected_rows_read in ((9, 0), (1, 2), (2, 1), (3, 4), (4, 1)):
        with store.change("removal") as txn:
            affected = txn.excerpt(
                "customers", create_df(spark, "customer_number bigint", [(customer,)])
            )
            txn.replace_excerpt(
                affected, affected.rows.filter(f"customer_number != {customer}")
            )
        remaining_customers.discard(customer)
        assert affected.rows.count() == expected_rows_read
        assert_same_rows(
            store.read("customers"),
            [(customer, None) for customer in remaining_customers],
        )


def test_upsert_keeps_latest_row_per_key_before_and_after_compaction(
    store, rows, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_UPSERTS", 2)
    expected = {}
    for step, keys in enumerate([(1, 2, None), (2, 3), (None, 3), (1,), (4, None)]):
        expected |= dict.fromkeys(keys, str(step))
        with store.change("upsert") as txn:
            txn.upsert("totals", rows(*((key, str(step)) for key in keys)), ["key"])
        assert_same_rows(store.read("totals"), expected.items())
    assert len(store.snapshot().parts("totals")) == 2


def test_schema_check_reports_all_mismatches(spark, tmp_path):
    pq.write_table(
        pa.table({"id": ["1"], "data_variables": ["[]"], "extra": [1]}),
        tmp_path / "mail.parquet",
    )
    with pytest.raises(
        SchemaError,
        match="mail: delivery_time is missing; id is string, not bigint; extra is not expected",
    ):
        TableStore.scratch(spark, str(tmp_path)).snapshot().check("mail")


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        shared_folder(spark).removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        shared_folder(make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session({}))


@pytest.mark.parametrize("first", [1, 5])
def test_finds_latest_file_sequence_number(spark, tmp_path, first):
    assert files.last_number(spark, str(tmp_path)) == 0
    for number in range(first, 20):
        (tmp_path / files.numbered(number)).touch()
        assert [
            files.last_number(spark, str(tmp_path), hint) for hint in (0, first, number)
        ] == [number] * 3


def test_temporary_steps_cleans_up_intermediates_from_background_threads(spark):
    retained_df = materialize(spark.range(1))
    with temporary_steps(spark):
        temp_dfs = [
            materialize(retained_df),
            *run_concurrently(spark, lambda: materialize(retained_df)),
        ]
        paths = [Path(df.inputFiles()[0].removeprefix("file:")) for df in temp_dfs]
        assert all(path.exists() for path in paths)
    assert not any(path.exists() for path in paths) and retained_df.count() == 1
