"""The cost of grants, settlements and corrections scales with the number of changed rows, not with table size."""

import posixpath
import re
from datetime import timedelta
from functools import partial
from itertools import batched
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, input_file_name, lit

from tablekeeper.operators import joins
from tablekeeper.operators.mutations import upsert
from tablekeeper.plans.drafts import TableDraft
from tablekeeper.plans.points.upkeep import run_reconciliation
from tablekeeper.plans.rewards.campaign import TARGET_TABLES, LEDGER, PROFILES, TRACKER
from tablekeeper.plans.rewards.daily import run_daily
from tablekeeper.plans.rewards.days import run_days
from tablekeeper.plans.rewards.grant import run_grant
from tablekeeper.plans.workbooks.lists import run_point_grants
from tablekeeper.session import session_settings
from tablekeeper.sources.schemas import SCHEMAS
from tablekeeper.sources.store import TableStore
from tests.building import (
    NOW,
    TODAY,
    create_df,
    generate_skewed_shop,
    workbook,
    write_rows,
)
from tests.comparing import assert_same_rows, collect_task_metrics
from tests.test_rewards import CAMPAIGN, Cases, awarded

ROWS_PER_FILE = 10
MUTABLE_TABLES = (*TARGET_TABLES, "mail", "invoices", "promo_items_history")


def make_sharded_store(
    spark, folder: Path, rows_by_table: dict, rows_per_file: int = ROWS_PER_FILE
) -> TableStore:
    """Create a store whose mutable tables are sharded into ``0.parquet``, ``1.parquet`` and so on."""
    for table in SCHEMAS:
        rows = rows_by_table.get(table, [])
        shards = (
            list(batched(rows, rows_per_file))
            if table in MUTABLE_TABLES and rows
            else [rows]
        )
        for index, shard in enumerate(shards):
            write_rows(
                folder / "source" / f"{table}.parquet" / f"{index}.parquet",
                table,
                list(shard),
            )
    return TableStore(spark, folder / "store", folder / "source")


def get_rewritten_files(store: TableStore, tables=TARGET_TABLES) -> dict[str, set[int]]:
    """Return, for each table, the indices of the source files that no longer contribute any rows."""

    def get_file_names(df):
        return {
            posixpath.basename(path)
            for (path,) in df.select(input_file_name()).distinct().collect()
        }

    def get_rewritten_indices(table):
        source_df = store.spark.read.parquet(f"{store.source}/{table}.parquet")
        return {
            int(name.removesuffix(".parquet"))
            for name in get_file_names(source_df) - get_file_names(store.read(table))
        }

    return {table: get_rewritten_indices(table) for table in tables}


def make_settled_shop(customer_count: int) -> Cases:
    """Build a scenario in which each member has one activated award, so a run is a no-op."""
    scenario = Cases()
    for customer in range(customer_count):
        scenario.member(customer).buys(customer, 1, NOW - timedelta(90))
        scenario.rows[TRACKER].append(
            awarded(
                customer,
                merchant_id=customer,
                point_status="A",
                point_trans_no=customer,
            )
        )
        scenario.rows[LEDGER].append(
            awarded(customer, transaction_number=customer, status="A", left_points=2500)
        )
        scenario.rows[PROFILES].append(
            awarded(customer, pending_points=0, active_points=2500)
        )
    return scenario


@pytest.fixture
def balances(spark):
    """Return an upsert function that adds amounts to a small table of balances."""
    target_df = create_df(
        spark,
        "id bigint, points bigint, note string",
        [(1, 10, "a"), (2, None, "b"), (None, 5, "c")],
    )
    assignments = {"points": coalesce("points", lit(0)) + col("amount")}
    return partial(
        upsert,
        target_df,
        key=["id"],
        assignments=assignments,
        on_insert={"note": lit("new")},
    )


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def broadcasts_changes(df) -> bool:
    """Return whether the plan broadcasts anything other than a Bloom filter, whose size is bounded."""
    return bool(re.search(r"Broadcast\w+Join (?!\[_word)", plan(df)))


@pytest.mark.parametrize("limit, shuffles", [(2**20, False), (0, True)])
def test_upsert_shuffles_only_above_broadcast_limit(
    spark, balances, as_if_large, monkeypatch, limit, shuffles
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    result_df = balances(
        create_df(spark, "id bigint, amount bigint", [(2, 7), (3, 8), (None, 9)])
    )
    assert (
        ("Exchange hashpartitioning" in plan(result_df))
        == shuffles
        != broadcasts_changes(result_df)
    )
    assert_same_rows(
        result_df,
        [
            (1, 10, "a", None, "unchanged"),
            (2, 7, "b", 7, "updated"),
            (3, 8, "new", 8, "inserted"),
            (None, 5, "c", None, "unchanged"),
            (None, 9, "new", 9, "inserted"),
        ],
    )


def test_few_changes_with_large_strings_are_not_broadcast(
    spark, balances, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    changes_df = create_df(
        spark, "id bigint, amount bigint, reason string", [(2, 7, "é" * 6000)]
    )
    assert not broadcasts_changes(balances(changes_df))


def test_large_upsert_prunes_unmatched_rows_before_shuffle(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    target_df = spark.range(100_000).selectExpr(
        "id", "'USB' AS country", "1L AS points"
    )
    changes_df = spark.range(-100, 900).selectExpr(
        "int(id * 50) AS id", "'USB' AS country", "5L AS amount"
    )
    result_df = upsert(
        target_df, changes_df, ["id", "country"], {"points": col("amount")}, {}
    )
    summary_df = result_df.groupBy("action").agg(count("*"), F.sum("points"))
    assert collect_task_metrics(spark, summary_df.collect)["shuffled"] < 5000
    assert_same_rows(
        summary_df,
        [("inserted", 100, 500), ("updated", 900, 4500), ("unchanged", 99_100, 99_100)],
    )


@pytest.mark.parametrize("words", [1, 2**21], ids=["overfull sieve", "roomy sieve"])
@pytest.mark.parametrize(
    "code", ["'usb'", "collate('usb', 'UTF8_LCASE')"], ids=["exact", "ignoring case"]
)
def test_large_upsert_matches_full_outer_join(spark, monkeypatch, words, code):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_SIEVE_WORDS", words)
    target_df = spark.range(300).selectExpr(
        "nullif(id, 210) AS id", f"{code} AS code", "id AS points"
    )
    mixed_case_expr = f"IF(id % 2 = 0, {code}, upper({code})) AS code"
    changes_df = spark.range(200, 400).selectExpr(
        "int(nullif(id, 210)) AS id", mixed_case_expr, "-id AS amount"
    )
    result_df = upsert(target_df, changes_df, ["id", "code"], {}, {})
    assert_same_rows(
        result_df.drop("action"), target_df.join(changes_df, ["id", "code"], "full")
    )


def test_written_table_matches_draft_rows(spark, tmp_path, as_if_large):
    store = make_sharded_store(spark, tmp_path, make_settled_shop(40).rows)
    keys_df = create_df(spark, "customer_number bigint", [(3,), (35,), (99,)])
    with store.change("edits") as change:
        draft = TableDraft.of(change, PROFILES).append(
            create_df(spark, SCHEMAS[PROFILES], [(98, "CAN"), (99, "CAN")])
        )
        draft = draft.edit(
            keys_df, 3, lambda df: df.join(keys_df, "customer_number", "left_anti")
        )
        draft.write(change)
    assert_same_rows(store.read(PROFILES), draft.rows())
    assert store.read(PROFILES).count() == 39 and get_rewritten_files(store)[
        PROFILES
    ] == {0, 3}


def test_grant_rewrites_one_file_per_updated_table(spark, tmp_path, as_if_large):
    scenario = make_settled_shop(50)
    scenario.rows[TRACKER][12] = awarded(37, invoice_date=NOW)
    scenario.rows[TRACKER][45] = {"customer_number": 99, "country_code": "CAN"}
    store = make_sharded_store(spark, tmp_path, scenario.rows)
    entries_df, _ = run_grant(store, CAMPAIGN, NOW)
    assert_same_rows(
        entries_df.select("customer_number", "transaction_number"), [(37, 50), (99, 51)]
    )
    assert get_rewritten_files(store) == {TRACKER: {1}, LEDGER: set(), PROFILES: {3}}
    assert [store.read(table).count() for table in TARGET_TABLES] == [50, 52, 51]


def test_grant_scans_ledger_once_without_shuffling_existing_rows(
    spark, store_of, as_if_large
):
    def measure_grant(entry_count, profile_count):
        rows = {
            LEDGER: make_settled_shop(entry_count).rows[LEDGER],
            PROFILES: make_settled_shop(profile_count).rows[PROFILES],
        }
        store = store_of(**rows, award_tracker=[awarded(1), awarded(2), awarded(-3)])
        return collect_task_metrics(spark, lambda: run_grant(store, CAMPAIGN, NOW))

    baseline = measure_grant(5, 5)
    more_entries = measure_grant(3005, 5)
    more_profiles = measure_grant(5, 3005)
    assert (
        more_entries["read"] == baseline["read"] + 3000
        and more_entries["wrote"] == baseline["wrote"]
    )
    assert baseline["shuffled"] == more_entries["shuffled"] == more_profiles["shuffled"]


def test_multi_day_run_preserves_unchanged_files(spark, tmp_path, as_if_large):
    scenario = make_settled_shop(60)
    tomorrow = TODAY + timedelta(1)
    scenario.member(100).buys(100, 600)
    scenario.rows[TRACKER][5] = awarded(58, invoice_date=NOW)
    scenario.rows[TRACKER][33] |= {"point_status": "P", "active_date": tomorrow}
    scenario.rows[LEDGER][33] |= {"status": "P", "event_type": CAMPAIGN.event_type}
    scenario.rows[PROFILES][33] |= {"pending_points": 2500}
    # This row is permanently blocked by a revoked bonus, so every run reads it but none updates it.
    scenario.rows[TRACKER][41] = awarded(41)
    scenario.rows[LEDGER][41] |= {"status": "P", "event_type": CAMPAIGN.event_type}
    store = make_sharded_store(spark, tmp_path, scenario.rows)
    report_df = run_days(store, CAMPAIGN, TODAY, TODAY + timedelta(2), NOW.time())
    assert_same_rows(
        report_df.select(
            "run_date",
            "customer_number",
            "granted",
            "activated",
            "pending_points",
            "active_points",
        ),
        [
            (TODAY, 58, True, 0, 2500, 2500),
            (TODAY, 100, True, 0, 2500, None),
            (tomorrow, 33, False, 1, 0, 5000),
        ],
    )
    assert get_rewritten_files(store) == {
        TRACKER: {0, 3},
        LEDGER: {3},
        PROFILES: {3, 5},
    }
    assert [store.read(table).count() for table in TARGET_TABLES] == [61, 62, 61]


def test_daily_run_and_report_shuffle_is_independent_of_ledger_and_profile_size(
    spark, store_of, as_if_large
):
    def count_shuffled_rows(account_count):
        rows = make_settled_shop(3).rows | {
            table: make_settled_shop(account_count).rows[table]
            for table in (LEDGER, PROFILES)
        }
        rows[TRACKER].append(awarded(1, invoice_date=NOW - timedelta(30)))
        store = store_of(**rows)
        return collect_task_metrics(
            spark, lambda: run_days(store, CAMPAIGN, TODAY, TODAY, NOW.time()).collect()
        )["shuffled"]

    assert count_shuffled_rows(3000) == count_shuffled_rows(3)


@pytest.mark.parametrize("limit", [2**20, 0], ids=["few changes", "many changes"])
def test_incremental_rewrite_matches_full_rewrite(spark, tmp_path, monkeypatch, limit):
    def run_two_days(name):
        store = make_sharded_store(
            spark,
            tmp_path / name,
            generate_skewed_shop(seed=5, customers=40),
            rows_per_file=4,
        )
        for offset in range(2):
            run_daily(store, CAMPAIGN, NOW + timedelta(offset))
        return store

    full_store = run_two_days("whole")
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        incremental_store = run_two_days("amended")
    for table in TARGET_TABLES:
        assert_same_rows(incremental_store.read(table), full_store.read(table))
        assert (
            get_rewritten_files(incremental_store)[table]
            < get_rewritten_files(full_store)[table]
        )


def test_reconciliation_and_uploaded_grants_rewrite_only_affected_profile_files(
    spark, tmp_path, as_if_large
):
    scenario = make_settled_shop(40)
    scenario.rows[PROFILES][25] |= {"active_points": 1}
    scenario.rows["workbooks"] = [
        ("list.xlsx", NOW, workbook([["customer_number", "points"], [7, 30]]))
    ]
    store = make_sharded_store(spark, tmp_path, scenario.rows)
    run_reconciliation(store, NOW)
    run_point_grants(store, CAMPAIGN, NOW)
    assert get_rewritten_files(store)[PROFILES] == {0, 2}
    assert store.read(PROFILES).selectExpr(
        "sum(pending_points)", "sum(active_points)"
    ).first() == (30, 40 * 2500)
