"""Maintenance and repair jobs rewrite only the files that contain changed rows."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from tablekeeper.cli import main
from tablekeeper.operators import joins
from tablekeeper.plans.mail.backfill import run_backfill
from tablekeeper.plans.operations.housekeeping import run_rewrite
from tablekeeper.plans.points.upkeep import run_expiry, run_ledger_archive
from tablekeeper.plans.promotions.archive import HISTORY, LIVE
from tablekeeper.plans.promotions.history import run_compaction, run_restore
from tablekeeper.plans.rewards.campaign import LEDGER, LEDGER_HISTORY, PROFILES, TRACKER
from tablekeeper.plans.rewards.grant import run_grant_repair
from tablekeeper.plans.workbooks.lists import run_invoice_corrections
from tablekeeper.session import session_settings
from tests.building import NOW, TODAY, workbook
from tests.comparing import assert_same_rows
from tests.test_incremental import (
    get_rewritten_files,
    make_settled_shop,
    make_sharded_store,
)
from tests.test_rewards import CAMPAIGN, awarded

YESTERDAY = TODAY - timedelta(1)
pytestmark = pytest.mark.usefixtures("as_if_large")


def test_expiry_rewrites_only_affected_files_and_is_idempotent(spark, tmp_path):
    rows = make_settled_shop(40).rows
    rows[LEDGER][3] |= {"expire_date": TODAY}
    rows[LEDGER][12] |= {
        "expire_date": YESTERDAY,
        "customer_number": 35,
        "left_points": 100,
    }
    store = make_sharded_store(spark, tmp_path, rows)
    assert_same_rows(run_expiry(store, NOW), [(35, "USB", 1, 100, True, 2400)])
    assert get_rewritten_files(store) == {TRACKER: set(), LEDGER: {1}, PROFILES: {3}}
    assert store.read(LEDGER).selectExpr("count(*)", "sum(left_points)").first() == (
        40,
        39 * 2500,
    )
    assert store.read(PROFILES).selectExpr(
        "count(*)", "sum(active_points)"
    ).first() == (40, 40 * 2500 - 100)
    assert run_expiry(store, NOW).isEmpty() and store.snapshot().version == 1


@pytest.mark.parametrize("limit", [2**20, 0], ids=["few changes", "many changes"])
def test_ledger_archive_rewrites_only_files_with_archived_rows(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    rows = make_settled_shop(40).rows
    for index in (5, 25):
        rows[LEDGER][index] |= {"expire_date": YESTERDAY, "left_points": 0}
    rows[TRACKER][5] |= {"point_status": "P"}
    store = make_sharded_store(spark, tmp_path, rows)
    original_df = store.read(LEDGER)
    run_ledger_archive(store, TODAY)
    assert get_rewritten_files(store, [LEDGER]) == {LEDGER: {2}}
    assert_same_rows(
        store.read(LEDGER_HISTORY), original_df.filter("transaction_number = 25")
    )
    assert_same_rows(store.read(LEDGER), original_df.filter("transaction_number != 25"))


def test_grant_repair_updates_one_duplicate_and_preserves_unrelated_files(
    spark, tmp_path
):
    rows = make_settled_shop(40).rows
    rows[TRACKER][4] = rows[TRACKER][34] = awarded(4, qualify_invoice_number=77)
    rows[TRACKER][14] = rows[TRACKER][4] | {"country_code": "CAN"}
    rows[LEDGER][4] |= {
        "status": "P",
        "event_type": CAMPAIGN.event_type,
        "invoice_number": 77,
    }
    store = make_sharded_store(spark, tmp_path, rows)
    assert run_grant_repair(store, CAMPAIGN).count() == 1
    assert (
        get_rewritten_files(store, [TRACKER]) == {TRACKER: {0, 3}}
        and store.read(TRACKER).count() == 40
    )
    assert_same_rows(
        store.read(TRACKER)
        .filter("customer_number = 4")
        .select("country_code", "point_status", "point_trans_no"),
        [("USB", "P", 4), ("USB", None, None), ("CAN", None, None)],
    )


def test_each_backfill_batch_rewrites_only_affected_files(spark, tmp_path):
    variables_json, pending_ids = (
        '[{"Name": "#DV_DeliveryDate#", "Value": "Delivery Date: 2021-03-04"}]',
        (12, 13, 31),
    )
    mail = [
        {"id": mail_id, "data_variables": variables_json, "delivery_time": NOW}
        for mail_id in range(40)
    ]
    for mail_id in pending_ids:
        mail[mail_id]["delivery_time"] = None
    store = make_sharded_store(spark, tmp_path, {"mail": mail})
    assert run_backfill(store, limit=1).count() == 1 and get_rewritten_files(
        store, ["mail"]
    ) == {"mail": {1}}
    assert run_backfill(store).count() == 2 and get_rewritten_files(
        store, ["mail"]
    ) == {"mail": {1, 3}}
    assert_same_rows(
        store.read("mail").select("id", "data_variables", "delivery_time"),
        [
            (
                mail_id,
                variables_json,
                datetime(2021, 3, 4) if mail_id in pending_ids else NOW,
            )
            for mail_id in range(40)
        ],
    )


def test_corrections_rewrite_only_files_with_duplicate_or_changed_rows(spark, tmp_path):
    invoices = [
        {"invoice_number": number, "invoice_amount": Decimal(10)}
        for number in [*range(49), 48]
    ]
    corrections = [
        ["invoice_number", "invoice_amount", "action"],
        [5, 20, "update"],
        [15, 10, "update"],
        [25, 0, "delete"],
    ]
    store = make_sharded_store(
        spark,
        tmp_path,
        {"invoices": invoices, "workbooks": [("a.xlsx", NOW, workbook(corrections))]},
    )
    expected = [
        (number, 10, False, None) for number in range(49) if number not in (5, 15, 25)
    ]
    expected += [(5, 20, True, "a.xlsx"), (15, 10, True, "a.xlsx")]
    layouts = []
    for _ in range(2):
        result_df = run_invoice_corrections(store)
        assert_same_rows(
            result_df.select(
                "invoice_number", "invoice_amount", "corrected", "source_path"
            ),
            expected,
        )
        layouts.append(store.snapshot().parts("invoices"))
    assert (
        get_rewritten_files(store, ["invoices"]) == {"invoices": {0, 2, 4}}
        and layouts[0] == layouts[1]
    )


@pytest.mark.parametrize("compacted", [False, True], ids=["flat", "by month"])
def test_restore_removes_only_restored_rows_from_history(spark, tmp_path, compacted):
    history = [
        {
            "transaction_number": i,
            "promotion_code": "BACK" if i == 22 else "OLD",
            "in_date": NOW - timedelta(i),
        }
        for i in range(40)
    ]
    store = make_sharded_store(
        spark, tmp_path, {HISTORY: history, "retired_codes": [("OLD",)]}
    )
    original_df = store.read(HISTORY)
    if compacted:
        run_compaction(store)
    run_restore(store)
    assert_same_rows(store.read(LIVE), original_df.filter("transaction_number = 22"))
    assert_same_rows(
        store.read(HISTORY), original_df.filter("transaction_number != 22")
    )
    assert compacted or get_rewritten_files(store, [HISTORY]) == {HISTORY: {2}}


def test_sorted_rewrite_clusters_rows_by_expiry_date(spark, tmp_path):
    rows = make_settled_shop(100).rows
    for index, entry in enumerate(rows[LEDGER]):
        entry["expire_date"] = YESTERDAY + timedelta(index % 10)
    store = make_sharded_store(spark, tmp_path, rows)
    original_df = store.read(LEDGER)
    path_args = ["--input", store.source, "--output", store.root]
    config_args = [
        "--set",
        f"rewrite.table={LEDGER}",
        "--set",
        "rewrite.order=status, expire_date",
    ]
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "10"}):
        assert main(["do", "rewrite", *path_args, *config_args]) == 0
    assert_same_rows(store.read(LEDGER), original_df)
    run_expiry(store, NOW)
    assert store.scan(store.snapshot().parts(LEDGER)[-1]).count() == 10


def test_sorted_rewrite_distributes_skewed_key_across_tasks(spark, store_of):
    store = store_of(point_ledger=make_settled_shop(800).rows[LEDGER])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        run_rewrite(store, LEDGER, ["status"])
    assert (
        store.read(LEDGER)
        .groupBy(input_file_name())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 200
    )
