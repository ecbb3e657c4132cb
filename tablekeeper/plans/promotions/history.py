"""Restore and compaction jobs for the promotion history table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    substring,
    when,
)

from tablekeeper.functions.columns import nulls_last, null_to_zero
from tablekeeper.functions.dates import latest_first_sort_key
from tablekeeper.operators.joins import broadcast_if_few, flag_matches
from tablekeeper.operators.ranking import first_per_key
from tablekeeper.operators.skew import measure_join_skew, salted_join
from tablekeeper.plans.drafts import TableDraft
from tablekeeper.plans.promotions.archive import HISTORY, KEY, LIVE
from tablekeeper.session import materialize
from tablekeeper.sources.schemas import SCHEMAS
from tablekeeper.sources.store import TableStore


def with_retired_flag(rows: DataFrame, retired_codes: DataFrame) -> DataFrame:
    """Add a ``retired`` flag for whether the row's code exactly matches a retired code. Null codes never match."""
    return flag_matches(
        rows,
        retired_codes,
        "promotion_code",
        "retired",
        measure_join_skew(rows, "promotion_code"),
    )


def run_restore(store: TableStore) -> DataFrame:
    """Restore archived rows whose code is no longer retired. Returns one row per candidate transaction number.

    The latest version of each key is restored and all its restorable rows are deleted from history. Keys already
    in the live table are skipped and written to ``promo_restore_conflicts`` for review. Only history files
    containing a restored key are rewritten.
    """
    with store.change("promotion restore") as txn:
        txn.check(LIVE, HISTORY, "retired_codes")
        live, history, retired_codes = txn.read_all(LIVE, HISTORY, "retired_codes")
        flagged = with_retired_flag(history, retired_codes)
        is_restorable = isnotnull("promotion_code") & ~col("retired")
        sort_order = nulls_last(
            latest_first_sort_key("in_date"),
            "promotion_code",
            "item_number",
            "discount_amount",
            "payload",
        )
        latest_versions = first_per_key(
            flagged.filter(is_restorable),
            [KEY],
            sort_order,
            count("*").alias("history_rows"),
        )
        action = when(col("is_live"), "conflict").otherwise("restored").alias("action")
        restore_plan = materialize(
            flag_matches(latest_versions, live, KEY, "is_live").select(
                *history.columns, "history_rows", action
            )
        )

        restored = restore_plan.filter(col("action") == "restored").select(
            *live.columns
        )
        restored_keys = restored.select(KEY)
        restored_count = restored.count()

        def drop_restored_rows(rows: DataFrame) -> DataFrame:
            lookup_keys = broadcast_if_few(restored_keys, restored_count)
            skew = measure_join_skew(rows, KEY)
            flagged_rows = flag_matches(
                with_retired_flag(rows, retired_codes),
                lookup_keys,
                KEY,
                "restored",
                skew,
            )
            return flagged_rows.filter(~(is_restorable & col("restored")))

        txn.append(LIVE, restored)
        TableDraft.of(txn, HISTORY).edit(
            restored_keys, restored_count, drop_restored_rows
        ).write(txn)
        txn.replace(
            "promo_restore_conflicts", restore_plan.filter(col("action") == "conflict")
        )
    return restore_plan


def distinct_history(history: DataFrame) -> DataFrame:
    """Deduplicate history, adding ``entry_month`` and counts of ``copies`` per row and ``versions`` per key."""
    deduplicated = history.groupBy(*history.columns).agg(count("*").alias("copies"))
    # Referencing `copies` here keeps the aggregation identical in both branches, so Spark reuses the shuffle.
    version_counts = (
        deduplicated.groupBy(KEY)
        .agg(count_if(col("copies") > 0).alias("versions"))
        .filter("versions > 1")
    )
    month = coalesce(substring(col("in_date").cast("string"), 1, 7), lit("unknown"))
    return salted_join(
        deduplicated, version_counts, KEY, "left", measure_join_skew(history, KEY)
    ).select(
        *history.columns,
        month.alias("entry_month"),
        "copies",
        coalesce("versions", lit(1)).alias("versions"),
    )


def run_compaction(store: TableStore) -> DataFrame:
    """Deduplicate history and rewrite it partitioned by month, committing only if the row counts reconcile."""
    with store.change("history compaction") as txn:
        txn.check(HISTORY)
        history = txn.read(HISTORY)
        staged = store.stage(HISTORY, distinct_history(history), split_by="entry_month")
        history_count = history.count()
        total_copies = store.scan(staged).agg(null_to_zero(F.sum("copies"))).first()[0]
        if history_count != total_copies:
            raise RuntimeError(
                f"the rewritten table stands for {total_copies} rows, but history has {history_count}"
            )
        txn.replace(HISTORY, staged.only(SCHEMAS[HISTORY]))
    return store.scan(staged)
