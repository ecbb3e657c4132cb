"""Apply uploaded lists to the shop's tables. Each job is idempotent for the same input files."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    sha2,
    when,
)
from pyspark.sql.types import DecimalType

from tablekeeper.functions.text import cast_matching, strict_cast
from tablekeeper.operators.joins import (
    broadcast_if_few,
    fits_broadcast,
    flag_matches,
    measure_size_bytes,
)
from tablekeeper.operators.mutations import (
    find_missing_rows,
    first_failed_check,
    split_rejects,
    update_by_key,
)
from tablekeeper.operators.ranking import last_per_key
from tablekeeper.operators.skew import measure_join_skew
from tablekeeper.plans.drafts import TableDraft
from tablekeeper.plans.rewards.campaign import PROFILE_KEY, PROFILES, Campaign
from tablekeeper.plans.rewards.grant import add_pending
from tablekeeper.plans.workbooks.loading import (
    POINT_GRANT_FIELDS,
    build_quarantine_records,
    parse_typed_rows,
    uploads,
)
from tablekeeper.session import materialize
from tablekeeper.sources.store import TableStore
from tablekeeper.sources.workbooks import select_columns_by_header, parse_sheet_blocks

APPLIED_FILES = "point_grant_files"
DELETED_INVOICES = "deleted_invoices"


def _reject_unknown(
    df: DataFrame, reference_df: DataFrame, key: str, reason: str
) -> DataFrame:
    """Reject rows whose key is missing from ``reference_df``, preserving any existing ``reject_reason``."""
    matched_keys = (
        reference_df.select(key)
        .distinct()
        .join(df.select(key).distinct(), key, "left_semi")
    )
    flagged = flag_matches(df, matched_keys, key, "known", measure_join_skew(df, key))
    return flagged.withColumn(
        "reject_reason", coalesce("reject_reason", when(~col("known"), reason))
    ).drop("known")


def run_point_grants(
    store: TableStore,
    campaign: Campaign,
    as_of: datetime,
    workbooks: DataFrame | None = None,
) -> DataFrame:
    """Add uploaded points to pending balances, once per distinct file. Return all profiles with their ``action``.

    ``point_grant_files`` records the SHA-256 of each applied file, so duplicate files and reruns add no points.
    """
    with store.change("uploaded point grants") as txn:
        txn.check("customers", PROFILES)
        files = uploads(txn, workbooks)
        distinct_files = files.groupBy(sha2("content", 256).alias("sha256")).agg(
            F.min("path").alias("path")
        )
        txn.append(
            APPLIED_FILES,
            (
                find_missing_rows(distinct_files, txn.read(APPLIED_FILES), ["sha256"])
                if txn.has(APPLIED_FILES)
                else distinct_files
            ),
        )

        grants = materialize(
            parse_typed_rows(
                files.join(txn.written(APPLIED_FILES), "path", "left_semi"),
                POINT_GRANT_FIELDS,
            )
        )
        accepted, rejected = split_rejects(
            _reject_unknown(
                grants, txn.read("customers"), "customer_number", "unknown_customer"
            )
        )
        txn.append("point_grant_quarantine", build_quarantine_records(rejected))
        amounts = materialize(
            accepted.groupBy(*PROFILE_KEY).agg(F.sum("points").alias("granted_points"))
        )
        credit_points = partial(
            add_pending,
            amounts=amounts,
            campaign=campaign,
            as_of=as_of,
            size=measure_size_bytes(amounts),
        )
        profiles = TableDraft.of(txn, PROFILES).edit(
            amounts.select(*PROFILE_KEY), amounts.count(), credit_points
        )
        profiles.write(txn)
    return profiles.rows().fillna(0, "granted_points")


def parse_correction_instructions(workbooks: DataFrame) -> DataFrame:
    """Parse the correction lists, setting ``reject_reason`` on rows that are not a valid update or delete."""
    instructions = select_columns_by_header(
        parse_sheet_blocks(workbooks), ["invoice_number", "invoice_amount", "action"]
    ).withColumns(
        {
            "invoice_number": cast_matching(
                "text.invoice_number", r"\d{1,18}", "bigint"
            ),
            "new_amount": strict_cast("text.invoice_amount", DecimalType(18, 2)),
            "action": coalesce(lower("text.action"), lit("")),
        }
    )
    reject_conditions = {
        "bad_invoice_number": isnull("invoice_number"),
        "bad_action": ~col("action").isin("update", "delete"),
        "bad_amount": (col("action") == "update") & isnull("new_amount"),
    }
    return instructions.drop("text").withColumn(
        "reject_reason", first_failed_check(reject_conditions)
    )


def run_invoice_corrections(
    store: TableStore, workbooks: DataFrame | None = None
) -> DataFrame:
    """Apply the latest valid instruction per invoice. Return the remaining invoices with any correction's source path.

    Deleted invoices are archived in ``deleted_invoices``, so a rerun does not reject their instructions as unmatched.
    Exact duplicates of an invoice collapse to one row, with candidates detected by invoice number alone. Only files
    that contain a duplicate or an invoice that actually changes are rewritten.
    """
    with store.change("uploaded invoice corrections") as txn:
        txn.check("invoices")
        invoices = txn.read("invoices")
        instructions = materialize(
            parse_correction_instructions(uploads(txn, workbooks))
        )
        duplicate_keys = (
            invoices.groupBy("invoice_number")
            .count()
            .filter("count > 1")
            .select("invoice_number")
        )
        affected_keys = materialize(
            instructions.select("invoice_number").union(duplicate_keys).distinct()
        )
        lookup_keys = broadcast_if_few(affected_keys, affected_keys.count())
        invoice_counts = materialize(
            invoices.join(lookup_keys, "invoice_number", "left_semi")
            .groupBy(*invoices.columns)
            .count()
        )
        affected_invoices = invoice_counts.drop("count")
        known_invoices = (
            affected_invoices.unionByName(txn.read(DELETED_INVOICES))
            if txn.has(DELETED_INVOICES)
            else affected_invoices
        )
        _, rejected = split_rejects(
            _reject_unknown(
                instructions, known_invoices, "invoice_number", "unknown_invoice"
            )
        )
        txn.replace("invoice_correction_quarantine", build_quarantine_records(rejected))

        valid_instructions, _ = split_rejects(instructions.drop("cells"))
        latest_instructions = last_per_key(
            valid_instructions, ["invoice_number"], ["modified_at", "path", "row_index"]
        )
        delete_keys = latest_instructions.filter(col("action") == "delete").select(
            "invoice_number"
        )
        txn.append(
            DELETED_INVOICES,
            affected_invoices.join(delete_keys, "invoice_number", "left_semi"),
        )
        target = invoice_counts.withColumn("old_amount", col("invoice_amount"))
        new_amount = col("new_amount")
        merged = materialize(
            update_by_key(
                target,
                latest_instructions,
                ["invoice_number"],
                {"invoice_amount": new_amount},
            )
        )
        is_retained = ~col("action").eqNullSafe("delete")
        changed = merged.filter(
            ~is_retained | expr("count > 1 OR NOT invoice_amount <=> old_amount")
        )
        replacements = changed.filter(is_retained).select(*invoices.columns)
        TableDraft.of(txn, "invoices").exchange(
            changed.select("invoice_number"), replacements
        ).write(txn)
    lineage = merged.filter("updated").selectExpr(
        "invoice_number", "updated AS corrected", "path AS source_path"
    )
    lineage = (
        broadcast(lineage) if fits_broadcast(measure_size_bytes(lineage)) else lineage
    )
    return (
        store.read("invoices")
        .join(lineage, "invoice_number", "left")
        .fillna(False, "corrected")
    )


def run_code_retirement(
    store: TableStore, workbooks: DataFrame | None = None
) -> DataFrame:
    """Append confirmed codes to ``retired_codes``. Return each new code with its count of live rows to be archived."""
    code_col = "promotion_code"
    with store.change("uploaded code retirements") as txn:
        txn.check("retired_codes", "promo_items")
        requests = (
            select_columns_by_header(
                parse_sheet_blocks(uploads(txn, workbooks)), [code_col, "confirmed"]
            )
            .select("modified_at", "text.*")
            .filter(isnotnull(code_col) & lower("confirmed").isin("true", "yes"))
            .groupBy(code_col)
            .agg(
                count("*").alias("requests"),
                F.min("modified_at").alias("first_requested"),
            )
        )
        new_codes = materialize(
            find_missing_rows(requests, txn.read("retired_codes"), [code_col])
        )
        txn.append("retired_codes", new_codes.select(code_col))
    live_counts = (
        txn.read("promo_items").groupBy(code_col).agg(count("*").alias("live_rows"))
    )
    return new_codes.join(live_counts, code_col, "left").fillna(0, "live_rows")
