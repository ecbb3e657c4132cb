"""Grant pending points for tracked awards, and relink grants orphaned by an interrupted run."""

from __future__ import annotations

from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnull, lit, when

from tablekeeper.functions.columns import nulls_last, null_to_zero
from tablekeeper.functions.dates import truncate_to_day, days_after, timestamp_literal
from tablekeeper.operators.joins import broadcast_if_few, union_all
from tablekeeper.operators.mutations import (
    find_missing_rows,
    conform_to_schema,
    insert_audit_columns,
    update_audit_columns,
    update_by_key,
    upsert,
)
from tablekeeper.operators.ranking import (
    NumberedRows,
    assign_ids,
    first_per_key,
    last_per_key,
    with_row_ids,
)
from tablekeeper.operators.skew import salted_join
from tablekeeper.plans.drafts import KEY_ROW_BYTES, TableDraft
from tablekeeper.plans.rewards.campaign import (
    TARGET_TABLES,
    CREATING_USER,
    EDITING_USER,
    LEDGER,
    LEDGER_HISTORY,
    LEDGER_MEMO_GRANTED,
    MEMO_GRANTED,
    PENDING,
    PROFILE_KEY,
    TRACKER,
    TargetTables,
    Campaign,
)
from tablekeeper.session import run_concurrently, materialize
from tablekeeper.sources.schemas import get_column_names, get_schema
from tablekeeper.sources.store import Snapshot, TableStore


class LedgerState(NamedTuple):
    """Ledger state needed for granting: customers with a ``pending`` award and the ``highest`` transaction number."""

    pending: DataFrame
    highest: int

    @classmethod
    def read(cls, snapshot: Snapshot, campaign: Campaign) -> LedgerState:
        """Compute both fields in a single scan. ``highest`` includes archived rows and is 0 for an empty ledger.

        All rows except pending awards share a null group key, which partial aggregation reduces to one value per task.
        """
        pending_customer = when(
            campaign.is_pending_award(), col("customer_number")
        ).alias("customer_number")
        entries = snapshot.read(LEDGER).select(pending_customer, "transaction_number")
        if snapshot.has(LEDGER_HISTORY):
            entries = union_all(
                entries, snapshot.read(LEDGER_HISTORY).select("transaction_number")
            )
        max_per_customer = materialize(
            entries.groupBy("customer_number").agg(
                F.max("transaction_number").alias("number")
            )
        )
        max_row = max_per_customer.select("number").orderBy(desc("number")).first()
        return cls(
            max_per_customer.select("customer_number").dropna(),
            max_row.number if max_row else 0,
        )


def select_awards_to_grant(
    tracker: DataFrame, pending_customers: DataFrame
) -> DataFrame:
    """Return the first ungranted tracker row per customer, excluding the distinct ``pending_customers``."""
    sort_order = nulls_last("qualify_invoice_number", *get_column_names(TRACKER))
    first_ungranted = first_per_key(
        tracker.filter(isnull("point_status")), ["customer_number"], sort_order
    )
    return first_ungranted.join(pending_customers, "customer_number", "left_anti")


def plan_grants(
    tracker: DataFrame, ledger: LedgerState, campaign: Campaign, as_of: datetime
) -> NumberedRows:
    """Build pending ledger rows for :func:`select_awards_to_grant`, each with its ``row_id`` and the next transaction number."""
    awards = select_awards_to_grant(tracker, ledger.pending)
    numbered_awards = assign_ids(
        awards, ["customer_number"], "transaction_number", start=ledger.highest + 1
    )
    constants = {
        "account_id": campaign.account_id,
        "init_points": campaign.points,
        "left_points": campaign.points,
        "item_number": "",
        "combo_id": 0,
        "qty": 0,
        "steps": 0,
        "status": PENDING,
        "event_type": campaign.event_type,
        "country_code": campaign.country,
        "company_code": campaign.company_code,
        "memo": LEDGER_MEMO_GRANTED,
    }
    entries = numbered_awards.rows.withColumns(
        {
            **{name: lit(value) for name, value in constants.items()},
            "so_date": timestamp_literal(as_of),
            "invoice_number": col("qualify_invoice_number"),
            "invoice_date": truncate_to_day("invoice_date"),
            "activate_date": days_after("invoice_date", campaign.activate_days),
            "expire_date": days_after("invoice_date", campaign.expire_days),
            **insert_audit_columns(CREATING_USER, as_of),
            **update_audit_columns(EDITING_USER, as_of),
        }
    )
    return NumberedRows(
        conform_to_schema(entries, get_schema(LEDGER).add("row_id", "long")),
        numbered_awards.count,
    )


def add_pending(
    profiles: DataFrame,
    amounts: DataFrame,
    campaign: Campaign,
    as_of: datetime,
    size: int | None = None,
) -> DataFrame:
    """Upsert profiles by customer and country, adding ``granted_points`` to the pending balance.

    ``size`` is an optional upper bound on the size of ``amounts`` in bytes.
    """
    return upsert(
        profiles,
        amounts,
        PROFILE_KEY,
        {
            "pending_points": null_to_zero("pending_points") + col("granted_points"),
            **update_audit_columns(EDITING_USER, as_of),
        },
        on_insert={
            "company_code": lit(campaign.company_code),
            **insert_audit_columns(CREATING_USER, as_of),
        },
        size=size,
    )


def granted_points(grants: DataFrame) -> DataFrame:
    """Return the profile key and the points to credit for each grant."""
    return grants.select(*PROFILE_KEY, col("init_points").alias("granted_points"))


def _credit_profiles(
    profiles: TableDraft, grants: NumberedRows, campaign: Campaign, as_of: datetime
) -> TableDraft:
    amounts = granted_points(grants.rows)
    credit_points = partial(
        add_pending,
        amounts=amounts,
        campaign=campaign,
        as_of=as_of,
        size=grants.count * KEY_ROW_BYTES,
    )
    return profiles.edit(amounts.select(*PROFILE_KEY), grants.count, credit_points)


def _mark_pending(
    tracker: DataFrame, links: DataFrame, condition: Column | None = None
) -> DataFrame:
    assignments = {
        "point_status": lit(PENDING),
        "active_date": col("activate_date"),
        "point_trans_no": col("transaction_number"),
        "memo": lit(MEMO_GRANTED),
    }
    links = links.select("row_id", "transaction_number", "activate_date")
    return update_by_key(tracker, links, ["row_id"], assignments, condition).drop(
        "transaction_number", "activate_date"
    )


def apply_grants(
    targets: TargetTables, grants: NumberedRows, campaign: Campaign, as_of: datetime
) -> TargetTables:
    """Apply grants to the target tables, adding a ``changed`` flag to the tracker and ``action`` to the profiles.

    Awards from other countries are still posted to the ledger and profiles, but their tracker rows stay ungranted.
    """
    links = broadcast_if_few(grants.rows, grants.count, KEY_ROW_BYTES)
    return targets._replace(
        tracker=_mark_pending(
            targets.tracker, links, campaign.in_country()
        ).withColumnRenamed("updated", "changed"),
        ledger=targets.ledger.append(grants.rows.drop("row_id")),
        profiles=_credit_profiles(targets.profiles, grants, campaign, as_of),
        marked=targets.marked + grants.count,
    )


def run_grant(
    store: TableStore, campaign: Campaign, as_of: datetime
) -> tuple[DataFrame, TargetTables]:
    """Grant outstanding awards and publish the target tables. Return the new ledger rows and the updated tables."""
    with store.change("rewards grant") as txn:
        txn.check(*TARGET_TABLES)
        open_targets = partial(TargetTables.open, txn, isnull("point_status"))
        targets, ledger = run_concurrently(
            store.spark, open_targets, partial(LedgerState.read, txn, campaign)
        )
        targets = apply_grants(
            targets,
            plan_grants(targets.tracker, ledger, campaign, as_of),
            campaign,
            as_of,
        )
        targets.write(txn)
    return txn.written(LEDGER), targets


def loose_grants(
    tracker: DataFrame, ledger: DataFrame, campaign: Campaign
) -> DataFrame:
    """Return the latest orphaned pending grant per customer and invoice, joined to its ungranted tracker row."""
    join_key = ["customer_number", "invoice_number"]
    tracker_links = tracker.withColumnRenamed("point_trans_no", "transaction_number")
    pending_grants = ledger.filter(campaign.is_pending_award()).select(
        *join_key, "transaction_number", "activate_date"
    )
    orphaned_grants = find_missing_rows(
        pending_grants, tracker_links, ["customer_number", "transaction_number"]
    )
    latest_grants = last_per_key(
        orphaned_grants,
        join_key,
        ["transaction_number"],
        count("*").alias("loose_grants"),
    )
    awards = first_per_key(
        tracker.filter(campaign.in_country()).withColumn(
            "invoice_number", col("qualify_invoice_number")
        ),
        join_key,
        nulls_last(*get_column_names(TRACKER)),
        count("*").alias("blank_rows"),
        count("point_status").alias("marked_rows"),
    )
    return latest_grants.join(
        awards.filter(col("marked_rows") == 0).select(
            *join_key, "row_id", "blank_rows"
        ),
        join_key,
    )


def run_grant_repair(store: TableStore, campaign: Campaign) -> DataFrame:
    """Link each orphaned grant to one ungranted tracker row and return the links. The ledger and balances are unchanged.

    Only tracker files containing a row for a relinked customer and invoice are rewritten.
    """
    with store.change("rewards grant repair") as txn:
        txn.check(TRACKER, LEDGER)
        tracker = TableDraft.of(txn, TRACKER)
        is_ungranted = isnull("point_status")
        ungranted = with_row_ids(tracker.stored.filter(is_ungranted))
        awards = union_all(ungranted, tracker.stored.filter(~is_ungranted))
        links = materialize(loose_grants(awards, txn.read(LEDGER), campaign))
        # A grant is relinked only if every award with this key is ungranted.
        invoice_column = col("invoice_number").alias("qualify_invoice_number")
        keys = links.select(
            "customer_number",
            invoice_column,
            lit(campaign.country).alias("country_code"),
        )
        relinked = _mark_pending(
            salted_join(ungranted, keys, keys.columns, "left_semi"), links
        )
        tracker.exchange(keys, relinked).write(txn)
    return links.drop("row_id").withColumnsRenamed(
        {"transaction_number": "point_trans_no", "activate_date": "active_date"}
    )
