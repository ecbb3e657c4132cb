"""Streaming queries that process the sign-up bonus without waiting for the daily batch job."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    collect_set,
    count,
    date_sub,
    explode,
    inline,
    isnull,
    least,
    sequence,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from tablekeeper.functions.columns import sum_money, null_to_zero
from tablekeeper.operators.joins import flag_matches
from tablekeeper.operators.running import with_running_measures, sum_before
from tablekeeper.operators.skew import (
    Skew,
    is_broadcastable,
    measure_join_skew,
    measure_skew,
)
from tablekeeper.operators.temporal import join_events_until_total
from tablekeeper.plans.invoices.loading import find_new_invoices
from tablekeeper.plans.invoices.purchases import deduplicate_invoices
from tablekeeper.plans.merchants.contacts import Contacts
from tablekeeper.plans.merchants.spend import compute_daily_spend
from tablekeeper.plans.rewards.campaign import (
    LEDGER,
    PROFILE_KEY,
    PROFILES,
    TRACKER,
    Campaign,
    get_merchant_start_times,
)
from tablekeeper.plans.rewards.grant import (
    LedgerState,
    add_pending,
    granted_points,
    plan_grants,
)
from tablekeeper.plans.rewards.performance import filter_invoices_in_range, window_end
from tablekeeper.session import cached_on_disk, materialize
from tablekeeper.sources.store import Transaction, Snapshot, TableStore
from tablekeeper.streaming.feeds import Feed, start

WINDOWS = "merchant_spend_windows"
COUNTED = "merchant_spend_invoices"
AWARDS = "merchant_awards"
PROGRESS = "merchant_award_progress"
DECISIONS = "grant_decisions"
PENDING_GRANTS = "pending_grants"
_WINDOW_KEY = ["merchant_id", "window_start"]


def start_spend_windows(
    store: TableStore, invoices: Feed, campaign: Campaign = Campaign()
) -> StreamingQuery:
    """Maintain ``merchant_spend_windows``: each merchant's spend in every sliding window used by the award rule.

    A credit note can bring a window back below the threshold, so all are stored with an ``over_threshold`` flag.
    """
    contacts = Contacts(store.read("contacts"))

    def upsert_windows(windows: DataFrame, txn: Transaction) -> None:
        txn.upsert(
            WINDOWS,
            windows.withColumn("over_threshold", col("spend") > campaign.threshold),
            _WINDOW_KEY,
        )

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        with cached_on_disk(deduplicate_invoices(batch_df).dropna()) as deduped_df:
            txn.append(COUNTED, find_new_invoices(deduped_df, txn, COUNTED))
            new_invoices = txn.written(COUNTED)
        windows = _sum_spend_by_window(
            compute_daily_spend(contacts, new_invoices, copies=False),
            campaign.invoice_days,
        )
        if txn.has(WINDOWS):
            with cached_on_disk(windows):
                upsert_windows(_add_stored_totals(windows, txn.read(WINDOWS)), txn)
                txn.wait()
        else:
            upsert_windows(windows, txn)

    return start(
        store, WINDOWS, invoices, invoices.rows(store.spark, "invoices"), process_batch
    )


def _sum_spend_by_window(daily_spend: DataFrame, lookback_days: int) -> DataFrame:
    """Sum daily spend per sliding window. A day falls in every window starting 0 to ``lookback_days`` days earlier."""
    window_starts = sequence(date_sub("invoice_day", lookback_days), "invoice_day")
    return (
        daily_spend.withColumn("window_start", explode(window_starts))
        .groupBy(*_WINDOW_KEY)
        .agg(
            sum_money(F.sum("spend")).alias("spend"),
            F.sum("invoices").alias("invoices"),
            F.min("first_invoice").alias("first_invoice"),
        )
    )


def _add_stored_totals(windows: DataFrame, stored_totals: DataFrame) -> DataFrame:
    """Add the matching ``stored_totals`` to each of a batch's ``windows``."""
    keys = windows.select(*_WINDOW_KEY)
    (window_starts,) = windows.agg(collect_set("window_start")).first()
    stored_totals = stored_totals.filter(col("window_start").isin(window_starts))
    if is_broadcastable(keys):
        # An outer join cannot broadcast its preserved side, so pre-filter with a semi join that needs no shuffle.
        stored_totals = stored_totals.join(keys, _WINDOW_KEY, "left_semi")
    return (
        windows.alias("new")
        .join(stored_totals.alias("old"), _WINDOW_KEY, "left")
        .select(
            *_WINDOW_KEY,
            sum_money(col("new.spend") + null_to_zero("old.spend")).alias("spend"),
            (col("new.invoices") + null_to_zero("old.invoices")).alias("invoices"),
            least("new.first_invoice", "old.first_invoice").alias("first_invoice"),
        )
    )


def start_qualification(
    store: TableStore, invoices: Feed, campaign: Campaign = Campaign()
) -> StreamingQuery:
    """Maintain ``merchant_awards``: the invoice at which each enrolled merchant's running spend exceeds the threshold.

    A late invoice can only move that point earlier, so a merchant's state needs only the invoices up to it.
    Their count is bounded by the threshold in cents, plus one.
    """
    customers, memberships, contacts = store.snapshot().read_all(
        "customers", "memberships", "contacts"
    )
    end_time = window_end("since", campaign.enrolment_days)
    with Contacts(contacts).read_once() as contacts:
        start_times = get_merchant_start_times(
            customers, memberships, contacts, campaign
        )
        windows = materialize(
            contacts.to_customers(start_times).withColumn("until", end_time)
        )
    window_skew = measure_join_skew(windows, "customer_number")

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        prev_progress = txn.read(PROGRESS) if txn.has(PROGRESS) else None
        with cached_on_disk(deduplicate_invoices(batch_df)) as deduped_df:
            progress = materialize(
                _compute_threshold_progress(
                    deduped_df, windows, window_skew, prev_progress, campaign.threshold
                )
            )
        qualified_df = progress.filter(col("spend") > campaign.threshold).withColumn(
            "last", array_max("counted")
        )
        invoice_cols = (
            f"last.{name}"
            for name in ("invoice_number", "customer_number", "invoice_date")
        )
        txn.upsert(PROGRESS, progress, ["merchant_id"])
        txn.upsert(
            AWARDS,
            qualified_df.select("merchant_id", *invoice_cols, "spend"),
            ["merchant_id"],
        )

    in_range_df = filter_invoices_in_range(
        invoices.rows(store.spark, "invoices"), campaign, campaign.enrolment_days
    )
    return start(
        store,
        AWARDS,
        invoices,
        in_range_df.filter(col("invoice_amount") > 0),
        process_batch,
    )


def _compute_threshold_progress(
    invoices: DataFrame,
    windows: DataFrame,
    window_skew: Skew,
    prev_progress: DataFrame | None,
    threshold: Decimal,
) -> DataFrame:
    """For each merchant with new invoices, return those ``counted`` until the threshold is exceeded, and their ``spend``."""
    customer_col = "customer_number"
    amount_col = "invoice_amount"
    order_cols = ["invoice_date", "invoice_number"]
    invoice_cols = [*order_cols, customer_col, amount_col]
    customer_skew = measure_join_skew(invoices, customer_col)
    counted_df = join_events_until_total(
        windows,
        invoices,
        customer_col,
        order_cols,
        amount_col,
        threshold,
        customer_skew,
        window_skew,
    )
    counted_df = materialize(counted_df.select("merchant_id", *invoice_cols))
    merchant_skew = measure_skew(counted_df, "merchant_id")
    if prev_progress is not None:
        affected_df = prev_progress.join(
            counted_df.select("merchant_id").distinct(), "merchant_id", "left_semi"
        )
        counted_df = counted_df.unionByName(
            affected_df.select("merchant_id", inline("counted"))
        ).distinct()
    return (
        with_running_measures(
            counted_df,
            ["merchant_id"],
            order_cols,
            {"before": sum_before(amount_col)},
            merchant_skew,
        )
        .filter(col("before") <= threshold)
        .groupBy("merchant_id")
        .agg(
            collect_list(struct(*invoice_cols)).alias("counted"),
            sum_money(F.sum(amount_col)).alias("spend"),
        )
    )


def start_granting(
    store: TableStore,
    awards: Feed,
    campaign: Campaign = Campaign(),
    clock: Callable[[], datetime] = datetime.now,
) -> StreamingQuery:
    """Grant pending points for incoming tracker rows, once per customer. ``clock`` supplies each batch's timestamp.

    The ledger and profiles are updated atomically, and ``grant_decisions`` logs each batch's decision per customer.
    The stream tracks the highest transaction number and ``pending_grants`` itself, so it reads the ledger only on
    the first batch and after another job has written to it.
    """

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        as_of, profiles = clock(), txn.read(PROFILES)
        grants = _append_grants_to_ledger(batch_df, txn, campaign, as_of)
        updated_profiles = add_pending(
            profiles.join(grants, PROFILE_KEY, "left_semi"),
            granted_points(grants),
            campaign,
            as_of,
        )
        txn.upsert(PROFILES, updated_profiles.select(*profiles.columns), PROFILE_KEY)
        txn.append(
            DECISIONS,
            flag_matches(
                batch_df.select("customer_number").distinct(),
                grants,
                "customer_number",
                "granted",
            ),
        )

    return start(
        store,
        "granting",
        awards,
        awards.rows(store.spark, TRACKER).filter(isnull("point_status")),
        process_batch,
    )


def _append_grants_to_ledger(
    batch_df: DataFrame, txn: Transaction, campaign: Campaign, as_of: datetime
) -> DataFrame:
    """Append a batch's grants to the ledger and return the appended rows."""
    progress = txn.marks.get(PENDING_GRANTS, {})
    if progress.get("last_part") == txn.parts(LEDGER)[-1].folder:
        max_transaction_number = progress["highest"]
        pending_parts = txn.parts(PENDING_GRANTS)
    else:
        ledger_state = LedgerState.read(txn, campaign)
        max_transaction_number = ledger_state.highest
        pending_parts = [txn.store.stage(PENDING_GRANTS, ledger_state.pending)]
    entries = plan_grants(
        batch_df,
        LedgerState(txn.store.scan(*pending_parts), max_transaction_number),
        campaign,
        as_of,
    )
    staged_part = txn.store.stage(LEDGER, entries.rows.drop("row_id"))
    txn.append(LEDGER, staged_part)
    txn.replace(
        PENDING_GRANTS, *pending_parts, staged_part.only(pending_parts[0].schema)
    )
    txn.marks[PENDING_GRANTS] = {
        "last_part": staged_part.folder,
        "highest": max_transaction_number + entries.count,
    }
    return txn.store.scan(staged_part)


def build_grant_report(
    snapshot: Snapshot, campaign: Campaign = Campaign()
) -> DataFrame:
    """Return the grant outcome and current pending awards and points for each customer the granting stream processed."""
    decisions, ledger, profiles = snapshot.read_all(DECISIONS, LEDGER, PROFILES)
    pending_counts = (
        ledger.filter(campaign.is_pending_award())
        .groupBy("customer_number")
        .agg(count("*").alias("pending_awards"))
    )
    return (
        decisions.groupBy("customer_number")
        .agg(F.max("granted").alias("granted"))
        .join(pending_counts, "customer_number", "left")
        .fillna(0, "pending_awards")
        .join(
            profiles.filter(campaign.in_country()).select(
                "customer_number", "pending_points"
            ),
            "customer_number",
            "left",
        )
    )
