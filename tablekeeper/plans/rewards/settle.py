"""Activate or revoke pending points on their due date.

A customer's due awards are settled sequentially, and each step (a ``turn``) depends on the preceding ones. No loop is
needed: the state at each step is derived from running counts and sums over the preceding rows.
"""

from __future__ import annotations

from datetime import datetime, time, timedelta
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    isnotnull,
    least,
    lit,
    repeat,
    when,
)

from tablekeeper.functions.columns import (
    nulls_last,
    null_to_zero,
    positive_part,
    sort_key,
)
from tablekeeper.functions.dates import at_time
from tablekeeper.functions.text import append_memo, compose_message
from tablekeeper.operators.joins import broadcast_if_few
from tablekeeper.operators.mutations import update_audit_columns, update_by_key
from tablekeeper.operators.running import with_running_measures, sum_before
from tablekeeper.operators.skew import Skew, is_broadcastable, measure_skew, salted_join
from tablekeeper.plans.rewards import campaign as terms
from tablekeeper.plans.rewards.campaign import (
    ACTIVE,
    TARGET_TABLES,
    FAILED,
    PENDING,
    TRACKER,
    TargetTables,
    Campaign,
)
from tablekeeper.plans.rewards.eligibility import (
    compute_active_balances,
    with_eligibility,
    with_eligibility_when_due,
)
from tablekeeper.session import materialize
from tablekeeper.sources.schemas import get_column_names
from tablekeeper.sources.store import Transaction, Snapshot, TableStore

SettlementScope = Literal["due", "activate", "revoke", "overdue"]
_SETTLEMENT_ORDER = ["active_date", "rank", "row_id"]
_SETTLEMENT_ROW_BYTES = 200


class Settlement(NamedTuple):
    """One row per settled award (``turns``) and the updated tables (``books``). ``applied`` counts updates per profile."""

    turns: DataFrame
    books: TargetTables

    def write(self, txn: Transaction) -> None:
        """Write the target tables and append awards with a failed ledger or profile update to ``settlement_misses``."""
        failed_updates = self.turns.filter(
            ~(col("ledger_updated") & col("profile_updated"))
        )
        txn.append("settlement_misses", failed_updates.drop("row_id", "revoked_before"))
        self.books.write(txn)


def is_due(as_of: datetime, overdue: bool = False) -> Column:
    """Return a predicate for pending tracker rows due on the ``as_of`` date, or before it if ``overdue`` is set."""
    due_date = col("active_date")
    return (col("point_status") == PENDING) & (
        due_date < as_of.date() if overdue else due_date == as_of.date()
    )


def settle(
    targets: TargetTables,
    memberships: DataFrame,
    invoices: DataFrame,
    campaign: Campaign,
    as_of: datetime,
    scope: SettlementScope = "due",
) -> Settlement:
    """Activate due awards for customers who are still eligible and revoke the rest.

    ``scope`` selects all awards due today, only today's activations or revocations, or awards left overdue by
    missed runs. Eligibility for an overdue award is evaluated on its due date, at the run's time of day.

    Large tables are first filtered to customers with a due award, so only their rows are shuffled.
    ``targets.tracker`` is read several times and should be materialized.
    """
    due_awards = targets.tracker.filter(is_due(as_of, overdue=scope == "overdue"))
    due_count = due_awards.count()
    customers = broadcast_if_few(
        due_awards.select("customer_number").distinct(), due_count
    )
    memberships, invoices, ledger, profiles = (
        df.join(customers, "customer_number", "left_semi")
        for df in (
            memberships,
            invoices,
            targets.ledger.rows(),
            targets.profiles.rows(),
        )
    )
    if not is_broadcastable(targets.ledger.stored):
        # Materialize so that balances and entries share a single ledger scan.
        required_columns = (
            "customer_number",
            "country_code",
            "transaction_number",
            "status",
            "left_points",
        )
        ledger = materialize(ledger.select(*required_columns))
    due_dates = due_awards.select("customer_number", "active_date").distinct()
    if scope == "overdue":
        due_dates = with_eligibility_when_due(
            due_dates, memberships, invoices, campaign, as_of.time()
        )
    else:
        due_dates = with_eligibility(due_dates, memberships, invoices, campaign, as_of)
    if scope in ("activate", "revoke"):
        due_dates = due_dates.filter(col("eligible") == (scope == "activate"))

    skew = measure_skew(due_awards, "customer_number", due_count)
    turns = _with_stored_state(
        due_awards, due_dates, ledger, profiles, campaign, as_of.time(), skew
    )
    for transform in (_with_ledger_outcome, _with_profile_outcome):
        turns = transform(materialize(turns) if skew else turns, campaign, skew)
    turns = materialize(_with_settlement_result(turns))
    outcomes = broadcast_if_few(turns, due_count, _SETTLEMENT_ROW_BYTES)
    ledger_keys = turns.filter("ledger_updated").selectExpr(
        "point_trans_no AS transaction_number"
    )
    profile_keys = turns.filter("profile_updated").select(
        "customer_number", lit(campaign.country).alias("country_code")
    )
    updated_targets = targets._replace(
        tracker=_update_tracker(targets.tracker, outcomes, campaign),
        ledger=targets.ledger.edit(
            ledger_keys, due_count, partial(_update_ledger, turns=outcomes)
        ),
        profiles=targets.profiles.edit(
            profile_keys,
            due_count,
            partial(_update_profiles, turns=outcomes, campaign=campaign),
        ),
        marked=targets.marked + due_count,
    )
    return Settlement(turns, updated_targets)


def settle_stored(
    snapshot: Snapshot,
    campaign: Campaign,
    as_of: datetime,
    scope: SettlementScope = "due",
) -> Settlement:
    """Run :func:`settle` on the stored awards without publishing the result."""
    targets = TargetTables.open(snapshot, is_due(as_of, overdue=scope == "overdue"))
    return settle(
        targets, *snapshot.read_all("memberships", "invoices"), campaign, as_of, scope
    )


def run_settlement(
    store: TableStore,
    campaign: Campaign,
    as_of: datetime,
    scope: SettlementScope = "due",
) -> Settlement:
    """Settle awards and publish the three target tables in one transaction."""
    with store.change("rewards settlement") as txn:
        txn.check(*TARGET_TABLES, "memberships", "invoices")
        settlement = settle_stored(txn, campaign, as_of, scope)
        settlement.write(txn)
    return settlement


def _with_stored_state(
    due_awards: DataFrame,
    due_dates: DataFrame,
    ledger: DataFrame,
    profiles: DataFrame,
    campaign: Campaign,
    clock: time,
    skew: Skew,
) -> DataFrame:
    """Join each due award to its pre-settlement ledger row, customer profile and balance."""
    profiles = profiles.filter(campaign.in_country()).selectExpr(
        "customer_number",
        "pending_points AS stored_pending",
        "active_points AS stored_active",
    )
    balances = compute_active_balances(ledger, campaign)
    accounts = due_dates.join(profiles, "customer_number", "left").join(
        balances, "customer_number", "left"
    )
    entries = ledger.filter(campaign.in_country()).select(
        "customer_number",
        col("transaction_number").alias("point_trans_no"),
        "status",
        positive_part("left_points").alias("unspent"),
    )
    rank = sort_key(*nulls_last("point_trans_no", *get_column_names(TRACKER)))
    turns = due_awards.select(
        "customer_number", "active_date", "point_trans_no", "row_id", rank.alias("rank")
    )
    turns = salted_join(turns, entries, ["point_trans_no", "customer_number"], "left")
    turns = salted_join(
        turns, accounts, ["customer_number", "active_date"], "inner", skew
    )
    return turns.withColumn("settled_at", at_time("active_date", clock))


def _with_ledger_outcome(turns: DataFrame, campaign: Campaign, skew: Skew) -> DataFrame:
    """Add each award's ``ledger_updated`` flag and the resulting change in the customer's spendable balance.

    A revocation zeroes the ledger row's remaining points in any status. An activation only updates a pending row.
    """
    eligible = col("eligible")
    running_counts = {
        "activated_before": sum_before(eligible.cast("int")),
        "revoked_before": sum_before((~eligible).cast("int")),
    }
    turns = with_running_measures(
        turns,
        ["customer_number", "point_trans_no"],
        _SETTLEMENT_ORDER,
        running_counts,
        skew,
    )
    status = when(
        (col("status") == PENDING) & (col("activated_before") > 0), ACTIVE
    ).otherwise(col("status"))
    unspent = when(col("revoked_before") == 0, col("unspent"))
    can_activate = eligible & status.eqNullSafe(PENDING)
    return turns.withColumns(
        {
            "ledger_updated": can_activate | (~eligible & isnotnull("unspent")),
            "balance_change": when(can_activate, unspent).when(
                ~eligible & (status == ACTIVE), -unspent
            ),
        }
    )


def _with_profile_outcome(
    turns: DataFrame, campaign: Campaign, skew: Skew
) -> DataFrame:
    """Add each award's sequence number, ``profile_updated`` flag and resulting balances.

    Each update deducts one bonus from the pending points, so updates succeed in order until too few points remain.
    A negative active balance blocks all activations, since nothing else in settlement can increase it.
    """
    eligible = col("eligible")
    is_candidate = ~eligible | (null_to_zero("stored_active") >= 0)
    running_totals = {
        "turns": sum_before(lit(1)),
        "asked": sum_before(is_candidate.cast("int")),
        "moved": sum_before("balance_change"),
    }
    turns = with_running_measures(
        turns, ["customer_number"], _SETTLEMENT_ORDER, running_totals, skew
    )
    max_updates = call_function(
        "div", positive_part("stored_pending"), lit(campaign.points)
    )
    update_count = least(col("asked") + is_candidate.cast("int"), max_updates)
    spendable = null_to_zero("active_balance") + col("moved") + campaign.points
    return turns.withColumns(
        {
            "turn": col("turns") + 1,
            "profile_updated": is_candidate & (col("asked") < max_updates),
            "pending_points": col("stored_pending") - update_count * campaign.points,
            "available_balance": when(eligible & col("ledger_updated"), spendable),
        }
    )


def _with_settlement_result(turns: DataFrame) -> DataFrame:
    def build_message(prefix: str, ledger_error: str, profile_error: str) -> Column:
        errors = when(~col("ledger_updated"), ledger_error), when(
            ~col("profile_updated"), profile_error
        )
        return compose_message(lit(prefix), *errors, width=terms.MESSAGE_WIDTH)

    activated = expr("eligible AND ledger_updated AND profile_updated")
    message = (
        when(activated, terms.MEMO_ACTIVATED)
        .when(
            col("eligible"),
            build_message(
                "", terms.MEMO_ACTIVATE_LEDGER_MISS, terms.MEMO_ACTIVATE_PROFILE_MISS
            ),
        )
        .otherwise(
            build_message(
                terms.MEMO_REVOKED,
                terms.MEMO_REVOKE_LEDGER_MISS,
                terms.MEMO_REVOKE_PROFILE_MISS,
            )
        )
    )
    return turns.select(
        *(
            "customer_number",
            "turn",
            "row_id",
            "active_date",
            "settled_at",
            "point_trans_no",
            "eligible",
        ),
        *("ledger_updated", "revoked_before", "available_balance"),
        *("profile_updated", "stored_pending", "stored_active", "pending_points"),
        when(activated, ACTIVE).otherwise(FAILED).alias("point_status"),
        message.alias("message"),
    )


def _update_tracker(
    tracker: DataFrame, turns: DataFrame, campaign: Campaign
) -> DataFrame:
    updates = turns.selectExpr(
        "row_id", "point_status AS verdict", "message", "settled_at"
    )
    assignments = {
        "point_status": col("verdict"),
        "memo": append_memo("memo", col("message")),
        **update_audit_columns(terms.EDITING_USER, col("settled_at")),
    }
    return update_by_key(
        tracker, updates, ["row_id"], assignments, campaign.in_country()
    )


def _update_ledger(ledger: DataFrame, turns: DataFrame) -> DataFrame:
    updates = (
        turns.filter("ledger_updated")
        .groupBy(col("point_trans_no").alias("transaction_number"))
        .agg(
            F.max("eligible").alias("activated"),
            F.max("available_balance").alias("spendable"),
            expr("count_if(NOT eligible) AS revocations"),
            expr("max(IF(eligible, revoked_before, 0)) AS revoked_first"),
            F.max("settled_at").alias("settled_at"),
        )
    )
    memo_suffix = concat_ws(
        "",
        repeat(lit(terms.MEMO_REVOKED), expr("int(revoked_first)")),
        when(col("activated"), terms.LEDGER_MEMO_ACTIVATED),
        repeat(lit(terms.MEMO_REVOKED), expr("int(revocations - revoked_first)")),
    )
    assignments = {
        "status": when(col("activated"), ACTIVE).otherwise(col("status")),
        "left_points": when(col("revocations") > 0, 0).otherwise(col("left_points")),
        "available_balance": coalesce("spendable", "available_balance"),
        "memo": append_memo("memo", memo_suffix),
        **update_audit_columns(terms.CAMPAIGN_USER, col("settled_at")),
    }
    return update_by_key(ledger, updates, ["transaction_number"], assignments)


def _update_profiles(
    profiles: DataFrame, turns: DataFrame, campaign: Campaign
) -> DataFrame:
    updates = (
        turns.filter("profile_updated")
        .groupBy("customer_number")
        .agg(
            count("*").alias("applied"),
            count_if("eligible").alias("activations"),
            expr("max(IF(eligible, settled_at, NULL)) AS activated_at"),
            F.max("settled_at").alias("settled_at"),
        )
        .withColumn("country_code", lit(campaign.country))
    )
    active_points = null_to_zero("active_points") + col("activations") * campaign.points
    expiry = col("activated_at") + lit(timedelta(days=campaign.profile_expire_days))
    assignments = {
        "pending_points": col("pending_points") - col("applied") * campaign.points,
        "active_points": when(col("activations") > 0, active_points).otherwise(
            col("active_points")
        ),
        "points_last_expire_date": coalesce(expiry, "points_last_expire_date"),
        **update_audit_columns(terms.EDITING_USER, col("settled_at")),
    }
    settled = update_by_key(
        profiles, updates, ["customer_number", "country_code"], assignments
    )
    return settled.withColumn("applied", null_to_zero("applied"))
