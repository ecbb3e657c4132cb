"""Daily campaign job: qualify merchants, grant points, then settle due awards.

The job has two phases. The first writes the awards to process and the new ledger rows to staging tables. The second
publishes the tracker, ledger and profiles in one commit. A run interrupted between phases resumes from staging.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, monotonically_increasing_id

from tablekeeper.operators.joins import broadcast_if_few, union_all
from tablekeeper.operators.mutations import append_rows
from tablekeeper.operators.ranking import NumberedRows
from tablekeeper.plans.rewards.campaign import (
    TARGET_TABLES,
    LEDGER,
    PENDING,
    SOURCE_TABLES,
    TRACKER,
    TargetTables,
    Campaign,
)
from tablekeeper.plans.rewards.grant import LedgerState, apply_grants, plan_grants
from tablekeeper.plans.rewards.inputs import RunInputs
from tablekeeper.plans.rewards.qualify import qualify, tracker_rows
from tablekeeper.plans.rewards.settle import is_due, settle
from tablekeeper.session import run_concurrently, materialize
from tablekeeper.sources.store import Snapshot, TableStore

COMPLETED_DAYS = "rewards_finished_days"
_AWARDS = "rewards_run_awards"
_GRANTS = "rewards_run_grants"


class DailyRun(NamedTuple):
    """The output of a daily run: new tracker rows, new ledger rows and settlement results (``turns``)."""

    qualified: DataFrame
    granted: DataFrame
    turns: DataFrame


def get_completed_days(tables: Snapshot) -> list[str]:
    """Return the ISO 8601 dates of all published runs."""
    return tables.marks.get(COMPLETED_DAYS, [])


def prepare_day(
    store: TableStore,
    campaign: Campaign,
    as_of: datetime,
    inputs: RunInputs | None = None,
) -> None:
    """Qualify the day's merchants and stage the awards and new ledger rows, leaving the target tables unchanged."""
    with store.change(f"rewards run of {as_of.date()}") as txn:
        txn.check(*SOURCE_TABLES, *TARGET_TABLES)
        tracker = txn.read(TRACKER)
        qualify_merchants = partial(
            qualify, RunInputs.of(txn, inputs).shop, tracker, campaign, as_of
        )
        qualified, ledger = run_concurrently(
            store.spark, qualify_merchants, partial(LedgerState.read, txn, campaign)
        )
        new_awards = tracker_rows(qualified, campaign, as_of)
        open_awards = _find_open_awards(tracker, ledger, as_of).withColumn(
            "is_new", lit(False)
        )
        staged_awards = append_rows(
            open_awards, new_awards.withColumn("is_new", lit(True))
        )
        txn.replace(
            _AWARDS, staged_awards.withColumn("row_id", monotonically_increasing_id())
        )
        grants = plan_grants(txn.written(_AWARDS), ledger, campaign, as_of)
        txn.replace(_GRANTS, grants.rows)
        txn.marks |= {
            "rewards_prepared": _build_run_fingerprint(txn, campaign, as_of),
            _GRANTS: grants.count,
        }


def run_daily(
    store: TableStore,
    campaign: Campaign,
    as_of: datetime,
    inputs: RunInputs | None = None,
) -> DailyRun | None:
    """Run or resume the job for the ``as_of`` date. If that date is already complete, do nothing and return None.

    ``inputs`` can be reused across consecutive days. Ledger rows for awards due later are written to separate
    files, so that subsequent runs rewrite only those files.
    """
    snapshot = store.snapshot()
    if as_of.date().isoformat() in get_completed_days(snapshot):
        return None
    if not _is_prepared(snapshot, campaign, as_of):
        prepare_day(store, campaign, as_of, inputs)
    with store.change(f"rewards run of {as_of.date()}") as txn:
        if not _is_prepared(txn, campaign, as_of):
            raise RuntimeError(
                "another job has changed the tables since the grants were planned"
            )
        staged_awards, grants = txn.read_all(_AWARDS, _GRANTS)
        targets = TargetTables.open(txn, _is_ungranted_or_due(as_of), staged_awards)
        targets = apply_grants(
            targets, NumberedRows(grants, txn.marks[_GRANTS]), campaign, as_of
        )
        ledger = targets.ledger.expect(
            _find_transactions_due_later(txn.read(TRACKER), as_of)
        )
        targets, inputs = targets._replace(
            tracker=materialize(targets.tracker), ledger=ledger
        ), RunInputs.of(txn, inputs)
        settlement = settle(
            targets, inputs.memberships, inputs.invoices, campaign, as_of
        )
        settlement.write(txn)
        txn.marks[COMPLETED_DAYS] = [*get_completed_days(txn), as_of.date().isoformat()]
    return DailyRun(staged_awards.filter("is_new"), grants, settlement.turns)


def _is_ungranted_or_due(as_of: datetime) -> Column:
    return isnull("point_status") | is_due(as_of)


def _find_open_awards(
    tracker: DataFrame, ledger: LedgerState, as_of: datetime
) -> DataFrame:
    """Return due awards, plus ungranted awards for customers with no pending award in the ledger."""
    pending_customers = broadcast_if_few(ledger.pending, ledger.pending.count())
    grantable = tracker.filter(isnull("point_status")).join(
        pending_customers, "customer_number", "left_anti"
    )
    return union_all(tracker.filter(is_due(as_of)), grantable)


def _find_transactions_due_later(tracker: DataFrame, as_of: datetime) -> DataFrame:
    is_due_later = (col("point_status") == PENDING) & (
        col("active_date") > as_of.date()
    )
    return tracker.filter(is_due_later).selectExpr(
        "point_trans_no AS transaction_number"
    )


def _build_run_fingerprint(
    tables: Snapshot, campaign: Campaign, as_of: datetime
) -> dict:
    input_folders = [
        part.folder
        for table in (*SOURCE_TABLES, TRACKER, LEDGER)
        for part in tables.parts(table)
    ]
    return {
        "campaign": repr(campaign),
        "as_of": as_of.isoformat(),
        "folders": input_folders,
    }


def _is_prepared(tables: Snapshot, campaign: Campaign, as_of: datetime) -> bool:
    """Return whether the staging tables were built for this run and their inputs have not changed since."""
    return _GRANTS in tables.marks and tables.marks[
        "rewards_prepared"
    ] == _build_run_fingerprint(tables, campaign, as_of)
