"""Run the daily job over a date range and report the outcomes per day and customer."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit

from tablekeeper.operators.joins import broadcast_if_few, union_all
from tablekeeper.operators.skew import is_broadcastable
from tablekeeper.plans.rewards.campaign import (
    ACTIVE,
    LEDGER,
    PROFILES,
    TRACKER,
    Campaign,
)
from tablekeeper.plans.rewards.daily import DailyRun, get_completed_days, run_daily
from tablekeeper.plans.rewards.inputs import RunInputs
from tablekeeper.session import run_in_background, materialize
from tablekeeper.sources.store import Snapshot, TableStore

_REPORT_SCHEMA = """
    run_date date, customer_number bigint, qualified bigint, granted boolean, invoice_number bigint, activate_date date,
    regranted boolean, revoked bigint, activated bigint, failed bigint, ungranted_rows bigint,
    pending_points bigint, active_points bigint"""


def run_days(
    store: TableStore, campaign: Campaign, start_date: date, end_date: date, clock: time
) -> DataFrame:
    """Run and publish each day from ``start_date`` to ``end_date`` inclusive, each reading the previous day's output.

    Returns one row per ``run_date`` and customer with an appended, granted or settled award. ``regranted`` flags a
    grant to a customer whose award was activated by an earlier run in this call, as happens with extra tracker rows.
    Days that are already complete are skipped and omitted from the report.
    """
    run_times = [
        datetime.combine(start_date + timedelta(offset), clock)
        for offset in range((end_date - start_date).days + 1)
    ]
    summary_futures, inputs = [], None
    for days_processed, as_of in enumerate(run_times, start=1):
        if run := run_daily(store, campaign, as_of, inputs):
            after = store.snapshot()
            summary_futures.append(
                run_in_background(
                    store.spark,
                    partial(
                        _summarise_daily_outcomes, run, after, campaign, as_of.date()
                    ),
                )
            )
            inputs = (inputs and inputs.after_run(after)) or _build_shared_inputs(
                after, campaign, run_times[days_processed:]
            )
    empty_report = store.spark.createDataFrame([], _REPORT_SCHEMA)
    if not summary_futures:
        return empty_report
    prior_runs_window = (
        Window.partitionBy("customer_number")
        .orderBy("run_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    regranted = col("granted") & F.max("bonus_activated").over(
        prior_runs_window
    ).eqNullSafe(True)
    return (
        union_all(*(future.result() for future in summary_futures))
        .withColumn("regranted", regranted)
        .select(*empty_report.columns)
    )


def _build_shared_inputs(
    snapshot: Snapshot, campaign: Campaign, run_times: list[datetime]
) -> RunInputs | None:
    """Prefilter the inputs for the remaining runs. Return None if too few runs or invoices justify the cost."""
    remaining_times = [
        as_of
        for as_of in run_times
        if as_of.date().isoformat() not in get_completed_days(snapshot)
    ]
    if len(remaining_times) < 2 or is_broadcastable(snapshot.read("invoices")):
        return None
    return RunInputs.since(snapshot, campaign, remaining_times[0])


def _summarise_daily_outcomes(
    run: DailyRun, after: Snapshot, campaign: Campaign, day: date
) -> DataFrame:
    """Summarise a run per customer, filtering to the affected customers first so that only their rows are shuffled."""
    affected_customers = union_all(*(df.select("customer_number") for df in run))
    affected_customers = broadcast_if_few(
        affected_customers.distinct(), affected_customers.count()
    )
    # All ledger rows activated by this run are in the last part it wrote.
    target_dfs = (
        after.read(TRACKER),
        after.store.scan(after.parts(LEDGER)[-1]),
        after.read(PROFILES),
    )
    tracker, ledger, profiles = (
        df.join(affected_customers, "customer_number", "left_semi") for df in target_dfs
    )
    # An award may reference a ledger row of another type, and activation may update the ledger but fail elsewhere.
    activated_keys = run.turns.filter("eligible AND ledger_updated").selectExpr(
        "point_trans_no AS transaction_number"
    )
    activated_awards = ledger.filter(campaign.is_award()).join(
        activated_keys, "transaction_number", "left_semi"
    )
    events = union_all(
        run.qualified.selectExpr("customer_number", "true AS appended"),
        run.granted.select(
            "customer_number", "transaction_number", "invoice_number", "activate_date"
        ),
        run.turns.select(
            "customer_number",
            "eligible",
            (col("point_status") == ACTIVE).alias("succeeded"),
        ),
        activated_awards.selectExpr("customer_number", "true AS bonus_activated"),
    )
    summary = events.groupBy("customer_number").agg(
        count("appended").alias("qualified"),
        (count("transaction_number") > 0).alias("granted"),
        *(
            F.max(name).alias(name)
            for name in ("invoice_number", "activate_date", "bonus_activated")
        ),
        expr("count_if(NOT eligible) AS revoked"),
        count_if("succeeded").alias("activated"),
        expr("count_if(eligible AND NOT succeeded) AS failed"),
    )
    ungranted = tracker.filter(isnull("point_status")).groupBy("customer_number")
    ungranted = ungranted.agg(count("*").alias("ungranted_rows"))
    balances = profiles.filter(campaign.in_country()).select(
        "customer_number", "pending_points", "active_points"
    )
    summary = summary.join(ungranted, "customer_number", "left").fillna(
        0, "ungranted_rows"
    )
    return materialize(
        summary.join(balances, "customer_number", "left").withColumn(
            "run_date", lit(day)
        )
    )
