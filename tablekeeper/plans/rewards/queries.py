"""Entry points for the rewards jobs and reports. Each reads its input tables from a folder."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tablekeeper.functions.columns import null_to_zero
from tablekeeper.plans import RUN_TIME
from tablekeeper.plans.points.upkeep import run_expiry
from tablekeeper.plans.rewards import audits, performance
from tablekeeper.plans.rewards.abuse import rank_awards_by_abuse_score
from tablekeeper.plans.rewards.campaign import (
    ACTIVE,
    TARGET_TABLES,
    FAILED,
    LEDGER,
    PENDING,
    PROFILE_KEY,
    PROFILES,
    TRACKER,
    Campaign,
    SourceTables,
)
from tablekeeper.plans.rewards.cleanup import run_duplicate_cleanup
from tablekeeper.plans.rewards.daily import prepare_day, run_daily
from tablekeeper.plans.rewards.days import run_days
from tablekeeper.plans.rewards.eligibility import build_eligibility_report
from tablekeeper.plans.rewards.feed import run_change_feed
from tablekeeper.plans.rewards.grant import run_grant, run_grant_repair
from tablekeeper.plans.rewards.qualify import (
    AWARD_COLUMNS,
    qualify_once_per_merchant,
    run_qualify,
)
from tablekeeper.plans.rewards.replay import run_replay
from tablekeeper.plans.rewards.reversal import run_reversal
from tablekeeper.plans.rewards.settle import run_settlement
from tablekeeper.plans.rewards.uplift import (
    PILOT_TABLES,
    estimate_pilot_uplift,
    estimate_spend_uplift,
)
from tablekeeper.plans.rewards.validation import run_validation
from tablekeeper.sources.store import TableStore
from tablekeeper.sources.tables import read_table, read_tables

DEFAULT_CAMPAIGN = Campaign()
_CREATED = ("in_date", "in_user")
_EDITED = ("last_edit_date", "last_edit_user")
_TURN = ("customer_number", "turn")
_HITS = ("ledger_updated", "profile_updated")
_VERDICT = ("point_status", "message")


def rewards_daily_run(
    spark: SparkSession,
    folder: str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Run the daily job (qualify merchants, grant pending points, settle due awards) and return the tracker."""
    store = TableStore.scratch(spark, folder)
    run_daily(store, campaign, as_of)
    return store.read(TRACKER).drop("entered_date", "enrolled_date", "so_number")


def rewards_multi_day_run(
    spark: SparkSession,
    folder: str,
    start_date: date = RUN_TIME.date(),
    end_date: date = RUN_TIME.date() + timedelta(6),
) -> DataFrame:
    """Summarize a range of daily runs (a week by default) per customer, including repeat grants after activation."""
    return run_days(
        TableStore.scratch(spark, folder),
        DEFAULT_CAMPAIGN,
        start_date,
        end_date,
        RUN_TIME.time(),
    )


def rewards_change_feed(
    spark: SparkSession,
    folder: str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Return the inserts, updates and deletes that a daily run applies to the tracker, ledger and profiles."""
    store = TableStore.scratch(spark, folder)
    snapshot_before = store.snapshot()
    run_daily(store, campaign, as_of)
    return run_change_feed(store, snapshot_before, store.snapshot())


def rewards_day_reversal(
    spark: SparkSession,
    folder: str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Simulate rolling back a daily run after the point expiry job has also run.

    Returns whether the reversal is on hold for each affected customer, along with their final balances.
    """
    store = TableStore.scratch(spark, folder)
    snapshot_before = store.snapshot()
    run_daily(store, campaign, as_of)
    run_change_feed(store, snapshot_before, store.snapshot())
    run_expiry(store, as_of)
    outcomes = run_reversal(store, as_of)
    profiles = store.read(PROFILES).filter(campaign.in_country())
    balances = profiles.select("customer_number", "pending_points", "active_points")
    return outcomes.join(balances, "customer_number", "left")


def rewards_run_resume(
    spark: SparkSession,
    folder: str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Simulate a run that fails after writing its ledger rows, is resumed, and is then rerun.

    Returns a summary of each tracked customer's final state in the tracker, ledger and profiles.
    """
    store = TableStore.scratch(spark, folder)
    prepare_day(store, campaign, as_of)
    for _ in ("restart", "repeat"):
        run_daily(TableStore(spark, store.root, folder), campaign, as_of)

    tracker, ledger, profiles = store.snapshot().read_all(*TARGET_TABLES)
    status_by_column = {
        "ungranted_rows": None,
        "pending_rows": PENDING,
        "active_rows": ACTIVE,
        "error_rows": FAILED,
    }
    awards = tracker.groupBy("customer_number").agg(
        count("*").alias("tracker_rows"),
        *(
            count_if(col("point_status").eqNullSafe(status)).alias(name)
            for name, status in status_by_column.items()
        ),
    )
    bonuses = ledger.filter(campaign.is_award()).groupBy("customer_number")
    bonuses = bonuses.agg(
        count("*").alias("courtesy_rows"), F.sum("left_points").alias("courtesy_points")
    )
    balances = profiles.filter(campaign.in_country()).select(
        "customer_number", "pending_points", "active_points"
    )
    return (
        awards.join(bonuses, "customer_number", "left")
        .fillna(0)
        .join(balances, "customer_number", "left")
    )


def rewards_qualify(
    spark: SparkSession,
    folder: str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Return the tracker rows appended by today's qualification phase."""
    return run_qualify(TableStore.scratch(spark, folder), campaign, as_of).select(
        *AWARD_COLUMNS
    )


def rewards_qualify_one_per_merchant(
    spark: SparkSession,
    folder: str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Return today's awards using deduplicated invoices, with at most one award per merchant."""
    return qualify_once_per_merchant(
        SourceTables.read(spark, folder),
        read_table(spark, folder, TRACKER),
        campaign,
        as_of,
    )


def rewards_grant(
    spark: SparkSession,
    folder: str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Return the ledger rows appended by the grant phase."""
    entries, _ = run_grant(TableStore.scratch(spark, folder), campaign, as_of)
    return entries.select(
        *(
            "customer_number",
            "transaction_number",
            "account_id",
            "init_points",
            "left_points",
            "status",
            "event_type",
        ),
        *(
            "country_code",
            "company_code",
            "memo",
            "invoice_number",
            "so_number",
            "invoice_date",
        ),
        *("activate_date", "expire_date", *_CREATED),
    )


def rewards_grant_tracker(
    spark: SparkSession,
    folder: str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Return the tracker after the grant phase, with changed rows flagged."""
    _, target_tables = run_grant(TableStore.scratch(spark, folder), campaign, as_of)
    return (
        target_tables.whole_tracker()
        .fillna(False, "changed")
        .select(
            *(
                "customer_number",
                "merchant_id",
                "qualify_invoice_number",
                "country_code",
            ),
            *("point_status", "active_date", "point_trans_no", "memo", "changed"),
        )
    )


def rewards_grant_profile_upsert(
    spark: SparkSession,
    folder: str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Return the profiles after the grant phase, with the upsert action for each row."""
    _, target_tables = run_grant(TableStore.scratch(spark, folder), campaign, as_of)
    return target_tables.profiles.rows().select(
        *PROFILE_KEY,
        "company_code",
        "pending_points",
        "active_points",
        *_CREATED,
        *_EDITED,
        "action",
    )


def rewards_grant_repair(
    spark: SparkSession, folder: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Relink awards that an interrupted run wrote to the ledger without updating the tracker."""
    return run_grant_repair(TableStore.scratch(spark, folder), campaign)


def rewards_revoke(
    spark: SparkSession,
    folder: str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Revoke points due today for customers who are no longer eligible, returning one row per award."""
    settled_awards = run_settlement(
        TableStore.scratch(spark, folder), campaign, as_of, "revoke"
    ).turns
    return settled_awards.select(
        *_TURN, "point_trans_no", *_HITS, "pending_points", *_VERDICT
    )


def rewards_activate(
    spark: SparkSession,
    folder: str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Activate points due today for customers who are still eligible, returning one row per award."""
    settled_awards = run_settlement(
        TableStore.scratch(spark, folder), campaign, as_of, "activate"
    ).turns
    # This mode has no revocations, so all points deducted from the pending balance move to the active balance.
    activated_points = col("stored_pending") - col("pending_points")
    active_points = when(
        activated_points > 0, null_to_zero("stored_active") + activated_points
    ).otherwise(col("stored_active"))
    return settled_awards.select(
        *_TURN,
        "point_trans_no",
        "available_balance",
        "pending_points",
        active_points.alias("active_points"),
        *_VERDICT,
    )


def rewards_settle_ledger(
    spark: SparkSession,
    folder: str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Return the ledger after today's activations and revocations."""
    store = TableStore.scratch(spark, folder)
    run_settlement(store, campaign, as_of)
    return store.read(LEDGER).select(
        "transaction_number",
        "customer_number",
        "status",
        "left_points",
        "available_balance",
        "memo",
        *_EDITED,
    )


def rewards_settle_profiles(
    spark: SparkSession,
    folder: str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Return the profiles after today's activations and revocations, with the number of awards applied to each."""
    profiles = run_settlement(
        TableStore.scratch(spark, folder), campaign, as_of
    ).books.profiles.rows()
    return profiles.select(
        *PROFILE_KEY,
        "pending_points",
        "active_points",
        "points_last_expire_date",
        *_EDITED,
        "applied",
    )


def rewards_overdue_catch_up(
    spark: SparkSession,
    folder: str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Settle awards left pending because the job did not run on their due date, returning one row per award."""
    settled_awards = run_settlement(
        TableStore.scratch(spark, folder), campaign, as_of, "overdue"
    ).turns
    return settled_awards.select(
        *_TURN,
        "active_date",
        "point_trans_no",
        "eligible",
        *_HITS,
        *_VERDICT,
        "pending_points",
    )


def rewards_campaign_replay(
    spark: SparkSession,
    folder: str,
    start_date: date = DEFAULT_CAMPAIGN.begin.date(),
    end_date: date = RUN_TIME.date(),
) -> DataFrame:
    """Replay the daily runs from an empty tracker and return the awards. Each run accounts for earlier awards."""
    return run_replay(
        TableStore.scratch(spark, folder),
        DEFAULT_CAMPAIGN,
        start_date,
        end_date,
        RUN_TIME.time(),
    )


def rewards_input_validation(
    spark: SparkSession, folder: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Count the rows in each input table that fail each of the daily run's data quality checks."""
    return run_validation(TableStore.scratch(spark, folder), as_of.date())


def customer_eligibility(
    spark: SparkSession,
    folder: str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Return each customer's current eligibility for activation, balance and latest bonus."""
    return build_eligibility_report(
        *read_tables(spark, folder, "customers", "memberships", "invoices", LEDGER),
        campaign,
        as_of,
    )


def rewards_qualify_advertised_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Find merchants owed the bonus under the advertised terms and flag those already in the tracker."""
    return performance.find_merchants_owed_as_advertised(
        SourceTables.read(spark, folder), read_table(spark, folder, TRACKER)
    )


def rewards_threshold_sweep(
    spark: SparkSession, folder: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Compute the campaign cost for alternative spend thresholds and purchase windows."""
    return performance.sweep_thresholds(SourceTables.read(spark, folder), campaign)


def rewards_campaign_funnel(
    spark: SparkSession, folder: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Build the enrolment, purchase and award funnel for each daily cohort of new accounts."""
    return performance.build_conversion_funnel(
        *read_tables(spark, folder, "customers", "memberships", "invoices", TRACKER),
        campaign,
    )


def campaign_spend_uplift(
    spark: SparkSession,
    folder: str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Estimate the spend uplift of awarded merchants relative to comparable merchants without an award."""
    return estimate_spend_uplift(
        SourceTables.read(spark, folder),
        read_table(spark, folder, TRACKER),
        campaign,
        as_of.date(),
    )


def pilot_spend_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the spend uplift caused by the bonus in each pilot campaign."""
    return estimate_pilot_uplift(*read_tables(spark, folder, *PILOT_TABLES))


def award_abuse_ranking(
    spark: SparkSession, folder: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Rank all awards by priority for fraud review."""
    return rank_awards_by_abuse_score(
        SourceTables.read(spark, folder), read_table(spark, folder, TRACKER), campaign
    )


def award_duplicate_audit(
    spark: SparkSession, folder: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Find merchants that violate the one-award-per-merchant rule."""
    return audits.find_duplicate_awards(
        *read_tables(spark, folder, TRACKER, LEDGER), campaign
    )


def award_duplicate_cleanup(
    spark: SparkSession,
    folder: str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Deduplicate awards per merchant and revoke duplicates' unspent points. Returns one row per affected customer."""
    return run_duplicate_cleanup(TableStore.scratch(spark, folder), campaign, as_of)


def award_ledger_reconcile(
    spark: SparkSession, folder: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Reconcile the tracker with the ledger and return mismatches in either direction."""
    return audits.find_ledger_mismatches(
        *read_tables(spark, folder, TRACKER, LEDGER), campaign
    )


def award_failure_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Count failed awards by reason and month."""
    return audits.count_failure_reasons(read_table(spark, folder, TRACKER))


def award_returned_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Find live awards whose qualifying purchase was returned, with the points that can still be revoked."""
    return audits.find_awards_with_returns(
        *read_tables(spark, folder, TRACKER, "invoices", LEDGER)
    )
