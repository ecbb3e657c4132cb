"""Every query that SQL can state returns what DuckDB returns for that SQL."""

import pytest

from tablekeeper.plans.invoices import queries as invoices
from tablekeeper.plans.invoices import sql as invoices_sql
from tablekeeper.plans.mail import queries as mail
from tablekeeper.plans.mail import sql as mail_sql
from tablekeeper.plans.members import queries as members
from tablekeeper.plans.members import sql as members_sql
from tablekeeper.plans.merchants import queries as merchants
from tablekeeper.plans.merchants import sql as merchants_sql
from tablekeeper.plans.points import queries as points
from tablekeeper.plans.points import sql as points_sql
from tablekeeper.plans.promotions import queries as promotions
from tablekeeper.plans.promotions import sql as promotions_sql
from tablekeeper.plans.rewards import previews, previews_sql
from tablekeeper.plans.rewards import queries as rewards
from tablekeeper.plans.rewards import sql as rewards_sql
from tests.comparing import assert_matches_sql, run_subtests

QUERIES_BY_SUBJECT = {
    "mail": {
        mail.mail_delivery_backfill: mail_sql.DELIVERY_BACKFILL,
        mail.mail_backfill_rejects: mail_sql.BACKFILL_REJECTS,
        mail.mail_backfill_resume: mail_sql.BACKFILL_ATTEMPTS,
        mail.mail_variables_explode: mail_sql.VARIABLES_EXPLODED,
        mail.mail_variables_serialize: mail_sql.VARIABLES_SERIALIZED,
        mail.mail_variables_pivot: mail_sql.VARIABLES_PIVOTED,
        mail.mail_variable_catalog: mail_sql.VARIABLE_CATALOG,
        mail.mail_delivery_lead_time: mail_sql.DELIVERY_LEAD_TIME,
        mail.mail_delivery_changes: mail_sql.DELIVERY_CHANGES,
        mail.unprocessed_mail: mail_sql.UNPROCESSED_MAIL,
        mail.variable_lists: mail_sql.VARIABLE_LISTS,
        mail.delivery_values: mail_sql.DELIVERY_VALUES,
        mail.delivery_labels: mail_sql.DELIVERY_LABELS,
        mail.delivery_readings: mail_sql.DELIVERY_PARSED_DATES,
    },
    "promotions": {
        promotions.promo_archive_run: promotions_sql.TABLES_AFTER_ARCHIVE,
        promotions.promo_archive_resume: promotions_sql.NUMBERS_AFTER_ARCHIVE,
        promotions.promo_archive_drain: promotions_sql.DRAIN_LOG,
        promotions.promo_archive_candidate_count: promotions_sql.ARCHIVE_BACKLOG,
        promotions.promo_archive_restore: promotions_sql.RESTORE_PLAN,
        promotions.promo_archive_audit: promotions_sql.ARCHIVE_AUDIT,
        promotions.promo_history_compact: promotions_sql.COMPACTED_HISTORY,
        promotions.archive_candidates: promotions_sql.ARCHIVE_CANDIDATES,
        promotions.archive_schedule: promotions_sql.ARCHIVE_SCHEDULE,
    },
    "rewards": {
        rewards.rewards_daily_run: rewards_sql.TRACKER_AFTER_DAILY_RUN,
        rewards.rewards_change_feed: rewards_sql.CHANGES_OF_DAILY_RUN,
        rewards.rewards_day_reversal: rewards_sql.CUSTOMERS_AFTER_REVERSAL,
        rewards.rewards_run_resume: rewards_sql.CUSTOMERS_AFTER_DAILY_RUN,
        rewards.rewards_qualify: rewards_sql.QUALIFIED,
        rewards.rewards_qualify_one_per_merchant: rewards_sql.QUALIFIED_ONCE_PER_MERCHANT,
        rewards.rewards_qualify_advertised_terms: rewards_sql.AWARDS_OWED_AS_ADVERTISED,
        rewards.rewards_grant: rewards_sql.GRANTS,
        rewards.rewards_grant_tracker: rewards_sql.TRACKER_AFTER_GRANTS,
        rewards.rewards_grant_profile_upsert: rewards_sql.PROFILES_AFTER_GRANTS,
        rewards.rewards_grant_repair: rewards_sql.UNLINKED_GRANTS,
        rewards.rewards_revoke: rewards_sql.REVOCATIONS,
        rewards.rewards_activate: rewards_sql.ACTIVATIONS,
        rewards.rewards_settle_ledger: rewards_sql.LEDGER_AFTER_SETTLEMENT,
        rewards.rewards_settle_profiles: rewards_sql.PROFILES_AFTER_SETTLEMENT,
        rewards.rewards_overdue_catch_up: rewards_sql.OVERDUE_SETTLEMENTS,
        rewards.rewards_campaign_funnel: rewards_sql.FUNNEL,
        rewards.rewards_threshold_sweep: rewards_sql.THRESHOLD_SWEEP,
        rewards.rewards_input_validation: rewards_sql.INPUT_VALIDATION,
        rewards.customer_eligibility: rewards_sql.ELIGIBILITY,
        rewards.award_duplicate_cleanup: rewards_sql.CUSTOMERS_AFTER_CLEANUP,
        rewards.award_duplicate_audit: rewards_sql.DUPLICATE_AWARDS,
        rewards.award_ledger_reconcile: rewards_sql.LEDGER_MISMATCHES,
        rewards.award_failure_reasons: rewards_sql.FAILURE_REASONS,
        rewards.award_returned_invoices: rewards_sql.RETURNED_PURCHASES,
    },
    "points": {
        points.point_balance_reconcile: points_sql.BALANCE_DRIFT,
        points.point_expiry_run: points_sql.EXPIRED_POINTS,
        points.point_ledger_archive: points_sql.LEDGER_AFTER_ARCHIVE,
        points.point_liability_rollup: points_sql.LIABILITY,
        points.point_statement: points_sql.STATEMENTS,
        points.point_redemption_allocation: points_sql.REDEMPTION_ALLOCATION,
    },
    "members": {
        members.membership_latest: members_sql.LATEST_MEMBERSHIPS,
        members.membership_periods_merge: members_sql.MERGED_PERIODS,
        members.members_active_daily: members_sql.DAILY_MEMBERS,
        members.invoice_membership_at_purchase: members_sql.MEMBERSHIP_AT_PURCHASE,
        members.enrolment_cohort_spend: members_sql.COHORT_SPEND,
        members.programme_memberships: members_sql.PROGRAMME_MEMBERSHIPS,
        members.current_memberships: members_sql.CURRENT_MEMBERSHIPS,
    },
    "merchants": {
        merchants.merchant_rolling_spend: merchants_sql.ROLLING_SPEND,
        merchants.merchant_linked_groups: merchants_sql.LINKED_GROUPS,
        merchants.merchant_revocation_distance: merchants_sql.REVOCATION_DISTANCE,
    },
    "previews": {
        previews.tracker_after_qualification: rewards_sql.TRACKER_AFTER_QUALIFICATION,
        previews.campaign_accounts: previews_sql.CAMPAIGN_ACCOUNTS,
        previews.invoices_of_the_run: previews_sql.RECENT_INVOICES,
        previews.awards_due: previews_sql.AWARDS_DUE,
        previews.merchant_sign_ups: previews_sql.MERCHANT_SIGN_UPS,
        previews.participating_contacts: previews_sql.PARTICIPATING_CONTACTS,
        previews.contenders: previews_sql.CANDIDATE_MERCHANTS,
        previews.untracked_sign_ups: previews_sql.UNTRACKED_SIGN_UPS,
        previews.eligibility_of_due: previews_sql.ELIGIBILITY_OF_DUE,
        previews.big_spenders: rewards_sql.MERCHANTS_OVER_THRESHOLD,
        previews.latest_bonuses: previews_sql.LATEST_BONUSES,
        previews.spendable_balances: previews_sql.SPENDABLE_BALANCES,
        previews.settlement_outcomes: previews_sql.SETTLEMENT_OUTCOMES,
        previews.awards_waiting_for_points: previews_sql.AWARDS_WAITING_FOR_POINTS,
        previews.pending_awards_by_wait: previews_sql.PENDING_AWARDS_BY_WAIT,
        previews.tracker_after_settlement: previews_sql.TRACKER_AFTER_SETTLEMENT,
        previews.ledger_after_grants: previews_sql.LEDGER_AFTER_GRANTS,
    },
    "invoices": {
        invoices.kept_purchases: invoices_sql.UNRETURNED_PURCHASES,
    },
}


def assert_queries_match_sql(spark, subtests, folder, subject):
    def check(query, sql):
        assert_matches_sql(query(spark, str(folder)), folder, sql)

    run_subtests(
        subtests,
        check,
        {
            query.__name__: (query, sql)
            for query, sql in QUERIES_BY_SUBJECT[subject].items()
        },
    )


@pytest.mark.parametrize("subject", QUERIES_BY_SUBJECT)
def test_on_the_sample_tables(spark, subtests, data, subject):
    assert_queries_match_sql(spark, subtests, data / "sf0.01", subject)


@pytest.mark.parametrize("subject", QUERIES_BY_SUBJECT)
def test_on_odd_rows_with_hot_keys(spark, subtests, odd_tables, as_if_large, subject):
    assert_queries_match_sql(spark, subtests, odd_tables, subject)


@pytest.mark.parametrize("subject", QUERIES_BY_SUBJECT)
def test_on_empty_tables(spark, subtests, tables, subject):
    assert_queries_match_sql(spark, subtests, tables(), subject)
