"""Identify the merchants that qualify for the bonus on a given day."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from tablekeeper.functions.dates import is_recent
from tablekeeper.operators.joins import flag_matches
from tablekeeper.operators.mutations import (
    find_missing_rows,
    conform_to_schema,
    insert_audit_columns,
)
from tablekeeper.operators.ranking import first_per_key
from tablekeeper.operators.skew import measure_join_skew, repeat_rows, salted_join
from tablekeeper.plans.rewards.campaign import (
    CAMPAIGN_USER,
    SOURCE_TABLES,
    TRACKER,
    Campaign,
    SourceTables,
    get_first_sign_ups,
    filter_new_accounts,
    sign_ups,
)
from tablekeeper.session import materialize
from tablekeeper.sources.store import TableStore

AWARD_COLUMNS = [
    "customer_number",
    "merchant_id",
    "entered_date",
    "enrolled_date",
    "qualify_invoice_number",
    "invoice_date",
    "so_number",
]


def get_recent_invoices(
    invoices: DataFrame, campaign: Campaign, as_of: datetime
) -> DataFrame:
    """Return deduplicated invoices in the lookback window, including returns, with source row counts in ``copies``."""
    recent_invoices = invoices.filter(
        is_recent("invoice_date", campaign.invoice_days, as_of)
    ).drop("rma_number")
    deduplicated = recent_invoices.groupBy(*recent_invoices.columns).agg(
        count("*").alias("copies")
    )
    return deduplicated.withColumnRenamed("invoice_number", "qualify_invoice_number")


def qualify(
    shop: SourceTables, tracker: DataFrame, campaign: Campaign, as_of: datetime
) -> DataFrame:
    """Compute today's new awards using the daily job's existing rule, which counts duplicate rows.

    The rule joins each sign-up of an untracked customer to every contact of that customer's merchants.
    If a merchant's spend across these pairs exceeds the threshold, its lowest-numbered invoice qualifies, and that
    invoice's customer gets an award for each combination of pairs they appear in. Because of this join fan-out,
    k sign-ups count the spend k times and produce k^2 rows.

    The pairs are never materialized. Their counts are carried as weights and expanded into rows only in the result.
    See :func:`qualify_once_per_merchant` for the deduplicated variant.
    """
    contacts = materialize(_build_weighted_contacts(shop, tracker, campaign, as_of))
    recipients = materialize(_find_award_recipients(contacts, shop, tracker, campaign))
    pair_counts = _get_sign_up_dates(recipients, contacts, shop, campaign)
    awards = salted_join(
        recipients.drop("entered_date"),
        pair_counts,
        "customer_number",
        skew=shop.contacts.customer_skew,
    )
    return repeat_rows(
        awards.select(*AWARD_COLUMNS, expr("weight * pairs AS times")), "times"
    )


def _build_weighted_contacts(
    shop: SourceTables, tracker: DataFrame, campaign: Campaign, as_of: datetime
) -> DataFrame:
    """Build one row per merchant and contact with a sign-up or purchase, including that customer's totals.

    ``links`` counts the source contact rows, ``sign_ups`` the recent enrolments, and ``copies`` the source rows
    of the customer's lowest-numbered recent invoice. ``entered_date`` is null for customers without a sign-up.
    """
    is_recent_enrolment = is_recent("enrolled_date", campaign.enrolment_days, as_of)
    enrolled_customers = (
        sign_ups(shop.memberships, campaign)
        .groupBy("customer_number")
        .agg(count_if(is_recent_enrolment).alias("sign_ups"))
        .join(
            find_missing_rows(
                filter_new_accounts(shop.customers, campaign),
                tracker,
                ["customer_number"],
            ),
            "customer_number",
        )
    )
    customer_spend = first_per_key(
        get_recent_invoices(shop.invoices, campaign, as_of),
        ["customer_number"],
        ["qualify_invoice_number"],
        expr("sum(invoice_amount * copies) AS spend"),
    )
    customers = enrolled_customers.join(
        customer_spend.drop("invoice_amount"), "customer_number", "full"
    )
    return salted_join(
        shop.contacts.counted_links,
        customers,
        "customer_number",
        skew=shop.contacts.customer_skew,
    )


def _find_award_recipients(
    contacts: DataFrame, shop: SourceTables, tracker: DataFrame, campaign: Campaign
) -> DataFrame:
    """Find customers with a qualifying invoice, returning one row and its ``weight`` per linked merchant."""
    merchants = contacts.groupBy("merchant_id").agg(
        expr("coalesce(sum(links * sign_ups), 0) AS enrollers"),
        expr("sum(links * spend) AS total"),
        F.min("qualify_invoice_number").alias("lowest"),
    )
    qualifying_invoices = (
        merchants.filter(
            (col("enrollers") > 0)
            & (col("enrollers") * col("total") > campaign.threshold)
        )
        .groupBy(col("lowest").alias("qualify_invoice_number"))
        .agg(count("*").alias("nominations"))
    )
    recipients = salted_join(
        contacts.dropna(subset="qualify_invoice_number"),
        qualifying_invoices,
        "qualify_invoice_number",
    )
    merchants = flag_matches(
        merchants.select("merchant_id", "enrollers"), tracker, "merchant_id", "tracked"
    )
    recipients = salted_join(
        recipients, merchants, "merchant_id", skew=shop.contacts.merchant_skew
    )
    return recipients.withColumn(
        "weight", expr("enrollers * links * copies * nominations")
    )


def _get_sign_up_dates(
    recipients: DataFrame, contacts: DataFrame, shop: SourceTables, campaign: Campaign
) -> DataFrame:
    """Return the sign-up dates of each recipient's untracked merchants, with a count of sign-up/contact ``pairs``."""
    untracked_merchants = recipients.filter("NOT tracked").selectExpr(
        "merchant_id", "customer_number AS winner", "links AS ways"
    )
    enrolled_contacts = contacts.select(
        "merchant_id", "customer_number", "entered_date", "links"
    ).dropna()
    recipient_contacts = salted_join(
        enrolled_contacts,
        untracked_merchants,
        "merchant_id",
        skew=shop.contacts.merchant_skew,
    )
    sign_up_counts = (
        sign_ups(shop.memberships, campaign)
        .groupBy("customer_number", "enrolled_date")
        .count()
    )
    return (
        salted_join(
            sign_up_counts,
            recipient_contacts,
            "customer_number",
            skew=measure_join_skew(shop.memberships, "customer_number"),
        )
        .groupBy(
            col("winner").alias("customer_number"), "entered_date", "enrolled_date"
        )
        .agg(expr("sum(count * links * ways) AS pairs"))
    )


def qualify_once_per_merchant(
    shop: SourceTables, tracker: DataFrame, campaign: Campaign, as_of: datetime
) -> DataFrame:
    """Compute today's new awards, at most one per merchant, counting each invoice once in the merchant's ``spend``."""
    recent_memberships = shop.memberships.filter(
        is_recent("enrolled_date", campaign.enrolment_days, as_of)
    )
    untracked_sign_ups = find_missing_rows(
        get_first_sign_ups(shop.customers, recent_memberships, campaign),
        tracker,
        ["customer_number"],
    )
    earliest_sign_ups = first_per_key(
        shop.contacts.to_merchants(untracked_sign_ups),
        ["merchant_id"],
        ["enrolled_date", "entered_date"],
    )
    merchants = find_missing_rows(
        earliest_sign_ups.drop("customer_number"), tracker, ["merchant_id"]
    )
    return merchants.join(
        find_merchants_over_threshold(shop, campaign, as_of), "merchant_id"
    ).select(
        "merchant_id",
        "customer_number",
        "qualify_invoice_number",
        "invoice_date",
        "so_number",
        "enrolled_date",
        "entered_date",
        "spend",
    )


def compute_recent_spend(
    shop: SourceTables, campaign: Campaign, as_of: datetime
) -> DataFrame:
    """Return each merchant's total ``spend`` and lowest-numbered invoice in the lookback window."""
    order_by = ["qualify_invoice_number"]
    invoices = get_recent_invoices(shop.invoices, campaign, as_of).drop("copies")
    customers = first_per_key(
        invoices, ["customer_number"], order_by, F.sum("invoice_amount").alias("bought")
    )
    spend = F.sum("bought").cast("decimal(28,2)").alias("spend")
    merchants = first_per_key(
        shop.contacts.to_merchants(customers), ["merchant_id"], order_by, spend
    )
    return merchants.drop("bought", "invoice_amount")


def find_merchants_over_threshold(
    shop: SourceTables, campaign: Campaign, as_of: datetime
) -> DataFrame:
    """Find merchants whose recent spend exceeds the threshold, regardless of enrolment."""
    return compute_recent_spend(shop, campaign, as_of).filter(
        col("spend") > campaign.threshold
    )


def tracker_rows(awards: DataFrame, campaign: Campaign, as_of: datetime) -> DataFrame:
    """Convert awards to tracker rows by adding the campaign's country code and audit columns, leaving status unset."""
    return awards.withColumns(
        {
            "country_code": lit(campaign.country),
            **insert_audit_columns(CAMPAIGN_USER, as_of),
        }
    )


def run_qualify(store: TableStore, campaign: Campaign, as_of: datetime) -> DataFrame:
    """Append today's new awards to the tracker and return them."""
    with store.change("rewards qualification") as txn:
        txn.check(*SOURCE_TABLES, TRACKER)
        tracker = txn.read(TRACKER)
        awards = qualify(
            SourceTables.of(*txn.read_all(*SOURCE_TABLES)), tracker, campaign, as_of
        )
        txn.append(
            TRACKER,
            conform_to_schema(tracker_rows(awards, campaign, as_of), tracker.schema),
        )
    return txn.written(TRACKER)
