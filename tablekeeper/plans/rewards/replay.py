"""Backfill a campaign's awards as if the job had run daily, with at most one award per merchant."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, min_by, sequence

from tablekeeper.functions.dates import (
    truncate_to_day,
    days_after,
    first_run_on_or_after,
    is_in_period,
)
from tablekeeper.operators.mutations import find_missing_rows
from tablekeeper.operators.ranking import first_per_key
from tablekeeper.operators.skew import measure_join_skew, salted_join
from tablekeeper.plans.invoices.purchases import deduplicate_invoices
from tablekeeper.plans.rewards.campaign import (
    SOURCE_TABLES,
    Campaign,
    SourceTables,
    filter_new_accounts,
    sign_ups,
)
from tablekeeper.session import materialize
from tablekeeper.sources.store import TableStore

REPLAYED_AWARDS_TABLE = "replayed_awards"


def replay_campaign(
    sources: SourceTables,
    campaign: Campaign,
    start_date: date,
    end_date: date,
    clock: time,
    prior_awards: DataFrame | None = None,
) -> DataFrame:
    """Compute awards for daily runs at ``clock`` from ``start_date`` through ``end_date``, given ``prior_awards``.

    The only dependency between days is that an awarded customer no longer counts as a sign-up. All days are
    therefore evaluated together, then re-evaluated against the resulting awards until they converge. Each iteration
    finalizes at least one more day, and usually all of them. Invoices are read once rather than once per day.
    """
    candidates = _find_days_over_threshold(
        sources, campaign, start_date, end_date, clock
    )
    enrolments = sign_ups(sources.memberships, campaign).select(
        "customer_number",
        first_run_on_or_after("enrolled_date", clock).alias("counts_from"),
        days_after("enrolled_date", campaign.enrolment_days).alias("counts_to"),
    )
    enrolments = (
        enrolments.distinct()
        .join(filter_new_accounts(sources.customers, campaign), "customer_number")
        .drop("entered_date")
    )
    if prior_awards is not None:
        candidates = find_missing_rows(candidates, prior_awards, ["merchant_id"])
        enrolments = find_missing_rows(enrolments, prior_awards, ["customer_number"])
    enrolments = sources.contacts.to_merchants(enrolments).withColumnRenamed(
        "customer_number", "enroller"
    )
    enrolled_candidates = salted_join(
        enrolments, candidates, "merchant_id", skew=sources.contacts.merchant_skew
    )
    enrolled_candidates = materialize(
        enrolled_candidates.filter("run_date BETWEEN counts_from AND counts_to").select(
            "enroller", *candidates.columns
        )
    )

    def get_earliest_per_merchant(df: DataFrame) -> DataFrame:
        return materialize(
            first_per_key(df.select(*candidates.columns), ["merchant_id"], ["run_date"])
        )

    skew = measure_join_skew(enrolled_candidates, "enroller")
    awards = get_earliest_per_merchant(enrolled_candidates)
    while True:
        first_award_dates = awards.groupBy(
            col("customer_number").alias("enroller")
        ).agg(F.min("run_date").alias("won_on"))
        updated_awards = get_earliest_per_merchant(
            salted_join(
                enrolled_candidates, first_award_dates, "enroller", "left", skew
            ).filter("won_on IS NULL OR won_on >= run_date")
        )
        if (
            updated_awards.unionByName(awards)
            .groupBy("merchant_id", "run_date")
            .count()
            .filter("count = 1")
            .isEmpty()
        ):
            return updated_awards
        awards = updated_awards


def run_replay(
    store: TableStore,
    campaign: Campaign,
    start_date: date,
    end_date: date,
    clock: time,
    days_per_commit: int = 35,
) -> DataFrame:
    """Replay through ``end_date`` into ``replayed_awards``, partitioned by ``run_date``, and return that table.

    Resumes from the day after the stored watermark, or starts at ``start_date`` if there is none.
    """
    if end_date < start_date or days_per_commit < 1:
        raise ValueError("there is no day to replay")
    watermark = store.snapshot().marks.get("replayed_until")
    batch_start = (
        date.fromisoformat(watermark) + timedelta(days=1) if watermark else start_date
    )
    while batch_start <= end_date:
        batch_end = min(end_date, batch_start + timedelta(days=days_per_commit - 1))
        with store.change(f"campaign replay of {batch_start} to {batch_end}") as txn:
            prior_awards = (
                txn.read(REPLAYED_AWARDS_TABLE)
                if txn.has(REPLAYED_AWARDS_TABLE)
                else None
            )
            sources = SourceTables.of(*txn.read_all(*SOURCE_TABLES))
            txn.append(
                REPLAYED_AWARDS_TABLE,
                replay_campaign(
                    sources, campaign, batch_start, batch_end, clock, prior_awards
                ),
                split_by="run_date",
            )
            txn.marks["replayed_until"] = batch_end.isoformat()
        batch_start = batch_end + timedelta(days=1)
    return store.read(REPLAYED_AWARDS_TABLE)


def _find_days_over_threshold(
    sources: SourceTables,
    campaign: Campaign,
    start_date: date,
    end_date: date,
    clock: time,
) -> DataFrame:
    """Find the run dates on which each merchant's recent spend exceeds the threshold, with its lowest invoice number.

    Only invoices visible at the time of each run are counted.
    """
    lookback_start = datetime.combine(
        start_date - timedelta(days=campaign.invoice_days), time()
    )
    invoices = deduplicate_invoices(
        sources.invoices.filter(
            is_in_period(
                "invoice_date", lookback_start, datetime.combine(end_date, clock)
            )
        )
    )
    run_dates = sequence(
        truncate_to_day("invoice_date"),
        days_after("invoice_date", campaign.invoice_days),
    )
    run_date = col("run_date")
    customer_spend = (
        invoices.withColumn("run_date", explode(run_dates))
        .filter(
            (run_date >= first_run_on_or_after("invoice_date", clock))
            & run_date.between(start_date, end_date)
        )
        .groupBy("customer_number", "run_date")
        .agg(
            F.min("invoice_number").alias("qualify_invoice_number"),
            F.sum("invoice_amount").alias("bought"),
        )
    )
    return (
        sources.contacts.to_merchants(customer_spend)
        .groupBy("merchant_id", "run_date")
        .agg(
            min_by("customer_number", "qualify_invoice_number").alias(
                "customer_number"
            ),
            F.min("qualify_invoice_number").alias("qualify_invoice_number"),
            F.sum("bought").cast("decimal(28,2)").alias("spend"),
        )
        .filter(col("spend") > campaign.threshold)
    )
