"""Source data for daily runs, reusable across consecutive days to avoid repeated full table scans."""

from __future__ import annotations

from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekeeper.functions.dates import is_recent, is_in_period
from tablekeeper.operators.joins import split_by_bloom_filter
from tablekeeper.operators.mutations import find_missing_rows
from tablekeeper.plans.invoices.purchases import is_not_returned
from tablekeeper.plans.members.validity import filter_active_memberships
from tablekeeper.plans.rewards.campaign import (
    SOURCE_TABLES,
    TRACKER,
    Campaign,
    SourceTables,
    filter_new_accounts,
)
from tablekeeper.session import run_concurrently, materialize
from tablekeeper.sources.store import Part, Snapshot

_COMMITS_PER_RUN = 2


class RunInputs(NamedTuple):
    """Source tables for qualification (``shop``), plus the ``memberships`` and ``invoices`` used for settlement.

    The inputs stay valid while the source tables and tracker consist of the ``parts`` recorded at commit ``version``.
    """

    shop: SourceTables
    memberships: DataFrame
    invoices: DataFrame
    parts: list[list[Part]]
    version: int

    @classmethod
    def of(
        cls, snapshot: Snapshot, cached_inputs: RunInputs | None = None
    ) -> RunInputs:
        """Return ``cached_inputs`` if still valid; otherwise read the full source tables."""
        if cached_inputs and cached_inputs.parts == _list_input_parts(snapshot):
            return cached_inputs
        sources = SourceTables.of(*snapshot.read_all(*SOURCE_TABLES))
        return cls(
            sources,
            sources.memberships,
            sources.invoices,
            _list_input_parts(snapshot),
            snapshot.version,
        )

    @classmethod
    def since(
        cls, snapshot: Snapshot, campaign: Campaign, first: datetime
    ) -> RunInputs:
        """Build prefiltered inputs that give the same results as the full tables for all runs from ``first`` onward."""
        full_inputs = cls.of(snapshot)
        # Settlement only checks whether an unreturned invoice exists, so one row per customer is enough.
        unreturned = (
            full_inputs.invoices.filter(is_not_returned())
            .groupBy("customer_number")
            .agg(F.max("rma_number").alias("rma_number"))
        )
        filter_candidates = partial(
            _filter_candidate_merchants,
            full_inputs.shop,
            snapshot.read(TRACKER),
            campaign,
            first,
        )
        sources, invoices = run_concurrently(
            snapshot.store.spark, filter_candidates, partial(materialize, unreturned)
        )
        return full_inputs._replace(shop=sources, invoices=invoices)

    def after_run(self, snapshot: Snapshot) -> RunInputs | None:
        """Reuse the inputs for the next day, as runs never remove tracked customers. Return None if another job committed."""
        no_other_commits = snapshot.version == self.version + _COMMITS_PER_RUN
        return (
            self._replace(parts=_list_input_parts(snapshot), version=snapshot.version)
            if no_other_commits
            else None
        )


def _list_input_parts(snapshot: Snapshot) -> list[list[Part]]:
    return [snapshot.parts(table) for table in (*SOURCE_TABLES, TRACKER)]


def _filter_candidate_merchants(
    shop: SourceTables, tracker: DataFrame, campaign: Campaign, first: datetime
) -> SourceTables:
    """Filter the source tables to merchants with both an untracked new sign-up and an invoice recent enough to count.

    No other merchant can contribute to an award, so Bloom filter false positives do not affect the results.
    """

    def prefilter_by_keys(
        df: DataFrame, keys: DataFrame, join_key: str = "customer_number"
    ) -> DataFrame:
        return materialize(split_by_bloom_filter(df, keys, [join_key])[0])

    def find_same_merchant_contacts(
        contacts: DataFrame, customers: DataFrame
    ) -> DataFrame:
        return prefilter_by_keys(
            contacts, prefilter_by_keys(contacts, customers), "merchant_id"
        )

    accounts = materialize(
        find_missing_rows(
            filter_new_accounts(shop.customers, campaign), tracker, ["customer_number"]
        )
    )
    in_campaign_period = is_in_period("enrolled_date", campaign.begin, campaign.end)
    memberships = prefilter_by_keys(
        filter_active_memberships(shop.memberships, campaign.country).filter(
            in_campaign_period
        ),
        accounts,
    )
    contacts = find_same_merchant_contacts(shop.contacts.rows, memberships)
    invoices = prefilter_by_keys(
        shop.invoices.filter(is_recent("invoice_date", campaign.invoice_days, first)),
        contacts,
    )
    contacts = find_same_merchant_contacts(contacts, invoices)
    return SourceTables.of(
        prefilter_by_keys(accounts, contacts),
        prefilter_by_keys(memberships, contacts),
        contacts,
        invoices,
    )
