"""Sign-up campaign configuration, source and target tables, and participant selection."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tablekeeper.functions.dates import is_in_period
from tablekeeper.operators.joins import broadcast_if_few, union_all
from tablekeeper.operators.ranking import with_row_ids
from tablekeeper.plans.drafts import KEY_ROW_BYTES, TableDraft, write_all
from tablekeeper.plans.members.validity import filter_active_memberships
from tablekeeper.plans.merchants.contacts import Contacts
from tablekeeper.sources.store import Transaction, Snapshot
from tablekeeper.sources.tables import read_tables

TRACKER = "award_tracker"
LEDGER = "point_ledger"
PROFILES = "point_profiles"
SOURCE_TABLES = ("customers", "memberships", "contacts", "invoices")
TARGET_TABLES = (TRACKER, LEDGER, PROFILES)
LEDGER_HISTORY = "point_ledger_history"
PROFILE_KEY = ["customer_number", "country_code"]
# Columns used to locate the files containing a tracker row. Rows that match on all of them are rewritten together.
_AWARD_MATCH_COLUMNS = (
    "customer_number",
    "qualify_invoice_number",
    "country_code",
    "point_status",
    "active_date",
)

# Award statuses. The status is null until the award is granted.
PENDING, ACTIVE, FAILED = "P", "A", "E"

# User names and memos must match the stored data, including misspellings, because reports search for them.
CAMPAIGN_USER = "B2B Courtesyjob"
CREATING_USER = "Job"
EDITING_USER = "Courtesyjob"
LEDGER_MEMO_GRANTED = "Courtesy Points"
LEDGER_MEMO_ACTIVATED = ";Active Courtesy Points"
MEMO_GRANTED = "; Insert Pending Point"
MEMO_ACTIVATED = ";Actived"
MEMO_ACTIVATE_LEDGER_MISS = ";Point Transaction update fail;"
MEMO_ACTIVATE_PROFILE_MISS = ";Profile data error"
MEMO_REVOKED = ";Cust Not Qualify"
MEMO_REVOKE_LEDGER_MISS = ";Point Transaction update fail"
MEMO_REVOKE_PROFILE_MISS = ";Profile data erro"
MESSAGE_WIDTH = 50


@dataclass(frozen=True)
class Campaign:
    """Campaign rules: a merchant earns ``points`` for a contact sign-up from ``begin`` to ``end`` plus qualifying spend.

    A run sums the invoices from the last ``invoice_days``, provided the enrolment is at most ``enrolment_days``
    old. The total must exceed ``threshold``. Points are due for activation ``activate_days`` after the invoice
    date and expire ``expire_days`` after the invoice date.
    """

    account_id: int = 926
    points: int = 2500
    begin: datetime = datetime(2021, 2, 15)
    end: datetime = datetime(2021, 3, 15)
    country: str = "USB"
    threshold: Decimal = Decimal(500)
    invoice_days: int = 1
    enrolment_days: int = 30
    event_type: str = "CourtesyPoint"
    company_code: int = 1003
    activate_days: int = 30
    expire_days: int = 150
    profile_expire_days: int = 120

    def __post_init__(self) -> None:
        if self.points < 1:
            raise ValueError("points must be positive")
        if self.end < self.begin:
            raise ValueError("the campaign ends before it begins")

    def in_country(self) -> Column:
        """Return a predicate matching rows in the campaign's country."""
        return col("country_code") == self.country

    def is_award(self) -> Column:
        """Return a predicate matching ledger rows with the campaign's country and event type, in any status."""
        return self.in_country() & (col("event_type") == self.event_type)

    def is_pending_award(self) -> Column:
        """Return a predicate matching pending awards in the ledger, including revoked ones, which stay pending."""
        return self.is_award() & (col("status") == PENDING)


class SourceTables(NamedTuple):
    """The campaign's read-only input tables."""

    customers: DataFrame
    memberships: DataFrame
    contacts: Contacts
    invoices: DataFrame

    @classmethod
    def of(
        cls,
        customers: DataFrame,
        memberships: DataFrame,
        contacts: DataFrame,
        invoices: DataFrame,
    ) -> SourceTables:
        """Create an instance from DataFrames given in ``SOURCE_TABLES`` order."""
        return cls(customers, memberships, Contacts(contacts), invoices)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> SourceTables:
        """Read the source tables from ``folder``."""
        return cls.of(*read_tables(spark, folder, *SOURCE_TABLES))


class TargetTables(NamedTuple):
    """The tables that the campaign modifies.

    ``tracker`` is the working set: the small subset of tracker rows a job may update. These rows have no primary key,
    so they carry a temporary ``row_id`` and a ``stored`` struct of their original match columns (null for new rows).
    ``marked`` is an upper bound on the number updated so far. ``resting`` holds all other tracker rows.
    """

    tracker: DataFrame
    resting: DataFrame
    ledger: TableDraft
    profiles: TableDraft
    marked: int = 0

    @classmethod
    def open(
        cls,
        snapshot: Snapshot,
        is_updatable: Column,
        staged_awards: DataFrame | None = None,
    ) -> TargetTables:
        """Load the target tables. ``is_updatable`` must depend only on a tracker row's status and due date.

        ``staged_awards`` optionally supplies the updatable rows with IDs already assigned, plus any ``is_new`` rows.
        It may omit all of a customer's rows in a given status, in which case they go to ``resting``.
        """
        tracker = snapshot.read(TRACKER)
        match_key = struct(*_AWARD_MATCH_COLUMNS)
        if staged_awards is None:
            working_set = with_row_ids(tracker.filter(is_updatable)).withColumn(
                "stored", match_key
            )
            passthrough = tracker.filter(~is_updatable.eqNullSafe(True))
        else:
            working_set = staged_awards.withColumn(
                "stored", when(~col("is_new"), match_key)
            )
            passthrough = (
                tracker.withColumn("stored", match_key)
                .join(working_set, "stored", "left_anti")
                .drop("stored")
            )
        return cls(
            working_set,
            passthrough,
            TableDraft.of(snapshot, LEDGER),
            TableDraft.of(snapshot, PROFILES),
        )

    def whole_tracker(self) -> DataFrame:
        """Return all tracker rows. Temporary columns are null for rows outside the working set."""
        return self.tracker.unionByName(self.resting, allowMissingColumns=True)

    def write(self, txn: Transaction) -> None:
        """Write the tracker, ledger and profiles, rewriting only the files that contain changed rows."""
        # Granting or settling an award always changes its status, so comparing statuses detects every update.
        changed = self.tracker.filter(
            "stored IS NOT NULL AND NOT point_status <=> stored.point_status"
        )
        changed_keys = broadcast_if_few(
            changed.select("stored"), self.marked, KEY_ROW_BYTES
        )

        def replace_matching_rows(df: DataFrame) -> DataFrame:
            unmatched = df.withColumn("stored", struct(*_AWARD_MATCH_COLUMNS)).join(
                changed_keys, "stored", "left_anti"
            )
            return union_all(
                unmatched, self.tracker.join(changed_keys, "stored", "left_semi")
            )

        tracker = TableDraft.of(txn, TRACKER).edit(
            changed.select("stored.*"), self.marked, replace_matching_rows
        )
        if "is_new" in self.tracker.columns:
            tracker = tracker.append(self.tracker.filter("is_new"))
        write_all(txn, tracker, self.ledger, self.profiles)


def is_live_award() -> Column:
    """Return a predicate matching tracker rows whose points are pending or active."""
    return col("point_status").isin(PENDING, ACTIVE)


def filter_new_accounts(customers: DataFrame, campaign: Campaign) -> DataFrame:
    """Return customers whose account was created during the campaign."""
    return customers.filter(is_in_period("entered_date", campaign.begin, campaign.end))


def sign_ups(memberships: DataFrame, campaign: Campaign) -> DataFrame:
    """Customer and ``enrolled_date`` of each active membership taken out during the campaign."""
    in_campaign_period = is_in_period("enrolled_date", campaign.begin, campaign.end)
    return (
        filter_active_memberships(memberships, campaign.country)
        .filter(in_campaign_period)
        .select("customer_number", "enrolled_date")
    )


def get_first_sign_ups(
    customers: DataFrame, memberships: DataFrame, campaign: Campaign
) -> DataFrame:
    """One row per new account that signed up, with its ``entered_date`` and earliest ``enrolled_date``."""
    first_sign_ups = (
        sign_ups(memberships, campaign)
        .groupBy("customer_number")
        .agg(F.min("enrolled_date").alias("enrolled_date"))
    )
    return first_sign_ups.join(
        filter_new_accounts(customers, campaign), "customer_number"
    )


def get_merchant_start_times(
    customers: DataFrame, memberships: DataFrame, contacts: Contacts, campaign: Campaign
) -> DataFrame:
    """Return each merchant's participation start time (``since``), the earliest sign-up among its contacts."""
    merchant_sign_ups = contacts.to_merchants(
        get_first_sign_ups(customers, memberships, campaign)
    )
    return merchant_sign_ups.groupBy("merchant_id").agg(
        F.min("enrolled_date").alias("since")
    )
