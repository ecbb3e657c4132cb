"""The many-to-many bridge table between customers and the merchants they buy for."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tablekeeper.operators.skew import Skew, measure_join_skew, salted_join
from tablekeeper.session import cached_on_disk


class Contacts:
    """Contacts with a non-null merchant ID. Either join key can be skewed; skew is measured at most once per key."""

    def __init__(self, contacts: DataFrame):
        self.rows = contacts.dropna(subset="merchant_id")
        self.counted_links = self.rows.groupBy("customer_number", "merchant_id").agg(
            count("*").alias("links")
        )
        self.links = self.rows.distinct()

    @cached_property
    def customer_skew(self) -> Skew:
        """Join skew on ``customer_number``, caused by customers linked to many merchants."""
        return measure_join_skew(self.rows, "customer_number")

    @cached_property
    def merchant_skew(self) -> Skew:
        """Join skew on ``merchant_id``, caused by merchants with many contacts."""
        return measure_join_skew(self.rows, "merchant_id")

    @contextmanager
    def read_once(self) -> Iterator[Contacts]:
        """Yield the deduplicated bridge table, cached on disk for reuse across joins in a ``with`` block."""
        with cached_on_disk(self.links) as links:
            cached_contacts = Contacts(links)
            cached_contacts.links = links
            yield cached_contacts

    def to_merchants(self, df: DataFrame) -> DataFrame:
        """Join each row to its customer's merchants. Pre-aggregate ``df`` to a few rows per customer."""
        return salted_join(self.links, df, "customer_number", skew=self.customer_skew)

    def to_customers(self, df: DataFrame) -> DataFrame:
        """Join each row to its merchant's contacts. Pre-aggregate ``df`` to a few rows per merchant."""
        return salted_join(self.links, df, "merchant_id", skew=self.merchant_skew)
