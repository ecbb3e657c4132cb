"""Graph analysis of merchants linked by shared contacts. Avoids generating all merchant pairs for a contact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, expr, isnull, lit, when

from tablekeeper.operators.graph import connected_components, nearest_sources
from tablekeeper.operators.joins import flag_matches
from tablekeeper.operators.skew import salted_join
from tablekeeper.plans.merchants.contacts import Contacts
from tablekeeper.plans.rewards.campaign import FAILED, MEMO_REVOKED, is_live_award
from tablekeeper.session import materialize


def _aggregate_by_customer(contacts: Contacts) -> DataFrame:
    return contacts.links.groupBy("customer_number").agg(
        F.min("merchant_id").alias("lowest"), count("*").alias("merchants")
    )


def find_linked_groups(contacts: Contacts, tracker: DataFrame) -> DataFrame:
    """Return each merchant's connected component, with its merchant, customer and award counts."""
    links = contacts.to_merchants(_aggregate_by_customer(contacts))
    # Linking a customer's merchants to the lowest merchant ID connects them all and counts the customer once.
    components = connected_components(
        links.filter("merchant_id != lowest").selectExpr(
            "merchant_id AS src", "lowest AS dst"
        )
    )
    merchants = links.groupBy("merchant_id").agg(
        expr("count_if(merchant_id = lowest) AS customers")
    )
    merchants = flag_matches(
        merchants, tracker.filter(is_live_award()), "merchant_id", "awarded"
    )
    merchants = materialize(
        merchants.join(
            components.withColumnRenamed("node", "merchant_id"), "merchant_id", "left"
        )
    )

    linked = merchants.dropna(subset="component")
    groups = linked.groupBy("component").agg(
        F.min("merchant_id").alias("group_id"),
        count("*").alias("group_merchants"),
        F.sum("customers").alias("group_customers"),
        count_if("awarded").alias("group_awards"),
    )
    isolated = merchants.filter(isnull("component")).selectExpr(
        "merchant_id", "merchant_id", "1L", "customers", "bigint(awarded)"
    )
    return (
        salted_join(linked.select("component", "merchant_id"), groups, "component")
        .drop("component")
        .union(isolated)
    )


def compute_revocation_distance(contacts: Contacts, tracker: DataFrame) -> DataFrame:
    """Compute each reachable merchant's shortest distance, in ``hops``, from a merchant with a revoked award."""

    def node_id(prefix: str, id_col: str) -> Column:
        return concat(lit(prefix), col(id_col))

    # One hop has length 2. A customer with two merchants becomes a direct edge of that length;
    # a customer with more becomes an intermediate node with edges of length 1.
    is_direct = col("merchants") == 2
    edges = contacts.to_merchants(
        _aggregate_by_customer(contacts).filter("merchants > 1")
    ).select(
        node_id("m", "merchant_id").alias("src"),
        when(is_direct, node_id("m", "lowest"))
        .otherwise(node_id("c", "customer_number"))
        .alias("dst"),
        when(is_direct, 2).otherwise(1).alias("length"),
    )
    revoked = tracker.filter(
        (col("point_status") == FAILED) & col("memo").contains(MEMO_REVOKED.strip(";"))
    )
    sources = revoked.dropna(subset="merchant_id").select(
        node_id("m", "merchant_id").alias("node"), col("merchant_id").alias("source")
    )
    return (
        nearest_sources(edges.filter("src != dst"), sources)
        .filter(col("node").startswith("m"))
        .selectExpr(
            "bigint(substr(node, 2)) AS merchant_id",
            "int(distance div 2) AS hops",
            "source AS nearest_source",
        )
    )
