"""Connected components of document or address graphs, using large-star/small-star (Kiveris et al., 2014).

Each edge points from a ``node`` to a smaller ``target``. Large-star redirects each edge to its target's minimum
target, and small-star points all of a node's targets at their minimum. Neither adds edges, and after a few rounds
each node points directly at its component's minimum node. That node is a hot key by design, so all joins are salted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from tablekeeper.llm.frames import look_up
from tablekeeper.session import materialize, replace_materialized


def label_components_by_min_node(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` in ``edges`` (``src``, ``dst``) with the minimum node of its ``component``.

    Nodes can be of any orderable type. Edges are deduplicated; self-loops and edges with a null endpoint are ignored.
    Each step is materialized to shared storage, so losing an executor requires recomputing at most one step.
    """
    oriented_cols = greatest("src", "dst").alias("node"), least("src", "dst").alias(
        "target"
    )
    directed_edges = materialize(
        edges.filter("src != dst").select(*oriented_cols).distinct()
    )
    while not _has_converged(directed_edges):
        large_star = _with_min_target(directed_edges, "target").selectExpr(
            "node", "coalesce(lowest, target) AS target"
        )
        directed_edges = replace_materialized(directed_edges, large_star.distinct())
        small_star = _with_min_target(directed_edges, "node").selectExpr(
            "IF(target = lowest, node, target)", "lowest"
        )
        directed_edges = replace_materialized(
            directed_edges, small_star.toDF("node", "target").distinct()
        )
    return directed_edges.union(
        directed_edges.select("target", "target").distinct()
    ).toDF("node", "component")


def _with_min_target(edges: DataFrame, join_key: str) -> DataFrame:
    """Add ``lowest``, the minimum target of each edge's ``join_key`` endpoint; null if it has no outgoing edges."""
    return look_up(
        edges,
        edges.groupBy("node").agg(F.min("target")).toDF(join_key, "lowest"),
        join_key,
        "left",
    )


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node with an outgoing edge appears in exactly one edge."""
    endpoints = edges.selectExpr("posexplode(array(node, target)) AS (is_target, node)")
    return (
        endpoints.groupBy("node")
        .agg(expr("count(*) > 1 AND min(is_target) = 0 AS open"))
        .filter("open")
        .isEmpty()
    )
