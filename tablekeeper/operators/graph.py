"""Connected components and shortest paths in undirected graphs with high-degree nodes and long chains.

Both operators need a number of iterations that is logarithmic in the chain length. Each iteration is
materialized to shared storage, so query plans stay small and a lost executor costs at most one iteration.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from tablekeeper.operators.skew import measure_join_skew, salted_join
from tablekeeper.session import materialize, replace_materialized

_CONTRACTION_RADIUS = 5
_STEPS_PER_PASS = 8
_PASSES_BEFORE_SHORTCUTS = 4
_BYPASSES_PER_PASS = 4
# Contracting a node adds an edge between each pair of its neighbours, so only nodes up to this degree qualify.
_BYPASS_DEGREE = 5


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` of ``links`` (bigint ``src`` and ``dst``) with an arbitrary ``component`` id.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is merged into the node with the
    lowest hash in its neighbourhood, and this repeats on the contracted graph until no edges remain.
    ``xxhash64`` permutes the 64-bit integers, so node hashes never collide.
    """
    edges = materialize(_symmetrize_edges(links).distinct())
    levels = []
    while not levels or not edges.isEmpty():
        skew = measure_join_skew(edges, "src")
        leaders = edges.groupBy("src").agg(
            least(xxhash64("src"), F.min(xxhash64("dst"))).alias("leader")
        )
        for _ in range(_CONTRACTION_RADIUS - 1):
            messages = salted_join(edges, leaders, "src", skew=skew)
            messages = messages.select(
                explode(array("src", "dst")).alias("src"), "leader"
            )
            leaders = messages.groupBy("src").agg(F.min("leader").alias("leader"))
        levels.append(materialize(leaders))
        contracted = edges
        for _ in ("one end", "the other"):
            contracted = salted_join(
                contracted, levels[-1], "src", skew=skew
            ).selectExpr("dst AS src", "leader AS dst")
        edges = replace_materialized(edges, contracted.filter("src != dst").distinct())

    labels = levels.pop()
    for depth, level in enumerate(reversed(levels), start=1):
        # Components that converged early are hashed as many times as the others, which keeps labels distinct.
        rehashed = col("leader")
        for _ in range(depth):
            rehashed = xxhash64(rehashed)
        parent_labels = labels.selectExpr("src AS leader", "leader AS top")
        labels = salted_join(level, parent_labels, "leader", "left").select(
            "src", coalesce("top", rehashed).alias("leader")
        )
    return labels.toDF("node", "component")


def nearest_sources(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its ``distance`` for each reachable ``node``; ties go to the lowest source.

    ``links`` has ``src``, ``dst`` and a positive integer ``length``; ``sources`` has ``node`` and ``source``.
    Labels propagate from the most recently updated nodes. Slow convergence indicates long chains, so
    distance-preserving shortcuts are then added as in a contraction hierarchy (Geisberger et al., 2008).
    """
    edges = materialize(_keep_shortest_edges(_symmetrize_edges(links, loops=True)))
    core_edges = edges.filter("src != dst")
    best = materialize(
        sources.distinct().selectExpr(
            "node AS src", "0L AS distance", "source", "true AS fresh"
        )
    )
    for iteration in count(1):
        best = replace_materialized(
            best,
            _select_best_labels(
                best.withColumn("fresh", lit(False)).unionByName(_spread(best, edges))
            ),
        )
        if best.filter("fresh").isEmpty():
            return best.selectExpr("src AS node", "distance", "source")
        if iteration >= _PASSES_BEFORE_SHORTCUTS and not core_edges.isEmpty():
            for _ in range(_BYPASSES_PER_PASS):
                core_edges, shortcuts = _contract_low_degree_nodes(core_edges)
                edges = edges.unionByName(shortcuts)
            edges = materialize(_keep_shortest_edges(edges))


def _symmetrize_edges(links: DataFrame, loops: bool = False) -> DataFrame:
    endpoint_cols = [("src", "dst"), ("dst", "src")] + (
        [("src", "src"), ("dst", "dst")] if loops else []
    )
    pairs = array(
        *(
            struct(col(src).alias("src"), col(dst).alias("dst"))
            for src, dst in endpoint_cols
        )
    )
    return links.select(
        inline(pairs), *(name for name in links.columns if name not in ("src", "dst"))
    )


def _keep_shortest_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src", "dst").agg(
        F.min("length").cast("bigint").alias("length")
    )


def _select_best_labels(labels: DataFrame) -> DataFrame:
    """Select the best label per node. It is ``fresh`` only if it is strictly better than every non-fresh label."""
    return (
        labels.groupBy("src")
        .agg(expr("min(struct(distance, source, fresh)) AS best"))
        .select("src", "best.*")
    )


def _spread(best: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate ``fresh`` labels for a fixed number of hops. Self-loops preserve each node's current label."""
    skew = measure_join_skew(edges, "src")
    frontier = best.filter("fresh")
    for _ in range(_STEPS_PER_PASS):
        messages = salted_join(edges, frontier, "src", skew=skew).filter(
            "fresh OR src = dst"
        )
        frontier = _select_best_labels(
            messages.selectExpr(
                "dst AS src",
                "distance + IF(src = dst, 0, length) AS distance",
                "source",
                "src != dst AS fresh",
            )
        )
    return frontier


def _contract_low_degree_nodes(core_edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Contract an independent set of low-degree nodes. Return the contracted graph and the new shortcut edges."""
    degrees = core_edges.groupBy("src").agg(
        F.count("*").alias("degree"), F.sum("length").alias("span")
    )
    # A node's span changes whenever a neighbour is contracted, which gives it a new pseudo-random priority.
    candidates = degrees.filter(col("degree") <= _BYPASS_DEGREE).select(
        "src", struct(xxhash64("src", "span"), "src").alias("draw")
    )
    incident_edges = salted_join(core_edges, candidates, "src")
    min_priorities = (
        incident_edges.selectExpr("explode(array(src, dst)) AS src", "draw")
        .groupBy("src")
        .agg(F.min("draw").alias("draw"))
    )
    incident_edges = materialize(
        incident_edges.join(min_priorities, ["src", "draw"], "left_semi").drop("draw")
    )
    shortcuts = (
        incident_edges.join(
            incident_edges.selectExpr("src", "dst AS other", "length AS rest"), "src"
        )
        .filter("dst != other")
        .selectExpr("other AS src", "dst", "length + rest AS length")
    )
    remaining_edges = core_edges.join(
        _symmetrize_edges(incident_edges), ["src", "dst"], "left_anti"
    )
    return (
        materialize(_keep_shortest_edges(remaining_edges.unionByName(shortcuts))),
        shortcuts,
    )
