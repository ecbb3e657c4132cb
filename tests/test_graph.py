"""Tests for the graph operators against a pure Python reference implementation."""

import heapq
import random
from collections import defaultdict

from tablekeeper.operators import graph
from tests.building import create_df
from tests.comparing import assert_same_rows


def generate_edge_case_graph(chain: int) -> list[tuple[int, int, int]]:
    """Generate a chain with leaves, a ladder, a star, a dense cluster and isolated pairs, all with random node IDs."""
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(chain)] + [
        (node, 5000 + node) for node in range(0, chain, 3)
    ]
    edges += [
        (10_000 + node, 10_000 + node + step) for node in range(120) for step in (1, 2)
    ]
    edges += [(11_000, 11_001 + leaf) for leaf in range(chain)] + [(11_000, 11_000)]
    edges += [
        (15_000 + rng.randrange(40), 15_000 + rng.randrange(40)) for _ in range(150)
    ]
    edges += [(16_000 + 2 * pair, 16_001 + 2 * pair) for pair in range(30)]
    node_ids = rng.sample(range(-(10**15), 10**15), 17_000)
    return [(node_ids[src], node_ids[dst], rng.randint(1, 3)) for src, dst in edges]


def nearest(edges, sources) -> dict[int, tuple[int, int]]:
    adjacency = defaultdict(list)
    for src, dst, length in edges:
        adjacency[src].append((dst, length))
        adjacency[dst].append((src, length))
    nearest_by_node = {}
    queue = sorted((0, source, source) for source in sources)
    while queue:
        distance, source, node = heapq.heappop(queue)
        if node not in nearest_by_node:
            nearest_by_node[node] = (distance, source)
            for neighbour, length in adjacency[node]:
                heapq.heappush(queue, (distance + length, source, neighbour))
    return nearest_by_node


def test_connected_components_handles_chains_hubs_and_dense_clusters(
    spark, as_if_large
):
    edges = generate_edge_case_graph(chain=600)
    expected = nearest(
        [(src, dst, 0) for src, dst, _ in edges],
        {node for edge in edges for node in edge[:2]},
    )
    labels = dict(
        graph.connected_components(
            create_df(spark, "src bigint, dst bigint", edges)
        ).collect()
    )
    assert labels.keys() == expected.keys()
    assert (
        len({(labels[node], expected[node]) for node in labels})
        == len(set(labels.values()))
        == len(set(expected.values()))
    )


def test_nearest_sources_converges_in_few_iterations_on_long_chain(spark, monkeypatch):
    edges = generate_edge_case_graph(chain=600)
    sources = [edges[0][0], edges[820][0], edges[-40][0], edges[-41][0], 42]
    spread_calls, original_spread = [], graph._spread
    monkeypatch.setattr(
        graph, "_spread", lambda *dfs: spread_calls.append(1) or original_spread(*dfs)
    )
    actual_df = graph.nearest_sources(
        create_df(spark, "src bigint, dst bigint, length int", edges),
        create_df(
            spark,
            "node bigint, source bigint",
            [(source, source) for source in sources * 2],
        ),
    )
    assert_same_rows(
        actual_df, [(node, *label) for node, label in nearest(edges, sources).items()]
    )
    assert len(spread_calls) < 15
