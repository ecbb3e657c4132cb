from collections import Counter
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pytest

from tablekeeper.llm.cross_polytope import HashTable, hadamard_transform
from tablekeeper.llm.neighbours import (
    IndexConfig,
    find_approximate_neighbours,
    update_neighbours,
    measure_recall,
)
from tablekeeper.llm.queries import similar_embeddings
from tests.building import create_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import read_sample_rows, table, with_clashing_columns

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(pa.float64())})


def dot_product(left, right):
    return reduce(add, (x * y for x, y in zip(left, right)), 0.0)


def reference_neighbours(queries, vectors, k):
    for query_id, query in queries:
        scored = sorted(
            (-dot_product(query, vector), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], start=1)
        )


def recall(retrieved, ground_truth):
    expected_pairs = {(row[0], row[2]) for row in ground_truth}
    return len(expected_pairs & {(row[0], row[2]) for row in retrieved}) / len(
        expected_pairs
    )


def test_fast_transform_matches_hadamard_matrix():
    matrix = reduce(np.kron, [np.array([[1, 1], [1, -1]])] * 4) / 4
    assert hadamard_transform(np.eye(16)) == pytest.approx(matrix)


@pytest.mark.parametrize("width, wanted", [(1, 5), (5, 1), (8, 90), (8, 1000)])
def test_probe_sequence_starts_at_home_bucket_and_covers_all_buckets(width, wanted):
    vectors = np.random.default_rng(0).normal(size=(20, width))
    hash_table = HashTable(width, wanted, seed=1)
    all_probes = hash_table.probes(vectors, hash_table.buckets)
    assert (
        hash_table.buckets >= wanted
        and (np.sort(all_probes) == np.arange(hash_table.buckets)).all()
    )
    assert (all_probes[:, 0] == hash_table.home(vectors * 1e300)).all()
    assert width == 1 or (all_probes[:, :7] == hash_table.probes(vectors, 7)).all()


def test_finds_nearby_vectors_by_probing_a_small_fraction_of_buckets():
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(300, 64))
    nearby_vectors = queries + 0.5 * rng.normal(size=queries.shape)
    hash_tables = [HashTable(64, 128**2, seed) for seed in range(4)]
    hits = [
        (
            hash_table.probes(queries, 40) == hash_table.home(nearby_vectors)[:, None]
        ).any(axis=1)
        for hash_table in hash_tables
    ]
    assert np.any(hits, axis=0).mean() > 0.95 and 4 * 40 / hash_tables[0].buckets < 0.01


def test_recall_and_exact_scores_on_sample_embeddings(spark, data):
    rows = read_sample_rows(data / "sf0.1", "embeddings", "vec_id", "embedding")
    neighbours = sorted(similar_embeddings(spark, str(data / "sf0.1")).collect())
    vectors = dict(rows)
    queries = [row for row in rows if row[0] % 20 == 0]
    assert 0.92 < recall(neighbours, reference_neighbours(queries, rows, 20)) < 1
    assert [row[:2] for row in neighbours] == [
        (query_id, rank) for query_id, _ in sorted(queries) for rank in range(1, 21)
    ]
    assert all(
        row.score == dot_product(vectors[row.query_id], vectors[row.vec_id])
        for row in neighbours
    )
    assert neighbours == sorted(
        neighbours, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )


def test_tuned_probe_depth_generalizes_when_vector_norms_vary_widely(spark):
    rng = np.random.default_rng(1)
    rows = list(
        enumerate(
            (rng.normal(size=(1500, 12)) * rng.lognormal(size=(1500, 1))).tolist()
        )
    )
    queries_df = table(spark, rows[:300], VECTOR_SCHEMA)
    vectors_df = table(spark, rows, VECTOR_SCHEMA)
    neighbours_df = find_approximate_neighbours(
        queries_df,
        vectors_df,
        10,
        IndexConfig(tables=3, bucket_rows=8, sampled_queries=100),
    )
    recall_at_k = recall(
        neighbours_df.collect(), reference_neighbours(rows[:300], rows, 10)
    )
    assert recall_at_k > 0.9 and measure_recall(
        neighbours_df, queries_df, vectors_df, 10
    ) == pytest.approx(recall_at_k)


def test_skewed_bucket_is_searched_exhaustively(spark, as_if_large):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(240, 4))
    vectors[::3], vectors[1::3] = 5, 5 + rng.normal(size=(80, 4)) * 1e-3
    rows = list(enumerate(vectors.tolist()))
    exhaustive_config = IndexConfig(tables=1, depth=8, tile_rows=16)
    neighbours_df = find_approximate_neighbours(
        table(spark, rows[::4], VECTOR_SCHEMA),
        table(spark, rows, VECTOR_SCHEMA),
        50,
        exhaustive_config,
    )
    assert_same_rows(neighbours_df, reference_neighbours(rows[::4], rows, 50))


def test_probing_continues_until_k_neighbours_are_found(spark):
    rows = list(enumerate(np.random.default_rng(3).normal(size=(60, 64)).tolist()))
    neighbours_df = find_approximate_neighbours(
        table(spark, rows[:9], VECTOR_SCHEMA),
        table(spark, rows, VECTOR_SCHEMA),
        20,
        IndexConfig(1, depth=1),
    )
    assert Counter(row.query_id for row in neighbours_df.collect()) == dict.fromkeys(
        range(9), 20
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, [1.0, 2.0]),
        (4, [0.0, 0.0, 1e-200]),
        (-5, [-2e100, 7.0]),
    ]
    edge_case_rows = [
        (1, [1.0, 2.0]),
        (2, [4.0]),
        (None, [9.0]),
        (6, None),
        (7, [1.0, None]),
        (8, []),
        (9, [0.0, -0.0]),
    ]
    edge_case_rows += [(10, [1.0, np.nan]), (11, [np.inf, 1.0]), (12, [-np.inf])]
    vectors_df = with_clashing_columns(
        table(spark, valid_rows + edge_case_rows, VECTOR_SCHEMA),
        ["query_id", "score", "rank", "cell", "floor"],
    )
    assert_same_rows(
        find_approximate_neighbours(vectors_df, vectors_df, 10, IndexConfig(tables=1)),
        reference_neighbours(valid_rows, valid_rows, 10),
    )


def test_single_vector_or_empty_input_returns_no_neighbours(spark):
    single_df = table(spark, [(1, [1.0])], VECTOR_SCHEMA)
    for queries_df, vectors_df in [
        (single_df, single_df),
        (single_df, single_df.limit(0)),
        (single_df.limit(0), single_df),
    ]:
        assert (
            find_approximate_neighbours(
                queries_df, vectors_df, 3, IndexConfig(tables=1)
            ).collect()
            == []
        )


def test_updates_neighbours_incrementally_without_original_vectors(spark):
    rows = list(enumerate(np.random.default_rng(4).normal(size=(900, 16)).tolist()))
    query_rows = rows[:600:10]
    new_vectors_df = table(spark, rows[600:], VECTOR_SCHEMA)
    config = IndexConfig(tables=2)
    queries_df = table(spark, query_rows, VECTOR_SCHEMA)
    ground_truth = list(reference_neighbours(query_rows, rows, 10))
    previous_rows = list(reference_neighbours(query_rows, rows[:600], 10))
    previous_df = create_df(
        spark, "query_id bigint, rank int, vec_id bigint, score double", previous_rows
    )
    updated_df = update_neighbours(previous_df, queries_df, new_vectors_df, 10, config)
    assert (
        recall(previous_rows, ground_truth) < 0.75
        and recall(updated_df.collect(), ground_truth) > 0.97
        and updated_df.count() == len(ground_truth)
    )
    assert_same_rows(
        update_neighbours(updated_df, queries_df, new_vectors_df, 10, config),
        updated_df,
    )
    assert_same_rows(
        update_neighbours(previous_df, queries_df, new_vectors_df.limit(0), 10, config),
        previous_rows,
    )
