"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH.

A single pass assigns every vector to a bucket in each hash table. Each query probes its nearest buckets, and the
candidates in them are scored exactly. Tables are processed sequentially, so only one is shuffled at a time and each
emits only matches that improve on the previous tables' results.

The number of buckets a query must probe depends on the data. This probe depth is tuned on a bounded query sample, whose
ground truth is computed in one scan. Results for the sampled queries still come from the hash tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    broadcast,
    col,
    exists,
    explode,
    greatest,
    isnull,
)

from tablekeeper.llm.batches import build_list_array
from tablekeeper.llm.cross_polytope import HashTable
from tablekeeper.llm.frames import shuffle_cleanup, sample_rows
from tablekeeper.llm.vectors import (
    as_matrix,
    select_top_k_matches,
    prune_duplicate_vectors,
    get_counts_and_width,
    search_by_cell,
    deduplicate_by_vec_id,
    with_score_threshold,
)
from tablekeeper.session import materialize, release, replace_materialized

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
_MAX_BATCH_SCORES = 2**21
# Probe depth multiplier for queries whose buckets contain too few candidates.
_WIDENING_FACTOR = 16


@dataclass(frozen=True)
class IndexConfig:
    """LSH settings: the number of hash ``tables``, maximum average bucket size (``bucket_rows``) and target ``recall``.

    Unless ``depth`` is set, the probe depth is tuned to that recall on up to ``sampled_queries`` queries. ``tile_rows``
    only controls how work is split within a large bucket; the whole bucket is still searched.
    """

    tables: int = 4
    bucket_rows: int = 512
    recall: float = 0.95
    sampled_queries: int = 256
    depth: int | None = None
    tile_rows: int = 2048
    seed: int = 0

    def __post_init__(self):
        sizes = self.tables, self.bucket_rows, self.sampled_queries, self.tile_rows
        if (
            min(sizes) < 1
            or not 0 < self.recall <= 1
            or (self.depth is not None and self.depth < 1)
        ):
            raise ValueError(
                "sizes must be at least 1, and the recall above 0 and at most 1"
            )


def find_approximate_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int, index: IndexConfig = IndexConfig()
) -> DataFrame:
    """Return each query's approximate top ``k`` matches as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and a numeric array ``vector``; other columns are ignored. The score is the inner
    product without normalization, summed in component order in double precision. Ties go to the smaller id, and a query
    never matches its own id. Probing continues until a query has ``k`` matches or no candidates remain.

    Rows are skipped if the id or vector is null, or if the vector is empty, all zeros or has a null or non-finite
    component. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the vector that sorts first. If
    either input is empty, no rows are returned.
    """
    return update_neighbours(
        queries.sparkSession.createDataFrame([], _MATCH_SCHEMA).limit(0),
        queries,
        vectors,
        k,
        index,
    )


def update_neighbours(
    previous_matches: DataFrame,
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    index: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Incrementally update ``previous_matches`` with the ``vectors`` added since the last search.

    Only the new vectors are hashed and shuffled, and tasks emit only scores that reach a query's current kth best.
    Matches are deduplicated, so the update is idempotent; an id must not be reused with a different vector. With no
    queries or vectors, the top ``k`` previous matches are returned. Otherwise see :func:`find_approximate_neighbours`.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    best = select_top_k_matches(previous_matches, k)
    with shuffle_cleanup(spark):
        queries, vectors = materialize(_filter_valid_vectors(queries)), materialize(
            prune_duplicate_vectors(_filter_valid_vectors(vectors), k)
        )
        (num_queries, num_vectors), width = get_counts_and_width(queries, vectors)
        if not num_queries or not num_vectors:
            return best
        target_buckets = num_vectors // index.bucket_rows + 1
        tables = [
            HashTable(width, target_buckets, index.seed * index.tables + table_id)
            for table_id in range(index.tables)
        ]
        depth = index.depth or _tune_probe_depth(queries, vectors, k, tables, index)
        bucketed_vectors = _assign_buckets(vectors, tables)
        probe = partial(_probe, k=k, tile_rows=index.tile_rows)
        for table, table_vectors in zip(tables, bucketed_vectors):
            best = probe(best, queries, table, table_vectors, depth)
        while depth < tables[0].buckets:
            complete_query_ids = best.filter(col("rank") == k).selectExpr(
                "query_id AS vec_id"
            )
            incomplete_queries = queries.join(complete_query_ids, "vec_id", "left_anti")
            if incomplete_queries.isEmpty():
                break
            depth *= _WIDENING_FACTOR
            best = probe(
                best, incomplete_queries, tables[0], bucketed_vectors[0], depth
            )
    return best


def measure_recall(
    matches: DataFrame,
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    sample_size: int = 1000,
) -> float:
    """Return recall@k of ``matches`` on up to ``sample_size`` queries, or 1 if there are no true matches."""
    sampled_queries = materialize(
        sample_rows(_filter_valid_vectors(queries), sample_size, "vec_id")
    )
    vectors = materialize(_filter_valid_vectors(vectors))
    ground_truth = _find_exact_matches(
        sampled_queries.toArrow(),
        vectors,
        k,
        get_counts_and_width(sampled_queries, vectors)[1],
    )
    hits = ground_truth.join(
        matches.selectExpr("query_id", "vec_id", "true AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.selectExpr("coalesce(avg(int(hit IS NOT NULL)), 1D)").first()[0]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("bigint").alias("vec_id"), "vector")
    if dict(df.dtypes)["vector"] != "array<float>":
        df = df.withColumn("vector", col("vector").cast("array<double>"))
    # Spark orders NaN above infinity, so the upper bound also rejects NaN.
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    return deduplicate_by_vec_id(
        df.filter((max_abs > 0) & (max_abs < np.inf) & ~exists("vector", isnull))
    )


def _assign_buckets(vectors: DataFrame, tables: list[HashTable]) -> list[DataFrame]:
    """Return each table's vectors with their bucket as ``cell``. They are materialized once; ``vectors`` is released."""

    @arrow_udf("array<bigint>")
    def hash_to_buckets(batch: pa.Array) -> pa.Array:
        matrix = as_matrix(batch, tables[0].width)
        buckets = np.column_stack([table.home(matrix) for table in tables])
        return build_list_array(np.full(len(buckets), len(tables)), buckets.ravel())

    hashed = replace_materialized(
        vectors, vectors.withColumn("homes", hash_to_buckets("vector"))
    )
    return [
        hashed.selectExpr("vec_id", "vector", f"homes[{table_id}] AS cell")
        for table_id in range(len(tables))
    ]


def _probe(
    best: DataFrame,
    queries: DataFrame,
    table: HashTable,
    placed: DataFrame,
    depth: int,
    k: int,
    tile_rows: int,
) -> DataFrame:
    """Probe one table's bucketed vectors (``placed``) and merge the candidates into the current ``best`` matches."""

    @arrow_udf("array<bigint>")
    def find_nearest_buckets(batch: pa.Array) -> pa.Array:
        buckets = table.probes(as_matrix(batch, table.width), min(depth, table.buckets))
        return build_list_array(
            np.full(len(buckets), buckets.shape[1]), buckets.ravel()
        )

    bucketed_queries = materialize(
        with_score_threshold(queries, best, k).withColumn(
            "cell", find_nearest_buckets("vector")
        )
    )
    rerank = partial(_rerank, k=k, width=table.width)
    candidates = search_by_cell(
        bucketed_queries.withColumn("cell", explode("cell")),
        placed,
        rerank,
        _MATCH_SCHEMA,
        tile_rows,
    )
    best = materialize(
        select_top_k_matches(candidates.unionByName(best.drop("rank")), k)
    )
    release(bucketed_queries)
    return best


def _rerank(
    asked: pa.Table, data: pa.Table | pa.RecordBatch, k: int, width: int
) -> pa.Table:
    """For each query in ``asked``, return the top ``k`` matches in ``data`` that reach its score threshold (``floor``).

    Rounding in a matrix product varies with the matrix shape. It is therefore only used to select candidates, with a
    tolerance for rounding error, and the returned scores are summed component by component.
    """
    query_ids = asked["vec_id"].to_numpy()
    vec_ids = data["vec_id"].to_numpy()
    thresholds = asked["floor"].to_numpy()
    queries = as_matrix(asked["vector"], width)
    vectors = as_matrix(data["vector"], width)
    tolerance = (
        4
        * width
        * np.finfo(float).eps
        * (np.abs(queries) @ np.abs(vectors).max(axis=0))
    )
    matches = []
    chunk_size = max(_MAX_BATCH_SCORES // len(vec_ids), 1)
    components = list(zip(queries.T.copy(), vectors.T.copy()))
    for chunk in np.split(
        np.arange(len(query_ids)), range(chunk_size, len(query_ids), chunk_size)
    ):
        not_self = query_ids[chunk, None] != vec_ids
        approx_scores = np.where(not_self, queries[chunk] @ vectors.T, -np.inf)
        kth_scores = (
            np.partition(approx_scores, -k)[:, -k] if len(vec_ids) >= k else -np.inf
        )
        rows, cols = np.nonzero(
            not_self
            & ~(
                approx_scores
                < (np.maximum(kth_scores, thresholds[chunk]) - tolerance[chunk])[
                    :, None
                ]
            )
        )
        rows, scores = chunk[rows], np.zeros(len(rows))
        for query_component, vector_component in components:
            scores += query_component.take(rows) * vector_component.take(cols)
        order = np.lexsort((vec_ids[cols], -scores, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        matches.append(
            pa.table(
                {
                    "query_id": query_ids[rows[top_k]],
                    "vec_id": vec_ids[cols[top_k]],
                    "score": scores[top_k],
                }
            )
        )
    return pa.concat_tables(matches)


def _find_exact_matches(
    sampled_queries: pa.Table, vectors: DataFrame, k: int, width: int
) -> DataFrame:
    """Find the exact top ``k`` matches for a small query sample with a single brute-force scan of the vectors."""
    sampled_queries = sampled_queries.append_column(
        "floor", pa.array(np.full(sampled_queries.num_rows, -np.inf))
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rerank(sampled_queries, batch, k, width).to_batches()

    return select_top_k_matches(vectors.mapInArrow(scan, _MATCH_SCHEMA), k)


def _tune_probe_depth(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    tables: list[HashTable],
    index: IndexConfig,
) -> int:
    """Return the minimum number of probes per table that reaches the target recall on the sampled queries."""
    width = tables[0].width
    sampled_queries = (
        sample_rows(queries, index.sampled_queries, "vec_id")
        .toArrow()
        .sort_by("vec_id")
    )
    # Safe to broadcast: at most k rows per sampled query.
    ground_truth = broadcast(
        materialize(_find_exact_matches(sampled_queries, vectors, k, width))
    )
    ground_truth = (
        vectors.join(ground_truth, "vec_id").select("query_id", "vector").toArrow()
    )
    if not ground_truth.num_rows:
        return 1
    query_indices = np.searchsorted(
        sampled_queries["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    buckets_by_table = [
        table.home(as_matrix(ground_truth["vector"], width)) for table in tables
    ]
    depth = 1
    while True:
        depth = 8 * depth
        required_depths = np.full(len(query_indices), np.inf)
        for query_index, query in enumerate(
            as_matrix(sampled_queries["vector"], width)
        ):
            neighbour_rows = np.flatnonzero(query_indices == query_index)
            for table, buckets in zip(tables, buckets_by_table):
                hit_indices, probe_indices = np.nonzero(
                    buckets[neighbour_rows, None] == table.probes(query[None], depth)
                )
                np.minimum.at(
                    required_depths, neighbour_rows[hit_indices], probe_indices + 1
                )
        if (
            min_depth := np.quantile(
                required_depths, index.recall, method="inverted_cdf"
            )
        ) < np.inf:
            return int(min_depth)
