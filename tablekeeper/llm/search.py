"""Exact top-k inner product search using a single cover tree over queries and vectors.

The top level partitions both inputs into cells by nearest center, with centers chosen from a bounded sample. Each query
first searches its most promising cell, which gives a lower bound (threshold) on its kth score. Vector cells are then
pruned using an upper bound based on their covering radius: first against each query cell's lowest threshold, then
against each query's own. The rest of the tree is built and traversed in the task that processes a pair of cells.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    floor,
    forall,
    transform,
    when,
)

from tablekeeper.llm.batches import build_list_array
from tablekeeper.llm.cover_tree import (
    NO_SCORE,
    BELOW_THRESHOLD,
    DualTreeSearch,
    sample_farthest_points,
    inner_product_upper_bound,
)
from tablekeeper.llm.frames import evaluate_once, shuffle_cleanup, sample_rows
from tablekeeper.llm.vectors import (
    as_matrix,
    select_top_k_matches,
    prune_duplicate_vectors,
    get_counts_and_width,
    search_by_cell,
    deduplicate_by_vec_id,
    with_score_threshold,
)
from tablekeeper.session import materialize

# Centers are sent to every task and chosen from a sample on the driver, so larger tables get larger cells.
_MAX_CELLS = 4096
_MAX_SAMPLE_ELEMENTS = 2**21
_SAMPLES_PER_CELL = 8
_ROWS_PER_BATCH = 1024
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


@dataclass(frozen=True)
class SearchMetrics:
    """Accumulators for the number of query-vector ``tiles`` searched and ``pairs`` scored."""

    tiles: Accumulator
    pairs: Accumulator


@dataclass(frozen=True)
class _CellStats:
    """The ids (``numbers``), ``centers``, ``radii`` and ``sizes`` of one input's non-empty cells."""

    numbers: np.ndarray
    centers: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, assigned: DataFrame, centers: np.ndarray) -> _CellStats:
        stats = (
            assigned.groupBy("home")
            .agg(F.max("distance"), count("*"))
            .toArrow()
            .sort_by("home")
        )
        cell_ids, radii, sizes = (column.to_numpy() for column in stats.columns)
        return cls(cell_ids, centers[cell_ids], radii, sizes)


def quantize(vector: Column, scale: int = 256) -> Column:
    """Map each component to ``floor(scale * x)`` as a double. Null and non-finite components become null."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        # Doubles with a magnitude of at least 2**52 are already integers.
        return when(F.abs(scaled) < 2.0**52, floor(scaled).cast("double")).when(
            F.abs(scaled) < np.inf, scaled
        )

    return transform(vector, quantize_component)


def find_top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    cell_rows: int = 4096,
    leaf_size: int = 64,
    metrics: SearchMetrics | None = None,
) -> DataFrame:
    """Return each query's top ``k`` matches (all, if fewer): ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an array ``vector`` of integer values of any magnitude; other columns are ignored.
    Scores are exact, ties go to the smaller id, and a query never matches its own id. The search fails only if a score
    in the result would overflow a bigint. Shorter vectors are zero-padded, so an empty vector scores 0. Rows are
    deduplicated by id, keeping the vector that sorts first. Rows with a null id, vector or component are skipped. If
    either input is empty, no rows are returned. ``cell_rows`` and ``leaf_size`` affect only performance.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession

    def search_tile(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        sides = [
            (side["vec_id"].to_numpy(), as_matrix(side["vector"], width, None))
            for side in (query_table, vector_table)
        ]
        search = DualTreeSearch(
            *sides[0], *sides[1], k, leaf_size, query_table["floor"].to_numpy()
        ).run()
        if metrics:
            metrics.tiles.add(1)
            metrics.pairs.add(search.compared)
        has_score = search.scores != NO_SCORE
        query_ids = np.repeat(sides[0][0], has_score.sum(axis=1))
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": search.matches[has_score],
                "score": search.scores[has_score],
            }
        )

    def find_matches(routed: DataFrame) -> DataFrame:
        candidates = vectors.selectExpr("vec_id", "vector", "home AS cell")
        return search_by_cell(
            routed.select("vec_id", "vector", "floor", "cell"),
            candidates,
            search_tile,
            _MATCH_SCHEMA,
            cell_rows,
        )

    with shuffle_cleanup(spark):
        queries, vectors = materialize(_filter_valid_vectors(queries)), materialize(
            prune_duplicate_vectors(_filter_valid_vectors(vectors), k)
        )
        counts, width = get_counts_and_width(queries, vectors)
        if not all(counts):
            return select_top_k_matches(spark.createDataFrame([], _MATCH_SCHEMA), k)
        centers = _select_centers(vectors, 2 * counts[1] // cell_rows + 1, width)
        queries, vectors = _assign_cells(queries, centers), _assign_cells(
            vectors, centers
        )
        query_cells = _CellStats.of(queries, centers)
        vector_cells = _CellStats.of(vectors, centers)
        queries = materialize(
            queries.withColumn("first", _select_best_cell(vector_cells, k))
        )
        initial_matches = find_matches(
            queries.selectExpr("*", "first AS cell", "double('-inf') AS floor")
        )
        top_k = materialize(select_top_k_matches(initial_matches, k))
        extra_matches = find_matches(
            _route_queries(
                materialize(with_score_threshold(queries, top_k, k)),
                query_cells,
                vector_cells,
            )
        )
        top_k = materialize(
            select_top_k_matches(extra_matches.unionByName(top_k.drop("rank")), k)
        )
    if not top_k.filter(col("score") == BELOW_THRESHOLD).isEmpty():
        raise OverflowError("one of the best scores is too low for a bigint")
    return top_k


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_floating = dict(df.dtypes)["vector"] in ("array<double>", "array<float>")
    vector = evaluate_once(
        col("vector").cast("array<double>" if is_floating else "array<bigint>")
    )
    df = df.select(col("vec_id").cast("bigint").alias("vec_id"), vector.alias("vector"))
    return deduplicate_by_vec_id(
        df.filter(forall("vector", lambda value: F.abs(value.cast("double")) < np.inf))
    )


def _select_centers(vectors: DataFrame, target_count: int, width: int) -> np.ndarray:
    num_centers = max(
        min(
            target_count,
            _MAX_SAMPLE_ELEMENTS // (width * _SAMPLES_PER_CELL),
            _MAX_CELLS,
        ),
        1,
    )
    sample = (
        sample_rows(vectors, num_centers * _SAMPLES_PER_CELL, "vec_id")
        .toArrow()
        .sort_by("vec_id")
    )
    return sample_farthest_points(as_matrix(sample["vector"], width), num_centers)


def _iter_matrix_batches(vectors: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the vectors as matrices small enough to multiply by all centers."""
    return (
        as_matrix(vectors[i : i + _ROWS_PER_BATCH], width)
        for i in range(0, len(vectors), _ROWS_PER_BATCH)
    )


def _assign_cells(df: DataFrame, centers: np.ndarray) -> DataFrame:
    """Add the index of the nearest center as ``home``, and the ``distance`` to it."""

    @arrow_udf("struct<home: bigint, distance: double>")
    def find_nearest(batch: pa.Array) -> pa.Array:
        half_sq_norms = np.square(centers).sum(axis=1) / 2
        width = centers.shape[1]
        cell_ids = np.concatenate(
            [
                (points @ centers.T - half_sq_norms).argmax(axis=1)
                for points in _iter_matrix_batches(batch, width)
            ]
        )
        distances = np.linalg.norm(as_matrix(batch, width) - centers[cell_ids], axis=1)
        return pa.StructArray.from_arrays([cell_ids, distances], ["home", "distance"])

    return materialize(
        df.withColumn("nearest", find_nearest("vector")).select(
            "vec_id", "vector", "nearest.*"
        )
    )


def _select_best_cell(cells: _CellStats, k: int) -> Column:
    """Select the cell with the highest-scoring center among those large enough to supply a query's top ``k``."""
    is_eligible = cells.sizes >= min(k + 1, cells.sizes.max())
    cell_ids = cells.numbers[is_eligible]
    centers = cells.centers[is_eligible]

    @arrow_udf("bigint")
    def find_best_cell(batch: pa.Array) -> pa.Array:
        matrices = _iter_matrix_batches(batch, centers.shape[1])
        return pa.array(
            cell_ids[
                np.concatenate(
                    [(points @ centers.T).argmax(axis=1) for points in matrices]
                )
            ]
        )

    return find_best_cell("vector")


def _route_queries(
    queries: DataFrame, query_cells: _CellStats, vector_cells: _CellStats
) -> DataFrame:
    """Explode each query into one row per ``cell`` that cannot be pruned, excluding the cell it searched first."""
    min_thresholds = dict(queries.groupBy("home").agg(F.min("floor")).collect())

    @arrow_udf("array<bigint>")
    def find_candidate_cells(
        batch: pa.Array, cell_ids: pa.Array, thresholds: pa.Array
    ) -> pa.Array:
        points = as_matrix(batch, vector_cells.centers.shape[1])
        cell_ids = cell_ids.to_numpy()
        thresholds = thresholds.to_numpy()
        mask = np.zeros((len(points), len(vector_cells.numbers)), bool)
        for idx in np.searchsorted(query_cells.numbers, np.unique(cell_ids)):
            cell_id = query_cells.numbers[idx]
            bounds = inner_product_upper_bound(
                query_cells.centers[[idx]],
                query_cells.radii[idx],
                vector_cells.centers,
                vector_cells.radii,
            )
            candidates = np.flatnonzero(~(bounds[0] < min_thresholds[cell_id]))
            query_rows = np.flatnonzero(cell_ids == cell_id)
            for chunk in np.split(
                query_rows, range(_ROWS_PER_BATCH, len(query_rows), _ROWS_PER_BATCH)
            ):
                bounds = inner_product_upper_bound(
                    points[chunk],
                    0,
                    vector_cells.centers[candidates],
                    vector_cells.radii[candidates],
                )
                mask[np.ix_(chunk, candidates)] = ~(bounds < thresholds[chunk, None])
        return build_list_array(
            mask.sum(axis=1), np.broadcast_to(vector_cells.numbers, mask.shape)[mask]
        )

    routed = materialize(
        queries.withColumn("cells", find_candidate_cells("vector", "home", "floor"))
    )
    return routed.withColumn("cell", explode("cells")).filter("cell != first")
