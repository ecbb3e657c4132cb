"""Helpers shared by exact and approximate vector search."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tablekeeper.operators.skew import salted_join
from tablekeeper.session import materialize, get_shuffle_partitions

SearchFunction = Callable[[pa.Table, pa.Table], pa.Table]
_TILES_PER_TASK = 32
_MIN_TILE_ROWS = 128


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type | None = np.float64
) -> np.ndarray:
    """Stack vectors as the rows of a zero-padded matrix. If ``dtype`` is None, the element type is preserved."""
    components = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), dtype or components.dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        components
    )
    return matrix


def deduplicate_by_vec_id(df: DataFrame) -> DataFrame:
    """Return one row per non-null ``vec_id``, keeping its minimum ``vector``."""
    return (
        df.dropna(subset="vec_id")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def prune_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Drop duplicate vectors that cannot appear in any query's top ``k``.

    Identical vectors have the same score and ties go to the smaller id, so only the first ``k + 1`` duplicates are
    needed (one may be the query itself). Each task prunes its own rows before the shuffle.
    """
    # Sorting by the hash first avoids nearly all full vector comparisons.
    duplicate_rank = row_number().over(
        Window.partitionBy(xxhash64("vector"), "vector").orderBy("vec_id")
    )
    return (
        vectors.withColumn("copy", duplicate_rank)
        .filter(col("copy") <= k + 1)
        .drop("copy")
    )


def get_counts_and_width(*dfs: DataFrame) -> tuple[list[int], int]:
    """Return the row count of each DataFrame and the maximum ``vector`` dimension (at least 1)."""
    stats = [df.agg(F.count("*"), F.max(size("vector"))).first() for df in dfs]
    return [count for count, _ in stats], max(width or 1 for _, width in stats)


def search_by_cell(
    queries: DataFrame,
    vectors: DataFrame,
    search: SearchFunction,
    schema: str,
    tile_rows: int,
) -> DataFrame:
    """Apply ``search`` to the queries and vectors in each ``cell``.

    To balance the load across tasks, large cells are split into tiles of at most about ``tile_rows`` rows per side.
    Every query-vector pair in a cell is still compared exactly once.
    """
    sides, num_tasks = {
        "query_tile": queries,
        "data_tile": vectors,
    }, get_shuffle_partitions(queries.sparkSession)
    tagged = queries.selectExpr("cell", "true AS asks").union(
        vectors.selectExpr("cell", "false")
    )
    cell_sizes = tagged.groupBy("cell").agg(
        expr("count_if(asks) AS asking"), expr("count_if(NOT asks) AS stored")
    )
    cell_sizes = materialize(cell_sizes.filter("asking > 0 AND stored > 0"))
    num_rows, num_pairs = (
        cell_sizes.selectExpr("sum(asking + stored)", "sum(double(asking) * stored)")
        .fillna(0)
        .first()
    )
    num_tasks = max(
        num_tasks,
        int(num_rows / tile_rows + num_pairs / tile_rows**2) // _TILES_PER_TASK,
    )
    tile_size = min(max(num_rows // num_tasks, _MIN_TILE_ROWS), tile_rows)
    cells = cell_sizes.selectExpr(
        "cell",
        f"ceil(asking / {tile_size}) AS query_tiles",
        f"ceil(stored / {tile_size}) AS data_tiles",
    )

    def group_by_tile(tile_col: str, other_tile_col: str) -> GroupedData:
        df = salted_join(sides[tile_col], cells, "cell").withColumn(
            tile_col, pmod(xxhash64("vec_id"), col(f"{tile_col}s"))
        )
        df = df.withColumn(
            other_tile_col, explode(sequence(lit(0), col(f"{other_tile_col}s") - 1))
        )
        # Tiles are small but expensive to search, so AQE must not coalesce these partitions by size.
        return (
            df.drop("query_tiles", "data_tiles")
            .repartition(num_tasks, "cell", *sides)
            .groupBy("cell", *sides)
        )

    def search_tile(query_tile: pa.Table, data_tile: pa.Table) -> pa.Table:
        return (
            search(query_tile, data_tile)
            if query_tile.num_rows and data_tile.num_rows
            else pa.table({})
        )

    return (
        group_by_tile("query_tile", "data_tile")
        .cogroup(group_by_tile("data_tile", "query_tile"))
        .applyInArrow(search_tile, schema)
    )


def select_top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` distinct matches."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        matches.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
        .distinct()
    )


def with_score_threshold(
    queries: DataFrame, top_matches: DataFrame, k: int
) -> DataFrame:
    """Add ``floor``, the minimum score for new matches: the kth score in ``top_matches``, or -inf if there is none."""
    thresholds = top_matches.filter(col("rank") == k).selectExpr(
        "query_id AS vec_id", "double(score) AS floor"
    )
    return queries.join(thresholds, "vec_id", "left").fillna(-np.inf, "floor")
