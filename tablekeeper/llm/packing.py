"""Bin-pack document pieces into as few training sequences as possible, with a lower bound on the optimal count.

Pieces are partitioned round-robin by descending length, so each partition has roughly the length distribution of the
corpus, and are packed with best-fit decreasing. Dual-feasible functions give a lower bound on each partition's sequence
count. A partition that reaches its bound is optimal. The others are paired up, and each pair repacks the pieces of its
underfilled sequences together.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from tablekeeper.llm.batches import offsets
from tablekeeper.operators.joins import union_all
from tablekeeper.operators.ranking import assign_ids, with_row_ids
from tablekeeper.session import materialize

PLACEMENT_COLUMNS = (
    "sequence_id",
    "offset",
    "partition",
    "partition_sequences",
    "partition_bound",
)
_PACKED_COLUMNS = ("row_id", "rank", "length", *PLACEMENT_COLUMNS)
_PACKED_SCHEMA = ", ".join(f"{name} bigint" for name in _PACKED_COLUMNS)
_NUM_DUAL_FEASIBLE_FUNCTIONS = 20


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    partition_rows: int = 16_384,
    repack_rounds: int = 2,
) -> DataFrame:
    """Pack ``pieces`` (``doc_id``, ``piece``, ``length`` and any others), adding or replacing ``PLACEMENT_COLUMNS``.

    Each piece starts at ``offset`` in sequence ``sequence_id``, whose pieces are contiguous and fit in ``capacity``.
    Each ``partition`` of about ``partition_rows`` pieces uses ``partition_sequences`` sequences, with a lower bound of
    ``partition_bound``. Partitions above their bound are paired and repacked up to ``repack_rounds`` times.

    Length ties are broken by ``doc_id`` (nulls first), then ``piece``. Duplicate rows are packed separately, and empty
    input returns no rows. Pieces whose length is null, non-positive or above the capacity are not packed and get null
    placement columns. Packing uses only the lengths; the other columns are shuffled at most once.
    """
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in pieces.columns
        if name.lower() not in PLACEMENT_COLUMNS
    ]
    indexed = with_row_ids(
        pieces.select("doc_id", "piece", "length", struct("*").alias("row"))
    )
    lengths = indexed.drop("row").filter(col("length").between(1, capacity))
    ranked = assign_ids(
        lengths, [desc("length"), "doc_id", "piece", "row_id"], "rank", start=0
    )

    def pack(partition: pd.DataFrame) -> pd.DataFrame:
        return _with_packing_stats(_pack_partition(partition, capacity), capacity)

    def repack(pair: pd.DataFrame) -> pd.DataFrame:
        return _with_packing_stats(_repack_partition_pair(pair, capacity), capacity)

    partition = (col("rank") % (ranked.count // partition_rows + 1)).alias("partition")
    partitioned = ranked.rows.select("row_id", "rank", "length", partition).groupBy(
        "partition"
    )
    current = materialize(partitioned.applyInPandas(pack, _PACKED_SCHEMA))
    completed = []
    above_bound = col("partition_sequences") > col("partition_bound")
    for attempt in range(repack_rounds):
        hash_order = [xxhash64("partition", lit(attempt)), "partition"]
        candidates = assign_ids(
            current.filter(above_bound).select("partition").distinct(),
            hash_order,
            "turn",
            start=0,
        )
        if candidates.count < 2:
            break
        pairs = current.filter(above_bound).join(
            candidates.rows.selectExpr("partition", "turn div 2 AS pair"), "partition"
        )
        completed.append(current.filter(~above_bound))
        current = materialize(
            pairs.groupBy("pair").applyInPandas(repack, _PACKED_SCHEMA)
        )
    packed = indexed.select("row_id", "row").join(
        union_all(*completed, current), "row_id", "left"
    )
    return packed.select(*passthrough_cols, *PLACEMENT_COLUMNS)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths``.

    Pieces with a null ``sequence_id`` are dropped.
    """
    pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias("ids")
    piece_cols = col("pieces.doc_id").alias("doc_ids"), col("pieces.length").alias(
        "lengths"
    )
    return (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(pieces)
        .select("sequence_id", ids, *piece_cols)
    )


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Pack items in order using best fit. Return each item's bin id (the index of the bin's first item) and offset."""
    bin_ids, item_offsets = [], []
    free_sizes = []
    bins_by_free_size = defaultdict(list)
    for item_idx, length in enumerate(lengths):
        best_idx = bisect_left(free_sizes, length)
        if best_idx == len(free_sizes):
            bin_id, free_size = item_idx, capacity
        else:
            free_size = free_sizes[best_idx]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_idx]
        bin_ids.append(bin_id)
        item_offsets.append(capacity - free_size)
        if not bins_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_id)
    return bin_ids, item_offsets


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the bin count, using the dual-feasible functions of Fekete and Schepers (2001).

    A dual-feasible function remaps lengths so that any items that fit in a bin still sum to at most one bin. This tries
    the identity and several step functions, each combined with every threshold. Items shorter than the threshold are
    ignored, and items that leave less free space than the threshold count as a full bin.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    mapped_sizes = [sizes]
    for num_steps in range(1, _NUM_DUAL_FEASIBLE_FUNCTIONS + 1):
        step, remainder = np.divmod((num_steps + 1) * sizes, capacity)
        mapped_sizes.append(
            np.where(remainder == 0, num_steps * sizes, step * capacity)
        )
    lower = np.arange(capacity // 2 + 1)
    upper = capacity - lower + 1
    full_bins = len(lengths) - offsets(counts)[upper]

    def compute_bound(values: np.ndarray) -> int:
        prefix_sums = offsets(values * counts)
        bin_size = values[-1]
        return (
            full_bins
            + (prefix_sums[upper] - prefix_sums[lower] + bin_size - 1) // bin_size
        ).max()

    return int(max(map(compute_bound, mapped_sizes)))


def _pack_partition(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Pack pieces by rank (descending length). Ranks are unique, so the first piece's rank is the sequence id."""
    pieces = pieces.sort_values("rank")
    bin_ids, piece_offsets = pack_best_fit(pieces["length"].tolist(), capacity)
    return pieces.assign(
        sequence_id=pieces["rank"].to_numpy()[bin_ids], offset=piece_offsets
    )


def _repack_partition_pair(pair: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Repack two partitions' underfilled sequences and redistribute them round-robin, only if that saves a sequence."""
    is_underfilled = pair.groupby("sequence_id")["length"].transform("sum") < capacity
    repacked = _pack_partition(pair[is_underfilled], capacity)
    codes, sequence_ids = pd.factorize(repacked["sequence_id"])
    if len(sequence_ids) >= pair.loc[is_underfilled, "sequence_id"].nunique():
        return pair
    partitions = np.unique(pair["partition"])
    return pd.concat(
        [
            pair[~is_underfilled],
            repacked.assign(partition=partitions[codes % len(partitions)]),
        ],
        ignore_index=True,
    )


def _with_packing_stats(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    partitions = pieces.groupby("partition")
    return pieces.assign(
        partition_sequences=partitions["sequence_id"].transform("nunique"),
        partition_bound=partitions["length"].transform(
            lambda lengths: bin_count_lower_bound(lengths.to_numpy(), capacity)
        ),
    )[list(_PACKED_COLUMNS)]
