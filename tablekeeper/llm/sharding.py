"""Assign rows to shards of nearly equal size, keeping each group in a single shard.

Groups go to the least-loaded shard in descending size order (longest processing time first; Graham, 1969). The heap
only needs the number of groups of each size, and groups with a total size of n have fewer than sqrt(2n) distinct sizes.
A single task can therefore stream that histogram and produce the same schedule as one heap over all groups.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lit,
    md5,
    octet_length,
    sequence,
    struct,
    unhex,
    xxhash64,
)

from tablekeeper.operators.ranking import assign_ids
from tablekeeper.operators.skew import salted_join
from tablekeeper.session import materialize, get_shuffle_partitions

# Per-document storage overhead in a shard, in addition to the text.
HEADER_BYTES = 16
_RANKS_PER_ROW = 4096
_ROWS_PER_BATCH = 10_000


def stored_size(text: Column) -> Column:
    """Return the text's UTF-8 byte length (0 if null) plus the header size."""
    return coalesce(octet_length(text), lit(0)).cast("bigint") + HEADER_BYTES


def text_digest(text: Column) -> Column:
    """Return the binary MD5 digest of the text, treating null as empty."""
    return unhex(md5(coalesce(text, lit(""))))


def assign_shards(
    df: DataFrame, shards: int, size: Column, group_key: Column, sort_key: Column
) -> DataFrame:
    """Add or replace each row's ``shard`` and its ``slot`` within that shard, both numbered consecutively from 0.

    Rows with the same ``group_key``, including null, get adjacent slots in one shard, ordered by ``sort_key``. No shard
    exceeds another by more than its smallest group, so a group larger than the average shard gets its own shard. Load
    ties go to the lowest shard, and among groups of equal size, lower keys get lower shards. A null ``size`` counts as
    0, but the minimum group size is 1. Duplicate rows get separate slots, and empty input returns no rows.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    sharding_cols = (
        struct(group_key.alias("value")).alias("group"),
        size.alias("size"),
        sort_key.alias("order"),
    )
    keyed = materialize(df.select(*sharding_cols, struct("*").alias("row")))
    groups = keyed.groupBy("group").agg(
        greatest(F.sum("size"), lit(1)).cast("bigint").alias("size")
    )
    # Detect hot keys by hash, since the group key may be of any type.
    sides = (
        side.withColumn("hash", xxhash64("group"))
        for side in (keyed, _assign_groups_to_shards(groups, shards))
    )
    assigned = assign_ids(
        salted_join(*sides, ["hash", "group"]), ["shard", "group", "order"], "place"
    ).rows
    shard_starts = broadcast(
        assigned.groupBy("shard").agg(F.min("place").alias("first"))
    )
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    return assigned.join(shard_starts, "shard").select(
        *passthrough_cols, "shard", (col("place") - col("first")).alias("slot")
    )


def write_shards(docs: DataFrame, shards: int, folder: str) -> None:
    """Write documents to a new directory as Parquet partitioned by shard, co-locating identical texts.

    Reading a shard's files in filename order yields its rows in ``slot`` order.
    """
    text = col("text")
    assigned = assign_shards(
        docs, shards, stored_size(text), text_digest(text), col("doc_id")
    )
    assigned.orderBy("shard", "slot").write.partitionBy("shard").parquet(folder)


def _assign_groups_to_shards(groups: DataFrame, shards: int) -> DataFrame:
    """Return the ``shard`` assigned to each ``group``."""
    ranked = assign_ids(groups, [desc("size"), "group"], "rank", start=0).rows
    histogram = (
        ranked.groupBy("size").count().repartition(1).sortWithinPartitions(desc("size"))
    )
    ranges = histogram.mapInArrow(
        partial(_plan_shard_ranges, shards=shards),
        "first bigint, last bigint, shard bigint",
    )
    ranks = ranges.repartition(
        get_shuffle_partitions(groups.sparkSession), "first"
    ).select(
        explode(sequence("first", "last")).alias("rank"),
        col("shard").cast("int").alias("shard"),
    )
    # Force a sort-merge join: the optimizer estimates the ranks at the histogram's row count and would broadcast them.
    return ranked.join(ranks.hint("merge"), "rank").select("group", "shard")


def _plan_shard_ranges(
    histogram: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield inclusive rank ranges (``first`` to ``last``) and the ``shard`` their groups are assigned to."""

    def iter_ranges() -> Iterator[dict]:
        heap = [(0, shard) for shard in range(shards)]
        rank = 0
        for batch in histogram:
            for size, count in zip(
                batch["size"].to_pylist(), batch["count"].to_pylist()
            ):
                for shard, num_groups in sorted(
                    distribute_groups(heap, size, count).items()
                ):
                    for first in range(rank, rank + num_groups, _RANKS_PER_ROW):
                        yield {
                            "first": first,
                            "last": min(first + _RANKS_PER_ROW, rank + num_groups) - 1,
                            "shard": shard,
                        }
                    rank += num_groups

    return (
        pa.RecordBatch.from_pylist(list(rows))
        for rows in batched(iter_ranges(), _ROWS_PER_BATCH)
    )


def distribute_groups(heap: list[tuple[int, int]], size: int, count: int) -> Counter:
    """Assign ``count`` equal-sized groups, updating the ``(load, shard)`` heap, and return the group count per shard.

    Water-filling gives the load level the shards would reach if groups were divisible. Groups that fit entirely below
    that level are the first the heap would assign, so they are assigned in bulk. This leaves at most about one group
    per shard to assign individually.
    """
    group_counts = Counter()
    if count > len(heap):
        prefix_sums = accumulate(sorted(load for load, _ in heap))
        level = min(
            (total + size * count) // num_filled
            for num_filled, total in enumerate(prefix_sums, start=1)
        )
        group_counts.update(
            {shard: max(level - load, 0) // size for load, shard in heap}
        )
        heap[:] = sorted(
            (load + group_counts[shard] * size, shard) for load, shard in heap
        )
    for _ in range(count - group_counts.total()):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        group_counts[shard] += 1
    return group_counts
