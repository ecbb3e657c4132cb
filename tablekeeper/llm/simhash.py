"""Near-duplicate detection with SimHash, using the codewords of a covering code as blocking keys.

Two fingerprints at Hamming distance d differ by at most d // 2 bits in one of their 32-bit halves. Each half is mapped
to anchors, the codewords of a Hamming code with covering radius 1. A fingerprint's nearest anchor is its home anchor.
Replicating it to every anchor within the covering radius plus d // 2 guarantees that it reaches the home anchor of each
near duplicate (Afrati et al., 2014). For d = 3 the replication factor is 33 over 2**28 anchors; a single code over all
64 bits with enough anchors for a large corpus would need hundreds or thousands of replicas.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    from_json,
    isnull,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tablekeeper.llm.batches import (
    build_list_array,
    offsets,
    concat_ranges,
    slice_by_size,
    rebatch_by_text_size,
)
from tablekeeper.llm.components import label_components_by_min_node
from tablekeeper.llm.frames import document_key, key_documents, look_up
from tablekeeper.operators.joins import split_by_bloom_filter
from tablekeeper.operators.skew import repeat_rows
from tablekeeper.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_SEED = 42
_SLICE_BYTES = 2**18
_HALF_BITS = 32
_COVERING_RADIUS = 1
_MAX_BATCH_PAIRS = 2**20


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, bigint ``fingerprint`` and ``component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    Fingerprints within Hamming distance ``max_distance`` share an edge. ``component_id`` is the smallest id in the
    connected component, and is null only if all its ids are null. Texts are not truncated. Null and empty texts have
    fingerprint 0, so they share a group. Duplicate rows are preserved, other columns are ignored, and empty input
    returns no rows.
    """
    grouped = _with_group_leaders(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    grouped = grouped.selectExpr(
        "key.doc_id", "fingerprint", "leader.doc_id AS component_id", "count"
    )
    return repeat_rows(grouped, "count")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`, with all its columns.

    Null ids sort last. Ties on id and text are broken arbitrarily. Few of the retained texts are shuffled.
    """
    grouped = _with_group_leaders(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    duplicates = materialize(
        grouped.filter("key != leader OR count > 1").selectExpr(
            "key", "key != leader AS beaten"
        )
    )
    candidates, unique = split_by_bloom_filter(key_documents(docs), duplicates)
    # A single aggregation deduplicates rows (map-side first) and attaches the flag that marks them for removal.
    flagged = candidates.unionByName(duplicates, allowMissingColumns=True).groupBy(
        "key"
    )
    flagged = flagged.agg(
        any_value("row", ignoreNulls=True).alias("row"),
        count_if("beaten").alias("beaten"),
    )
    return unique.select("row.*").union(flagged.filter("beaten = 0").select("row.*"))


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bits set in over half of its shingles' XXH64 hashes, counting duplicate shingles.

    The text is split on ASCII whitespace and A to Z are lowercased. Fewer than ``shingle_words`` words form a single
    shingle.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_text_size([pa.record_batch({"text": texts})], _SLICE_BYTES)
        return pa.array(
            np.concatenate(
                [
                    _majority_bits(*_hash_shingles(b["text"], shingle_words))
                    for b in batches
                ]
            )
        )

    return simhash(text)


def _hash_shingles(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened shingle hashes and the shingle count per text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).cast(pa.binary())
    n_words = np.bincount(
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(), minlength=len(texts)
    )
    counts = np.maximum(n_words - length + 1, n_words > 0)
    starts = concat_ranges(offsets(n_words)[:-1], counts)
    lengths = np.repeat(np.minimum(n_words, length), counts)
    shingles = pc.binary_join(
        build_list_array(lengths, words.take(concat_ranges(starts, lengths))), b" "
    )
    return (
        np.fromiter(
            map(xxh64_intdigest, shingles.to_numpy(False), repeat(_SEED)),
            "<u8",
            len(shingles),
        ),
        counts,
    )


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bits set in over half of each group's hashes. Vectorized across groups, one byte at a time."""
    bins = 256 * np.repeat(np.arange(len(counts)), counts)
    bits = np.arange(256.0)[:, None] // 2 ** np.arange(8) % 2
    octets = hashes.view(np.uint8).reshape(-1, 8).T
    bit_counts = [
        np.bincount(bins + octet, minlength=256 * len(counts)).reshape(-1, 256) @ bits
        for octet in octets
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > counts[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return the ``fingerprint`` and row ``count`` for each document ``key``."""
    fingerprints = docs.select(
        document_key(), fingerprint(col("text"), shingle_words).alias("fingerprint")
    )
    return materialize(fingerprints.groupBy("key", "fingerprint").count())


def _with_group_leaders(df: DataFrame, max_distance: int) -> DataFrame:
    """Add a ``leader`` column with the smallest document key in each row's group, ordering null ids last."""

    def min_key(key: str) -> Column:
        return min_by(key, struct(isnull(f"{key}.doc_id"), key))

    distinct = materialize(df.groupBy("fingerprint").agg(min_key("key").alias("first")))
    components = label_components_by_min_node(
        find_spanning_links(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    linked = materialize(distinct.join(components, "fingerprint"))
    with_leader = look_up(
        linked,
        linked.groupBy("component").agg(min_key("first").alias("leader")),
        "component",
    )
    leaders = distinct.join(
        with_leader.select("fingerprint", "leader"), "fingerprint", "left"
    )
    return look_up(
        df,
        leaders.select("fingerprint", coalesce("leader", "first").alias("leader")),
        "fingerprint",
    )


def find_spanning_links(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = 512
) -> DataFrame:
    """Return a sparse set of edges (``src``, ``dst``) between distinct fingerprints.

    The edges give the same connected components as all pairs within ``max_distance``, but there are far fewer of them.
    At each anchor, the fingerprints that have it as their home anchor (``homes``) are compared with all fingerprints
    replicated to it (``visitors``). Skewed anchors are split into tiles of about ``tile_rows`` rows per side, which are
    distributed across tasks.
    """
    # An extra high bit distinguishes the upper halves and their anchors from the lower ones.
    lower = col("fingerprint").bitwiseAND(2**_HALF_BITS - 1)
    upper = shiftrightunsigned("fingerprint", _HALF_BITS) + 2**_HALF_BITS
    halves = fingerprints.select(
        "fingerprint", explode(array(lower, upper)).alias("half")
    )
    # Shuffle only distinct halves until anchors without candidate pairs are filtered out. Each anchor has few of them.
    anchor_window = Window.partitionBy("anchor")
    count_exprs = {
        "homes": F.sum(when(col("at_home"), col("count"))),
        "visitors": F.sum("count"),
    }
    anchors = _explode_anchors(
        halves.groupBy("half").count(), _COVERING_RADIUS + max_distance // 2
    )
    anchors = anchors.withColumns(
        {name: expr.over(anchor_window) for name, expr in count_exprs.items()}
    )
    replicas = look_up(
        halves, materialize(anchors.filter("homes > 0 AND visitors > 1")), "half"
    )

    def explode_tiles(side: str, on_side: Column) -> Column:
        """Assign a fingerprint to one tile on its own side and replicate it to every tile on the other side."""
        n_tiles = ceil(col(side) / tile_rows)
        assigned_tile = array(pmod(xxhash64("fingerprint"), n_tiles))
        return explode(
            when(on_side, assigned_tile).otherwise(sequence(lit(0), n_tiles - 1))
        )

    is_home_side = col("hosting")
    tiles = (
        replicas.withColumn(
            "hosting", explode(array_distinct(array("at_home", lit(False))))
        )
        .withColumn("home_tile", explode_tiles("homes", is_home_side))
        .withColumn("visitor_tile", explode_tiles("visitors", ~is_home_side))
        .groupBy("anchor", "home_tile", "visitor_tile")
        .agg(
            collect_list(when(is_home_side, col("fingerprint"))).alias("homes"),
            collect_list(when(~is_home_side, col("fingerprint"))).alias("visitors"),
        )
    )
    compare = partial(_compare_fingerprints, max_distance=max_distance)
    return tiles.select("homes", "visitors").mapInArrow(
        compare, "src bigint, dst bigint"
    )


def _explode_anchors(halves: DataFrame, radius: int) -> DataFrame:
    """Explode each ``half`` into one row per ``anchor`` within ``radius`` bits; ``at_home`` flags the nearest one.

    A word's syndrome is the XOR of its set bit positions, and anchors are the words with syndrome 0. The XOR masks that
    map a half to an anchor therefore share the half's syndrome, and the lowest-weight mask gives the home anchor.
    """
    masks_by_syndrome = [[] for _ in range(_HALF_BITS)]
    for weight in range(radius + 1):
        for positions in combinations(range(_HALF_BITS), weight):
            masks_by_syndrome[reduce(xor, positions, 0)].append(
                sum(1 << position for position in positions)
            )

    def syndrome_bit(bit: int) -> Column:
        parity_mask = sum(
            1 << position for position in range(_HALF_BITS) if position >> bit & 1
        )
        return bit_count(col("half").bitwiseAND(parity_mask)) % 2 * 2**bit

    syndrome = sum(syndrome_bit(bit) for bit in range(_HALF_BITS.bit_length() - 1))
    masks = from_json(lit(str(masks_by_syndrome)), "array<array<bigint>>")[syndrome]
    exploded = halves.select("*", posexplode(masks).alias("nth", "flip"))
    return exploded.selectExpr(
        *halves.columns, "half ^ flip AS anchor", "nth = 0 AS at_home"
    )


def _compare_fingerprints(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        home_counts, replica_counts = (
            side.value_lengths().to_numpy().astype(np.int64) for side in batch.columns
        )
        for chunk in slice_by_size(home_counts * replica_counts, _MAX_BATCH_PAIRS):
            home_fingerprints, replicas = (
                side.flatten().to_numpy() for side in batch[chunk].columns
            )
            pair_counts = np.repeat(replica_counts[chunk], home_counts[chunk])
            starts = np.repeat(offsets(replica_counts[chunk])[:-1], home_counts[chunk])
            pairs = np.stack(
                [
                    np.repeat(home_fingerprints, pair_counts),
                    replicas[concat_ranges(starts, pair_counts)],
                ]
            )
            distances = np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
            yield pa.record_batch(
                _to_star_edges(pairs[:, (distances > 0) & (distances <= max_distance)]),
                ["src", "dst"],
            )


def _to_star_edges(pairs: np.ndarray) -> list[np.ndarray]:
    """Reduce ``pairs`` to one edge from each non-root node to the smallest node in its connected component."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    edges = edges.reshape(pairs.shape)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != (next_roots := roots[roots])).any():
            roots = next_roots
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = nodes != nodes[roots]
    return [nodes[is_non_root], nodes[roots][is_non_root]]
