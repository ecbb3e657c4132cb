"""Substring deduplication: remove passages that occur more than once in a corpus.

Each sliding window of a fixed number of words gets a Rabin-Karp hash. Spark partitions the hashes into buckets and
counts them. Repeated windows are then mapped back to their documents and merged into maximal spans.

Each window takes about 12 bytes in the shuffle: a 64-bit hash plus its position in a block of documents that were read
together. A third, independent hash selects its bucket. Buckets hold about a million windows regardless of corpus size,
so the collision probability per window stays near 2**-44.

Each block emits one row (a packet) per bucket. In a large corpus each packet would hold only a window or two, so a
two-stage shuffle is used instead: each block emits one packet to each of a few relay buckets. There, packets from many
blocks are bundled and repartitioned into that relay's final buckets as if they were the documents of a single block.
Repeated windows are mapped back through the same two stages.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tablekeeper.llm.batches import (
    SLICE_BYTES,
    Tokens,
    build_list_array,
    offsets,
    concat_ranges,
    split_words,
    from_utf8_buffers,
    rebatch_by_text_size,
    to_utf8_buffers,
)
from tablekeeper.llm.frames import document_key, shuffle_cleanup, key_documents
from tablekeeper.operators.joins import split_by_bloom_filter
from tablekeeper.session import materialize, session_settings, get_shuffle_partitions

WINDOW_WORDS = 35
# (prime modulus, base) for each hash. The primes are just below 2**32, so products fit in 64 bits.
_HASH_PARAMS = (
    (4_294_967_291, 2_654_435_761),
    (4_294_967_279, 2_246_822_519),
    (4_294_967_231, 3_266_489_917),
)
# Sentinel hash for windows that repeat within their block. No pair of residues packs to this value.
_KNOWN_REPEAT = -1
# At the default block size, each task reads the windows of about 64 MB of text, regardless of corpus size.
_BUCKETS_PER_TASK = 16
# Maximum number of buckets for a single-stage shuffle. At this limit a packet still holds about 40 windows.
MAX_FAN_OUT = 2**14
# Hashing and span removal use many times the text's size in memory, so they run on chunks of this size.
_PIECE_BYTES = 2**19
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_PACKET_SCHEMA = (
    "bucket bigint, hashes array<bigint>, steps array<bigint>, onward array<int>"
)


def strip_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Remove repeated passages from each row of ``docs`` (``doc_id``, ``text``).

    Words are delimited by ASCII whitespace. A word is removed if it is in a window of ``window`` words that also occurs
    elsewhere, including in the same text or in a duplicate row. Every occurrence is removed. The result has ``doc_id``,
    ``n_words``, ``n_removed``, the ``spans`` of removed words (zero-based ``start``, exclusive ``end``) and the
    remaining ``text``, with the whitespace between retained words preserved.

    Texts are not truncated. Null and empty texts have no words and are returned unchanged. Null ids are preserved,
    other columns are ignored, and empty input returns no rows. ``block_bytes`` only affects performance.
    """
    candidates, unaffected = _with_spans(
        docs.select("doc_id", "text"), window, block_bytes
    )
    result = candidates.unionByName(unaffected.withColumn("spans", array())).withColumn(
        "cut", _remove_spans_column()
    )
    return result.selectExpr(
        "key.doc_id",
        "cut.n_words",
        "cut.n_removed",
        "spans",
        "string(cut.text) AS text",
    )


def deduplicate_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, length_column: str | None = None
) -> DataFrame:
    """Strip ``text`` as in :func:`strip_repeated_passages`, keeping all columns and dropping rows that become empty.

    If ``length_column`` is given, it is set to the remaining character count in each modified row.
    """
    candidates, unaffected = _with_spans(docs, window, SLICE_BYTES)
    stripped = candidates.withColumn("cut", _remove_spans_column()).filter(
        "cut.n_removed = 0 OR cut.n_removed < cut.n_words"
    )
    text = col("cut.text").cast("string")
    row = col("row").withField("text", text)
    if length_column:
        row = row.withField(
            length_column, length(text).cast(docs.schema[length_column].dataType)
        )
    stripped = stripped.select(
        "key", when(col("cut.n_removed") > 0, row).otherwise(col("row"))
    )
    return unaffected.union(stripped).select("row.*")


def _with_spans(
    docs: DataFrame, window: int, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split the keyed documents into candidates, joined with any ``spans``, and the rest, which are not shuffled."""
    if window < 1:
        raise ValueError("a window must have at least one word")
    spans = _find_repeated_spans(docs, window, block_bytes)
    candidates, unaffected = split_by_bloom_filter(key_documents(docs), spans)
    return (
        candidates.join(spans.hint("merge"), "key", "left").withColumn(
            "spans", coalesce("spans", array())
        ),
        unaffected,
    )


def _remove_spans_column() -> Column:
    @arrow_udf("struct<n_words: bigint, n_removed: bigint, text: binary>")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        batches = rebatch_by_text_size(
            [pa.record_batch({"text": texts, "spans": spans})], _PIECE_BYTES
        )
        return pa.concat_arrays([_remove_spans(*batch.columns) for batch in batches])

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for filters on its result.
    return remove_spans_udf.asNondeterministic()("row.text", "spans")


def _find_repeated_spans(docs: DataFrame, window: int, block_bytes: int) -> DataFrame:
    """Return ``key`` and ``spans`` for each document that contains a repeated passage."""
    spark = docs.sparkSession
    texts = docs.select(document_key(), "text")
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = max(total_bytes // block_bytes, get_shuffle_partitions(spark))
    n_partitions = max(n_buckets // _BUCKETS_PER_TASK, get_shuffle_partitions(spark))
    fan_out, relayed = plan_fan_out(n_buckets)
    key_type = texts.schema["key"].dataType.simpleString()
    block_ddl = (
        f"block bigint, documents array<struct<key: {key_type}, first_word: bigint>>"
    )
    bundle_ddl = f"block bigint, documents array<struct<key: struct<{block_ddl}>, first_word: bigint>>"

    def relay(bundle: pa.Table) -> pa.Table:
        return _relay_packets(bundle, fan_out)

    def merge(repeats: pa.Table) -> pa.Table:
        return _merge_windows(repeats, window)

    # Sort so that a retried task builds the same blocks regardless of input row order.
    ordered = texts.sortWithinPartitions("key.doc_id", "key.text_hash")
    to_packets = partial(
        deal_windows,
        window=window,
        fan_out=fan_out,
        relayed=relayed,
        block_bytes=block_bytes,
    )
    packets = ordered.withColumn("row", monotonically_increasing_id()).mapInArrow(
        to_packets, f"{block_ddl}, {_PACKET_SCHEMA}"
    )
    if relayed:
        bundles = packets.withColumn(
            "bundle", col("bucket") * fan_out + pmod(xxhash64("block"), lit(fan_out))
        )
        packets = bundles.groupBy("bundle").applyInArrow(
            relay, f"{bundle_ddl}, {_PACKET_SCHEMA}"
        )
        repeats = packets.groupBy("bucket").applyInArrow(
            _find_repeated_windows, f"{bundle_ddl}, places array<bigint>"
        )
        repeats = repeats.groupBy("block").applyInArrow(
            _find_bundle_repeats, f"{block_ddl}, places array<bigint>"
        )
    else:
        repeats = packets.groupBy("bucket").applyInArrow(
            _find_repeated_windows, f"{block_ddl}, places array<bigint>"
        )
    spans = repeats.groupBy("block").applyInArrow(
        merge, f"key {key_type}, spans array<struct<start: bigint, end: bigint>>"
    )
    # The shuffle files are larger than the corpus, so clean them up as soon as the spans are materialized.
    with shuffle_cleanup(spark), session_settings(
        spark, {"spark.sql.shuffle.partitions": str(n_partitions)}
    ):
        return materialize(spans.distinct())


def plan_fan_out(n_buckets: int) -> tuple[int, bool]:
    """Return the per-stage fan-out for ``n_buckets`` buckets and whether a second (relay) stage is needed."""
    return (
        (n_buckets, False)
        if n_buckets <= MAX_FAN_OUT
        else (math.isqrt(n_buckets - 1) + 1, True)
    )


def compute_window_hashes(
    words: Tokens, starts: np.ndarray, window: int
) -> list[np.ndarray]:
    """Compute three polynomial hashes per window, each modulo a prime, with the word digests as coefficients.

    Instead of a rolling update, each hash is the difference of two prefix sums, normalized to position 0.
    """
    digests = b"".join(
        map(
            xxh3_128_digest,
            words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False),
        )
    )
    hashes, n_words = [], len(words.codes)
    for digest, (prime, base) in zip(
        np.frombuffer(digests, "<u4").reshape(-1, 4).T, _HASH_PARAMS
    ):
        prefix_sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(
            digest[words.codes] * _modular_powers(base, n_words, prime) % prime,
            out=prefix_sums[1:],
        )
        inverse_powers = _modular_powers(pow(base, -1, prime), n_words, prime)[starts]
        hashes.append(
            (prefix_sums[starts + window] - prefix_sums[starts])
            % prime
            * inverse_powers
            % prime
        )
    return hashes


def _modular_powers(base: int, count: int, prime: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        powers = np.append(
            powers,
            powers[: count - len(powers)] * pow(base, len(powers), prime) % prime,
        )
    return powers[:count]


def _find_duplicate_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: the hashes that occur more than once, and the first occurrence of each distinct hash."""
    order = np.argsort(hashes)
    group_starts = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
    counts = np.diff(group_starts, append=len(hashes))
    is_repeated = np.zeros(len(hashes), bool)
    is_first = np.zeros(len(hashes), bool)
    is_repeated[order] = np.repeat(counts > 1, counts)
    is_first[np.minimum.reduceat(order, group_starts)] = True
    return is_repeated, is_first


def deal_windows(
    batches: Iterator[pa.RecordBatch],
    window: int,
    fan_out: int,
    relayed: bool,
    block_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the packets for each block of documents (``key``, ``text`` and a unique ``row`` id)."""
    for batch in rebatch_by_text_size(batches, block_bytes):
        hashed = (
            _hash_text_windows(chunk["text"], window)
            for chunk in rebatch_by_text_size([batch], _PIECE_BYTES)
        )
        counts, hashes, routing_hashes = map(np.concatenate, zip(*hashed))
        word_offsets = offsets(counts)[:-1]
        positions = concat_ranges(word_offsets, np.maximum(counts - window + 1, 0))
        documents = pa.StructArray.from_arrays(
            [batch["key"], word_offsets], ["key", "first_word"]
        )
        yield _build_packets(
            batch["row"][0].as_py(),
            documents,
            positions,
            hashes,
            routing_hashes,
            fan_out,
            relayed,
        )


def _hash_text_windows(
    texts: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word count of each text, and the 64-bit hash and routing hash of each window."""
    words = split_words(texts)
    counts = words.counts()
    high, low, routing_hashes = compute_window_hashes(
        words,
        concat_ranges(offsets(counts)[:-1], np.maximum(counts - window + 1, 0)),
        window,
    )
    return counts, (high << 32 | low).view(np.int64), routing_hashes.astype(np.uint32)


def _build_packets(
    block: int,
    documents: pa.StructArray,
    positions: np.ndarray,
    hashes: np.ndarray,
    routing_hashes: np.ndarray,
    fan_out: int,
    relayed: bool,
) -> pa.RecordBatch:
    """Build one packet per bucket with a block's window ``hashes`` and delta-encoded positions (``steps``).

    If ``relayed``, the bucket is a relay bucket and ``onward`` holds each window's second-stage target. Hashes are
    deduplicated within the block so that a very common passage does not skew its bucket. One extra row holds the
    block's ``documents`` and the windows already known to repeat.
    """
    targets = (routing_hashes % fan_out).astype(np.min_scalar_type(fan_out))
    is_repeated, is_first = _find_duplicate_hashes(hashes)
    distinct_indices = np.flatnonzero(is_first & (hashes != _KNOWN_REPEAT))
    distinct_indices = distinct_indices[
        np.argsort(targets[distinct_indices], kind="stable")
    ]
    buckets, counts = np.unique(targets[distinct_indices], return_counts=True)

    counts = np.append(counts, is_repeated.sum())
    order = np.append(distinct_indices, np.flatnonzero(is_repeated))
    deltas = np.diff(positions[order], prepend=0)
    packet_starts = offsets(counts)[:-1][counts > 0]
    deltas[packet_starts] = positions[order[packet_starts]]
    next_targets = (
        routing_hashes[order if relayed else []] // fan_out % fan_out
    ).astype(np.int32)
    return pa.record_batch(
        {
            "block": np.full(len(counts), block),
            "documents": build_list_array(
                np.append(np.zeros(len(buckets), int), len(documents)), documents
            ),
            "bucket": np.append(
                buckets.astype(np.int64), xxh3_64_intdigest(block.to_bytes(8)) % fan_out
            ),
            "hashes": build_list_array(
                counts,
                np.append(hashes[distinct_indices], np.full(counts[-1], _KNOWN_REPEAT)),
            ),
            "steps": build_list_array(counts, deltas),
            "onward": build_list_array(counts * relayed, next_targets),
        }
    )


def _places(packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's packet row index and its decoded position within its block."""
    counts = pc.list_value_length(packets["steps"]).to_numpy()
    rows = np.repeat(np.arange(len(counts)), counts)
    prefix_sums = offsets(pc.list_flatten(packets["steps"]).to_numpy())
    return rows, prefix_sums[1:] - prefix_sums[offsets(counts)[:-1]][rows]


def _relay_packets(bundle: pa.Table, fan_out: int) -> pa.Table:
    """Repartition a bundle from one relay bucket into final buckets, treating each packet as a document in a block."""
    bundle = bundle.take(
        np.lexsort(
            [
                pc.list_value_length(bundle["documents"]).to_numpy(),
                bundle["block"].to_numpy(),
            ]
        )
    )
    (rows, positions), extents = _places(bundle), np.ones(bundle.num_rows, np.int64)
    np.maximum.at(extents, rows, positions + 1)
    starts = offsets(extents)[:-1]
    sources = bundle.select(["block", "documents"]).to_struct_array().combine_chunks()
    members = pa.StructArray.from_arrays([sources, starts], ["key", "first_word"])
    hashes, targets = (
        pc.list_flatten(bundle[name]).to_numpy() for name in ("hashes", "onward")
    )
    packets = _build_packets(
        bundle["bundle"][0].as_py(),
        members,
        positions + starts[rows],
        hashes,
        targets,
        fan_out,
        False,
    )
    buckets = pc.add(packets["bucket"], bundle["bucket"][0].as_py() * fan_out)
    return pa.table(packets).set_column(
        packets.schema.get_field_index("bucket"), "bucket", buckets
    )


def _find_repeated_windows(bucket: pa.Table) -> pa.Table:
    """Return, per block, the positions (``places``) of the windows whose hash occurs more than once in the bucket."""
    is_repeated, _ = _find_duplicate_hashes(
        pc.list_flatten(bucket["hashes"]).to_numpy()
    )
    rows, positions = _places(bucket)
    counts = np.bincount(rows[is_repeated], minlength=bucket.num_rows)
    repeats = bucket.select(["block", "documents"]).append_column(
        "places", build_list_array(counts, positions[is_repeated])
    )
    return repeats.filter(
        (counts > 0) | (pc.list_value_length(bucket["documents"]).to_numpy() > 0)
    )


def _map_windows_to_documents(
    block: pa.Table,
) -> tuple[pa.StructArray, np.ndarray, np.ndarray]:
    """Return a block's document keys and, in order, each repeated window's document index and position within it."""
    documents = pc.list_flatten(block["documents"]).combine_chunks()
    word_offsets = documents.field("first_word").to_numpy()
    positions = np.sort(pc.list_flatten(block["places"]).to_numpy())
    doc_indices = np.searchsorted(word_offsets, positions, side="right") - 1
    return documents.field("key"), doc_indices, positions - word_offsets[doc_indices]


def _find_bundle_repeats(bundle: pa.Table) -> pa.Table:
    """Map a bundle's repeated windows back to their source blocks."""
    sources, source_indices, positions = _map_windows_to_documents(bundle)
    counts = np.bincount(source_indices, minlength=len(sources))
    repeats = pa.Table.from_struct_array(sources).append_column(
        "places", build_list_array(counts, positions)
    )
    return repeats.filter(
        (counts > 0) | (pc.list_value_length(repeats["documents"]).to_numpy() > 0)
    )


def _merge_windows(block: pa.Table, window: int) -> pa.Table:
    """Merge adjacent or overlapping repeated windows into spans for each document in a block."""
    keys, doc_indices, positions = _map_windows_to_documents(block)
    is_start = (np.diff(doc_indices, prepend=-1) > 0) | (
        np.diff(positions, prepend=0) > window
    )
    spans = pa.StructArray.from_arrays(
        [positions[is_start], positions[np.roll(is_start, -1)] + window],
        ["start", "end"],
    )
    affected, counts = np.unique(doc_indices[is_start], return_counts=True)
    return pa.table(
        {"key": keys.take(affected), "spans": build_list_array(counts, spans)}
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    """Remove the spans from each text and return its word count, removed word count and remaining text.

    Whitespace after a span is removed with it. If the span ends the text, the whitespace before it is also removed.
    """
    data, bounds = to_utf8_buffers(texts)
    in_word = np.concatenate([[False], _IS_WORD_BYTE[data], [False]])
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[bounds] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    word_offsets = np.searchsorted(starts, bounds)

    rows = pc.list_parent_indices(spans).to_numpy()
    span_starts, span_ends = (
        word_offsets[rows] + spans.flatten().field(name).to_numpy()
        for name in ("start", "end")
    )
    is_last = span_ends == word_offsets[rows + 1]
    prev_ends = np.maximum(np.append(0, ends)[span_starts], bounds[rows])
    byte_starts = np.where(is_last, prev_ends, starts[span_starts])
    sizes = (
        np.where(is_last, bounds[rows + 1], np.append(starts, 0)[span_ends])
        - byte_starts
    )
    keep_mask = np.ones(len(data), bool)
    keep_mask[concat_ranges(byte_starts, sizes)] = False

    def sum_by_row(values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values, len(texts)).astype(np.int64)

    stripped = pc.if_else(
        texts.is_valid(),
        from_utf8_buffers(data[keep_mask], bounds - offsets(sum_by_row(sizes))),
        None,
    )
    columns = [
        np.diff(word_offsets),
        sum_by_row(span_ends - span_starts),
        stripped.view(pa.binary()),
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "text"])
