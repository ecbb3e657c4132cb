"""Detect benchmark contamination in documents using only built-in Spark functions.

Document windows with the same word count as a benchmark item are fingerprinted with SimHash. Blocks of each
fingerprint are looked up in an index of the items, which finds every item within a Hamming radius (Norouzi, Punjani
and Fleet, 2012). Candidates are then verified by the exact weighted Jaccard similarity of their shingles.

Items vary in size, and fingerprinting every window of every size would cost far more than scanning the corpus.
A window can only match an item if enough of its shingles occur in items of the same size, so only those windows
are fingerprinted. This prefilter introduces no false negatives.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_position,
    arrays_overlap,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    expr,
    from_json,
    get,
    greatest,
    inline,
    instr,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from tablekeeper.functions.columns import let
from tablekeeper.llm.frames import evaluate_once, document_key, drop_by_keys
from tablekeeper.operators.joins import split_by_bloom_filter
from tablekeeper.operators.ranking import with_row_ids
from tablekeeper.operators.skew import salted_join
from tablekeeper.session import materialize, get_shuffle_partitions

# Tables derived from the benchmark are broadcast up to this size. Larger ones use a shuffle join.
MAX_BROADCAST_BYTES = 64 * 2**20
_ROW_BYTES = 64
_FINGERPRINT_BITS = 64
_LANE_BITS = 22
_WORD_CHARS = r"\p{L}\p{M}\p{N}"
# Scripts written without spaces: Thai, Lao, Tibetan, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPT_CHARS = r"\u0E00-\u109F\u1780-\u17FF\u3005-\u30FF\u3400-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{323AF}"
_WORD_PATTERN = (
    rf"[A-Z0-9[{_WORD_CHARS}&&[^{_UNSPACED_SCRIPT_CHARS}]]]+|[{_WORD_CHARS}]"
)
# Number of consecutive item words that count as a residual leak in a document that originally contained the item.
_RESIDUAL_NGRAM_SIZE = 5


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching a document window to a benchmark item.

    Words are case-insensitive sequences of letters and digits; in scripts without spaces, each character is a word.
    Each occurrence of a shingle is weighted by its length in characters, so sequences of short, common words count for
    less. The weighted Jaccard similarity must be at least ``min_similarity``. The default tolerates one substituted,
    inserted or deleted word in fourteen. Fingerprints may differ in up to ``radius`` of their 64 bits; such an edit
    flips about 8. Increasing ``blocks`` makes the index smaller and less selective, but never changes the result.
    """

    shingle_words: int = 3
    min_similarity: float = 0.6
    radius: int = 15
    blocks: int = 8

    def __post_init__(self):
        if self.blocks not in (2, 4, 8, 16, 32) or not 0 < self.min_similarity <= 1:
            raise ValueError(
                "blocks must divide 64 bits evenly, and the similarity must be above 0 and at most 1"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best window for each matching document (``doc_id``, ``text``) and item (``item_id``, ``text``).

    The output columns are ``doc_id``, ``item_id``, ``similarity``, the Hamming ``distance``, and the window's ``start``
    and ``size`` in words. Ties go to the earliest window. Documents are searched in full, and one shorter than an item
    is treated as a single window. An item shorter than a shingle is treated as one shingle and matches at any position.
    Documents and items with no words, including null or empty ones, never match. Null ids are reported as null,
    duplicate rows count once, other columns are ignored, and empty input returns no rows.
    """
    return _find_leaks_by_key(docs, benchmark, config).select(
        "key.doc_id", "item_id", "similarity", "distance", "start", "size"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, number of ``leaks`` and max ``similarity`` (0 if none)."""
    leak_stats = _find_leaks_by_key(docs, benchmark, config).groupBy("key")
    leak_stats = leak_stats.agg(
        F.count("*").alias("leaks"), F.max("similarity").alias("similarity")
    )
    flagged = (
        docs.select(document_key())
        .join(leak_stats, "key", "left")
        .fillna(0, ["leaks", "similarity"])
    )
    return flagged.select(
        "key.doc_id", (col("leaks") > 0).alias("contaminated"), "leaks", "similarity"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    originals: DataFrame | None = None,
) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` finds a match, preserving all columns.

    Removing part of an item from a document can leave the remainder undetected. If ``originals`` is given, a row is
    also dropped when the original with the same ``doc_id`` contained an item and the row still has five consecutive
    words of that item.
    """
    if originals is None:
        return drop_by_keys(docs, _find_leaks_by_key(docs, benchmark, config))
    current_keys = materialize(docs.select(document_key()).distinct())
    changed_keys = (
        originals.select(document_key())
        .distinct()
        .join(current_keys.hint("merge"), "key", "left_anti")
    )
    changed_keys = changed_keys.select("key", "key.doc_id").join(
        current_keys.select("key.*").hint("merge"), "doc_id", "left_semi"
    )
    changed_originals, _ = split_by_bloom_filter(
        originals.select(document_key(), "doc_id", "text"), materialize(changed_keys)
    )
    leaks = _find_leaks_by_key(
        docs.select("doc_id", "text").union(changed_originals.drop("key")),
        benchmark,
        config,
    )

    original_leaks = leaks.join(current_keys, "key", "left_anti").select(
        "key.doc_id", "item_id"
    )
    candidates = materialize(
        current_keys.select("key", "key.doc_id")
        .join(original_leaks, "doc_id")
        .drop("doc_id")
    )
    return drop_by_keys(
        docs,
        leaks.select("key").union(_find_residual_leaks(docs, candidates, benchmark)),
    )


def _find_residual_leaks(
    docs: DataFrame, candidates: DataFrame, benchmark: DataFrame
) -> DataFrame:
    """Return the ``key`` of each candidate whose text shares a word n-gram with its paired benchmark item."""
    texts, _ = split_by_bloom_filter(docs.select(document_key(), "text"), candidates)
    candidate_items = candidates.select("key", struct("item_id").alias("item")).hint(
        "merge"
    )
    items = benchmark.select(
        struct("item_id").alias("item"), _tokenize_text()
    ).withColumnRenamed("words", "item_words")
    pairs = (
        texts.dropDuplicates(["key"])
        .join(candidate_items, "key")
        .select("key", "item", _tokenize_text())
        .join(items, "item")
    )
    ngrams = (
        _word_ngrams(col(name), _RESIDUAL_NGRAM_SIZE)
        for name in ("words", "item_words")
    )
    return materialize(pairs.filter(arrays_overlap(*ngrams)).select("key"))


def _find_leaks_by_key(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    items = (
        benchmark.select("item_id", _tokenize_text())
        .distinct()
        .withColumn("size", F.size("words"))
    )
    items = _with_shingles(items.filter("size > 0"), config)
    items = with_row_ids(items.withColumn("fingerprint", _simhash("words")), "item")
    totals = F.count("*"), F.sum("size"), F.sum("weight")
    shingle_lengths, *totals = items.agg(
        collect_set(least("size", lit(config.shingle_words))), *totals
    ).first()
    num_items, num_words, total_weight = (total or 0 for total in totals)

    texts = docs.select(document_key(), "text")
    windows = _find_candidate_windows(
        texts,
        items,
        sorted(shingle_lengths) or [1],
        config,
        _choose_join_strategy(num_words * _ROW_BYTES),
    )
    windows = materialize(windows.withColumn("fingerprint", _simhash("words")))
    num_probes = num_items * config.blocks * len(_build_probe_masks(config))
    candidates = _with_shingles(
        _join_within_radius(
            windows, items, config, _choose_join_strategy(num_probes * _ROW_BYTES)
        ),
        config,
    )

    item_shingles = items.selectExpr(
        "item", "item_id", "shingles AS item_shingles", "weight AS item_weight"
    )
    shared_weight = _total_weight(array_intersect("shingles", "item_shingles"))
    # A UTF-8 character takes at most four bytes.
    pairs = _choose_join_strategy(4 * total_weight + num_words * _ROW_BYTES)(
        candidates, item_shingles, ["item"]
    )
    pairs = pairs.withColumn("shared", evaluate_once(shared_weight))
    verified = pairs.withColumn(
        "similarity", expr("shared / (weight + item_weight - shared)")
    )
    verified = verified.filter(col("similarity") >= config.min_similarity)
    best_match = expr(
        "min_by(struct(similarity, distance, start, size), struct(-similarity, start, size, distance))"
    )
    return materialize(
        verified.groupBy("key", "item_id")
        .agg(best_match.alias("best"))
        .select("key", "item_id", "best.*")
    )


def _choose_join_strategy(
    size: int,
) -> Callable[[DataFrame, DataFrame, list[str]], DataFrame]:
    """Choose a broadcast or salted sort-merge join for a benchmark-derived table of about ``size`` bytes."""
    if size <= MAX_BROADCAST_BYTES:
        return lambda rows, table, on: rows.join(broadcast(table), on)
    return lambda rows, table, on: salted_join(
        rows, materialize(table).hint("merge"), on
    )


def _tokenize_text() -> Column:
    """Split ``text`` into uppercase ``words``. Unlike lowercasing, this also makes ``ß`` and ``SS`` equal."""
    return evaluate_once(
        regexp_extract_all(upper("text"), lit(_WORD_PATTERN), 0)
    ).alias("words")


def _shingle_weight(shingle: Column) -> Column:
    return instr(shingle, "#") - 1


def _total_weight(shingles: Column) -> Column:
    return aggregate(
        shingles,
        lit(0).cast("bigint"),
        lambda total, shingle: total + _shingle_weight(shingle),
    )


def _word_ngrams(words: Column, length: int) -> Column:
    """Return all space-joined n-grams of ``length`` words. Shorter input yields a single n-gram."""
    starts = sequence(lit(1), greatest(F.size(words) - (length - 1), lit(1)))
    return transform(
        starts, lambda start: array_join(F.slice(words, start, length), " ")
    )


def _with_shingles(rows: DataFrame, config: MatchConfig) -> DataFrame:
    """Add the ``shingles`` of ``words`` and their total ``weight``.

    Each shingle is suffixed with ``#`` and its occurrence index, so set operations behave as multiset operations.
    """

    def number_occurrences(sorted_ngrams: Column) -> Column:
        def add_suffix(ngram: Column, index: Column) -> Column:
            occurrence = when(
                get(sorted_ngrams, index - 1) == ngram,
                index + 1 - array_position(sorted_ngrams, ngram),
            )
            return concat_ws("#", ngram, occurrence.otherwise(0))

        return transform(sorted_ngrams, add_suffix)

    shingles = evaluate_once(
        let(
            sort_array(_word_ngrams(col("words"), config.shingle_words)),
            number_occurrences,
        )
    )
    return rows.withColumn("shingles", shingles).withColumn(
        "weight", evaluate_once(_total_weight(col("shingles")))
    )


def _simhash(words: str) -> Column:
    """Compute the SimHash as the bitwise majority of the word hashes. Each sum packs three counters, one per lane."""
    zero = lit(0).cast("bigint")
    lanes = range(0, _FINGERPRINT_BITS, _LANE_BITS)

    def compute_majority_bits(hashes: Column) -> Column:
        def threshold_counts(counts: Column) -> Column:
            votes = {
                lane: shiftright(counts, lane).bitwiseAND(2**_LANE_BITS - 1)
                for lane in lanes
            }
            return sum(
                when(2 * count > F.size(hashes), 2**lane).otherwise(zero)
                for lane, count in votes.items()
            )

        def append_bits(acc: Column, bit_offset: Column) -> Column:
            def update_counts(counts: Column, word_hash: Column) -> Column:
                shifted = call_function("shiftrightunsigned", word_hash, bit_offset)
                return counts + shifted.bitwiseAND(sum(2**lane for lane in lanes))

            return shiftleft(acc, 1).bitwiseOR(
                aggregate(hashes, zero, update_counts, threshold_counts)
            )

        return aggregate(sequence(lit(_LANE_BITS - 1), lit(0)), zero, append_bits)

    return let(transform(words, lambda word: xxhash64(word)), compute_majority_bits)


def _find_candidate_windows(
    texts: DataFrame,
    items: DataFrame,
    shingle_lengths: list[int],
    config: MatchConfig,
    join: Callable,
) -> DataFrame:
    """Find windows (``key``, ``start``, ``size``, ``words``) sharing enough shingle weight with items of the same size.

    ``shingle_lengths`` lists the lengths of the items' shingles in words, in ascending order.
    """
    length = config.shingle_words
    position = col("at")

    def explode_positions(rows: DataFrame, min_length: int) -> DataFrame:
        return rows.withColumn(
            "at",
            explode(sequence(lit(0), greatest(F.size("words") - min_length, lit(0)))),
        )

    def hash_shingle(words: int) -> Column:
        """Hash the shingle at the current position. Out-of-range words are null, which ``xxhash64`` ignores."""
        return xxhash64(*(get("words", position + offset) for offset in range(words)))

    shingle_weight = F.length(array_join(F.slice("words", position + 1, length), " "))
    index = explode_positions(items, length).groupBy(
        hash_shingle(length).alias("hash"), "size"
    )
    index = index.agg(
        F.max(shingle_weight).alias("own"), F.min("weight").alias("lightest")
    )
    hashes = (
        explode(array(*map(hash_shingle, shingle_lengths)))
        if len(shingle_lengths) > 1
        else hash_shingle(shingle_lengths[0])
    )
    shingles = explode_positions(
        texts.select("key", _tokenize_text()), shingle_lengths[0]
    ).select("key", "at", hashes.alias("hash"))
    hits = join(shingles, index, ["hash"])

    # Shared weight divided by item weight is an upper bound on similarity. Prune documents first, then windows.
    could_match = (F.sum("own") / F.min("lightest") >= config.min_similarity).alias(
        "could_match"
    )
    candidates = hits.groupBy("key", "size").agg(
        could_match, expr("collect_set(struct(at, own, lightest)) AS hits")
    )
    window_starts = sequence(
        greatest(least(position + length - col("size"), position), lit(0)), position
    )
    spans = (
        candidates.filter("could_match")
        .select("key", "size", inline("hits"))
        .withColumn("start", explode(window_starts))
        .groupBy("key", "size", "start")
        .agg(could_match)
        .filter("could_match")
        .groupBy("key")
        .agg(collect_list(struct("start", "size")).alias("spans"))
    )
    spans = materialize(spans)
    # Candidates are few but expensive to fingerprint, so repartition explicitly to stop AQE from coalescing partitions.
    return (
        split_by_bloom_filter(texts, spans)[0]
        .dropDuplicates(["key"])
        .join(
            spans.repartition(get_shuffle_partitions(texts.sparkSession), "key").hint(
                "merge"
            ),
            "key",
        )
        .select("key", "spans", _tokenize_text())
        .select("key", col("words").alias("all_words"), inline("spans"))
        .filter("start = 0 OR start + size <= size(all_words)")
        .select(
            "key",
            "start",
            "size",
            evaluate_once(expr("slice(all_words, start + 1, size)")).alias("words"),
        )
    )


def _build_probe_masks(config: MatchConfig) -> list[int]:
    """Build the XOR masks to probe. Any two fingerprints within the radius have a block that differs by one of them."""
    flip_counts = range(config.radius // config.blocks + 1)
    bits = [1 << position for position in range(_FINGERPRINT_BITS // config.blocks)]
    return [
        sum(flipped) for count in flip_counts for flipped in combinations(bits, count)
    ]


def _join_within_radius(
    windows: DataFrame, items: DataFrame, config: MatchConfig, join: Callable
) -> DataFrame:
    """Join each window exactly once to every same-size ``item`` within the Hamming radius, adding their ``distance``."""
    block_width = _FINGERPRINT_BITS // config.blocks

    def split_blocks(bits: Column) -> list[Column]:
        return [
            shiftright(bits, block * block_width).bitwiseAND(2**block_width - 1)
            for block in range(config.blocks)
        ]

    exploded_blocks = posexplode(array(*split_blocks(col("fingerprint")))).alias(
        "block", "bits"
    )
    probe_masks = from_json(lit(str(_build_probe_masks(config))), "array<bigint>")
    index = items.select("item", "size", "fingerprint", exploded_blocks).withColumn(
        "flip", explode(probe_masks)
    )
    index = index.selectExpr(
        "bits ^ flip AS bits",
        "block",
        "size",
        "item",
        "fingerprint AS item_fingerprint",
    )
    candidates = join(
        windows.select("*", exploded_blocks), index, ["bits", "block", "size"]
    )

    diff_bits = expr("fingerprint ^ item_fingerprint")
    block_matches = array(
        *(
            bit_count(block) <= config.radius // config.blocks
            for block in split_blocks(diff_bits)
        )
    )
    is_first_match = array_position(block_matches, True) == col("block") + 1
    candidates = candidates.withColumn("distance", bit_count(diff_bits))
    return candidates.filter((col("distance") <= config.radius) & is_first_match)
