import os
import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablekeeper.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    bin_count_lower_bound,
    pack_pieces,
)
from tablekeeper.llm.queries import TOKENIZER_FILE, packed_pieces
from tablekeeper.llm.tokenizing import Encoder, tokenize_documents
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    read_sample_rows,
    table,
    with_clashing_columns,
)

PIECE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "piece": pa.int32(), "length": pa.int64()}
)
FRAGMENTS = [
    *" \n\t\u00a0\u2003\u3000",
    "  ",
    "the",
    "é",
    "мир",
    "'s",
    "42",
    "!",
    "😀",
    "<|endoftext|>",
]


def get_tokenizer_path(name=TOKENIZER_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@cache
def encoders(name=TOKENIZER_FILE):
    return Tokenizer.from_file(get_tokenizer_path(name)), Encoder(
        Path(get_tokenizer_path(name)).read_text()
    )


def reference_pieces(rows, size):
    for doc_id, text in rows:
        token_ids = encoders()[0].encode(text or "", add_special_tokens=False).ids + [0]
        for piece, end in enumerate(
            range(len(token_ids) % size or size, len(token_ids) + 1, size)
        ):
            start = max(end - size, 0)
            yield doc_id, piece, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def collect_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for rows in sequences.values():
        *starts, end = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == starts and end <= capacity
    return sequences


def min_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    length, *rest = lengths
    choices = [
        (*loads[:i], load + length, *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    ]
    return min(
        min_bin_count(rest, capacity, choice)
        for choice in choices
        if max(choice) <= capacity
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=10).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_batch_encoding_matches_tokenizer(name, texts):
    tokenizer, encoder = encoders(name)
    ((_, token_ids, counts),) = encoder.encode(pa.array(texts))
    actual = [
        text_token_ids.tolist()
        for text_token_ids in np.split(token_ids, np.cumsum(counts)[:-1])
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_encoding_matches_tokenizer_for_common_characters():
    tokenizer, encoder = encoders()
    for character in map(chr, [*range(0x900), *range(0x2000, 0x2070)]):
        text = f"a{character}s 1{character}1 {character}'s {character}{character}  {character}\n\n{character}"
        ((_, token_ids, _),) = encoder.encode(pa.array([text]))
        assert (
            token_ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 20), max_size=7), st.integers(20, 23))
def test_lower_bound_never_exceeds_optimum(lengths, capacity):
    assert (
        sum(lengths) / capacity
        <= bin_count_lower_bound(np.array(lengths, int), capacity)
        <= min_bin_count(lengths, capacity)
    )


@pytest.mark.parametrize(
    "lengths, bins", [([34] * 10, 5), ([70] * 4 + [40] * 4, 6), ([26] * 15, 5)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bins):
    assert (
        bin_count_lower_bound(np.array(lengths), 100) == bins > -(-sum(lengths) // 100)
    )


def test_packing_uses_best_fit_not_first_fit():
    assert pack_best_fit([12, 9, 9, 2, 1], 20) == ([0, 1, 1, 1, 0], [0, 0, 9, 18, 12])


def reference_bin_packing(lengths, capacity):
    """Return item offsets and sorted final bin loads from a best-fit scan of every open bin."""
    offsets, loads = [], []
    for length in lengths:
        load = max((load for load in loads if load + length <= capacity), default=0)
        if load:
            loads.remove(load)
        offsets.append(load)
        loads.append(load + length)
    return offsets, sorted(loads)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 20), max_size=40))
def test_best_fit_matches_linear_scan(lengths):
    assert pack_best_fit(lengths, 20)[1] == reference_bin_packing(lengths, 20)[0]


def test_partition_is_packed_by_best_fit_decreasing(spark):
    lengths = random.Random(1).choices(range(1, 129), k=600)
    packed_rows = pack_pieces(
        table(
            spark,
            [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
            PIECE_SCHEMA,
        ),
        128,
    ).collect()
    loads = sorted(
        sum(row.length for row in sequence)
        for sequence in collect_sequences(packed_rows, 128).values()
    )
    offsets = [
        row.offset
        for row in sorted(packed_rows, key=lambda row: (-row.length, row.doc_id))
    ]
    assert (offsets, loads) == reference_bin_packing(sorted(lengths, reverse=True), 128)


def test_unassigned_pieces_are_excluded_from_sequences(spark):
    pieces_df = table(
        spark, [(1, 0, 2), (2, 0, 11), (3, 0, None)], PIECE_SCHEMA
    ).selectExpr("*", "X'07' AS ids")
    assert assemble_sequences(pack_pieces(pieces_df, 10)).collect() == [
        (0, b"\x07", [1], [2])
    ]


def test_exchanging_pieces_between_partitions_above_lower_bound_reduces_sequence_count(
    spark,
):
    rng = random.Random(0)
    pieces_df = table(
        spark,
        [(doc_id, 0, rng.randint(20, 60)) for doc_id in range(1500)],
        PIECE_SCHEMA,
    )
    baseline_rows, repacked_rows = (
        pack_pieces(pieces_df, 128, 60, exchanges).collect() for exchanges in (0, 2)
    )
    assert len(collect_sequences(repacked_rows, 128)) < len(
        collect_sequences(baseline_rows, 128)
    )
    assert_same_rows([row[:3] for row in repacked_rows], pieces_df)
    assert {
        row for row in baseline_rows if row.partition_sequences == row.partition_bound
    } < set(repacked_rows)
    partition_stats = {
        (row.partition, row.partition_sequences, row.partition_bound)
        for row in repacked_rows
    }
    assert sum(count for _, count, _ in partition_stats) == len(
        collect_sequences(repacked_rows, 128)
    )
    assert all(count >= bound for _, count, bound in partition_stats)


def test_edge_case_pieces_preserve_input_columns(spark):
    rows = [(None, None, 6), (1, 0, 4), (1, 0, 4), (2, 0, None), (3, 0, 11), (4, 0, 0)]
    pieces_df = with_clashing_columns(
        table(spark, rows, PIECE_SCHEMA), ["rank", "row_id", "row", "offset"]
    )
    packed_df = pack_pieces(pieces_df, 10).select(
        "doc_id", "sequence_id", "offset", "rank"
    )
    expected = [
        (None, 0, 0),
        (1, 0, 6),
        (1, 2, 0),
        (2, None, None),
        (3, None, None),
        (4, None, None),
    ]
    assert_same_rows(packed_df, [(*row, "own rank") for row in expected])


def test_edge_case_documents_round_trip_through_sequences(spark):
    rows = make_edge_case_rows() + [
        (count, " the" * count) for count in (510, 511, 512, 1023)
    ]
    packed_df = pack_pieces(
        tokenize_documents(
            with_clashing_columns(documents(spark, rows)), get_tokenizer_path(), 512, 0
        ),
        512,
    )
    token_bytes = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    packed_rows = [
        row
        for sequence in collect_sequences(packed_df.collect(), 512).values()
        for row in sequence
    ]
    unpacked_pieces = [
        (*row[:4], token_bytes[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_rows
    ]
    assert_same_rows(unpacked_pieces, reference_pieces(rows, 512))


def test_packs_sample_documents(spark, data):
    packed_rows = packed_pieces(spark, str(data / "sf0.001")).collect()
    expected = reference_pieces(
        read_sample_rows(data / "sf0.001", "documents", "doc_id", "text"), 2048
    )
    assert_same_rows(
        [row[:5] for row in packed_rows],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in expected],
    )
    assert (
        len(collect_sequences(packed_rows, 2048))
        <= sum(row.length for row in packed_rows) / 2048 + 2
    )
