"""Vectorized operations on text batches within a task, avoiding per-word Python loops."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 * 2**20


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into contiguous slices whose total size, excluding the last item, is below ``limit``."""
    split_points = np.flatnonzero(np.diff(offsets(sizes)[:-1] // limit)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(sizes)])
        if stop
    ]


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks of about ``limit`` bytes of ``text`` to bound task memory."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (batch[row_slice] for row_slice in slice_by_size(sizes, limit))


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def build_list_array(
    lengths: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def to_utf8_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the strings and their offsets. Nulls are treated as empty strings."""
    strings = strings.fill_null("").cast(pa.large_string())
    _, byte_offsets, data = strings.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[strings.offset :][
        : len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[byte_offsets[0] : byte_offsets[-1]],
        byte_offsets - byte_offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. Inverse of :func:`to_utf8_buffers`."""
    return pa.StringArray.from_buffers(
        len(byte_offsets) - 1,
        pa.py_buffer(byte_offsets.astype(np.int32)),
        pa.py_buffer(data),
    )


@dataclass(frozen=True)
class Tokens:
    """Ordered tokens of ``texts`` strings: token i is ``vocabulary[codes[i]]`` and belongs to string ``owners[i]``.

    Tokens are dictionary-encoded, so values that depend only on the token text are computed once per vocabulary entry.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    texts: int

    def counts(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.bincount(self.owners, minlength=self.texts)

    def total(self, values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum ``values``, given per vocabulary entry, over the tokens of each text."""
        return np.bincount(self.owners, np.asarray(values)[self.codes], self.texts)

    def only(self, vocab_mask: pa.BooleanArray) -> Tokens:
        """Filter to tokens whose vocabulary entry is selected by ``vocab_mask``."""
        mask = np.asarray(vocab_mask)
        token_mask = mask[self.codes]
        codes = (np.cumsum(mask) - 1)[self.codes[token_mask]]
        return Tokens(
            self.vocabulary.filter(vocab_mask),
            codes,
            self.owners[token_mask],
            self.texts,
        )

    def distinct(self) -> tuple[Tokens, np.ndarray]:
        """Deduplicate tokens within each text and return them with their term frequencies."""
        vocab_size = max(len(self.vocabulary), 1)
        pair_keys, counts = np.unique(
            self.owners * vocab_size + self.codes, return_counts=True
        )
        return (
            Tokens(
                self.vocabulary,
                pair_keys % vocab_size,
                pair_keys // vocab_size,
                self.texts,
            ),
            counts,
        )

    def replaced_by(self, subtokens: Tokens) -> Tokens:
        """Expand each token into its subtokens. ``subtokens`` has one text per vocabulary entry."""
        counts_per_entry = subtokens.counts()
        counts = counts_per_entry[self.codes]
        codes = subtokens.codes[
            concat_ranges(offsets(counts_per_entry)[self.codes], counts)
        ]
        return Tokens(
            subtokens.vocabulary, codes, np.repeat(self.owners, counts), self.texts
        )


def flatten_tokens(token_lists: pa.ListArray) -> Tokens:
    """Flatten and dictionary-encode token lists, dropping empty strings."""
    encoded = token_lists.flatten().dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).to_numpy()
    tokens = Tokens(
        encoded.dictionary.cast(pa.string()),
        encoded.indices.to_numpy(),
        text_indices,
        len(token_lists),
    )
    return tokens.only(pc.not_equal(tokens.vocabulary, ""))


def split_words(texts: pa.Array) -> Tokens:
    """Tokenize on ASCII whitespace without normalization. A null text yields no tokens."""
    return flatten_tokens(pc.ascii_split_whitespace(texts))


def extract_letter_words(texts: pa.Array) -> Tokens:
    """Extract lowercase alphabetic tokens, including any combining marks."""
    words = split_words(texts)
    subtokens = flatten_tokens(
        pc.split_pattern_regex(pc.utf8_lower(words.vocabulary), r"[^\pL\pM]+")
    )
    return words.replaced_by(
        subtokens.only(pc.match_substring_regex(subtokens.vocabulary, r"\pL"))
    )


def ngrams(strings: pa.Array, length: int) -> Tokens:
    """Extract all character n-grams of the given ``length`` from each string."""
    data, byte_offsets = to_utf8_buffers(strings)
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    string_starts = np.searchsorted(char_offsets, byte_offsets)
    counts = np.maximum(np.diff(string_starts) - length + 1, 0)
    starts = concat_ranges(string_starts[:-1], counts)
    sizes = char_offsets[starts + length] - char_offsets[starts]
    return flatten_tokens(
        build_list_array(
            counts,
            from_utf8_buffers(
                data[concat_ranges(char_offsets[starts], sizes)], offsets(sizes)
            ),
        )
    )
