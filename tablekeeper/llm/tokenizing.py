"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tiktoken import Encoding
from tokenizers import Tokenizer

from tablekeeper.llm.batches import (
    build_list_array,
    offsets,
    concat_ranges,
    slice_by_size,
    from_utf8_buffers,
    rebatch_by_text_size,
    to_utf8_buffers,
)
from tablekeeper.llm.frames import sanitize_text

# Bytes of text per word deduplication batch, per encode call and per output batch, respectively.
_SLICE_BYTES = 8 * 2**20
_ENCODE_CHUNK_BYTES = 4096
_OUTPUT_BATCH_BYTES = 2 * 2**20
# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
# The byte-level BPE pre-tokenization pattern, and the bytes that map to themselves in its vocabulary.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
# Characters outside long-established scripts and punctuation, whose category may depend on a library's Unicode version.
_UNSTABLE_CHAR_PATTERN = "[^\x00-\u07ff\u2010-\u205e]"


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split into pieces of ``max_tokens``; only the first may be shorter.

    The output columns are ``doc_id``, ``piece`` (zero-based), ``start`` (offset in the document), ``length`` and
    ``ids`` (little-endian uint32). A null or empty text produces one piece containing only ``end_id``. Null ids and
    duplicate rows are preserved, other columns are ignored, and empty input returns no rows. ``tokenizer_file`` is a
    ``tokenizers`` JSON file. Its content is serialized with the tasks, so executors do not need access to the file.
    """
    encoder = Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    texts = docs.select("doc_id", sanitize_text())
    schema = f"doc_id {texts.dtypes[0][1]}, piece int, start bigint, length bigint, ids binary"
    return texts.mapInArrow(
        partial(
            _tokenize_batches, encoder=encoder, max_tokens=max_tokens, end_id=end_id
        ),
        schema,
    )


class Encoder:
    """Encodes texts to token ids without adding special tokens, padding or truncating.

    A plain byte-level BPE never merges across the space before a word, so for such tokenizers each distinct word in a
    batch is encoded only once, using ``tiktoken`` with the same vocabulary wherever the ids are guaranteed to match.
    Together these optimizations give about a 10x speedup. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._by_word = _preserves_word_boundaries(config)
        self._quick = (
            _build_rank_encoding(self._tokenizer, config) if self._by_word else None
        )
        fallback_patterns = [
            _UNSTABLE_CHAR_PATTERN,
            *(re.escape(token["content"]) for token in config["added_tokens"]),
        ]
        self._unusual = [re.compile(pattern) for pattern in fallback_patterns]
        if self._by_word:
            added = {
                token["id"]: token["content"].encode()
                for token in config["added_tokens"]
            }
            id_to_token = {
                token_id: token for token, token_id in config["model"]["vocab"].items()
            } | added
            self._token_bytes = np.bincount(
                list(id_to_token), [len(token) for token in id_to_token.values()]
            ).astype(int)
            self._begins_word = ~np.isin(
                np.arange(256),
                _WHITESPACE_LEAD_BYTES + [token[0] for token in added.values()],
            )

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Encode ``texts`` in chunks, yielding each chunk's slice, flattened token ids and token count per text."""
        data, bounds = to_utf8_buffers(texts)
        chunks = slice_by_size(np.diff(bounds), _OUTPUT_BATCH_BYTES)
        if not self._by_word or not len(data):
            for chunk in chunks:
                ids = [self._ids(text) for text in texts[chunk].to_pylist()]
                yield chunk, np.concatenate(ids), np.array(
                    [len(text_ids) for text_ids in ids]
                )
            return
        words, word_offsets = self._split(data, bounds)
        word_ids = self._encode_words(words.dictionary)
        for chunk in chunks:
            chunk_offsets = word_offsets[chunk.start : chunk.stop + 1]
            ids = word_ids.take(words.indices[chunk_offsets[0] : chunk_offsets[-1]])
            yield chunk, ids.values.to_numpy(), np.diff(
                ids.offsets.to_numpy()[chunk_offsets - chunk_offsets[0]]
            )

    def _ids(self, text: str) -> np.ndarray:
        # Limit tiktoken's input length because rank-based merging takes quadratic time on very long words.
        if (
            self._quick
            and len(text) < 2 * _ENCODE_CHUNK_BYTES
            and not any(p.search(text) for p in self._unusual)
        ):
            return np.array(self._quick.encode_ordinary(text), np.uint32)
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )

    def _opens_word(
        self, first_bytes: np.ndarray, second_bytes: np.ndarray
    ) -> np.ndarray:
        return (first_bytes == ord(" ")) & self._begins_word[second_bytes]

    def _split(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded words, with their leading spaces, and the index of each text's first word."""
        is_boundary = np.append(self._opens_word(data[:-1], data[1:]), [False, False])
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        return from_utf8_buffers(
            data, word_bounds
        ).dictionary_encode(), np.searchsorted(word_bounds, bounds)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in concatenated chunks, then split the ids by word using each token's byte length."""
        data, bounds = to_utf8_buffers(words)
        starts, sizes = bounds[:-1], np.diff(bounds)
        # A text's first word has no leading space, so start a new chunk to keep it from merging with the previous word.
        is_chunk_start = ~self._opens_word(data[starts], data[starts + (sizes > 1)])
        is_chunk_start[
            [chunk.start for chunk in slice_by_size(sizes, _ENCODE_CHUNK_BYTES)]
        ] = True
        chunk_texts = from_utf8_buffers(
            data, np.append(starts[is_chunk_start], len(data))
        )
        ids = np.concatenate([self._ids(text.as_py()) for text in chunk_texts])
        return build_list_array(
            np.diff(np.searchsorted(offsets(self._token_bytes[ids]), bounds)), ids
        )


def _preserves_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    )


def _build_rank_encoding(tokenizer: Tokenizer, config: dict) -> Encoding | None:
    """Convert a byte-level BPE to a ``tiktoken`` encoding ranked by token id, or return None if not equivalent.

    They are equivalent if the merges are ordered by the ids they produce and every token encodes to itself.
    """
    added = {token["content"] for token in config["added_tokens"]}
    vocab = {
        token: token_id
        for token, token_id in config["model"]["vocab"].items()
        if token not in added
    }
    merged_ids = [
        vocab.get("".join(merge).replace(" ", ""), -1)
        for merge in config["model"]["merges"]
    ]
    if merged_ids != sorted(set(merged_ids)) or any(
        len(tokenizer.model.tokenize(token)) != 1 for token in vocab
    ):
        return None
    codepoint_to_byte = dict(
        enumerate(sorted({*range(256)} - _PRINTABLE_BYTES), start=256)
    )
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): token_id
        for token, token_id in vocab.items()
    }
    return Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, max_tokens: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
        for chunk, ids, counts in encoder.encode(batch["text"]):
            ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
            n_pieces = counts // max_tokens + 1
            first_lengths = counts % max_tokens + 1
            rows = np.repeat(np.arange(len(counts)), n_pieces)
            piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            lengths = np.where(
                piece_indices == 0, first_lengths[rows], max_tokens
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk].take(rows),
                    "piece": piece_indices.astype(np.int32),
                    "start": first_lengths[rows] + piece_indices * max_tokens - lengths,
                    "length": lengths,
                    "ids": from_utf8_buffers(
                        ids.view(np.uint8), offsets(lengths) * ids.itemsize
                    ).view(pa.binary()),
                }
            )
