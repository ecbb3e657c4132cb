"""Score text quality with an additive model over language-agnostic features that need no word lists."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, lit

from tablekeeper.llm.additive import AdditiveModel, fit_additive_model
from tablekeeper.llm.batches import (
    SLICE_BYTES,
    Tokens,
    ngrams,
    split_words,
    rebatch_by_text_size,
    flatten_tokens,
)
from tablekeeper.llm.frames import (
    extract_binary_labels,
    sample_documents,
    sanitize_text,
)
from tablekeeper.session import materialize

MAX_TRAINING_ROWS = 100_000

# Each character class is measured as a fraction of the non-whitespace characters.
_CHARACTER_CLASSES = {
    "letters": r"[\pL\pM]",
    "capitals": r"\p{Lu}",
    "digits": r"\pN",
    "stops_and_commas": r"[.,;:。，、]",
    "symbols": r"[^\pL\pM\pN.,;:。，、]",
}
_SENTENCE_END_PATTERN = r"""[.!?。"'”»]\s*$"""
_SHORT_WORD, _LONG_WORD = 3, 20

FEATURES = (
    "words",
    "word_length",
    "short_words",
    "long_words",
    "words_without_letters",
    "white_space",
    *_CHARACTER_CLASSES,
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "distinct_word_pairs",
    "words_per_line",
    "distinct_lines",
    "finished_lines",
)


def score_quality(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of good quality, per row of ``docs`` (``doc_id``, ``text``).

    The model is trained on at most ``max_training_rows`` documents marked 0 or 1 in ``labels`` (``doc_id``,
    ``quality``); null and conflicting labels are excluded. With no usable labels, every score is 0.5. Features cover
    the full text, and null text is treated as empty. A score of exactly 0.5 counts as good. Duplicate rows are all
    scored but count once in training. Other columns are ignored, and empty input returns no rows.
    """
    features = materialize(extract_text_features(docs))
    return apply_quality_model(
        features, fit_quality_model(features, labels, max_training_rows)
    )


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``FEATURES`` of each text: its word count, ratios and averages."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, SLICE_BYTES // 2):
            features = _compute_features(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"]}
                | {name: np.float32(features[name]) for name in FEATURES}
            )

    schema = docs.select(
        "doc_id", *(lit(None).cast("float").alias(name) for name in FEATURES)
    ).schema
    return docs.select("doc_id", sanitize_text()).mapInArrow(featurize_batches, schema)


def fit_quality_model(
    features: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> AdditiveModel:
    """Fit the model on a sample of at most ``max_rows`` labelled rows from :func:`extract_text_features`."""
    labelled = features.join(extract_binary_labels(labels, "quality"), "doc_id")
    labelled = materialize(
        labelled.groupBy("doc_id").agg(F.min(array("label", *FEATURES)).alias("values"))
    )
    sample = sample_documents(labelled, max_rows).toArrow().sort_by("doc_id")
    values = pc.list_flatten(sample["values"]).to_numpy().reshape(-1, len(FEATURES) + 1)
    return fit_additive_model(values[:, 1:], values[:, 0].copy())


def apply_quality_model(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row from :func:`extract_text_features`."""

    @arrow_udf("double")
    def predict_quality(rows: pa.Array) -> pa.Array:
        return pa.array(
            model.probabilities(rows.flatten().to_numpy().reshape(-1, len(FEATURES)))
        )

    return features.select("doc_id", predict_quality(array(*FEATURES)).alias("score"))


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _compute_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    return (
        _compute_lexical_features(texts, words)
        | _compute_repetition_features(words)
        | _compute_layout_features(texts, words)
    )


def _compute_lexical_features(texts: pa.Array, words: Tokens) -> dict[str, np.ndarray]:
    characters = ngrams(words.vocabulary, 1)
    word_lengths = characters.counts()
    num_words = words.counts()
    num_chars = pc.utf8_length(texts).to_numpy()
    class_counts = {
        name: characters.total(pc.match_substring_regex(characters.vocabulary, pattern))
        for name, pattern in _CHARACTER_CLASSES.items()
    }
    non_space_chars = words.total(word_lengths)
    return {
        "words": num_words,
        "word_length": _safe_ratio(non_space_chars, num_words),
        "short_words": _safe_ratio(words.total(word_lengths <= _SHORT_WORD), num_words),
        "long_words": _safe_ratio(words.total(word_lengths >= _LONG_WORD), num_words),
        "words_without_letters": _safe_ratio(
            words.total(class_counts["letters"] == 0), num_words
        ),
        "white_space": _safe_ratio(num_chars - non_space_chars, num_chars),
    } | {
        name: _safe_ratio(words.total(per_word), non_space_chars)
        for name, per_word in class_counts.items()
    }


def _compute_repetition_features(words: Tokens) -> dict[str, np.ndarray]:
    num_words, (distinct, frequencies) = words.counts(), words.distinct()
    max_frequency = np.zeros(words.texts, np.int64)
    np.maximum.at(max_frequency, distinct.owners, frequencies)
    bigram_starts = np.flatnonzero(words.owners[:-1] == words.owners[1:])
    text_idx = words.owners[bigram_starts]
    left = words.codes[bigram_starts]
    right = words.codes[bigram_starts + 1]
    vocab_size = len(words.vocabulary)
    is_new_bigram = (
        np.diff(
            np.sort((text_idx * vocab_size + left) * vocab_size + right), prepend=-1
        )
        != 0
    )
    return {
        "distinct_words": _safe_ratio(distinct.counts(), num_words),
        "commonest_word": _safe_ratio(max_frequency, num_words),
        "doubled_words": _safe_ratio(
            np.bincount(text_idx, left == right, words.texts), num_words - 1
        ),
        "distinct_word_pairs": _safe_ratio(
            np.bincount(text_idx, is_new_bigram, words.texts), num_words - 1
        ),
    }


def _compute_layout_features(texts: pa.Array, words: Tokens) -> dict[str, np.ndarray]:
    lines = flatten_tokens(pc.split_pattern(texts, "\n"))
    num_lines = lines.counts()
    return {
        "words_per_line": _safe_ratio(words.counts(), num_lines),
        "distinct_lines": _safe_ratio(lines.distinct()[0].counts(), num_lines),
        "finished_lines": _safe_ratio(
            lines.total(
                pc.match_substring_regex(lines.vocabulary, _SENTENCE_END_PATTERN)
            ),
            num_lines,
        ),
    }
