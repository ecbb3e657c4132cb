"""Word-based language identification, following Jauhiainen, Lindén and Jauhiainen (2016).

A word seen in any language is scored by its log frequency in each language. An out-of-vocabulary (OOV) word gets the
mean score of its longest known character n-grams, backing off to shorter n-grams until one matches. The predicted
language of a text is the one with the highest total word score.

The model contains the full training vocabulary, so it stays distributed and is applied through joins. Texts are read
in blocks, each with its own vocabulary. Only the vocabularies are joined, so frequent words do not become hot keys.
The scores are then cogrouped with the blocks, which store each text as a compressed bag of word codes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, spark_partition_id

from tablekeeper.llm.batches import (
    Tokens,
    extract_letter_words,
    build_list_array,
    ngrams,
    rebatch_by_text_size,
)
from tablekeeper.llm.frames import (
    document_key,
    shuffle_cleanup,
    sanitize_text,
    drop_by_keys,
)
from tablekeeper.operators.joins import broadcast_if_few, union_all
from tablekeeper.operators.ranking import with_row_ids
from tablekeeper.session import (
    materialize,
    materialize_result,
    release,
    get_shuffle_partitions,
)

UNDETERMINED = "und"
MIN_SCORE = 0.5
BLOCK_BYTES = 32 * 2**20

# Smoothing probability for a feature seen only in other languages. It is lowered where needed to stay at most a tenth
# of any observed frequency.
_UNSEEN_PROBABILITY = 1e-7
_WHOLE_WORD = 0
_COUNTS_SCHEMA = "lang string, length int, feature string, uses bigint"


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: ``languages`` by descending frequency, a ``words`` table and one ``ngrams`` table per length.

    Each table has one row per ``feature`` and language it occurs in, with the ``language`` index and the ``gain`` in
    log frequency relative to an unseen feature.
    """

    languages: tuple[str, ...]
    words: DataFrame
    ngrams: dict[int, DataFrame]


def train_language_model(docs: DataFrame, longest_ngram: int = 4) -> LanguageModel:
    """Train a model by counting the words and n-grams of every ``text`` with a ``lang``, including duplicate rows.

    Only per-language totals are collected to the driver. If there are no labelled words, the model has no languages.
    """

    def sum_counts(counts: DataFrame) -> DataFrame:
        return materialize(
            counts.groupBy("lang", "length", "feature").agg(F.sum("uses").alias("uses"))
        )

    labelled = docs.select(
        col("lang").cast("string").alias("lang"), sanitize_text()
    ).dropna(subset="lang")
    with shuffle_cleanup(docs.sparkSession):
        word_counts = sum_counts(labelled.mapInArrow(_count_words, _COUNTS_SCHEMA))
        ngram_counts = sum_counts(
            word_counts.mapInArrow(
                partial(_count_ngrams, longest=longest_ngram), _COUNTS_SCHEMA
            )
        )
    totals = (
        word_counts.union(ngram_counts)
        .groupBy("lang", "length")
        .agg(F.sum("uses").alias("total"))
        .collect()
    )
    ranked_languages = sorted(
        (-row.total, row.lang) for row in totals if row.length == _WHOLE_WORD
    )
    language_ids = {
        lang: language_id for language_id, (_, lang) in enumerate(ranked_languages)
    }

    def compute_gains(counts: DataFrame, length: int) -> DataFrame:
        length_totals = [row for row in totals if row.length == length]
        unseen_prob = min(
            [_UNSEEN_PROBABILITY, *(0.1 / row.total for row in length_totals)]
        )
        scales = [
            {
                "lang": row.lang,
                "language": language_ids[row.lang],
                "scale": unseen_prob * row.total,
            }
            for row in length_totals
        ]
        scales = pa.Table.from_pylist(
            scales,
            pa.schema({"lang": "string", "language": "int32", "scale": "double"}),
        )
        scales = broadcast_if_few(
            docs.sparkSession.createDataFrame(scales), len(length_totals)
        )
        counts_with_scale = counts.filter(col("length") == length).join(scales, "lang")
        return counts_with_scale.selectExpr(
            "feature", "language", "ln(uses / scale) AS gain"
        )

    ngram_gains = {
        length: compute_gains(ngram_counts, length)
        for length in range(1, longest_ngram + 1)
    }
    return LanguageModel(
        tuple(language_ids), compute_gains(word_counts, _WHOLE_WORD), ngram_gains
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for each row of ``docs`` (``doc_id``, ``text``).

    Texts are scored in full, without truncation. A text that is null or has no letters gets ``und`` with score 0, as
    does every text if the model has no languages. A text with only unseen letters gets the most frequent language,
    also with score 0; ties likewise go to the more frequent language. Duplicate rows are preserved, other columns are
    ignored, and empty input returns no rows. ``block_bytes`` only affects performance.
    """
    return _predict_languages(docs, model, block_bytes).select(
        "key.doc_id", "lang_pred", "score"
    )


def filter_identified_documents(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the full rows for which :func:`identify_languages` predicts a language scoring at least ``min_score``."""
    predictions = _predict_languages(docs, model, BLOCK_BYTES)
    return drop_by_keys(
        docs,
        predictions.filter(
            (col("lang_pred") == UNDETERMINED) | (col("score") < min_score)
        ),
    )


def _predict_languages(
    docs: DataFrame, model: LanguageModel, block_bytes: int
) -> DataFrame:
    spark = docs.sparkSession
    languages = model.languages
    texts = docs.select(
        document_key(), sanitize_text(), spark_partition_id().alias("task")
    )
    key_type = texts.schema["key"].dataType.simpleString()
    bag_schema = (
        "words array<string>, entries int, size bigint, pairs binary, uses binary"
    )

    def score_block(bags: pa.Table, word_gains: pa.Table) -> pa.Table:
        return pa.concat_tables(
            _score(bag, word_gains, languages)
            for bag in bags.to_batches(max_chunksize=1)
        )

    def build_predictions() -> DataFrame:
        build_bags = partial(_build_word_bags, block_bytes=block_bytes)
        bags = materialize(
            texts.mapInArrow(
                build_bags, f"task int, block int, keys array<{key_type}>, {bag_schema}"
            )
        )
        vocabulary = bags.selectExpr(
            "task", "block", "entries - size(words) AS first", "words"
        )
        vocabulary = vocabulary.selectExpr(
            "task", "block", "first", "posexplode(words) AS (at, feature)"
        )
        # Always use a sort-merge join, because the model grows with the corpus.
        word_gains = vocabulary.join(
            _compute_word_gains(vocabulary.select("feature"), model).hint("merge"),
            "feature",
        )
        word_gains = materialize(
            word_gains.selectExpr(
                "task", "block", "first + at AS code", "language", "float(gain)"
            )
        )
        num_partitions = max(
            get_shuffle_partitions(spark), (bags.agg(F.max("task")).first()[0] or 0) + 1
        )

        def group_by_block(df: DataFrame) -> GroupedData:
            """Group by block, keeping the input partitioning. Hash partitioning a few large blocks would cause skew."""
            return df.repartitionById(num_partitions, "task").groupBy("task", "block")

        blocks = group_by_block(bags.drop("words")).cogroup(group_by_block(word_gains))
        return blocks.applyInArrow(
            score_block, f"key {key_type}, lang_pred string, score double"
        )

    with shuffle_cleanup(spark):
        return materialize_result(spark, build_predictions)


def _compute_word_gains(words: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the model's word table, extended with backoff gains for OOV ``words`` that contain a known n-gram."""
    oov_words = with_row_ids(
        words.distinct().join(model.words.hint("merge"), "feature", "left_anti"), "word"
    )
    gain_tables, unmatched = [model.words], oov_words
    for length in sorted(model.ngrams, reverse=True):
        if unmatched.isEmpty():
            break
        # An n-gram has one row per language. Flag only one so that the n-gram is counted once.
        is_first_language = col("language") == F.min("language").over(
            Window.partitionBy("feature")
        )
        words_by_ngram = unmatched.mapInArrow(
            partial(_group_words_by_ngram, length=length),
            "feature string, words array<bigint>",
        )
        matches = words_by_ngram.join(
            model.ngrams[length].withColumn("counted", is_first_language), "feature"
        )
        sums = matches.withColumn("word", explode("words")).groupBy("word", "language")
        sums = sums.agg(F.sum("gain").alias("gain"), count_if("counted").alias("known"))
        means = sums.withColumn(
            "gain", col("gain") / F.sum("known").over(Window.partitionBy("word"))
        )
        gain_tables.append(
            materialize(means.join(oov_words.hint("merge"), "word").drop("known"))
        )
        unmatched = unmatched.join(gain_tables[-1].hint("merge"), "word", "left_anti")
    release(oov_words)
    return union_all(*gain_tables).drop("word")


def _build_word_bags(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per batch of texts, with the document ``keys`` and a compressed bag of words.

    ``words`` lists the additions to the block's vocabulary, and ``entries`` is the resulting vocabulary size. The bag
    holds ``size`` distinct, delta-encoded (text, word) ``pairs``, with their counts in ``uses``.
    """
    block_id = 0
    used_bytes = 0
    vocabulary = pa.array([], pa.string())
    for batch in rebatch_by_text_size(batches, block_bytes // 8):
        if used_bytes >= block_bytes:
            block_id = block_id + 1
            used_bytes = 0
            vocabulary = vocabulary[:0]
        used_bytes += batch["text"].nbytes
        words = extract_letter_words(batch["text"])
        codes = pc.index_in(words.vocabulary, vocabulary).fill_null(-1).to_numpy()
        codes, is_new = (
            np.where(codes < 0, len(vocabulary) + np.cumsum(codes < 0) - 1, codes),
            codes < 0,
        )
        vocabulary = pa.concat_arrays([vocabulary, words.vocabulary.filter(is_new)])
        bag, counts = Tokens(
            vocabulary, codes[words.codes], words.owners, words.texts
        ).distinct()
        yield pa.record_batch(
            {
                "task": batch["task"][:1],
                "block": pa.array([block_id], pa.int32()),
                "keys": build_list_array([len(batch)], batch["key"]),
                "words": build_list_array(
                    [is_new.sum()], words.vocabulary.filter(is_new)
                ),
                "entries": pa.array([len(vocabulary)], pa.int32()),
                "size": [len(counts)],
                "pairs": [
                    _compress_integers(
                        np.diff(bag.owners * len(vocabulary) + bag.codes, prepend=0)
                    )
                ],
                "uses": [_compress_integers(counts)],
            }
        )


def _compress_integers(values: np.ndarray) -> bytes:
    """Byte-shuffle and zstd-compress integers. Grouping bytes by significance compresses small values better."""
    return pa.compress(
        values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(),
        "zstd",
        asbytes=True,
    )


def _decompress_integers(data: bytes, size: int) -> np.ndarray:
    return (
        np.frombuffer(pa.decompress(data, 8 * size, "zstd"), np.uint8)
        .reshape(8, size)
        .T.ravel()
        .view("<i8")
    )


def _score(
    bag: pa.RecordBatch, word_gains: pa.Table, languages: tuple[str, ...]
) -> pa.Table:
    """Predict a language and confidence score for each text in a batch, using its block's word gains."""
    (row,), keys = bag.drop_columns("keys").to_pylist(), bag["keys"].flatten()
    text_indices, codes = np.divmod(
        np.cumsum(_decompress_integers(row["pairs"], row["size"])),
        max(row["entries"], 1),
    )
    counts = _decompress_integers(row["uses"], row["size"])
    gain_codes, language_ids, gains = (
        word_gains[name].to_numpy() for name in ("code", "language", "gain")
    )
    in_vocabulary = gain_codes < row["entries"]

    def sum_by_text(mask: np.ndarray, values: np.ndarray) -> np.ndarray:
        values_by_code = np.zeros(row["entries"])
        values_by_code[gain_codes[mask]] = values[mask]
        return np.bincount(text_indices, values_by_code[codes] * counts, len(keys))

    match_counts = sum_by_text(in_vocabulary, in_vocabulary)
    log_odds = np.zeros((len(keys), max(len(languages), 1)))
    for language_id in np.unique(language_ids):
        # Words within a text are not independent, so scale down their sum before treating it as log odds.
        log_odds[:, language_id] = sum_by_text(
            in_vocabulary & (language_ids == language_id), gains
        ) / np.sqrt(np.maximum(match_counts, 1))
    confidence = 1 / np.exp(log_odds - log_odds.max(axis=1, keepdims=True)).sum(axis=1)
    predicted_ids = np.where(
        np.bincount(text_indices, minlength=len(keys)) > 0,
        log_odds.argmax(axis=1),
        len(languages),
    )
    predictions = pa.array([*languages, UNDETERMINED]).take(predicted_ids)
    return pa.table(
        {
            "key": keys,
            "lang_pred": predictions,
            "score": np.where(match_counts > 0, confidence, 0),
        }
    )


def _extract_char_ngrams(words: pa.Array, length: int) -> Tokens:
    """Extract character n-grams. For lengths above 1, pad words with spaces to mark word boundaries."""
    words = words.cast(pa.string())
    return ngrams(
        pc.binary_join_element_wise(" ", words, " ", "") if length > 1 else words,
        length,
    )


def _group_words_by_ngram(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield an inverted index per batch, mapping each n-gram to the ``words`` containing it, once per occurrence."""
    for batch in batches:
        char_ngrams = _extract_char_ngrams(batch["feature"], length)
        word_ids = batch["word"].take(
            char_ngrams.owners[np.argsort(char_ngrams.codes, kind="stable")]
        )
        yield pa.record_batch(
            {
                "feature": char_ngrams.vocabulary,
                "words": build_list_array(np.bincount(char_ngrams.codes), word_ids),
            }
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        yield _count_tokens_by_language(
            batch["lang"],
            _WHOLE_WORD,
            extract_letter_words(batch["text"]),
            np.ones(len(batch)),
        )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], longest: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for length in range(1, longest + 1):
            yield _count_tokens_by_language(
                batch["lang"],
                length,
                _extract_char_ngrams(batch["feature"], length),
                batch["uses"].to_numpy(),
            )


def _count_tokens_by_language(
    langs: pa.Array, length: int, tokens: Tokens, weights: np.ndarray
) -> pa.RecordBatch:
    """Return weighted token counts per language, given the language and weight of each text."""
    langs = langs.dictionary_encode()
    vocab_size = max(len(tokens.vocabulary), 1)
    pairs = pa.array(
        np.int64(vocab_size) * langs.indices.to_numpy()[tokens.owners] + tokens.codes
    ).dictionary_encode()
    counts = np.bincount(pairs.indices.to_numpy(), weights[tokens.owners]).astype(
        np.int64
    )
    lang_indices, codes = np.divmod(pairs.dictionary.to_numpy(), vocab_size)
    columns = [
        langs.dictionary.take(lang_indices),
        np.full(len(counts), length, np.int32),
        tokens.vocabulary.take(codes),
        counts,
    ]
    return pa.record_batch(columns, ["lang", "length", "feature", "uses"])
