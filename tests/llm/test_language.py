import math
import random
import re
import string
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tablekeeper.llm.language import (
    identify_languages,
    filter_identified_documents,
    train_language_model,
)
from tablekeeper.llm.queries import document_languages
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)

# The last row labels a word built from "north" syllables as "south".
TRAINING_ROWS = [
    (1, generate_text(1, 900), "north"),
    (2, generate_text(2, 600, "south"), "south"),
    (3, "stovenmaktorhel", "south"),
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(4, "zzz zzz", None), (5, None, "east"), (None, "123", "west")]
    return train_language_model(
        with_clashing_columns(documents(spark, TRAINING_ROWS + invalid_rows))
    )


def split_words(text):
    return re.findall(r"[^\W\d_]+", text.lower())


def features(word, length):
    padded = f" {word} " if length > 1 else word
    return (
        [padded[i : i + length] for i in range(len(padded) - length + 1)]
        if length
        else [word]
    )


def reference_predictions(training_rows, rows):
    """Return the expected (language, score) for each row, keyed by document ID."""
    counts = defaultdict(Counter)
    for _, text, lang in training_rows:
        for length in range(5):
            counts[lang, length].update(
                feature
                for word in split_words(text)
                for feature in features(word, length)
            )
    totals = {key: feature_counts.total() for key, feature_counts in counts.items()}
    langs = sorted(
        {lang for lang, _ in counts}, key=lambda lang: (-totals[lang, 0], lang)
    )

    @cache
    def score_word(word):
        for length in (0, 4, 3, 2, 1):
            tables = [(counts[lang, length], totals[lang, length]) for lang in langs]
            unseen_prob = min(1e-7, *(0.1 / total for _, total in tables))
            feature_scores = [
                [feature_counts[feature] / total for feature_counts, total in tables]
                for feature in features(word, length)
            ]
            if feature_scores := [
                [math.log(prob or unseen_prob) for prob in probs]
                for probs in feature_scores
                if any(probs)
            ]:
                return np.mean(feature_scores, axis=0).tolist()

    def predict(text):
        word_scores = [
            scores for scores in map(score_word, split_words(text)) if scores
        ]
        if not word_scores:
            return langs[0] if split_words(text) else "und", 0
        logits = np.sum(word_scores, axis=0) / math.sqrt(len(word_scores))
        return langs[logits.argmax()], pytest.approx(
            1 / np.exp(logits - logits.max()).sum(), abs=1e-5
        )

    return {row[0]: predict(row[1]) for row in rows}


def collect_predictions(predictions_df):
    return {row.doc_id: (row.lang_pred, row.score) for row in predictions_df.collect()}


@pytest.mark.parametrize("block_bytes", [80, 2**20])
def test_scores_match_reference_backoff_for_any_block_size(
    spark, model, as_if_large, block_bytes
):
    texts = [
        "ka pa",
        "karipaño",
        "oa",
        "aaa www",
        "ioi aoa",
        "stoquiven xi",
        "STOVENMAKTORHEL!",
        "stovenmaktorheldra",
    ]
    rows = list(
        enumerate(
            texts
            + [
                f"{generate_text(seed, 2)} {generate_text(seed, 2, 'south')}"
                for seed in range(50, 90)
            ]
        )
    )
    predictions = collect_predictions(
        identify_languages(documents(spark, rows), model, block_bytes)
    )
    assert predictions == reference_predictions(TRAINING_ROWS, rows)
    # A whole-word match takes precedence over character n-grams.
    assert (predictions[6][0], predictions[7][0]) == ("south", "north")


def test_scores_sample_documents_with_full_vocabulary_without_collecting_it(
    spark, data, monkeypatch
):
    rows = read_sample_rows(data / "sf0.01", "documents", "doc_id", "text", "lang")
    collected_row_counts = []
    training_rows = [row for row in rows if zlib.crc32(b"%d" % row[0]) % 3 != 1]
    assert len({word for row in training_rows for word in split_words(row[1])}) > 30_000

    def track_row_counts(action):
        return (
            lambda df: collected_row_counts.append(len(result := action(df))) or result
        )

    with monkeypatch.context() as patch:
        for name in ("collect", "toArrow"):
            patch.setattr(DataFrame, name, track_row_counts(getattr(DataFrame, name)))
        predictions_df = document_languages(spark, str(data / "sf0.01"))
    assert (
        collect_predictions(predictions_df)
        == reference_predictions(training_rows, rows)
        and 0 < max(collected_row_counts) <= 20
    )


def test_retains_full_vocabulary_with_many_languages(spark):
    rng = random.Random(0)

    def generate_random_words(count):
        return " ".join(
            "".join(rng.choices(string.ascii_lowercase, k=12)) for _ in range(count)
        )

    training_rows = [
        (i, generate_random_words(3 if i else 30_001), f"lang{i}") for i in range(2000)
    ]
    large_model = train_language_model(documents(spark, training_rows))
    assert (
        len(large_model.languages) == 2000
        and large_model.words.count() == 30_001 + 3 * 1999
    )
    predictions = collect_predictions(
        identify_languages(
            documents(
                spark, [(doc_id, text[-12:]) for doc_id, text, _ in training_rows]
            ),
            large_model,
        )
    )
    assert [predictions[doc_id][0] for doc_id, _, _ in training_rows] == [
        lang for _, _, lang in training_rows
    ]


def test_handles_edge_case_rows(spark, model):
    rows = make_edge_case_rows() + [
        (1, "мир"),
        (2, "́"),
        (3, generate_text(3, 300) + " " + generate_text(4, 30_000, "south")),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    predictions = identify_languages(docs_df, model).collect()
    rounded = {doc_id: (lang, round(score)) for doc_id, lang, score in predictions}
    assert len(predictions) == len(rows)
    assert [rounded[doc_id] for doc_id in (900, 901, 902, 903, 2)] == [("und", 0)] * 5
    assert [rounded[doc_id] for doc_id in (1, 3, 905, 906)] == [
        ("north", 0),
        ("south", 1),
        ("north", 1),
        ("north", 1),
    ]
    assert filter_identified_documents(docs_df, model).count() == len(rows) - 7


def test_ignores_invalid_utf8_bytes(spark, model):
    # The text deliberately contains invalid UTF-8.
    docs_df = spark.sql(
        "SELECT 1 AS doc_id, concat('kari', string(X'FFC3'), ' stoven') AS text"
    )
    assert identify_languages(docs_df, model).first().lang_pred == "north"


def test_breaks_ties_by_language_frequency(spark):
    docs_df = documents(spark, [(1, "ka", "east"), (2, "ka ka", "west")])
    assert collect_predictions(
        identify_languages(docs_df, train_language_model(docs_df))
    ) == dict.fromkeys((1, 2), ("west", 0.5))


def test_language_is_undetermined_without_training_labels(spark):
    docs_df = documents(spark, [(1, "kari")])
    assert identify_languages(docs_df, train_language_model(docs_df)).collect() == [
        (1, "und", 0)
    ]
