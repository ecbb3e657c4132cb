"""Pipeline stages that turn raw documents into packed training sequences.

A stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. Every stage processes full
texts of any length and returns no rows for empty input. All stages except packing preserve the input columns,
regardless of their names.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tablekeeper.llm.decontamination import drop_contaminated
from tablekeeper.llm.frames import sanitize_text
from tablekeeper.llm.language import filter_identified_documents, train_language_model
from tablekeeper.llm.packing import pack_pieces
from tablekeeper.llm.queries import (
    SEQUENCE_TOKENS,
    read_corpus_table,
    build_sequence_pieces,
)
from tablekeeper.llm.simhash import drop_near_duplicates
from tablekeeper.llm.substrings import deduplicate_passages
from tablekeeper.session import materialize_result, release

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score at least 0.5 for a language, using a model trained on all that have a ``lang``.

    Texts that are null, have no letters or use an unknown script are dropped. Texts tied between two languages are
    kept, and duplicate rows get the same result. If no document has both a ``lang`` and a word, there is no training
    data, so the stage warns and keeps every text that contains a letter.
    """
    model = train_language_model(docs)
    if model.languages:
        return filter_identified_documents(docs, model)
    if not docs.isEmpty():
        warnings.warn(
            "no document has a language to learn from, so all texts with a letter are kept",
            stacklevel=2,
        )
    return docs.filter(sanitize_text().rlike(r"\p{L}"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. Identical rows are deduplicated too.

    Ties between different texts with the same id are broken by text hash. Null and empty texts form one group.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 35 or more words. Every occurrence is removed, so no tie-breaking is needed.

    Documents that lose all their words are dropped, including both copies of a duplicate row of that length. Null and
    empty texts are kept. If an ``n_chars`` column is present, it is recomputed for the modified texts.
    """
    return deduplicate_passages(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the corpus's ``benchmark`` table, even a partially removed one.

    An earlier stage may have removed part of an item, so modified documents are also checked using their original text
    in the ``documents`` table, if it exists. Null and empty texts are kept, and duplicate rows get the same result.
    """
    try:
        originals = read_corpus_table(spark, sf_dir, "documents")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        originals = None
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), originals=originals
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and its position in a 2048-token sequence.

    Only texts longer than a sequence are split. A null or empty text yields just the end-of-document token. Duplicate
    rows are packed separately, and pieces of equal length may swap positions.
    """
    return pack_pieces(build_sequence_pieces(docs), SEQUENCE_TOKENS)


def run_stages(spark: SparkSession, folder: str, stages: Iterable[Stage]) -> DataFrame:
    """Run ``stages`` on the ``documents`` table. Each writes Parquet to the shared directory for the next to read.

    A stage's intermediate tables and its output can each be as large as the corpus. Intermediate tables are released
    once the output is written, and the output is released as soon as the next stage has written its own.
    """
    docs = source = read_corpus_table(spark, folder, "documents")
    for stage in stages:
        previous = docs
        docs = materialize_result(spark, partial(stage, spark, docs, folder))
        if previous is not source:
            release(previous)
    return docs
