"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from tablekeeper.operators.joins import split_by_bloom_filter
from tablekeeper.session import session_settings, get_shuffle_partitions

_SAMPLE_HASH_RANGE = 2**40


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which each write deletes its shuffle files on completion, to limit disk usage."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def document_key() -> Column:
    """Build the ``key`` for joining results back to a document: its ``doc_id`` and a hash of its ``text``.

    Struct equality is null-safe per field, so documents with a null or duplicate id still match their own results.
    """
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def key_documents(docs: DataFrame) -> DataFrame:
    """Return each document as a ``key`` and a ``row`` struct, which avoids name collisions with working columns."""
    return docs.select(document_key(), struct("*").alias("row"))


def drop_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop rows whose :func:`document_key` is in ``keys``, keeping all columns. A Bloom filter limits the shuffle."""
    candidates, unmatched = split_by_bloom_filter(key_documents(docs), keys)
    return unmatched.union(
        candidates.join(keys.select("key").hint("merge"), "key", "left_anti")
    ).select("row.*")


def look_up(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key. ``how`` may also be ``left``.

    Every key is salted, so no sampling is needed to detect hot keys. Lookup rows are fetched once per observed salt,
    so a hot key costs its task one row per salt and a rare key is not replicated. ``df`` is read twice.
    """
    num_salts = get_shuffle_partitions(df.sparkSession)
    salted = df.withColumn("_salt", pmod(xxhash64(*df.columns), lit(num_salts)))
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup_df, key)
    return salted.join(salted_lookup, [key, "_salt"], how).drop("_salt")


def sanitize_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 bytes as the Unicode replacement character."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so the optimizer does not inline it into every expression that references it."""
    return explode(array(value))


def sample_rows(df: DataFrame, limit: int, key: str) -> DataFrame:
    """Sample up to ``limit`` rows by a hash of their unique ``key``, so the result is the same on any cluster.

    Rows are prefiltered so that all tasks combined emit at most about twice the limit.
    """
    key_hash = pmod(xxhash64(key), lit(_SAMPLE_HASH_RANGE))
    fraction = min(2 * limit / max(df.count(), 1), 1)
    return (
        df.filter(key_hash < fraction * _SAMPLE_HASH_RANGE)
        .orderBy(key_hash, key)
        .limit(limit)
    )


def sample_documents(docs: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` documents by ``doc_id``. See :func:`sample_rows`."""
    return sample_rows(docs, limit, "doc_id")


def extract_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``doc_id``, ``label`` row per document labelled 0 or 1 in ``label_col``, dropping any with both."""
    labelled = labels.filter(isnotnull("doc_id")).select(
        "doc_id", col(label_col).cast("int").alias("label")
    )
    mean_labels = (
        labelled.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    return mean_labels.filter("label IN (0, 1)")
