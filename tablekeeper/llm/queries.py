"""Queries that apply each corpus operator to the tables in a directory, using production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    crc32,
    expr,
    format_string,
    lit,
    regexp_replace,
    sha2,
    trim,
)

from tablekeeper.llm.decontamination import flag_contaminated
from tablekeeper.llm.frames import extract_binary_labels
from tablekeeper.llm.language import identify_languages, train_language_model
from tablekeeper.llm.neighbours import find_approximate_neighbours
from tablekeeper.llm.packing import pack_pieces
from tablekeeper.llm.quality import score_quality
from tablekeeper.llm.search import quantize, find_top_inner_products
from tablekeeper.llm.sharding import assign_shards, stored_size, text_digest
from tablekeeper.llm.simhash import find_near_duplicate_groups
from tablekeeper.llm.substrings import strip_repeated_passages
from tablekeeper.llm.tokenizing import tokenize_documents
from tablekeeper.llm.toxicity import score_toxicity, train_toxicity_model
from tablekeeper.llm.urls import ALLOW, BLOCK, Rule, apply_url_rules
from tablekeeper.operators.skew import repartition_if_small

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5
APPROXIMATE_QUERY_STRIDE = 20
NUM_APPROXIMATE_NEIGHBOURS = 20
NUM_SHARDS = 40
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0

_ID_COLUMNS = {
    "documents": "doc_id",
    "labels": "doc_id",
    "benchmark": "item_id",
    "pages": "page_id",
    "embeddings": "vec_id",
}


def read_corpus_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return repartition_if_small(
        spark.read.parquet(f"{folder}/{table}.parquet"), _ID_COLUMNS[table]
    )


def held_out(num_folds: int, fold: int) -> Column:
    """Return whether a document's labels are held out from training, by id checksum. Null ids are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(True))


def build_sequence_pieces(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces. ``tokenizer_folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_documents(docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)


def _scores_to_predictions(scores: DataFrame, is_held_out: Column) -> DataFrame:
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Mark each page as allowed or blocked by matching rules against its URL and aliases."""
    return apply_url_rules(read_corpus_table(spark, folder, "pages"), URL_RULES)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 5 matches among all quantized embeddings, using every 50th embedding as a query."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", quantize(col("embedding")).alias("vector"))
    return find_top_inner_products(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, NUM_NEIGHBOURS
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find 20 approximate nearest neighbours with hash tables, using every 20th embedding as a query."""
    vectors = read_corpus_table(spark, folder, "embeddings").selectExpr(
        "vec_id", "embedding AS vector"
    )
    queries = vectors.filter(col("vec_id") % APPROXIMATE_QUERY_STRIDE == 0)
    return find_approximate_neighbours(queries, vectors, NUM_APPROXIMATE_NEIGHBOURS)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is of good quality. A third of the labels are held out."""
    is_held_out = held_out(3, 1)
    labels = read_corpus_table(spark, folder, "labels").filter(~is_held_out)
    return _scores_to_predictions(
        score_quality(read_corpus_table(spark, folder, "documents"), labels),
        is_held_out,
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language from its text alone. A third of the language labels are held out."""
    docs = read_corpus_table(spark, folder, "documents")
    is_held_out = held_out(3, 1)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards of nearly equal byte size, co-locating identical texts.

    ``grown_shard`` is null because adding a shard requires a full reassignment when shards are balanced by bytes.
    """
    text = coalesce("text", lit(""))
    docs = read_corpus_table(spark, folder, "documents").select(
        "doc_id",
        stored_size(text).alias("size"),
        crc32(text).alias("text_crc32"),
        text_digest(text).alias("digest"),
    )
    return assign_shards(
        docs, NUM_SHARDS, col("size"), col("digest"), col("doc_id")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    return flag_contaminated(
        *(
            read_corpus_table(spark, folder, table)
            for table in ("documents", "benchmark")
        )
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic. A fifth of the labels are held out.

    Non-toxic labels are used only to estimate the class prior; training treats those documents as unlabelled.
    With no labels, the prior defaults to one third.
    """
    docs = read_corpus_table(spark, folder, "documents")
    is_held_out = held_out(5, 0)
    labels = extract_binary_labels(
        read_corpus_table(spark, folder, "labels").filter(~is_held_out), "toxic"
    )
    num_labelled, num_toxic = labels.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    model = train_toxicity_model(
        docs, labels.filter("label = 1"), prior=(num_toxic + 1) / (num_labelled + 3)
    )
    return _scores_to_predictions(score_toxicity(docs, model), is_held_out)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces = build_sequence_pieces(read_corpus_table(spark, folder, "documents"))
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words in repeated passages per document, with a digest of the remaining words."""
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    stripped = strip_repeated_passages(
        read_corpus_table(spark, folder, "documents")
    ).fillna("", ["text"])
    return stripped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )
