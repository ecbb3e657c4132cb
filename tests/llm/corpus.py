"""Small test corpora. All words, hosts and labels are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "north": ("ka", "ri", "sto", "ven", "lu", "mak", "tor", "ny", "hel", "dra"),
    "south": ("ño", "bé", "cia", "zo", "qui", "fa", "gué", "pa", "jo", "xi"),
}
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "key row text_hash fingerprint first leader spans cut words size start shingles weight score guess label example "
    "n_words n_removed group order rank place row_id length piece hash at item_id quality toxic a.b"
).split()


def generate_text(seed: int | str, num_words: int, lang: str = "north") -> str:
    """Generate random words of one to four syllables. Texts from different seeds share no long passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def table(spark: SparkSession, rows: list[tuple], schema: pa.Schema) -> DataFrame:
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).coalesce(3)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` rows. Other columns are null."""
    return table(spark, rows, DOCUMENT_SCHEMA)


def with_clashing_columns(
    df: DataFrame, names: list[str] = CLASHING_COLUMNS
) -> DataFrame:
    return df.select(
        "*",
        *(lit(f"own {name}").alias(name) for name in names if name not in df.columns),
    )


def make_edge_case_rows() -> list[tuple]:
    """Return null and duplicate IDs, duplicate rows, and null, empty, blank, identical, unusual or very long texts."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "12 34 !?"),
        (904, "one\u00a0word\u2003still\x1c one \x00 ÄÖ İ 😀 <|endoftext|>"),
        (905, generate_text("long", 60_000)),
        (906, "ka" * 30_000),
        (907, generate_text("equal", 50)),
        (908, generate_text("equal", 50)),
        (909, generate_text("repeated", 50)),
        (909, generate_text("repeated", 50)),
        (910, generate_text("shared id", 50)),
        (910, generate_text("same id", 50)),
        (None, generate_text("no id", 50)),
        (None, generate_text("none either", 50)),
        (None, None),
    ]


def read_sample_rows(folder: Path, name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(folder / f"{name}.parquet").select(columns).to_pylist()
    ]
