"""Read delimited extracts from external systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

UNPARSED_COLUMN = "unparsed_record"


def read_extracts(
    spark: SparkSession, path: str, schema: str, delimiter: str = ","
) -> DataFrame:
    """Read CSV files with a header row using an explicit schema. Timestamps are expected in ISO 8601 format.

    The raw text of a malformed record is kept in the ``unparsed_record`` column. A header that does not
    match the schema fails the read, since values would otherwise be loaded into the wrong columns.
    """
    return spark.read.schema(f"{schema}, {UNPARSED_COLUMN} string").csv(
        path,
        sep=delimiter,
        header=True,
        enforceSchema=False,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=UNPARSED_COLUMN,
    )
