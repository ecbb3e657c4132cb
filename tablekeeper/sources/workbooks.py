"""Read Excel workbooks as DataFrames.

A single task parses each file into row blocks, and every block includes its sheet's header. Column names and
positions can therefore be resolved once per block, and loading needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from weakref import WeakSet

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_position,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    inline,
    lit,
    nullif,
    posexplode,
    size,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tablekeeper.functions.columns import let
from tablekeeper.functions.text import normalize_name, trim_to_null
from tablekeeper.operators.skew import repartition_if_small
from tablekeeper.sources import uploads, xlsx
from tablekeeper.sources.files import qualified

# Pickle these modules by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(uploads)
cloudpickle.register_pickle_by_value(xlsx)

_REGISTERED_SESSIONS: WeakSet[SparkSession] = WeakSet()


def register_formats(spark: SparkSession) -> None:
    """Register the :mod:`tablekeeper.sources.uploads` data sources for ``spark.read`` and ``spark.readStream``."""
    if spark not in _REGISTERED_SESSIONS:
        for source in (
            uploads.ListingSource,
            uploads.UploadSource,
            uploads.WorkbookSource,
        ):
            spark.dataSource.register(source)
        _REGISTERED_SESSIONS.add(spark)


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all ``.xlsx`` files under a folder, regardless of name or size, with the ``workbooks`` table schema."""
    return _load(spark, spark.read.format("uploads"), folder)


def read_sheets(spark: SparkSession, folder: str, sheet: int | None = 0) -> DataFrame:
    """Read the ``.xlsx`` files under a folder as row blocks (see :func:`parse_sheet_blocks`)."""
    return _load(
        spark,
        spark.read.format("workbooks").option(
            "sheet", "all" if sheet is None else sheet
        ),
        folder,
    )


def list_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path``, ``modified_at`` and ``size`` of the ``.xlsx`` files under a folder without opening them."""
    return _load(spark, spark.read.format("upload_listing"), folder)


def read_listed_sheets(
    files: DataFrame, folder: str, sheet: int | None = 0
) -> DataFrame:
    """Read files selected from :func:`list_uploads` as row blocks (see :func:`parse_sheet_blocks`).

    The ``files`` DataFrame is evaluated twice.
    """
    spark = files.sparkSession
    schema = StructType([*files.schema, *StructType.fromDDL(xlsx.BLOCK_COLUMNS)])
    num_files, total_bytes = files.selectExpr(
        "count(*)", "coalesce(sum(size), 0)"
    ).first()
    parse_batches = partial(xlsx.unpack, schema=to_arrow_schema(schema), sheet=sheet)
    repartitioned_df = files.repartition(
        uploads.compute_task_count(
            num_files, total_bytes, spark.sparkContext.defaultParallelism
        ),
        "path",
    )
    return repartitioned_df.mapInArrow(
        partial(
            uploads.read_listed, uri=qualified(spark, folder), decode=parse_batches
        ),
        schema,
    )


def stream_sheets(
    spark: SparkSession,
    folder: str,
    journal_path: str,
    files_per_batch: int,
    watch: bool,
) -> DataFrame:
    """Stream the first sheet of each new file in a folder as row blocks, logging the files under ``journal_path``."""
    options = {
        "journal": qualified(spark, journal_path),
        "maxFilesPerTrigger": files_per_batch,
        "watch": watch,
    }
    return _load(spark, spark.readStream.format("workbooks").options(**options), folder)


def _load(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    register_formats(spark)
    return reader.option("tasks", spark.sparkContext.defaultParallelism).load(
        qualified(spark, folder)
    )


def parse_sheet_blocks(
    workbooks_df: DataFrame, sheet: int | None = 0, with_rows: bool = True
) -> DataFrame:
    """Parse each workbook into row blocks. ``sheet`` is a zero-based tab index, or None for all sheets.

    Every sheet produces at least block 0. An unreadable file also produces block 0, with ``error`` set.
    ``header`` is row 1, padded to the sheet's last used column. Input columns other than ``content`` are preserved.
    """
    schema = StructType(
        [*workbooks_df.drop("content").schema, *StructType.fromDDL(xlsx.BLOCK_COLUMNS)]
    )
    parse_batches = partial(
        xlsx.unpack, schema=to_arrow_schema(schema), sheet=sheet, with_rows=with_rows
    )
    return repartition_if_small(workbooks_df, "path").mapInArrow(parse_batches, schema)


def extract_sheets(blocks_df: DataFrame) -> DataFrame:
    """Return one row per sheet or unreadable file."""
    return blocks_df.filter(col("block") == 0).drop("block", "rows")


def column_names(header: Column) -> Column:
    """Derive column names from a header. Blanks become ``_c<position>``; duplicates get ``_1``, ``_2`` and so on."""

    def deduplicate_names(names: Column) -> Column:
        def add_suffix(name: Column, position: Column) -> Column:
            prior_occurrences = size(
                F.filter(F.slice(names, 1, position), lambda other: other == name)
            )
            return concat_ws("_", name, nullif(prior_occurrences, lit(0)))

        return transform(names, add_suffix)

    return let(
        transform(
            header, lambda text, position: coalesce(text, concat(lit("_c"), position))
        ),
        deduplicate_names,
    )


def extract_sheet_rows(blocks_df: DataFrame) -> DataFrame:
    """Explode blocks into data rows, with ``cells`` padded to match ``column_names`` and joined as ``row_text``."""
    named_blocks_df = blocks_df.select(
        "path", "sheet_name", column_names(col("header")).alias("column_names"), "rows"
    )
    padding = array_repeat(
        lit(None).cast("string"), size("column_names") - size("cells")
    )
    return named_blocks_df.select(
        "path", "sheet_name", "column_names", inline("rows")
    ).select(
        "path",
        "sheet_name",
        "row_index",
        "column_names",
        concat("cells", padding).alias("cells"),
        array_join("cells", "").alias("row_text"),
    )


def extract_header_cells(blocks_df: DataFrame) -> DataFrame:
    """Return one row per sheet and column, with the raw ``header`` and its derived ``column_name``."""
    columns = arrays_zip(
        col("header"), column_names(col("header")).alias("column_name")
    )
    cells_df = extract_sheets(blocks_df).select(
        "path",
        "sheet_index",
        "sheet_name",
        posexplode(columns).alias("position", "cell"),
    )
    return cells_df.select("path", "sheet_index", "sheet_name", "position", "cell.*")


def select_columns_by_header(
    blocks_df: DataFrame, required: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Return rows from sheets that have all ``required`` headers, with the selected cells in a ``text`` struct.

    Headers are trimmed and matched case-insensitively, using the leftmost if there are duplicates. Values are
    trimmed, and null if empty or if the sheet lacks the column. ``cells`` preserves the raw row.
    """
    selected_headers = [*required, *optional]
    header_keys = lit([name.lower() for name in selected_headers])
    column_indices = let(
        transform("header", lambda text: normalize_name(text)),
        lambda names: transform(
            header_keys, lambda key: array_position(names, key).cast("int") - 1
        ),
    )
    sheets_df = blocks_df.withColumn("_places", column_indices)
    sheets_df = sheets_df.filter(
        ~array_contains(F.slice("_places", 1, len(required)), -1)
    )
    text_struct = struct(
        *(
            trim_to_null(get("cells", col("_places")[i])).alias(name)
            for i, name in enumerate(selected_headers)
        )
    )
    passthrough_cols = [
        name
        for name in blocks_df.columns
        if name not in StructType.fromDDL(xlsx.BLOCK_COLUMNS).names
    ]
    return sheets_df.select(*passthrough_cols, "_places", inline("rows")).select(
        *passthrough_cols, "row_index", "cells", text_struct.alias("text")
    )
