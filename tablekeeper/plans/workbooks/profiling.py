"""Profile uploaded workbooks: infer column types and detect header layout drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    count,
    get,
    isnull,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    transform,
    when,
)

from tablekeeper.functions.text import normalize_name
from tablekeeper.operators.ranking import first_per_key
from tablekeeper.operators.skew import salted_join
from tablekeeper.session import materialize
from tablekeeper.sources import xlsx
from tablekeeper.sources.workbooks import parse_sheet_blocks, extract_sheets

_CELL_TYPES = (xlsx.TEXT, xlsx.NUMBER, xlsx.DATE, xlsx.BOOLEAN)


def infer_column_types(workbooks: DataFrame) -> DataFrame:
    """Count cells by type and infer the type of each column in every workbook's first sheet."""
    blocks = parse_sheet_blocks(workbooks.select("path", "content")).selectExpr(
        "path", "header", "rows.kinds"
    )

    def get_cell_types(_: Column, position: Column) -> Column:
        return transform("kinds", lambda row: get(row, position))

    def count_cells(cell_type: str) -> Column:
        return F.sum(size(F.filter("column", lambda x: x == cell_type))).alias(
            f"{cell_type}_cells"
        )

    columns = blocks.select(
        "path",
        posexplode(transform("header", get_cell_types)).alias("position", "column"),
    )
    observed_types = array_compact(
        array(
            *(
                when(col(f"{cell_type}_cells") > 0, cell_type)
                for cell_type in _CELL_TYPES
            )
        )
    )
    inferred_type = (
        when(size(observed_types) == 0, "empty")
        .when(size(observed_types) == 1, observed_types[0])
        .otherwise("mixed")
    )
    return (
        columns.groupBy("path", "position")
        .agg(*map(count_cells, _CELL_TYPES))
        .withColumn("inferred_type", inferred_type)
    )


def detect_layout_drift(workbooks: DataFrame) -> DataFrame:
    """Compare each file's header with the most common header in its top-level folder."""
    header_names = F.filter(
        transform("header", lambda text: normalize_name(text)), lambda name: name != ""
    )
    files = materialize(
        extract_sheets(
            parse_sheet_blocks(workbooks.select("path", "content"), with_rows=False)
        ).select(
            "path",
            regexp_extract("path", "^([^/]*)/", 1).alias("folder"),
            header_names.alias("layout"),
        )
    )
    layout_counts = files.dropna(subset="layout").groupBy(
        "folder", col("layout").alias("usual")
    )
    layout_counts = layout_counts.agg(
        count("*").alias("files"), F.min("path").alias("first_path")
    )
    baseline_layouts = first_per_key(
        layout_counts, ["folder"], [-col("files"), "first_path"]
    ).select("folder", "usual")
    missing, extra = (
        sort_array(array_except(*col_pair))
        for col_pair in (("usual", "layout"), ("layout", "usual"))
    )
    drift_status = (
        when(isnull("layout"), "unreadable")
        .when(col("layout") == col("usual"), "usual")
        .when(size(missing) + size(extra) == 0, "rearranged")
        .otherwise("changed")
    )
    joined = salted_join(files, baseline_layouts, "folder", "left")
    return joined.select(
        "path",
        "folder",
        drift_status.alias("finding"),
        missing.alias("missing"),
        extra.alias("extra"),
    )
