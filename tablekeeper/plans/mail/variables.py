"""Explode, pivot and profile mail variables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    get,
    inline,
    isnull,
    length,
    lower,
    posexplode,
    sort_array,
    struct,
    transform,
    translate,
    trim,
    upper,
    when,
)

from tablekeeper.functions.columns import let
from tablekeeper.functions.text import cast_matching, trim_to_null
from tablekeeper.functions.variables import (
    get_variable_values,
    get_last_valid_value,
    parse_variables,
    serialize_variables,
)


def _parse_identifier(value: Column) -> Column:
    return cast_matching(trim(value), r"\d{1,18}", "bigint")


def _normalise_code(value: Column) -> Column:
    return upper(trim_to_null(value))


def _parse_price(value: Column) -> Column:
    return cast_matching(
        translate(trim(value), "$,", ""), r"\d{1,16}(\.\d\d?)?", "decimal(18,2)"
    )


# Variables promoted to top-level columns: column name -> (variable name, parser).
PROMOTED_VARIABLES = {
    "customer_number": ("#DV_CustomerNumber#", _parse_identifier),
    "so_number": ("#DV_SONumber#", _parse_identifier),
    "ship_method": ("#DV_ShipMethod#", _normalise_code),
    "warehouse": ("#DV_Warehouse#", _normalise_code),
    "order_total": ("#DV_OrderTotal#", _parse_price),
}
ITEM_VARIABLE = "#DV_Item#"


def with_pairs(mail: DataFrame) -> DataFrame:
    """Add the parsed variables as a ``pairs`` column, which is null for malformed JSON."""
    return mail.withColumn("pairs", parse_variables("data_variables"))


def promoted_columns(*names: str) -> list[Column]:
    """Build typed columns from ``pairs``, using the last valid value of each variable."""
    return [
        get_last_valid_value("pairs", *PROMOTED_VARIABLES[name]).alias(name)
        for name in names
    ]


def pivot_variables(mail: DataFrame) -> DataFrame:
    """Return one row per mail with the promoted variables and the item count."""
    item_count = array_size(get_variable_values("pairs", ITEM_VARIABLE))
    return with_pairs(mail).select(
        "id", *promoted_columns(*PROMOTED_VARIABLES), item_count.alias("item_count")
    )


def explode_variables(mail: DataFrame) -> DataFrame:
    """Return one row per name/value pair with its position in the mail's variable list."""
    pairs = mail.select(
        "id", posexplode(parse_variables("data_variables")).alias("position", "pair")
    )
    return pairs.selectExpr(
        "id", "position", "pair.Name AS name", "pair.Value AS value"
    )


def standardise_variables(mail: DataFrame) -> DataFrame:
    """Serialize each valid variable list as compact, canonical JSON so that equal lists produce identical strings."""
    return with_pairs(mail).select(
        "id",
        array_size("pairs").alias("pair_count"),
        serialize_variables("pairs").alias("json_text"),
    )


def variable_catalog(mail: DataFrame) -> DataFrame:
    """Compute usage counts and value statistics for each variable name."""
    named_pairs = F.filter(
        parse_variables("data_variables"), lambda pair: pair["Name"].isNotNull()
    )
    sorted_pairs = sort_array(
        transform(
            named_pairs,
            lambda pair: struct(
                lower(pair["Name"]).alias("name"), pair["Value"].alias("value")
            ),
        )
    )

    # Sorting makes duplicate names adjacent, so they can be detected without a shuffle on mail ID.
    def flag_occurrences(pairs: Column) -> Column:
        def flag_pair(pair: Column, index: Column) -> Column:
            matches_lag1, matches_lag2 = (
                get(pairs, index - offset)["name"].eqNullSafe(pair["name"])
                for offset in (1, 2)
            )
            return pair.withField("is_first", ~matches_lag1).withField(
                "is_second", matches_lag1 & ~matches_lag2
            )

        return transform(pairs, flag_pair)

    value_counts = (
        mail.select(inline(let(sorted_pairs, flag_occurrences)))
        .groupBy("name", "value")
        .agg(
            count("*").alias("uses"),
            count_if("is_first").alias("firsts"),
            count_if("is_second").alias("seconds"),
        )
    )
    return value_counts.groupBy("name").agg(
        F.sum("firsts").alias("mails"),
        F.sum("uses").alias("pairs"),
        F.sum("seconds").alias("repeating_mails"),
        F.sum(when(isnull("value"), col("uses")).otherwise(0)).alias("null_values"),
        count("value").alias("distinct_values"),
        F.max(length("value")).alias("longest_value"),
    )
