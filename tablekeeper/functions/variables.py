"""Template variables stored as a JSON array of ``{"Name": ..., "Value": ...}`` pairs.

The pairs are kept as an array rather than a map because order matters and names can be duplicated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    concat,
    from_json,
    get,
    lit,
    lower,
    map_entries,
    map_keys,
    regexp_replace,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from tablekeeper.functions.columns import ColumnOrName, let

_LENIENT_JSON_OPTIONS = {
    "allowUnquotedFieldNames": "true",
    "allowComments": "true",
    "allowUnquotedControlChars": "true",
}

# Match the numeric literals that Spark would reformat by parsing them as doubles, and the tokens between them.
# Possessive quantifiers keep the regex engine from recursing on long inputs.
_FLOAT_PATTERN = (
    r"(?:-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?|-0)(?![\w.+-])"
)
_STRING_OR_COMMENT_PATTERN = (
    r""""(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'|/\*.*?\*/|//[^\r\n]*+"""
)
_NEXT_FLOAT_PATTERN = rf"""(?s)\G((?:[^"'/\w.+-]++|{_STRING_OR_COMMENT_PATTERN}|(?!{_FLOAT_PATTERN})[\w.+-]++)*+)({_FLOAT_PATTERN})"""


def parse_variables(text: ColumnOrName) -> Column:
    """Parse JSON as ``array<struct<Name, Value>>``; return null unless it is exactly one array of objects or nulls.

    Property names are case-insensitive, and the last match is used. Numbers and booleans are kept verbatim as strings.
    """
    quoted_json = regexp_replace(text, _NEXT_FLOAT_PATTERN, '$1"$2"')
    # Spark stops parsing after the first complete JSON value. To detect trailing content, append a sentinel that the
    # input cannot contain: the input was fully parsed only if the sentinel directly follows the array.
    sentinel = xxhash64(text).cast("string")
    wrapped_json = concat(
        lit("["), quoted_json, lit('\n,[{"seal":"'), sentinel, lit('"}]]')
    )

    def extract_pairs(arrays: Column) -> Column:
        return when(
            get(get(arrays, 1), 0)["seal"] == sentinel,
            transform(get(arrays, 0), _properties_to_pair),
        )

    # This schema parses objects as maps to preserve property name case, and rejects an object outside an array.
    return let(
        from_json(
            wrapped_json, "array<array<map<string,string>>>", _LENIENT_JSON_OPTIONS
        ),
        extract_pairs,
    )


def serialize_variables(pairs: ColumnOrName) -> Column:
    """Serialize pairs to compact JSON, always including both properties. Inverse of :func:`parse_variables`."""
    return to_json(pairs, {"ignoreNullFields": "false"})


def has_name(pair: Column, name: str) -> Column:
    """Whether a pair has this name, ignoring case."""
    return lower(pair["Name"]) == name.lower()


def get_variable_values(pairs: ColumnOrName, name: str) -> Column:
    """Return the values of all pairs with the given name, in order."""
    return F.filter(pairs, lambda pair: has_name(pair, name))["Value"]


def get_last_valid_value(
    pairs: ColumnOrName, name: str, convert: Callable[[Column], Column]
) -> Column:
    """Apply ``convert`` to the values with the given name and return the last non-null result."""
    return last_element(
        array_compact(transform(get_variable_values(pairs, name), convert))
    )


def last_element(values: ColumnOrName) -> Column:
    """Return the last element of an array, or null if it is empty."""
    return try_element_at(values, lit(-1))


def _properties_to_pair(properties: Column) -> Column:
    def get_ignore_case(name: str) -> Column:
        matches = F.filter(
            map_entries(properties), lambda entry: lower(entry["key"]) == name.lower()
        )
        return last_element(matches)["value"]

    names = ["Name", "Value"]
    # Fast path: nearly all objects use the canonical keys and need no case-insensitive lookup.
    exact_pair = struct(*(properties[name].alias(name) for name in names))
    fallback_pair = struct(*(get_ignore_case(name).alias(name) for name in names))
    return when(map_keys(properties) == lit(names), exact_pair).when(
        properties.isNotNull(), fallback_pair
    )
