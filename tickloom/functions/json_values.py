"""Parsing of loosely typed JSON that distinguishes the number 0 from the string "0".

With a string schema, ``from_json`` accepts any value and returns its text, but loses its type. To
preserve it, a space is inserted after every double quote before parsing. This has no effect outside
strings, but gives every string a leading space that no other type has. A *value* in this module is
text marked this way, or null for a JSON null or a missing field. The variant type would also
preserve types, but at twice the cost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    left,
    lit,
    ltrim,
    regexp_replace,
    replace,
    substr,
    when,
)

from tickloom.functions.columns import with_computed

_MARKER = " "
_END_SENTINEL = "end"
_ZERO_OR_EMPTY_PATTERN = r"^(-?[0.]+([eE].*)?|\[\s*\]|\{\s*\})$"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def with_values(df: DataFrame, json_col: str) -> DataFrame:
    """Parse the JSON in ``json_col`` and add its ``kind`` and top-level ``values``.

    An ``array`` yields its elements and an ``object`` yields itself. Anything else, including a
    document with trailing content, has kind ``other`` and no values.
    """
    without_escaped_quotes = _replace(
        _replace(col(json_col), "\\\\", "\\u005c"), '\\"', "\\u0022"
    )
    marked_json = ltrim(
        _replace(without_escaped_quotes, '"', f'"{_MARKER}'), lit(" \t\r\n")
    )
    document = col("_document")
    wrapper = col("_frame")
    array_json = when(is_object(document), concat(lit("["), document, lit("]"))).when(
        is_array(document), document
    )
    # Spark stops parsing after one value. Detect trailing content with a sentinel that marked JSON cannot contain.
    wrapped_json = concat(lit("["), array_json, lit(f',["{_END_SENTINEL}"]]'))
    parsed = with_computed(
        df.withColumn("_document", marked_json),
        _frame=from_json(wrapped_json, "array<array<string>>", _STRICT_JSON_OPTIONS),
    )
    values = get(wrapper, 0)
    is_complete = get(wrapper, 1) == lit([_END_SENTINEL])
    kind = when(is_complete & is_array(document), "array").when(
        is_complete & (array_size(values) == 1), "object"
    )
    return parsed.withColumns(
        {
            "kind": kind.otherwise("other"),
            "values": when(kind.isNotNull(), values).otherwise(array()),
        }
    ).drop("_document", "_frame")


def is_object(value: Column) -> Column:
    """Return whether the value is a JSON object."""
    return value.startswith("{")


def is_array(value: Column) -> Column:
    """Return whether the value is a JSON array."""
    return value.startswith("[")


def extract_fields(value: Column, field_names: Sequence[str]) -> Column:
    """Extract the given fields of a JSON object into a struct; return null for other types."""

    def build_schema(prefix: str) -> str:
        return (
            "struct<"
            + ", ".join(f"`{prefix}{name}`: string" for name in field_names)
            + ">"
        )

    return from_json(when(is_object(value), value), build_schema(_MARKER)).cast(
        build_schema("")
    )


def as_string(value: Column) -> Column:
    """Return the contents of a JSON string, or null for other types."""
    return when(value.startswith(_MARKER), substr(value, lit(len(_MARKER) + 1)))


def as_text(value: Column) -> Column:
    """Return the contents of a JSON string, or the serialized JSON for other types."""
    return coalesce(as_string(value), regexp_replace(value, rf'(?<!\\)"{_MARKER}', '"'))


def as_identifier(value: Column) -> Column:
    """Return a JSON string or integer as a string, or null for other types."""
    return coalesce(as_string(value), when(value.rlike(r"^-?\d+$"), value))


def null_if_falsy(value: Column) -> Column:
    """Replace false, numeric zero and empty strings, arrays or objects with null."""
    # Check the first character first so that most values skip the regex.
    is_zero_or_empty = left(value, lit(1)).isin(*"0-[{") & value.rlike(
        _ZERO_OR_EMPTY_PATTERN
    )
    return when(~value.isin("false", _MARKER) & ~is_zero_or_empty, value)
