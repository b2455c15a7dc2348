"""Parse the text literals in SQL database dumps into typed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    transform,
    upper,
    when,
)

# Backslash escapes in COPY rows, mapped from the escape letter to the character it represents.
COPY_ESCAPES = {"t": "\t", "n": "\n", "r": "\r", "b": "\b", "f": "\f", "v": "\v"}

# Timestamps with seconds and a UTC offset, as written in dumps, need no normalization.
_FULL_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[.\d]*+[-+]\d\d\z"


def try_cast_text(text: Column, data_type: str) -> Column:
    """Cast `text` to `data_type`, returning null if it is invalid.

    Arrays use the format {1.5,NULL}. Timestamps without a time zone are treated as UTC.
    """
    if data_type.startswith("array"):
        has_braces = text.startswith("{") & text.endswith("}")
        element_type = data_type.removeprefix("array<").removesuffix(">")
        inner = when(has_braces, substring(text, 2, length(text) - 2)).otherwise("")
        values = transform(
            split(inner, ","), lambda element: element.try_cast(element_type)
        )
        null_count = regexp_count(inner, lit(r"(?i)(?<![^,])\s*NULL\s*(?![^,])"))
        null_count = when(
            text.contains("N") | text.contains("n"), null_count
        ).otherwise(0)
        validated = F.filter(
            array(values),
            lambda parsed: size(parsed) - size(array_compact(parsed)) == null_count,
        )
        return when(text == "{}", array().cast(data_type)).otherwise(get(validated, 0))
    if data_type == "timestamp":
        normalized = regexp_replace(
            when(text.rlike(r"\A[-+]?\d{4,}-\d\d-\d\d"), text),
            r"\A[-+\d]+\z",
            "$0 00:00:00",
        )
        normalized = regexp_replace(normalized, r"([ T]\d\d:\d\d)(?![:\d])", "$1:00")
        normalized = regexp_replace(normalized, r"[ T][\d:.]+\z", "$0Z")
        text = when(text.rlike(_FULL_TIMESTAMP_PATTERN), text).otherwise(normalized)
    return text.try_cast(data_type)


def parse_copy_field(field: Column) -> Column:
    """Decode one tab-separated field of a COPY block, handling backslash escapes and the null marker."""

    def unescape(segment: Column) -> Column:
        for letter, replacement in COPY_ESCAPES.items():
            segment = replace(segment, lit(f"\\{letter}"), lit(replacement))
        return segment

    unescaped = array_join(transform(split(field, r"\\\\"), unescape), "\\")
    return when(~field.contains("\\"), field).when(field != "\\N", unescaped)


def parse_sql_literal(literal: Column) -> Column:
    """Parse one INSERT value: a number, NULL, or a quoted string optionally followed by a cast."""
    unquoted = replace(regexp_extract(literal, r"(?s)\A'(.*)'", 1), lit("''"), lit("'"))
    return when(literal.startswith("'"), unquoted).when(
        upper(literal) != "NULL", literal
    )
