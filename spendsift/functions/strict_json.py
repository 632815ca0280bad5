"""Strict parsing of JSON written by people or language models.

`from_json` accepts single quotes and trailing text, and coerces types. This module parses text to
a variant instead, which preserves JSON types, so `"0.9"` is never treated as a number.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    lit,
    md5,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from spendsift.functions.basic import let, evaluate_once
from spendsift.functions.text import trim_whitespace


def with_parsed_json(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Parse `text` into the variant column `output_col`; null unless it is exactly one JSON value.

    Spark's parser stops after the first value. To detect trailing content, the text is parsed as
    the first element of an array whose second element must equal the text's own digest.

    For duplicate keys the last value is kept, provided the session uses `session.REQUIRED_CONF`.
    """

    def parse_single_value(trimmed: Column) -> Column:
        digest = md5(trimmed)
        pair = try_parse_json(concat(lit("["), trimmed, lit(',"'), digest, lit('"]')))
        return let(
            pair,
            lambda parsed: when(
                try_variant_get(parsed, "$[1]", "string") == digest,
                try_variant_get(parsed, "$[0]", "variant"),
            ),
        )

    return df.withColumn(
        output_col, evaluate_once(let(trim_whitespace(text), parse_single_value))
    )


def get_field(value: Column, key: str) -> Column:
    """Return an object's field as a variant, or null if `value` is not an object or lacks `key`."""
    return try_variant_get(value, f"$.{key}", "variant")


def is_string_or_null(value: Column) -> Column:
    """Return true for a JSON string or JSON null, and SQL null for a missing value."""
    return schema_of_variant(value).isin("STRING", "VOID")


def as_string(value: Column, default: str | None = None) -> Column:
    """Return the value if it is a JSON string, otherwise `default`."""
    return when(schema_of_variant(value) == "STRING", value.cast("string")).otherwise(
        default
    )


def as_number(value: Column) -> Column:
    """Return the value if it is a JSON number, otherwise null."""
    is_number = schema_of_variant(value).rlike("^(?:BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, value.try_cast("double"))


def as_boolean(value: Column) -> Column:
    """Return the value if it is a JSON boolean, otherwise null."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_list(value: Column) -> Column:
    """Return a JSON array as an array of variants, or null for any other value."""
    return try_variant_get(value, "$", "array<variant>")


def as_object(value: Column) -> Column:
    """Return a JSON object as a map of variants, or null for any other value."""
    return try_variant_get(value, "$", "map<string,variant>")


def as_string_list(value: Column) -> Column:
    """Return the string elements of a JSON array in order, or an empty array for any other value."""
    strings = transform(as_list(value), lambda element: as_string(element))
    return coalesce(array_compact(strings), array().cast("array<string>"))
