"""Strict parsing of a JSON object in a model response. The response is only parsed, never executed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from notchwork.functions.text import strip

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def strip_code_fences(response: Column) -> Column:
    """Remove Markdown code fences and surrounding whitespace from the response."""
    return strip(F.replace(F.replace(response, F.lit("```json")), F.lit("```")))


def object_keys(text: Column) -> Column:
    """Return the keys if the text is exactly one JSON object, else null.

    ``from_json`` ignores trailing content after the first value. An object has no trailing content
    if and only if the text no longer parses once its last character is removed.
    """
    parsed = F.from_json(text, "map<string,string>", _STRICT_JSON_OPTIONS)
    parsed_truncated = F.from_json(
        F.left(text, F.length(text) - 1), "map<string,string>", _STRICT_JSON_OPTIONS
    )
    return F.when(parsed_truncated.isNull(), F.map_keys(parsed))


def parse_json_fields(text: Column, keys: Sequence[str]) -> Column:
    """Parse ``keys`` into a struct of variants, preserving JSON types. Duplicate keys take their last value."""
    return F.from_json(
        text,
        StructType([StructField(key, VariantType()) for key in keys]),
        _STRICT_JSON_OPTIONS,
    )


def json_string(value: Column) -> Column:
    """Return the variant's value if it is a JSON string, else null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_integer(value: Column) -> Column:
    """Return the variant's value if it is a JSON integer that fits in 64 bits, else null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_number(value: Column) -> Column:
    """Return the variant's value if it is a JSON number, else null."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, value.try_cast("double"))
