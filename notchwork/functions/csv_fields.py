"""Strict parsing of individual CSV records (RFC 4180) and their field values.

``from_csv`` requires the same column order for all rows and tolerates malformed quoting. Delivered files
each have their own header, and malformed records must be detected, so records are split with a regex.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, LongType

from notchwork.functions.numbers import DECIMAL_PATTERN

# Strings that represent a missing value.
MISSING_VALUES = ["", "NA", "N/A", "NaN", "null"]

# Possessive quantifiers keep matching linear and avoid a stack overflow on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_FIELD_WITH_STRAY_QUOTES = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'

ISO_DATE_FORMATS = ("yyyy-MM-dd",)
_DATE_PARTS = ("yyyy", "MM", "dd")


def split_record(record: Column, stray_quotes: bool = False) -> Column:
    """Split a record into unquoted fields; null if the quoting is malformed.

    With ``stray_quotes``, a quote inside an unquoted field is treated as a literal character.
    """
    field_pattern = _FIELD_WITH_STRAY_QUOTES if stray_quotes else _FIELD

    def unquote(field: Column) -> Column:
        inner = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), inner).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({field_pattern}),"), 1
    )
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        record.rlike(rf"\A{field_pattern}(?:,{field_pattern})*+\z"),
        F.transform(fields, unquote),
    )


def missing_to_null(field: Column) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~field.isin(MISSING_VALUES), field)


def validate_date_formats(formats: Sequence[str]) -> None:
    """Raise unless ``formats`` is non-empty and each has only ``yyyy``, ``MM`` and ``dd`` once, plus separators."""
    if not formats or any(
        sorted(re.findall("yyyy|MM|dd|[^\\W_]", fmt)) != sorted(_DATE_PARTS)
        for fmt in formats
    ):
        raise ValueError(
            f"Date formats are a list of patterns that have yyyy, MM and dd once each, not {formats!r}"
        )


def parse_date(text: Column, formats: Sequence[str] = ISO_DATE_FORMATS) -> Column:
    """Parse a date using the first format that matches exactly and yields a valid date; null if none does."""

    def parse_with_format(fmt: str) -> Column:
        regex = "".join("[0-9]" if char.isalpha() else re.escape(char) for char in fmt)
        year, month, day = (
            text.substr(fmt.index(part) + 1, len(part)) for part in _DATE_PARTS
        )
        is_match = text.rlike(rf"\A{regex}\z") & (year != "0000")
        return F.when(is_match, F.concat_ws("-", year, month, day).try_cast("date"))

    return F.coalesce(*map(parse_with_format, formats))


def parse_field(
    text: Column, data_type: DataType, date_formats: Sequence[str] = ISO_DATE_FORMATS
) -> Column:
    """Parse the text as a date, long or double according to ``data_type``; null if it is malformed.

    For any other data type, the text is returned unchanged.
    """
    if isinstance(data_type, DateType):
        return parse_date(text, date_formats)
    if isinstance(data_type, LongType):
        return F.regexp_extract(text, r"\A([+-]?[0-9]++)(?:\.0)?\z", 1).try_cast(
            "bigint"
        )
    if isinstance(data_type, DoubleType):
        return (
            F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
            .when(text == "inf", math.inf)
            .when(text == "-inf", -math.inf)
        )
    return text
