"""Text normalization, tokenization, labelled-line extraction, and ID and URL formatting."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def word_count(text: Column) -> Column:
    """Count the whitespace-separated words."""
    return F.regexp_count(text, F.lit(r"\P{IsWhite_Space}+"))


def clean_text(text: Column) -> Column:
    """Trim and lowercase the text, and collapse whitespace to single spaces."""
    return F.lower(F.regexp_replace(strip(text), r"\p{IsWhite_Space}+", " "))


def terms(text: Column, min_length: int = 2) -> Column:
    """Lowercase the whole text, then tokenize it into runs of letters, numbers and underscores."""
    # The a-z range is redundant, but lets most letters skip the slower Unicode lookup.
    pattern = rf"[a-z\p{{L}}\p{{N}}_]{{{min_length},}}"
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)


def extract_labelled_values(lines: Column, label: str) -> Column:
    """Return the lines that start with ``label``, with the label removed and whitespace trimmed."""
    return F.transform(
        F.filter(lines, lambda line: line.startswith(label)),
        lambda line: strip(F.replace(line, F.lit(label))),
    )


def extract_labelled_section(
    lines: Column, label: str, all_labels: Sequence[str]
) -> Column:
    """Return the trimmed text from the last line starting with ``label`` up to the next label; null if absent."""
    label_pattern = "|".join(map(re.escape, all_labels))
    sections = F.split(F.array_join(lines, "\n"), f"\n(?={label_pattern})")
    return last_element(extract_labelled_values(sections, label))


def last_element(values: Column) -> Column:
    """Return the last element of an array; null if it is empty."""
    return F.try_element_at(values, F.lit(-1))


def format_padded_id(prefix: str, number: Column, width: int) -> Column:
    """Concatenate ``prefix`` and the number zero-padded to ``width`` digits. Longer numbers are not truncated."""
    digits = number.cast("string")
    return F.concat(
        F.lit(prefix), F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), "0")
    )


def article_url(source: Column, day: Column, headline: Column) -> Column:
    """Build an article URL with the source as the host, followed by the date and the hyphenated headline."""
    return F.concat(
        F.lit("https://www."),
        F.coalesce(F.replace(F.lower(source), F.lit(" ")), F.lit("")),
        F.lit(".com/news/"),
        F.translate(day.cast("string"), "-", "/"),
        F.lit("/"),
        F.replace(F.lower(headline), F.lit(" "), F.lit("-")),
    )
