"""DuckDB SQL fragments shared by the reference queries."""

from collections.abc import Iterable

RATING_SCALE = (
    "['AAA', 'AA+', 'AA', 'AA-', 'A+', 'A', 'A-', 'BBB+', 'BBB', 'BBB-', 'BB+', 'BB', 'BB-', "
    "'B+', 'B', 'B-', 'CCC+', 'CCC', 'CCC-', 'CC', 'C', 'D']"
)
CUTOFF = "DATE '2024-07-01'"
# Unicode whitespace, for use inside a regex character class.
WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"

FIRST_PROFILES = """
SELECT * FROM company_profiles QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY line_no) = 1
"""

CURRENT_RATINGS = """
SELECT company_id, rating FROM credit_ratings WHERE rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY date DESC, line_no DESC) = 1
"""

DAILY_RATINGS = """
SELECT company_id, date, rating FROM credit_ratings WHERE rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY company_id, date ORDER BY line_no DESC) = 1
"""


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``$`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("$", name) for name in names)


def notch(rating: str) -> str:
    return f"(list_position({RATING_SCALE}, {rating}) - 1)"


def finite_or_null(value: str) -> str:
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+\\z', '', 'g')"


def unicode_lower(text: str) -> str:
    """Lowercase with full Unicode case mapping, as DuckDB's ``lower`` does not handle final sigma or dotted I."""
    cased = r"\p{Lu}\p{Ll}\p{Lt}"
    ignorable = r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}.:''"
    final_sigma_pattern = (
        rf"([{cased}][{ignorable}]*)Σ([{ignorable}]*(?:[^{cased}{ignorable}]|\z))"
    )
    with_final_sigma = rf"regexp_replace({text}, '{final_sigma_pattern}', '\1ς\2', 'g')"
    return f"lower(replace({with_final_sigma}, 'İ', 'i' || chr(775)))"


def labelled(lines: str, label: str) -> str:
    value = strip_whitespace(f"replace(line, '{label}', '')")
    return f"[{value} FOR line IN {lines} IF starts_with(line, '{label}')]"
