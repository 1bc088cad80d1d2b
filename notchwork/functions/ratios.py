"""Leverage and coverage ratios. Each is null unless its inputs and its result are finite."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from notchwork.functions.numbers import finite_or_null, is_finite

# Lower bound on the debt ratio, so that a debt-free company has finite coverage.
DEBT_FLOOR = 0.01


def debt_to_equity(debt_ratio: Column) -> Column:
    """Convert a debt-to-assets ratio to debt-to-equity."""
    return finite_or_null(F.try_divide(debt_ratio, 1.0 - debt_ratio))


def interest_coverage(operating_margin: Column, debt_ratio: Column) -> Column:
    """Divide the operating margin by the debt ratio."""
    return finite_or_null(F.try_divide(operating_margin, finite_or_null(debt_ratio)))


def floored_interest_coverage(operating_margin: Column, debt_ratio: Column) -> Column:
    """Divide the operating margin by the debt ratio, with the debt ratio floored at ``DEBT_FLOOR``."""
    floored_debt_ratio = F.when(
        is_finite(debt_ratio), F.greatest(debt_ratio, F.lit(DEBT_FLOOR))
    )
    return finite_or_null(operating_margin / floored_debt_ratio)
