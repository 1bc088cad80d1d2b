"""Helpers for numeric arrays and for numbers that may be null, NaN or infinite."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a whole string that is a decimal number with optional sign, decimal point and exponent.
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities. One comparison suffices because Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Return the value if it is finite, else null."""
    return F.when(is_finite(value), value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, leaving infinities unchanged."""
    return F.nanvl(value, F.lit(None))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``; null for null and NaN."""
    return (
        F.when(F.isnan(value), None)
        .when(value < low, low)
        .when(value > high, high)
        .otherwise(value)
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sparse_to_dense(indexes: Column, values: Column, length: int) -> Column:
    """Expand ascending ``indexes`` and their ``values`` to a zero-filled dense array."""
    ends = F.array_append(indexes, length)
    starts = F.array_prepend(indexes, -1)
    gaps = F.zip_with(
        ends, starts, lambda end, start: F.array_repeat(F.lit(0.0), end - start - 1)
    )
    # The last gap has no value after it, so zip_with pads it with a null, which the slice drops.
    return F.slice(
        F.flatten(
            F.zip_with(gaps, values, lambda gap, value: F.array_append(gap, value))
        ),
        1,
        length,
    )
