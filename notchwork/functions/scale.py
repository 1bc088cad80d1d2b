"""The credit rating scale and notch arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from notchwork.functions.numbers import clamp

# The agency scale from best to worst. A rating's index is its notch.
RATING_SCALE = "AAA AA+ AA AA- A+ A A- BBB+ BBB BBB- BB+ BB BB- B+ B B- CCC+ CCC CCC- CC C D".split()
WORST_NOTCH = len(RATING_SCALE) - 1


def is_valid_rating(rating: Column) -> Column:
    """Return whether the rating exactly matches one on the scale; null for null input."""
    return rating.isin(RATING_SCALE)


def rating_to_notch(rating: Column) -> Column:
    """Map a rating to its notch, from 0 for AAA to 21 for D; null for an invalid rating."""
    position = F.array_position(F.lit(RATING_SCALE), rating).cast("int")
    return F.nullifzero(position) - 1


def notch_to_rating(notch: Column) -> Column:
    """Map a notch to its rating; null if it is out of range."""
    return F.get(F.lit(RATING_SCALE), notch)


def shift_rating(rating: Column, notches: Column) -> Column:
    """Shift a rating by a fractional number of notches; positive is worse.

    The new notch is truncated toward zero and clamped to the scale. The rating is returned unchanged
    if it is invalid or the shift is null or NaN.
    """
    target_notch = clamp(rating_to_notch(rating) + notches, 0.0, float(WORST_NOTCH))
    return F.coalesce(notch_to_rating(target_notch.cast("int")), rating)


def shift_leaves_scale(rating: Column, notches: Column) -> Column:
    """Return whether the shifted notch, after truncation, is out of range and would be clamped."""
    target_notch = rating_to_notch(rating) + notches
    return (target_notch <= -1) | (target_notch >= WORST_NOTCH + 1)


def notch_change_to_action(notch_change: Column) -> Column:
    """Map a notch change to ``upgrade``, ``downgrade`` or ``none``."""
    return (
        F.when(notch_change < 0, "upgrade")
        .when(notch_change > 0, "downgrade")
        .otherwise("none")
    )
