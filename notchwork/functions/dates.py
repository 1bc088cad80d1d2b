"""Calendar features of a date."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_parts(day: Column) -> dict[str, Column]:
    """Extract the year, month, quarter and day of the week (Monday is 0)."""
    return {
        "year": F.year(day),
        "month": F.month(day),
        "quarter": F.quarter(day),
        "dayofweek": F.weekday(day),
    }


def cyclic_parts(day: Column) -> dict[str, Column]:
    """Encode month and weekday cyclically as sine and cosine, so that December is adjacent to January."""
    month_angle = math.tau * F.month(day) / 12
    weekday_angle = math.tau * F.weekday(day) / 7
    return {
        "month_sin": F.sin(month_angle),
        "month_cos": F.cos(month_angle),
        "day_sin": F.sin(weekday_angle),
        "day_cos": F.cos(weekday_angle),
    }


def week_start(moment: Column) -> Column:
    """Return the Monday on or before a date or a timestamp without time zone."""
    day = moment.cast("date")
    return F.date_sub(day, F.weekday(day))
