"""Point-in-time aggregates per company, computed without as-of or range joins.

An as-of or range join on dates pairs each of a company's rows with each of its events, which is
expensive for skewed keys. Instead, events are pre-aggregated to at most one row per company and
calendar day, and window functions over those rows compute cumulative and rolling aggregates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from notchwork.operators.groups import union_all

DAY_KEYS = ["company_id", "date"]


def company_date_window() -> WindowSpec:
    """Return a window partitioned by company and ordered by date. Range frame offsets are in days."""
    return Window.partitionBy("company_id").orderBy(F.unix_date("date"))


def cumulative_window() -> WindowSpec:
    return company_date_window().rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def prior_days_window() -> WindowSpec:
    return company_date_window().rowsBetween(Window.unboundedPreceding, -1)


def trailing_window(n_days: int) -> WindowSpec:
    """Return a window over the last ``n_days`` days, including the current row's date."""
    return company_date_window().rangeBetween(1 - n_days, Window.currentRow)


def aggregate_as_of_dates(
    asked: DataFrame,
    events: Sequence[DataFrame],
    per_day: Mapping[str, Column],
    over_days: Mapping[str, Column],
    daily: Sequence[DataFrame] = (),
) -> DataFrame:
    """Return one row per company and date in ``asked``, with the columns defined in ``over_days``.

    ``per_day`` aggregates the columns of ``events`` by company and day, and ``over_days`` holds
    window expressions over those aggregates. Events with a null company or date are dropped.

    The window expressions can also reference the ``daily`` tables, which already have one row per company
    and day. Those rows are unioned rather than merged with the aggregates, so they require range frames.
    """
    requested_dates = asked.select(*DAY_KEYS, F.lit(True).alias("_asked"))
    timeline_df = (
        union_all([requested_dates, *events])
        .dropna(subset=DAY_KEYS)
        .groupBy(*DAY_KEYS)
        .agg(
            F.max("_asked").alias("_asked"),
            *[expr.alias(name) for name, expr in per_day.items()],
        )
    )
    timeline_df = union_all(
        [timeline_df, *(table.dropna(subset=DAY_KEYS) for table in daily)]
    )
    window_exprs = [expr.alias(name) for name, expr in over_days.items()]
    return (
        timeline_df.select(*DAY_KEYS, "_asked", *window_exprs)
        .where("_asked")
        .drop("_asked")
    )
