"""Features derived from each filing and the same company's earlier filings.

A company's filings are ordered by date, then by line number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notchwork.functions import ratios
from notchwork.functions.dates import calendar_parts, cyclic_parts
from notchwork.functions.numbers import nan_to_null
from notchwork.operators.groups import last_row_per_key
from notchwork.operators.ordered import with_previous_values
from notchwork.sources.schemas import METRICS

FILING_KEYS = ["line_no", "company_id", "date"]
# Missing values in these metrics are forward-filled. Other metrics are imputed directly with the column mean.
FORWARD_FILL_METRICS = [
    "revenue",
    "debt_ratio",
    "current_ratio",
    "quick_ratio",
    "roa",
    "roe",
    "operating_margin",
]
METRIC_FEATURES = [*METRICS, "debt_to_equity", "interest_coverage"]
DATE_FEATURES = [
    "year",
    "month",
    "quarter",
    "dayofweek",
    "days_since_last_update",
    "month_sin",
    "month_cos",
    "day_sin",
    "day_cos",
]

_DATE_ORDER = ["date", "line_no"]


def with_ratios(filings: DataFrame) -> DataFrame:
    """Add leverage and coverage ratios computed from the metrics as reported."""
    margin = F.col("operating_margin")
    debt_ratio = F.col("debt_ratio")
    return filings.withColumns(
        {
            "debt_to_equity": ratios.debt_to_equity(debt_ratio),
            "interest_coverage": ratios.interest_coverage(margin, debt_ratio),
            "interest_coverage_ratio": ratios.floored_interest_coverage(
                margin, debt_ratio
            ),
        }
    )


def forward_fill(
    filings: DataFrame,
    columns: Sequence[str] = tuple(FORWARD_FILL_METRICS),
    across_companies: bool = False,
) -> DataFrame:
    """Replace null and NaN with the company's last reported value.

    If ``across_companies`` is set, forward-fill the whole table in line number order instead.
    """
    order_by, partition_by = (
        (["line_no"], None) if across_companies else (_DATE_ORDER, "company_id")
    )
    return _fill_from_last_values(
        with_previous_values(
            filings, _last_value_inputs(columns), order_by, partition_by
        ),
        columns,
    )


def with_date_features(filings: DataFrame) -> DataFrame:
    """Add ``DATE_FEATURES``, or return the input unchanged if it has no ``date`` column."""
    if "date" not in filings.columns:
        return filings
    return _add_date_columns(
        with_previous_values(
            filings, {"_last_date": F.col("date")}, _DATE_ORDER, "company_id"
        )
    )


def build_filing_features(filings: DataFrame) -> DataFrame:
    """Add ratios, forward-fill metrics and add date features, sorting the filings only once."""
    ratios_df = with_ratios(filings).select(*FILING_KEYS, *METRIC_FEATURES)
    lag_exprs = {
        **_last_value_inputs(FORWARD_FILL_METRICS),
        "_last_date": F.col("date"),
    }
    lagged_df = with_previous_values(ratios_df, lag_exprs, _DATE_ORDER, "company_id")
    return _add_date_columns(_fill_from_last_values(lagged_df, FORWARD_FILL_METRICS))


def newest_statements(filings: DataFrame) -> DataFrame:
    """Deduplicate to the latest filing per company and date. A restatement replaces the entire earlier row."""
    return last_row_per_key(filings, ["company_id", "date"], "line_no")


def _last_value_inputs(columns: Sequence[str]) -> dict[str, Column]:
    return {f"_last_{name}": nan_to_null(F.col(name)) for name in columns}


def _fill_from_last_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    fill_exprs = {
        name: F.coalesce(nan_to_null(F.col(name)), f"_last_{name}") for name in columns
    }
    return df.withColumns(fill_exprs).drop(*[f"_last_{name}" for name in columns])


def _add_date_columns(df: DataFrame) -> DataFrame:
    date_col = F.col("date")
    recency_exprs = {"days_since_last_update": F.datediff(date_col, "_last_date")}
    return df.withColumns(
        {**calendar_parts(date_col), **recency_exprs, **cyclic_parts(date_col)}
    ).drop("_last_date")
