"""Descriptive statistics for the financial metrics. Means and quantiles use only finite values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notchwork.functions.numbers import finite_or_null
from notchwork.operators.joins import lookup_join
from notchwork.sources.schemas import METRICS

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def compute_column_stats(filings: DataFrame) -> DataFrame:
    """Return each metric's null, NaN, infinite and finite counts, and its finite mean, stddev, min and max."""

    def build_stats_struct(name: str) -> Column:
        value = F.col(name)
        finite_value = F.col(f"finite_{name}")
        n_nan = F.count_if(F.isnan(value))
        return F.struct(
            F.lit(name).alias("metric"),
            F.count_if(value.isNull()).alias("n_null"),
            n_nan.alias("n_nan"),
            (F.count(value) - n_nan - F.count(finite_value)).alias("n_infinite"),
            F.count(finite_value).alias("n_finite"),
            F.avg(finite_value).alias("mean"),
            F.stddev_pop(finite_value).alias("std"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
        )

    return (
        filings.withColumns(
            {f"finite_{name}": finite_or_null(F.col(name)) for name in METRICS}
        )
        .agg(F.array(*map(build_stats_struct, METRICS)).alias("metrics"))
        .select(F.inline("metrics"))
    )


def compute_peer_quantiles(filings: DataFrame, industries: DataFrame) -> DataFrame:
    """Return the value count and approximate ``QUANTILES`` for each industry and metric that has finite values.

    Metrics are unpivoted after aggregating to keep the number of groups low, so each task holds its
    sketches in memory instead of falling back to sort-based aggregation.
    """

    def build_quantiles_struct(name: str) -> Column:
        value = finite_or_null(F.col(name))
        return F.struct(
            F.lit(name).alias("metric"),
            F.count(value).alias("n_values"),
            F.percentile_approx(
                value, list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )

    return (
        lookup_join(filings, industries, "company_id", how="inner")
        .groupBy("industry")
        .agg(F.array(*map(build_quantiles_struct, METRICS)).alias("metrics"))
        .select("industry", F.inline("metrics"))
        .where(F.col("n_values") > 0)
        .withColumns({name: F.col("quantiles")[i] for i, name in enumerate(QUANTILES)})
        .drop("quantiles")
    )


def compute_group_means(
    filings: DataFrame, groups: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Return the company count, filing count and metric means per group. ``groups`` must have one row per company.

    Filings are pre-aggregated by company so that the join is one-to-one.
    """
    company_totals = filings.groupBy("company_id").agg(
        F.count("*").alias("n_filings"),
        *[F.sum(finite_or_null(F.col(name))).alias(f"sum_{name}") for name in metrics],
        *[F.count(finite_or_null(F.col(name))).alias(f"n_{name}") for name in metrics],
    )
    return (
        company_totals.join(groups, "company_id")
        .groupBy([name for name in groups.columns if name != "company_id"])
        .agg(
            F.count("*").alias("n_companies"),
            F.sum("n_filings").alias("n_filings"),
            *[
                F.try_divide(F.sum(f"sum_{name}"), F.sum(f"n_{name}")).alias(
                    f"avg_{name}"
                )
                for name in metrics
            ],
        )
    )
