"""Exact feature drift metrics between two periods.

Rows are first aggregated to counts per feature and value, so a frequent value collapses to one row. Cumulative sums
of those counts, computed by range partition, give each period's empirical CDF. The CDFs yield the Kolmogorov-Smirnov
(KS) statistic directly and assign each value to a quantile bin without looking up the bin edges.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notchwork.functions.numbers import finite_or_null
from notchwork.operators.groups import union_all
from notchwork.operators.ordered import with_running_totals
from notchwork.sources.folders import create_local_df, materialize

# Conventional population stability index (PSI) threshold at or above which a model should be retrained.
MAJOR_DRIFT_PSI = 0.25
# Pseudocount added to each bin in each period to avoid log(0) for empty bins.
SMOOTHING = 0.5

_PERIODS = ("old", "new")


class DriftReport(NamedTuple):
    """``summary`` has one row per feature; ``bins`` has one per feature and non-empty bin, with its ``psi`` term."""

    summary: DataFrame
    bins: DataFrame


def measure_drift(
    df: DataFrame,
    is_new: Column,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    n_quantiles: int = 10,
) -> DriftReport:
    """Compute PSI and KS between rows where ``is_new`` is true and where it is false, ignoring rows where it is null.

    A numeric value's bin index is the number of old-period quantiles strictly below it. Each distinct category string
    has its own bin. Nulls, NaN and infinities share one extra bin. ``ks`` is null for categorical features and when
    either period has no finite values.
    """
    counts = materialize(_count_values(df, is_new, numeric_cols, categorical_cols))
    is_missing = F.isnull("number") & F.isnull("category")
    totals = counts.groupBy("feature").agg(
        *[F.sum(period).alias(f"n_{period}") for period in _PERIODS],
        *[
            F.sum(F.when(is_missing, F.col(period)).otherwise(0)).alias(
                f"missing_{period}"
            )
            for period in _PERIODS
        ],
    )
    # Safe to broadcast: there is only one row per feature.
    totals = F.broadcast(materialize(totals))

    n_finite_old, n_finite_new = (
        F.col(f"n_{period}") - F.col(f"missing_{period}") for period in _PERIODS
    )
    cumulative_counts = with_running_totals(
        counts.where(F.isnotnull("number")),
        {"old_so_far": F.col("old"), "new_so_far": F.col("new")},
        ["number", "whole"],
        by="feature",
    )
    # With m finite old values and n quantiles, quantile j is the old value at rank ceil(j * m / n).
    # It is below a given value if at least j * m / n old values are.
    n_old_below = F.col("old_so_far") - F.col("old")
    n_quantiles_below = F.call_function(
        "div", n_quantiles * n_old_below, F.nullifzero(n_finite_old)
    )
    binned_numeric = cumulative_counts.join(totals, "feature").withColumns(
        {
            "bin": F.least(F.zeroifnull(n_quantiles_below), F.lit(n_quantiles - 1)),
            "gap": F.abs(
                F.try_divide("old_so_far", n_finite_old)
                - F.try_divide("new_so_far", n_finite_new)
            ),
        }
    )
    bin_counts = materialize(
        union_all([binned_numeric, counts.where(F.isnull("number"))])
        .groupBy("feature", "bin", "category")
        .agg(
            F.min("number").alias("lowest"),
            F.max("number").alias("highest"),
            F.sum("old").alias("old"),
            F.sum("new").alias("new"),
            F.max("gap").alias("gap"),
        )
    )

    ks_stats = bin_counts.groupBy("feature").agg(
        F.count("*").alias("n_bins"), F.max("gap").alias("ks")
    )
    feature_stats = ks_stats.join(totals, "feature")
    old_share, new_share = (
        (
            (F.col(period) + SMOOTHING)
            / (F.col(f"n_{period}") + SMOOTHING * F.col("n_bins"))
        ).alias(f"{period}_share")
        for period in _PERIODS
    )
    bin_psi = ((new_share - old_share) * F.ln(new_share / old_share)).alias("psi")
    bins = bin_counts.join(F.broadcast(feature_stats), "feature").select(
        *bin_counts.columns, old_share, new_share, bin_psi
    )

    stat_cols = ["n_old", "n_new", "missing_old", "missing_new", "n_bins", "psi"]
    summary = (
        create_local_df(
            df.sparkSession,
            [[name] for name in (*numeric_cols, *categorical_cols)],
            "feature string",
        )
        .join(
            feature_stats.join(
                bins.groupBy("feature").agg(F.sum("psi").alias("psi")), "feature"
            ),
            "feature",
            "left",
        )
        .fillna(0, stat_cols)
    )
    return DriftReport(summary.select("feature", *stat_cols, "ks"), bins.drop("gap"))


def _count_values(
    df: DataFrame,
    is_new: Column,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Count ``old`` and ``new`` rows per feature and value. ``whole`` distinguishes bigints that collide as doubles."""
    dtypes = dict(df.dtypes)

    def build_value_struct(name: str) -> Column:
        numeric_value = (
            finite_or_null(F.col(name).cast("double")) if name in numeric_cols else None
        )
        return F.struct(
            F.lit(name).alias("feature"),
            F.lit(numeric_value).cast("double").alias("number"),
            F.lit(
                F.col(name) if name in numeric_cols and dtypes[name] == "bigint" else 0
            )
            .cast("bigint")
            .alias("whole"),
            F.lit(F.col(name) if name in categorical_cols else None)
            .cast("string")
            .alias("category"),
        )

    return (
        df.where(is_new.isNotNull())
        .select(
            is_new.alias("is_new"),
            F.inline(
                F.array(*map(build_value_struct, (*numeric_cols, *categorical_cols)))
            ),
        )
        .groupBy("feature", "number", "whole", "category")
        .agg(
            F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
        )
    )
