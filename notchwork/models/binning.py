"""Candidate split thresholds for gradient-boosted trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from notchwork.models.layout import MAX_FEATURE_VALUE

N_QUANTILES = 64
# Values are counted in this many buckets per unit of ``asinh``. The grid is linear near 0 and logarithmic
# far from it, fine enough to distinguish consecutive years and bounded for any finite value.
GRID_STEPS = 4096


def compute_split_thresholds(examples: DataFrame, n_features: int) -> list[list[float]]:
    """Return sorted thresholds per feature: between distinct values, or between quantiles if cardinality is high.

    Zeros, missing values and infinities always get their own bins, however rare, and are excluded from the
    quantiles. Unlike quantile sketches, bucket counts do not depend on task completion order.
    """
    entries = examples.select(
        F.inline(F.arrays_zip("features.indexes", "features.values"))
    ).toDF("feature", "value")
    buckets = entries.groupBy(
        "feature", F.sign("value"), F.floor(F.asinh("value") * GRID_STEPS)
    ).agg(
        F.count("*").alias("n"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
    feature_window = Window.partitionBy("feature")
    ordered_window = feature_window.orderBy("highest")
    is_special = (F.col("highest") == 0) | (F.abs("highest") >= MAX_FEATURE_VALUE)
    n = F.when(is_special, 0).otherwise(F.col("n"))
    cumulative = F.sum(n).over(ordered_window)
    total = F.greatest(F.sum(n).over(feature_window), F.lit(1))
    contains_quantile = F.floor(cumulative * N_QUANTILES / total) > F.floor(
        (cumulative - n) * N_QUANTILES / total
    )
    needs_own_bin = (
        is_special
        | (F.count("*").over(feature_window) <= N_QUANTILES)
        | (n * N_QUANTILES >= total)
    )
    flagged_df = buckets.withColumns(
        {"holds_a_quantile": contains_quantile, "stands_alone": needs_own_bin}
    )
    is_bin_end = (
        F.col("holds_a_quantile")
        | F.col("stands_alone")
        | F.lead("stands_alone").over(ordered_window)
    )
    midpoint = (F.col("highest") + F.lead("lowest").over(ordered_window)) / 2
    thresholds_df = flagged_df.select(
        "feature", F.when(is_bin_end, midpoint).alias("threshold")
    )

    thresholds = [[0.0] for _ in range(n_features)]
    for feature, feature_thresholds in (
        thresholds_df.groupBy("feature").agg(F.collect_list("threshold")).collect()
    ):
        thresholds[feature] = sorted({0.0, *feature_thresholds})
    return thresholds
