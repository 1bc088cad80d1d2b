"""Mergeable quantile sketches stored as DataFrames (DDSketch: Masson, Rim and Lee, 2019).

A sketch is a histogram with geometrically growing buckets, so each quantile is accurate to a fixed
relative error. Sketches are merged by summing their counts: the result is independent of row order and
partitioning, and merging the sketches of several batches gives the sketch of their union.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
# Smaller values, including zero, are clamped to the lowest bucket.
SMALLEST_VALUE = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch per group, as at most a few thousand ``bucket`` and ``count`` rows. Nulls are ignored."""
    bucket = F.ceil(
        F.log(F.greatest(value_col, F.lit(SMALLEST_VALUE)))
        / math.log(_BUCKET_GROWTH_FACTOR)
    )
    return (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge all sketches that have the same ``keys``."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def condense(sketches: DataFrame, keys: Sequence[str], n_values: int) -> DataFrame:
    """Merge each group's sketches and downsample the result to ``n_values`` values at evenly spaced ranks."""
    window = Window.partitionBy(*keys)
    cumulative = F.sum("count").over(window.orderBy("bucket"))
    total = F.sum("count").over(window)
    n_sampled = F.round(cumulative * n_values / total) - F.round(
        (cumulative - F.col("count")) * n_values / total
    )
    return (
        merge(sketches, keys)
        .withColumn("count", n_sampled.cast("long"))
        .where("count > 0")
    )


def quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Merge each group's sketches and return its ``count`` and a quantile column for each named probability."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    value = (
        2 * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    quantile_cols = [
        F.min(F.when(F.col("reached") >= p, value)).alias(name)
        for name, p in probabilities.items()
    ]
    buckets = merge(sketches, keys).withColumn("reached", cdf)
    return buckets.groupBy(*keys).agg(F.sum("count").alias("count"), *quantile_cols)
