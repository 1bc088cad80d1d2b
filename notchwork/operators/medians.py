"""Exact medians for arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notchwork.operators.joins import lookup_join
from notchwork.operators.ordered import with_running_totals
from notchwork.sources.folders import materialize


def compute_lower_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, into: str
) -> DataFrame:
    """Compute each group's lower median. Null values are ignored; null keys are grouped like any other key.

    Spark's built-in exact median collects all of a group's values in one task. This counts each distinct value
    first, then computes a large group's cumulative count in slices.
    """
    counts = (
        df.where(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_copies"))
    )
    counts = materialize(counts.withColumn("_group", F.to_json(F.struct(*keys))))
    group_sizes = counts.groupBy("_group").agg(F.sum("_copies").alias("_size"))
    cumulative_df = with_running_totals(
        counts, {"_so_far": F.col("_copies")}, [value_col], by="_group"
    )
    is_median = "2 * (_so_far - _copies) < _size AND _size <= 2 * _so_far"
    return (
        lookup_join(cumulative_df, group_sizes, "_group")
        .where(is_median)
        .select(*keys, F.col(value_col).alias(into))
    )
