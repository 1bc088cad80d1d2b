"""Find the most frequent news terms with top-k sketches, avoiding an exact count of every distinct term."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notchwork.features.tfidf import remove_stop_words
from notchwork.functions.text import terms
from notchwork.sources.folders import create_local_df

# A sketch of this size has 2**20 slots and an error bound of 3.5 / 2**20 of all occurrences. The frequency
# of any omitted term is at most twice that bound, which is still less than one in 100,000.
MAX_TRACKED_TERMS = 600_000
# Sketches are merged by tree aggregation, so that no task merges more than this many.
FAN_IN = 32


def find_frequent_terms(
    news: DataFrame, word_lists: DataFrame, n_terms: int = 1000
) -> DataFrame:
    """Return the ``n_terms`` most frequent terms across all rows, with their estimated counts."""
    terms_df = news.select(F.explode(terms(F.col("text"))).alias("term"))
    occurrences = remove_stop_words(terms_df, word_lists)

    max_tracked = F.lit(MAX_TRACKED_TERMS)
    merge_group = F.floor(F.col("group") / FAN_IN).alias("group")
    sketches = (
        occurrences.withColumn("group", F.spark_partition_id())
        .groupBy(merge_group)
        .agg(
            F.call_function("approx_top_k_accumulate", "term", max_tracked).alias(
                "sketch"
            )
        )
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", "sketch", max_tracked
    ).alias("sketch")
    n_groups = math.ceil(news.rdd.getNumPartitions() / FAN_IN)
    while n_groups > FAN_IN:
        sketches = sketches.groupBy(merge_group).agg(merged_sketch)
        n_groups = math.ceil(n_groups / FAN_IN)
    # Group by a constant, because the ungrouped aggregate fails on empty partitions.
    merged_df = sketches.groupBy(F.lit("all")).agg(merged_sketch)
    top_rows = merged_df.select(
        F.inline(F.call_function("approx_top_k_estimate", "sketch", F.lit(n_terms)))
    ).collect()
    top_df = create_local_df(
        news.sparkSession, top_rows, "term string, est_count bigint"
    )
    if len(top_rows) == n_terms:
        return top_df
    # The sketch evicts terms whose counts are below its error bound, so any of them can pad the result.
    rare_df = (
        occurrences.join(F.broadcast(top_df), "term", "anti")
        .distinct()
        .limit(n_terms - len(top_rows))
    )
    return top_df.union(rare_df.select("term", F.lit(1).cast("bigint")))
