"""Hash bucketing of stored rows, so that a lookup of a few keys can skip unrelated data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Caps the number of bucket IDs collected to the driver to build a filter.
N_BUCKETS = 2**14


def _bucket_id(key: str) -> Column:
    return F.pmod(F.hash(key), F.lit(N_BUCKETS))


def bucket_and_sort(df: DataFrame, key: str) -> DataFrame:
    """Add a ``bucket`` column and sort by it for writing to Parquet. A skewed bucket is split across tasks."""
    return df.withColumn("bucket", _bucket_id(key)).orderBy(
        "bucket", F.hash(*df.columns)
    )


def bucket_filter(batch_df: DataFrame, key: str) -> Column:
    """Build a predicate matching the buckets of the batch's keys. Parquet statistics let the scan skip the rest."""
    bucket_ids = [
        str(bucket)
        for (bucket,) in batch_df.select(_bucket_id(key)).distinct().collect()
    ]
    return F.expr(f"bucket IN ({', '.join(bucket_ids) or 'NULL'})")


def filter_to_batch_buckets(
    stored_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Return the stored rows that share a bucket with any of the batch's keys."""
    return stored_df.where(bucket_filter(batch_df, key)).drop("bucket")
