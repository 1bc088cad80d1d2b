"""Many-to-one joins that tolerate skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY_HASH = "_key_hash"
_MATCHED_HASH = "_matched_hash"


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df``, which has one row per key.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise adaptive query execution (AQE) splits
    the skewed partitions of ``df``, but only if both sides come directly from a shuffle and nothing
    later in the stage relies on the join's partitioning. ``lookup_df`` is usually an aggregate on the
    same keys, which would prevent this. Adding a hash of the keys to the join keys gives the join its
    own partitioning, so the skew join optimization applies.

    ``how`` is ``left``, ``inner`` or ``anti``. Null keys never match.
    """
    key_hash = F.xxhash64(*keys)
    joined_df = df.withColumn(_KEY_HASH, key_hash).join(
        lookup_df.withColumns({_KEY_HASH: key_hash, _MATCHED_HASH: key_hash}),
        [_KEY_HASH, *keys],
        "left" if how == "inner" else how,
    )
    if how == "inner":
        # In a plain inner join Spark may broadcast ``df``, whose size it often underestimates, leaving one task
        # with every row of the hot key. A null-safe filter stops the optimizer from rewriting the left join.
        joined_df = joined_df.where(F.col(_KEY_HASH).eqNullSafe(F.col(_MATCHED_HASH)))
    return joined_df.drop(_KEY_HASH, _MATCHED_HASH)


def skewed_left_join(lookup_df: DataFrame, skewed_df: DataFrame, key: str) -> DataFrame:
    """Left join ``lookup_df``, which has one row per key, to ``skewed_df``, which may have hot keys.

    Spark cannot split skewed partitions on the right side of a left join, so this joins with
    ``skewed_df`` on the left and then unions in the unmatched rows of ``lookup_df``.
    """
    matched_df = lookup_join(skewed_df, lookup_df, key, how="inner")
    unmatched_df = lookup_df.join(skewed_df.select(key).distinct(), key, "anti")
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)
