"""Select and rank rows within groups. Each operation reduces groups map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_non_null(value: Column, order_by: Column) -> Column:
    """Return an aggregate expression for the last non-null value, ordered by ``order_by``."""
    return F.max_by(value, F.when(value.isNotNull(), order_by))


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*[name for name in df.columns if name not in keys])


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``."""
    first_row = F.min_by(_non_key_struct(df, keys), order_by)
    return df.groupBy(*keys).agg(first_row.alias("_row")).select(*keys, "_row.*")


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``."""
    last_row = F.max_by(_non_key_struct(df, keys), order_by)
    return df.groupBy(*keys).agg(last_row.alias("_row")).select(*keys, "_row.*")


def top_n_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key with their ``rank``. Each task shuffles only its local top ``n`` per key."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= n)


def share_of_group(count_col: str, *keys: str) -> Column:
    """Divide a count by its group's total. Intended for small groups, such as counts per topic or rating."""
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*keys))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
