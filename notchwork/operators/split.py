"""Deterministic train, validation and test splits."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SEED = 42
# At most 2**16 bucket sizes are collected and broadcast.
BUCKET_BITS = 16


@dataclass(frozen=True)
class Shares:
    """Fractions of rows for the train and validation splits; the remainder is the test split."""

    train: float = 0.8
    validation: float = 0.1

    def __post_init__(self) -> None:
        if self.train <= 0 or self.validation < 0 or self._cumulative()[1] > 1:
            raise ValueError(f"Shares must be positive and add up to at most 1: {self}")

    def _cumulative(self) -> tuple[Fraction, Fraction]:
        train = Fraction(str(self.train))
        return train, train + Fraction(str(self.validation))

    def name_at(self, position: Column, n_positions: int) -> Column:
        """Return the split name for a position in ``1..n_positions``. Boundaries use exact decimal arithmetic."""
        train_end, validation_end = (
            math.floor(share * n_positions) for share in self._cumulative()
        )
        return (
            F.when(position <= train_end, "train")
            .when(position <= validation_end, "validation")
            .otherwise("test")
        )


def split_exactly(
    df: DataFrame,
    keys: Sequence[str],
    shares: Shares = Shares(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign rows to pseudo-random splits of exact sizes, adding ``position`` and ``split`` columns.

    Rows are ordered by a seeded hash of ``keys``, which must uniquely identify a row, so the result is
    independent of partitioning. The hash's leading bits define evenly sized buckets. Each bucket is
    numbered separately and then offset by the row count of the preceding buckets.
    """
    key_hash = F.xxhash64(F.lit(seed), *keys)
    bucketed_df = df.withColumn("_bucket", F.shiftright(key_hash, 64 - BUCKET_BITS))

    buckets, sizes = (
        bucketed_df.groupBy("_bucket").count().toArrow().sort_by("_bucket").columns
    )
    offsets = pa.table(
        {
            "_bucket": buckets,
            "_rows_before": pc.subtract(pc.cumulative_sum(sizes), sizes),
        }
    )
    offsets_df = df.sparkSession.createDataFrame(offsets.combine_chunks())

    bucket_row_number = F.row_number().over(
        Window.partitionBy("_bucket").orderBy(key_hash, *keys)
    )
    return (
        bucketed_df.join(F.broadcast(offsets_df), "_bucket")
        .withColumn("position", F.col("_rows_before") + bucket_row_number)
        .withColumn(
            "split",
            shares.name_at(F.col("position"), pc.sum(sizes, min_count=0).as_py()),
        )
        .drop("_bucket", "_rows_before")
    )


def split_by_hash(
    df: DataFrame,
    keys: Sequence[str],
    shares: Shares = Shares(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column from a seeded hash of ``keys``, so assignments are stable as the table grows."""
    hash_bits = 53
    hash_position = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 64 - hash_bits) + 1
    )
    return df.withColumn("split", shares.name_at(hash_position, 2**hash_bits))
