"""Calibrated ratings stored with their adjustments, so that one adjustment can be updated independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notchwork.ratings.calibration import apply_market
from notchwork.sources.folders import VersionedFolder


class CalibratedRatingsStore:
    """A versioned table of calibrated ratings. The current version stays readable while the next is written."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._versions = VersionedFolder(spark, folder)

    def exists(self) -> bool:
        return bool(self._versions.all())

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self._versions.latest())

    def replace(self, calibrated_ratings: DataFrame) -> None:
        with self._versions.publish("ratings") as folder:
            calibrated_ratings.write.parquet(folder)

    def update_market(self, market_adjustment: float, *keys: str) -> DataFrame:
        """Recalibrate with a new market adjustment, and return the rows whose rating changes.

        The stored industry and sentiment adjustments are reused, so no news is read. The write is skipped
        if the table already has this market adjustment.
        """
        stored_df = self.read()
        if not stored_df.where(F.col("market") != market_adjustment).isEmpty():
            self.replace(apply_market(stored_df, market_adjustment))
        previous_df = stored_df.withColumnsRenamed(
            {"calibrated_rating": "old_rating", "total": "old_total"}
        )
        return (
            apply_market(previous_df, market_adjustment)
            .withColumnsRenamed(
                {"calibrated_rating": "new_rating", "total": "new_total"}
            )
            .where(F.col("new_rating") != F.col("old_rating"))
            .select(
                *keys,
                "original_rating",
                "old_rating",
                "new_rating",
                "old_total",
                "new_total",
            )
        )
