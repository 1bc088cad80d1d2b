"""Streaming tables for current ratings, alerts, calibrated forecasts and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from notchwork.models.rating_model import RatingModel
from notchwork.operators.groups import last_row_per_key, union_all
from notchwork.operators.joins import lookup_join
from notchwork.ratings.calibration import (
    CALIBRATION_COLUMNS,
    calibrate,
    without_profile,
)
from notchwork.ratings.history import label_actions, review_order
from notchwork.session import cached
from notchwork.sources.buckets import filter_to_batch_buckets, bucket_and_sort
from notchwork.sources.folders import exists, create_local_df, materialize
from notchwork.sources.merged_table import MergeOnReadTable
from notchwork.streaming.feeds import StreamingTable, start


class CurrentRatings(StreamingTable):
    """Each company's latest non-null rating and outlook, updated from the rating feed.

    Each value is stored with the date and line number of its review, so late-arriving reviews are
    ordered correctly.
    """

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        versioned_cols = [
            F.when(
                F.col(name).isNotNull(),
                F.struct("date", "line_no", F.col(name).alias("value")),
            ).alias(name)
            for name in ("rating", "outlook")
        ]
        return batch_df.select(
            "company_id", "date", *versioned_cols, F.lit(1).alias("n_reviews")
        )

    def merge(self, df: DataFrame) -> DataFrame:
        latest_cols = [
            F.max(name).alias(name) for name in ("date", "rating", "outlook")
        ]
        return df.groupBy("company_id").agg(
            *latest_cols, F.sum("n_reviews").alias("n_reviews")
        )

    def read(self) -> DataFrame:
        return self.stored.read().select(
            "company_id",
            "date",
            F.col("rating.value").alias("rating"),
            F.col("rating.date").alias("rating_date"),
            F.col("outlook.value").alias("outlook"),
            "n_reviews",
        )


class RatingAlerts(StreamingTable):
    """Upgrade and downgrade alerts, corrected when a late-arriving review falls between two others.

    Consumes the rating feed. Each batch reads only its companies' buckets and relabels only their reviews
    on or after the earliest new date. Action ``none`` retracts an earlier alert.
    """

    def __init__(self, spark: SparkSession, table_dir: str):
        super().__init__(spark, table_dir)
        self.reviews = MergeOnReadTable(
            spark, f"{table_dir}/reviews", lambda df: bucket_and_sort(df, "company_id")
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store the batch and reprocess the reviews it may affect, using each company's preceding review as context."""
        self.reviews.add(
            batch_id, batch_df.select("line_no", "company_id", "date", "rating")
        )
        earliest_dates_df = batch_df.groupBy("company_id").agg(
            F.min("date").alias("earliest_new")
        )
        bucket_reviews_df = filter_to_batch_buckets(
            self.reviews.unmerged(), batch_df, "company_id"
        )
        history_df = lookup_join(
            bucket_reviews_df, earliest_dates_df, "company_id", how="inner"
        ).withColumn("may_change", F.col("date") >= F.col("earliest_new"))
        preceding_df = last_row_per_key(
            history_df.where("NOT may_change"), ["company_id"], review_order()
        )
        with cached(
            history_df.where("may_change").unionByName(preceding_df)
        ) as affected_df:
            super().absorb(affected_df, batch_id)

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return (
            label_actions(batch_df)
            .where("may_change")
            .select(
                "line_no",
                "company_id",
                "date",
                "rating",
                "previous_rating",
                "notch_change",
                "action",
            )
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return last_row_per_key(df, ["line_no"], "batch_id")

    def read(self) -> DataFrame:
        return self.stored.read().where(F.col("action") != "none").drop("batch_id")


class CalibratedForecasts(StreamingTable):
    """Each company's latest calibrated forecast, updated from the forecast feed.

    ``adjustments_df`` comes from ``company_adjustments``; forecasts for unmatched companies go to ``set_aside``.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        adjustments_df: DataFrame,
        market: float,
    ):
        super().__init__(spark, table_dir)
        self.set_aside = MergeOnReadTable(spark, f"{table_dir}/set_aside")
        self._per_company = materialize(adjustments_df)
        self._market = market

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        forecasts_df = batch_df.where(F.col("predicted_rating").isNotNull())
        self.set_aside.add(batch_id, without_profile(forecasts_df, self._per_company))
        calibrated_df = calibrate(
            self.merge(forecasts_df),
            "predicted_rating",
            self._per_company,
            self._market,
        )
        return calibrated_df.select(
            "company_id", "forecast_id", "date", *CALIBRATION_COLUMNS
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return last_row_per_key(df, ["company_id"], F.struct("date", "forecast_id"))

    def read(self) -> DataFrame:
        return self.stored.read()


class FilingPredictions:
    """A predicted rating for every filing, appended exactly once.

    A single-pass model writes through a file sink. A larger forest scores each micro-batch in multiple passes
    and stores it by batch ID. A file sink cannot skip batches, so any later model also writes by batch ID.
    """

    SCHEMA = "line_no bigint, company_id string, date date, predicted_rating string, confidence double"

    def __init__(self, spark: SparkSession, table_dir: str):
        self.spark = spark
        self.folder = table_dir
        self._batches = MergeOnReadTable(spark, f"{table_dir}/batches")
        self._nothing = create_local_df(spark, [], self.SCHEMA)

    def follow(
        self, filings_df: DataFrame, model_dir: str, every: str | None = None
    ) -> StreamingQuery:
        """Start scoring the filing stream with the saved model, which must use only a filing's own columns."""
        model = RatingModel.load(self.spark, model_dir)

        def score_filings(df: DataFrame) -> DataFrame:
            # Repartition for parallelism: a batch may be a single file, and scoring costs far more than the shuffle.
            repartitioned_df = df.repartition(
                self.spark.sparkContext.defaultParallelism, "line_no"
            )
            return model.predict(repartitioned_df).select(self._nothing.columns)

        if model.takes_one_pass and not self._batches.n_deliveries():
            writer = (
                score_filings(filings_df)
                .writeStream.format("parquet")
                .option("path", f"{self.folder}/predictions")
            )
        else:
            writer = filings_df.writeStream.foreachBatch(
                lambda df, batch_id: self._batches.add(batch_id, score_filings(df))
            )
        return start(self.spark, writer, self.folder, every)

    def read(self) -> DataFrame:
        dfs = [self._nothing]
        if exists(self.spark, f"{self.folder}/predictions"):
            dfs.append(
                self.spark.read.schema(self.SCHEMA).parquet(
                    f"{self.folder}/predictions"
                )
            )
        if self._batches.n_deliveries():
            dfs.append(self._batches.read())
        return union_all(dfs)
