"""Streaming tables for news, sentiment and topics.

Duplicates and article scores can arrive arbitrarily late, and no data may be dropped. These streams therefore
have no watermark and keep a few bytes of state per article. The recommended session settings store that
state on disk in RocksDB, so it can exceed executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from notchwork.functions.dates import week_start
from notchwork.news import sentiment, topics
from notchwork.news.articles import deduplicate_articles
from notchwork.operators.joins import lookup_join
from notchwork.session import cached
from notchwork.sources.buckets import filter_to_batch_buckets, bucket_and_sort
from notchwork.sources.folders import materialize
from notchwork.sources.register import companies
from notchwork.sources.schemas import SCHEMAS
from notchwork.streaming.feeds import StreamingTable, start

REQUIRED_ARTICLE_FIELDS = ["company_id", "text", "date"]


class NewsArchive:
    """The news table and its quarantine. Each article is written exactly once, to one or the other.

    They are the ``outcome=accepted`` and ``outcome=quarantined`` partitions of a single file sink, so the feed
    is read once and each micro-batch commits to both atomically.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def follow(self, news_df: DataFrame, every: str | None = None) -> StreamingQuery:
        missing_field_reasons = [
            F.when(F.col(name).isNull(), f"no {name}")
            for name in REQUIRED_ARTICLE_FIELDS
        ]
        validated_df = (
            deduplicate_articles(news_df, *news_df.drop("article_id").columns)
            .withColumn(
                "reason", F.nullif(F.concat_ws(", ", *missing_field_reasons), F.lit(""))
            )
            .withColumn(
                "outcome",
                F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined"),
            )
        )
        writer = validated_df.writeStream.format("parquet").partitionBy("outcome")
        return start(
            self.spark,
            writer.option("path", f"{self.folder}/articles"),
            self.folder,
            every,
        )

    def accepted(self) -> DataFrame:
        return self._with_outcome("accepted").drop("reason")

    def quarantined(self) -> DataFrame:
        """Return the articles missing a required field, with the rejection ``reason``."""
        return self._with_outcome("quarantined")

    def _with_outcome(self, outcome: str) -> DataFrame:
        schema = (
            StructType(list(SCHEMAS["news_articles"]))
            .add("reason", "string")
            .add("outcome", "string")
        )
        articles_df = self.spark.read.schema(schema).parquet(f"{self.folder}/articles")
        return articles_df.where(F.col("outcome") == outcome).drop("outcome")


def _sum_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in df.columns if name not in keys]
    )


class CompanySentiment(StreamingTable):
    """Sentiment features per company. Consumes ``sentiment.get_scored_articles`` applied to two streams."""

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return sentiment.aggregate_company_sentiment(batch_df)

    def merge(self, df: DataFrame) -> DataFrame:
        return _sum_by_keys(df, "company_id")

    def read(self) -> DataFrame:
        return sentiment.compute_sentiment_features(self.stored.read())


class WeeklySentiment(StreamingTable):
    """Article counts by tone, industry and week. Late arrivals count toward their event-time week.

    Consumes ``sentiment.article_tones`` with ``scored_at``. The article-to-industry lookup is computed once
    and bucketed, so each micro-batch reads only the buckets it needs.
    """

    def __init__(
        self, spark: SparkSession, folder: str, news_df: DataFrame, profiles: DataFrame
    ):
        super().__init__(spark, folder)
        articles_df = deduplicate_articles(news_df, "company_id")
        industries_df = lookup_join(
            articles_df, companies(profiles, "industry"), "company_id", how="inner"
        )
        self._industries = materialize(
            bucket_and_sort(
                industries_df.select("article_id", "industry"), "article_id"
            )
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            super().absorb(batch_df, batch_id)

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        tones_df = batch_df.join(
            filter_to_batch_buckets(self._industries, batch_df, "article_id"),
            "article_id",
        )
        week = week_start(F.col("scored_at")).alias("week_start")
        return tones_df.groupBy("industry", week).agg(
            *sentiment.sentiment_count_aggregates()
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return _sum_by_keys(df, "industry", "week_start")

    def read(self) -> DataFrame:
        negative, neutral, positive = map(F.col, sentiment.SENTIMENT_COUNT_COLUMNS)
        return self.stored.read().withColumn(
            "avg_sentiment", (positive - negative) / (negative + neutral + positive)
        )


class ArticleTopics(StreamingTable):
    """Topic classification per article, based on its latest reply. Consumes the topic reply stream."""

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return topics.classify_articles(batch_df)

    def merge(self, df: DataFrame) -> DataFrame:
        return topics.get_latest_per_article(df)

    def read(self) -> DataFrame:
        return self.stored.read()
