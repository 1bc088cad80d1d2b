"""Streaming jobs that incrementally update a result table and stop once all available input is processed.

Each job stores its checkpoint and tables in ``output``. When restarted with the same directory, it resumes
from the checkpoint and processes new data exactly once. For unbounded sources, pass ``feeds.watch`` and a
trigger interval to the same classes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notchwork.features.filings import FILING_KEYS
from notchwork.models.layout import FeatureLayout
from notchwork.models.training import train
from notchwork.news.sentiment import article_tones, get_scored_articles
from notchwork.news.topics import compute_topic_shares
from notchwork.operators.groups import union_all
from notchwork.operators.joins import lookup_join
from notchwork.plans.calibration import build_adjustments
from notchwork.plans.periods import DEFAULT_CUTOFF, before
from notchwork.ratings.calibration import latest_market
from notchwork.ratings.history import current_ratings
from notchwork.sources.folders import VersionedFolder, new_folder_path
from notchwork.sources.schemas import METRICS
from notchwork.sources.tables import Tables
from notchwork.streaming import news, ratings
from notchwork.streaming.feeds import replay_as_stream


def stream_news_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each article exactly once, quarantining those with a missing company, text or date."""
    archive = news.NewsArchive(spark, output or new_folder_path(spark, "news_archive"))
    archive.follow(
        replay_as_stream(Tables(spark, data_dir), "news_articles", archive.folder)
    ).awaitTermination()
    ingested = union_all(
        df.withColumn("accepted", F.lit(is_accepted))
        for df, is_accepted in (
            (archive.accepted(), True),
            (archive.quarantined(), False),
        )
    )
    return ingested.select(
        "article_id",
        "company_id",
        "date",
        F.length("text").alias("n_chars"),
        "accepted",
    )


def stream_company_sentiment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each company's sentiment features from separate article and score streams."""
    tables = Tables(spark, data_dir)
    sink = news.CompanySentiment(
        spark, output or new_folder_path(spark, "company_sentiment")
    )
    articles, logits = (
        replay_as_stream(tables, name, sink.folder)
        for name in ("news_articles", "sentiment_logits")
    )
    sink.follow(get_scored_articles(articles, logits)).awaitTermination()
    return sink.read()


def stream_weekly_sentiment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count each industry's negative, neutral and positive articles per week as scores arrive."""
    tables = Tables(spark, data_dir)
    output_dir = output or new_folder_path(spark, "weekly_sentiment")
    sink = news.WeeklySentiment(
        spark, output_dir, tables.news_articles, tables.company_profiles
    )
    sink.follow(
        article_tones(
            replay_as_stream(tables, "sentiment_logits", output_dir), "scored_at"
        )
    ).awaitTermination()
    return sink.read()


def stream_topic_distribution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the topic distribution as responses arrive; a retry overwrites the article's classification."""
    sink = news.ArticleTopics(spark, output or new_folder_path(spark, "article_topics"))
    sink.follow(
        replay_as_stream(Tables(spark, data_dir), "topic_responses", sink.folder)
    ).awaitTermination()
    return compute_topic_shares(sink.read())


def stream_latest_rating(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each company's current rating and outlook, handling out-of-order reviews."""
    sink = ratings.CurrentRatings(
        spark, output or new_folder_path(spark, "current_ratings")
    )
    sink.follow(
        replay_as_stream(Tables(spark, data_dir), "credit_ratings", sink.folder)
    ).awaitTermination()
    return sink.read()


def stream_rating_actions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit upgrade and downgrade alerts, and update or retract them when a late review arrives."""
    sink = ratings.RatingAlerts(
        spark, output or new_folder_path(spark, "rating_alerts")
    )
    sink.follow(
        replay_as_stream(Tables(spark, data_dir), "credit_ratings", sink.folder)
    ).awaitTermination()
    return sink.read()


def stream_calibrate_forecasts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Calibrate forecasts as they arrive and publish the latest one for each company."""
    tables = Tables(spark, data_dir)
    output_dir = output or new_folder_path(spark, "calibrated_forecasts")
    market = latest_market(tables.market_conditions)
    sink = ratings.CalibratedForecasts(
        spark, output_dir, build_adjustments(tables), market
    )
    sink.follow(
        replay_as_stream(tables, "rating_forecasts", output_dir)
    ).awaitTermination()
    return sink.read()


def stream_score_filings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict a rating for each incoming filing from its own metrics, and join the company's agency rating.

    The random forest is trained on filings before ``cutoff`` and saved once; restarts reuse the saved model.
    """
    tables = Tables(spark, data_dir)
    sink = ratings.FilingPredictions(
        spark, output or new_folder_path(spark, "filing_predictions")
    )
    agency_ratings = current_ratings(tables.credit_ratings)
    model_store = VersionedFolder(spark, f"{sink.folder}/model")
    if not model_store.all():
        train_df = lookup_join(
            tables.financial_metrics.where(before(cutoff)), agency_ratings, "company_id"
        )
        with model_store.publish("forest") as model_dir:
            train(train_df, FeatureLayout(METRICS)).save(spark, model_dir)
    sink.follow(
        replay_as_stream(tables, "financial_metrics", sink.folder), model_store.latest()
    ).awaitTermination()
    comparison_df = lookup_join(sink.read(), agency_ratings, "company_id")
    return comparison_df.select(
        *FILING_KEYS, "rating", "predicted_rating", "confidence"
    )
