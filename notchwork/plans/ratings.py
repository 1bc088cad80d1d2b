"""Jobs that analyse agency rating history and evaluate external forecasts against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notchwork.features.filings import FILING_KEYS
from notchwork.functions.scale import is_valid_rating
from notchwork.models import evaluation
from notchwork.news.sentiment import get_scored_articles
from notchwork.operators.joins import lookup_join
from notchwork.ratings import history, migration, point_in_time, spells
from notchwork.sources.register import companies
from notchwork.sources.tables import Tables


def latest_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's latest review date and latest non-null rating, outlook and rationale."""
    return history.get_latest_reviews(Tables(spark, data_dir).credit_ratings)


def rating_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's rating history length and review frequency; null for companies with no reviews."""
    tables = Tables(spark, data_dir)
    features = history.compute_history_features(tables.credit_ratings)
    return companies(tables.company_profiles).join(features, "company_id", "left")


def rating_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each review with the previous rating and whether it is an upgrade or a downgrade."""
    reviews = Tables(spark, data_dir).credit_ratings.select(
        "line_no", "company_id", "date", "rating"
    )
    return history.label_actions(reviews).drop("previous_date")


def rating_migration_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rating transition probabilities between consecutive reviews."""
    return migration.build_migration_matrix(Tables(spark, data_dir).credit_ratings)


def time_to_rating_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each rating's cumulative downgrade and upgrade probabilities by days elapsed.

    Ratings that have not changed yet are right-censored, so recent reviews do not bias the estimate.
    """
    return spells.estimate_change_probabilities(
        spells.build_rating_spells(Tables(spark, data_dir).credit_ratings)
    )


def rating_migration_outlook(
    spark: SparkSession, data_dir: str, n_steps: int = 8
) -> DataFrame:
    """Project each industry's rating distribution over the next ``n_steps`` reviews using the migration matrix."""
    tables = Tables(spark, data_dir)
    valid_reviews = tables.credit_ratings.where(is_valid_rating(F.col("rating")))
    rated_companies = companies(tables.company_profiles, "industry").join(
        history.current_ratings(valid_reviews), "company_id"
    )
    return migration.project_ratings(
        rated_companies, migration.build_migration_matrix(valid_reviews), n_steps
    )


def point_in_time_features(
    spark: SparkSession, data_dir: str, news_days: int = 90
) -> DataFrame:
    """Enrich each filing with the rating as of its date and news sentiment over the trailing ``news_days`` days."""
    tables = Tables(spark, data_dir)
    articles = get_scored_articles(tables.news_articles, tables.sentiment_logits)
    enriched_filings = point_in_time.with_point_in_time_features(
        tables.financial_metrics.select(*FILING_KEYS),
        tables.credit_ratings,
        articles,
        news_days,
    )
    return enriched_filings.select(
        *FILING_KEYS, "rating", "rating_age_days", "n_articles", "avg_sentiment"
    )


def sentiment_before_rating_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the news sentiment preceding each rating change, to validate the direction of its effect."""
    tables = Tables(spark, data_dir)
    articles = get_scored_articles(tables.news_articles, tables.sentiment_logits)
    return point_in_time.compute_sentiment_before_actions(
        tables.credit_ratings, articles
    )


def _forecasts_with_current_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    actual_ratings = history.current_ratings(tables.credit_ratings).withColumnRenamed(
        "rating", "actual_rating"
    )
    return lookup_join(tables.rating_forecasts, actual_ratings, "company_id")


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each external model's forecasts against the companies' current ratings."""
    return evaluation.accuracy_by(
        _forecasts_with_current_rating(spark, data_dir), "model_name"
    )


def forecast_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix of current versus forecast ratings across all models."""
    return evaluation.confusion_matrix(_forecasts_with_current_rating(spark, data_dir))


def forecast_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the forecasts' precision, recall, F1 and support per rating, with accuracy and averages."""
    return evaluation.classification_report(forecast_confusion_matrix(spark, data_dir))
