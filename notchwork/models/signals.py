"""Feature ablation: compare the predictive value of filings, news text, sentiment and topics for a rating model."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notchwork.features.table import NUMERIC_FEATURES
from notchwork.models.forest import ForestParams
from notchwork.models.layout import FeatureLayout
from notchwork.models.training import train
from notchwork.news.topics import TOPICS
from notchwork.operators.groups import union_all
from notchwork.session import run_concurrently

SENTIMENT_FEATURES = [
    "avg_sentiment",
    "sentiment_std",
    "positive_ratio",
    "negative_ratio",
    "avg_confidence",
]
TOPIC_FEATURES = {f"share_of_{topic}": topic for topic in TOPICS}


def with_news_signals(
    companies_df: DataFrame, sentiment_df: DataFrame, topic_mix_df: DataFrame
) -> DataFrame:
    """Add each company's ``SENTIMENT_FEATURES`` (null without scored news) and ``TOPIC_FEATURES`` (0 if absent)."""
    topic_share_cols = [
        F.max(F.when(F.col("primary_topic") == topic, F.col("share"))).alias(name)
        for name, topic in TOPIC_FEATURES.items()
    ]
    return (
        companies_df.join(
            sentiment_df.select("company_id", *SENTIMENT_FEATURES), "company_id", "left"
        )
        .join(
            topic_mix_df.groupBy("company_id").agg(*topic_share_cols),
            "company_id",
            "left",
        )
        .fillna(0.0, list(TOPIC_FEATURES))
    )


def build_feature_sets(n_terms: int) -> dict[str, FeatureLayout]:
    """Return a feature layout for each source, plus one that combines them all."""
    return {
        "all": FeatureLayout(
            [*NUMERIC_FEATURES, *SENTIMENT_FEATURES, *TOPIC_FEATURES], n_terms
        ),
        "text": FeatureLayout([], n_terms),
        "numeric": FeatureLayout(NUMERIC_FEATURES),
        "sentiment": FeatureLayout(SENTIMENT_FEATURES),
        "topics": FeatureLayout(list(TOPIC_FEATURES)),
    }


def predict_per_feature_set(
    df: DataFrame,
    feature_sets: Mapping[str, FeatureLayout],
    params: ForestParams,
    seed: int,
) -> DataFrame:
    """Fit one forest per ``feature_set`` on the ``train`` split, and union their predictions for all rows."""
    train_fns = [
        partial(train, df.where("split = 'train'"), layout, params=params, seed=seed)
        for layout in feature_sets.values()
    ]
    models = zip(
        feature_sets,
        run_concurrently(df.sparkSession, *train_fns, at_once=3),
        strict=True,
    )
    return union_all(
        model.predict(df).withColumn("feature_set", F.lit(name))
        for name, model in models
    )


def predict_majority_class(df: DataFrame) -> DataFrame:
    """Set every row's ``predicted_rating`` to the most frequent rating in the ``train`` split."""
    mode_df = df.where("split = 'train'").agg(F.mode("rating", deterministic=True))
    return df.withColumn("predicted_rating", mode_df.scalar())
