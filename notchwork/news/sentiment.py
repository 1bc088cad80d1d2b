"""Article-level sentiment scoring and company-level aggregation.

An article's ``tone`` is -1, 0 or 1 for negative, neutral or positive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notchwork.functions import tone
from notchwork.functions.text import terms
from notchwork.news.articles import (
    deduplicate_articles,
    filter_has_company,
    filter_has_text,
)
from notchwork.operators.joins import lookup_join

SENTIMENT_COUNT_COLUMNS = ["n_negative", "n_neutral", "n_positive"]


def score_logits(logits: DataFrame) -> DataFrame:
    """Return ``sentiment``, ``confidence`` and ``scores`` per article; all are null if its logits are invalid."""
    logits_col = F.col("logits")
    outputs = {
        "sentiment": tone.tone_to_sentiment(tone.tone_of_logits(logits_col)),
        "confidence": tone.top_probability(logits_col),
        "scores": tone.softmax(logits_col),
    }
    return (
        deduplicate_articles(logits, "logits")
        .withColumn("usable", tone.usable_logits(logits_col))
        .select(
            "article_id",
            *[
                F.when(F.col("usable"), value).alias(name)
                for name, value in outputs.items()
            ],
        )
    )


def article_tones(logits: DataFrame, *columns: str) -> DataFrame:
    """Return ``tone`` and ``confidence`` for each distinct article with valid logits. Supports streaming input."""
    logits_col = F.col("logits")
    scored_df = logits.where(tone.usable_logits(logits_col)).withColumns(
        {
            "tone": tone.tone_of_logits(logits_col),
            "confidence": tone.top_probability(logits_col),
        }
    )
    return deduplicate_articles(scored_df, "tone", "confidence", *columns)


def get_scored_articles(news: DataFrame, logits: DataFrame) -> DataFrame:
    """Return ``article_tones`` with ``company_id`` and ``date`` for articles that have a company."""
    articles = deduplicate_articles(filter_has_company(news), "company_id", "date")
    return articles.join(article_tones(logits), "article_id")


def sentiment_count_aggregates() -> list[Column]:
    """Return the aggregate expressions for ``SENTIMENT_COUNT_COLUMNS``."""
    return [
        F.count_if(F.col("tone") == value).alias(name)
        for value, name in enumerate(SENTIMENT_COUNT_COLUMNS, -1)
    ]


def aggregate_company_sentiment(articles: DataFrame) -> DataFrame:
    """Compute ``SENTIMENT_COUNT_COLUMNS`` and ``confidence_sum`` per company.

    The totals are additive across disjoint sets of articles.
    """
    return articles.groupBy("company_id").agg(
        *sentiment_count_aggregates(), F.sum("confidence").alias("confidence_sum")
    )


def compute_sentiment_features(totals: DataFrame) -> DataFrame:
    """Derive each company's sentiment features from the output of ``aggregate_company_sentiment``."""
    negative, neutral, positive = map(F.col, SENTIMENT_COUNT_COLUMNS)
    n_articles = negative + neutral + positive
    mean = (positive - negative) / n_articles
    variance = (positive + negative) / n_articles - mean * mean
    return totals.select(
        "company_id",
        n_articles.alias("n_articles"),
        mean.alias("avg_sentiment"),
        F.sqrt(variance).alias("sentiment_std"),
        (positive / n_articles).alias("positive_ratio"),
        (negative / n_articles).alias("negative_ratio"),
        (F.col("confidence_sum") / n_articles).alias("avg_confidence"),
    )


def company_sentiment(articles: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation and class ratios of ``tone``, and the mean confidence, per company."""
    return compute_sentiment_features(aggregate_company_sentiment(articles))


def lexicon_scores(news: DataFrame, word_lists: DataFrame) -> DataFrame:
    """Score each article's sentiment by counting the positive and negative words in its full text.

    Confidence is the top softmax probability of the logits ``[-margin, 0, margin]``, where the margin
    is the positive count minus the negative count. Text is never shuffled: words are counted map-side
    across all duplicates of an article, and the counts are divided by the number of copies.
    """
    lexicon = word_lists.where(F.col("list_name").isin("positive", "negative"))
    words = filter_has_text(news).select(
        "article_id",
        "company_id",
        F.posexplode_outer(terms(F.col("text"), 1)).alias("nth", "word"),
    )
    n_copies = F.count_if(F.zeroifnull("nth") == 0)
    counts = [
        (F.count_if(F.col("list_name") == polarity) / n_copies)
        .cast("int")
        .alias(f"n_{polarity}")
        for polarity in ("positive", "negative")
    ]
    margin = (F.col("n_positive") - F.col("n_negative")).cast("double")
    return (
        lookup_join(words, lexicon, "word")
        .groupBy("article_id", "company_id")
        .agg(*counts)
        .withColumn("sentiment", tone.tone_to_sentiment(F.signum(margin).cast("int")))
        .withColumn(
            "confidence", tone.top_probability(F.array(-margin, F.lit(0.0), margin))
        )
    )
