"""Jobs for text processing, sentiment analysis and topic classification of the news feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notchwork.models.text_classifier import TextClassifier
from notchwork.news import articles, sentiment, topics
from notchwork.plans.periods import DEFAULT_CUTOFF, before
from notchwork.sources.folders import (
    materialize,
    publish,
    write_job_report,
    write_table,
)
from notchwork.sources.register import companies
from notchwork.sources.tables import Tables, repartition_small_scan


def company_news_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the ids and dates of each company's articles into ordered lists."""
    return articles.collect_article_lists(Tables(spark, data_dir).news_articles)


def company_news_pages(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Collect each company's full article texts in order, paginated to bound row size for high-volume companies."""
    return articles.paginate_articles(Tables(spark, data_dir).news_articles, page_size)


def normalize_news_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each article's text, count its words and assign its position in the company's document."""
    return articles.normalize_texts(Tables(spark, data_dir).news_articles)


def approx_news_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many companies and articles each news source covers, per month and overall."""
    return articles.compute_source_coverage(Tables(spark, data_dir).news_articles)


def score_article_sentiment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert logits to a sentiment label and three class probabilities, and report the count of invalid logits."""
    scores_df = sentiment.score_logits(Tables(spark, data_dir).sentiment_logits)
    is_valid = F.col("sentiment").isNotNull()
    with publish(spark, output, "article_sentiment") as output_dir:
        scores_df = write_table(scores_df, f"{output_dir}/articles")
        write_job_report(
            spark, output_dir, n_unusable_logits=scores_df.where(~is_valid).count()
        )
    return scores_df.where(is_valid)


def company_sentiment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate news sentiment per company into the features used for calibration."""
    tables = Tables(spark, data_dir)
    return sentiment.company_sentiment(
        sentiment.get_scored_articles(tables.news_articles, tables.sentiment_logits)
    )


def lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each article by its positive and negative words, as a fallback when no pretrained model is available."""
    tables = Tables(spark, data_dir)
    news_df = repartition_small_scan(
        tables.news_articles.select("article_id", "company_id", "text")
    )
    return sentiment.lexicon_scores(news_df, tables.word_lists)


def classify_article_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse each article's latest response into a topic record, and report failed and unparsed responses."""
    classified_df = topics.classify_articles(
        Tables(spark, data_dir).topic_responses
    ).drop("response_id")
    with publish(spark, output, "article_topics") as output_dir:
        classified_df = write_table(classified_df, f"{output_dir}/articles")
        status_counts = dict(classified_df.groupBy("status").count().collect())
        write_job_report(
            spark,
            output_dir,
            **{
                f"n_{status}": status_counts.get(status, 0)
                for status in ("ok", "failed", "unparsed")
            },
        )
    return classified_df


def pending_topic_requests(
    spark: SparkSession, data_dir: str, batch_size: int = 10
) -> DataFrame:
    """List the articles that still need a language model request, in numbered batches."""
    tables = Tables(spark, data_dir)
    return topics.assign_batches(
        topics.find_pending_articles(tables.news_articles, tables.topic_responses),
        batch_size,
    )


def topic_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's share of the classified articles."""
    return topics.compute_topic_shares(
        topics.classify_articles(Tables(spark, data_dir).topic_responses)
    )


def company_topic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the topic distribution of each company's news."""
    tables = Tables(spark, data_dir)
    return topics.compute_topic_mix(
        tables.news_articles, topics.classify_articles(tables.topic_responses)
    )


def topic_top_keywords(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the ``n`` most frequent keywords for each topic."""
    return topics.get_top_keywords(
        topics.classify_articles(Tables(spark, data_dir).topic_responses), n
    )


def industry_topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate news volume and sentiment by industry, month and topic."""
    tables = Tables(spark, data_dir)
    return topics.aggregate_sentiment_by_industry_and_topic(
        tables.news_articles,
        companies(tables.company_profiles, "industry"),
        topics.classify_articles(tables.topic_responses),
        sentiment.article_tones(tables.sentiment_logits),
    )


def _train_and_predict(
    news_df: DataFrame, labels_df: DataFrame, into: str, cutoff: str
) -> DataFrame:
    """Train on the labelled articles dated before ``cutoff``, then predict for every article that has text."""
    in_training = F.coalesce(F.col("label").isNotNull() & before(cutoff), F.lit(False))
    texts_df = materialize(
        articles.deduplicate_articles(articles.filter_has_text(news_df), "date", "text")
        .join(labels_df, "article_id", "left")
        .select("article_id", "label", in_training.alias("in_training"), "text")
    )
    return TextClassifier.fit(texts_df.where("in_training")).predict(texts_df, into)


def learned_sentiment_scorer(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Train a text classifier on the pretrained model's labels and score all articles, including unlabelled ones."""
    tables = Tables(spark, data_dir)
    labels_df = sentiment.score_logits(tables.sentiment_logits).select(
        "article_id", F.col("sentiment").alias("label")
    )
    return _train_and_predict(tables.news_articles, labels_df, "sentiment", cutoff)


def learned_topic_classifier(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Train a text classifier on the language model's topics and classify all articles without further requests."""
    tables = Tables(spark, data_dir)
    label = F.when(F.col("status") == "ok", F.col("primary_topic")).alias("label")
    labels_df = topics.classify_articles(tables.topic_responses).select(
        "article_id", label
    )
    return _train_and_predict(tables.news_articles, labels_df, "primary_topic", cutoff)
