"""Parse and aggregate article topics from stored language model responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notchwork.functions.numbers import DECIMAL_PATTERN
from notchwork.functions.text import extract_labelled_values, last_element, strip
from notchwork.news.articles import (
    deduplicate_articles,
    filter_has_company,
    filter_has_text,
)
from notchwork.operators.groups import (
    last_row_per_key,
    share_of_group,
    top_n_per_key,
    union_all,
)
from notchwork.operators.ordered import number_rows
from notchwork.sources.folders import materialize

# Order matters: responses refer to topics by their 1-based index in this list.
TOPICS = [
    "earnings",
    "market_performance",
    "merger_acquisition",
    "regulatory",
    "product_launch",
    "leadership_change",
    "industry_trends",
    "financial_results",
    "strategic_initiative",
    "market_expansion",
    "partnership",
    "investment",
    "restructuring",
    "others",
]
FALLBACK_TOPIC = "others"
UNPARSED_CONFIDENCE = 0.5
MAX_ATTEMPTS = 3


def _parse_topic(value: Column) -> Column:
    """Map a 1-based topic number to its name; 0 to -13 index from the end. Return null for any other text."""
    number = F.when(value.rlike(r"\A[+-]?[0-9]+\z"), value.try_cast("int"))
    index = F.when(number > 0, number - 1).otherwise(number + (len(TOPICS) - 1))
    return F.get(F.lit(TOPICS), index)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace ``response`` with its parsed classification. Malformed responses never raise an error.

    A response has lines labelled PRIMARY, CONFIDENCE, SECONDARY and KEYWORDS; if a label repeats, its last
    line is used. ``status`` is ``unparsed`` if any topic or confidence is invalid, ``failed`` if the response
    or primary topic is missing, and ``ok`` otherwise. Unparsed and failed rows fall back to ``others``.
    """
    lines, status = F.col("_lines"), F.col("status")
    secondary = F.filter(
        extract_labelled_values(lines, "SECONDARY:"),
        lambda value: F.lower(value) != "none",
    )
    extracted_fields = {
        "_primary": F.transform(
            extract_labelled_values(lines, "PRIMARY:"), _parse_topic
        ),
        "_secondary": F.transform(secondary, _parse_topic),
        "_confidence": extract_labelled_values(lines, "CONFIDENCE:"),
        "_keywords": last_element(extract_labelled_values(lines, "KEYWORDS:")),
    }
    has_invalid_topic = F.exists(
        F.concat("_primary", "_secondary"), lambda topic: topic.isNull()
    )
    has_invalid_confidence = F.exists(
        "_confidence", lambda value: ~value.rlike(DECIMAL_PATTERN)
    )
    parse_status = (
        F.when(has_invalid_topic | has_invalid_confidence, "unparsed")
        .when(F.array_size("_primary") > 0, "ok")
        .otherwise("failed")
    )

    is_ok = status == "ok"
    is_unparsed = status == "unparsed"
    confidence = F.zeroifnull(last_element(F.col("_confidence")).try_cast("double"))
    empty_keywords = F.array().cast("array<string>")
    keywords = F.coalesce(F.transform(F.split("_keywords", ","), strip), empty_keywords)
    has_secondary = is_ok & (F.array_size("_secondary") > 0)
    return (
        responses.withColumn("_lines", F.transform(F.split("response", "\n"), strip))
        .withColumns(extracted_fields)
        .withColumn("status", parse_status)
        .select(
            *[name for name in responses.columns if name != "response"],
            F.when(is_ok, last_element(F.col("_primary")))
            .otherwise(FALLBACK_TOPIC)
            .alias("primary_topic"),
            F.when(is_ok, confidence)
            .when(is_unparsed, UNPARSED_CONFIDENCE)
            .otherwise(0.0)
            .alias("confidence"),
            F.when(has_secondary, F.slice("_secondary", -1, 1)).alias(
                "secondary_topics"
            ),
            F.when(is_ok, keywords).when(is_unparsed, empty_keywords).alias("keywords"),
            "status",
        )
    )


def get_latest_per_article(df: DataFrame) -> DataFrame:
    """Return each article's latest row by ``response_id``, so a retry supersedes earlier responses."""
    return last_row_per_key(df, ["article_id"], "response_id")


def classify_articles(responses: DataFrame) -> DataFrame:
    """Return one classification per article from its latest response, including the ``response_id``."""
    return parse_responses(
        get_latest_per_article(
            responses.select("article_id", "response_id", "response")
        )
    )


def compute_topic_shares(classified: DataFrame) -> DataFrame:
    """Compute the count and share of articles for each primary topic."""
    counts = classified.groupBy("primary_topic").agg(F.count("*").alias("n_articles"))
    return counts.withColumn("share", share_of_group("n_articles"))


def compute_topic_mix(news: DataFrame, classified: DataFrame) -> DataFrame:
    """Compute the article count, share of the company's articles and mean confidence per company and topic."""
    return (
        deduplicate_articles(filter_has_company(news), "company_id")
        .join(classified, "article_id")
        .groupBy("company_id", "primary_topic")
        .agg(
            F.count("*").alias("n_articles"),
            F.avg("confidence").alias("avg_confidence"),
        )
        .withColumn("share", share_of_group("n_articles", "company_id"))
        .select("company_id", "primary_topic", "n_articles", "share", "avg_confidence")
    )


def get_top_keywords(classified: DataFrame, n: int = 10) -> DataFrame:
    """Return each topic's top ``n`` lowercased keywords, ranked by article count.

    Failed and unparsed responses have no keywords, so they do not contribute.
    """
    keywords = F.array_remove(
        F.array_distinct(F.transform("keywords", lambda word: F.lower(word))), ""
    )
    counts = (
        classified.select("primary_topic", F.explode(keywords).alias("keyword"))
        .groupBy("primary_topic", "keyword")
        .agg(F.count("*").alias("n_articles"))
    )
    ranked_df = top_n_per_key(
        counts, "primary_topic", [F.desc("n_articles"), "keyword"], n
    )
    return ranked_df.select("primary_topic", "rank", "keyword", "n_articles")


def aggregate_sentiment_by_industry_and_topic(
    news: DataFrame, industries: DataFrame, classified: DataFrame, sentiments: DataFrame
) -> DataFrame:
    """Compute article counts, company counts and mean sentiment per industry, month and topic.

    Articles are pre-aggregated by company before the join to ``industries``, so even a high-volume
    company contributes only one row per month and topic, and counting companies needs no distinct count.
    """
    per_company_df = (
        deduplicate_articles(
            news.dropna(subset=["company_id", "date"]), "company_id", "date"
        )
        .join(classified, "article_id")
        .join(sentiments.select("article_id", "tone"), "article_id", "left")
        .groupBy("company_id", F.trunc("date", "month").alias("month"), "primary_topic")
        .agg(
            F.count("*").alias("n"),
            F.count("tone").alias("scored"),
            F.sum("tone").alias("tone"),
        )
    )
    return (
        per_company_df.join(industries, "company_id")
        .groupBy("industry", "month", "primary_topic")
        .agg(
            F.sum("n").alias("n_articles"),
            F.count("*").alias("n_companies"),
            F.sum("scored").alias("n_scored"),
            F.try_divide(F.sum("tone"), F.sum("scored")).alias("avg_sentiment"),
        )
    )


def find_pending_articles(news: DataFrame, responses: DataFrame) -> DataFrame:
    """Return ``article_id`` and ``attempts`` for articles with text, no response yet and attempts remaining."""
    articles = filter_has_text(news).select("article_id", F.lit(True).alias("has_text"))
    attempts_df = responses.select(
        "article_id", F.col("response").isNotNull().alias("answered")
    )
    return (
        union_all([articles, attempts_df])
        .groupBy("article_id")
        .agg(
            F.max("has_text").alias("has_text"),
            F.count("answered").alias("attempts"),
            F.count_if("answered").alias("answers"),
        )
        .where(
            F.col("has_text")
            & (F.col("answers") == 0)
            & (F.col("attempts") < MAX_ATTEMPTS)
        )
        .select("article_id", F.col("attempts").cast("int"))
    )


def assign_batches(articles: DataFrame, batch_size: int = 10) -> DataFrame:
    """Add a 1-based ``batch_no`` in ``article_id`` order. Only the last batch may be smaller than ``batch_size``."""
    numbered_df = number_rows(materialize(articles), ["article_id"])
    return numbered_df.withColumn(
        "batch_no", F.ceil(F.col("position") / batch_size)
    ).drop("position")
