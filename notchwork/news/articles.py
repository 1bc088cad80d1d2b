"""Deduplicate, order and aggregate news feed articles by company.

The feed contains duplicates, identified by ``article_id``. Within a company, articles are ordered
by date (nulls last), then by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notchwork.functions.text import clean_text, word_count
from notchwork.operators.ordered import number_rows
from notchwork.sources.folders import materialize

# 2**14 HyperLogLog registers give a standard error of 0.8 percent at 8 KB per sketch.
SKETCH_PRECISION = 14


def deduplicate_articles(news: DataFrame, *columns: str) -> DataFrame:
    """Return one row per article with the given columns, deduplicating map-side before the shuffle."""
    articles = news.select("article_id", *columns)
    if articles.isStreaming:
        articles = _deduplicate_within_batches(articles)
    return articles.dropDuplicates(["article_id"])


def _deduplicate_within_batches(stream: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch. Streaming shuffles every duplicate, so a hot article would overload one task."""

    def drop_batch_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["article_id"]
            yield batch.take(pc.index_in(ids.unique(), ids))

    return stream.mapInArrow(drop_batch_duplicates, stream.schema)


def repartition_for_inference(articles: DataFrame) -> DataFrame:
    """Repartition across all cores. Spark's size-based partitioning gives too few tasks for per-row model calls."""
    spark = articles.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return articles.repartition(n_partitions, "article_id")


def filter_has_text(news: DataFrame) -> DataFrame:
    return news.where(F.col("text").isNotNull())


def filter_has_company(news: DataFrame) -> DataFrame:
    return news.where(F.col("company_id").isNotNull())


def compute_article_positions(news: DataFrame) -> DataFrame:
    """Return ``article_id``, ``company_id``, ``date`` and ``position`` for each article that has a company."""
    articles = deduplicate_articles(filter_has_company(news), "company_id", "date")
    keyed_df = materialize(articles).withColumn("undated", F.col("date").isNull())
    return number_rows(
        keyed_df, ["undated", "date", "article_id"], by="company_id"
    ).drop("undated")


def normalize_texts(news: DataFrame) -> DataFrame:
    """Return the cleaned text, word count and position within its company for each article that has text.

    Only ids and dates are sorted; the text is shuffled once, by ``article_id``.
    """
    news = filter_has_text(news)
    positions = compute_article_positions(news).select("article_id", "position")
    return (
        deduplicate_articles(news, "company_id", "text")
        .join(positions, "article_id", "left")
        .select(
            "article_id",
            "company_id",
            "position",
            clean_text(F.col("text")).alias("clean_text"),
            word_count(F.col("text")).alias("word_count"),
        )
    )


def collect_article_lists(news: DataFrame) -> DataFrame:
    """Collect each company's ordered article ids and dates into one row, including duplicates.

    Duplicates are counted and ids are sorted per day, so the final aggregation only concatenates
    presorted arrays and no text is shuffled. Row size still grows with the article count: use
    ``paginate_articles`` for companies with tens of millions of articles.
    """
    articles = (
        filter_has_company(news)
        .groupBy("company_id", "date", "article_id")
        .agg(
            F.count("*").cast("int").alias("copies"),
            F.sum(F.length("text")).alias("n_chars"),
        )
    )
    sorted_articles = F.sort_array(F.collect_list(F.struct("article_id", "copies")))
    ids = F.flatten(
        F.transform(
            sorted_articles,
            lambda entry: F.array_repeat(entry["article_id"], entry["copies"]),
        )
    )
    daily_df = articles.groupBy("company_id", "date").agg(
        ids.alias("ids"), F.sum("n_chars").alias("n_chars")
    )
    day_struct = F.struct(F.col("date").isNull().alias("undated"), "date", "ids")
    dates = F.transform(
        "days", lambda day: F.array_repeat(day["date"], F.size(day["ids"]))
    )
    return (
        daily_df.groupBy("company_id")
        .agg(
            F.sum(F.size("ids")).alias("n_articles"),
            F.sort_array(F.collect_list(day_struct)).alias("days"),
            F.zeroifnull(F.sum("n_chars")).alias("n_chars"),
        )
        .select(
            "company_id",
            "n_articles",
            F.flatten("days.ids").alias("article_ids"),
            F.flatten(dates).alias("news_dates"),
            "n_chars",
        )
    )


def paginate_articles(news: DataFrame, page_size: int = 100) -> DataFrame:
    """Group each company's distinct articles and their text into ordered pages of ``page_size``, one per row.

    Every article appears on exactly one page, and row and task sizes do not grow with a company's article count.
    """
    positioned_df = compute_article_positions(news).join(
        deduplicate_articles(news, "text"), "article_id"
    )
    entries = F.sort_array(
        F.collect_list(F.struct("position", "article_id", "date", "text"))
    )
    return (
        positioned_df.groupBy(
            "company_id", F.ceil(F.col("position") / page_size).alias("page")
        )
        .agg(entries.alias("entries"))
        .select(
            "company_id",
            "page",
            F.col("entries.article_id").alias("article_ids"),
            F.col("entries.date").alias("news_dates"),
            F.col("entries.text").alias("texts"),
        )
    )


def compute_source_coverage(news: DataFrame) -> DataFrame:
    """Compute row counts and approximate distinct company and article counts per source and month.

    A null month marks the source's rollup across all months, computed by merging the monthly sketches.
    """
    sketch_columns = {"est_companies": "company_id", "est_articles": "article_id"}
    hashed_keys = {
        name: F.when(F.col(key).isNotNull(), F.xxhash64(key))
        for name, key in sketch_columns.items()
    }
    monthly_df = (
        news.where(F.col("date").isNotNull())
        .groupBy("source", F.trunc("date", "month").alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            *[
                F.hll_sketch_agg(key, SKETCH_PRECISION).alias(name)
                for name, key in hashed_keys.items()
            ],
        )
    )
    rollup_df = monthly_df.groupingSets(
        [["source", "month"], ["source"]], "source", "month"
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        *[F.hll_union_agg(name).alias(name) for name in sketch_columns],
    )
    # The estimate of an unmerged sketch depends on input order. Merging the sketch with itself
    # makes the estimate depend only on the set of values.
    return rollup_df.withColumns(
        {
            name: F.hll_sketch_estimate(F.hll_union(name, name))
            for name in sketch_columns
        }
    )
