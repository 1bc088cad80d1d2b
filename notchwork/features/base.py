"""Build the base table: one row per filing for each company with a profile, or a single row if it has no filings."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notchwork.functions.ratios import floored_interest_coverage
from notchwork.operators.groups import first_row_per_key
from notchwork.operators.joins import skewed_left_join, lookup_join
from notchwork.ratings.history import current_ratings
from notchwork.sources.register import companies
from notchwork.sources.schemas import METRICS, PROFILE_FIELDS

# ``metric_line`` is the filing's line number, or null for a company without filings.
ROW_KEYS = ["company_id", "metric_line"]


def join_to_filings(company_attrs: DataFrame, filings: DataFrame) -> DataFrame:
    """Left join ``company_attrs`` to ``filings`` on ``company_id``. Filings with no matching company are dropped."""
    return skewed_left_join(
        company_attrs, filings.withColumnRenamed("line_no", "metric_line"), "company_id"
    )


class CompanyData(NamedTuple):
    """The base table and its companies' articles (``date`` and ``text``), both keyed by ``company_id``.

    Articles are kept one per row: the combined text of a heavily covered company would be too large for a
    single value, especially if duplicated for every filing.
    """

    rows: DataFrame
    articles: DataFrame


def build_company_data(
    profiles: DataFrame, news: DataFrame, ratings: DataFrame, filings: DataFrame
) -> CompanyData:
    """Build the base table with profile fields, article count, current rating and metrics.

    The current rating is joined to all of a company's rows, including older ones. Use
    ``ratings.point_in_time`` for labels without look-ahead bias.
    """
    article_counts = news.groupBy("company_id").agg(F.count("*").alias("n_articles"))
    company_attrs = (
        companies(profiles, *PROFILE_FIELDS)
        .join(article_counts, "company_id", "left")
        .join(current_ratings(ratings), "company_id", "left")
        .fillna({"n_articles": 0})
    )
    base_df = join_to_filings(
        company_attrs, filings.select("line_no", "company_id", "date", *METRICS)
    )
    articles = lookup_join(news, companies(profiles), "company_id", how="inner")
    return CompanyData(
        base_df.select(
            *ROW_KEYS, *PROFILE_FIELDS, "n_articles", "rating", "date", *METRICS
        ),
        articles.select("company_id", "article_id", "date", "text"),
    )


def count_rows_per_company(profiles: DataFrame, filings: DataFrame) -> DataFrame:
    """Return each company's row count in the base table as ``n_rows``."""
    filing_counts = filings.groupBy("company_id").agg(F.count("*").alias("n_rows"))
    return (
        companies(profiles)
        .join(filing_counts, "company_id", "left")
        .fillna({"n_rows": 1})
    )


def filing_order() -> Column:
    """Return the sort key for a company's rows in the base table. The latest filing sorts last."""
    return F.struct("date", "metric_line")


def get_review_attributes(profiles: DataFrame, filings: DataFrame) -> DataFrame:
    """Return each company's industry, size and latest filing, breaking date ties by lowest line number."""
    metric_cols = ["revenue", "debt_ratio", "roe", "operating_margin"]
    metrics_df = filings.select(
        "company_id", F.col("line_no").alias("metric_line"), "date", *metric_cols
    )
    latest_df = first_row_per_key(
        metrics_df, ["company_id"], F.struct(-F.unix_date("date"), "metric_line")
    )
    coverage = floored_interest_coverage(F.col("operating_margin"), F.col("debt_ratio"))
    company_attrs = companies(profiles, "industry", "size").join(
        latest_df, "company_id"
    )
    return company_attrs.withColumn("interest_coverage_ratio", coverage)
