"""Jobs for the company dimension and the base table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notchwork.features import base
from notchwork.features.categories import (
    CATEGORICAL_COLUMNS,
    CODE_FEATURES,
    CategoryCodes,
    unpivot_categories,
    find_unseen_categories,
)
from notchwork.operators.split import DEFAULT_SEED, split_exactly
from notchwork.plans.periods import DEFAULT_CUTOFF, before, since
from notchwork.session import run_concurrently
from notchwork.sources.folders import publish, write_table
from notchwork.sources.register import companies
from notchwork.sources.tables import Tables


def combine_company_data(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the modelling base table by joining profile, article count and current rating to every filing.

    The table is written to ``output``, along with its companies' articles keyed by company.
    """
    tables = Tables(spark, data_dir)
    company_data = base.build_company_data(
        tables.company_profiles,
        tables.news_articles,
        tables.credit_ratings,
        tables.financial_metrics,
    )
    with publish(spark, output, "company_data") as folder:
        write_tasks = (
            partial(write_table, df, f"{folder}/{name}")
            for name, df in company_data._asdict().items()
        )
        return base.CompanyData(*run_concurrently(spark, *write_tasks)).rows


def latest_company_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each company's industry and size to its latest filing, as input for a rating review."""
    tables = Tables(spark, data_dir)
    return base.get_review_attributes(tables.company_profiles, tables.financial_metrics)


def encode_categories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Give each company integer codes for industry, size, country and region, and store the codes."""
    companies_df = companies(
        Tables(spark, data_dir).company_profiles, *CATEGORICAL_COLUMNS
    )
    encoder = CategoryCodes.fit(companies_df)
    with publish(spark, output, "category_codes") as folder:
        encoder.save(folder)
    return encoder.encode(companies_df).select("company_id", *CODE_FEATURES)


def unseen_categories(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """List category values that occur only in companies whose first filing is on or after ``cutoff``.

    An encoder fitted before that date cannot encode these values.
    """
    tables = Tables(spark, data_dir)
    filers_df = (
        tables.financial_metrics.groupBy("company_id")
        .agg(F.min("date").alias("date"), F.count("*").alias("n_rows"))
        .join(companies(tables.company_profiles, *CATEGORICAL_COLUMNS), "company_id")
    )
    return find_unseen_categories(
        filers_df.where(since(cutoff)),
        unpivot_categories(filers_df.where(before(cutoff))),
    )


def split_train_validation_test(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign the base table's rows to an exact, reproducible 80/10/10 train, validation and test split."""
    tables = Tables(spark, data_dir)
    filings_df = tables.financial_metrics.select("company_id", "line_no")
    base_df = base.join_to_filings(companies(tables.company_profiles), filings_df)
    return split_exactly(base_df, base.ROW_KEYS, seed=seed)
