"""Jobs that parse LLM-generated records into source tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notchwork.operators.split import DEFAULT_SEED
from notchwork.session import run_concurrently
from notchwork.sources import drafts, synthetic
from notchwork.sources.csv_files import write_csv
from notchwork.sources.folders import (
    appearing_at_once,
    create_local_df,
    materialize,
    new_folder_path,
    publish,
)
from notchwork.sources.tables import Tables


def parse_article_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse headline, text, source, author and category from each article response, with fallback values."""
    return drafts.parse_articles(Tables(spark, data_dir).record_responses)


def parse_full_article_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``parse_article_responses``, but keep all paragraphs of the text instead of only the first."""
    return drafts.parse_articles(
        Tables(spark, data_dir).record_responses, all_paragraphs=True
    )


def article_ids_and_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each generated article a sequential id and a URL built from its source, date and headline."""
    articles_df = drafts.numbered_articles(Tables(spark, data_dir).record_responses)
    return articles_df.select("response_id", "article_id", "url")


def parse_profile_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a company profile from each JSON response, using the fallback profile for invalid responses."""
    return drafts.parse_profiles(Tables(spark, data_dir).record_responses)


def parse_metric_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse financial metrics from each JSON response and add the coverage and leverage ratios."""
    return drafts.parse_metrics(Tables(spark, data_dir).record_responses)


def parse_rating_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate the suggested rating, outlook and rationale in each JSON response."""
    return drafts.parse_ratings(Tables(spark, data_dir).record_responses)


def build_dataset_from_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the four source tables from the stored responses, write them as CSV and return a summary of each.

    The tables are published together to ``output/current``, replacing the previous run's output.
    """
    responses_df = Tables(spark, data_dir).record_responses

    def write_dataset(dataset: str, folder: str) -> tuple:
        parsed_df = materialize(drafts.PARSERS[dataset](responses_df))
        written_df = write_csv(
            drafts.build_source_table(dataset, parsed_df), f"{folder}/{dataset}.csv"
        )
        response_counts = parsed_df.agg(F.count("*"), F.count_if(~F.col("ok"))).first()
        output_counts = written_df.agg(
            F.count("*"), F.count_distinct("company_id")
        ).first()
        return dataset, *response_counts, *output_counts, len(written_df.columns)

    with appearing_at_once(
        spark, f"{output or new_folder_path(spark, 'dataset')}/current"
    ) as folder:
        summaries = run_concurrently(
            spark,
            *[partial(write_dataset, dataset, folder) for dataset in drafts.PARSERS],
        )
    return create_local_df(
        spark,
        summaries,
        "dataset string, n_responses bigint, n_failed bigint, n_records bigint, n_companies bigint, n_columns int",
    )


def generate_quarterly_filings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate eight synthetic quarterly filings from each metrics response, and write them as CSV.

    Each metric is within 5% of its parsed value. If a response is not ``ok``, all are sampled from typical ranges.
    """
    parsed_df = materialize(
        drafts.parse_metrics(Tables(spark, data_dir).record_responses)
    )
    filings_df = synthetic.quarterly_filings(parsed_df, seed)
    with publish(spark, output, "synthetic_filings") as folder:
        write_csv(
            filings_df.select("company_id", "date", *synthetic.GENERATED_METRICS),
            f"{folder}/financial_metrics.csv",
        )
    return filings_df


def generate_rating_histories(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate two to four synthetic reviews from each rating response, and write them as CSV, one row per review.

    Reviews are dated in the two years before the parsed rating and stay within one notch of it. If a response is
    not ``ok``, its reviews are random.
    """
    parsed_df = materialize(
        drafts.parse_ratings(Tables(spark, data_dir).record_responses)
    )
    histories_df = synthetic.rating_histories(parsed_df, seed)
    with publish(spark, output, "synthetic_ratings") as folder:
        write_csv(
            histories_df.select("company_id", F.inline("reviews")),
            f"{folder}/credit_ratings.csv",
        )
    return histories_df
