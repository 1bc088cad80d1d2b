"""Jobs that profile, impute and standardise the financial filings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notchwork.features import filings, screening, summaries
from notchwork.features.filings import (
    FORWARD_FILL_METRICS,
    FILING_KEYS,
    METRIC_FEATURES,
)
from notchwork.features.scaling import Scaler
from notchwork.functions.scale import is_valid_rating
from notchwork.operators.groups import last_row_per_key
from notchwork.operators.joins import lookup_join
from notchwork.operators.neighbours import find_nearest_neighbours
from notchwork.operators.split import DEFAULT_SEED, split_by_hash
from notchwork.ratings.history import current_ratings
from notchwork.sources.folders import (
    materialize,
    publish,
    write_job_report,
    write_table,
)
from notchwork.sources.register import companies
from notchwork.sources.tables import Tables


def metric_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each metric's missing and infinite values and summarise its finite values, before imputation."""
    return summaries.compute_column_stats(Tables(spark, data_dir).financial_metrics)


def screen_filings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag each filing's metrics that are missing, out of the expected range, or outliers within the peer group.

    A filing with a metric that is both out of range and an outlier is written to ``quarantined``, with the lists
    of flagged metrics as the reasons. All other filings are written to ``passed`` unchanged.
    """
    tables = Tables(spark, data_dir)
    screened_df = materialize(
        screening.screen(tables.financial_metrics, tables.company_profiles),
        ["quarantined"],
    )
    with publish(spark, output, "screened_filings") as output_dir:
        passed_df = write_table(
            screened_df.where("NOT quarantined").drop(*screening.FINDING_COLUMNS),
            f"{output_dir}/passed",
        )
        quarantined_df = write_table(
            screened_df.where("quarantined").drop("quarantined"),
            f"{output_dir}/quarantined",
        )
        write_job_report(
            spark,
            output_dir,
            n_passed=passed_df.count(),
            n_quarantined=quarantined_df.count(),
        )
    return screened_df.select(screening.SCREENING_COLUMNS)


def derived_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive debt to equity and two interest coverage ratios for every filing."""
    ratios_df = filings.with_ratios(Tables(spark, data_dir).financial_metrics)
    return ratios_df.select(
        *FILING_KEYS, "debt_to_equity", "interest_coverage", "interest_coverage_ratio"
    )


def forward_fill_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing metrics with each company's last reported values."""
    return filings.forward_fill(
        Tables(spark, data_dir).financial_metrics.select(
            *FILING_KEYS, *FORWARD_FILL_METRICS
        )
    )


def forward_fill_file_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing metrics in file order, across companies, to reproduce features filled in row order."""
    metrics_df = Tables(spark, data_dir).financial_metrics.select(
        *FILING_KEYS, *FORWARD_FILL_METRICS
    )
    return filings.forward_fill(metrics_df, across_companies=True)


def _forward_fill_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    ratios_df = filings.with_ratios(Tables(spark, data_dir).financial_metrics)
    return materialize(
        filings.forward_fill(ratios_df.select(*FILING_KEYS, *METRIC_FEATURES))
    )


def impute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive ratios, forward-fill metrics, and impute the remaining missing values with column means."""
    metrics_df = _forward_fill_metrics(spark, data_dir)
    return Scaler.fit(metrics_df, METRIC_FEATURES).fill(metrics_df)


def scale_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Standardise the imputed metrics, and save each column's mean and standard deviation for reuse on new data."""
    metrics_df = _forward_fill_metrics(spark, data_dir)
    scaler = Scaler.fit(metrics_df, METRIC_FEATURES)
    with publish(spark, output, "scaler") as output_dir:
        scaler.save(spark, output_dir)
    return scaler.standardize(metrics_df)


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add date parts, their cyclical encodings and the days since the company's previous filing."""
    return filings.with_date_features(
        Tables(spark, data_dir).financial_metrics.select(*FILING_KEYS)
    )


def split_by_share(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each filing to a split by hashing company and date, so new data never changes existing assignments."""
    keys_df = Tables(spark, data_dir).financial_metrics.select(*FILING_KEYS)
    return split_by_hash(keys_df, ["company_id", "date"], seed=seed)


def metrics_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean leverage, liquidity and profitability metrics by industry and rating."""
    tables = Tables(spark, data_dir)
    ratings_df = current_ratings(tables.credit_ratings).where(
        is_valid_rating(F.col("rating"))
    )
    groups_df = companies(tables.company_profiles, "industry").join(
        ratings_df, "company_id"
    )
    metric_columns = ["debt_ratio", "current_ratio", "roe", "operating_margin"]
    return summaries.compute_group_means(
        tables.financial_metrics, groups_df, metric_columns
    )


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of every metric per industry, for peer benchmarking."""
    tables = Tables(spark, data_dir)
    return summaries.compute_peer_quantiles(
        tables.financial_metrics, companies(tables.company_profiles, "industry")
    )


def comparable_companies(
    spark: SparkSession, data_dir: str, n_peers: int = 10, recall: float = 0.99
) -> DataFrame:
    """Find each company's nearest rated neighbours by their latest standardised metrics, across all industries.

    Peer ratings serve as a cross-check of the company's own rating. The search is approximate: ``recall`` is the
    expected fraction of returned peers that are true nearest neighbours.
    """
    tables = Tables(spark, data_dir)
    metrics_df = _forward_fill_metrics(spark, data_dir)
    latest_df = last_row_per_key(
        metrics_df, ["company_id"], F.struct("date", "line_no")
    )
    scaled_df = Scaler.fit(metrics_df, METRIC_FEATURES).rounded().standardize(latest_df)
    # Adding 0.0 normalises -0.0 to 0.0, so both produce the same vector.
    feature_vector = F.array(*[F.zeroifnull(name) + 0.0 for name in METRIC_FEATURES])
    points_df = materialize(
        scaled_df.join(companies(tables.company_profiles), "company_id")
        .join(current_ratings(tables.credit_ratings), "company_id", "left")
        .select(
            F.col("company_id").alias("id"),
            feature_vector.alias("place"),
            "line_no",
            "rating",
        )
    )
    neighbours_df = find_nearest_neighbours(
        points_df, points_df.where(is_valid_rating(F.col("rating"))), n_peers, recall
    )
    peers_df = lookup_join(
        neighbours_df,
        points_df.select(F.col("id").alias("neighbour"), "rating"),
        "neighbour",
    )
    return (
        peers_df.join(points_df.select("id", "line_no"), "id")
        .select("id", "rank", "line_no", "neighbour", "rating", "distance")
        .toDF("company_id", "rank", "metric_line", "peer_id", "peer_rating", "distance")
    )
