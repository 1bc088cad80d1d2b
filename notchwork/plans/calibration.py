"""Jobs that calibrate ratings by industry, market and sentiment, and evaluate the impact."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notchwork.functions.scale import is_valid_rating
from notchwork.news.sentiment import company_sentiment, get_scored_articles
from notchwork.ratings import calibration, factor_fit
from notchwork.ratings.calibration import (
    CALIBRATION_COLUMNS,
    DEFAULT_RULES,
    CalibrationRules,
)
from notchwork.ratings.history import current_ratings
from notchwork.ratings.stored_calibration import CalibratedRatingsStore
from notchwork.session import run_concurrently
from notchwork.sources.csv_files import write_csv
from notchwork.sources.folders import (
    materialize,
    new_folder_path,
    publish,
    write_job_report,
    write_table,
)
from notchwork.sources.tables import Tables


def build_adjustments(
    tables: Tables, rules: CalibrationRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each company's industry and sentiment adjustments from the source tables."""
    sentiment = company_sentiment(
        get_scored_articles(tables.news_articles, tables.sentiment_logits)
    )
    return calibration.company_adjustments(
        tables.company_profiles, tables.industry_adjustments, sentiment, rules
    )


def _build_calibrated_forecasts(
    tables: Tables, conditions: DataFrame, rules: CalibrationRules
) -> DataFrame:
    market = calibration.latest_market(conditions, rules)
    return calibration.calibrate(
        tables.rating_forecasts,
        "predicted_rating",
        build_adjustments(tables, rules),
        market,
    )


def company_industry_factors(
    spark: SparkSession, data_dir: str, rules: CalibrationRules = DEFAULT_RULES
) -> DataFrame:
    """Look up each company's industry adjustment and flag companies that use the default."""
    tables = Tables(spark, data_dir)
    return calibration.industry_factors(
        tables.company_profiles, tables.industry_adjustments, rules
    )


def market_factor_history(
    spark: SparkSession, data_dir: str, rules: CalibrationRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the adjustment factor and validity period of each market snapshot."""
    return calibration.market_history(Tables(spark, data_dir).market_conditions, rules)


def calibrate_forecasts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: CalibrationRules = DEFAULT_RULES,
) -> DataFrame:
    """Adjust every forecast for industry, market and sentiment, and write the result as CSV.

    Forecasts with no matching company profile are written to a separate table. The job report counts
    them, along with the predictions left unchanged because they are null or not on the rating scale.
    """
    tables = Tables(spark, data_dir)
    calibrated_df = _build_calibrated_forecasts(tables, tables.market_conditions, rules)
    calibrated_df = materialize(
        calibrated_df.select("forecast_id", "company_id", *CALIBRATION_COLUMNS)
    )
    unmatched_df = calibration.without_profile(
        tables.rating_forecasts, tables.company_profiles
    )
    original_rating = F.col("original_rating")
    counts_df = calibrated_df.agg(
        F.count("*").alias("n_calibrated"),
        F.count_if(~is_valid_rating(original_rating)).alias("n_off_scale"),
        F.count_if(original_rating.isNull()).alias("n_without_prediction"),
    )
    with publish(spark, output, "calibrated_forecasts") as folder:
        _, n_unmatched, counts = run_concurrently(
            spark,
            partial(write_csv, calibrated_df, f"{folder}/ratings.csv"),
            lambda: write_table(unmatched_df, f"{folder}/without_profile").count(),
            counts_df.first,
        )
        write_job_report(
            spark, folder, **counts.asDict(), n_without_profile=n_unmatched
        )
    return calibrated_df


def calibrate_latest_ratings(
    spark: SparkSession, data_dir: str, rules: CalibrationRules = DEFAULT_RULES
) -> DataFrame:
    """Adjust every company's current agency rating for industry, market and news sentiment."""
    tables = Tables(spark, data_dir)
    market = calibration.latest_market(tables.market_conditions, rules)
    ratings_df = current_ratings(tables.credit_ratings)
    calibrated_df = calibration.calibrate(
        ratings_df, "rating", build_adjustments(tables, rules), market
    )
    return calibrated_df.select("company_id", *CALIBRATION_COLUMNS)


def calibration_impact(
    spark: SparkSession, data_dir: str, rules: CalibrationRules = DEFAULT_RULES
) -> DataFrame:
    """Summarise by industry how far calibration shifts forecasts and how many are clamped to the rating scale."""
    tables = Tables(spark, data_dir)
    return calibration.impact_by_industry(
        _build_calibrated_forecasts(tables, tables.market_conditions, rules)
    )


def calibration_backtest(
    spark: SparkSession, data_dir: str, rules: CalibrationRules = DEFAULT_RULES
) -> DataFrame:
    """Calibrate each past forecast using point-in-time data, and compare the error before and after."""
    tables = Tables(spark, data_dir)
    return calibration.replay_calibration(
        tables.rating_forecasts,
        calibration.company_adjustments(
            tables.company_profiles, tables.industry_adjustments, None, rules
        ),
        tables.market_conditions,
        tables.credit_ratings,
        get_scored_articles(tables.news_articles, tables.sentiment_logits),
        rules,
    )


def market_scenario_ratings(
    spark: SparkSession, data_dir: str, rules: CalibrationRules = DEFAULT_RULES
) -> DataFrame:
    """Stress-test the portfolio by computing the calibrated rating distribution under each market snapshot."""
    portfolio_df = calibrate_latest_ratings(spark, data_dir, rules)
    return calibration.market_scenarios(
        portfolio_df, Tables(spark, data_dir).market_conditions, rules
    )


def recalibrate_on_market_update(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: CalibrationRules = DEFAULT_RULES,
) -> DataFrame:
    """Apply the latest market snapshot to the stored calibrated forecasts and return those whose rating changes.

    If the store does not exist yet, it is first initialised with forecasts calibrated on the previous snapshot.
    """
    tables = Tables(spark, data_dir)
    conditions = tables.market_conditions
    store = CalibratedRatingsStore(
        spark, output or new_folder_path(spark, "calibration")
    )
    if not store.exists():
        prior_conditions = conditions.where(
            F.col("as_of") < conditions.agg(F.max("as_of")).scalar()
        )
        forecasts_df = _build_calibrated_forecasts(tables, prior_conditions, rules)
        store.replace(
            forecasts_df.select("forecast_id", "company_id", *CALIBRATION_COLUMNS)
        )
    return store.update_market(
        calibration.latest_market(conditions, rules), "forecast_id", "company_id"
    )


def fit_calibration_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate industry and monthly adjustments from past forecast errors, to populate the factor tables."""
    tables = Tables(spark, data_dir)
    errors_df = factor_fit.compute_forecast_errors(
        tables.rating_forecasts, tables.company_profiles, tables.credit_ratings
    )
    return factor_fit.fit_factors(errors_df)
