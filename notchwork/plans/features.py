"""Jobs that build the feature table for the rating models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notchwork.features.table import FEATURE_TABLE_COLUMNS, FeatureInputs, FeatureState
from notchwork.plans.periods import DEFAULT_CUTOFF, before, since
from notchwork.sources.folders import publish, write_job_report, write_table
from notchwork.sources.tables import Tables


def prepare_feature_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit all feature transformers on the base table, save the fitted state and return the feature table."""
    inputs = FeatureInputs.build(Tables(spark, data_dir))
    state = FeatureState.fit(inputs)
    with publish(spark, output, "feature_state") as output_dir:
        state.save(spark, output_dir)
    return state.transform(inputs).select(FEATURE_TABLE_COLUMNS)


def transform_new_rows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Compute features for filings on or after ``cutoff``, using saved state fitted on earlier filings.

    Categories not seen during fitting are encoded as null and written alongside the saved state.
    """
    inputs = FeatureInputs.build(Tables(spark, data_dir))
    new_inputs = inputs.where(since(cutoff))
    with publish(spark, output, "feature_state") as output_dir:
        FeatureState.fit(inputs.where(before(cutoff))).save(spark, output_dir)
        state = FeatureState.load(spark, output_dir)
        unseen_df = write_table(
            state.unseen_categories(new_inputs), f"{output_dir}/unseen_categories"
        )
        write_job_report(spark, output_dir, n_unseen_categories=unseen_df.count())
    return state.transform(new_inputs).select(FEATURE_TABLE_COLUMNS)
