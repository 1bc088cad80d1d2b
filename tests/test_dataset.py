"""Tests for the rating models' training and scoring datasets."""

from notchwork.features.table import FeatureInputs
from notchwork.models import dataset
from notchwork.sources.folders import create_local_df
from notchwork.sources.tables import Tables
from tests.support import assert_same_rows, day, get_physical_plan, stop


def test_builds_train_rows_without_materializing_all_features(
    spark, small_data, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(dataset, "materialize", stop)
        rating_dataset = dataset.RatingDataset.build(Tables(spark, small_data))
        train_rows = rating_dataset.train_rows.toArrow()
    assert_same_rows(rating_dataset.labelled.where("split = 'train'"), train_rows)


def test_latest_filings_are_not_recomputed(spark):
    latest_rows = [("A", day("2024-05-01"), 2), ("B", None, None)]
    older_rows = [("A", day("2024-05-01"), 1), ("A", day("2024-01-01"), 3)]
    filings_df = create_local_df(
        spark,
        older_rows + latest_rows,
        "company_id string, date date, metric_line bigint",
    )
    latest_df = dataset.get_latest_inputs(
        FeatureInputs(filings_df, filings_df.limit(0))
    ).rows
    assert (
        "Aggregate" not in get_physical_plan(latest_df)
        and sorted(latest_df.collect()) == latest_rows
    )
