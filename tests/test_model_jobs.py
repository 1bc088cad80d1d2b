"""End-to-end tests for the model jobs: full results, written outputs and held-out accuracy."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from notchwork.functions.scale import RATING_SCALE
from notchwork.models import training
from notchwork.models.dataset import RatingDataset
from notchwork.models.forest import ForestParams
from notchwork.sources.tables import Tables
from tests.support import day, run_reference_sql

CUTOFF = day("2024-07-01")


@pytest.fixture(scope="module")
def base_rows(small_data):
    return run_reference_sql(small_data, "combine_company_data")


@pytest.fixture(scope="module")
def labelled(base_rows):
    return [row for row in base_rows if row["rating"] in RATING_SCALE]


def keys(rows):
    return Counter((row["company_id"], row["metric_line"]) for row in rows)


def beats_majority_baseline(
    held_out_rows, train_rows, prediction_col="predicted_rating"
):
    majority_label = Counter(row["rating"] for row in train_rows).most_common(1)[0][0]
    n_correct = sum(row[prediction_col] == row["rating"] for row in held_out_rows)
    return n_correct > sum(row["rating"] == majority_label for row in held_out_rows)


def filter_by_split(rows, split_name):
    return [row for row in rows if row["split"] == split_name]


def test_held_out_labels_do_not_leak_into_training(spark, small_data, monkeypatch):
    monkeypatch.setattr(
        training, "families", lambda *_: [[ForestParams(n_trees=10, max_depth=4)]]
    )
    dataset = RatingDataset.build(Tables(spark, small_data))
    # Deliberately corrupt the held-out labels.
    corrupted_df = dataset.labelled.withColumn(
        "rating", F.when(F.col("split") == "train", F.col("rating")).otherwise("D")
    )
    clean_model, corrupted_model = (
        training.tune(df, dataset.layout)[0] for df in (dataset.labelled, corrupted_df)
    )
    assert sorted(clean_model.rules.nodes.collect()) == sorted(
        corrupted_model.rules.nodes.collect()
    )


def get_latest_metric_lines(base_rows):
    sorted_rows = sorted(
        base_rows, key=lambda row: (row["date"] or CUTOFF, row["metric_line"] or 0)
    )
    return {row["company_id"]: row["metric_line"] for row in sorted_rows}
