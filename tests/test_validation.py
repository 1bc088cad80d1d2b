"""Tests for model validation on held-out companies and for feature drift."""

import math
import random
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from notchwork.features.drift import measure_drift
from notchwork.functions.scale import RATING_SCALE
from notchwork.models.forest import ForestParams
from notchwork.operators.ordered import with_running_totals
from notchwork.sources.folders import VersionedFolder, create_local_df, read_json
from tests.support import (
    index_by_key,
    get_physical_plan,
    collect_dicts,
    run_reference_sql,
    stop,
)

SMALL_FOREST = ForestParams(n_trees=10, max_depth=5)
notch = RATING_SCALE.index


@pytest.fixture(scope="module")
def base_rows(medium_data):
    return run_reference_sql(medium_data, "combine_company_data")


def count_row_keys(rows):
    return Counter((row["company_id"], row["metric_line"]) for row in rows)


def read_latest_report(spark, output_path):
    return read_json(
        spark, f"{VersionedFolder(spark, output_path).latest()}/report.json"
    )


def reference_drift_metrics(baseline, current):
    def is_missing(value):
        return value is None or (isinstance(value, float) and not math.isfinite(value))

    non_missing = [
        sorted(value for value in period if not is_missing(value))
        for period in (baseline, current)
    ]
    is_numeric = not any(isinstance(value, str) for value in baseline + current)
    bin_edges = [
        non_missing[0][-(-j * len(non_missing[0]) // 10) - 1]
        for j in range(1, 10)
        if non_missing[0]
    ]
    histograms = [
        Counter(
            (
                None
                if is_missing(x)
                else sum(edge < x for edge in bin_edges) if is_numeric else x
            )
            for x in period
        )
        for period in (baseline, current)
    ]
    bins = histograms[0].keys() | histograms[1].keys()
    baseline_probs, current_probs = (
        np.array(
            [(counts[key] + 0.5) / (counts.total() + 0.5 * len(bins)) for key in bins]
        )
        for counts in histograms
    )
    ks = None
    if is_numeric and all(non_missing):
        ecdfs = [
            np.searchsorted(values, non_missing[0] + non_missing[1], "right")
            / len(values)
            for values in non_missing
        ]
        ks = np.abs(np.subtract(*ecdfs)).max()
    psi = (
        (current_probs - baseline_probs) * np.log(current_probs / baseline_probs)
    ).sum()
    return [
        len(baseline),
        len(current),
        histograms[0][None],
        histograms[1][None],
        len(bins),
        psi,
        ks,
    ]


def test_drift_matches_reference_on_shifted_tied_missing_and_large_values(spark):
    rng = random.Random(9)
    generators = {
        "shifted double": lambda is_new: rng.gauss(0.4 * is_new, 1),
        "tied double": lambda is_new: rng.choice(
            [0.0, -0.0, 0.0, 1.0, 2.0 + is_new, None, math.nan, -math.inf]
        ),
        "only_new double": lambda is_new: rng.random() if is_new else None,
        "huge bigint": lambda is_new: 2**60 + rng.randrange(20 + 5 * is_new),
        "kind string": lambda is_new: rng.choice(
            ["a", "A", "", None, "later" if is_new else "a"]
        ),
    }
    input_rows = [
        (is_new, *(generate(is_new) for generate in generators.values()))
        for is_new in [False] * 4003 + [True] * 2000
    ]
    df = create_local_df(
        spark,
        [*input_rows, (None, *input_rows[0][1:])],
        f"is_new boolean, {', '.join(generators)}",
    )
    drift = measure_drift(df, F.col("is_new"), df.columns[1:-1], ["kind"])
    metrics_by_feature = index_by_key(drift.summary, "feature")
    for i, feature in enumerate(df.columns[1:], 1):
        expected = reference_drift_metrics(
            *(
                [row[i] for row in input_rows if row[0] == is_new]
                for is_new in (False, True)
            )
        )
        assert list(metrics_by_feature[feature].values())[1:] == pytest.approx(
            expected, abs=1e-9
        )
    assert drift.bins.count() == sum(
        row["n_bins"] for row in metrics_by_feature.values()
    )


def test_running_totals_for_large_group_are_computed_in_slices(spark):
    df = spark.range(20_000).select(
        (F.col("id") % 100 == 0).cast("string").alias("kind"), "id"
    )
    totals_df = with_running_totals(df, {"total": F.col("id")}, ["id"], by="kind")
    assert "_slice" in get_physical_plan(totals_df)
    expected_totals = Counter()
    for row in sorted(collect_dicts(totals_df), key=lambda row: row["id"]):
        expected_totals[row["kind"]] += row["id"]
        assert row["total"] == expected_totals[row["kind"]]
