"""Tests comparing forests trained on bands of binned rows with an exhaustive split search, using synthetic data."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from notchwork.functions.scale import RATING_SCALE
from notchwork.models import banded_growth, example_blocks, forest, training
from notchwork.models.arrays import iter_dense_matrices
from notchwork.models.forest import ForestParams
from notchwork.models.gini import N_BINS, TreeLevel
from notchwork.models.layout import MISSING_SENTINEL, FeatureLayout
from notchwork.sources.folders import create_local_df
from tests.support import collect_dicts

LAYOUT = FeatureLayout(["debt", "margin"], n_terms=2)
N_ROWS = 600


@pytest.fixture(scope="module")
def examples(spark):
    rng, rows = random.Random(8), []
    for _ in range(N_ROWS):
        debt = rng.choice(
            [rng.random(), rng.random(), None, math.nan, math.inf, -math.inf]
        )
        margin, weight = rng.gauss(0, 1), rng.random()
        debt_effect = 17 if debt is None or math.isnan(debt) else 2 * (debt > 0.5)
        notch = (
            debt_effect + (margin > 0) + 2 * (weight > 0.8) + rng.choice([0, 0, 0, 1])
        )
        rows.append(
            (
                rng.getrandbits(63),
                notch,
                debt,
                margin,
                *(([1], [weight]) if weight > 0.6 else ([], [])),
            )
        )
    schema = "place long, notch int, debt double, margin double, text_indexes array<int>, text_weights array<double>"
    return create_local_df(spark, rows, schema).select(
        LAYOUT.features().alias("features"), "notch", "place"
    )


def test_node_counts_and_splits_match_exhaustive_search(examples):
    with banded_growth.in_bands(examples, LAYOUT, N_ROWS) as bands:
        grower = bands.grower
        rules = collect_dicts(
            bands.grow(n_trees=4, max_depth=7, min_leaf=3, seed=0).nodes
        )
    table = examples.toArrow().combine_chunks()
    (values,), notches = (
        iter_dense_matrices(table["features"].chunk(0), LAYOUT.size),
        table["notch"].to_numpy(),
    )
    values = np.hstack([values, values[:, :2] == MISSING_SENTINEL])
    assert np.isfinite(grower.thresholds).sum(axis=1).max() == N_BINS - 1
    assert {rule["null_left"] for rule in rules} == {None, True, False}

    def compute_purity(*subsets):
        return sum(
            Fraction(int(np.square(np.bincount(notches[subset])).sum()), len(subset))
            for subset in subsets
        )

    bootstrap_samples = {
        tree: grower.draw(tree, table["place"].to_numpy()) for tree in range(4)
    }
    rows_by_node = {
        (tree, 1): np.repeat(sample.rows, sample.times)
        for tree, sample in bootstrap_samples.items()
    }
    assert all(
        abs(len(rows) - N_ROWS) < 6 * N_ROWS**0.5 for rows in rows_by_node.values()
    )
    for rule in sorted(rules, key=lambda rule: rule["node"]):
        tree, node = rule["tree"], rule["node"]
        rows = rows_by_node[tree, node]
        assert rule["class_counts"] == np.bincount(notches[rows], minlength=22).tolist()
        assert (rule["n_rows"], rule["parent_rows"]) == (
            len(rows),
            len(rows_by_node[tree, max(node // 2, 1)]),
        )
        candidate_features = grower.tried(tree, TreeLevel.top(node))[0]
        assert (
            len(set(candidate_features)) == 3
            and rule["depth"] == node.bit_length() - 1 <= 7
        )
        left_masks = [
            values[rows, feature] <= threshold
            for feature in candidate_features
            for threshold in grower.thresholds[feature]
        ]
        split_purities = [
            compute_purity(rows[left], rows[~left])
            for left in left_masks
            if 3 <= left.sum() <= len(rows) - 3
        ]
        best_purity = max(split_purities, default=compute_purity(rows))
        if rule["feature"] is None:
            assert rule["depth"] == 7 or best_purity == compute_purity(rows)
            continue
        feature_values = values[rows, LAYOUT.names.index(rule["feature"])]
        left = np.where(
            feature_values == MISSING_SENTINEL,
            rule["null_left"],
            feature_values <= rule["threshold"],
        )
        assert (
            compute_purity(rows[left], rows[~left])
            == best_purity
            > compute_purity(rows)
        )
        assert rule["decrease"] == pytest.approx(
            float(best_purity - compute_purity(rows))
        )
        rows_by_node[tree, 2 * node], rows_by_node[tree, 2 * node + 1] = (
            rows[left],
            rows[~left],
        )
    assert len(rows_by_node) == len(rules)


@pytest.mark.parametrize("max_depth", [0, 4, 30])
def test_trees_are_independent_of_band_count(examples, monkeypatch, max_depth):
    def fit_and_collect_nodes(df, n_bands):
        with banded_growth.in_bands(df, LAYOUT, N_ROWS) as bands:
            assert bands.n_bands == n_bands
            return sorted(
                bands.grow(3, max_depth, 1, seed=5)
                .cut_back(3, max_depth, 2)
                .nodes.collect()
            )

    single_band_nodes = fit_and_collect_nodes(examples, 1)
    monkeypatch.setattr(banded_growth, "BAND_ROWS", 250)
    assert (
        fit_and_collect_nodes(examples.repartition(5, "notch"), 3) == single_band_nodes
    )


def test_large_input_bypasses_mllib_and_fits_heavily_duplicated_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(forest, "RandomForestClassifier", None)
    df = spark.range(20_000).selectExpr(
        "double(id % 2) AS x", "if(id % 2 = 0, 'AAA', 'D') AS rating"
    )
    model = training.train(df, FeatureLayout(["x"]), params=ForestParams(n_trees=40))
    assert list(model.rules.tree_sizes) == list(range(40))
    predictions_df = model.predict(df).select("x", "predicted_rating").distinct()
    assert dict(predictions_df.collect()) == {0: RATING_SCALE[0], 1: RATING_SCALE[-1]}


@pytest.mark.parametrize("band_rows", [N_ROWS, 400])
def test_joint_fit_over_leaf_sizes_matches_separate_fits(
    examples, monkeypatch, band_rows
):
    with banded_growth.in_bands(examples, LAYOUT, N_ROWS) as bands:
        expected = {
            min_leaf: sorted(bands.grow(3, 30, min_leaf, seed=5).nodes.collect())
            for min_leaf in (1, 4, 9, 200)
        }
    monkeypatch.setattr(banded_growth, "BAND_ROWS", band_rows)
    with banded_growth.in_bands(examples, LAYOUT, N_ROWS) as bands:
        joint_fits = bands.grow_versions(3, 30, [9, 1, 200, 4, 1], seed=5)
    assert {
        min_leaf: sorted(rules.nodes.collect())
        for min_leaf, rules in joint_fits.items()
    } == expected


def test_hyperparameter_search_on_large_input_grows_trees_once(examples, monkeypatch):
    param_groups = [
        [ForestParams(2, 3)],
        [ForestParams(4, 12, 2, 6), ForestParams(3, 5, 20, 6, 12)],
    ]
    grow_calls = []
    original_grow = banded_growth.BandedDataset._grow_in_tasks
    monkeypatch.setattr(forest, "MAX_MLLIB_ROWS", 0)
    monkeypatch.setattr(
        banded_growth.BandedDataset,
        "_grow_in_tasks",
        lambda *args: grow_calls.append(1) or original_grow(*args),
    )
    results = forest.Forest.search(examples, examples, LAYOUT, param_groups, seed=5)
    assert len(grow_calls) == 1
    for trial, score in (
        pair
        for forests, scores in results
        for pair in zip(forests, scores, strict=True)
    ):
        standalone_model = forest.Forest.fit(examples, LAYOUT, trial.params, seed=5)
        assert sorted(trial.rules.nodes.collect()) == sorted(
            standalone_model.rules.nodes.collect()
        )
        predictions = collect_dicts(standalone_model.with_probabilities(examples))
        assert score == np.mean(
            [np.argmax(row["probabilities"]) == row["notch"] for row in predictions]
        )


def test_blocks_preserve_all_examples_and_sample_by_row_hash(examples, monkeypatch):
    monkeypatch.setattr(example_blocks, "BLOCK_ROWS", 50)
    blocks = example_blocks.materialize_blocks(examples.coalesce(1))
    assert (blocks.count(), example_blocks.count_examples(blocks)) == (
        N_ROWS // 50,
        N_ROWS,
    )
    assert sorted(example_blocks.as_rows(blocks).collect()) == sorted(
        examples.collect()
    )
    expected_df = examples.where("pmod(xxhash64(place), 7) < 2")
    assert sorted(example_blocks.sample_examples(blocks, 2, 7).collect()) == sorted(
        expected_df.collect()
    )
