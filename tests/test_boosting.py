"""Tests comparing gradient boosting on Spark with an exhaustive-search reference, using synthetic data."""

from dataclasses import replace

import numpy as np
import pytest

from notchwork.functions.scale import RATING_SCALE
from notchwork.models import boosting
from notchwork.models.boosting import BoostedTrees, BoostingParams
from notchwork.models.histograms import (
    L2_PENALTY,
    MAX_STEP,
    FIXED_POINT_UNIT,
    BinnedFeatures,
    SplitCandidates,
    Tile,
    Tree,
)
from notchwork.models.layout import FeatureLayout
from notchwork.sources.folders import create_local_df

N_ROWS, N_FEATURES, SEED = 400, 11, 7
LAYOUT = FeatureLayout([f"x{i}" for i in range(N_FEATURES)])
PARAMS = BoostingParams(
    n_rounds=7, max_depth=3, learning_rate=0.4, row_share=0.9, column_share=0.8
)

_random = np.random.default_rng(3)
VALUES = _random.integers(-2, 4, (N_ROWS, N_FEATURES)) * (
    _random.random((N_ROWS, N_FEATURES)) < 0.7
).astype(float)
NOTCHES = np.clip(
    VALUES[:, 0] + VALUES[:, 9] - VALUES[:, 4] + _random.integers(8, 11, N_ROWS), 5, 13
).astype(int)
ROW_HASHES = _random.integers(-(2**63), 2**63, N_ROWS)


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (int(row_hash), int(notch), *values)
        for row_hash, notch, values in zip(
            ROW_HASHES, NOTCHES, VALUES.tolist(), strict=True
        )
    ]
    schema = "place long, notch int, " + ", ".join(
        f"x{i} double" for i in range(N_FEATURES)
    )
    return create_local_df(spark, rows, schema).select(
        LAYOUT.features().alias("features"), "notch", "place"
    )


def find_best_split(node_mask, gradients, sample_mask, feature_mask):
    """Return the best split's feature and child row masks, or ``(None, [])`` if no split has positive gain."""

    def score(mask):
        return np.square(gradients[mask & sample_mask].sum(axis=0)).sum() / (
            (mask & sample_mask).sum() + L2_PENALTY
        )

    best_gain, best_feature, children = 0, None, []
    for feature, values in zip(
        np.flatnonzero(feature_mask), VALUES.T[feature_mask], strict=True
    ):
        for left_max in np.unique(values[node_mask & sample_mask])[:-1]:
            right_mask = node_mask & (
                values >= values[node_mask & sample_mask & (values > left_max)].min()
            )
            if (
                gain := score(right_mask)
                + score(node_mask & ~right_mask)
                - score(node_mask)
            ) > best_gain:
                best_gain = gain
                best_feature = feature
                children = [node_mask & ~right_mask, right_mask]
    return best_feature, children


def reference_boosting(params):
    """Fit the reference model and return the training rows' class probabilities and the number of data passes."""
    one_hot_labels = np.eye(len(RATING_SCALE))[NOTCHES]
    probs = np.tile(one_hot_labels.mean(axis=0), (N_ROWS, 1))
    trees = []
    n_started = 0
    n_passes = 0
    while trees or n_started < params.n_rounds:
        if n_started < params.n_rounds and (params.overlap or not trees):
            subsample_masks = boosting.draws(
                params, SEED, n_started, ROW_HASHES, N_FEATURES
            )
            trees.append(
                {
                    "open": [np.ones(N_ROWS, bool)],
                    "leaves": [],
                    "depth": 0,
                    "draws": subsample_masks,
                }
            )
            n_started += 1
        n_passes += 1
        gradients = (
            np.rint((probs - one_hot_labels) / FIXED_POINT_UNIT) * FIXED_POINT_UNIT
        )
        growing_trees = [
            tree for tree in trees if tree["open"] and tree["depth"] < params.max_depth
        ]
        for i, tree in enumerate(trees):
            tree["taken"] = (
                []
                if tree["depth"]
                else [earlier["root"] for earlier in trees[:i] if "root" in earlier]
            )
        if not growing_trees or growing_trees[0] is not trees[0]:
            tree, steps = trees.pop(0), np.zeros_like(probs)
            for leaf in tree["leaves"] + tree["open"]:
                leaf_sample = leaf & tree["draws"][0]
                steps[leaf] = -gradients[leaf_sample].sum(axis=0) / (
                    (2 * probs * (1 - probs))[leaf_sample].sum(axis=0) + L2_PENALTY
                )
            probs = probs * np.exp(
                params.learning_rate * np.clip(steps, -MAX_STEP, MAX_STEP)
            )
            probs /= probs.sum(axis=1, keepdims=True)
        for tree in growing_trees:
            sample_mask, feature_mask = tree["draws"]
            available_features = feature_mask & ~np.isin(
                np.arange(N_FEATURES), tree["taken"]
            )
            splits = [
                (
                    node,
                    *find_best_split(node, gradients, sample_mask, available_features),
                )
                for node in tree["open"]
            ]
            _, feature, children = splits[0]
            if children:
                tree.setdefault("root", feature)
            elif tree["taken"]:
                continue
            tree["leaves"] += [node for node, _, children in splits if not children]
            tree["open"], tree["depth"] = [
                child for *_, children in splits for child in children
            ], tree["depth"] + 1
    return probs, n_passes


@pytest.mark.parametrize(
    ("params", "band_rows"),
    [
        (PARAMS, N_ROWS),
        (PARAMS, 150),
        (replace(PARAMS, n_rounds=4, overlap=False), N_ROWS),
        (replace(PARAMS, n_rounds=2, max_depth=0), N_ROWS),
        (replace(PARAMS, n_rounds=2, row_share=0.0), 200),
    ],
)
def test_model_matches_exhaustive_multiclass_reference(
    examples, monkeypatch, params, band_rows
):
    monkeypatch.setattr(boosting, "BAND_ROWS", band_rows)
    monkeypatch.setattr(boosting, "TREES_BETWEEN_STORES", 3)
    model = BoostedTrees.fit(examples, LAYOUT, params, SEED)
    assert len(model.trees) == params.n_rounds
    np.testing.assert_allclose(
        model.probabilities(VALUES), reference_boosting(params)[0], atol=1e-4
    )


def test_fit_runs_rounds_plus_depth_passes_over_multiple_partitions(
    examples, monkeypatch
):
    original_pass = boosting._pass
    partition_counts = []

    def record_pass(tiles, *args):
        partition_counts.append(tiles.getNumPartitions())
        return original_pass(tiles, *args)

    monkeypatch.setattr(boosting, "_pass", record_pass)
    BoostedTrees.fit(examples, LAYOUT, PARAMS, SEED)
    assert (
        len(partition_counts)
        == reference_boosting(PARAMS)[1]
        == PARAMS.n_rounds + PARAMS.max_depth
    )
    assert set(partition_counts) == {boosting.STRIPES}


def test_fits_sharing_data_passes_are_independent(examples, monkeypatch):
    monkeypatch.setattr(boosting, "FITS_AT_ONCE", 2)
    monkeypatch.setattr(boosting, "TREES_BETWEEN_STORES", 3)
    param_groups = [
        [replace(PARAMS, n_rounds=2, max_depth=1, learning_rate=0.1)],
        [PARAMS],
        [replace(PARAMS, n_rounds=1)],
    ]
    results = BoostedTrees.search(examples, examples, LAYOUT, param_groups, SEED)
    for (params,), ((model,), _) in zip(param_groups, results, strict=True):
        np.testing.assert_allclose(
            model.probabilities(VALUES), reference_boosting(params)[0], atol=1e-4
        )


def test_root_split_is_deferred_until_sole_informative_feature_is_available(spark):
    layout = FeatureLayout(["x", "constant"])
    rows = [(i, i % 2, float(i % 2), 1.0) for i in range(40)]
    df = create_local_df(
        spark, rows, "place long, notch int, x double, constant double"
    )
    examples = df.select(layout.features().alias("features"), "notch", "place")
    model = BoostedTrees.fit(
        examples, layout, BoostingParams(n_rounds=5, max_depth=2), SEED
    )
    assert [tree.levels[0][0, 0] for tree in model.trees] == [0] * 5


def test_text_bins_are_deduplicated_without_changing_model(spark, monkeypatch):
    values = VALUES.copy()
    text_layout = FeatureLayout(LAYOUT.numeric[:4], n_terms=N_FEATURES - 4)
    values[:, 4:] = values[::5, 4:].repeat(5, axis=0)
    notches = (values[:, 0] + values[:, 9] - values[:, 4] + 9).astype(int)
    rows = zip(ROW_HASHES.tolist(), notches.tolist(), *values.T.tolist(), strict=True)
    schema = "place long, notch int, " + ", ".join(
        f"{name} double" for name in LAYOUT.numeric
    )
    examples = create_local_df(spark, rows, schema).select(
        LAYOUT.features().alias("features"), "notch", "place"
    )
    baseline_model = BoostedTrees.fit(examples, LAYOUT, PARAMS, SEED)
    (block,) = boosting._to_binned_blocks(
        examples.coalesce(1), baseline_model.cuts, text_layout.n_terms
    ).collect()
    assert len(boosting._Band.read(block).bins.texts) == N_ROWS // 5

    monkeypatch.setattr(boosting, "BAND_TEXT_BYTES", 400)
    dedup_model = BoostedTrees.fit(examples, text_layout, PARAMS, SEED)
    np.testing.assert_array_equal(
        dedup_model.probabilities(values), baseline_model.probabilities(values)
    )


def test_search_avoids_histogram_shuffle_when_each_fit_needs_one_band(
    examples, monkeypatch
):
    original_pass, band_counts = boosting._pass, set()
    monkeypatch.setattr(
        boosting,
        "_pass",
        lambda *args: band_counts.add(args[1]) or original_pass(*args),
    )
    monkeypatch.setattr(boosting, "BAND_ROWS", 2 * N_ROWS)
    param_groups = [
        [replace(PARAMS, n_rounds=1, max_depth=depth)] for depth in (1, 2, 3)
    ]
    results = list(BoostedTrees.search(examples, examples, LAYOUT, param_groups, SEED))
    assert band_counts == {1}
    for (params,), ((model,), _) in zip(param_groups, results, strict=True):
        np.testing.assert_allclose(
            model.probabilities(VALUES), reference_boosting(params)[0], atol=1e-4
        )


def test_max_gradients_sum_exactly_over_many_rows_with_same_text():
    n_rows = 100_001
    max_gradient = round(1 / FIXED_POINT_UNIT)
    bins = BinnedFeatures.of(
        np.column_stack([np.arange(n_rows) % 2, np.ones(n_rows)]).astype(np.uint8),
        n_terms=1,
    )
    tile = Tile(bins, np.arange(2), SplitCandidates([[0.0], [0.0]]))
    gradients = np.tile([[max_gradient], [-max_gradient]], n_rows)
    ((_, histogram),) = tile.histograms(
        Tree(), gradients, np.ones(n_rows, bool), np.ones(2, bool)
    )
    assert histogram.cells.tolist() == [0, 1, 2]
    assert histogram.sums.T.tolist() == [
        [n, n * max_gradient, -n * max_gradient] for n in (n_rows // 2, n_rows, n_rows)
    ]
