"""Tests for the forest's rule table, checked against a reference tree traversal."""

import math
import random
from dataclasses import replace
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from notchwork.features.tfidf import text_feature_name
from notchwork.functions.scale import RATING_SCALE
from notchwork.models import (
    explanations,
    forest,
    rule_table,
    staged_growth,
    training,
    tree_walk,
)
from notchwork.models.arrays import iter_dense_matrices
from notchwork.models.explanations import explain
from notchwork.models.forest import Forest, ForestParams
from notchwork.models.layout import MAX_FEATURE_VALUE, MISSING_SENTINEL, FeatureLayout
from notchwork.models.rule_table import RuleTable
from notchwork.models.trees import NODE_SCHEMA, CompiledTrees, to_rules
from notchwork.sources.folders import create_local_df
from tests.support import index_by_key, collect_dicts

LAYOUT = FeatureLayout(["debt", "margin", "noise"], n_terms=2)
PARAMS = ForestParams(n_trees=30, max_depth=12, min_split=9, min_leaf=2)


class ReferenceRuleEvaluator:
    """Reference implementation that evaluates the rule table row by row, without Spark."""

    def __init__(self, rules: list[dict]):
        self.nodes = {(rule["tree"], rule["node"]): rule for rule in rules}
        self.trees = sorted({rule["tree"] for rule in rules})
        assert len(self.nodes) == len(rules)

    def check_shape(self, params: ForestParams, n_train: int) -> None:
        assert self.trees == list(range(params.n_trees))
        for (tree, node), rule in self.nodes.items():
            children = [self.nodes.get((tree, 2 * node + side)) for side in (0, 1)]
            assert rule["depth"] == node.bit_length() - 1 <= params.max_depth
            assert (
                len(rule["class_counts"]) == 22
                and sum(rule["class_counts"]) == rule["n_rows"] >= params.min_leaf
            )
            assert (
                (tree, node // 2) in self.nodes
                if node > 1
                else abs(rule["n_rows"] - n_train) < 6 * n_train**0.5
            )
            if rule["feature"] is None:
                assert (
                    children == [rule["threshold"], rule["null_left"]] == [None, None]
                )
            else:
                assert rule["n_rows"] >= params.min_split
                assert (
                    np.add(*(child["class_counts"] for child in children)).tolist()
                    == rule["class_counts"]
                )

    def paths(self, row: dict) -> list[list[dict]]:
        values = row | dict(
            zip(
                map(text_feature_name, row["text_indexes"]),
                row["text_weights"],
                strict=True,
            )
        )
        paths = [[self.nodes[tree, 1]] for tree in self.trees]
        for path in paths:
            while (rule := path[-1])["feature"] is not None:
                value = values.get(rule["feature"], 0.0)
                goes_left = (
                    rule["null_left"]
                    if value is None or math.isnan(value)
                    else value <= rule["threshold"]
                )
                path.append(
                    self.nodes[rule["tree"], 2 * rule["node"] + (not goes_left)]
                )
        return paths

    def check_votes(self, row: dict, prediction: dict) -> None:
        leaves = [path[-1] for path in self.paths(row)]
        leaf_probs = np.array(
            [np.divide(leaf["class_counts"], leaf["n_rows"]) for leaf in leaves]
        )
        assert prediction["probabilities"] == pytest.approx(
            leaf_probs.mean(axis=0), abs=1e-12
        )
        assert (
            prediction["predicted_rating"]
            == RATING_SCALE[np.argmax(prediction["probabilities"])]
        )
        assert (
            prediction["votes"]
            == np.bincount(leaf_probs.argmax(axis=1), minlength=22).tolist()
        )
        assert prediction["max_path"] == max(leaf["depth"] for leaf in leaves)

    def check_reasons(self, row: dict, actual: dict, n_reasons: int) -> None:
        notch = RATING_SCALE.index(actual["predicted_rating"])
        paths = self.paths(row)
        contribs = {}

        def weighted_prob(rule: dict) -> float:
            return rule["class_counts"][notch] / rule["n_rows"] / len(paths)

        for path in paths:
            for parent, child in zip(path, path[1:]):
                contribs[parent["feature"]] = (
                    contribs.get(parent["feature"], 0)
                    + weighted_prob(child)
                    - weighted_prob(parent)
                )
        largest = sorted(
            (abs(value) for value in contribs.values() if abs(value) > 1e-14),
            reverse=True,
        )[:n_reasons]
        assert np.abs(actual["contributions"]) == pytest.approx(largest, abs=1e-12)
        assert actual["contributions"] == pytest.approx(
            [contribs[name] for name in actual["features"]], abs=1e-12
        )
        assert actual["base_probability"] == pytest.approx(
            sum(weighted_prob(path[0]) for path in paths)
        )
        total = (
            actual["base_probability"]
            + sum(actual["contributions"])
            + actual["other_contribution"]
        )
        assert total == pytest.approx(actual["probability"], abs=1e-9)


@pytest.fixture(scope="module")
def rows(spark):
    """Synthetic rows with noisy labels, where missing and infinite debt values are predictive."""
    rng = random.Random(8)
    records = []
    for row_id in range(600):
        debt = rng.choice(
            [rng.random(), rng.random(), None, math.nan, math.inf, -math.inf]
        )
        margin, weight = rng.gauss(0, 1), rng.random()
        debt_effect = 5 if debt is None or math.isnan(debt) else 2 * (debt > 0.5)
        text = ([1], [weight]) if weight > 0.6 else ([], [])
        notch = (
            debt_effect + (margin > 0) + 3 * (weight > 0.8) + rng.choice([0, 0, 0, 1])
        )
        records.append(
            (
                row_id,
                "train" if row_id < 500 else "validation",
                RATING_SCALE[notch],
                debt,
                margin,
                1.0,
                *text,
            )
        )
    feature_schema = "debt double, margin double, noise double, text_indexes array<int>, text_weights array<double>"
    return create_local_df(
        spark, records, f"id int, split string, rating string, {feature_schema}"
    )


@pytest.fixture(scope="module")
def model(rows):
    return training.train(rows.where("split = 'train'"), LAYOUT, params=PARAMS)


@pytest.fixture(scope="module")
def by_hand(model):
    return ReferenceRuleEvaluator(collect_dicts(model.rules.nodes))


def test_child_counts_sum_to_parent_and_trees_respect_limits(by_hand):
    by_hand.check_shape(PARAMS, 500)
    assert {rule["null_left"] for rule in by_hand.nodes.values()} == {None, True, False}


def test_votes_match_reference_evaluator(model, rows, by_hand):
    predictions = index_by_key(model.predict(rows), "id")
    for row in collect_dicts(model.vote(rows)):
        by_hand.check_votes(row, row)
        assert row["probabilities"] == predictions[row["id"]]["probabilities"]


def test_contributions_match_reference_and_sum_to_probability(
    model, rows, by_hand, monkeypatch
):
    monkeypatch.setattr(rule_table, "NODES_PER_BATCH", len(by_hand.nodes) * 2 // 3)
    for row in collect_dicts(explain(model, rows, n_reasons=2)):
        by_hand.check_reasons(row, row, 2)
        assert "noise" not in row["features"]


def test_batched_broadcasts_respect_node_limit_and_preserve_votes(
    model, rows, by_hand, monkeypatch
):
    columns = "id", "probabilities", "votes", "max_path"
    expected = index_by_key(model.vote(rows).select(*columns), "id")
    limit = len(by_hand.nodes) // 4
    batch_sizes = []
    broadcast = rule_table.broadcast_with_code

    def spy_broadcast(spark, trees):
        batch_sizes.append(len(trees.feature))
        return broadcast(spark, trees)

    monkeypatch.setattr(rule_table, "NODES_PER_BATCH", limit)
    monkeypatch.setattr(rule_table, "broadcast_with_code", spy_broadcast)
    shuffled = RuleTable(
        model.rules.nodes.orderBy(F.hash("node", "tree")).repartition(3), LAYOUT
    )
    assert (
        index_by_key(
            replace(model, classifier=Forest(shuffled, PARAMS))
            .vote(rows)
            .select(*columns),
            "id",
        )
        == expected
    )
    assert max(batch_sizes) <= limit and sum(batch_sizes) == len(by_hand.nodes)


def test_potentially_large_trees_are_trained_in_batches(rows, monkeypatch):
    calls = []
    estimator = forest.RandomForestClassifier
    monkeypatch.setattr(forest, "MAX_GROWING_NODES", 2500)
    monkeypatch.setattr(
        forest,
        "RandomForestClassifier",
        lambda **kwargs: calls.append(kwargs) or estimator(**kwargs),
    )
    trained = training.train(rows, LAYOUT, params=ForestParams(n_trees=5, max_depth=30))
    assert [kwargs["numTrees"] for kwargs in calls] == [2, 2, 2] and list(
        trained.rules.tree_sizes
    ) == [0, 1, 2, 3, 4]


def test_oversized_trees_use_joins_and_match_broadcast_results(
    model, rows, monkeypatch
):
    small_model = replace(
        model, classifier=replace(model.classifier, params=replace(PARAMS, n_trees=3))
    )
    input_df = rows.withColumns(
        {"path": F.col("id"), "leaf": F.lit("mine"), "row": F.col("split")}
    )

    def collect_results() -> list[dict]:
        votes = small_model.vote(input_df).select(
            "id", "path", "leaf", "row", "probabilities", "votes", "max_path"
        )
        reasons = explain(small_model, input_df).select(
            "id", "features", F.transform("contributions", lambda x: F.round(x, 9))
        )
        return [
            index_by_key(votes, "id"),
            index_by_key(reasons.toDF("id", "features", "contributions"), "id"),
        ]

    expected = collect_results()
    min_tree_size = min(small_model.rules.tree_sizes.values())
    batches = []
    broadcast = rule_table.broadcast_with_code
    monkeypatch.setattr(rule_table, "NODES_PER_BATCH", min_tree_size)
    monkeypatch.setattr(
        rule_table,
        "broadcast_with_code",
        lambda *args: batches.append(args[1]) or broadcast(*args),
    )
    monkeypatch.setattr(tree_walk, "LEVELS_PER_JOIN", 4)
    monkeypatch.setattr(tree_walk, "BROADCAST_LEVELS", 4)
    assert collect_results() == expected
    assert (
        {len(trees.feature) for trees in batches}
        == {min_tree_size}
        != set(small_model.rules.tree_sizes.values())
    )


def test_join_traversal_reaches_leaves_at_depth_thirty(spark):
    """Each split in the synthetic tree routes rows with ``margin <= depth`` to a leaf on its left."""
    rightmost_path = [2 ** (depth + 1) - 1 for depth in range(31)]
    splits = [
        (0, node, depth, "margin", float(depth), False, 1, [1])
        for depth, node in enumerate(rightmost_path[:-1])
    ]
    leaf_ids = [2 * node for node in rightmost_path[:-1]] + rightmost_path[-1:]
    leaves = [
        (0, node, node.bit_length() - 1, None, None, None, 1, [1]) for node in leaf_ids
    ]
    tree_df = create_local_df(
        spark, [(*rule, 1, None) for rule in splits + leaves], NODE_SCHEMA
    )
    margins = [(depth, [1], [float(depth)]) for depth in range(1, 31)] + [
        (0, [], []),
        (30, [1], [MISSING_SENTINEL]),
    ]
    input_df = create_local_df(
        spark, margins, "end int, indexes array<int>, values array<double>"
    )
    results = collect_dicts(
        tree_walk.with_decision_path(
            input_df, F.struct("indexes", "values"), tree_df, LAYOUT
        )
    )
    assert len(results) == len(margins)
    for row in results:
        assert row["leaf"] == leaf_ids[row["end"]]
        assert [node["feature"] for node in row["path"]] == [1] * (
            row["leaf"].bit_length() - 1
        ) + [-1]

    for corrupt_df in (
        tree_df.where(F.col("node") != rightmost_path[20]),
        tree_df.replace("margin", "unheard_of"),
    ):
        with pytest.raises(SparkRuntimeException, match="lack nodes"):
            tree_walk.with_decision_path(
                input_df, F.struct("indexes", "values"), corrupt_df, LAYOUT
            ).collect()


def test_potentially_oversized_tree_is_trained_in_bounded_branches(rows, monkeypatch):
    params = ForestParams(n_trees=2, max_depth=30)
    node_bounds = []

    class SpyClassifier(forest.RandomForestClassifier):
        def fit(self, train_df):
            node_bounds.append(min(2 * train_df.count(), 2 ** (self.getMaxDepth() + 1)))
            return super().fit(train_df)

    monkeypatch.setattr(forest, "MAX_GROWING_NODES", 990)
    monkeypatch.setattr(forest, "RandomForestClassifier", SpyClassifier)
    trained = training.train(rows.where("split = 'train'"), LAYOUT, params=params)
    assert (
        len(node_bounds) > 2 * params.n_trees
        and max(node_bounds) * staged_growth.MAX_CONCURRENT_BRANCHES <= 990
    )

    reference = ReferenceRuleEvaluator(collect_dicts(trained.rules.nodes))
    scored = collect_dicts(trained.vote(rows))
    reference.check_shape(params, 500)
    for (tree, node), rule in reference.nodes.items():
        assert rule["parent_rows"] == reference.nodes[tree, max(node // 2, 1)]["n_rows"]
    for row in scored:
        reference.check_votes(row, row)
    assert max(row["max_path"] for row in scored) > 8
    assert (
        np.mean(
            [
                row["rating"] == row["predicted_rating"]
                for row in scored
                if row["split"] == "validation"
            ]
        )
        > 0.4
    )


def test_trial_scores_match_validation_accuracy_of_each_forest(rows, monkeypatch):
    param_group = ForestParams.sharing_a_fit(
        [ForestParams(9, 2), ForestParams(4, 9, 2), ForestParams(20, 5, 60)]
    )
    monkeypatch.setattr(training, "families", lambda *_: [param_group])
    best_model, trials = training.tune(rows, LAYOUT)
    for trial in trials:
        trial_model = replace(
            best_model, classifier=replace(best_model.classifier, params=trial.params)
        )
        predictions = collect_dicts(
            trial_model.predict(rows.where("split = 'validation'"))
        )
        assert trial.val_score == np.mean(
            [row["rating"] == row["predicted_rating"] for row in predictions]
        )
    shallow_model = training.train(
        rows.where("split = 'train'"), LAYOUT, params=param_group[0]
    )
    pruned_forest = replace(best_model.classifier, params=param_group[0])
    assert sorted(shallow_model.rules.nodes.collect()) == sorted(
        pruned_forest.rules.nodes.collect()
    )


def test_missing_value_splits_become_rules_that_route_nulls_right():
    """The root splits on the missing indicator for ``margin``; its left child splits below all ``debt`` values."""
    raw_nodes = {
        "tree": [0] * 5,
        "id": range(5),
        "feature": [LAYOUT.size + 1, 0, -1, -1, -1],
        "threshold": [0.5, -1.5 * MAX_FEATURE_VALUE, 0, 0, 0],
        "left": [1, 2, -1, -1, -1],
        "right": [4, 3, -1, -1, -1],
        "n_rows": [10, 7, 2, 5, 3],
        "decrease": [1.0] * 5,
        "class_counts": [[10], [7], [2], [5], [3]],
    }
    rules = to_rules(pa.table(raw_nodes), LAYOUT).sort_by("node").to_pylist()
    assert list(
        map(itemgetter("node", "feature", "threshold", "null_left", "n_rows"), rules)
    ) == [
        (1, "margin", math.inf, False, 10),
        (2, "debt", math.inf, False, 7),
        (3, None, None, None, 3),
        (4, None, None, None, 5),
        (5, None, None, None, 2),
    ]


def test_rejects_rule_table_with_missing_node(model, rows):
    corrupt_forest = Forest(
        RuleTable(model.rules.nodes.where("node != 2"), LAYOUT), PARAMS
    )
    with pytest.raises(ValueError, match="lack nodes"):
        replace(model, classifier=corrupt_forest).predict(rows)


def test_many_batches_skip_broadcast_and_preserve_results(
    model, rows, by_hand, monkeypatch
):
    columns = "id", "split", "probabilities", "votes", "max_path"
    expected = index_by_key(model.vote(rows).select(*columns), "id")
    monkeypatch.setattr(rule_table, "NODES_PER_BATCH", len(by_hand.nodes) // 9)
    monkeypatch.setattr(rule_table, "ROWS_PER_TASK", 250)
    monkeypatch.setattr(rule_table, "broadcast_with_code", None)
    assert index_by_key(model.vote(rows).select(*columns), "id") == expected
    for row in collect_dicts(explain(model, rows, n_reasons=2)):
        by_hand.check_reasons(row, row, 2)


def test_finds_leaves_without_materializing_paths(model, rows, by_hand, monkeypatch):
    trees = CompiledTrees.of(model.rules.nodes.toArrow(), LAYOUT)
    node_keys = sorted(by_hand.nodes)
    input_table = rows.withColumn("features", LAYOUT.features()).toArrow()
    (matrix,) = iter_dense_matrices(
        input_table["features"].combine_chunks(), LAYOUT.size
    )
    monkeypatch.setattr(CompiledTrees, "paths", None)
    for row, leaves in zip(input_table.to_pylist(), trees.leaves(matrix), strict=True):
        assert [by_hand.nodes[node_keys[leaf]] for leaf in leaves] == [
            path[-1] for path in by_hand.paths(row)
        ]


def test_paths_are_truncated_at_trial_limits(model, rows):
    trees = CompiledTrees.of(model.rules.nodes.where("tree >= 5").toArrow(), LAYOUT)
    limits = [(3, 4, 2), (9, 3, 2), (30, 30, 300)]
    input_table = rows.select(LAYOUT.features().alias("features")).limit(40).toArrow()
    paths = trees.paths(
        *iter_dense_matrices(input_table["features"].combine_chunks(), LAYOUT.size)
    )
    for (n_trees, max_depth, min_split), end_nodes in zip(
        limits, trees.ends_within(paths, limits), strict=True
    ):
        assert end_nodes.shape == (40, max(n_trees - 5, 0))
        for (row, tree), end_node in np.ndenumerate(end_nodes):
            path = paths[: max_depth + 1, row, tree]
            assert end_node == next(
                (node for node in path if trees.n_rows[node] < min_split), path[-1]
            )


def test_contributions_sort_by_magnitude_then_index_and_exclude_rounding_noise():
    means = np.array([[0, 0.25, 0.125, -0.5, 0.5, 0.25], [0, 0.5, 1e-17, 0, -0.25, 0]])
    results = explanations._build_explanations(
        means, pa.array(list("abcd")), n_reasons=2
    ).to_pylist()
    assert [tuple(row.values()) for row in results] == [
        (0.25, ["b", "c"], [-0.5, 0.5], 0.375),
        (0.5, ["c"], [-0.25], 0),
    ]
