"""Random forest rating classifier.

A forest is stored as a table of tree rules. Datasets too large for one MLlib task are trained with ``banded_growth``.

Smaller datasets are trained with MLlib, which keeps its trees on the Spark driver. To bound driver memory, trees are
trained in batches, and each batch is written out and released. If a single tree could exceed that bound, it is trained
in stages, a few subtrees at a time.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notchwork.models.banded_growth import in_bands
from notchwork.models.example_blocks import as_rows, count_examples
from notchwork.models.layout import MISSING_SENTINEL, FeatureLayout
from notchwork.models.rule_table import N_CLASSES, RuleTable, zeros
from notchwork.models.staged_growth import grow_in_stages
from notchwork.models.trees import NODE_SCHEMA, NodeArrays, to_rules
from notchwork.operators.groups import union_all
from notchwork.session import cached, run_concurrently
from notchwork.sources.folders import materialize, scratch_folder

# MLlib stores four bytes per row and feature, and each task shuffles a dense histogram for every node. With text
# features, this is only affordable when the data fits in one small task.
MAX_MLLIB_ROWS = 16_000
# Each batch has its own seed, so any smaller forest is a prefix of a larger one.
TREES_PER_BATCH = 25
# Upper bound on the total node count of the trees or subtrees that a fit trains at one time.
MAX_GROWING_NODES = 4_000_000
# Histogram memory per task. More memory means fewer passes, which only pays off when a pass reads many rows.
MIN_HISTOGRAM_MB = 24
MAX_HISTOGRAM_MB = 256
ROWS_PER_HISTOGRAM_MB = 300


@dataclass(frozen=True)
class ForestParams:
    """Forest hyperparameters. ``min_split`` is the minimum row count to split a node, ``min_leaf`` the minimum per leaf.

    If ``grown_depth`` is set, trees are trained to that depth and pruned to ``max_depth``. A split does not depend on its
    descendants, so, like a seed, this only affects the random draws. It lets forests of different depths share one fit.
    """

    n_trees: int = 100
    max_depth: int = 10
    min_split: int = 2
    min_leaf: int = 1
    grown_depth: int = 0

    RANGES: ClassVar = {
        "n_trees": (50, 300),
        "max_depth": (3, 30),
        "min_split": (2, 20),
        "min_leaf": (1, 10),
    }
    APPLIED_AFTER_FIT: ClassVar = ("n_trees", "max_depth", "min_split")

    @property
    def depth_to_grow(self) -> int:
        return max(self.max_depth, self.grown_depth)

    @staticmethod
    def sharing_a_fit(param_group: list[ForestParams]) -> list[ForestParams]:
        max_depth = max(params.max_depth for params in param_group)
        return [
            (
                replace(params, grown_depth=max_depth)
                if params.max_depth < max_depth
                else params
            )
            for params in param_group
        ]


@dataclass(frozen=True)
class Forest:
    """A trained forest that predicts rating notches. ``grown`` holds the unpruned rules, which may exceed ``params``."""

    grown: RuleTable
    params: ForestParams

    @classmethod
    def fit(
        cls, examples: DataFrame, layout: FeatureLayout, params: ForestParams, seed: int
    ) -> Forest:
        """Train a forest to predict ``notch`` from ``features``. A row's ``place`` determines its bootstrap weight per tree."""
        with _forest_trainer(examples, layout, [params], seed) as train:
            return cls(train(params), params)

    @classmethod
    def search(
        cls,
        examples: DataFrame,
        validation: DataFrame,
        layout: FeatureLayout,
        param_groups: list[list],
        seed: int,
    ) -> list[tuple[list[Forest], list[float]]]:
        """Return the trained forests and their validation accuracies for each parameter group."""

        def fit_and_evaluate(
            param_group: list[ForestParams],
        ) -> tuple[list[Forest], list[float]]:
            rules = train(max(param_group, key=lambda params: params.n_trees))
            return [cls(rules, params) for params in param_group], _evaluate_trials(
                rules, validation, param_group
            )

        with _forest_trainer(
            examples,
            layout,
            [params for group in param_groups for params in group],
            seed,
        ) as train:
            return run_concurrently(
                examples.sparkSession,
                *(partial(fit_and_evaluate, group) for group in param_groups),
                at_once=2,
            )

    @cached_property
    def rules(self) -> RuleTable:
        return self.grown.cut_back(
            self.params.n_trees, self.params.max_depth, self.params.min_split
        )

    def with_probabilities(self, rows: DataFrame) -> DataFrame:
        return self.rules.with_probabilities(rows)

    def importances(self) -> list[float]:
        return self.rules.importances()

    def save(self, spark: SparkSession, folder: str) -> None:
        self.rules.nodes.write.parquet(folder)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: str,
        layout: FeatureLayout,
        params: ForestParams,
    ) -> Forest:
        return cls(
            RuleTable(spark.read.schema(NODE_SCHEMA).parquet(folder), layout), params
        )


def _evaluate_trials(
    rules: RuleTable, validation: DataFrame, param_group: list[ForestParams]
) -> list[float]:
    """Return the validation accuracy of each trial.

    Each row traverses each tree once. Every trial uses the node on that path that would be a leaf in its pruned tree.
    """
    limits = [
        (params.n_trees, params.max_depth, params.min_split) for params in param_group
    ]

    def accumulate_probabilities(
        trees: NodeArrays, matrix: np.ndarray, totals: np.ndarray
    ) -> None:
        paths = trees.paths(matrix)
        for trial_totals, leaves in zip(
            np.hsplit(totals, len(limits)),
            trees.ends_within(paths, limits),
            strict=True,
        ):
            trees.add_shares(leaves, trial_totals)

    totals_df = rules.fold(
        validation, zeros(N_CLASSES * len(param_group)), accumulate_probabilities
    )
    trials = F.posexplode(F.lit([params.n_trees for params in param_group])).alias(
        "trial", "n_trees"
    )
    probabilities = F.transform(
        F.slice("totals", F.col("trial") * N_CLASSES + 1, N_CLASSES),
        lambda x: x / F.col("n_trees"),
    )
    is_correct = F.array_position("shares", F.array_max("shares")) - 1 == F.col("notch")
    per_trial = (
        totals_df.select("notch", "totals", trials)
        .withColumn("shares", probabilities)
        .groupBy("trial")
    )
    return [
        accuracy
        for _, accuracy in sorted(
            per_trial.agg(F.avg(is_correct.cast("int"))).collect()
        )
    ]


@contextmanager
def _forest_trainer(
    examples: DataFrame, layout: FeatureLayout, wanted: list[ForestParams], seed: int
) -> Iterator[Callable[[ForestParams], RuleTable]]:
    """Yield a function that returns the rules for any parameter set in ``wanted``. The examples are prepared only once."""
    n_rows = count_examples(examples)
    if n_rows <= MAX_MLLIB_ROWS:
        with _to_sparse_vectors(as_rows(examples), layout) as vectors_df:
            yield lambda params: _train_trees(vectors_df, layout, params, seed)
    else:
        with in_bands(examples, layout, n_rows) as bands:
            n_trees = max(params.n_trees for params in wanted)
            depth = max(params.depth_to_grow for params in wanted)
            rules_by_min_leaf = bands.grow_versions(
                n_trees, depth, (params.min_leaf for params in wanted), seed
            )
        yield lambda params: rules_by_min_leaf[params.min_leaf].cut_back(
            params.n_trees, params.depth_to_grow, min_split=2
        )


@contextmanager
def _to_sparse_vectors(
    examples: DataFrame, layout: FeatureLayout
) -> Iterator[DataFrame]:
    """Yield the examples as cached sparse vectors. Spark cannot cast to a vector, but it can read one from Arrow.

    Each vector ends with a missing-value indicator for every numeric feature, even those that are rarely missing.
    """
    indexes = F.col("features.indexes")
    values = F.col("features.values")
    numeric_indexes = F.slice(indexes, 1, len(layout.numeric))
    indicators = F.transform(
        F.filter(numeric_indexes, lambda index: values[index] == MISSING_SENTINEL),
        lambda index: index + layout.size,
    )
    vector_struct = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(max(layout.size + len(layout.numeric), 1)).alias("size"),
        F.concat(indexes, indicators).alias("indices"),
        F.concat(values, F.array_repeat(F.lit(1.0), F.size(indicators))).alias(
            "values"
        ),
    )

    def identity(array: pa.Array) -> pa.Array:
        return array

    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": N_CLASSES}}
    label = F.col("notch").cast("double").alias("label", metadata=label_metadata)
    with cached(
        examples.select(
            label, F.arrow_udf(identity, VectorUDT())(vector_struct).alias("features")
        )
    ) as vectors_df:
        vectors_df.count()
        yield vectors_df


def _train_trees(
    vectors_df: DataFrame, layout: FeatureLayout, params: ForestParams, seed: int
) -> RuleTable:
    """Train at least ``n_trees`` trees and return their rules. Batches run concurrently if one would leave cores idle."""
    spark = vectors_df.sparkSession
    n_tasks = vectors_df.rdd.getNumPartitions()
    class_sizes = dict(vectors_df.groupBy("label").count().collect())
    n_rows = sum(class_sizes.values())
    depth = params.depth_to_grow
    memory_mb = min(
        max(n_rows // n_tasks // ROWS_PER_HISTOGRAM_MB, MIN_HISTOGRAM_MB),
        MAX_HISTOGRAM_MB,
    )
    max_leaves = min(2**depth, math.ceil(n_rows / params.min_leaf))
    max_concurrent_trees = MAX_GROWING_NODES // (2 * max_leaves)
    batch_size = min(TREES_PER_BATCH, max_concurrent_trees)

    def fit(
        rows: DataFrame, name: str, folder: str, **estimator_kwargs: Any
    ) -> DataFrame:
        estimator = RandomForestClassifier(
            minInstancesPerNode=params.min_leaf,
            featureSubsetStrategy="sqrt",
            maxMemoryInMB=memory_mb,
            seed=_derive_seed(seed, name),
            **estimator_kwargs,
        )
        estimator.fit(rows).write().session(spark).save(f"{folder}/{name}")
        return _read_saved_nodes(spark, f"{folder}/{name}")

    def train_batch(batch_id: int, folder: str) -> DataFrame:
        nodes_df = fit(
            vectors_df, str(batch_id), folder, numTrees=batch_size, maxDepth=depth
        )
        return nodes_df.withColumn("tree", F.col("tree") + batch_id * batch_size)

    def train_large_tree(tree_id: int) -> DataFrame:
        def train_subtree(rows: DataFrame, max_depth: int, root_id: int) -> DataFrame:
            with scratch_folder(spark) as folder:
                nodes_df = fit(
                    rows,
                    f"{tree_id}-{root_id}",
                    folder,
                    numTrees=1,
                    maxDepth=max_depth,
                    bootstrap=False,
                )
                return _materialize_rules(nodes_df, layout)

        sample_df = vectors_df.sample(
            withReplacement=True, fraction=1.0, seed=_derive_seed(seed, str(tree_id))
        )
        return grow_in_stages(
            sample_df, train_subtree, layout, depth, MAX_GROWING_NODES
        ).withColumn("tree", F.lit(tree_id))

    if max_concurrent_trees == 0:
        return RuleTable(
            materialize(union_all(map(train_large_tree, range(params.n_trees)))), layout
        )

    # On tiny datasets a tree's bootstrap sample can be empty. Fall back to a single leaf containing all rows.
    is_empty = F.col("n_rows") == 0
    overall_counts = F.lit([class_sizes.get(notch, 0) for notch in range(N_CLASSES)])
    fallback_columns = {
        "n_rows": F.when(is_empty, n_rows).otherwise(F.col("n_rows")),
        "class_counts": F.when(is_empty, overall_counts).otherwise(
            F.col("class_counts")
        ),
    }
    concurrency = min(
        math.ceil(spark.sparkContext.defaultParallelism / n_tasks),
        max_concurrent_trees // batch_size,
    )
    with scratch_folder(spark) as folder:
        batches = [
            partial(train_batch, batch_id, folder)
            for batch_id in range(math.ceil(params.n_trees / batch_size))
        ]
        nodes_df = union_all(
            run_concurrently(spark, *batches, at_once=concurrency)
        ).withColumns(fallback_columns)
        return RuleTable(_materialize_rules(nodes_df, layout), layout)


def _derive_seed(seed: int, name: str) -> int:
    return random.Random(f"{seed} {name}").getrandbits(31)


def _read_saved_nodes(spark: SparkSession, folder: str) -> DataFrame:
    saved_df = spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*")
    return saved_df.selectExpr(
        "treeID AS tree",
        "id",
        "split.featureIndex AS feature",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
        "leftChild AS left",
        "rightChild AS right",
        "rawCount AS n_rows",
        "gain * rawCount AS decrease",
        "CAST(impurityStats AS array<bigint>) AS class_counts",
    )


def _materialize_rules(nodes_df: DataFrame, layout: FeatureLayout) -> DataFrame:
    return materialize(
        nodes_df.groupBy("tree").applyInArrow(
            lambda tree: to_rules(tree, layout), NODE_SCHEMA
        )
    )
