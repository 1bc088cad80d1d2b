"""A forest stored as a distributed rule table and evaluated in size-limited batches of trees.

A few batches are broadcast sequentially, many batches are shuffled to the input rows, and very large trees are
evaluated with joins.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notchwork.functions.scale import RATING_SCALE
from notchwork.models.arrays import iter_dense_matrices, update_totals
from notchwork.models.layout import FeatureLayout
from notchwork.models.tree_walk import with_decision_path
from notchwork.models.trees import RULE_COLUMNS, NodeArrays, CompiledTrees, VisitedNodes
from notchwork.session import broadcast_with_code
from notchwork.sources.folders import materialize, scratch_folder, write_table

# About 40 MB as a broadcast. A hundred trees of depth 10 always fit in one batch.
NODES_PER_BATCH = 250_000
# Each broadcast costs several jobs and a copy of the rows, so switch to a shuffle above this many batches.
MAX_BROADCASTS = 8
# With the shuffle strategy, a task holds this many rows plus one batch or one tree of at most this many nodes.
ROWS_PER_TASK = 2**15
MAX_TASK_NODES = 1_000_000
N_CLASSES = len(RATING_SCALE)

# Takes a batch of trees, a feature matrix and a row-aligned totals matrix, and updates the totals in place.
UpdateFn = Callable[[NodeArrays, np.ndarray, np.ndarray], None]


@dataclass(frozen=True)
class RuleTable:
    """A forest whose ``nodes`` table has one row per tree node, with arbitrary ordering and partitioning."""

    nodes: DataFrame
    layout: FeatureLayout

    @cached_property
    def tree_sizes(self) -> dict[int, int]:
        return dict(sorted(self.nodes.groupBy("tree").count().collect()))

    @property
    def fits_one_batch(self) -> bool:
        return sum(self.tree_sizes.values()) <= NODES_PER_BATCH

    def cut_back(self, n_trees: int, max_depth: int, min_split: int) -> RuleTable:
        """Keep the first ``n_trees`` trees, pruning splits at ``max_depth`` or with fewer than ``min_split`` rows."""
        depth = F.col("depth")
        is_parent_split = (depth <= max_depth) & (F.col("parent_rows") >= min_split)
        is_retained = (F.col("tree") < n_trees) & ((depth == 0) | is_parent_split)
        can_split = (depth < max_depth) & (F.col("n_rows") >= min_split)
        split_cols = {
            name: F.when(can_split, F.col(name))
            for name in ("feature", "threshold", "null_left", "decrease")
        }
        return RuleTable(
            self.nodes.where(is_retained).withColumns(split_cols), self.layout
        )

    def fold(self, rows: DataFrame, start: Column, update_fn: UpdateFn) -> DataFrame:
        """Add a ``totals`` array to rows with ``features``, initialized to ``start`` and updated once per batch.

        For a small forest this is a projection, so it supports streaming input. Otherwise the rows are materialized
        after each batch and its broadcast is destroyed before the next is read, so no process holds two batches.
        A tree larger than a batch stays distributed and is joined to the rows, and a forest with many batches is
        applied in a single job. All strategies give the same result.
        """
        spark = rows.sparkSession
        batches = list(self._batches())
        rows = rows.withColumn("totals", start)
        if self.fits_one_batch:
            return self._after(rows, self._share(*batches[0]), update_fn)
        if rows.isStreaming:
            raise ValueError(
                "This forest takes several passes; on a stream, apply it within foreachBatch"
            )
        if (
            len(batches) > MAX_BROADCASTS
            and max(self.tree_sizes.values()) <= MAX_TASK_NODES
        ):
            with scratch_folder(spark) as scratch_dir:
                return materialize(
                    self._after_all(rows, batches, update_fn, scratch_dir)
                )
        with ExitStack() as scratch_stack:
            for batch in batches:
                with scratch_stack.pop_all(), self._passing(
                    rows, *batch, update_fn
                ) as rows:
                    if batch == batches[-1]:
                        rows = materialize(rows)
                    else:
                        rows = write_table(
                            rows, scratch_stack.enter_context(scratch_folder(spark))
                        )
        return rows

    def with_probabilities(self, rows: DataFrame) -> DataFrame:
        """Add ``probabilities``: the class distribution of the leaf each row reaches, averaged over the trees."""
        totals_df = self.fold(rows, zeros(N_CLASSES), _add_leaf_probabilities)
        return totals_df.withColumn("probabilities", self._mean_shares()).drop("totals")

    def with_votes(self, rows: DataFrame) -> DataFrame:
        """Add ``probabilities``, ``votes`` (the number of trees predicting each class) and ``max_path``."""
        return (
            self.fold(rows, zeros(2 * N_CLASSES + 1), _add_leaf_probabilities_and_votes)
            .withColumns(
                {
                    "probabilities": self._mean_shares(),
                    "votes": F.slice("totals", N_CLASSES + 1, N_CLASSES).cast(
                        "array<int>"
                    ),
                    "max_path": F.element_at("totals", -1).cast("int"),
                }
            )
            .drop("totals")
        )

    def importances(self) -> list[float]:
        """Return each feature's impurity decrease, normalized per tree and averaged over the trees with a split."""
        # Decimal sums do not depend on row order. The collected result has at most one row per tree and feature.
        decrease = (
            F.sum(F.col("decrease").cast("decimal(38, 18)"))
            .cast("double")
            .alias("decrease")
        )
        sums = (
            self.nodes.groupBy("tree", "feature")
            .agg(decrease)
            .where("decrease > 0")
            .toArrow()
        )
        feature_index = {name: i for i, name in enumerate(self.layout.names)}
        per_tree = np.zeros((max(self.tree_sizes) + 1, self.layout.size))
        for tree, feature, total in zip(*sums.to_pydict().values(), strict=True):
            per_tree[tree, feature_index[feature]] = total
        trees_with_splits = per_tree[per_tree.any(axis=1)]
        importance_sums = (
            trees_with_splits / trees_with_splits.sum(axis=1, keepdims=True)
        ).sum(axis=0)
        return (importance_sums / max(len(trees_with_splits), 1)).tolist()

    def _batches(self) -> Iterator[tuple[int, int]]:
        """Yield the first and last tree ID of each batch. An oversized tree gets its own batch."""
        trees, n_nodes = [], 0
        for tree, size in self.tree_sizes.items():
            if trees and n_nodes + size > NODES_PER_BATCH:
                yield trees[0], trees[-1]
                trees, n_nodes = [], 0
            trees.append(tree)
            n_nodes += size
        yield trees[0], trees[-1]

    @contextmanager
    def _passing(
        self, rows: DataFrame, first: int, last: int, update_fn: UpdateFn
    ) -> Iterator[DataFrame]:
        """Yield the rows with one batch applied. They must be materialized before the context exits."""
        if self.tree_sizes[first] > NODES_PER_BATCH:
            yield self._after_joins(rows, first, update_fn)
            return
        trees = self._share(first, last)
        yield self._after(rows, trees, update_fn)
        trees.destroy()

    def _after_all(
        self,
        rows: DataFrame,
        batches: list[tuple[int, int]],
        update_fn: UpdateFn,
        scratch_dir: str,
    ) -> DataFrame:
        """Apply all batches in one shuffle. Each task buffers its rows, then deserializes one batch at a time, in order."""
        layout = self.layout
        n_cores = rows.sparkSession.sparkContext.defaultParallelism

        def serialize_trees(rules: pa.Table) -> pa.Table:
            pickled = pickle.dumps(vars(CompiledTrees.of(rules, layout)))
            compressed = pa.compress(pickled, "zstd", asbytes=True)
            return pa.table(
                {
                    "turn": rules["turn"][:1],
                    "trees": [compressed],
                    "size": [len(pickled)],
                }
            )

        def score_partition(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffered = []
            for batch in record_batches:
                if len(records := batch["row"].drop_null()):
                    buffered.append(
                        (
                            records,
                            records.field("totals")
                            .flatten()
                            .to_numpy()
                            .reshape(len(records), -1)
                            .copy(),
                        )
                    )
                for compressed, size in zip(
                    batch["trees"].drop_null(), batch["size"].drop_null(), strict=True
                ):
                    trees = CompiledTrees(
                        **pickle.loads(
                            pa.decompress(compressed.as_buffer(), size.as_py(), "zstd")
                        )
                    )
                    for records, totals in buffered:
                        for matrix in iter_dense_matrices(
                            records.field("features"), layout.size
                        ):
                            update_fn(trees, matrix, totals[: len(matrix)])
                            totals = totals[len(matrix) :]
            for records, totals in buffered:
                columns = dict(zip(records.type.names, records.flatten(), strict=True))
                totals_array = pa.FixedSizeListArray.from_arrays(
                    totals.ravel(), totals.shape[1]
                )
                yield pa.record_batch(
                    columns | {"totals": totals_array.cast(columns["totals"].type)}
                )

        staged_df = write_table(
            rows.select(F.struct("*").alias("row"), F.rand(0).alias("ticket")),
            f"{scratch_dir}/rows",
        )
        n_rows = staged_df.count()
        n_tasks = max(
            math.ceil(n_rows / ROWS_PER_TASK), min(n_cores, n_rows // 1000 + 1)
        )
        tree_to_batch = {
            tree: batch_id
            for batch_id, (first, last) in enumerate(batches)
            for tree in range(first, last + 1)
        }
        batch_id_col = F.lit(
            [tree_to_batch.get(tree, 0) for tree in range(max(tree_to_batch) + 1)]
        )[F.col("tree")]
        rules_df = self.nodes.select(
            *RULE_COLUMNS, batch_id_col.alias("turn")
        ).repartition(len(batches), "turn")
        serialized_df = rules_df.groupBy("turn").applyInArrow(
            serialize_trees, "turn int, trees binary, size bigint"
        )
        task_ids = F.explode(F.sequence(F.lit(0), F.lit(n_tasks - 1)))
        return (
            staged_df.select(
                "row", (F.col("ticket") * n_tasks).cast("int").alias("task")
            )
            .unionByName(
                write_table(serialized_df, f"{scratch_dir}/trees").withColumn(
                    "task", task_ids
                ),
                True,
            )
            .repartitionById(n_tasks, "task")
            .sortWithinPartitions(F.asc_nulls_first("turn"))
            .mapInArrow(score_partition, rows.schema.toNullable())
        )

    def _after_joins(
        self, rows: DataFrame, tree: int, update_fn: UpdateFn
    ) -> DataFrame:
        def update(matrix: np.ndarray, totals: np.ndarray, paths: pa.ListArray) -> None:
            update_fn(VisitedNodes.of(tree, paths), matrix, totals)

        # Nest the input columns in a struct to avoid name collisions with the tree traversal columns.
        nested_df = rows.select(
            "features", "totals", F.struct("*").dropFields("features").alias("row")
        )
        paths_df = with_decision_path(
            nested_df,
            F.col("features"),
            self.nodes.where(F.col("tree") == tree),
            self.layout,
        )
        row = F.col("row").withField(
            "totals", update_totals(update, self.layout.size, "path")
        )
        return paths_df.select("features", row.alias("row")).select("row.*", "features")

    def _share(self, first: int, last: int) -> Broadcast:
        rules_df = self.nodes.where(F.col("tree").between(first, last)).select(
            RULE_COLUMNS
        )
        return broadcast_with_code(
            self.nodes.sparkSession, CompiledTrees.of(rules_df.toArrow(), self.layout)
        )

    def _after(
        self, rows: DataFrame, trees: Broadcast, update_fn: UpdateFn
    ) -> DataFrame:
        updated_totals = update_totals(
            lambda matrix, totals: update_fn(trees.value, matrix, totals),
            self.layout.size,
        )
        return rows.withColumn("totals", updated_totals)

    def _mean_shares(self) -> Column:
        return F.transform(
            F.slice("totals", 1, N_CLASSES), lambda total: total / len(self.tree_sizes)
        )


def zeros(length: int) -> Column:
    return F.array_repeat(F.lit(0.0), length)


def _add_leaf_probabilities(
    trees: NodeArrays, matrix: np.ndarray, totals: np.ndarray
) -> None:
    trees.add_shares(trees.leaves(matrix), totals)


def _add_leaf_probabilities_and_votes(
    trees: NodeArrays, matrix: np.ndarray, totals: np.ndarray
) -> None:
    paths = trees.paths(matrix)
    probability_sums, votes, max_path = np.hsplit(totals, [N_CLASSES, 2 * N_CLASSES])
    trees.add_shares(paths[-1], probability_sums)
    np.add.at(
        votes,
        (np.arange(len(matrix))[:, None], trees.class_counts[paths[-1]].argmax(axis=2)),
        1,
    )
    np.maximum(
        max_path,
        (paths[1:] != paths[:-1]).sum(axis=0).max(axis=1, keepdims=True),
        out=max_path,
    )
