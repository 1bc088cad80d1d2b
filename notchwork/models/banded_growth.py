"""Distributed random forest training. Rows are binned once, to one byte per feature, and split into size-capped bands.

Each pass over the bands adds one level to many trees: tasks compute partial counts, a shuffle merges them per tree,
and only the best splits are collected. Deep trees have too many nodes for this, so once one of their nodes fits in a
band, its rows are shuffled to a single task that grows the remaining subtree. Both strategies produce the same tree.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notchwork.models.arrays import iter_dense_matrices
from notchwork.models.example_blocks import (
    as_rows,
    materialize_blocks,
    sample_examples,
    unpack_blocks,
)
from notchwork.models.gini import (
    Band,
    Counts,
    TreeGrower,
    TreeLevel,
    Splits,
    RoutingStep,
    compute_bin_thresholds,
)
from notchwork.models.layout import FeatureLayout
from notchwork.models.rule_table import N_CLASSES, RuleTable
from notchwork.models.trees import NODE_SCHEMA
from notchwork.session import broadcast_with_code, cached
from notchwork.sources.folders import (
    create_local_df,
    scratch_folder,
    temporary_folder_path,
    write_table,
)

# Approximate size limits for a band. Each task holds one band in memory.
BAND_BYTES = 384 * 2**20
BAND_ROWS = 2**19
# As in MLlib, bin thresholds are quantiles of a sample of this size. The trees still train on all rows.
QUANTILE_ROWS = 10_000
# Trees up to this depth are grown entirely level by level. These two limits cap the nodes collected to the driver.
SHALLOW_DEPTH = 10
TREES_PER_PASS = 100

_BLOCK_ROWS = 1024
_VERSIONED_NODES = f"{NODE_SCHEMA}, first bigint, last bigint"


@dataclass
class _PartialTree:
    """A partially grown tree: the routing ``steps`` to the next ``level`` to split, and ``branches`` deferred to tasks.

    ``branches`` maps the ID of each subtree's root to that node's ``TreeLevel`` entry.
    """

    level: TreeLevel
    steps: list[RoutingStep] = field(default_factory=list)
    branches: dict[int, list[int]] = field(default_factory=dict)


@dataclass(frozen=True)
class BandedDataset:
    """Binned training data. Each partition of ``tiles`` holds one band and handles one subset (``share``) of trees."""

    examples: DataFrame
    tiles: DataFrame
    n_bands: int
    n_shares: int
    band_rows: int
    grower: TreeGrower

    def grow(self, n_trees: int, max_depth: int, min_leaf: int, seed: int) -> RuleTable:
        return self.grow_versions(n_trees, max_depth, [min_leaf], seed)[min_leaf]

    def grow_versions(
        self, n_trees: int, max_depth: int, min_leaves: Iterable[int], seed: int
    ) -> dict[int, RuleTable]:
        """Train one forest per minimum leaf size. Nodes shared between forests are computed and stored once."""
        spark, min_leaves = self.tiles.sparkSession, tuple(sorted(set(min_leaves)))
        if not (n_trees >= 1 and 0 <= max_depth <= 30 and min_leaves[0] >= 1):
            raise ValueError(
                "A forest needs at least one tree, a depth from 0 to 30 and leaves of at least one row"
            )
        grower = replace(
            self.grower, max_depth=max_depth, min_leaves=min_leaves, seed=seed
        )
        folder = temporary_folder_path(spark)
        if self.n_bands == 1:
            self._grow_in_tasks(grower, range(n_trees)).write.parquet(folder)
        else:
            for start in range(0, n_trees, TREES_PER_PASS):
                for rules in self._grow_in_passes(
                    grower, range(n_trees)[start : start + TREES_PER_PASS]
                ):
                    rules.write.mode("append").parquet(folder)
        nodes = spark.read.schema(_VERSIONED_NODES).parquet(folder)
        if empty_trees := set(range(n_trees)) - {
            tree for (tree,) in nodes.where("node = 1").select("tree").collect()
        }:
            nodes = nodes.union(
                self._leaves_of_all_rows(empty_trees).select(
                    "*", F.lit(0), F.lit(len(min_leaves) - 1)
                )
            )
        return {
            min_leaf: RuleTable(
                nodes.where(f"{version} BETWEEN first AND last").drop("first", "last"),
                grower.layout,
            )
            for version, min_leaf in enumerate(min_leaves)
        }

    def _grow_in_tasks(self, grower: TreeGrower, trees: range) -> DataFrame:
        n_shares = self.n_shares

        def grow_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tree, band in _iter_assigned_trees(
                batches, grower, list(trees), n_shares
            ):
                for rules in grower.grow(tree, grower.root, band):
                    yield from rules.to_batches()

        return self.tiles.mapInArrow(grow_trees, _VERSIONED_NODES)

    def _grow_in_passes(self, grower: TreeGrower, trees: range) -> Iterator[DataFrame]:
        spark = self.tiles.sparkSession
        max_branch_rows = self.band_rows if grower.max_depth > SHALLOW_DEPTH else 0
        partial_trees = {tree: _PartialTree(grower.root) for tree in trees}
        rules = []
        active_trees = partial_trees
        while active_trees:
            splits_by_tree = self._pass(grower, active_trees)
            for tree, splits in splits_by_tree.items():
                partial = partial_trees[tree]
                new_rules, step, partial.level, branches = grower.descend(
                    tree, partial.level, splits, max_branch_rows
                )
                rules.append(new_rules)
                partial.steps.append(step)
                branch_roots = np.column_stack(branches).tolist()
                partial.branches.update(
                    zip(grower.names_of(branches).tolist(), branch_roots, strict=True)
                )
            active_trees = {
                tree: partial_trees[tree]
                for tree in splits_by_tree
                if len(partial_trees[tree].level.node)
            }
        yield spark.createDataFrame(
            pa.concat_tables(rules).combine_chunks() if rules else [], _VERSIONED_NODES
        )
        if unfinished := {
            tree: partial for tree, partial in partial_trees.items() if partial.branches
        }:
            yield self._grow_branches(grower, unfinished)

    def _pass(
        self, grower: TreeGrower, partial_trees: dict[int, _PartialTree]
    ) -> dict[int, Splits]:
        spark = self.tiles.sparkSession
        n_shares = self.n_shares
        broadcast_trees = broadcast_with_code(spark, partial_trees)

        def compute_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tree, band in _iter_assigned_trees(
                batches, grower, sorted(broadcast_trees.value), n_shares
            ):
                partial = broadcast_trees.value[tree]
                counts = grower.count_after(tree, partial.steps, partial.level, band)
                if len(counts.cells):
                    yield pa.record_batch({"tree": [tree], "counts": [counts.packed()]})

        def find_splits(group: pa.Table) -> pa.Table:
            tree, merged = group["tree"][0].as_py(), []
            for start in range(0, len(group), 8):
                merged = [
                    Counts.merged(
                        [
                            *merged,
                            *map(
                                Counts.of,
                                group["counts"][start : start + 8].to_pylist(),
                            ),
                        ]
                    )
                ]
            splits = grower.best_splits(
                tree, broadcast_trees.value[tree].level, *merged
            )
            return pa.table({"tree": [tree], "splits": [pickle.dumps(tuple(splits))]})

        n_tasks = min(
            len(partial_trees), max(spark.sparkContext.defaultParallelism, self.n_bands)
        )
        counts_df = self.tiles.mapInArrow(
            compute_counts, "tree bigint, counts binary"
        ).repartition(n_tasks, "tree")
        split_rows = (
            counts_df.groupBy("tree")
            .applyInArrow(find_splits, "tree bigint, splits binary")
            .collect()
        )
        broadcast_trees.destroy()
        return {tree: Splits(*pickle.loads(splits)) for tree, splits in split_rows}

    def _grow_branches(
        self, grower: TreeGrower, partial_trees: dict[int, _PartialTree]
    ) -> DataFrame:
        n_shares = self.n_shares

        def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tree, band in _iter_assigned_trees(
                batches, grower, sorted(partial_trees), n_shares
            ):
                sample = grower.draw(tree, band.places)
                for step in partial_trees[tree].steps:
                    sample = step.take(band, sample.remaining())
                    for branch_root in step.leads_to[step.leads_to < -1]:
                        rows = sample.rows[sample.at == branch_root]
                        for start in range(0, len(rows), _BLOCK_ROWS):
                            block = band.packed(rows[start : start + _BLOCK_ROWS])
                            yield pa.record_batch(
                                {
                                    "tree": [tree],
                                    "top": [-branch_root],
                                    "block": [block],
                                }
                            )

        def grow_branch(blocks: pa.Table) -> pa.Table:
            tree = blocks["tree"][0].as_py()
            branch_root = blocks["top"][0].as_py()
            band = Band.of(blocks["block"].to_pylist())
            return pa.concat_tables(
                grower.grow(
                    tree,
                    TreeLevel.top(*partial_trees[tree].branches[branch_root]),
                    band,
                )
            )

        routed_df = self.tiles.mapInArrow(
            route_rows, "tree bigint, top bigint, block binary"
        )
        partitioned_df = routed_df.repartition(
            math.ceil(len(partial_trees) * self.n_bands / 4), "tree", "top"
        )
        return partitioned_df.groupBy("tree", "top").applyInArrow(
            grow_branch, _VERSIONED_NODES
        )

    def _leaves_of_all_rows(self, trees: set[int]) -> DataFrame:
        """Build a single leaf over all rows for each tree with an empty sample, possible with very few distinct rows."""
        class_sizes = dict(self.examples.groupBy("notch").count().collect())
        n_rows = sum(class_sizes.values())
        counts = [class_sizes.get(notch, 0) for notch in range(N_CLASSES)]
        leaves = [
            (tree, 1, 0, None, None, None, n_rows, counts, n_rows, None)
            for tree in trees
        ]
        return create_local_df(self.tiles.sparkSession, leaves, NODE_SCHEMA)


@contextmanager
def in_bands(
    examples: DataFrame, layout: FeatureLayout, n_rows: int
) -> Iterator[BandedDataset]:
    """Bin and cache the examples for reuse across forests, replicating bands when there are too few for the cores."""
    spark = examples.sparkSession
    stored = materialize_blocks(examples)
    examples = as_rows(examples)
    sample = (
        sample_examples(stored, QUANTILE_ROWS, n_rows)
        .dropDuplicates(["place"])
        .select("features")
        .toArrow()
    )
    if len(sample) < min(n_rows, QUANTILE_ROWS) // 2:
        # Rows with the same ``place`` are sampled together, so heavily duplicated data can yield too small a sample.
        sample = (
            examples.dropDuplicates(["place"])
            .orderBy("place")
            .limit(QUANTILE_ROWS)
            .select("features")
            .toArrow()
        )
    matrix = np.vstack(
        list(iter_dense_matrices(sample["features"].combine_chunks(), layout.size))
    )
    grower = TreeGrower(
        layout,
        compute_bin_thresholds(matrix, layout),
        max_depth=0,
        min_leaves=(1,),
        seed=0,
    )

    band_rows = min(BAND_ROWS, BAND_BYTES // grower.width)
    n_cores = spark.sparkContext.defaultParallelism
    n_bands = math.ceil(n_rows / band_rows)
    block_rows = min(_BLOCK_ROWS, math.ceil(band_rows / 64))
    n_shares = n_cores if n_bands == 1 else math.ceil(2 * n_cores / n_bands)

    def bin_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in unpack_blocks(batches):
            for rows in (
                batch.slice(start, block_rows)
                for start in range(0, len(batch), block_rows)
            ):
                places = rows["place"].to_numpy()
                notches = rows["notch"].to_numpy().astype(np.uint8)
                block = grower.band(
                    places, notches, grower.to_bins(rows["features"])
                ).packed()
                yield pa.record_batch({"block": [block]})

    with scratch_folder(spark) as folder:
        # Assign blocks to bands round-robin, starting from a per-partition offset.
        slot = F.monotonically_increasing_id() + F.hash(F.spark_partition_id())
        blocks = stored.mapInArrow(bin_rows, "block binary").withColumn(
            "band", F.pmod(slot, F.lit(n_bands)).cast("int")
        )
        replicas = write_table(blocks, folder).withColumn(
            "share", F.explode(F.sequence(F.lit(0), F.lit(n_shares - 1)))
        )
        with cached(
            replicas.repartitionById(
                n_bands * n_shares, F.col("band") * n_shares + F.col("share")
            )
        ) as tiles:
            yield BandedDataset(examples, tiles, n_bands, n_shares, band_rows, grower)


def _iter_assigned_trees(
    batches: Iterator[pa.RecordBatch],
    grower: TreeGrower,
    trees: list[int],
    n_shares: int,
) -> Iterator[tuple[int, Band]]:
    """Yield ``(tree, band)`` for each tree assigned to this partition."""
    batches = [batch for batch in batches if len(batch)]
    if batches and (
        assigned_trees := trees[batches[0]["share"][0].as_py() :: n_shares]
    ):
        band = Band.of(block.as_py() for batch in batches for block in batch["block"])
        yield from ((tree, band) for tree in assigned_trees)
