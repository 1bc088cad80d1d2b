"""Train a tree that may not fit in one process's memory by growing it in size-limited branches.

A branch with too many rows is grown only to a safe depth, then pruned to the splits of nodes that still have too
many rows. Its rows are written out partitioned by leaf, and each leaf that can be split further becomes a branch
that reads only its own partition. A split depends only on its node's rows, so the merged branches form a regular tree.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notchwork.models.layout import FeatureLayout
from notchwork.models.rule_table import RuleTable
from notchwork.models.tree_walk import with_decision_path
from notchwork.models.trees import NODE_SCHEMA
from notchwork.session import run_concurrently
from notchwork.sources.folders import materialize, scratch_folder, write_table

MAX_CONCURRENT_BRANCHES = 4

# Takes rows, a maximum depth and the branch's root node ID. Returns the rules of one tree (ID 0) fit on all the rows.
GrowFn = Callable[[DataFrame, int, int], DataFrame]


class _Branch(NamedTuple):
    rows: DataFrame
    top: int
    n_rows: int
    parent_rows: int

    @property
    def depth(self) -> int:
        return self.top.bit_length() - 1


def grow_in_stages(
    sample_df: DataFrame,
    grow_fn: GrowFn,
    layout: FeatureLayout,
    max_depth: int,
    max_nodes: int,
) -> DataFrame:
    """Fit one tree on a sample of sparse vectors and return its rules, growing at most ``max_nodes`` at a time.

    MLlib prunes the splits under a node if all its leaves predict the same class. If that holds for a large branch
    down to the safe depth, there is no split to continue from and the branch remains a leaf.
    """
    spark = sample_df.sparkSession
    nodes_per_branch = max_nodes // MAX_CONCURRENT_BRANCHES
    safe_rows = nodes_per_branch // 2
    safe_depth = nodes_per_branch.bit_length() - 2

    def grow_branch(branch: _Branch, scratch_dir: str) -> list[_Branch]:
        """Write the branch's rules and return the child branches to grow in the next stage."""
        remaining_depth = max_depth - branch.depth
        rules_path = f"{scratch_dir}/rules/{branch.top}"
        if branch.n_rows <= safe_rows or remaining_depth <= safe_depth:
            _renumber_subtree(
                grow_fn(branch.rows, remaining_depth, branch.top), branch
            ).write.parquet(rules_path)
            return []

        subtree = RuleTable(grow_fn(branch.rows, safe_depth, branch.top), layout)
        pruned_df = subtree.cut_back(1, safe_depth, safe_rows + 1).nodes
        is_impure = F.array_max("class_counts") < F.col("n_rows")
        is_frontier = F.isnull("feature") & is_impure & (F.col("depth") > 0)
        _renumber_subtree(pruned_df.where(~is_frontier), branch).write.parquet(
            rules_path
        )

        vector = F.unwrap_udt("features")
        sparse_features = F.struct(
            vector["indices"].alias("indexes"), vector["values"].alias("values")
        )
        routed_df = with_decision_path(
            branch.rows, sparse_features, pruned_df, layout
        ).select(*branch.rows.columns, "leaf")
        partitioned_df = write_table(
            routed_df.hint("rebalance", "leaf"),
            f"{scratch_dir}/rows/{branch.top}",
            ["leaf"],
        )
        # Safe to collect: the frontier is smaller than the subtree that was just grown.
        frontier = _renumber_subtree(
            pruned_df.where(is_frontier).withColumn("leaf", F.col("node")), branch
        ).collect()
        return [
            _Branch(
                partitioned_df.where(F.col("leaf") == row.leaf).drop("leaf"),
                row.node,
                row.n_rows,
                row.parent_rows,
            )
            for row in frontier
        ]

    with scratch_folder(spark) as scratch_dir:
        staged_df = write_table(sample_df, f"{scratch_dir}/sample")
        n_rows = staged_df.count()
        branches = [_Branch(staged_df, 1, n_rows, n_rows)]
        while branches:
            tasks = (partial(grow_branch, branch, scratch_dir) for branch in branches)
            branches = list(
                chain.from_iterable(
                    run_concurrently(spark, *tasks, at_once=MAX_CONCURRENT_BRANCHES)
                )
            )
        return materialize(
            spark.read.schema(NODE_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(f"{scratch_dir}/rules")
        )


def _renumber_subtree(rules_df: DataFrame, branch: _Branch) -> DataFrame:
    """Convert subtree-relative node IDs, depths and parent row counts to their values in the full tree."""
    depth = F.col("depth")
    root_offset = F.lit(branch.top - 1).cast("bigint")
    return rules_df.withColumns(
        {
            "node": F.col("node") + F.call_function("shiftleft", root_offset, depth),
            "depth": depth + branch.depth,
            "parent_rows": F.when(depth == 0, branch.parent_rows).otherwise(
                F.col("parent_rows")
            ),
        }
    )
