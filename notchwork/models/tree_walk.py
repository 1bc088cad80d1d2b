"""Join-based traversal of arbitrarily large decision trees, without loading a whole tree into one process.

The tree is split into blocks of eight levels. Each row is joined to the block rooted at its current node and then
traverses that block, so a tree of depth 30 takes four joins, of which the last two require a shuffle.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notchwork.models.layout import MISSING_SENTINEL, FeatureLayout
from notchwork.operators.joins import lookup_join

LEVELS_PER_JOIN = 8
# Broadcast the top levels (at most 65,535 nodes). Many rows share each node there, so a shuffle would be skewed.
BROADCAST_LEVELS = 16

_PATH = "array<struct<feature: int, n_rows: bigint, class_counts: array<bigint>>>"


def with_decision_path(
    rows: DataFrame, features: Column, tree: DataFrame, layout: FeatureLayout
) -> DataFrame:
    """Traverse one tree's rules with each row's sparse ``features``, adding the ``leaf`` and decision ``path``.

    The path lists each node's ``feature`` index (-1 for the leaf), ``n_rows`` and ``class_counts``, root first.
    The job fails if a row reaches a missing node or a feature that is not in the layout.
    """
    state_df = rows.withColumn(
        "_walk", _walk(F.lit(1).cast("bigint"), F.array().cast(_PATH))
    )
    for top in range(0, tree.agg(F.max("depth")).first()[0] + 1, LEVELS_PER_JOIN):
        blocks_df = _blocks(tree, top, layout)
        keyed_df = state_df.withColumn("_top", F.col("_walk.node"))
        if top + LEVELS_PER_JOIN <= BROADCAST_LEVELS:
            joined_df = keyed_df.join(F.broadcast(blocks_df), "_top", "left")
        else:
            joined_df = lookup_join(keyed_df, blocks_df, "_top")
        levels = F.array_repeat(F.lit(0), LEVELS_PER_JOIN)
        next_state = F.aggregate(
            levels, F.col("_walk"), lambda state, _: _descend_one_level(state, features)
        )
        state_df = joined_df.withColumn("_walk", next_state).drop("_top", "_block")

    invalid_tree_error = F.raise_error(
        "The rules lack nodes, or name features that the model does not have"
    )
    final_state = F.when(F.col("_walk.node") < 0, F.col("_walk")).otherwise(
        invalid_tree_error
    )
    return state_df.withColumns(
        {"leaf": -final_state["node"], "path": final_state["path"]}
    ).drop("_walk")


def _walk(node: Column, path: Column) -> Column:
    """Build the traversal state. Finished rows store the negated leaf id, which matches no block and avoids skew."""
    return F.struct(node.alias("node"), path.alias("path"))


def _blocks(tree: DataFrame, top: int, layout: FeatureLayout) -> DataFrame:
    """For each node at depth ``top``, build a map of the rules (at most 255) in the block rooted at that node."""
    feature_names = F.from_json(F.lit(json.dumps(layout.names)), "array<string>")
    feature_index = (
        F.nullif(F.array_position(feature_names, F.col("feature")), F.lit(0)) - 1
    )
    feature = (
        F.when(F.isnull("feature"), -1)
        .otherwise(feature_index)
        .cast("int")
        .alias("feature")
    )
    rule = F.struct(feature, "threshold", "null_left", "n_rows", "class_counts")
    return (
        tree.where(F.col("depth").between(top, top + LEVELS_PER_JOIN - 1))
        .groupBy(
            F.call_function("shiftright", F.col("node"), F.col("depth") - top).alias(
                "_top"
            )
        )
        .agg(F.map_from_entries(F.collect_list(F.struct("node", rule))).alias("_block"))
    )


def _descend_one_level(state: Column, features: Column) -> Column:
    node = state["node"]
    rule = F.try_element_at("_block", node)
    value_index = F.array_position(features["indexes"], rule["feature"]).cast("int") - 1
    value = F.coalesce(F.get(features["values"], value_index), F.lit(0.0))
    goes_left = F.when(value == MISSING_SENTINEL, rule["null_left"]).otherwise(
        value <= rule["threshold"]
    )
    next_node = F.when(rule["feature"] < 0, -node).when(
        rule["feature"] >= 0, 2 * node + (~goes_left).cast("int")
    )
    path_entry = F.struct(
        *(rule[name].alias(name) for name in ("feature", "n_rows", "class_counts"))
    )
    return F.when(rule.isNull(), state).otherwise(
        _walk(next_node, F.concat(state["path"], F.array(path_entry)))
    )
