"""Candidate pair generation with an LSH forest of MinHash signatures (Bawa, Condie and Ganesan, 2005).

Each tree reads the signature from a different offset to give every node a *label*, and is represented as
the nodes sorted by label. A *region* is a set of nodes whose labels share a prefix, and a *root* is a
region at the minimum prefix length, equivalent to an LSH bucket. Nodes with a longer common prefix tend to
be more similar, so candidates are neighbours in sort order. The number of candidates grows linearly with
the number of nodes, no matter how many of them are similar.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notchwork.llm.arrays import changes, to_byte_buffer
from notchwork.llm.minhash import VALUE_BYTES
from notchwork.llm.scratch import store_coalesced

# Depths are in signature values. A region is split until it has at most REGION_SIZE nodes or reaches FULL_DEPTH.
ROOT_DEPTH = 5
FULL_DEPTH = 40
REGION_SIZE = 32
# Number of positions to search on either side of a node in a sorted tree for a neighbour from another group.
MAX_NEIGHBOUR_DISTANCE = 16


def signature_length(similarity: float, false_negative_rate: float) -> int:
    """Return the signature length at which sets this similar share no root with probability at most ``false_negative_rate``."""
    tree_miss_probability = 1 - similarity**ROOT_DEPTH
    n_trees = (
        math.ceil(math.log(false_negative_rate, tree_miss_probability))
        if tree_miss_probability > 0
        else 1
    )
    return max(n_trees * ROOT_DEPTH, FULL_DEPTH)


def build_forest(nodes: DataFrame, n_values: int) -> DataFrame:
    """Build the forest from ``node`` and ``signature``, with one row per node and tree, excluding singleton roots.

    Each row has ``label``, ``root`` and the node's ``centrality``: the total size of its roots, which is
    highest for the text that the rest of its group are variants of.
    """
    trees = F.explode(F.sequence(F.lit(0), F.lit(n_values // ROOT_DEPTH - 1)))
    start = F.col("tree") * ROOT_DEPTH * VALUE_BYTES + 1
    label = F.substring(
        F.concat("signature", "signature"), start, FULL_DEPTH * VALUE_BYTES
    )
    root = F.xxhash64("tree", F.substring("signature", start, ROOT_DEPTH * VALUE_BYTES))
    node_roots = nodes.withColumn("tree", trees).select(
        "node", "tree", root.alias("root")
    )
    node_stats = (
        node_roots.join(
            store_coalesced(node_roots.groupBy("root").count().where("count > 1")),
            "root",
        )
        .groupBy("node")
        .agg(F.collect_list("tree").alias("trees"), F.sum("count").alias("centrality"))
    )
    entries = node_stats.join(nodes, "node").withColumn("tree", F.explode("trees"))
    return store_coalesced(
        entries.select("node", "centrality", root.alias("root"), label.alias("label"))
    )


def find_candidate_pairs(forest: DataFrame) -> DataFrame:
    """Return up to three (``high``, ``low``) candidate pairs per node.

    Across all trees, each node is paired with the preceding neighbour with the longest common prefix, the most central
    node in its regions, and the most central node in its roots, which links all variants of one text. The trees are
    range-partitioned, so a skewed root is spread over many tasks.
    """
    return _select_best_candidates(forest, _find_neighbours)


def find_cross_group_pairs(entries: DataFrame, similarity: float) -> DataFrame:
    """Return up to three additional pairs per node, given forest entries with ``group``, ``size`` and ``parity``.

    Among neighbours from other groups within ``MAX_NEIGHBOUR_DISTANCE`` in any tree, each node is paired with those with
    the highest parity-based upper bound on Jaccard similarity. Neighbours whose bound is below ``similarity`` are pruned.
    """
    return _select_best_candidates(
        entries, lambda window: _find_cross_group_neighbours(window, similarity)
    )


def _select_best_candidates(
    entries: DataFrame, find_candidates: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> DataFrame:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        overlap = []
        for batch in batches:
            window = pa.concat_batches([*overlap, batch])
            overlap = [window[-REGION_SIZE:]]
            yield find_candidates(window)

    sorted_entries = entries.repartitionByRange(
        "root", "label", "node"
    ).sortWithinPartitions("root", "label", "node")
    candidates = sorted_entries.mapInArrow(
        scan_partition, "node long, kind long, merit long, other long"
    )
    best_per_kind = (
        F.max(F.when(F.col("kind") == kind, F.struct("merit", "other")))["other"]
        for kind in range(3)
    )
    return (
        candidates.groupBy("node")
        .agg(F.array_distinct(F.array(*best_per_kind)).alias("others"))
        .select("node", F.explode("others").alias("other"))
        .where("node != other")
        .select(
            F.greatest("node", "other").alias("high"),
            F.least("node", "other").alias("low"),
        )
    )


def _find_cross_group_neighbours(
    entries: pa.RecordBatch, similarity: float
) -> pa.RecordBatch:
    """Find each entry's cross-group neighbour with the highest similarity bound in a window of the sorted forest."""
    node, root, group, size = (
        entries[name].to_numpy() for name in ("node", "root", "group", "size")
    )
    parity = (
        entries["parity"].flatten().to_numpy().view(np.uint64).reshape(len(node), -1)
    )
    best_bound = np.zeros(len(node))
    best_neighbour = np.zeros_like(node)
    for offset in range(1, MAX_NEIGHBOUR_DISTANCE + 1):
        left = np.flatnonzero(
            (root[offset:] == root[:-offset]) & (group[offset:] != group[:-offset])
        )
        right = left + offset
        total_size = size[left] + size[right]
        hamming_distance = np.bitwise_count(parity[left] ^ parity[right]).sum(axis=1)
        upper_bound = (total_size - hamming_distance) / (total_size + hamming_distance)
        for src, dst in ((left, right), (right, left)):
            is_better = upper_bound > best_bound[src]
            best_bound[src[is_better]], best_neighbour[src[is_better]] = (
                upper_bound[is_better],
                node[dst[is_better]],
            )
    candidates = {
        "node": node,
        "kind": root % 3,
        "merit": (best_bound * 2**32).astype(np.int64),
        "other": best_neighbour,
    }
    return pa.record_batch(candidates).filter(best_bound >= similarity)


def _find_neighbours(entries: pa.RecordBatch) -> pa.RecordBatch:
    """Find each entry's three kinds of candidate in a window of the sorted forest, with their scores in ``merit``."""
    node, centrality, root = (
        entries[name].to_numpy() for name in ("node", "centrality", "root")
    )
    labels = (
        to_byte_buffer(entries["label"])[0]
        .view(f"<u{VALUE_BYTES}")
        .reshape(len(node), FULL_DEPTH)
    )
    common_prefix_length = np.logical_and.accumulate(
        labels == np.roll(labels, 1, axis=0), axis=1
    ).sum(axis=1)
    is_root_start = changes(root)

    is_region_start = is_root_start.copy()
    for depth in range(ROOT_DEPTH + 1, FULL_DEPTH + 1):
        region_ids = np.cumsum(is_region_start)
        is_region_start |= (np.bincount(region_ids)[region_ids] > REGION_SIZE) & (
            common_prefix_length < depth
        )

    def find_most_central(is_segment_start: np.ndarray) -> np.ndarray:
        segment_ids = np.cumsum(is_segment_start) - 1
        return np.lexsort([-node, -centrality, segment_ids])[is_segment_start][
            segment_ids
        ]

    region_centres = find_most_central(is_region_start)
    root_centres = find_most_central(is_root_start)
    candidates = {
        "node": np.tile(node, 3),
        "kind": np.repeat(np.arange(3), len(node)),
        "merit": np.concatenate(
            [
                np.where(is_root_start, 0, common_prefix_length),
                centrality[region_centres],
                centrality[root_centres],
            ]
        ),
        "other": np.concatenate(
            [np.roll(node, 1), node[region_centres], node[root_centres]]
        ),
    }
    return pa.record_batch(candidates).filter(candidates["merit"] > 0)
