"""In-memory decision tree operations within a task: converting fitted trees to rules and traversing them.

Node 1 is the root, and node ``k`` is either a leaf or has children ``2k`` and ``2k + 1``. A row goes to ``2k`` if its
feature value is at most the node's ``threshold``, or if the value is missing and ``null_left`` is set.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from notchwork.models.layout import MAX_FEATURE_VALUE, MISSING_SENTINEL, FeatureLayout

RULE_COLUMNS = [
    "tree",
    "node",
    "depth",
    "feature",
    "threshold",
    "null_left",
    "n_rows",
    "class_counts",
]
NODE_SCHEMA = (
    "tree int, node bigint, depth int, feature string, threshold double, null_left boolean, n_rows bigint, "
    "class_counts array<bigint>, parent_rows bigint, decrease double"
)


def to_rules(mllib_nodes: pa.Table, layout: FeatureLayout) -> pa.Table:
    """Convert one tree's MLlib nodes, which reference ``left`` and ``right`` children by ``id``, to ``NODE_SCHEMA``.

    MLlib does not support missing values, so they are encoded as a sentinel below all other values and as indicator
    columns appended to the features. A split on either that isolates the missing values becomes a rule that sends
    non-missing values left and missing values right.
    """
    mllib_nodes = mllib_nodes.sort_by("id")
    feature_index, threshold, left, right, n_rows = (
        mllib_nodes[name].to_numpy()
        for name in ("feature", "threshold", "left", "right", "n_rows")
    )
    is_leaf = left < 0
    is_sentinel_split = threshold < -MAX_FEATURE_VALUE
    is_missing_split = is_sentinel_split | (feature_index >= layout.size)
    left, right = np.where(is_sentinel_split, right, left), np.where(
        is_sentinel_split, left, right
    )

    node = np.ones(len(mllib_nodes), np.int64)
    depth = np.zeros(len(mllib_nodes), np.int32)
    parent_rows = n_rows.copy()
    level = np.zeros(1, np.intp)
    while len(parents := level[~is_leaf[level]]):
        level = np.concatenate([left[parents], right[parents]])
        node[level] = np.concatenate([2 * node[parents], 2 * node[parents] + 1])
        depth[level], parent_rows[level] = depth[parents[0]] + 1, np.tile(
            n_rows[parents], 2
        )

    feature_names = pa.array(layout.names + layout.numeric, pa.string())
    return pa.table(
        {
            "tree": mllib_nodes["tree"],
            "node": node,
            "depth": depth,
            "feature": feature_names.take(pa.array(feature_index, mask=is_leaf)),
            "threshold": pa.array(
                np.where(is_missing_split, np.inf, threshold), mask=is_leaf
            ),
            "null_left": pa.array(~is_missing_split, mask=is_leaf),
            "n_rows": n_rows,
            "class_counts": mllib_nodes["class_counts"],
            "parent_rows": parent_rows,
            "decrease": pa.array(mllib_nodes["decrease"].to_numpy(), mask=is_leaf),
        }
    )


@dataclass(frozen=True)
class NodeArrays(ABC):
    """Tree nodes stored as parallel arrays.

    ``numbers`` holds the tree ids in ascending order. The other arrays are indexed by node; a leaf's ``feature`` is -1.
    """

    numbers: np.ndarray
    feature: np.ndarray
    n_rows: np.ndarray
    class_counts: np.ndarray

    @abstractmethod
    def paths(self, matrix: np.ndarray) -> np.ndarray:
        """Return node indices by depth, feature row and tree. Shorter paths are padded by repeating the leaf."""

    def leaves(self, matrix: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row and tree."""
        return self.paths(matrix)[-1]

    def ends_within(
        self, paths: np.ndarray, limits: list[tuple[int, int, int]]
    ) -> Iterator[np.ndarray]:
        """Yield the terminal nodes of ``paths`` after pruning to each ``(n_trees, max_depth, min_split)`` limit."""
        size_cap = max(min_split for *_, min_split in limits)
        n_levels = len(paths)
        node_sizes = (
            np.minimum(self.n_rows, size_cap)
            .astype(np.min_scalar_type(size_cap))
            .take(paths[:-1])
        )
        offsets = np.arange(paths[0].size).reshape(paths[0].shape)
        for n_trees, max_depth, min_split in limits:
            tree_slice = slice(np.searchsorted(self.numbers, n_trees))
            n_steps = (
                node_sizes[: max_depth if tree_slice.stop else 0] >= min_split
            ).sum(0, np.min_scalar_type(n_levels))
            yield paths.take(
                n_steps[:, tree_slice].astype(np.intp) * offsets.size
                + offsets[:, tree_slice]
            )

    def add_shares(self, terminal_nodes: np.ndarray, totals: np.ndarray) -> None:
        """Add the class probabilities of each row's terminal nodes to ``totals`` in place.

        Trees are accumulated one at a time so that the sums do not depend on how the trees are batched.
        """
        for nodes in terminal_nodes.T:
            probabilities = self.class_counts.take(nodes, axis=0).astype(float)
            probabilities /= self.n_rows.take(nodes).astype(float)[:, None]
            totals += probabilities


@dataclass(frozen=True)
class CompiledTrees(NodeArrays):
    """Complete trees compiled for vectorized traversal with one comparison per level.

    A row moves to node ``right - 1`` if its value in ``column`` is at most ``threshold``, and to ``right`` otherwise.
    Comparisons with NaN are always false, so a leaf has a NaN threshold and points to itself through ``right``.
    Likewise, a node that sends missing values right reads one of the ``copied`` features, where they are NaN.
    """

    roots: np.ndarray
    copied: np.ndarray
    column: np.ndarray
    threshold: np.ndarray
    right: np.ndarray

    @classmethod
    def of(cls, rules: pa.Table, layout: FeatureLayout) -> CompiledTrees:
        rules = rules.sort_by([("tree", "ascending"), ("node", "ascending")])
        feature = (
            pc.index_in(rules["feature"], pa.array(layout.names, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        node = rules["node"].to_numpy()
        is_internal = feature >= 0
        is_root = node == 1
        if not np.array_equal(
            node[~is_root], (2 * node[is_internal, None] + [0, 1]).ravel()
        ):
            raise ValueError(
                "The rules lack nodes, repeat some, or name features that the model does not have"
            )
        counts = (
            pc.list_flatten(rules["class_counts"]).to_numpy().reshape(len(rules), -1)
        )
        null_right = is_internal & ~rules["null_left"].fill_null(False).to_numpy()
        copied = np.unique(feature[null_right])
        threshold = rules["threshold"].fill_null(0).to_numpy()
        return cls(
            numbers=rules["tree"].to_numpy()[is_root],
            roots=np.flatnonzero(is_root),
            feature=feature,
            copied=copied,
            column=np.where(
                null_right,
                layout.size + np.searchsorted(copied, feature),
                feature * is_internal,
            ),
            threshold=np.where(
                is_internal, np.maximum(threshold, MISSING_SENTINEL), np.nan
            ),
            # In (tree, node) order, a node's children follow all roots so far and the children of all earlier nodes.
            right=np.where(
                is_internal,
                np.cumsum(is_root) + 2 * np.cumsum(is_internal) - 1,
                np.arange(len(node)),
            ),
            n_rows=rules["n_rows"].to_numpy(),
            class_counts=counts.astype(np.min_scalar_type(counts.max())),
        )

    def paths(self, matrix: np.ndarray) -> np.ndarray:
        return np.stack(list(self._levels(matrix))).transpose(0, 2, 1).copy()

    def leaves(self, matrix: np.ndarray) -> np.ndarray:
        return deque(self._levels(matrix), maxlen=1)[0].T

    def _levels(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the node indices at each depth, shaped (tree, row) for cache locality within each tree."""
        yield (
            nodes := self.roots.repeat(len(matrix)).reshape(
                len(self.roots), len(matrix)
            )
        )
        if not matrix.size:
            return
        copies = matrix[:, self.copied]
        values = (
            np.hstack([matrix, np.where(copies == MISSING_SENTINEL, np.nan, copies)])
            if copies.size
            else matrix
        )
        row_offsets = np.arange(len(values)) * values.shape[1]
        while True:
            flat_indices = self.column.take(nodes, mode="clip")
            flat_indices += row_offsets
            next_nodes = self.right.take(nodes, mode="clip")
            next_nodes -= values.take(flat_indices, mode="clip") <= self.threshold.take(
                nodes, mode="clip"
            )
            if np.array_equal(next_nodes, nodes):
                return
            yield (nodes := next_nodes)


@dataclass(frozen=True)
class VisitedNodes(NodeArrays):
    """Precomputed decision paths through one tree, flattened. ``borders`` holds the offsets of each row's path."""

    borders: np.ndarray

    @classmethod
    def of(cls, tree_id: int, paths: pa.ListArray) -> VisitedNodes:
        feature, n_rows, counts = paths.flatten().flatten()
        return cls(
            numbers=np.array([tree_id]),
            feature=feature.to_numpy(),
            n_rows=n_rows.to_numpy(),
            class_counts=counts.flatten().to_numpy().reshape(len(counts), -1),
            borders=np.append(0, np.cumsum(paths.value_lengths().to_numpy())),
        )

    def paths(self, matrix: np.ndarray) -> np.ndarray:
        depths = np.arange(np.diff(self.borders).max())[:, None]
        return np.minimum(self.borders[:-1] + depths, self.borders[1:] - 1)[:, :, None]
