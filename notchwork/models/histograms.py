"""NumPy kernels for histogram-based gradient boosting: per-tile histograms, merging and split finding.

A tile is a block of rows and features. Gradients are stored as fixed-point integers, so their sums are exact and
the model does not depend on how the examples are partitioned into tiles or in which order histograms are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Shrinks the values and gains of nodes with few rows.
L2_PENALTY = 1.0
# A rare class has a tiny Hessian, so an unclipped Newton step would overshoot.
MAX_STEP = 8.0
FIXED_POINT_UNIT = 2**-20
# Wide tree levels are split into histograms of this many nodes to bound the histogram size.
NODES_PER_HISTOGRAM = 64

# A gradient is at most 2**20 fixed-point units, so these limits keep the sum of a block of items within int32.
_ROWS_PER_ITEM, _ITEMS_PER_BLOCK = 64, 16
_BLOCKS_PER_BATCH = 2**11


class SplitCandidates:
    """Candidate split thresholds for each feature, indexed consecutively across all features."""

    def __init__(self, thresholds: list[list[float]]):
        sizes = np.array([len(feature_thresholds) for feature_thresholds in thresholds])
        self.thresholds = list(map(np.array, thresholds))
        self.start = np.cumsum(sizes) - sizes
        self.feature = np.repeat(np.arange(len(sizes)), sizes)

    def to_bins(self, matrix: np.ndarray) -> np.ndarray:
        """Map each value to its bin index: the number of its feature's thresholds below it."""
        return np.column_stack(
            list(map(np.searchsorted, self.thresholds, matrix.T))
        ).astype(np.uint8)


class BinnedFeatures(NamedTuple):
    """Bin indexes for a set of rows: numeric features in ``figures``, followed by text features in ``texts``.

    A company's rows share one text vector, so consecutive rows with identical text bins are deduplicated.
    ``text_of`` maps each row to its index in ``texts``.
    """

    figures: np.ndarray
    text_of: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray, n_terms: int = 0) -> BinnedFeatures:
        numeric_bins, text_bins = np.hsplit(matrix, [matrix.shape[1] - n_terms])
        is_new = np.append(True, (text_bins[1:] != text_bins[:-1]).any(axis=1))
        return cls(
            np.ascontiguousarray(numeric_bins), np.cumsum(is_new) - 1, text_bins[is_new]
        )

    @classmethod
    def stacked(cls, parts: list[BinnedFeatures]) -> BinnedFeatures:
        numeric_bins, text_ids, text_bins = zip(*parts, strict=True)
        shifted_ids = map(np.add, text_ids, np.cumsum([0, *map(len, text_bins)]))
        return cls(
            np.vstack(numeric_bins),
            np.concatenate(list(shifted_ids)),
            np.vstack(text_bins),
        )

    @property
    def n_features(self) -> int:
        return self.figures.shape[1] + self.texts.shape[1]

    def of_rows(self, rows: slice) -> BinnedFeatures:
        return BinnedFeatures(self.figures[rows], self.text_of[rows], self.texts)


class Splits(NamedTuple):
    """The best split candidate (``cut``) and its gain for each node, sorted by node."""

    node: np.ndarray
    cut: np.ndarray
    gain: np.ndarray

    @classmethod
    def best_of(cls, proposals: list[tuple]) -> Splits:
        """Select the proposed split with the highest gain per node, breaking ties by lowest candidate index."""
        node, candidate, gain = (
            map(np.concatenate, zip(*proposals, strict=True))
            if proposals
            else np.zeros((3, 0), int)
        )
        order = np.lexsort((candidate, -gain, node))
        best = order[_run_starts(node[order])]
        return cls(node[best], candidate[best], gain[best])


class Histogram(NamedTuple):
    """A sparse histogram: sorted non-empty cells, each with its row count followed by its gradient sums.

    Each node has one cell for the bin just above each split candidate, plus a final cell for the node total.
    """

    cells: np.ndarray
    sums: np.ndarray

    def __add__(self, other: Histogram) -> Histogram:
        cells, sums = (np.hstack(pair) for pair in zip(self, other, strict=True))
        order = np.argsort(cells, kind="stable")
        starts = _run_starts(cells[order])
        return Histogram(
            cells[order[starts]], np.add.reduceat(sums[:, order], starts, axis=1)
        )


@dataclass
class Tree:
    """A tree with one value per class in each leaf.

    Each level stores ``(feature, bin, right)`` per node. Rows above the bin are routed to node
    ``right``; the rest keep their node ID, as do all rows of an unsplit node.
    """

    levels: list[np.ndarray] = field(default_factory=list)
    values: np.ndarray | None = None
    is_open: np.ndarray = field(default_factory=lambda: np.ones(1, bool))

    def nodes_of(self, bins: BinnedFeatures) -> np.ndarray:
        n_rows, n_numeric = bins.figures.shape
        row_offsets = np.arange(n_rows) * n_numeric
        text_offsets = bins.text_of * bins.texts.shape[1] - n_numeric
        nodes = np.zeros(n_rows, np.intp)
        for level in self.levels:
            feature, split_bin, right = (
                _take_unchecked(column, nodes) for column in level.T
            )
            row_bins = (
                _take_unchecked(bins.figures, row_offsets + feature) if n_numeric else 0
            )
            if level[:, 0].max() >= n_numeric:
                row_bins = np.where(
                    feature < n_numeric,
                    row_bins,
                    _take_unchecked(bins.texts, text_offsets + feature),
                )
            nodes += (row_bins > split_bin) * (right - nodes)
        return nodes

    def add_level(self, splits: Splits, candidates: SplitCandidates) -> None:
        """Split the given nodes, leaving only their children open for further splits."""
        n_nodes = len(self.is_open)
        feature = candidates.feature[splits.cut]
        right = n_nodes + np.arange(len(splits.node))
        level = np.zeros((n_nodes, 3), np.intp)
        level[:, 2] = np.arange(n_nodes)
        level[splits.node] = np.column_stack(
            [feature, splits.cut - candidates.start[feature], right]
        )
        self.levels.append(level)
        self.is_open = np.isin(np.arange(n_nodes + len(right)), [splits.node, right])


class Tile:
    """A block of binned rows that builds histograms for the given subset of ``features``."""

    def __init__(
        self,
        bins: BinnedFeatures | np.ndarray,
        features: np.ndarray,
        candidates: SplitCandidates,
    ):
        self._bins = (
            bins if isinstance(bins, BinnedFeatures) else BinnedFeatures.of(bins)
        )
        self._cuts = candidates
        numeric_bins, _, text_bins = self._bins

        def find_nonzero_bins(
            matrix: np.ndarray, feature_ids: np.ndarray, offset: int
        ) -> tuple[np.ndarray, np.ndarray]:
            """Return the rows and cells of values above bin 0, sorted by cell. Text features have few of these."""
            values = matrix.take(feature_ids - offset, axis=1).ravel()
            indexes = np.flatnonzero(values > 0)
            rows = indexes // max(len(feature_ids), 1)
            keys = (
                indexes - rows * len(feature_ids) << 8
                | _take_unchecked(values, indexes)
            ).astype(np.min_scalar_type(len(feature_ids) << 8))
            order = np.argsort(keys, kind="stable")
            cells = (
                candidates.start[feature_ids][:, None] + np.arange(256) - 1
            ).astype(np.int32)
            return _take_unchecked(rows, order), _take_unchecked(
                cells, _take_unchecked(keys, order)
            )

        self._figures = find_nonzero_bins(
            numeric_bins, features[features < numeric_bins.shape[1]], 0
        )
        self._texts = find_nonzero_bins(
            text_bins,
            features[features >= numeric_bins.shape[1]],
            numeric_bins.shape[1],
        )

    def histograms(
        self,
        tree: Tree,
        gradients: np.ndarray,
        row_mask: np.ndarray,
        feature_mask: np.ndarray,
    ) -> Iterator[tuple[int, Histogram]]:
        """Yield ``(group ID, histogram)`` per group of open nodes, using the rows and features the masks select.

        ``gradients`` has one column per row and is read fastest in column-major order.
        """
        nodes = tree.nodes_of(self._bins)
        n_cells = len(self._cuts.feature) + 1
        rows = np.flatnonzero(row_mask & _take_unchecked(tree.is_open, nodes))
        if not len(rows):
            return
        nodes = nodes.astype(np.min_scalar_type(len(tree.is_open)))
        rows = _take_unchecked(
            rows, np.argsort(_take_unchecked(nodes, rows), kind="stable")
        )
        nodes = _take_unchecked(nodes, rows)
        chunk_starts, _ = _chunk_runs(
            _run_starts(nodes, _take_unchecked(self._bins.text_of, rows)),
            len(rows),
            _ROWS_PER_ITEM,
        )
        items = np.empty((len(rows) + len(chunk_starts), len(gradients)), np.int32)
        gradients.T.astype(np.int32, copy=False).take(
            rows, axis=0, out=items[: len(rows)], mode="clip"
        )
        _sum_runs(items, np.arange(len(rows)), chunk_starts, items[len(rows) :])
        sizes = np.append(
            np.ones(len(rows), np.uint8),
            np.diff(chunk_starts, append=len(rows)).astype(np.uint8),
        )

        node, cell, item = self._entries(
            rows, nodes, chunk_starts, feature_mask[self._cuts.feature]
        )
        starts = _run_starts(node, cell)
        cells = _take_unchecked(node, starts).astype(
            np.int64
        ) * n_cells + _take_unchecked(cell, starts)
        offsets = np.append(starts, len(item))
        group = cells // (n_cells * NODES_PER_HISTOGRAM)
        for start, end in pairwise([*_run_starts(group), len(cells)]):
            group_items = item[offsets[start] : offsets[end]]
            group_starts = starts[start:end] - starts[start]
            sums = np.empty((1 + len(gradients), end - start), np.int64)
            sums[0] = np.add.reduceat(
                _take_unchecked(sizes, group_items), group_starts, dtype=np.int64
            )
            _sum_runs(items, group_items, group_starts, sums[1:].T)
            yield int(group[start]), Histogram(cells[start:end], sums)

    def _entries(
        self,
        rows: np.ndarray,
        nodes: np.ndarray,
        chunk_starts: np.ndarray,
        cell_mask: np.ndarray,
    ) -> list[np.ndarray]:
        """Return parallel node, cell and item arrays, sorted by node and cell. ``rows`` must be sorted by node.

        For numeric features, an item is a single row. For text features and node totals, it is a chunk of rows
        with the same text vector and node. Chunks begin at ``chunk_starts`` and are numbered after the rows.
        """
        row_to_item = np.full(len(self._bins.text_of), -1, np.int32)
        row_to_item[rows] = np.arange(len(rows))
        row_items = _take_unchecked(row_to_item, self._figures[0])
        row_cells = self._figures[1]
        selected = np.flatnonzero(
            (row_items >= 0) & _take_unchecked(cell_mask, row_cells)
        )

        text_ids, text_cells = self._texts
        chunk_text_ids = _take_unchecked(
            self._bins.text_of, _take_unchecked(rows, chunk_starts)
        )
        chunks_per_text = np.bincount(chunk_text_ids, minlength=len(self._bins.texts))
        repeats = _take_unchecked(chunks_per_text, text_ids) * _take_unchecked(
            cell_mask, text_cells
        )
        indexes = np.repeat(
            _take_unchecked(np.cumsum(chunks_per_text), text_ids) - np.cumsum(repeats),
            repeats,
        )
        indexes += np.arange(len(indexes))
        chunk_items = np.arange(len(chunk_starts), dtype=np.int32) + len(rows)
        text_items = _take_unchecked(
            chunk_items[np.argsort(chunk_text_ids, kind="stable")], indexes
        )
        total_cells = np.full_like(chunk_items, len(cell_mask))

        item = np.concatenate(
            [_take_unchecked(row_items, selected), text_items, chunk_items]
        )
        cell = np.concatenate(
            [
                _take_unchecked(row_cells, selected),
                np.repeat(text_cells, repeats),
                total_cells,
            ]
        )
        node = _take_unchecked(
            np.append(nodes, _take_unchecked(nodes, chunk_starts)), item
        )
        # Cells are already sorted, and a stable sort on small integer types runs in linear time.
        order = np.argsort(node, kind="stable")
        return [_take_unchecked(column, order) for column in (node, cell, item)]


def compute_derivatives(
    notches: np.ndarray, margins: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Return the per-class loss gradients stacked above the Hessians, in fixed point with one column per row."""
    probs = softmax(margins, prior).T
    gradients = probs - (notches == np.arange(len(prior))[:, None])
    return np.rint(
        np.vstack([gradients, 2 * probs * (1 - probs)]) / FIXED_POINT_UNIT
    ).astype(np.int64, order="C")


def compute_leaf_sums(
    tree: Tree, bins: BinnedFeatures, stats: np.ndarray
) -> np.ndarray:
    """Sum each statistic over the rows of each leaf. Integers this small also sum exactly as floats."""
    leaves = tree.nodes_of(bins)
    return np.column_stack(
        [np.bincount(leaves, stat, len(tree.is_open)) for stat in stats]
    ).astype(np.int64)


def compute_margins(
    bins: BinnedFeatures, trees: list[Tree], base_margins: np.ndarray
) -> np.ndarray:
    return sum((tree.values[tree.nodes_of(bins)] for tree in trees), base_margins)


def softmax(margins: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Return class probabilities per row. A class with a prior of 0 always has probability 0."""
    unnormalized = prior * np.exp(margins - margins.max(axis=1, keepdims=True))
    return unnormalized / unnormalized.sum(axis=1, keepdims=True)


def best_splits(histogram: Histogram, candidates: SplitCandidates) -> Splits:
    """Find the split per node that most reduces the squared error of the gradients.

    Ties go to the first candidate. Nodes without a positive gain are omitted.
    """
    node, candidate = np.divmod(histogram.cells, len(candidates.feature) + 1)
    total_index = _run_ends(node)
    feature_end = _run_ends(node, np.append(candidates.feature, -1)[candidate])

    def compute_child_sums(sums: np.ndarray) -> np.ndarray:
        cumulative = np.cumsum(sums)
        right = _take_unchecked(cumulative, feature_end) - cumulative + sums
        return np.array([_take_unchecked(sums, total_index) - right, right], float)

    n_rows, *gradients = histogram.sums
    squares = sum(
        np.square(compute_child_sums(class_gradients)) for class_gradients in gradients
    )
    left_score, right_score = (
        squares * FIXED_POINT_UNIT**2 / (compute_child_sums(n_rows) + L2_PENALTY)
    )
    gains = left_score + right_score - right_score[total_index]
    max_gains = np.zeros(len(gains))
    np.maximum.at(max_gains, total_index, gains)
    best = np.flatnonzero((gains == max_gains[total_index]) & (gains > 0))
    best = best[_run_starts(node[best])]
    return Splits(node[best], candidate[best], gains[best])


def compute_newton_steps(sums: np.ndarray) -> np.ndarray:
    gradients, hessians = np.hsplit(sums * FIXED_POINT_UNIT, 2)
    return np.clip(-gradients / (hessians + L2_PENALTY), -MAX_STEP, MAX_STEP)


def _chunk_runs(
    starts: np.ndarray, end: int, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split runs into chunks of at most ``max_length``. Return the chunk starts and the chunk count per run."""
    n_chunks = (np.diff(starts, append=end) + (max_length - 1)) // max_length
    offsets = np.repeat(
        starts - (np.cumsum(n_chunks) - n_chunks) * max_length, n_chunks
    )
    return offsets + np.arange(len(offsets)) * max_length, n_chunks


def _sum_runs(
    items: np.ndarray, indexes: np.ndarray, starts: np.ndarray, out: np.ndarray
) -> None:
    """Write the sum of each run of ``items[indexes]`` to a row of ``out``, fetching a row's classes in one read.

    Runs are split into blocks and sorted longest first, so the blocks that have an n-th item form a prefix.
    """
    block_starts, n_blocks = _chunk_runs(starts, len(indexes), _ITEMS_PER_BLOCK)
    unused_slots = (
        _ITEMS_PER_BLOCK - np.diff(block_starts, append=len(indexes))
    ).astype(np.uint8)
    offsets = np.append(0, np.cumsum(n_blocks))
    for start, end in pairwise(
        [*_run_starts(offsets[:-1] // _BLOCKS_PER_BATCH), len(starts)]
    ):
        batch = slice(offsets[start], offsets[end])
        counts = n_blocks[start:end]
        order = np.argsort(unused_slots[batch], kind="stable")
        sorted_starts = _take_unchecked(block_starts[batch], order)
        prefix_lengths = np.bincount(
            unused_slots[batch], minlength=_ITEMS_PER_BLOCK
        ).cumsum()
        block_sums = items.take(
            _take_unchecked(indexes, sorted_starts), axis=0, mode="clip"
        )
        for i, prefix_length in enumerate(
            filter(None, prefix_lengths[-2::-1].tolist()), 1
        ):
            block_sums[:prefix_length] += items.take(
                _take_unchecked(indexes[i:], sorted_starts[:prefix_length]),
                axis=0,
                mode="clip",
            )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        out[start:end] = block_sums.take(
            _take_unchecked(inverse_order, offsets[start:end] - offsets[start]), axis=0
        )
        if len(long_runs := np.flatnonzero(counts > 1)):
            partial_sums = block_sums.take(
                inverse_order[np.repeat(counts > 1, counts)], axis=0
            )
            out[start + long_runs] = np.add.reduceat(
                partial_sums,
                np.cumsum(counts[long_runs]) - counts[long_runs],
                dtype=out.dtype,
            )


def _take_unchecked(values: np.ndarray, indexes: np.ndarray) -> np.ndarray:
    """Gather values at indexes known to be in range. Skipping the bounds check halves the cost."""
    return values.take(indexes, mode="clip")


def _run_starts(*keys: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_start)


def _run_ends(*keys: np.ndarray) -> np.ndarray:
    """Return, for each element, the index of the last element in its run of equal keys."""
    boundaries = np.append(_run_starts(*keys), len(keys[0]))
    return np.repeat(boundaries[1:] - 1, np.diff(boundaries))
