"""NumPy routines for training trees on one band (a partition of binned rows) or on histograms merged across bands.

A row's bootstrap weight is derived from its ``place``, and a node's candidate features from its node ID. All counts are
integers. A tree therefore does not depend on how the rows are partitioned or on which task trains which node.

A tree has one *version* per requested minimum leaf size. A node's best split stays optimal for every minimum up to the
size of its smaller child, so versions share nodes up to that point and only the remainder is trained separately.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from notchwork.functions.scale import RATING_SCALE
from notchwork.models.layout import MAX_FEATURE_VALUE, MISSING_SENTINEL, FeatureLayout

N_BINS = 32

_N_CLASSES = len(RATING_SCALE)
# A histogram cell index packs, from low bits to high: the bin (in descending order), the class, and a node-feature pair.
_BITS, _LOW = 5, N_BINS - 1
_COUNT_BITS = 28
_TEXT_BYTES_AT_ONCE = 2**19
_CELLS_PER_FEATURE = 1 << 2 * _BITS
# Up to this many cells per entry, counting into a dense array is cheaper than sorting the entries.
_CELLS_PER_ENTRY = 16
# Large inputs are routed and counted in chunks of this many rows, so that their arrays stay in the CPU cache.
_ROWS_AT_ONCE = 2**14
# Chunks are counted directly into a dense histogram if the level is within these cell limits, in total and per value read.
_MAX_CELLS, _CELLS_PER_VALUE = 2**25, 4
_POISSON = np.cumsum([1 / math.e / math.factorial(n) for n in range(12)])
_TIMES_BY_TICKET = np.arange(12, dtype=np.uint8).repeat(
    np.diff(np.rint(_POISSON * 2**16).astype(int), prepend=0)
)


class Band(NamedTuple):
    """A partition of binned examples. ``figures`` holds the numeric features followed by their missing-value indicators.

    A company's rows share one text vector, so consecutive rows with equal text bins are deduplicated into one row of
    ``texts``, indexed by ``text_of``. Both matrices start with a zero column, a placeholder for features stored in the
    other matrix. ``has_bins`` marks the columns of ``figures`` that contain a nonzero value.
    """

    places: np.ndarray
    notches: np.ndarray
    figures: np.ndarray
    text_of: np.ndarray
    texts: np.ndarray
    has_bins: np.ndarray

    def packed(self, rows: np.ndarray | slice = slice(None)) -> bytes:
        used_texts, text_index = np.unique(self.text_of[rows], return_inverse=True)
        row_data = _serialize(
            (self.places[rows], self.notches[rows], self.figures[rows], text_index)
        )
        return pickle.dumps(
            (
                row_data,
                _serialize(self.texts[used_texts]),
                len(used_texts),
                self.texts.shape[1],
            )
        )

    @classmethod
    def of(cls, blocks: Iterable[bytes]) -> Band:
        row_data, text_blocks, heights, widths = zip(
            *map(pickle.loads, blocks), strict=True
        )
        *other_fields, text_index = zip(*map(_deserialize, row_data), strict=True)
        text_bins = np.empty((sum(heights), widths[0]), np.uint8)
        offsets = np.cumsum(heights) - heights
        for offset, height, text_block in zip(
            offsets, heights, text_blocks, strict=True
        ):
            text_bins[offset : offset + height] = _deserialize(text_block)
        places, notches, numeric_bins, text_index = map(
            np.concatenate, [*other_fields, list(map(np.add, text_index, offsets))]
        )
        return cls(
            places,
            notches,
            numeric_bins,
            text_index,
            text_bins,
            numeric_bins.any(axis=0),
        )


class BootstrapSample(NamedTuple):
    """The sampled ``rows`` of a band, with each row's bootstrap weight (``times``) and current node (``at``)."""

    rows: np.ndarray
    times: np.ndarray
    at: np.ndarray

    def remaining(self) -> BootstrapSample:
        is_active = self.at >= 0
        return (
            self
            if is_active.all()
            else BootstrapSample(*(column[is_active] for column in self))
        )

    def chunks(self) -> Iterator[BootstrapSample]:
        for start in range(0, len(self.rows), _ROWS_AT_ONCE):
            yield BootstrapSample(
                *(column[start : start + _ROWS_AT_ONCE] for column in self)
            )


class TreeLevel(NamedTuple):
    """Nodes of one tree, each shared by the versions from ``first`` to ``last``."""

    node: np.ndarray
    parent_rows: np.ndarray
    first: np.ndarray
    last: np.ndarray

    @classmethod
    def top(
        cls, node: int = 1, parent_rows: int = 0, first: int = 0, last: int = 0
    ) -> TreeLevel:
        return cls(*np.array([[node], [parent_rows], [first], [last]]))

    @classmethod
    def joined(cls, *levels: TreeLevel) -> TreeLevel:
        return cls(*map(np.concatenate, zip(*levels, strict=True)))

    @property
    def depth(self) -> np.ndarray:
        return np.frexp(self.node)[1] - 1

    def where(self, kept: np.ndarray) -> TreeLevel:
        return TreeLevel(*(column[kept] for column in self))


class Counts(NamedTuple):
    """A level's sparse histogram: the non-empty cells in ascending order and their row counts."""

    cells: np.ndarray
    n_rows: np.ndarray

    @classmethod
    def tallied(cls, cells: np.ndarray, n_rows: np.ndarray, n_cells: int) -> Counts:
        """Aggregate unsorted entries, which may repeat a cell, into a histogram with ``n_cells`` possible cells."""
        if n_cells <= _CELLS_PER_ENTRY * len(cells):
            histogram = np.bincount(cells, n_rows)
            nonzero_cells = np.flatnonzero(histogram > 0)
            return cls(
                nonzero_cells,
                _take_unchecked(histogram, nonzero_cells).astype(np.int64),
            )
        entries = cells << _COUNT_BITS | n_rows
        entries.sort()
        run_starts = _run_starts(cells := entries >> _COUNT_BITS)
        return cls(
            _take_unchecked(cells, run_starts),
            _segment_sums(entries & (2**_COUNT_BITS - 1), run_starts),
        )

    @classmethod
    def merged(cls, parts: Iterable[Counts]) -> Counts:
        cells, n_rows = map(np.concatenate, zip(*parts, strict=True))
        order = np.argsort(cells, kind="stable")
        run_starts = _run_starts(cells := cells[order])
        return cls(cells[run_starts], np.add.reduceat(n_rows[order], run_starts))

    def packed(self) -> bytes:
        """Serialize with delta encoding and byte shuffling. Deltas and counts are small, so each compresses to about a byte."""
        numbers = np.append(np.diff(self.cells, prepend=0), self.n_rows)
        downcast = numbers.astype(np.min_scalar_type(numbers.max()))
        return _serialize(downcast.view(np.uint8).reshape(len(downcast), -1).T.copy())

    @classmethod
    def of(cls, packed: bytes) -> Counts:
        byte_planes = _deserialize(packed)
        deltas, n_rows = (
            np.column_stack(list(byte_planes))
            .view(f"u{len(byte_planes)}")
            .astype(np.int64)
            .reshape(2, -1)
        )
        return cls(np.cumsum(deltas), n_rows)


class Splits(NamedTuple):
    """The class counts and best split of each node in a level. ``feature`` is -1 if no split reduces impurity."""

    class_counts: np.ndarray
    right_counts: np.ndarray
    feature: np.ndarray
    highest_left: np.ndarray
    decrease: np.ndarray


class RoutingStep(NamedTuple):
    """Routes rows from one level to the next, using each node's split column in a band's matrices.

    ``leads_to`` has one row per node: its two children, then the node itself for versions in which its split is invalid.
    Each value is an index into the next level, -1 for a leaf or no node, or the negated ID of a node trained elsewhere.
    """

    figure: np.ndarray
    term: np.ndarray
    highest_left: np.ndarray
    leads_to: np.ndarray

    def take(self, band: Band, sample: BootstrapSample) -> BootstrapSample:
        bins = _take_unchecked(
            band.figures,
            sample.rows * band.figures.shape[1]
            + _take_unchecked(self.figure, sample.at),
        )
        if self.term.any():
            bins |= _take_unchecked(
                band.texts,
                _take_unchecked(band.text_of, sample.rows) * band.texts.shape[1]
                + _take_unchecked(self.term, sample.at),
            )
        routed = sample._replace(
            at=_take_unchecked(
                self.leads_to,
                3 * sample.at + (bins > _take_unchecked(self.highest_left, sample.at)),
            )
        )
        if not (is_repeated := self.leads_to[:, 2] != -1).any():
            return routed
        repeat_indexes = np.flatnonzero(is_repeated.take(sample.at))
        repeats = (
            sample.rows.take(repeat_indexes),
            sample.times.take(repeat_indexes),
            self.leads_to[:, 2].take(sample.at.take(repeat_indexes)),
        )
        return BootstrapSample(*map(np.append, routed, repeats))


class _RoutingTable(NamedTuple):
    """A lookup table from (node, bin) to the next node, for a routing step with no repeated nodes.

    Node indexes are 1-based here. Finished rows stay at index 0, so they need not be filtered out after every step.
    """

    figure: np.ndarray
    term: np.ndarray
    leads_to: np.ndarray

    @classmethod
    def of(cls, step: RoutingStep) -> _RoutingTable:
        left, right, _ = np.hsplit(np.maximum(step.leads_to + 1, 0), 3)
        next_nodes = np.where(
            np.arange(N_BINS) > step.highest_left[:, None], right, left
        )
        return cls(
            np.append(0, step.figure),
            np.append(0, step.term),
            np.append(np.zeros(N_BINS, np.intp), next_nodes),
        )


@dataclass(frozen=True)
class TreeGrower:
    """Trains trees on bootstrap samples. Each node picks its split by Gini impurity from sqrt(n_features) candidates.

    ``thresholds`` has one ascending row per feature and missing-value indicator, padded with infinity. ``min_leaves``
    holds the minimum leaf size of each version, in ascending order.
    """

    layout: FeatureLayout
    thresholds: np.ndarray
    max_depth: int
    min_leaves: tuple[int, ...]
    seed: int

    @property
    def root(self) -> TreeLevel:
        return TreeLevel.top(last=len(self.min_leaves) - 1)

    @property
    def width(self) -> int:
        return len(self.thresholds)

    @property
    def n_tried(self) -> int:
        return math.ceil(math.sqrt(self.width))

    def to_bins(self, features: pa.StructArray) -> np.ndarray:
        """Convert sparse features to a dense matrix of bins. A value's bin is the number of thresholds below it."""
        indexes, values = features.flatten()
        rows = np.repeat(np.arange(len(indexes)), indexes.value_lengths().to_numpy())
        feature = indexes.flatten().to_numpy().astype(np.intp)
        value = values.flatten().to_numpy()
        position = feature * N_BINS
        for stride in 2 ** np.arange(_BITS)[::-1]:
            position += stride * (
                self.thresholds.ravel().take(position + (stride - 1)) < value
            )
        bins = np.tile(
            (self.thresholds < 0).sum(axis=1).astype(np.uint8), (len(indexes), 1)
        )
        bins[rows, feature] = position & _LOW
        is_missing = (value == MISSING_SENTINEL) & (feature < len(self.layout.numeric))
        bins[rows[is_missing], feature[is_missing] + self.layout.size] = 1
        return bins

    def band(self, places: np.ndarray, notches: np.ndarray, bins: np.ndarray) -> Band:
        numeric, text_bins, indicators = np.hsplit(
            bins, [len(self.layout.numeric), self.layout.size]
        )
        is_new_text = np.append(True, (text_bins[1:] != text_bins[:-1]).any(axis=1))
        zeros = np.zeros((len(bins), 1), np.uint8)
        numeric_bins = np.hstack([zeros, numeric, indicators])
        text_bins = np.hstack([zeros[is_new_text], text_bins[is_new_text]])
        return Band(
            places,
            notches,
            numeric_bins,
            np.cumsum(is_new_text) - 1,
            text_bins,
            numeric_bins.any(axis=0),
        )

    def draw(self, tree: int, places: np.ndarray) -> BootstrapSample:
        return _draw_bootstrap_sample(places, self._key(tree, 0))

    def tried(self, tree: int, level: TreeLevel) -> np.ndarray:
        """Return one row of distinct candidate features per node, sampled with Floyd's algorithm."""
        upper_bounds = np.arange(
            self.width - self.n_tried, self.width, dtype=np.uint64
        )[:, None]
        hashes = _splitmix64(
            _splitmix64(level.node.astype(np.uint64) + self._key(tree, 1))
            + upper_bounds
        )
        candidates = hashes % (upper_bounds + 1)
        for i in range(1, self.n_tried):
            candidates[i, (candidates[:i] == candidates[i]).any(axis=0)] = upper_bounds[
                i
            ]
        return candidates.T.astype(np.intp, order="C")

    def count(
        self, tree: int, level: TreeLevel, band: Band, sample: BootstrapSample
    ) -> Counts:
        """Build a level's histogram without each candidate's lowest bin. Text features are mostly 0, so it stays sparse.

        The lowest-bin cell of a node's first candidate feature holds the node's total row count for that class instead.
        """
        if self._fills(level, len(sample.rows)):
            return self._count_chunks(tree, level, band, sample.chunks())
        numeric_cols, term = self._columns(self.tried(tree, level))
        entries = self._entries(band, numeric_cols, term, sample)
        return Counts.tallied(
            *map(np.concatenate, zip(*entries, strict=True)),
            term.size * _CELLS_PER_FEATURE,
        )

    def count_after(
        self, tree: int, steps: list[RoutingStep], level: TreeLevel, band: Band
    ) -> Counts:
        """Route the tree's bootstrap sample from the root through ``steps``, then build the histogram as in ``count``."""
        chunks = self._led_down(tree, steps, band)
        if self._fills(level, len(band.places)):
            return self._count_chunks(tree, level, band, chunks)
        sample = BootstrapSample(*map(np.concatenate, zip(*chunks, strict=True)))
        return (
            self.count(tree, level, band, sample)
            if len(sample.rows)
            else Counts(*np.zeros((2, 0), np.int64))
        )

    def best_splits(self, tree: int, level: TreeLevel, counts: Counts) -> Splits:
        """Find each node's best split.

        Bins are scanned in descending order, moving rows to the right child and updating sums of squared class counts.
        """
        n_nodes = len(level.node)
        is_total = counts.cells & _LOW == _LOW
        class_counts = np.zeros((n_nodes, _N_CLASSES), np.int64)
        total_keys = counts.cells[is_total] >> _BITS
        class_counts[(total_keys >> _BITS) // self.n_tried, total_keys & _LOW] = (
            counts.n_rows[is_total]
        )
        node_sizes = class_counts.sum(axis=1)
        sum_squares = np.square(class_counts).sum(axis=1)

        cells = counts.cells[~is_total]
        cell_counts = counts.n_rows[~is_total]
        cell_node = (cells >> 2 * _BITS) // self.n_tried
        cell_split_key = cells >> 2 * _BITS << _BITS | cells & _LOW
        cell_class = cell_node * _N_CLASSES + (cells >> _BITS & _LOW)
        class_cumsum = _segment_cumsum(cell_counts, _run_starts(cells >> _BITS))
        deltas = (
            cell_counts,
            cell_counts * (2 * class_cumsum - cell_counts),
            cell_counts * class_counts.ravel().take(cell_class),
        )
        order = np.argsort(cell_split_key, kind="stable")
        run_starts = _run_starts(sorted_keys := cell_split_key.take(order))
        split_key = sorted_keys.take(run_starts)
        node = (split_key >> _BITS) // self.n_tried
        feature_starts = _run_starts(split_key >> _BITS)
        n_right, right_squares, cross_terms = (
            _segment_cumsum(
                _segment_sums(delta.take(order), run_starts), feature_starts
            )
            for delta in deltas
        )
        n_left = node_sizes.take(node) - n_right
        left_squares = sum_squares.take(node) - 2 * cross_terms + right_squares
        purity = right_squares / n_right + left_squares / np.maximum(n_left, 1)
        purity[
            np.minimum(n_left, n_right)
            < np.take(self.min_leaves, level.first).take(node)
        ] = 0

        parent_purity = sum_squares / np.maximum(node_sizes, 1)
        max_purity = np.zeros(n_nodes)
        np.maximum.at(max_purity, node, purity)
        best = np.flatnonzero(purity == max_purity.take(node))
        best = best[_run_starts(node[best])]
        # Use a tolerance so that floating-point error alone cannot cause a split.
        best = best[purity[best] > parent_purity[node[best]] * (1 + 1e-14)]
        split_nodes = node[best]
        next_key = np.append(split_key, -1)[best + 1]
        feature = np.full(n_nodes, -1)
        max_left_bin = np.zeros(n_nodes, np.uint8)
        best_key = np.full(n_nodes, -1)
        feature[split_nodes], best_key[split_nodes] = (
            self.tried(tree, level).ravel()[split_key[best] >> _BITS],
            split_key[best],
        )
        max_left_bin[split_nodes] = np.where(
            next_key >> _BITS == split_key[best] >> _BITS, _LOW - (next_key & _LOW), 0
        )
        best_key = best_key.take(cell_node)
        right_cells = np.flatnonzero(
            (cell_split_key <= best_key) & (cell_split_key >= best_key & ~_LOW)
        )
        right_counts = np.zeros_like(class_counts)
        np.add.at(
            right_counts.ravel(), cell_class[right_cells], cell_counts[right_cells]
        )

        # Rewrite a split that only isolates missing values as a split on their indicator, which sends them right.
        missing_splits = split_nodes[
            self.thresholds[feature[split_nodes], max_left_bin[split_nodes]]
            < -MAX_FEATURE_VALUE
        ]
        feature[missing_splits] += self.layout.size
        right_counts[missing_splits] = (
            class_counts[missing_splits] - right_counts[missing_splits]
        )
        return Splits(
            class_counts,
            right_counts,
            feature,
            max_left_bin,
            max_purity - parent_purity,
        )

    def descend(
        self, tree: int, level: TreeLevel, splits: Splits, small: int = 0
    ) -> tuple[pa.Table, RoutingStep, TreeLevel, TreeLevel]:
        """Apply ``splits`` to a level.

        Return the rules for the level and its leaves, the routing step, the next nodes with more than ``small`` rows,
        and the next nodes with at most ``small`` rows.
        """
        node_sizes = splits.class_counts.sum(axis=1)
        is_split = splits.feature >= 0
        counts = np.vstack(
            [
                splits.class_counts - splits.right_counts,
                splits.right_counts,
                splits.class_counts,
            ]
        )
        n_rows = counts.sum(axis=1)
        last_valid_version = (
            np.searchsorted(self.min_leaves, n_rows.reshape(3, -1).min(axis=0), "right")
            - 1
        )
        level = level._replace(
            parent_rows=np.where(level.node == 1, node_sizes, level.parent_rows)
        )
        resolved = level._replace(
            last=np.where(
                is_split, np.minimum(level.last, last_valid_version), level.last
            )
        )
        children = (
            resolved._replace(node=2 * level.node + side, parent_rows=node_sizes)
            for side in (0, 1)
        )
        next_level = TreeLevel.joined(
            *children, level._replace(first=resolved.last + 1)
        )
        exists = np.tile(is_split, 3) & (next_level.first <= next_level.last)
        can_split = (
            exists & (counts.max(axis=1) < n_rows) & (next_level.depth < self.max_depth)
        )
        can_split &= n_rows >= 2 * np.take(
            self.min_leaves, next_level.first, mode="clip"
        )
        is_terminal = exists & ~can_split
        is_large = can_split & (n_rows > small)
        is_small = can_split & (n_rows <= small)
        next_nodes = np.where(
            is_large,
            np.cumsum(is_large) - 1,
            np.where(is_small, -self.names_of(next_level), -1),
        )

        n_terminal = is_terminal.sum()
        finished = TreeLevel.joined(resolved, next_level.where(is_terminal))
        feature = np.append(splits.feature, np.full(n_terminal, -1))
        is_leaf = feature < 0
        is_missing_split = feature >= self.layout.size
        threshold = np.append(
            self.thresholds[splits.feature, splits.highest_left], np.zeros(n_terminal)
        )
        class_counts = pa.FixedSizeListArray.from_arrays(
            np.append(splits.class_counts, counts[is_terminal]), _N_CLASSES
        )
        feature_names = pa.array(self.layout.names + self.layout.numeric, pa.string())
        rules = {
            "tree": np.full(len(feature), tree, np.int32),
            "node": finished.node,
            "depth": finished.depth,
            "feature": feature_names.take(pa.array(feature, mask=is_leaf)),
            "threshold": pa.array(
                np.where(is_missing_split, np.inf, threshold), mask=is_leaf
            ),
            "null_left": pa.array(~is_missing_split, mask=is_leaf),
            "n_rows": np.append(node_sizes, n_rows[is_terminal]),
            "class_counts": class_counts.cast(pa.list_(pa.int64())),
            "parent_rows": finished.parent_rows,
            "decrease": pa.array(
                np.append(splits.decrease, np.zeros(n_terminal)), mask=is_leaf
            ),
            "first": finished.first,
            "last": finished.last,
        }
        step = RoutingStep(
            *self._columns(splits.feature),
            splits.highest_left,
            next_nodes.reshape(3, -1).T.copy(),
        )
        return (
            pa.table(rules),
            step,
            next_level.where(is_large),
            next_level.where(is_small),
        )

    def names_of(self, level: TreeLevel) -> np.ndarray:
        """Return an ID for each node that is unique across versions."""
        return level.node * len(self.min_leaves) + level.first

    def grow(self, tree: int, level: TreeLevel, band: Band) -> Iterator[pa.Table]:
        """Yield the rules of the subtree rooted at one node. ``band`` must contain all rows that reach that node."""
        sample = self.draw(tree, band.places)
        while len(sample.rows):
            splits = self.best_splits(
                tree, level, self.count(tree, level, band, sample)
            )
            rules, step, level, _ = self.descend(tree, level, splits)
            sample = step.take(band, sample).remaining()
            yield rules

    def _columns(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map feature indexes to column indexes in a band's ``figures`` and ``texts``."""
        n_numeric = len(self.layout.numeric)
        is_indicator = features >= self.layout.size
        is_term = (features >= n_numeric) & ~is_indicator
        return (features + 1 - is_indicator * self.layout.n_terms) * ~is_term, (
            features + 1 - n_numeric
        ) * is_term

    def _lowest_cells(self, node_class_keys: np.ndarray) -> np.ndarray:
        """Return the lowest-bin cell of the first candidate feature for each (node, class) key."""
        return (
            (node_class_keys & ~_LOW) * self.n_tried | node_class_keys & _LOW
        ) << _BITS | _LOW

    def _led_down(
        self, tree: int, steps: list[RoutingStep], band: Band
    ) -> Iterator[BootstrapSample]:
        routing_tables = list(
            map(
                _RoutingTable.of,
                takewhile(lambda step: (step.leads_to[:, 2] == -1).all(), steps),
            )
        )
        key = self._key(tree, 0)
        for start in range(0, len(band.places), _ROWS_AT_ONCE):
            rows, weights, row_nodes = _draw_bootstrap_sample(
                band.places[start : start + _ROWS_AT_ONCE], key
            )
            rows, row_nodes = rows + start, row_nodes + 1
            row_offsets = rows * band.figures.shape[1]
            text_offsets = (
                _take_unchecked(band.text_of, rows) * band.texts.shape[1]
                if self.layout.n_terms
                else 0
            )
            for numeric_cols, term, next_nodes in routing_tables:
                bins = _take_unchecked(
                    band.figures, _take_unchecked(numeric_cols, row_nodes) + row_offsets
                )
                if term.any():
                    bins |= _take_unchecked(
                        band.texts, _take_unchecked(term, row_nodes) + text_offsets
                    )
                row_nodes <<= _BITS
                row_nodes += bins
                row_nodes = _take_unchecked(next_nodes, row_nodes)
            sample = BootstrapSample(rows, weights, row_nodes - 1).remaining()
            for step in steps[len(routing_tables) :]:
                sample = step.take(band, sample).remaining()
            yield sample

    def _fills(self, level: TreeLevel, n_rows: int) -> bool:
        return len(level.node) * _CELLS_PER_FEATURE <= min(
            _MAX_CELLS // self.n_tried, _CELLS_PER_VALUE * n_rows
        )

    def _count_chunks(
        self, tree: int, level: TreeLevel, band: Band, chunks: Iterable[BootstrapSample]
    ) -> Counts:
        numeric_cols, term = self._columns(self.tried(tree, level))
        histogram = np.zeros(term.size * _CELLS_PER_FEATURE, np.int32)
        columns_by_slot = numeric_cols.T.copy()
        for chunk in (chunk for chunk in chunks if len(chunk.rows)):
            if term.any():
                for cells, n_rows in self._entries(band, numeric_cols, term, chunk):
                    np.add.at(histogram, cells, n_rows.astype(np.int32))
                continue
            row_offsets = chunk.rows * band.figures.shape[1]
            weights = chunk.times.astype(np.int32)
            base_cells = (
                chunk.at * (self.n_tried << _BITS)
                | _take_unchecked(band.notches, chunk.rows)
            ) << _BITS | _LOW
            for slot, columns in enumerate(columns_by_slot):
                bins = _take_unchecked(
                    band.figures, _take_unchecked(columns, chunk.at) + row_offsets
                )
                np.add.at(
                    histogram[slot * _CELLS_PER_FEATURE :], base_cells - bins, weights
                )
        if not term.any():
            # The lowest bins were counted too, because for numeric features that is cheaper than filtering them out.
            by_bin = histogram.reshape(*term.shape, N_BINS, N_BINS)
            by_bin[:, 0, :, _LOW], by_bin[:, 1:, :, _LOW] = by_bin[:, 0].sum(axis=2), 0
        nonzero_cells = np.flatnonzero(histogram > 0)
        return Counts(
            nonzero_cells, _take_unchecked(histogram, nonzero_cells).astype(np.int64)
        )

    def _entries(
        self,
        band: Band,
        numeric_cols: np.ndarray,
        term: np.ndarray,
        sample: BootstrapSample,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the unsorted, unaggregated cells and counts that make up the histogram of ``count``."""
        rows, weights, row_nodes = sample
        node_class_keys = row_nodes << _BITS | _take_unchecked(band.notches, rows)
        yield from self._figure_entries(
            band.figures,
            numeric_cols * band.has_bins[numeric_cols],
            rows,
            node_class_keys,
            weights,
        )
        if term.any():
            text_rows = _take_unchecked(band.text_of, rows)
            if np.count_nonzero(text_rows[1:] == text_rows[:-1]) > len(text_rows) // 8:
                # Pre-aggregate by (text, node, class). Most duplicates are adjacent, so few keys are left to sort.
                group_keys, weights = _sum_by_key(
                    text_rows << 32 | node_class_keys, weights
                )
                order = np.argsort(group_keys, kind="stable")
                group_keys, weights = _sum_by_key(
                    _take_unchecked(group_keys, order), _take_unchecked(weights, order)
                )
                text_rows = group_keys >> 32
                node_class_keys = group_keys & 2**32 - 1
            yield from self._term_entries(
                band.texts, term, text_rows, node_class_keys, weights
            )
        class_totals = Counts.tallied(node_class_keys, weights, len(term) << _BITS)
        yield self._lowest_cells(class_totals.cells), class_totals.n_rows

    def _figure_entries(
        self,
        numeric_bins: np.ndarray,
        columns: np.ndarray,
        rows: np.ndarray,
        node_class_keys: np.ndarray,
        weights: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield cells and counts for nonzero numeric bins, processing one of each node's ``columns`` per iteration."""
        nodes = np.arange(len(columns))
        n_used = np.count_nonzero(columns, axis=1)
        row_offsets = rows * numeric_bins.shape[1]
        row_nodes = node_class_keys >> _BITS
        base_cells = node_class_keys << _BITS | _LOW
        for i, slots in enumerate(
            np.argsort(columns == 0, axis=1, kind="stable").T[: n_used.max()]
        ):
            # Nodes with no columns left read zeros until there are enough of them to be worth filtering out.
            if (is_active := n_used[nodes] > i).mean() < 0.7:
                active_rows = np.flatnonzero(_take_unchecked(is_active, row_nodes))
                nodes = nodes[is_active]
                row_nodes = _take_unchecked(
                    np.cumsum(is_active) - 1, _take_unchecked(row_nodes, active_rows)
                )
                row_offsets = _take_unchecked(row_offsets, active_rows)
                weights = _take_unchecked(weights, active_rows)
                base_cells = (
                    row_nodes << 2 * _BITS
                    | _take_unchecked(base_cells, active_rows) & _CELLS_PER_FEATURE - 1
                )
            cells = base_cells - _take_unchecked(
                numeric_bins,
                row_offsets + _take_unchecked(columns[nodes, slots[nodes]], row_nodes),
            )
            n_rows = weights
            if (n_cells := len(nodes) * _CELLS_PER_FEATURE) <= _CELLS_PER_ENTRY * len(
                cells
            ):
                cells, n_rows = Counts.tallied(cells, n_rows, n_cells)
            nonzero = np.flatnonzero(cells & _LOW != _LOW)
            cells = _take_unchecked(cells, nonzero)
            slot_offsets = nodes * self.n_tried + slots[nodes] - np.arange(len(nodes))
            yield cells + _take_unchecked(
                slot_offsets * _CELLS_PER_FEATURE, cells >> 2 * _BITS
            ), _take_unchecked(n_rows, nonzero)

    def _term_entries(
        self,
        text_bins: np.ndarray,
        columns: np.ndarray,
        rows: np.ndarray,
        node_class_keys: np.ndarray,
        weights: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield cells and counts for the nonzero text bins of ``rows``, reading the ``columns`` of each row's node."""
        row_nodes = node_class_keys >> _BITS
        base_cells = self._lowest_cells(node_class_keys)
        batch_size = max(_TEXT_BYTES_AT_ONCE // text_bins.shape[1], 1)
        row_offsets = np.repeat(
            np.arange(min(batch_size, len(rows))) * text_bins.shape[1], self.n_tried
        )
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            flat_indexes = columns.take(row_nodes[batch], axis=0).ravel()
            flat_indexes += row_offsets[: len(flat_indexes)]
            # Copying whole rows into the CPU cache is faster than fetching individual bins from memory.
            bins = _take_unchecked(text_bins.take(rows[batch], axis=0), flat_indexes)
            nonzero = np.flatnonzero(bins > 0)
            row = nonzero // self.n_tried
            cell_offsets = (
                nonzero - row * self.n_tried << 2 * _BITS
            ) - _take_unchecked(bins, nonzero)
            yield _take_unchecked(
                base_cells[batch], row
            ) + cell_offsets, _take_unchecked(weights[batch], row)

    def _key(self, tree: int, stream_id: int) -> np.ndarray:
        return np.random.SeedSequence(
            [self.seed % 2**64, tree, stream_id]
        ).generate_state(1, np.uint64)


def compute_bin_thresholds(sample: np.ndarray, layout: FeatureLayout) -> np.ndarray:
    """Compute each column's bin thresholds between its distinct values, or between quantiles if there are too many.

    Zeros and missing values get their own bins.
    """
    thresholds = np.full((max(layout.size + len(layout.numeric), 1), N_BINS), np.inf)
    thresholds[layout.size :, 0] = 0.5
    for feature, column in enumerate(sample.T):
        values, counts = np.unique(column, return_counts=True)
        edges = np.where(
            values[:-1] == MISSING_SENTINEL,
            -1.5 * MAX_FEATURE_VALUE,
            (values[:-1] + values[1:]) / 2,
        )
        if len(values) > N_BINS:
            is_special = (values == 0) | (values == MISSING_SENTINEL)
            is_special_edge = is_special[:-1] | is_special[1:]
            cum_counts = np.cumsum(np.append(0, counts * ~is_special))
            # Using the midpoint rank puts a frequent value in a different quantile from both of its neighbours.
            quantile = (
                (cum_counts[:-1] + cum_counts[1:])
                * (N_BINS - is_special_edge.sum())
                // (2 * cum_counts[-1])
            )
            edges = edges[is_special_edge | (np.diff(quantile) > 0)]
        thresholds[feature, : len(edges)] = edges
    return thresholds


def _draw_bootstrap_sample(places: np.ndarray, key: np.ndarray) -> BootstrapSample:
    hashes = _splitmix64(places.view(np.uint64) + key) >> 48
    weights = _take_unchecked(_TIMES_BY_TICKET, hashes.view(np.int64))
    rows = np.flatnonzero(weights > 0)
    return BootstrapSample(
        rows, _take_unchecked(weights, rows), np.zeros(len(rows), np.intp)
    )


def _serialize(arrays: np.ndarray | tuple) -> bytes:
    pickled = pickle.dumps(arrays)
    return pickle.dumps((pa.compress(pickled, "zstd", asbytes=True), len(pickled)))


def _deserialize(packed: bytes) -> np.ndarray | tuple:
    return pickle.loads(pa.decompress(*pickle.loads(packed), "zstd"))


def _splitmix64(numbers: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function."""
    numbers = numbers ^ numbers >> 30
    numbers *= np.uint64(0xBF58476D1CE4E5B9)
    numbers ^= numbers >> 27
    numbers *= np.uint64(0x94D049BB133111EB)
    numbers ^= numbers >> 31
    return numbers


def _take_unchecked(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Gather ``values`` without bounds checking. The indexes in ``places`` must be in range."""
    return values.take(places, mode="wrap")


def _run_starts(keys: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def _segment_sums(values: np.ndarray, run_starts: np.ndarray) -> np.ndarray:
    """Return the sum of each run. For short runs this is faster than ``reduceat``."""
    cumulative = np.cumsum(values)
    return np.diff(
        np.append(cumulative.take(run_starts[1:] - 1), cumulative[-1:]), prepend=0
    )


def _sum_by_key(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Collapse each run of consecutive equal keys into one key and sum its ``weights``."""
    run_starts = _run_starts(keys)
    return _take_unchecked(keys, run_starts), _segment_sums(
        weights.astype(np.int64, copy=False), run_starts
    )


def _segment_cumsum(values: np.ndarray, run_starts: np.ndarray) -> np.ndarray:
    """Return cumulative sums that reset at the start of each run."""
    increments = values.copy()
    increments[run_starts[1:]] -= _segment_sums(values, run_starts)[:-1]
    return np.cumsum(increments, out=increments)
