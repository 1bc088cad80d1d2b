"""Multiclass gradient-boosted trees with softmax loss, trained on the full dataset with Spark.

MLlib only supports binary boosting, and one model per rating would need 22 times as many passes. Here each tree is
multi-output: every leaf holds one Newton step per class. Any node with at least two rows may be split.

Examples are partitioned by row into bands and by feature into stripes, and each task builds the histograms for one
(band, stripe) tile. A shuffle merges histograms across bands, and only the best splits are collected. Every split is
evaluated on all sampled rows and all classes. Each band carries its running margins, which are checkpointed to the
shared folder every few trees, so cost is linear in the number of rounds and any task can be retried.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from typing import Any, ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from notchwork.functions.scale import RATING_SCALE
from notchwork.models.arrays import (
    compute_accuracies,
    iter_dense_matrices,
    map_features,
)
from notchwork.models.binning import compute_split_thresholds
from notchwork.models.example_blocks import as_rows
from notchwork.models.histograms import (
    BinnedFeatures,
    SplitCandidates,
    Histogram,
    Splits,
    Tile,
    Tree,
    best_splits,
    compute_derivatives,
    compute_leaf_sums,
    compute_margins,
    compute_newton_steps,
    softmax,
)
from notchwork.models.layout import FeatureLayout
from notchwork.session import broadcast_with_code
from notchwork.sources.folders import read_json, scratch_folder, write_json, write_table

# Every band emits histograms on every pass, so bands are as large as task memory allows. Each row counts toward the
# limit once per fit, which caps the margins at 70 MB. Text bins have a separate limit.
BAND_ROWS = 6 * 2**16
BAND_TEXT_BYTES = 2**26
STRIPES = 8
# Maximum number of fits that share passes during a search, provided they need no more bands than a single fit.
FITS_AT_ONCE = 6
TREES_BETWEEN_STORES = 16

_N_CLASSES = len(RATING_SCALE)
_ROWS_AT_ONCE = 2**13
_BAND = "places binary, notches binary, figures binary, text_of binary, texts binary, margins binary"
# Sentinel key for the leaf sums of a pass. Histograms are keyed by (tree, stripe, node group).
_LEAVES = (-1, 0, 0)


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. ``row_share`` and ``column_share`` are the per-tree row and feature sampling rates.

    With ``overlap``, training is pipelined: each pass starts a new tree and adds a level to every growing tree, so a
    fit takes rounds + depth passes instead of rounds * depth. A tree's upper splits then use gradients that omit the
    last few trees, while its leaf values account for all of them. To avoid duplicating those trees, its root splits on
    a different feature, or waits for them if no other feature has any gain. Otherwise, trees are grown sequentially.
    """

    n_rounds: int = 100
    max_depth: int = 6
    learning_rate: float = 0.1
    row_share: float = 1.0
    column_share: float = 1.0
    overlap: bool = True

    RANGES: ClassVar = {
        "n_rounds": (50, 300),
        "max_depth": (3, 15),
        "learning_rate": (0.01, 0.3),
        "row_share": (0.5, 1.0),
        "column_share": (0.5, 1.0),
    }
    APPLIED_AFTER_FIT: ClassVar = ("n_rounds",)

    @staticmethod
    def sharing_a_fit(param_group: list[BoostingParams]) -> list[BoostingParams]:
        return param_group


@dataclass(frozen=True)
class BoostedTrees:
    """A trained ensemble with one class per rating notch. ``gains`` holds the per-feature split gains of each tree."""

    cuts: SplitCandidates
    prior: np.ndarray
    trees: list[Tree]
    gains: list[np.ndarray]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        layout: FeatureLayout,
        params: BoostingParams,
        seed: int,
    ) -> BoostedTrees:
        """Train a model to predict ``notch`` from ``features``. ``place`` determines which trees sample each row."""
        return _fit_models(examples, layout, [params], seed)[0]

    @classmethod
    def search(
        cls,
        examples: DataFrame,
        validation: DataFrame,
        layout: FeatureLayout,
        param_groups: list[list],
        seed: int,
    ) -> Iterator[tuple[list[BoostedTrees], list[float]]]:
        """Yield the ensembles and their validation accuracies for each parameter group."""
        longest = [
            max(group, key=lambda params: params.n_rounds) for group in param_groups
        ]
        for group, model in zip(
            param_groups, _fit_models(examples, layout, longest, seed), strict=True
        ):
            prefixes = [slice(params.n_rounds) for params in group]
            ensembles = [
                replace(model, trees=model.trees[prefix], gains=model.gains[prefix])
                for prefix in prefixes
            ]
            yield ensembles, compute_accuracies(validation, ensembles)

    @property
    def n_features(self) -> int:
        return len(self.cuts.thresholds)

    def probabilities(self, matrix: np.ndarray) -> np.ndarray:
        zero_margins = np.zeros((len(matrix), _N_CLASSES))
        return softmax(
            compute_margins(
                BinnedFeatures.of(self.cuts.to_bins(matrix)), self.trees, zero_margins
            ),
            self.prior,
        )

    def with_probabilities(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "probabilities", map_features(self.probabilities, self.n_features)
        )

    def importances(self) -> list[float]:
        """Return each feature's fraction of the total split gain."""
        return (sum(self.gains) / (np.sum(self.gains) or 1.0)).tolist()

    def save(self, spark: SparkSession, folder: str) -> None:
        ensemble = {
            "thresholds": [
                feature_thresholds.tolist()
                for feature_thresholds in self.cuts.thresholds
            ],
            "prior": self.prior.tolist(),
            "gains": [tree_gains.tolist() for tree_gains in self.gains],
            "trees": [
                {
                    "levels": [level.tolist() for level in tree.levels],
                    "values": tree.values.tolist(),
                }
                for tree in self.trees
            ],
        }
        write_json(spark, f"{folder}/ensemble.json", ensemble)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: str,
        layout: FeatureLayout,
        params: BoostingParams,
    ) -> BoostedTrees:
        ensemble = read_json(spark, f"{folder}/ensemble.json")
        trees = [
            Tree(list(map(np.array, tree["levels"])), np.array(tree["values"]))
            for tree in ensemble["trees"]
        ]
        gains = list(np.array(ensemble["gains"]))
        return cls(
            SplitCandidates(ensemble["thresholds"]),
            np.array(ensemble["prior"]),
            trees,
            gains,
        )


@dataclass
class _FitState:
    """Training state of one model, sent to the tasks on each pass.

    ``pending`` holds finished trees not yet applied to the checkpointed margins. ``unfinished`` holds trees without
    leaf values, keyed by tree ID, and ``growing`` holds the IDs of those that still need another level.
    """

    prior: np.ndarray
    params: BoostingParams
    seed: int
    n_begun: int = 0
    pending: list[Tree] = field(default_factory=list)
    unfinished: dict[int, Tree] = field(default_factory=dict)
    growing: set[int] = field(default_factory=set)

    @property
    def is_done(self) -> bool:
        return self.n_begun == self.params.n_rounds and not self.unfinished

    def begin_tree_if_due(self) -> None:
        if self.n_begun < self.params.n_rounds and (
            self.params.overlap or not self.unfinished
        ):
            self.unfinished[self.n_begun] = Tree()
            if self.params.max_depth > 0:
                self.growing.add(self.n_begun)
            self.n_begun += 1

    def _roots_taken(self, tree_id: int) -> list[int]:
        """Return the root features of earlier unfinished trees, which are excluded when choosing this tree's root."""
        if self.unfinished[tree_id].levels:
            return []
        return [
            tree.levels[0][0, 0]
            for other_id, tree in self.unfinished.items()
            if other_id < tree_id and tree.levels
        ]

    def add_up(
        self, band: _Band, margins: np.ndarray, tile: Tile, stripe: int
    ) -> Iterator[tuple[tuple, Any]]:
        """Yield one tile's histograms for the growing trees, and the oldest tree's leaf sums once it is fully grown."""
        derivatives = np.empty((2 * _N_CLASSES, len(margins)), np.int32)
        for rows in (
            slice(start, start + _ROWS_AT_ONCE)
            for start in range(0, len(margins), _ROWS_AT_ONCE)
        ):
            current_margins = compute_margins(
                band.bins.of_rows(rows), self.pending, margins[rows]
            )
            derivatives[:, rows] = compute_derivatives(
                band.notches[rows], current_margins, self.prior
            )
        gradients = np.asfortranarray(derivatives[:_N_CLASSES])
        for tree_id, tree in self.unfinished.items():
            row_mask, feature_mask = draws(
                self.params, self.seed, tree_id, band.places, band.bins.n_features
            )
            if tree_id in self.growing:
                feature_mask[self._roots_taken(tree_id)] = False
                for group, histogram in tile.histograms(
                    tree, gradients, row_mask, feature_mask
                ):
                    yield (tree_id, stripe, group), tuple(histogram)
            elif tree_id == min(self.unfinished) and stripe == tree_id % STRIPES:
                yield _LEAVES, compute_leaf_sums(
                    tree, band.bins, derivatives * row_mask
                )

    def advance(self, results: dict[tuple, Any], model: BoostedTrees) -> None:
        """Apply the splits and leaf values from a pass, and add the gains and any finished tree to ``model``."""
        deferrable_ids = set(filter(self._roots_taken, self.growing))
        for tree_id in sorted(self.growing):
            tree = self.unfinished[tree_id]
            splits = Splits.best_of(
                [candidate for key, candidate in results.items() if key[0] == tree_id]
            )
            if len(splits.node):
                tree.add_level(splits, model.cuts)
                np.add.at(
                    model.gains[tree_id], model.cuts.feature[splits.cut], splits.gain
                )
            if (
                not (len(splits.node) or tree_id in deferrable_ids)
                or len(tree.levels) == self.params.max_depth
            ):
                self.growing.remove(tree_id)
        if _LEAVES in results:
            oldest = self.unfinished.pop(min(self.unfinished))
            oldest.values = self.params.learning_rate * compute_newton_steps(
                results[_LEAVES]
            )
            self.pending.append(oldest)
            model.trees.append(oldest)


class _Band(NamedTuple):
    """A batch of examples serialized as a single row. ``margins`` has shape (fits, rows, classes)."""

    places: np.ndarray
    notches: np.ndarray
    bins: BinnedFeatures
    margins: np.ndarray

    @classmethod
    def read(cls, record: Row | dict) -> _Band:
        places = np.frombuffer(record["places"], np.int64)
        text_index = np.frombuffer(record["text_of"], np.int64)
        numeric_bins, text_bins = (
            np.frombuffer(record[name], np.uint8) for name in ("figures", "texts")
        )
        bins = BinnedFeatures(
            numeric_bins.reshape(len(places), -1),
            text_index,
            text_bins.reshape(text_index[-1] + 1, -1),
        )
        margins = np.frombuffer(record["margins"]).reshape(-1, len(places), _N_CLASSES)
        return cls(places, np.frombuffer(record["notches"], np.uint8), bins, margins)

    def to_batch(self) -> pa.RecordBatch:
        arrays = {
            "places": self.places,
            "notches": self.notches,
            **self.bins._asdict(),
            "margins": self.margins,
        }
        return pa.record_batch(
            {name: [array.tobytes()] for name, array in arrays.items()}
        )


def draws(
    params: BoostingParams, seed: int, tree_id: int, places: np.ndarray, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tree's row and feature sampling masks, which are deterministic across tasks and passes."""
    rng = np.random.default_rng([abs(seed), tree_id])
    row_hashes = places.view(np.uint64) * (rng.integers(2**64, dtype=np.uint64) | 1)
    return (
        row_hashes / 2**64 <= params.row_share,
        rng.permutation(n_features) < params.column_share * n_features,
    )


def _fit_models(
    examples: DataFrame,
    layout: FeatureLayout,
    settings: list[BoostingParams],
    seed: int,
) -> list[BoostedTrees]:
    examples = as_rows(examples)
    class_sizes = np.zeros(_N_CLASSES)
    for notch, size in examples.groupBy("notch").count().collect():
        class_sizes[notch] = size
    cuts = SplitCandidates(compute_split_thresholds(examples, layout.size))
    models = []
    fits = [
        _FitState(class_sizes / class_sizes.sum(), params, seed) for params in settings
    ]
    with scratch_folder(examples.sparkSession) as folder:
        blocks = write_table(_to_binned_blocks(examples, cuts, layout.n_terms), folder)
        text_bytes = blocks.agg(F.sum(F.length("texts"))).first()[0]
        n_rows = int(class_sizes.sum())
        n_bands = math.ceil(max(n_rows / BAND_ROWS, text_bytes / BAND_TEXT_BYTES))
        group_size = min(FITS_AT_ONCE, n_bands * BAND_ROWS // n_rows)
        for start in range(0, len(fits), group_size):
            models += _fit_model_group(
                blocks, n_bands, cuts, fits[start : start + group_size]
            )
    return models


def _fit_model_group(
    blocks: DataFrame, n_bands: int, cuts: SplitCandidates, fits: list[_FitState]
) -> list[BoostedTrees]:
    spark = blocks.sparkSession
    models = [
        BoostedTrees(
            cuts, fit.prior, [], list(np.zeros((fit.params.n_rounds, len(cuts.start))))
        )
        for fit in fits
    ]
    bands = _merge_into_bands(blocks.repartition(n_bands), len(fits))
    broadcast_cuts = broadcast_with_code(spark, cuts)
    with ExitStack() as cleanup:
        while not all(fit.is_done for fit in fits):
            with cleanup.pop_all():
                bands = write_table(
                    _apply_pending_trees(bands, fits),
                    cleanup.enter_context(scratch_folder(spark)),
                )
            for fit in fits:
                fit.pending = []
            # Many passes read the same bands, so persist them as an RDD to plan and convert them only once.
            bands_rdd = bands.coalesce(n_bands).rdd.persist(
                StorageLevel.MEMORY_AND_DISK
            )
            cleanup.callback(bands_rdd.unpersist)
            tiles = spark.sparkContext.union([bands_rdd] * STRIPES)
            while (
                not all(fit.is_done for fit in fits)
                and max(len(fit.pending) for fit in fits) < TREES_BETWEEN_STORES
            ):
                for fit in fits:
                    fit.begin_tree_if_due()
                for fit, results, model in zip(
                    fits,
                    _pass(tiles, n_bands, broadcast_cuts, fits),
                    models,
                    strict=True,
                ):
                    fit.advance(results, model)
    broadcast_cuts.unpersist()
    return models


def _pass(
    tiles: RDD, n_bands: int, cuts: Broadcast, fits: list[_FitState]
) -> list[dict[tuple, Any]]:
    """Return each fit's best splits per merged histogram and its leaf sums. ``tiles`` repeats the bands per stripe."""
    tasks_per_stripe = tiles.getNumPartitions() // STRIPES

    def aggregate_partition(
        partition_id: int, records: Iterator[Row]
    ) -> Iterator[tuple[tuple, Any]]:
        stripe = partition_id // tasks_per_stripe
        for band in map(_Band.read, records):
            tile = Tile(
                band.bins, np.arange(stripe, band.bins.n_features, STRIPES), cuts.value
            )
            for i, fit in enumerate(fits):
                if not fit.is_done:
                    yield from (
                        ((i, key), sums)
                        for key, sums in fit.add_up(band, band.margins[i], tile, stripe)
                    )

    def merge(left: Any, right: Any) -> Any:
        return (
            tuple(Histogram(*left) + Histogram(*right))
            if isinstance(left, tuple)
            else left + right
        )

    def find_splits(sums: Any) -> Any:
        return (
            tuple(best_splits(Histogram(*sums), cuts.value))
            if isinstance(sums, tuple)
            else sums
        )

    sums_rdd = tiles.mapPartitionsWithIndex(aggregate_partition)
    results = [{} for _ in fits]
    # Keys are disjoint across stripes, so the shuffle is only needed when there are multiple bands.
    results_rdd = (
        sums_rdd.reduceByKey(merge, tiles.getNumPartitions())
        if n_bands > 1
        else sums_rdd
    ).mapValues(find_splits)
    for (i, key), result in results_rdd.collect():
        results[i][key] = result
    results_rdd.cleanShuffleDependencies()
    return results


def _to_binned_blocks(
    examples: DataFrame, cuts: SplitCandidates, n_terms: int
) -> DataFrame:
    """Bin the examples into small bands without margins. There is no shuffle, so a company's rows stay together."""

    def bin_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for matrix in iter_dense_matrices(rows["features"], len(cuts.start)):
                chunk = rows[: len(matrix)]
                rows = rows[len(matrix) :]
                notches = chunk["notch"].to_numpy().astype(np.uint8)
                bins = BinnedFeatures.of(cuts.to_bins(matrix), n_terms)
                yield _Band(
                    chunk["place"].to_numpy(), notches, bins, np.empty(0)
                ).to_batch()

    return examples.mapInArrow(bin_rows, _BAND)


def _merge_into_bands(blocks: DataFrame, n_fits: int) -> DataFrame:
    """Merge the blocks of each partition into a single band."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if parts := [
            _Band.read(record) for batch in batches for record in batch.to_pylist()
        ]:
            places, notches, bins, _ = zip(*parts, strict=True)
            margins = np.zeros((n_fits, sum(map(len, places)), _N_CLASSES))
            yield _Band(
                np.concatenate(places),
                np.concatenate(notches),
                BinnedFeatures.stacked(bins),
                margins,
            ).to_batch()

    return blocks.mapInArrow(merge_partition, _BAND)


def _apply_pending_trees(bands: DataFrame, fits: list[_FitState]) -> DataFrame:
    pending = [fit.pending for fit in fits]

    def update_margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for band in (
            _Band.read(record) for batch in batches for record in batch.to_pylist()
        ):
            margins = [
                compute_margins(band.bins, trees, base)
                for trees, base in zip(pending, band.margins, strict=True)
            ]
            yield band._replace(margins=np.array(margins)).to_batch()

    return bands.mapInArrow(update_margins, _BAND) if any(pending) else bands
