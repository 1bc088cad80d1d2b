"""Mine hard negatives for contrastive training using a secondary sort.

A hard negative has a different label from the anchor but scores nearly as high as one of the anchor's positives.
A row that scores even higher is more likely mislabelled, so each positive defines a score *window* below its own.

Anchors are scored against all rows in tiles of bounded size. Each scored pair is encoded as a composite key of
anchor, descending score and id, and the shuffle partitions the keys by anchor and sorts them. A single pass over
the sorted keys opens a window at each positive and fills it with subsequent negatives, keeping only the windows
in memory.

Most pairs cannot fill a window. A first pass over the tiles determines each anchor's window bounds, so that in
the second pass each tile emits only its top few pairs per window. The result is the same as sorting all pairs.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from notchwork.functions.numbers import is_finite
from notchwork.llm.arrays import from_byte_buffer, concat_ranges
from notchwork.llm.scratch import keeping_only_its_result, store
from notchwork.operators.groups import top_n_per_key

TRIPLETS = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
# Approximate upper bound on both the number of anchors and the number of rows in a tile.
TILE_SIDE = 8192
KEYS_PER_PARTITION = 1_000_000

_SCORES_AT_ONCE = 2**18
_HIGHEST_SCORE = 2**63 - 1
_NO_SCORE = -(2**63)
# Fields are big-endian and unsigned, so keys sort bytewise in field order. On tied scores, positives sort first.
_KEY_FIELDS = np.dtype(
    [("anchor", ">u8"), ("score", ">u8"), ("is_negative", "u1"), ("id", ">u8")]
)
_KEY_FORMAT = ">QQ?Q"


@dataclass(frozen=True)
class MiningConfig:
    """Settings for hard negative mining.

    Each of an anchor's top ``n_positives`` gets up to ``n_negatives`` that score between ``lowest`` and ``highest``
    percent of that positive's score. Vector components are multiplied by ``scale`` and floored, so scores are
    integers and reproducible across machines.
    """

    n_positives: int = 5
    n_negatives: int = 3
    lowest: int = 50
    highest: int = 95
    scale: int = 256

    def __post_init__(self) -> None:
        if (
            min(self.n_positives, self.n_negatives, self.scale) < 1
            or not 0 <= self.lowest < self.highest <= 100
        ):
            raise ValueError(
                f"Counts and scale must be positive, and percentages ascend within 0 to 100: {self}"
            )

    def window(self, positive_score: int) -> tuple[int, int]:
        """Return the inclusive score bounds for a hard negative. The range is empty if ``positive_score`` < 0."""
        return (
            -(-self.lowest * positive_score // 100),
            self.highest * positive_score // 100,
        )


@keeping_only_its_result
def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return triplets with the ``TRIPLETS`` schema for the rows of ``embeddings`` that match ``is_anchor``.

    The input needs ``vec_id``, ``embedding`` and ``label`` columns; others are ignored. A row's score is its inner
    product with the anchor, and rows are ranked by descending score, then ascending id. Positives are the top-ranked
    other rows with the anchor's label, and ``rank`` numbers the negatives of each positive from 1.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Rows are deduplicated
    by id, keeping the first by label and vector. Shorter vectors, including empty ones, are zero-padded, and scores
    are clamped to the 64-bit range. Empty input yields no triplets.
    """
    spark = embeddings.sparkSession
    rows = store(_deduplicate_embeddings(embeddings, is_anchor))
    anchors = store(rows.where("is_anchor"))
    n_anchors = anchors.count()
    grid = _TileGrid(
        anchor_blocks=max(math.ceil(n_anchors / TILE_SIDE), 1),
        row_blocks=max(
            math.ceil(rows.count() / TILE_SIDE), spark.sparkContext.defaultParallelism
        ),
    )

    tile_scores = grid.sweep(
        anchors,
        rows,
        lambda *tile: _top_positive_scores(*tile, mining),
        "id long, score long",
    )
    top_scores = top_n_per_key(tile_scores, "id", [F.desc("score")], mining.n_positives)
    scored_anchors = store(
        anchors.join(
            top_scores.groupBy("id").agg(
                F.collect_list("score").alias("positive_scores")
            ),
            "id",
        )
    )
    keys = grid.sweep(
        scored_anchors,
        rows,
        lambda *tile: _candidate_pair_keys(*tile, mining),
        "key binary",
    )

    max_keys = (
        n_anchors * grid.row_blocks * mining.n_positives * (1 + mining.n_negatives)
    )
    n_partitions = max(
        math.ceil(max_keys / KEYS_PER_PARTITION), spark.sparkContext.defaultParallelism
    )
    sorted_rdd = keys.rdd.map(
        lambda row: (bytes(row[0]), None)
    ).repartitionAndSortWithinPartitions(
        n_partitions, lambda key: zlib.crc32(key[: _KEY_FIELDS["anchor"].itemsize])
    )
    triplets = sorted_rdd.mapPartitions(
        lambda pairs: generate_triplets((unpack_key(key) for key, _ in pairs), mining)
    )
    return spark.createDataFrame(triplets, TRIPLETS, verifySchema=False)


def encode_sort_keys(
    anchors: np.ndarray, scores: np.ndarray, is_negative: bool, ids: np.ndarray
) -> pa.Array:
    """Encode pairs as binary keys that sort by anchor, descending score, ``is_negative`` and id."""
    keys = np.empty(len(ids), _KEY_FIELDS)
    for name, values in (("anchor", anchors), ("score", ~scores), ("id", ids)):
        keys[name] = values.view(np.uint64) ^ np.uint64(2**63)
    keys["is_negative"] = is_negative
    return from_byte_buffer(
        keys.view(np.uint8), np.arange(len(keys) + 1) * keys.itemsize
    ).cast(pa.binary())


def unpack_key(key: bytes) -> tuple[int, int, bool, int]:
    anchor, score, is_negative, candidate_id = struct.unpack(_KEY_FORMAT, key)
    return anchor - 2**63, _HIGHEST_SCORE - score, is_negative, candidate_id - 2**63


@dataclass
class _ScoreWindow:
    positive: int
    positive_score: int
    floor: int
    ceiling: int
    n_filled: int = 0


def generate_triplets(
    pairs: Iterable[tuple[int, int, bool, int]], mining: MiningConfig
) -> Iterator[tuple]:
    """Stream triplets from sorted, unpacked keys, yielding each one as soon as its negative is read."""
    for anchor, anchor_pairs in groupby(pairs, itemgetter(0)):
        windows: list[_ScoreWindow] = []
        for _, score, is_negative, candidate_id in anchor_pairs:
            if is_negative:
                for window in windows:
                    if (
                        window.n_filled < mining.n_negatives
                        and window.floor <= score <= window.ceiling
                    ):
                        window.n_filled += 1
                        yield anchor, window.positive, window.n_filled, candidate_id, window.positive_score, score
            elif len(windows) < mining.n_positives:
                windows.append(_ScoreWindow(candidate_id, score, *mining.window(score)))


def _deduplicate_embeddings(embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    all_finite = F.forall(F.col("embedding").cast("array<double>"), is_finite)
    return (
        embeddings.where(
            F.col("vec_id").isNotNull() & F.col("label").isNotNull() & all_finite
        )
        .select(
            F.col("vec_id").cast("long").alias("id"),
            F.struct(F.col("label").cast("string").alias("label"), "embedding").alias(
                "row"
            ),
            is_anchor.alias("is_anchor"),
        )
        .groupBy("id")
        .agg(F.min("row").alias("row"), F.bool_or("is_anchor").alias("is_anchor"))
        .select("id", "row.*", "is_anchor")
    )


class _TileGrid(NamedTuple):
    """Grid of anchor and row blocks, hash-partitioned by id so that frequent labels or vectors cause no skew."""

    anchor_blocks: int
    row_blocks: int

    def sweep(
        self,
        anchors: DataFrame,
        rows: DataFrame,
        tile_func: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        def group_by_tile(
            df: DataFrame, hash_dim: str, replica_dim: str
        ) -> GroupedData:
            bucketed_df = df.withColumn(
                hash_dim,
                F.pmod(F.xxhash64("id"), F.lit(getattr(self, hash_dim))).cast("int"),
            )
            replica_ids = F.explode(
                F.sequence(F.lit(0), F.lit(getattr(self, replica_dim) - 1))
            )
            return bucketed_df.withColumn(replica_dim, replica_ids).groupBy(
                *self._fields
            )

        tiles = group_by_tile(anchors, *self._fields).cogroup(
            group_by_tile(rows, *reversed(self._fields))
        )
        return tiles.applyInArrow(
            lambda tile_anchors, tile_rows: tile_func(tile_anchors, tile_rows), schema
        )


class _ScoreStrip(NamedTuple):
    """Scores for a batch of anchors against all rows of a tile, with columns in the order of ``ids``.

    ``same`` holds the scores of rows with the anchor's label, excluding the anchor itself. ``different`` holds
    the scores of rows with any other label.
    """

    anchors: pa.Table
    ids: np.ndarray
    same: np.ndarray
    different: np.ndarray


def _iter_score_strips(
    anchors: pa.Table, rows: pa.Table, scale: int
) -> Iterator[_ScoreStrip]:
    if not len(anchors) or not len(rows):
        return
    rows = rows.sort_by("id")
    ids = rows["id"].to_numpy()
    labels = rows["label"].combine_chunks().dictionary_encode()
    # Components beyond the longest vector of either side would only be multiplied by zero padding.
    width = min(
        pc.max(pc.list_value_length(side["embedding"])).as_py()
        for side in (anchors, rows)
    )
    vectors = _quantize(rows["embedding"], width, scale)
    batch_size = max(_SCORES_AT_ONCE // len(rows), 1)
    for start in range(0, len(anchors), batch_size):
        batch = anchors.slice(start, batch_size)
        scores = _inner_products(_quantize(batch["embedding"], width, scale), vectors)
        anchor_labels = (
            pc.index_in(batch["label"], labels.dictionary).fill_null(-1).to_numpy()
        )
        same_label = anchor_labels[:, None] == labels.indices.to_numpy()
        not_self = batch["id"].to_numpy()[:, None] != ids
        yield _ScoreStrip(
            batch,
            ids,
            np.where(same_label & not_self, scores, _NO_SCORE),
            np.where(same_label, _NO_SCORE, scores),
        )


def _top_positive_scores(
    anchors: pa.Table, rows: pa.Table, mining: MiningConfig
) -> pa.Table:
    """Return each anchor's top scores among the tile's rows with the same label."""
    ids, scores = [], []
    for strip in _iter_score_strips(anchors, rows, mining.scale):
        for anchor_idx, _, top_scores in _pop_top_scores(
            strip.same, mining.n_positives, _NO_SCORE + 1
        ):
            ids.append(strip.anchors["id"].to_numpy()[anchor_idx])
            scores.append(top_scores)
    return pa.table(
        {
            "id": pa.chunked_array(ids, pa.int64()),
            "score": pa.chunked_array(scores, pa.int64()),
        }
    )


def _candidate_pair_keys(
    anchors: pa.Table, rows: pa.Table, mining: MiningConfig
) -> pa.Table:
    """Return the distinct sort keys of the tile's candidate positives and its top negatives for each window."""
    keys = []
    for strip in _iter_score_strips(anchors, rows, mining.scale):
        positive_scores = strip.anchors["positive_scores"].to_pylist()
        candidates = [
            (
                False,
                _pop_top_scores(
                    strip.same,
                    mining.n_positives,
                    np.array(list(map(min, positive_scores))),
                ),
            )
        ]
        for i in range(mining.n_positives):
            min_scores, max_scores = np.array(
                [mining.window(scores[i % len(scores)]) for scores in positive_scores]
            ).T
            masked_scores = np.where(
                strip.different <= max_scores[:, None], strip.different, _NO_SCORE
            )
            candidates.append(
                (True, _pop_top_scores(masked_scores, mining.n_negatives, min_scores))
            )
        anchor_ids = strip.anchors["id"].to_numpy()
        for is_negative, pairs in candidates:
            anchor_idx, candidate_idx, scores = map(
                np.concatenate, zip(*pairs, strict=True)
            )
            keys.append(
                encode_sort_keys(
                    anchor_ids[anchor_idx],
                    scores,
                    is_negative,
                    strip.ids[candidate_idx],
                )
            )
    return pa.table({"key": pa.chunked_array(keys, pa.binary()).unique()})


def _pop_top_scores(
    scores: np.ndarray, n: int, min_scores: np.ndarray | int
) -> list[tuple[np.ndarray, ...]]:
    """Remove each row's top ``n`` scores in place, breaking ties by lowest column index.

    Return (row indices, column indices, scores) for each rank, omitting scores below ``min_scores``.
    """
    row_idx, results = np.arange(len(scores)), []
    for _ in range(n):
        col_idx = scores.argmax(axis=1)
        top_scores = scores[row_idx, col_idx]
        scores[row_idx, col_idx] = _NO_SCORE
        valid_idx = np.flatnonzero(top_scores >= min_scores)
        results.append((valid_idx, col_idx[valid_idx], top_scores[valid_idx]))
    return results


def _quantize(vectors: pa.ChunkedArray, width: int, scale: int) -> np.ndarray:
    """Scale and floor the components. They remain floats, which represent the results exactly at any magnitude."""
    lengths = pc.list_value_length(vectors).to_numpy()
    row_idx = np.repeat(np.arange(len(lengths)), lengths)
    col_idx = concat_ranges(0, lengths)
    max_value = np.finfo(float).max / (2 * scale)
    values = np.floor(
        pc.list_flatten(vectors).to_numpy().astype(float).clip(-max_value, max_value)
        * scale
    )
    matrix = np.zeros((len(lengths), width))
    in_bounds = col_idx < width
    matrix[row_idx[in_bounds], col_idx[in_bounds]] = values[in_bounds]
    return matrix


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products, clamped to the 64-bit range.

    Floats sum integers exactly below 2**53. Pairs with large norms fall back to arbitrary-precision integers.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        scores = np.einsum("ad,rd->ar", left, right).astype(np.int64)
        left_norms, right_norms = (
            np.linalg.norm(side, axis=1) + 1 for side in (left, right)
        )
        if left_norms.max() * right_norms.max() < 2**52:
            return scores
        large_norm_pairs = np.argwhere(np.outer(left_norms, right_norms) >= 2**52)
    for i, j in large_norm_pairs:
        exact_score = sum(
            int(x) * int(y) for x, y in zip(left[i], right[j], strict=True)
        )
        scores[i, j] = max(-_HIGHEST_SCORE, min(exact_score, _HIGHEST_SCORE))
    return scores
