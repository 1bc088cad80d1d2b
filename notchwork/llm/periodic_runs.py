"""Detection of periodic runs (exact word-level tandem repeats), such as repetition loops in generated text.

Word ``i`` is a *match* for period ``q`` if it equals word ``i + q``. A run is a maximal interval of matches
plus the ``q`` words after it. Periods are processed in *octaves*, from ``2**k`` up to twice that. For each octave,
*boundaries* are placed at a stride small enough that the matches of any run with such a period include one.

Each boundary has a *tile*, a slice of the text that extends past the adjacent boundary on both sides. Tiles are
shuffled and processed independently: a forward and a backward Z-function from the boundary give the extent of the
matches for all periods in the octave (Main and Lorentz, 1984). The resulting fragments are shuffled by document
and period, and overlapping or adjacent ones are merged into runs. The work is O(n log n) for n words and is
parallelized across tasks even within a single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from notchwork.llm.arrays import (
    TokenizedTexts,
    borders,
    chunks,
    from_byte_buffer,
    concat_ranges,
    split_words,
)
from notchwork.llm.columns import (
    KEY_TYPE,
    attach,
    document_key,
    unused_column_name,
    text_or_empty,
    replace_text,
)
from notchwork.llm.scratch import store

_TILE_SCHEMA = (
    f"key {KEY_TYPE}, octave long, boundary long, n_before long, words binary"
)
_FRAGMENT_SCHEMA = f"key {KEY_TYPE}, boundary long, period long, start long, end long"
_RUNS_TYPE = "array<struct<start: long, period: long, length: long>>"
_WORD_CODE_DTYPE = np.dtype("<i4")
_TEXT_BATCH_BYTES = 2**20
_PROBES_PER_SIDE = 4


@dataclass(frozen=True)
class PeriodicityConfig:
    """A run is reported if it has at least ``min_words`` words and at least ``min_repeats`` full periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("A run holds its period at least twice")

    def stride(self, octave: int) -> int:
        """Return a lower bound on the number of matches in any run with a period in ``[octave, 2 * octave)``."""
        return max(self.min_words - (2 * octave - 1), (self.min_repeats - 1) * octave)


def find_runs(
    documents: DataFrame, config: PeriodicityConfig = PeriodicityConfig()
) -> DataFrame:
    """Return the ``runs`` of each document ``key`` that has any, sorted by ``start``, then ``period``.

    ``start``, ``period`` and ``length`` are measured in words, which are split on ASCII whitespace and compared
    exactly. Each run is maximal and is reported with its smallest period. Runs may overlap or be nested. A null
    or blank text has no runs, and duplicate rows are processed once.
    """

    def split_into_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"], _TEXT_BATCH_BYTES):
                yield from _build_tiles(
                    batch["key"][chunk], split_words(batch["text"][chunk]), config
                )

    def extract_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_find_fragments(tiles, config) for tiles in batches)

    texts = documents.select(document_key().alias("key"), text_or_empty().alias("text"))
    tiles = texts.mapInArrow(split_into_tiles, _TILE_SCHEMA).dropDuplicates(
        ["key", "octave", "boundary"]
    )
    runs = _merge_fragments(tiles.mapInArrow(extract_fragments, _FRAGMENT_SCHEMA))
    min_length = F.greatest(
        F.lit(config.min_words), config.min_repeats * F.col("period")
    )
    sorted_runs = F.sort_array(F.collect_list(F.struct("start", "period", "length")))
    return store(
        runs.where(F.col("length") >= min_length)
        .groupBy("key")
        .agg(sorted_runs.alias("runs"))
    )


def annotate_runs(
    documents: DataFrame, config: PeriodicityConfig = PeriodicityConfig()
) -> DataFrame:
    """Add ``runs`` (possibly empty) and ``strongest`` (the run with the highest length-to-period ratio, or null).

    Ties go to the first run. All rows are preserved, and duplicate rows get identical results.
    """

    def max_by_repeats(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    annotated = _with_runs(documents, "runs", config)
    return annotated.withColumn(
        "strongest", F.aggregate("runs", F.get("runs", 0), max_by_repeats)
    )


def collapse_runs(
    documents: DataFrame, config: PeriodicityConfig = PeriodicityConfig()
) -> DataFrame:
    """Truncate each run to its first period. Rows without runs, including those with null text, are unchanged."""
    runs_col = f"{unused_column_name(documents)}_runs"
    annotated = _with_runs(documents, runs_col, config)
    return replace_text(
        annotated, collapse_text(F.col("text"), F.col(runs_col)), F.size(runs_col) > 0
    ).drop(runs_col)


def _with_runs(
    documents: DataFrame, runs_col: str, config: PeriodicityConfig
) -> DataFrame:
    """Add ``runs_col``. Only documents with a candidate tile are materialized and joined; the rest skip the shuffle."""

    @F.arrow_udf("boolean")
    def has_candidate_tile(texts: pa.Array) -> pa.Array:
        is_candidate = np.zeros(len(texts), bool)
        for chunk in chunks(texts, _TEXT_BATCH_BYTES):
            for _, text_indices, _ in _find_candidate_boundaries(
                split_words(texts[chunk]), config
            ):
                is_candidate[chunk][text_indices] = True
        return pa.array(is_candidate)

    candidates = store(documents.where(has_candidate_tile(text_or_empty())))
    # The runs table grows with the corpus, so use a sort-merge join instead of a broadcast.
    annotated = attach(
        candidates,
        document_key(),
        find_runs(candidates, config).toDF("key", runs_col).hint("merge"),
    )
    non_candidates = documents.where(~has_candidate_tile(text_or_empty())).withColumn(
        runs_col, F.lit(None)
    )
    return annotated.unionByName(non_candidates).withColumn(
        runs_col, F.coalesce(runs_col, F.array().cast(_RUNS_TYPE))
    )


def collapse_text(text: Column, runs: Column) -> Column:
    """Remove the words after the first period of each run, along with the whitespace that precedes them."""

    @F.arrow_udf("string")
    def remove_repeats(texts: pa.Array, run_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.cast(pa.large_binary()), run_lists.to_pylist(), strict=True)
        return pa.array(
            [
                (
                    _remove_repeated_periods(raw_text.as_py(), text_runs)
                    if text_runs
                    else None
                )
                for raw_text, text_runs in pairs
            ],
            pa.string(),
        )

    # Only texts that have runs are sent to the Python worker.
    return F.coalesce(remove_repeats(F.when(F.array_size(runs) > 0, text), runs), text)


def z_function(items: list[int], n_positions: int) -> list[int]:
    """Return the longest common prefix length of ``items`` and each of its first ``n_positions`` suffixes."""
    z = [len(items)] + [0] * (n_positions - 1)
    terminated = [*items, None]
    left = right = 0
    for i in range(1, n_positions):
        if i < right and z[i - left] < right - i:
            z[i] = z[i - left]
            continue
        length = right - i if i < right else 0
        while terminated[length] == terminated[i + length]:
            length += 1
        if length:
            z[i], left, right = length, i, i + length
    return z


def find_tile_periods(
    words: list[int], boundary: int, octave: int, stride: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(period, n_before, n_after)`` for the octave's periods with at least ``stride`` matches around the boundary.

    ``n_before`` counts the matches before the boundary and ``n_after`` those at or after it. Non-primitive
    periods, whose words are a repetition of a shorter period, are skipped.
    """
    max_period = min(2 * octave - 1, len(words) - boundary - 1)
    z_forward = z_function(words[boundary:], max_period + 1)
    # The reversed words before the boundary, a separator, then the reversed words before the longest period's end.
    reversed_words = [
        *reversed(words[:boundary]),
        -1,
        *reversed(words[: boundary + max_period]),
    ]
    z_backward = z_function(reversed_words, boundary + max_period - octave + 2)
    smallest_period = 1
    for period in range(octave, max_period + 1):
        if (n_after := z_forward[period]) and n_after + (
            n_before := z_backward[boundary + 1 + max_period - period]
        ) >= stride:
            while smallest_period + z_forward[smallest_period] < period:
                smallest_period += 1
            if smallest_period == period or period % smallest_period:
                yield period, n_before, n_after


def _find_candidate_boundaries(
    words: TokenizedTexts, config: PeriodicityConfig
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each octave with the text indices and flattened word positions of the boundaries that pass the prefilter."""
    text_offsets, octave = borders(words.per_text), 1
    while (
        is_long_enough := words.per_text
        >= max(config.min_words, config.min_repeats * octave)
    ).any():
        stride = config.stride(octave)
        n_boundaries = np.where(
            is_long_enough, (words.per_text - octave - 1) // stride + 1, 0
        )
        text_indices = np.repeat(np.arange(len(n_boundaries)), n_boundaries)
        boundaries = (
            text_offsets[text_indices] + concat_ranges(0, n_boundaries) * stride
        )
        candidates = _prefilter_tiles(
            words.codes, boundaries, text_offsets[text_indices + 1], octave, stride
        )
        yield octave, text_indices[candidates], boundaries[candidates]
        octave *= 2


def _build_tiles(
    keys: pa.Array, words: TokenizedTexts, config: PeriodicityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield one batch of tiles per octave, with the words dictionary-encoded as integers."""
    text_offsets = borders(words.per_text)
    codes = words.codes.astype(_WORD_CODE_DTYPE)
    for octave, text_indices, boundaries in _find_candidate_boundaries(words, config):
        stride = config.stride(octave)
        starts = np.maximum(boundaries - stride, text_offsets[text_indices])
        sizes = (
            np.minimum(boundaries + stride + 2 * octave, text_offsets[text_indices + 1])
            - starts
        )
        yield pa.record_batch(
            {
                "key": keys.take(text_indices),
                "octave": np.full(len(boundaries), octave),
                "boundary": boundaries - text_offsets[text_indices],
                "n_before": boundaries - starts,
                "words": from_byte_buffer(
                    codes[concat_ranges(starts, sizes)],
                    borders(sizes) * _WORD_CODE_DTYPE.itemsize,
                ).cast(pa.binary()),
            }
        )
        octave *= 2


def _prefilter_tiles(
    codes: np.ndarray,
    boundaries: np.ndarray,
    text_ends: np.ndarray,
    octave: int,
    stride: int,
) -> np.ndarray:
    """Return the indices of candidate tiles. This keeps ordinary prose out of the shuffle, with no false negatives.

    ``stride`` matches around a boundary cover at least half a stride on one side of it. So for some period, the
    boundary must be a match, and so must a few probe positions sampled from one of those halves.
    """
    lookahead = sliding_window_view(
        np.pad(codes, (0, octave), constant_values=-1), octave
    )[boundaries + octave]
    tile_indices, period_offsets = np.nonzero(lookahead == codes[boundaries, None])
    positions = boundaries[tile_indices]
    shifted_positions = positions + octave + period_offsets
    probes = np.linspace(stride // 2, 0, _PROBES_PER_SIDE, endpoint=False).astype(int)[
        :, None
    ]

    def all_match(offsets: np.ndarray) -> np.ndarray:
        return (
            codes.take(positions + offsets, mode="clip")
            == codes.take(shifted_positions + offsets, mode="clip")
        ).all(axis=0)

    return np.unique(
        tile_indices[
            (shifted_positions < text_ends[tile_indices])
            & (all_match(probes) | all_match(-probes))
        ]
    )


def _find_fragments(tiles: pa.RecordBatch, config: PeriodicityConfig) -> pa.RecordBatch:
    """Return the intervals of matches as half-open ``[start, end)`` ranges of word positions in each document."""
    columns = (
        tiles[name].to_pylist() for name in ("octave", "boundary", "n_before", "words")
    )
    fragments = []
    for tile_index, (octave, boundary, n_before, words) in enumerate(
        zip(*columns, strict=True)
    ):
        extents = find_tile_periods(
            np.frombuffer(words, _WORD_CODE_DTYPE).tolist(),
            n_before,
            octave,
            config.stride(octave),
        )
        fragments += [
            (tile_index, boundary, period, boundary - before, boundary + after)
            for period, before, after in extents
        ]
    tile_indices, *fragment_columns = np.array(fragments, np.int64).reshape(-1, 5).T
    return pa.record_batch(
        [tiles["key"].take(tile_indices), *fragment_columns],
        ["key", "boundary", "period", "start", "end"],
    )


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent fragments per document and period. There is at most one per stride of words."""
    boundary_window = Window.partitionBy("key", "period").orderBy("boundary")
    after_gap = F.col("start") > F.lag("end", default=-1).over(boundary_window)
    return (
        fragments.withColumn("after_gap", after_gap)
        .withColumn("run", F.count_if("after_gap").over(boundary_window))
        .groupBy("key", "period", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select(
            "key",
            "start",
            "period",
            (F.col("end") - F.col("start") + F.col("period")).alias("length"),
        )
    )


def _remove_repeated_periods(text: bytes, runs: list[dict]) -> str:
    data = np.frombuffer(text, np.uint8)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    word_ends = np.flatnonzero(in_word & ~np.append(in_word[1:], False)) + 1
    keep_mask = np.ones(len(data), bool)
    for run in runs:
        keep_mask[
            word_ends[run["start"] + run["period"] - 1] : word_ends[
                run["start"] + run["length"] - 1
            ]
        ] = False
    return data[keep_mask].tobytes().decode(errors="replace")
