"""Exact substring deduplication: remove long passages that occur more than once in a corpus, using suffix sorting.

A *window* is the first ``min_bytes`` bytes of a suffix. It is repeated if an adjacent suffix in sorted order starts
with the same bytes. A global suffix array would be too large, so suffixes are partitioned into buckets by their
window's *anchor* (minimizer), the short substring with the smallest hash. Equal windows have equal anchors, so no
repeat is missed, and a suffix whose anchor occurs only once in the corpus is unique and needs no sorting.

Consecutive windows with the same anchor form a *run*, which is shuffled as a single substring. Identical runs are
deduplicated and counted before sorting. A skewed bucket is split further by the hash of the whole window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notchwork.llm.arrays import borders, changes, chunks, concat_ranges, to_byte_buffer
from notchwork.llm.columns import (
    KEY_TYPE,
    attach,
    document_key,
    indices,
    let,
    unused_column_name,
    text_or_empty,
    replace_text,
)
from notchwork.llm.scratch import keeping_only_its_result, store
from notchwork.llm.suffix_sort import SuffixSorter, sliding_windows

MIN_REPEAT_BYTES = 200
SHARD_BYTES = 4 * 2**20

_WINDOW_BATCH_SIZE = 2**15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_RUN_FIELDS = ("start", "n_windows", "anchor", "content", "anchor_recurs")
_RUNS_TYPE = "array<struct<start: int, n_windows: int, anchor: long, content: long, anchor_recurs: boolean>>"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


@keeping_only_its_result
def find_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the ``key`` of each document with repeats and its sorted, maximal ``spans`` of repeated UTF-8 bytes.

    A byte is repeated if it lies in a substring of ``min_bytes`` bytes that also occurs at another position, in
    the same document or another. Every occurrence is reported, including the first, and duplicate rows count as
    repeats of each other. Null texts and those shorter than ``min_bytes`` have no repeats. Each task sorts about
    ``shard_bytes`` of text at a time; this setting does not affect the result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    texts = documents.select(document_key().alias("key"), _text_bytes().alias("bytes"))
    runs = _find_shared_anchor_runs(texts, min_bytes)
    distinct_runs = _deduplicate_runs(runs, min_bytes, shard_bytes)
    n_bytes = distinct_runs.agg(F.sum(F.col("n_windows") + min_bytes)).first()[0] or 0
    n_shards = max(
        documents.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_bytes / shard_bytes),
    )

    def find_shard_repeats(shard: pa.Table) -> pa.Table:
        return _find_repeated_windows(shard, min_bytes)

    repeated_windows = (
        _split_skewed_buckets(
            _with_run_bytes(distinct_runs, texts, min_bytes), min_bytes
        )
        .withColumn("shard", F.pmod(F.xxhash64("anchor", "part"), F.lit(n_shards)))
        .repartition(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            find_shard_repeats, "anchor long, content long, first int, last int"
        )
    )
    span = F.struct(
        F.col("start") + F.col("first"), F.col("start") + F.col("last") + min_bytes
    )
    per_document = runs.join(store(repeated_windows), ["anchor", "content"]).groupBy(
        "key"
    )
    spans = per_document.agg(
        F.sort_array(F.collect_set(span)).cast(_SPANS_TYPE).alias("spans")
    )
    return spans.withColumn("spans", let(F.col("spans"), _merged))


def annotate_repeats(documents: DataFrame, repeats: DataFrame) -> DataFrame:
    """Add the repeated ``spans`` and the ``kept_bytes`` outside them, which may begin or end mid-character."""
    annotated = attach(documents, document_key(), repeats).withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    return annotated.withColumn(
        "kept_bytes",
        let(_text_bytes(), lambda data: _text_outside_spans(data, F.col("spans"))).cast(
            "binary"
        ),
    )


def remove_repeats(documents: DataFrame, repeats: DataFrame) -> DataFrame:
    """Remove the repeated spans from the texts, including any character that they partially cover.

    Documents left with only whitespace are dropped. Documents without repeats are unchanged.
    """
    spans_col_name = unused_column_name(documents)
    spans = F.col(spans_col_name)
    annotated = attach(
        documents, document_key(), repeats.withColumnRenamed("spans", spans_col_name)
    )

    def remove_spans(data: Column) -> Column:
        def snap_to_char_boundary(offset: Column, direction: int) -> Column:
            candidates = F.sequence(offset, offset + 3 * direction)
            return F.filter(
                candidates,
                lambda pos: ~F.substring(data, pos + 1, 1).between(b"\x80", b"\xbf"),
            )[0]

        widened = F.transform(
            spans,
            lambda span: F.struct(
                snap_to_char_boundary(span["start"], -1),
                snap_to_char_boundary(span["end"], 1),
            ),
        )
        return let(
            widened.cast(_SPANS_TYPE),
            lambda aligned_spans: _text_outside_spans(data, aligned_spans),
        )

    cleaned = replace_text(
        annotated, let(_text_bytes(), remove_spans), where=spans.isNotNull()
    )
    return cleaned.where(spans.isNull() | F.col("text").rlike(r"\S")).drop(
        spans_col_name
    )


def _text_bytes() -> Column:
    return text_or_empty().cast("binary")


def _text_outside_spans(data: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data))
    return F.concat_ws(
        "",
        F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        ),
    )


def _merged(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both the starts and the ends must be in ascending order."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (F.get(spans, i - 1)["end"] < span["start"])
    )
    last_spans = F.filter(
        spans,
        lambda span, i: F.coalesce(
            span["end"] < F.get(spans, i + 1)["start"], F.lit(True)
        ),
    )
    return F.arrays_zip(first_spans["start"], last_spans["end"]).cast(_SPANS_TYPE)


def _find_shared_anchor_runs(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return the runs whose anchor occurs at more than one position in the corpus."""

    def split_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["bytes"]):
                runs_per_text = [
                    _extract_runs(text.as_py(), min_bytes)
                    for text in batch["bytes"][chunk]
                ]
                start, n_windows, anchor, content_hash, anchor_recurs = np.hstack(
                    runs_per_text
                )
                columns = [
                    start.astype(np.int32),
                    n_windows.astype(np.int32),
                    anchor,
                    content_hash,
                    anchor_recurs.astype(bool),
                ]
                offsets = borders([text_runs.shape[1] for text_runs in runs_per_text])
                run_lists = pa.ListArray.from_arrays(
                    offsets, pa.StructArray.from_arrays(columns, _RUN_FIELDS)
                )
                yield pa.record_batch({"key": batch["key"][chunk], "runs": run_lists})

    runs = store(
        texts.mapInArrow(split_into_runs, f"key {KEY_TYPE}, runs {_RUNS_TYPE}")
    ).select("key", F.inline("runs"))
    anchor_counts = runs.groupBy("anchor").agg(
        F.sum(1 + F.col("anchor_recurs").cast("int")).alias("at_least")
    )
    shared_anchors = store(anchor_counts.where("at_least > 1").select("anchor"))
    return store(runs.drop("anchor_recurs").join(shared_anchors, "anchor", "semi"))


def _extract_runs(text: bytes, min_bytes: int) -> np.ndarray:
    """Return the runs of one text as an array with one row per field in ``_RUN_FIELDS`` and one column per run."""
    run_batches = [np.empty((len(_RUN_FIELDS), 0), np.int64)]
    for offset in range(0, len(text) - min_bytes + 1, _WINDOW_BATCH_SIZE):
        segment = text[offset : offset + _WINDOW_BATCH_SIZE + min_bytes - 1]
        anchors, positions = _compute_anchors(segment, min_bytes)
        starts = np.flatnonzero(changes(anchors))
        ends = np.append(starts[1:], len(anchors))
        bounds = zip(starts.tolist(), (ends + min_bytes - 1).tolist(), strict=True)
        content_hashes = np.frombuffer(
            b"".join(xxhash.xxh3_64_digest(segment[a:b]) for a, b in bounds), np.int64
        )
        anchor_recurs = positions[starts] != positions[ends - 1]
        run_batches.append(
            np.array(
                [
                    offset + starts,
                    ends - starts,
                    anchors[starts],
                    content_hashes,
                    anchor_recurs,
                ]
            )
        )
    return np.hstack(run_batches)


def _compute_anchors(text: bytes, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and position of each window's anchor, which is up to a third of a window long."""
    hashes = np.ndarray(len(text) - 7, "<u8", text, strides=(1,)) * _HASH_MULTIPLIER
    anchor_length = 8
    while 6 * anchor_length <= min_bytes:
        left_hashes = hashes[:-anchor_length]
        hashes = (
            (left_hashes ^ (left_hashes >> np.uint64(29))) * _HASH_MULTIPLIER
            + hashes[anchor_length:]
        ) * _HASH_MULTIPLIER
        anchor_length *= 2
    # Pack the position into the low bits, so the minimum also gives the position of the leftmost smallest hash.
    position_mask = np.uint64(2 ** (_WINDOW_BATCH_SIZE + min_bytes).bit_length() - 1)
    minima = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    n_covered = 1
    hashes_per_window = min_bytes - anchor_length + 1
    while n_covered < hashes_per_window:
        step = min(n_covered, hashes_per_window - n_covered)
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered += step
    positions = (minima & position_mask).view(np.int64)
    return hashes.view(np.int64)[positions], positions


def _deduplicate_runs(runs: DataFrame, min_bytes: int, shard_bytes: int) -> DataFrame:
    """Return one occurrence of each distinct run, with its ``copies`` and, if its bucket is skewed, ``n_parts``."""
    # Numeric columns allow a hash aggregate instead of a sort aggregate, and all four see the same first row.
    location_cols = [
        F.first(name).alias(name.removeprefix("key."))
        for name in ("key.id", "key.text", "start", "n_windows")
    ]
    distinct_runs = runs.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), *location_cols
    )
    distinct_runs = store(
        distinct_runs.withColumn("key", F.struct("id", "text")).drop("id", "text")
    )
    # When a bucket is split, a run may be replicated to as many parts as it has windows.
    run_size = F.col("n_windows").cast("long") + min_bytes
    n_parts = F.ceil(F.sum(run_size * F.col("n_windows")) / shard_bytes)
    buckets = distinct_runs.groupBy("anchor").agg(
        F.sum(run_size).alias("size"), n_parts.alias("n_parts")
    )
    skewed_buckets = buckets.where(F.col("size") > shard_bytes).drop("size")
    return distinct_runs.join(store(skewed_buckets), "anchor", "left")


def _with_run_bytes(
    distinct_runs: DataFrame, texts: DataFrame, min_bytes: int
) -> DataFrame:
    """Add each distinct run's ``bytes`` from its document. Only one copy of a duplicate document is needed."""
    run_cols = [name for name in distinct_runs.columns if name != "key"]
    runs_by_document = distinct_runs.groupBy("key").agg(
        F.collect_list(F.struct(*run_cols)).alias("runs")
    )

    def extract_run_bytes(data: Column) -> Column:
        def with_bytes(run: Column) -> Column:
            return run.withField(
                "bytes",
                F.substring(data, run["start"] + 1, run["n_windows"] + min_bytes - 1),
            )

        return F.transform("runs", with_bytes)

    return (
        texts.dropDuplicates(["key"])
        .join(runs_by_document, "key")
        .select(F.inline(let(F.col("bytes"), extract_run_bytes)))
    )


def _split_skewed_buckets(runs: DataFrame, min_bytes: int) -> DataFrame:
    """Explode each run in a skewed bucket into one row per ``part``, listing that part's windows in ``chosen``.

    Both columns are null for runs in other buckets.
    """
    is_skewed = F.col("n_parts").isNotNull()
    window_indices = indices(F.col("n_windows"))

    def assign_window_parts(data: Column) -> Column:
        return F.transform(
            window_indices,
            lambda i: F.pmod(
                F.xxhash64(F.substring(data, i + 1, min_bytes)), "n_parts"
            ),
        )

    return (
        runs.withColumn(
            "parts", F.when(is_skewed, let(F.col("bytes"), assign_window_parts))
        )
        .withColumn("part", F.explode_outer(F.array_distinct("parts")))
        .withColumn(
            "chosen",
            F.when(
                is_skewed,
                F.filter(window_indices, lambda i: F.col("parts")[i] == F.col("part")),
            ),
        )
        .select("anchor", "content", "copies", "bytes", "part", "chosen")
    )


def _find_repeated_windows(runs: pa.Table, min_bytes: int) -> pa.Table:
    """Sort a shard's suffixes and return each run's ranges of repeated windows, ``first`` to ``last`` inclusive."""
    text, offsets = to_byte_buffer(runs["bytes"].combine_chunks())
    chosen_windows = runs["chosen"].combine_chunks()
    is_unsplit = chosen_windows.is_null().to_numpy(zero_copy_only=False)
    starts = np.concatenate(
        [
            concat_ranges(
                offsets[:-1][is_unsplit], np.diff(offsets)[is_unsplit] - min_bytes + 1
            ),
            offsets[pc.list_parent_indices(chosen_windows).to_numpy()]
            + chosen_windows.flatten().to_numpy(),
        ]
    )
    has_duplicates = np.repeat(runs["copies"].to_numpy() > 1, np.diff(offsets))
    is_repeated = np.zeros(len(text) + 1, bool)
    windows = sliding_windows(text, min_bytes)
    previous_suffix = starts[:0]
    for bucket in SuffixSorter(text).buckets(starts):
        sorted_starts = np.concatenate([previous_suffix, bucket])
        same_as_previous = ~changes(windows[sorted_starts])
        is_repeated[
            sorted_starts[
                same_as_previous
                | np.roll(same_as_previous, -1)
                | has_duplicates[sorted_starts]
            ]
        ] = True
        previous_suffix = bucket[-1:]
    range_starts, range_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    run_indices = np.searchsorted(offsets, range_starts, "right") - 1
    result = runs.select(["anchor", "content"]).take(run_indices)
    result = result.append_column(
        "first", pa.array(range_starts - offsets[run_indices], pa.int32())
    )
    return result.append_column(
        "last", pa.array(range_ends - 1 - offsets[run_indices], pa.int32())
    )
