"""Sequence packing of training documents with few splits and little padding.

Each document fills as many whole sequences as it can, and its remainder is bin-packed with other remainders.
The minimum bin slack method (Gupta and Ho, 1999) decides which lengths share a sequence. It uses only the
length histogram, so the plan is as small for a trillion documents as for a million. Spark then assigns the
pieces of each length to the plan's slots.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from notchwork.llm.arrays import borders, chunks, from_byte_buffer, concat_ranges
from notchwork.llm.columns import text_or_empty
from notchwork.llm.scratch import store
from notchwork.llm.token_ids import ID_TYPE, Encoder
from notchwork.session import broadcast_with_code
from notchwork.sources.folders import create_local_df

SEQUENCE_CAPACITY = 1024
MAX_PADDING = 0.01

_BYTES_PER_SALT = 64 * 2**20
_MIN_SALTS = 32


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences. ``pieces`` maps each piece length to its count per sequence."""

    pieces: dict[int, int]
    repeats: int

    @property
    def n_tokens(self) -> int:
        return sum(length * count for length, count in self.pieces.items())


def pack_documents(
    documents: DataFrame,
    encoder: Encoder,
    capacity: int = SEQUENCE_CAPACITY,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece. Each token belongs to exactly one piece.

    The output has ``doc_id``, ``start`` (in the document), ``length``, ``doc_tokens``, ``sequence_id``, ``offset``
    (in the sequence, without gaps) and ``ids`` (little-endian 32-bit). Other input columns are dropped.
    Sequences are numbered from 0. Pieces that cannot be packed with a padding fraction of at most
    ``max_padding`` are concatenated and split at sequence boundaries, so only the last sequence can exceed
    that limit. A null or empty text yields just the end-of-text token, duplicate rows are packed once per
    occurrence, and pieces of equal length are assigned to slots in hash order.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    pieces = _split_into_pieces(documents, encoder, capacity)
    # The histogram and the slot table each have at most ``capacity`` rows.
    histogram = dict(pieces.groupBy("length").count().collect())
    slots = create_local_df(
        documents.sparkSession,
        _assign_slots(
            plan_sequences(histogram, capacity), capacity, max_padding
        ).items(),
        "length long, slots array<struct<first_rank: long, count: long, position: long, stride: long>>",
    )
    slot = F.element_at(
        F.filter("slots", lambda candidate: candidate["first_rank"] <= F.col("rank")),
        -1,
    )
    rank_in_slot = F.col("rank") - F.col("slot.first_rank")
    repeat_index, piece_index = _divmod(rank_in_slot, F.col("slot.count"))
    position = (
        F.col("slot.position")
        + repeat_index * F.col("slot.stride")
        + piece_index * F.col("length")
    )
    max_tokens_per_length = max(
        (length * count for length, count in histogram.items()), default=0
    )
    n_salts = max(
        _MIN_SALTS, max_tokens_per_length * ID_TYPE.itemsize // _BYTES_PER_SALT
    )
    ranked = _rank_within_length(pieces, n_salts).join(F.broadcast(slots), "length")
    return _split_at_sequence_boundaries(
        ranked.withColumn("slot", slot).withColumn("position", position), capacity
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Return one row per sequence, with its ``doc_ids``, their ``offsets``, ``n_tokens`` and the padded ``ids``.

    A sequence is padded to ``capacity``, unless its length is a power of two.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("n_tokens")
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    ids = F.rpad(
        concatenated_ids,
        (padded_length * ID_TYPE.itemsize).cast("int"),
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        "n_tokens",
        ids.alias("ids"),
    )


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that cover every piece in the length histogram.

    Each pattern starts with the longest remaining piece, fills the remaining capacity as tightly as possible,
    and is repeated while enough pieces of its lengths remain.
    """
    remaining = +Counter(histogram)
    patterns = []
    while remaining:
        longest = Counter([max(remaining)])
        pieces = longest + solve_subset_sum(
            remaining - longest, capacity - max(remaining)
        )
        repeats = min(remaining[length] // count for length, count in pieces.items())
        remaining -= Counter(
            {length: count * repeats for length, count in pieces.items()}
        )
        patterns.append(PackingPattern(dict(pieces), repeats))
    return patterns


def solve_subset_sum(available: Mapping[int, int], max_sum: int) -> Counter[int]:
    """Return the multiset of available lengths with the largest sum up to ``max_sum``, preferring longer lengths.

    ``reachable`` is a bitset in which bit ``s`` is set if some subset of the lengths seen so far sums to ``s``.
    """
    mask = (2 << max_sum) - 1
    reachable, history = 1, []
    for length in sorted(
        (length for length in available if length <= max_sum), reverse=True
    ):
        history.append((length, reachable))
        for _ in range(min(available[length], max_sum // length)):
            reachable |= (reachable << length) & mask
        if reachable >> max_sum:
            break
    selected = Counter()
    remaining_sum = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> remaining_sum & 1:
            selected[length] += 1
            remaining_sum -= length
    return selected


def _assign_slots(
    patterns: list[PackingPattern], capacity: int, max_padding: float
) -> dict[int, list[tuple]]:
    """Map each piece length to its slots, which give a piece's position in the concatenated sequences by its rank."""

    def exceeds_max_padding(pattern: PackingPattern) -> bool:
        return capacity - pattern.n_tokens > max_padding * capacity

    slots = defaultdict(list)
    next_rank = Counter()
    position = 0
    for pattern in sorted(patterns, key=exceeds_max_padding):
        stride = pattern.n_tokens if exceeds_max_padding(pattern) else capacity
        offset = 0
        for length, count in pattern.pieces.items():
            slots[length].append((next_rank[length], count, position + offset, stride))
            next_rank[length] += count * pattern.repeats
            offset += count * length
        position += stride * pattern.repeats
    return slots


def _split_into_pieces(
    documents: DataFrame, encoder: Encoder, capacity: int
) -> DataFrame:
    broadcast_encoder = broadcast_with_code(documents.sparkSession, encoder)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                ids, doc_tokens = broadcast_encoder.value.encode(batch["text"][chunk])
                n_pieces = (doc_tokens + capacity - 1) // capacity
                doc_indices = np.repeat(np.arange(len(n_pieces)), n_pieces)
                start = concat_ranges(0, n_pieces) * capacity
                length = np.minimum(doc_tokens[doc_indices] - start, capacity)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk].take(doc_indices),
                        "start": start,
                        "length": length,
                        "doc_tokens": doc_tokens[doc_indices],
                        "ids": from_byte_buffer(
                            ids, borders(length) * ID_TYPE.itemsize
                        ).cast(pa.binary()),
                    }
                )
        pa.default_memory_pool().release_unused()

    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    pieces = texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )
    materialized = store(
        pieces.withColumn("draw", F.xxhash64("doc_id", "start", "ids"))
    )
    broadcast_encoder.destroy()
    return materialized


def _rank_within_length(pieces: DataFrame, n_salts: int) -> DataFrame:
    """Rank the pieces of each length from 0. Salting spreads the sort of a frequent length over ``n_salts`` buckets."""
    salted = pieces.withColumn("salt", F.pmod("draw", F.lit(n_salts)))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    salt_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", preceding_count.alias("first"))
    )
    rank_within_salt = (
        F.row_number().over(Window.partitionBy("length", "salt").orderBy("draw")) - 1
    )
    return salted.join(salt_offsets, ["length", "salt"], "left").withColumn(
        "rank", F.col("first") + rank_within_salt
    )


def _split_at_sequence_boundaries(pieces: DataFrame, capacity: int) -> DataFrame:
    length = F.col("length")
    skipped = F.col("skipped")
    remaining_capacity = capacity - F.col("position") % capacity
    part_starts = F.when(
        length > remaining_capacity, F.array(F.lit(0), remaining_capacity)
    ).otherwise(F.lit([0]))
    parts = pieces.withColumn("skipped", F.explode(part_starts))
    sequence_id, offset = _divmod(F.col("position") + skipped, F.lit(capacity))
    part_length = F.least(length - skipped, capacity - offset)
    return parts.select(
        "doc_id",
        (F.col("start") + skipped).alias("start"),
        part_length.alias("length"),
        "doc_tokens",
        sequence_id.alias("sequence_id"),
        offset.alias("offset"),
        F.substring(
            "ids", skipped * ID_TYPE.itemsize + 1, part_length * ID_TYPE.itemsize
        ).alias("ids"),
    )


def _divmod(dividend: Column, divisor: Column) -> tuple[Column, Column]:
    return F.call_function("div", dividend, divisor), dividend % divisor
