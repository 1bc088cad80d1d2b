"""Encode a corpus as blocks of word ids, with a vocabulary that maps words to ids.

Ids are assigned in descending order of frequency. Small ids compress well, and a word's count can be looked
up by id in a small run-length encoded table, so the vocabulary itself is never broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notchwork.llm.arrays import (
    borders,
    changes,
    chunks,
    from_byte_buffer,
    hash_values,
    to_byte_buffer,
    split_words,
)
from notchwork.llm.columns import KEY_TYPE, document_key, text_or_empty
from notchwork.llm.packets import (
    flat_map_rows,
    concat_packets,
    serialize_packet,
    scatter,
    deserialize_packet,
)
from notchwork.llm.scratch import coalesce_small_table, store_coalesced, stored_briefly
from notchwork.operators.ordered import number_rows

# BOUNDARY ends each document and is the context of its first word. ANY is a wildcard for an omitted context word.
BOUNDARY, UNKNOWN, ANY, FIRST_WORD = range(4)
BLOCK_BYTES = 8 * 2**20

_WORDS_PER_SHARD = 2**20
_HASH_BITS = 32
_BLOCK_SCHEMA = f"keys array<{KEY_TYPE}>, n_tokens long, n_training long, packet binary"
_LOCAL_VOCAB_SCHEMA = "n_words long, letters binary, word_packet binary"


@dataclass(frozen=True)
class WordCounts:
    """Run-length encoded word counts: run ``i`` covers ``n_words[i]`` consecutive ids with count ``counts[i]``.

    A corpus of N tokens has fewer than sqrt(2N) + 2 runs.
    """

    counts: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of(cls, vocabulary: DataFrame, n_documents: int) -> WordCounts:
        runs = (
            vocabulary.groupBy("count")
            .agg(F.count("*").alias("n"))
            .toArrow()
            .sort_by([("count", "descending")])
        )
        return cls(
            np.append([n_documents, 0], runs["count"]),
            np.append([1, FIRST_WORD - 1], runs["n"]),
        )

    @property
    def n_tokens(self) -> int:
        return int(self.counts @ self.n_words)

    @property
    def n_distinct(self) -> int:
        return int(self.n_words[self.counts > 0].sum())

    def __getitem__(self, numbers: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(np.cumsum(self.n_words), numbers, "right")]


def encode(
    documents: DataFrame, training_filter: Column, vocabulary: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Encode documents as blocks of word ids, and return the blocks and the vocabulary.

    If ``vocabulary`` is not given, it is built from the documents matching ``training_filter``. It has the columns
    ``word``, ``hash``, ``number`` (the word id) and ``count``. Each block has its document ``keys``, ``n_tokens``,
    ``n_training`` (the number of training documents) and a ``packet`` containing the word ids, with a boundary
    token after each document, and a per-document training mask. Words are split on ASCII whitespace and
    converted to ASCII lowercase.
    """
    is_training = F.coalesce(training_filter, F.lit(False)).alias("training")
    texts_df = documents.select(
        document_key().alias("key"), text_or_empty().alias("text"), is_training
    )
    local_blocks = texts_df.mapInArrow(
        _assign_local_word_ids, f"{_BLOCK_SCHEMA}, {_LOCAL_VOCAB_SCHEMA}"
    )
    with stored_briefly(
        coalesce_small_table(
            local_blocks.withColumn("block", F.monotonically_increasing_id())
        )
    ) as local_blocks:
        # Frequent words do not cause skew here because words are deduplicated within each block.
        n_words = local_blocks.agg(F.sum("n_words")).first()[0] or 0
        n_shards = max(
            documents.sparkSession.sparkContext.defaultParallelism,
            n_words // _WORDS_PER_SHARD,
        )
        words_by_shard = flat_map_rows(
            local_blocks.select("block", "letters", "word_packet"),
            partial(_shard_words, n_shards),
            "shard long, packet binary, block long, letters binary",
        ).groupBy("shard")
        if vocabulary is None:
            vocabulary = _rank_by_frequency(
                words_by_shard.applyInArrow(
                    _count_words, "word string, hash long, count long"
                )
            )
        vocab_by_shard = vocabulary.withColumn(
            "shard", F.shiftright(F.col("hash") * n_shards, _HASH_BITS)
        ).groupBy("shard")
        global_ids_df = words_by_shard.cogroup(vocab_by_shard).applyInArrow(
            _lookup_global_word_ids, "block long, shard long, packet binary"
        )
        cogrouped_blocks = (
            local_blocks.drop("n_words", "letters", "word_packet")
            .groupBy("block")
            .cogroup(global_ids_df.groupBy("block"))
        )
        return (
            store_coalesced(
                cogrouped_blocks.applyInArrow(
                    _remap_to_global_ids, f"{_BLOCK_SCHEMA}, block long"
                )
            ),
            vocabulary,
        )


def _assign_local_word_ids(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield blocks whose distinct words have block-local ids, assigned in hash order starting from 1.

    ``letters`` holds those words concatenated; ``word_packet`` holds their hashes, lengths and training counts.
    """
    for batch in batches:
        for chunk in chunks(batch["text"], BLOCK_BYTES):
            words = split_words(pc.ascii_lower(batch["text"][chunk]))
            hashes = (hash_values(words.distinct) >> (64 - _HASH_BITS)).view(np.int64)
            order = np.argsort(hashes)
            local_ids = np.empty_like(order)
            local_ids[order] = np.arange(len(order)) + 1
            is_training = batch["training"][chunk].to_numpy(zero_copy_only=False)
            counts = np.bincount(
                words.codes[np.repeat(is_training, words.per_text)],
                minlength=len(order),
            )
            tokens = np.insert(
                local_ids[words.codes], borders(words.per_text)[1:], BOUNDARY
            )
            word_bytes, offsets = to_byte_buffer(words.distinct.take(order))
            yield pa.record_batch(
                {
                    "keys": pa.ListArray.from_arrays(
                        [0, len(is_training)], batch["key"][chunk]
                    ),
                    "n_tokens": [len(tokens)],
                    "n_training": [int(is_training.sum())],
                    "packet": [serialize_packet(tokens, is_training)],
                    "n_words": [len(order)],
                    "letters": [word_bytes.tobytes()],
                    "word_packet": [
                        serialize_packet(hashes[order], np.diff(offsets), counts[order])
                    ],
                }
            )


def _shard_words(n_shards: int, block: dict) -> Iterator[dict]:
    columns = hashes, lengths, _ = deserialize_packet(block["word_packet"])
    shards = hashes * n_shards >> _HASH_BITS
    shard_offsets = borders(lengths)[
        np.append(np.flatnonzero(changes(shards)), len(shards))
    ]
    shard_bytes = from_byte_buffer(
        np.frombuffer(block["letters"], np.uint8), shard_offsets
    ).cast(pa.binary())
    yield scatter(shards, columns) | {
        "block": pa.repeat(block["block"], len(shard_bytes)),
        "letters": shard_bytes,
    }


def _unpack_word_packets(packets: pa.Table) -> tuple[pa.Table, list[int]]:
    (hashes, lengths, counts), sizes = concat_packets(packets["packet"])
    words = from_byte_buffer(
        to_byte_buffer(packets["letters"].combine_chunks())[0], borders(lengths)
    ).cast(pa.string())
    return pa.table({"word": words, "hash": hashes, "count": counts}), sizes


def _count_words(packets: pa.Table) -> pa.Table:
    training_words = _unpack_word_packets(packets)[0].filter(pc.field("count") > 0)
    word_counts = training_words.group_by(
        ["word", "hash"], use_threads=False
    ).aggregate([("count", "sum")])
    return word_counts.rename_columns({"count_sum": "count"})


def _rank_by_frequency(counts_df: DataFrame) -> DataFrame:
    with stored_briefly(
        coalesce_small_table(counts_df.withColumn("rarity", -F.col("count")))
    ) as counts_df:
        ranked_df = number_rows(counts_df, ["rarity", "hash", "word"])
        word_id = (F.col("position") + FIRST_WORD - 1).alias("number")
        return store_coalesced(ranked_df.select("word", "hash", word_id, "count"))


def _lookup_global_word_ids(packets: pa.Table, vocabulary: pa.Table) -> pa.Table:
    replies = []
    if len(packets):
        requested_words, sizes = _unpack_word_packets(packets)
        vocab_indices = pc.index_in(
            requested_words["word"], vocabulary["word"].combine_chunks()
        )
        global_ids = (
            vocabulary["number"].take(vocab_indices).fill_null(UNKNOWN).to_numpy()
        )
        replies = [
            serialize_packet(global_ids[start:end])
            for start, end in pairwise(borders(sizes))
        ]
    return packets.select(["block", "shard"]).append_column(
        "packet", pa.array(replies, pa.binary())
    )


def _remap_to_global_ids(block: pa.Table, replies: pa.Table) -> pa.Table:
    tokens, is_training = deserialize_packet(block["packet"][0].as_py())
    local_to_global = np.concatenate(
        [[BOUNDARY], *concat_packets(replies.sort_by("shard")["packet"])[0]]
    )
    return block.drop_columns("packet").append_column(
        "packet", [[serialize_packet(local_to_global[tokens], is_training)]]
    )
