"""A trigram language model with Katz backoff (Katz, 1987) for scoring how closely a text resembles a corpus.

The probability of an observed n-gram is its discounted count divided by its context count. An unseen n-gram backs
off to its lower-order probability, multiplied by a backoff weight that makes the context's probabilities sum to
one. The mass discounted from unigrams is the probability of an out-of-vocabulary word. The model is not pruned.

The model is stored as two tables of serialised shards, ``trigrams`` and ``contexts``, partitioned by the last word
of the context. Each partition holds everything needed to score its tokens, so partitions are fitted and applied
sequentially to reduce peak disk usage. During scoring, each text block looks up its distinct n-grams in the shards.
Word id columns are always ordered as: previous word, predicted word, the word before the previous one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from notchwork.llm.arrays import borders, changes, hash_rows, fast_mod
from notchwork.llm.columns import KEY_TYPE, attach, document_key
from notchwork.llm.good_turing import (
    MAX_DISCOUNTED_COUNT,
    FIXED_POINT_SCALE,
    Discounts,
    counts_of_counts,
)
from notchwork.llm.packets import (
    Columns,
    distinct_rows,
    flat_map_rows,
    concat_packets,
    lookup_values,
    serialize_packet,
    group_indices_by_shard,
    scatter,
    sum_by_key,
    deserialize_packet,
)
from notchwork.llm.scratch import store_coalesced
from notchwork.llm.word_blocks import ANY, BOUNDARY, FIRST_WORD, WordCounts, encode
from notchwork.operators.groups import union_all
from notchwork.session import broadcast_with_code
from notchwork.sources.folders import read_json, temporary_folder_path, write_json

SHARD_TOKENS = 2**20
MAX_PARTITIONS = 6

# A bigram counts as common only if its relative frequency exceeds 1 / _MAX_COMMON_PAIRS, which bounds their number.
_MAX_COMMON_PAIRS = 4096
_TRIGRAMS, _CONTEXTS = "trigrams", "contexts"
_SHARD_SCHEMA = "shard long, packet binary"
_REQUEST_SCHEMA = f"{_SHARD_SCHEMA}, table string, block long"


@dataclass(frozen=True)
class ShardLayout:
    """Maps n-grams to partitions and shards. Trigrams are co-located by final bigram, unless it is common (a hot key)."""

    n_partitions: int
    n_shards: int
    common_pairs: Columns

    def partition_of(self, prev_word: np.ndarray) -> np.ndarray:
        return fast_mod(prev_word, self.n_partitions)

    def tokens(
        self, word_ids: np.ndarray, partition: int
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the trigram and document index of each of a block's tokens in the given partition."""
        # A block ends with a boundary marker, so wrapping around from its first word yields a boundary.
        positions = np.flatnonzero(np.roll(self.partition_of(word_ids) == partition, 1))
        prev_word = word_ids[positions - 1]
        trigrams = [
            prev_word,
            word_ids[positions],
            np.where(
                prev_word == BOUNDARY,
                BOUNDARY,
                word_ids.take(positions - 2, mode="wrap"),
            ),
        ]
        tokens_per_doc = np.diff(
            np.searchsorted(positions, np.flatnonzero(word_ids == BOUNDARY), "right"),
            prepend=0,
        )
        return trigrams, np.repeat(np.arange(len(tokens_per_doc)), tokens_per_doc)

    def common_pair_number(self, bigrams: Columns) -> np.ndarray:
        """Return each bigram's 1-based index in ``common_pairs``, or 0 if it is not common."""
        return lookup_values(
            bigrams[:2], self.common_pairs, np.arange(len(self.common_pairs[0])) + 1
        )[0]

    def shard_of(self, table: str, keys: Columns) -> np.ndarray:
        if table == _TRIGRAMS:
            keys = [*keys[:2], keys[2] * (self.common_pair_number(keys) > 0)]
        return fast_mod(hash_rows(*keys), self.n_shards)


@dataclass(frozen=True)
class BroadcastEstimates:
    """The small part of the model, broadcast to every task. ``discounts`` are for unigrams, bigrams and trigrams."""

    layout: ShardLayout
    word_counts: WordCounts
    common_pair_counts: np.ndarray
    discounts: list[Discounts]

    def bigram_counts(self, bigrams: Columns, shard_counts: np.ndarray) -> np.ndarray:
        """Return global bigram counts given the counts in one shard, which are only partial for common bigrams."""
        return np.maximum(
            shard_counts,
            lookup_values(
                bigrams[:2], self.layout.common_pairs, self.common_pair_counts
            )[0],
        )

    def word_log_probability(self, counts: np.ndarray) -> np.ndarray:
        if self.word_counts.n_tokens == 0:
            return np.zeros(len(counts))
        oov_mass = (
            self.discounts[0].taken(self.word_counts.counts) @ self.word_counts.n_words
        )
        mass = np.where(counts > 0, self.discounts[0].kept(counts), oov_mass)
        return np.log10(mass / (self.word_counts.n_tokens * FIXED_POINT_SCALE))


class KatzModel:
    """A trigram model loaded from a folder written by ``fit``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.vocabulary = spark.read.parquet(f"{folder}/vocabulary")
        metadata = read_json(spark, f"{folder}/estimates.json")
        *common_pairs, common_pair_counts = np.array(metadata["common_pairs"], np.int64)
        self.estimates = BroadcastEstimates(
            ShardLayout(metadata["n_partitions"], metadata["n_shards"], common_pairs),
            WordCounts(*np.array(metadata["word_counts"], np.int64)),
            common_pair_counts,
            [Discounts(units) for units in metadata["discounts"]],
        )
        self._spark = spark
        self._shared = broadcast_with_code(spark, self.estimates)

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the log10 probability of the text including its end token, and reference metrics.

        The metrics are ``n_tokens`` (words plus the end token), ``n_known`` (tokens seen in training), ``train_tokens``
        and ``base_score``, the log10 probability under a unigram model with add-one smoothing. A null or blank text has
        only the end token. If the training set was empty, every token is unknown and ``score`` and ``base_score`` are 0.
        """
        return self._score_blocks(
            documents, encode(documents, F.lit(False), self.vocabulary)[0]
        )

    def _shards(self, table: str, partition: int) -> DataFrame:
        return self._spark.read.schema(_SHARD_SCHEMA).parquet(
            f"{self.folder}/{table}/partition={partition}"
        )

    def _store_contexts(self, partition: int) -> None:
        estimates_bc = self._shared
        layout = self.estimates.layout
        in_partition = layout.partition_of(layout.common_pairs[0]) == partition
        common_bigrams = (
            column[in_partition]
            for column in (*layout.common_pairs, self.estimates.common_pair_counts)
        )
        shards = (
            flat_map_rows(
                self._shards(_TRIGRAMS, partition),
                lambda shard: _compute_shard_masses(estimates_bc.value, shard),
                _SHARD_SCHEMA,
            )
            .union(
                self._spark.createDataFrame(
                    pa.table(_compute_bigram_masses(self.estimates, *common_bigrams))
                )
            )
            .groupBy("shard")
            .applyInArrow(
                lambda masses: _compute_backoff_weights(
                    estimates_bc.value.word_counts, masses
                ),
                _SHARD_SCHEMA,
            )
        )
        store_coalesced(shards, f"{self.folder}/{_CONTEXTS}/partition={partition}")

    def _score_blocks(self, documents: DataFrame, blocks: DataFrame) -> DataFrame:
        estimates_bc = self._shared
        layout = self.estimates.layout
        train_tokens = self.estimates.word_counts.n_tokens
        # Replicate the shards when the corpus is much larger than the model, so that no task gets too many lookups.
        n_tokens = blocks.agg(F.sum("n_tokens")).first()[0] or 0
        n_replicas = max(
            1, round(n_tokens / (layout.n_partitions * layout.n_shards * SHARD_TOKENS))
        )
        shard_keys = ["table", "shard", "copy"]
        n_tasks = layout.n_shards * n_replicas
        packets = blocks.select("block", "packet").coalesce(n_tasks)

        def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
            return df.repartition(n_tasks, *keys).groupBy(*keys)

        def score_partition(partition: int) -> DataFrame:
            shards = union_all(
                self._shards(table, partition).withColumn("table", F.lit(table))
                for table in (_TRIGRAMS, _CONTEXTS)
            ).withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))))
            requests = flat_map_rows(
                packets,
                partial(_build_lookup_requests, layout, partition),
                _REQUEST_SCHEMA,
            )
            salted_requests = requests.withColumn(
                "copy", F.pmod(F.hash("block"), F.lit(n_replicas))
            )
            responses = repartition_and_group(salted_requests, *shard_keys).cogroup(
                repartition_and_group(shards, *shard_keys)
            )
            responses = responses.applyInArrow(
                _serve_lookup_requests,
                "block long, table string, shard long, packet binary",
            )
            scores = (
                repartition_and_group(blocks, "block")
                .cogroup(repartition_and_group(responses, "block"))
                .applyInArrow(
                    lambda block, block_responses: _score_block(
                        estimates_bc.value, partition, block, block_responses
                    ),
                    f"key {KEY_TYPE}, n_tokens long, n_known long, base_score double, score double",
                )
            )
            return store_coalesced(scores).withColumn("partition", F.lit(partition))

        partial_scores = union_all(
            map(score_partition, range(layout.n_partitions))
        ).dropDuplicates(["key", "partition"])
        sum_exprs = (
            F.sum(name).alias(name)
            for name in ("n_tokens", "n_known", "base_score", "score")
        )
        totals = partial_scores.groupBy("key").agg(
            *sum_exprs, F.lit(train_tokens).cast("long").alias("train_tokens")
        )
        return attach(documents, document_key(), totals)


def fit(
    documents: DataFrame, folder: str | None = None, shard_tokens: int = SHARD_TOKENS
) -> KatzModel:
    """Train on all documents, counting every duplicate row, and save the model to a new folder.

    Each task holds the trigrams of about ``shard_tokens`` tokens at a time. This does not affect the model's scores.
    """
    return _fit_blocks(*encode(documents, F.lit(True)), folder, shard_tokens)


def fit_and_score(
    documents: DataFrame, is_training: Column, shard_tokens: int = SHARD_TOKENS
) -> DataFrame:
    """Train on the rows where ``is_training`` is true and score all rows, tokenizing the texts only once."""
    blocks, vocabulary = encode(documents, is_training)
    return _fit_blocks(blocks, vocabulary, None, shard_tokens)._score_blocks(
        documents, blocks
    )


def _fit_blocks(
    blocks: DataFrame, vocabulary: DataFrame, folder: str | None, shard_tokens: int
) -> KatzModel:
    spark = blocks.sparkSession
    folder = folder or temporary_folder_path(spark)
    store_coalesced(vocabulary, f"{folder}/vocabulary")
    word_counts = WordCounts.of(
        vocabulary, blocks.agg(F.sum("n_training")).first()[0] or 0
    )
    layout = _plan_layout(blocks, word_counts.n_tokens, shard_tokens)
    packets = blocks.select("packet").coalesce(layout.n_shards)

    def count_trigrams(partition: int) -> DataFrame:
        by_shard = flat_map_rows(
            packets, partial(_count_in_block, layout, partition), _SHARD_SCHEMA
        ).groupBy("shard")
        shards = by_shard.applyInArrow(
            lambda rows: _sum_counts(layout, rows),
            f"{_SHARD_SCHEMA}, tallies array<long>",
        )
        return store_coalesced(shards, f"{folder}/{_TRIGRAMS}/partition={partition}")

    trigrams = union_all(map(count_trigrams, range(layout.n_partitions)))
    sums_by_pos = dict(
        trigrams.select(F.posexplode("tallies")).groupBy("pos").sum("col").collect()
    )
    n_bins = MAX_DISCOUNTED_COUNT + 1
    tallies = [
        sums_by_pos.get(pos, 0)
        for pos in range(2 * n_bins + len(layout.common_pairs[0]))
    ]
    bigram_histogram = tallies[:n_bins] + counts_of_counts(
        np.array(tallies[2 * n_bins :], np.int64)
    )
    histograms = (
        counts_of_counts(word_counts.counts, word_counts.n_words),
        bigram_histogram,
        tallies[n_bins : 2 * n_bins],
    )
    metadata = {
        "n_partitions": layout.n_partitions,
        "n_shards": layout.n_shards,
        "common_pairs": [
            *(column.tolist() for column in layout.common_pairs),
            tallies[2 * n_bins :],
        ],
        "word_counts": [word_counts.counts.tolist(), word_counts.n_words.tolist()],
        "discounts": [Discounts.estimate(histogram).units for histogram in histograms],
    }
    write_json(spark, f"{folder}/estimates.json", metadata)

    model = KatzModel(spark, folder)
    for partition in range(layout.n_partitions):
        model._store_contexts(partition)
    return model


def _plan_layout(blocks: DataFrame, n_tokens: int, shard_tokens: int) -> ShardLayout:
    def find_common_pairs_in_block(block: dict) -> Iterator[dict]:
        word_ids = deserialize_packet(block["packet"])[0]
        is_frequent = word_ids < FIRST_WORD + _MAX_COMMON_PAIRS
        positions = np.flatnonzero(is_frequent & np.roll(is_frequent, 1))
        prev_word, word, count = sum_by_key(
            [word_ids[positions - 1], word_ids[positions]], 1
        )
        is_common = count * _MAX_COMMON_PAIRS > len(word_ids)
        yield {
            "previous": prev_word[is_common],
            "word": word[is_common],
            "count": count[is_common],
        }

    common_pairs = (
        flat_map_rows(
            blocks.select("packet"),
            find_common_pairs_in_block,
            "previous long, word long, count long",
        )
        .groupBy("previous", "word")
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") > shard_tokens / 4)
        .orderBy(F.desc("count"), "previous", "word")
        .take(_MAX_COMMON_PAIRS)
    )
    n_partitions = min(MAX_PARTITIONS, 1 + n_tokens // (4 * shard_tokens))
    parallelism = blocks.sparkSession.sparkContext.defaultParallelism
    n_shards = max(parallelism, math.ceil(n_tokens / n_partitions / shard_tokens))
    return ShardLayout(
        n_partitions,
        n_shards,
        list(
            np.array(sorted(pair[:2] for pair in common_pairs), np.int64)
            .reshape(-1, 2)
            .T
        ),
    )


def _count_in_block(layout: ShardLayout, partition: int, block: dict) -> Iterator[dict]:
    word_ids, is_training = deserialize_packet(block["packet"])
    trigrams, doc_indices = layout.tokens(word_ids, partition)
    trigram_counts = sum_by_key(
        [column[is_training[doc_indices] > 0] for column in trigrams], 1
    )
    yield scatter(layout.shard_of(_TRIGRAMS, trigram_counts[:3]), trigram_counts)


def _sum_counts(layout: ShardLayout, packets: pa.Table) -> pa.Table:
    """Sum a shard's trigram counts. ``tallies`` holds bigram and trigram counts of counts, then common bigram counts."""
    *trigrams, counts = concat_packets(packets["packet"])[0]
    shard = sum_by_key(trigrams, counts)
    *bigrams, bigram_counts = sum_by_key(shard[:2], shard[3])
    complete_counts = bigram_counts[layout.common_pair_number(bigrams) == 0]
    (common_pair_counts,) = lookup_values(layout.common_pairs, bigrams, bigram_counts)
    tallies = [
        counts_of_counts(complete_counts),
        counts_of_counts(shard[3]),
        common_pair_counts,
    ]
    return pa.table(
        {
            "shard": packets["shard"][:1],
            "packet": [serialize_packet(*shard)],
            "tallies": [np.concatenate(tallies)],
        }
    )


def _compute_bigram_masses(
    estimates: BroadcastEstimates,
    prev_word: np.ndarray,
    word: np.ndarray,
    count: np.ndarray,
) -> dict:
    """Sum the bigrams' counts, mass reserved by discounting, and lower-order mass for each context."""
    unigram_discounts, bigram_discounts, _ = estimates.discounts
    lower_order_mass = unigram_discounts.kept(estimates.word_counts[word])
    masses = sum_by_key(
        [prev_word, np.full_like(prev_word, ANY)],
        count,
        bigram_discounts.taken(count),
        lower_order_mass,
    )
    return scatter(estimates.layout.shard_of(_CONTEXTS, masses[:2]), masses)


def _compute_shard_masses(estimates: BroadcastEstimates, shard: dict) -> Iterator[dict]:
    """Yield per-context masses for a shard's bigrams and trigrams, excluding common bigrams, which span many shards."""
    prev_word, word, prev2_word, count = deserialize_packet(shard["packet"])
    _, bigram_discounts, trigram_discounts = estimates.discounts
    bigrams = sum_by_key([prev_word, word], count)
    is_complete = estimates.layout.common_pair_number(bigrams) == 0
    yield _compute_bigram_masses(
        estimates, *(column[is_complete] for column in bigrams)
    )
    (lower_order_mass,) = lookup_values(
        [prev_word, word],
        bigrams[:2],
        bigram_discounts.kept(estimates.bigram_counts(bigrams, bigrams[2])),
    )
    masses = sum_by_key(
        [prev_word, prev2_word], count, trigram_discounts.taken(count), lower_order_mass
    )
    yield scatter(estimates.layout.shard_of(_CONTEXTS, masses[:2]), masses)


def _compute_backoff_weights(word_counts: WordCounts, packets: pa.Table) -> pa.Table:
    """Compute each context's backoff weight: its reserved mass divided by the lower-order mass of its unseen words."""
    masses = concat_packets(packets["packet"])[0]
    prev_word, prev2_word, count, reserved_mass, lower_order_seen = sum_by_key(
        masses[:2], *masses[2:]
    )
    lower_order_total = (
        np.where(prev2_word == ANY, word_counts.n_tokens, word_counts[prev_word])
        * FIXED_POINT_SCALE
    )
    weight = (reserved_mass / (count * FIXED_POINT_SCALE)) / (
        (lower_order_total - lower_order_seen) / lower_order_total
    )
    return pa.table(
        {
            "shard": packets["shard"][:1],
            "packet": [
                serialize_packet(prev_word, prev2_word, count, np.log10(weight))
            ],
        }
    )


def _collect_lookup_keys(trigrams: Columns) -> dict[str, tuple[Columns, np.ndarray]]:
    """Return, per table, the distinct lookup keys and the inverse indices that map each lookup to its key.

    Every token looks up its trigram and two contexts. All one-word context indices precede the two-word ones.
    """
    distinct_trigrams, trigram_indices = distinct_rows(trigrams)
    is_new_word = changes(distinct_trigrams[0])
    prev_words = distinct_trigrams[0][is_new_word]
    contexts, context_indices = distinct_rows(
        [
            np.append(prev_words, trigrams[0]),
            np.append(np.full_like(prev_words, ANY), trigrams[2]),
        ]
    )
    one_word_indices = context_indices[np.cumsum(is_new_word) - 1][trigram_indices]
    return {
        _TRIGRAMS: (distinct_trigrams, trigram_indices),
        _CONTEXTS: (
            contexts,
            np.append(one_word_indices, context_indices[len(prev_words) :]),
        ),
    }


def _build_lookup_requests(
    layout: ShardLayout, partition: int, block: dict
) -> Iterator[dict]:
    for table, (distinct_keys, _) in _collect_lookup_keys(
        layout.tokens(deserialize_packet(block["packet"])[0], partition)[0]
    ).items():
        requests = scatter(layout.shard_of(table, distinct_keys), distinct_keys)
        n_packets = len(requests["shard"])
        yield requests | {
            "table": pa.repeat(table, n_packets),
            "block": pa.repeat(block["block"], n_packets),
        }


def _serve_lookup_requests(questions: pa.Table, shards: pa.Table) -> pa.Table:
    """Return lookup results in request order: bigram and trigram counts, or context counts and log backoff weights."""
    responses = []
    if len(questions):
        keys, sizes = concat_packets(questions["packet"])
        shard = (
            concat_packets(shards["packet"])[0]
            if len(shards)
            else [np.empty(0, np.int64)] * 4
        )
        if questions["table"][0].as_py() == _TRIGRAMS:
            *bigrams, bigram_counts = sum_by_key(shard[:2], shard[3])
            values = lookup_values(keys[:2], bigrams, bigram_counts) + lookup_values(
                keys, shard[:3], shard[3]
            )
        else:
            values = lookup_values(keys, shard[:2], *shard[2:])
        responses = [
            serialize_packet(*(column[start:end] for column in values))
            for start, end in pairwise(borders(sizes))
        ]
    return questions.select(["block", "table", "shard"]).append_column(
        "packet", pa.array(responses, pa.binary())
    )


def _score_block(
    estimates: BroadcastEstimates, partition: int, block: pa.Table, responses: pa.Table
) -> pa.Table:
    """Sum each document's token counts and log probabilities over its tokens in the given partition."""
    layout = estimates.layout
    word_counts = estimates.word_counts
    trigrams, doc_indices = layout.tokens(
        deserialize_packet(block["packet"][0].as_py())[0], partition
    )
    packets = {
        (row["table"], row["shard"]): row["packet"] for row in responses.to_pylist()
    }
    lookup_keys = _collect_lookup_keys(trigrams)

    def gather_token_values(table: str, *dtypes: type) -> list[np.ndarray]:
        distinct_keys, inverse_indices = lookup_keys[table]
        values = [np.empty(len(distinct_keys[0]), dtype) for dtype in dtypes]
        for shard, key_indices in group_indices_by_shard(
            layout.shard_of(table, distinct_keys)
        ):
            for column, shard_values in zip(
                values, deserialize_packet(packets[table, shard]), strict=True
            ):
                column[key_indices] = shard_values
        return [column[inverse_indices] for column in values]

    shard_bigram_counts, trigram_counts = gather_token_values(
        _TRIGRAMS, np.int64, np.int64
    )
    ngram_counts = (
        word_counts[trigrams[1]],
        estimates.bigram_counts(trigrams, shard_bigram_counts),
        trigram_counts,
    )
    context_counts, log_weights = (
        np.split(column, 2)
        for column in gather_token_values(_CONTEXTS, np.int64, np.float64)
    )

    def compute_log_probs(token_indices: np.ndarray, context_length: int) -> np.ndarray:
        count = ngram_counts[context_length][token_indices]
        if context_length == 0:
            return estimates.word_log_probability(count)
        seen = token_indices[count > 0]
        unseen = token_indices[count == 0]
        log_probs = np.empty(len(token_indices))
        discounted_counts = estimates.discounts[context_length].kept(count[count > 0])
        log_probs[count > 0] = np.log10(
            discounted_counts
            / (context_counts[context_length - 1][seen] * FIXED_POINT_SCALE)
        )
        log_probs[count == 0] = log_weights[context_length - 1][
            unseen
        ] + compute_log_probs(unseen, context_length - 1)
        return log_probs

    doc_keys = block["keys"][0].values
    base_log_probs = np.log10(
        (ngram_counts[0] + 1) / (word_counts.n_tokens + word_counts.n_distinct + 1)
    )
    return pa.table(
        {
            "key": doc_keys,
            "n_tokens": np.bincount(doc_indices, minlength=len(doc_keys)),
            "n_known": np.bincount(
                doc_indices[ngram_counts[0] > 0], minlength=len(doc_keys)
            ),
            "base_score": np.bincount(
                doc_indices, base_log_probs, len(doc_keys)
            ).astype(float),
            "score": np.bincount(
                doc_indices,
                compute_log_probs(np.arange(len(doc_indices)), 2),
                len(doc_keys),
            ).astype(float),
        }
    )
