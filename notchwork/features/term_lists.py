"""Term counts packed into per-company lists, the format used for shuffles and intermediate results.

There is nearly one (company, term) pair per word of news. A hash table of a task's pairs grows with its input, and
one row per pair repeats the company in every shuffle, so pairs are aggregated in chunks of bounded size.

Counts are either *exploded*, with one ``term`` and ``tf`` row per pair, or *grouped*, where a row holds a company's
``terms`` and ``tfs`` lists, each packed into a single binary value. Functions that take counts accept both formats.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notchwork.functions.text import terms

PAIRS_AT_ONCE = 2**19
# Lists hold at most twice this many pairs. A company with more terms is split across several rows.
PAIRS_PER_LIST = 2**12

_LISTS = "terms binary, tfs binary"
# Safe as delimiter and null sentinel because neither byte occurs in UTF-8.
_BETWEEN_TERMS, _NULL_TERM = b"\xff", b"\xfe"
# The size of one count in bytes, which is also roughly the size of a word in a text.
_PAIR_BYTES = 8
# Translation table that lowercases ASCII letters and maps ASCII non-word characters to spaces.
_SPACED = re.sub(rb"[^\w\x80-\xff]", b" ", bytes(range(256)).lower())


class TermCountChunk(NamedTuple):
    """A chunk of term counts within a task. Each pair's ``owner`` and ``term`` index into ``owners`` and ``terms``.

    ``owners`` holds the values of the source rows' first column, and ``terms`` holds distinct terms.
    """

    owners: pa.Array
    terms: pa.Array
    owner: np.ndarray
    term: np.ndarray
    tf: np.ndarray

    @classmethod
    def of_rows(cls, ids: pa.Array, term: pa.Array, tf: pa.Array) -> TermCountChunk:
        (owners, owner), (distinct_terms, term) = _dictionary_encode(
            ids
        ), _dictionary_encode(term)
        return cls(owners, distinct_terms, owner, term, tf.to_numpy().astype(np.int64))

    @classmethod
    def of_lists(
        cls, owners: pa.Array, packed_terms: pa.Array, tfs: pa.Array
    ) -> TermCountChunk:
        lists = pc.split_pattern(packed_terms, _BETWEEN_TERMS)
        distinct_terms, term = _dictionary_encode(lists.flatten())
        distinct_terms = pc.if_else(
            pc.equal(distinct_terms, _NULL_TERM), None, distinct_terms
        ).cast(pa.string())
        all_tfs = pc.binary_join(
            pa.ListArray.from_arrays([0, len(tfs)], tfs.cast(pa.binary())), b""
        )
        return cls(
            owners,
            distinct_terms,
            _parent_indices(lists),
            term,
            np.frombuffer(all_tfs[0].as_buffer(), np.int64),
        )

    @classmethod
    def of_texts(cls, owners: pa.Array, texts: pa.Array) -> TermCountChunk:
        """Tokenize texts that are ASCII or already space-separated terms, adding one null term per text."""
        texts = texts.cast(pa.string())
        *layout, data = texts.buffers()
        buffers = [*layout, pa.py_buffer(data.to_pybytes().translate(_SPACED))]
        lists = pc.ascii_split_whitespace(
            pa.Array.from_buffers(pa.string(), len(texts), buffers, offset=texts.offset)
        )
        distinct_terms, term = _dictionary_encode(lists.flatten())
        valid_indices = np.flatnonzero(
            (pc.binary_length(distinct_terms).to_numpy() > 1).take(term)
        )
        owner = np.append(
            _parent_indices(lists).take(valid_indices), np.arange(len(texts))
        )
        term = np.append(
            term.take(valid_indices), np.full(len(texts), len(distinct_terms))
        )
        return cls(
            owners,
            pa.concat_arrays([distinct_terms, pa.nulls(1, pa.string())]),
            owner,
            term,
            np.ones_like(term),
        )

    def where(self, mask: np.ndarray) -> TermCountChunk:
        indices = np.flatnonzero(mask)
        return self._replace(
            owner=self.owner.take(indices),
            term=self.term.take(indices),
            tf=self.tf.take(indices),
        )

    def is_among(self, words: pa.Array) -> np.ndarray:
        return (
            pc.is_in(self.terms, words).to_numpy(zero_copy_only=False).take(self.term)
        )

    def summed(self) -> TermCountChunk:
        """Sum ``tf`` per (owner, term) pair. Owners are deduplicated in order of first appearance."""
        owners, owner_codes = _dictionary_encode(self.owners)
        keys = owner_codes.take(self.owner) << 32 | self.term
        order = np.argsort(keys, kind="stable")
        run_starts = find_run_starts(keys := keys.take(order))
        keys = keys.take(run_starts)
        tf = np.add.reduceat(self.tf.take(order), run_starts)
        return TermCountChunk(owners, self.terms, keys >> 32, keys & 2**32 - 1, tf)

    def as_rows(self) -> pa.RecordBatch:
        columns = [self.owners.take(self.owner), self.terms.take(self.term), self.tf]
        return pa.record_batch(columns, ["company_id", "term", "tf"])

    def as_lists(self) -> pa.RecordBatch:
        splits = np.arange(PAIRS_PER_LIST, len(self.owner), PAIRS_PER_LIST)
        starts = np.union1d(
            find_run_starts(self.owner),
            splits[self.owner[splits] == self.owner[splits - PAIRS_PER_LIST]],
        )
        offsets = np.append(starts, len(self.owner)).astype(np.int32)
        words = self.terms.cast(pa.binary()).fill_null(_NULL_TERM).take(self.term)
        tf_buffers = [None, pa.py_buffer(offsets * _PAIR_BYTES), pa.py_buffer(self.tf)]
        return pa.record_batch(
            {
                "company_id": self.owners.take(self.owner[starts]),
                "terms": pc.binary_join(
                    pa.ListArray.from_arrays(offsets, words), _BETWEEN_TERMS
                ),
                "tfs": pa.Array.from_buffers(pa.binary(), len(starts), tf_buffers),
            }
        )


ChunkTransform = Callable[[TermCountChunk], pa.RecordBatch]


def group_term_counts(counts: DataFrame) -> DataFrame:
    """Pack consecutive rows of the same company into lists. A company may still span several rows."""
    if "tfs" in counts.columns:
        return counts.select("company_id", "terms", "tfs")
    return counts.select("company_id", "term", "tf").mapInArrow(
        lambda batches: (
            TermCountChunk.of_rows(*batch.columns).as_lists() for batch in batches
        ),
        _per_company(counts, _LISTS),
    )


def explode_term_counts(counts: DataFrame) -> DataFrame:
    if "tfs" not in counts.columns:
        return counts
    return map_term_lists(
        group_term_counts(counts),
        TermCountChunk.as_rows,
        _per_company(counts, "term string, tf bigint"),
    )


def map_term_lists(
    grouped_counts: DataFrame, func: ChunkTransform, schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk of rows consisting of an owner column, ``terms`` and ``tfs``."""
    return grouped_counts.mapInArrow(
        lambda rows: (
            func(TermCountChunk.of_lists(*_columns(chunk)))
            for chunk in _iter_chunks(rows)
        ),
        schema,
    )


def map_text_chunks(
    rows: DataFrame, owner: str, func: ChunkTransform, schema: str
) -> DataFrame:
    """Tokenize ``text`` and apply ``func`` to each chunk. Texts must be non-null and are never split across chunks."""
    text = F.col("text")
    is_ascii = (F.octet_length(text) == F.length(text)) & F.is_valid_utf8(text)
    texts = rows.select(
        owner,
        F.when(is_ascii, text).otherwise(F.array_join(terms(text), " ")).alias("text"),
    )
    return texts.mapInArrow(
        lambda rows: (
            func(TermCountChunk.of_texts(*_columns(chunk)))
            for chunk in _iter_chunks(rows)
        ),
        schema,
    )


def map_company_chunks(
    counts: DataFrame, func: ChunkTransform, columns: str
) -> DataFrame:
    """Apply ``func`` to summed chunks that never split a company, returning ``company_id`` and ``columns``."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for chunk in _iter_chunks(batches):
            pairs = TermCountChunk.of_lists(*_columns(carryover + chunk)).summed()
            is_last_company = pairs.owner == pairs.owner[-1]
            carryover = [pairs.where(is_last_company).as_lists()]
            if not is_last_company[0]:
                yield func(pairs.where(~is_last_company))
        if carryover:
            yield func(TermCountChunk.of_lists(*_columns(carryover)).summed())

    sorted_counts = (
        group_term_counts(counts)
        .repartition("company_id")
        .sortWithinPartitions("company_id")
    )
    return sorted_counts.mapInArrow(map_partition, _per_company(counts, columns))


def count_terms_in_chunks(news: DataFrame, stop_words: list[str]) -> DataFrame:
    """Return partial grouped counts, aggregated within each chunk. They still need to be summed across chunks."""
    stop_word_array = pa.array(stop_words, pa.string())

    def aggregate_chunk(pairs: TermCountChunk) -> pa.RecordBatch:
        return pairs.where(~pairs.is_among(stop_word_array)).summed().as_lists()

    return map_text_chunks(
        news, "company_id", aggregate_chunk, _per_company(news, _LISTS)
    )


def sum_counts(counts: DataFrame) -> DataFrame:
    """Sum the counts per company and term, and return them in grouped format."""
    return map_company_chunks(counts, TermCountChunk.as_lists, _LISTS)


def filter_terms(counts: DataFrame, allowed_terms: list[str | None]) -> DataFrame:
    """Return grouped counts filtered to a small list of terms."""
    words = pa.array(allowed_terms, pa.string())
    schema = _per_company(counts, _LISTS)
    return map_term_lists(
        group_term_counts(counts),
        lambda pairs: pairs.where(pairs.is_among(words)).as_lists(),
        schema,
    )


def find_run_starts(positions: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(positions, prepend=-1) != 0)


def _per_company(rows: DataFrame, columns: str) -> str:
    return f"{rows.select('company_id').schema.toNullable().toDDL()}, {columns}"


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Yield rows in order, in chunks of about ``PAIRS_AT_ONCE`` pairs. The last column must be ``tfs`` or a text."""
    chunk, n_pairs = [], 0
    for batch in batches:
        while len(batch):
            cumulative_pairs = n_pairs + np.cumsum(
                pc.binary_length(batch.columns[-1]).to_numpy() // _PAIR_BYTES + 1
            )
            n_rows = min(
                np.searchsorted(cumulative_pairs, PAIRS_AT_ONCE) + 1, len(batch)
            )
            chunk.append(batch[:n_rows])
            batch = batch[n_rows:]
            n_pairs = cumulative_pairs[n_rows - 1]
            if n_pairs >= PAIRS_AT_ONCE:
                yield chunk
                chunk, n_pairs = [], 0
    if n_pairs:
        yield chunk


def _columns(chunk: list[pa.RecordBatch]) -> list[pa.Array]:
    columns = zip(*(batch.columns for batch in chunk), strict=True)
    return [
        pa.concat_arrays([part.cast(parts[-1].type) for part in parts])
        for parts in columns
    ]


def _dictionary_encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values in order of first appearance, and each value's index into them."""
    encoded = values.dictionary_encode("encode")
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def _parent_indices(lists: pa.ListArray) -> np.ndarray:
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
