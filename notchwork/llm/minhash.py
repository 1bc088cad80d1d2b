"""Column expressions for word shingle sets and their MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from notchwork.llm.arrays import (
    borders,
    changes,
    chunks,
    hash_values,
    splitmix64,
    concat_ranges,
    split_words,
)

VALUE_BYTES = 2

_SHINGLE_BATCH_SIZE = 1024
_PARITY_BITS = 512
_SHINGLE_SET_TYPE = pa.struct(
    {"shingles": pa.list_(pa.int64()), "parity": pa.list_(pa.int64())}
)
_SKETCH_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "signature": pa.binary()}
)


def shingle_set(text: Column, shingle_words: int) -> Column:
    """Return a struct of ``shingles``, the distinct 64-bit hashes of the text's word n-grams, and their ``parity`` bitmap.

    Words are ASCII-lowercased. A text with fewer than ``shingle_words`` words has one shingle, or none if it has no words.
    Each shingle flips one bit of the parity bitmap.
    """

    @F.arrow_udf(from_arrow_type(_SHINGLE_SET_TYPE))
    def shingle_set_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                (shingles.view(np.int64), _compute_parity(shingles))
                for shingles in _iter_shingle_sets(texts, shingle_words)
            ],
            _SHINGLE_SET_TYPE,
        )

    return shingle_set_udf(text)


def symmetric_difference_lower_bound(
    left_parity: Column, right_parity: Column
) -> Column:
    """Return the Hamming distance between two parity bitmaps, a lower bound on the size of the sets' symmetric difference."""
    return sum(
        F.bit_count(left_parity[i].bitwiseXOR(right_parity[i]))
        for i in range(_PARITY_BITS // 64)
    )


def sketch(text: Column, shingle_words: int, n_values: int) -> Column:
    """Return a struct of ``n_shingles``, the shingle set's 128-bit ``digest``, and a ``signature`` of ``n_values`` MinHash values."""

    @F.arrow_udf(from_arrow_type(_SKETCH_TYPE))
    def sketch_udf(texts: pa.Array) -> pa.Array:
        multipliers = splitmix64(np.arange(n_values)).astype(np.uint32) | 1
        sketches = [
            (
                len(shingles),
                xxhash.xxh3_128_digest(shingles),
                _compute_signature(shingles, multipliers),
            )
            for shingles in _iter_shingle_sets(texts, shingle_words)
        ]
        return pa.array(sketches, _SKETCH_TYPE)

    return sketch_udf(text)


def _iter_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    for chunk in chunks(texts):
        words = split_words(pc.ascii_lower(texts[chunk]))
        # Zero-pad each text so that a short text still produces one full shingle.
        starts = borders(words.per_text + shingle_words)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], words.per_text)] = hash_values(
            words.distinct
        )[words.codes]
        hashes = padded
        for offset in range(1, shingle_words):
            hashes = splitmix64(hashes[:-1]) + padded[offset:]
        hashes = splitmix64(hashes)
        n_shingles = np.maximum(words.per_text - shingle_words + 1, words.per_text > 0)
        for start, count in zip(starts[:-1].tolist(), n_shingles.tolist(), strict=True):
            sorted_hashes = np.sort(hashes[start : start + count])
            yield sorted_hashes[changes(sorted_hashes)]


def _compute_parity(shingles: np.ndarray) -> np.ndarray:
    flip_counts = np.bincount(
        shingles.view(np.int64) % _PARITY_BITS, minlength=_PARITY_BITS
    )
    return np.packbits(flip_counts % 2).view(np.int64)


def _compute_signature(shingles: np.ndarray, multipliers: np.ndarray) -> bytes:
    """Compute the MinHash signature: permute the 32-bit hashes with each odd multiplier and keep a short hash of the minimum."""
    min_hashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
    hashes = shingles.astype(np.uint32) | 1
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        permuted = np.multiply.outer(
            multipliers, hashes[start : start + _SHINGLE_BATCH_SIZE]
        )
        np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
    return splitmix64(min_hashes).astype(f"<u{VALUE_BYTES}").tobytes()
