"""NumPy and Arrow array helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 4 * 2**20


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function, a bijection on 64-bit values."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_rows(first_column: np.ndarray, *other_columns: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row across the given 64-bit integer columns."""
    hashes = first_column.astype(np.uint64)
    for column in other_columns:
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += column.view(np.uint64)
    return splitmix64(hashes)


def fast_mod(values: np.ndarray, divisor: int) -> np.ndarray:
    """Compute ``values % divisor``. Several times faster than ``%`` because NumPy vectorizes division by a constant."""
    multiples = values // divisor
    multiples *= divisor
    return np.subtract(values, multiples, out=multiples)


def borders(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to offsets: the start of each run, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = borders(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first element is always true."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of ``texts`` of at most ``max_bytes``. An oversized text gets its own slice."""
    offsets = borders(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets, without copying ``data``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hash_values(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string or binary value."""
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: the distinct words, each word's index into them, and the word count per text."""

    distinct: pa.Array
    codes: np.ndarray
    per_text: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize non-null texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    word_counts = np.diff(borders(is_word)[token_lists.offsets.to_numpy()])
    encoded = (tokens if is_word.all() else tokens.filter(is_word)).dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), word_counts)
