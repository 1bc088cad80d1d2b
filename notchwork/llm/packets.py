"""Serialization of numeric columns into binary packets, with group-by and lookup helpers for their rows.

A trigram takes about five bytes in a packet and several times that as a separate row. Each task therefore
shuffles and stores its data for a shard as a single packet.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from notchwork.llm.arrays import changes

Columns = Sequence[np.ndarray]

_HEADER_FORMAT = "<BII"
_FLOATS, _INTEGERS, _STEPS, _PLAIN_FLOATS, _PLAIN_INTEGERS = range(5)
_PLAIN_TYPES = {_PLAIN_FLOATS: "<f8", _PLAIN_INTEGERS: "<i8"}
# With a very high shard count, packets have few rows and compression costs more than it saves.
_MIN_ROWS_TO_COMPRESS = 16


def serialize_packet(*columns: np.ndarray) -> bytes:
    """Serialize columns of floats or non-negative integers into a packet.

    Integers are compressed one byte plane at a time, and are delta-encoded first if they are in ascending order.
    """
    compressor = zstandard.ZstdCompressor(level=1)
    parts = []
    for column in columns:
        if len(column) < _MIN_ROWS_TO_COMPRESS:
            encoding = _PLAIN_FLOATS if column.dtype.kind == "f" else _PLAIN_INTEGERS
            parts += [
                struct.pack(_HEADER_FORMAT, encoding, len(column), 0),
                column.astype(_PLAIN_TYPES[encoding]).tobytes(),
            ]
            continue
        if column.dtype.kind == "f":
            encoding = _FLOATS
            planes = [column.astype("<f8").tobytes()]
        else:
            values = np.ascontiguousarray(column, "<i8")
            encoding = _STEPS if (values[1:] >= values[:-1]).all() else _INTEGERS
            values = np.diff(values, prepend=0) if encoding == _STEPS else values
            byte_width = (_max_bit_length(values) + 7) // 8
            planes = [
                values.view(np.uint8)[byte::8].copy() for byte in range(byte_width)
            ]
        parts.append(struct.pack(_HEADER_FORMAT, encoding, len(column), len(planes)))
        for plane in map(compressor.compress, planes):
            parts += [len(plane).to_bytes(4), plane]
    return b"".join(parts)


def deserialize_packet(packet: bytes) -> list[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    stream = pa.BufferReader(packet)
    columns = []
    while header := stream.read(struct.calcsize(_HEADER_FORMAT)):
        encoding, n_rows, n_planes = struct.unpack(_HEADER_FORMAT, header)
        if encoding in _PLAIN_TYPES:
            columns.append(
                np.frombuffer(stream.read(8 * n_rows), _PLAIN_TYPES[encoding])
            )
            continue
        planes = [
            decompressor.decompress(stream.read(int.from_bytes(stream.read(4))))
            for _ in range(n_planes)
        ]
        if encoding == _FLOATS:
            columns.append(np.frombuffer(planes[0], "<f8"))
            continue
        values = np.zeros(n_rows, np.uint32 if n_planes <= 4 else np.uint64)
        for plane in reversed(planes):
            values <<= 8
            values |= np.frombuffer(plane, np.uint8)
        columns.append(
            np.cumsum(values, dtype=np.int64)
            if encoding == _STEPS
            else values.astype(np.int64)
        )
    return columns


def concat_packets(packets: pa.ChunkedArray) -> tuple[list[np.ndarray], list[int]]:
    """Concatenate packets with the same schema, returning the columns and each packet's row count."""
    deserialized = [deserialize_packet(packet.as_py()) for packet in packets]
    return [np.concatenate(parts) for parts in zip(*deserialized, strict=True)], [
        len(columns[0]) for columns in deserialized
    ]


def group_indices_by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct shard in ascending order, with its row indices in their original order."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    group_starts = np.flatnonzero(changes(shards[order]))
    return zip(
        shards[order[group_starts]].tolist(),
        np.split(order, group_starts)[1:],
        strict=True,
    )


def scatter(shards: np.ndarray, columns: Columns) -> dict[str, pa.Array]:
    """Partition the rows into one serialized ``packet`` per ``shard``."""
    packets = {
        shard: serialize_packet(*(column[indices] for column in columns))
        for shard, indices in group_indices_by_shard(shards)
    }
    return {
        "shard": pa.array(list(packets), pa.int64()),
        "packet": pa.array(list(packets.values()), pa.binary()),
    }


def flat_map_rows(
    df: DataFrame, func: Callable[[dict], Iterator[dict]], schema: str
) -> DataFrame:
    """Map each row to the batches of columns that ``func`` yields for it. Intended for a few large rows."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield from map(
                    pa.record_batch, func(batch.slice(row_index, 1).to_pylist()[0])
                )

    return df.mapInArrow(map_batches, schema)


def distinct_rows(keys: Columns) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the distinct rows in ascending order, and the index of each input row among them."""
    sort_key = _composite_key(keys)
    index_bits = len(keys[0]).bit_length()
    if _max_bit_length(sort_key) + index_bits <= 63:
        # Sorting keys with the row index packed into their low bits is several times faster than argsort.
        packed = np.sort(sort_key << index_bits | np.arange(len(sort_key)))
        order = packed & (2**index_bits - 1)
        is_first = changes(packed >> index_bits)
    else:
        order = np.argsort(sort_key)
        is_first = changes(sort_key[order])
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    distinct_indices = order[is_first]
    return [key[distinct_indices] for key in keys], inverse


def sum_by_key(keys: Columns, *values: np.ndarray | int) -> list[np.ndarray]:
    """Group by ``keys`` and sum each of the integer ``values``. Return the sorted key columns, then the sums."""
    distinct_keys, inverse = distinct_rows(keys)
    sums = [np.zeros(len(distinct_keys[0]), np.int64) for _ in values]
    for total, value in zip(sums, values, strict=True):
        np.add.at(total, inverse, value)
    return distinct_keys + sums


def lookup_values(
    query_keys: Columns, keys: Columns, *values: np.ndarray
) -> list[np.ndarray]:
    """Look up the ``values`` for each row of ``query_keys``, defaulting to zero. ``keys`` must be sorted ascending."""
    combined = _composite_key(
        [np.concatenate(pair) for pair in zip(keys, query_keys, strict=True)]
    )
    encoded_keys, encoded_queries = np.split(combined, [len(keys[0])])
    indices = np.searchsorted(encoded_keys, encoded_queries)
    indices[np.append(encoded_keys, -1)[indices] != encoded_queries] = len(encoded_keys)
    return [np.append(value, 0)[indices] for value in values]


def _composite_key(keys: Columns) -> np.ndarray:
    """Encode each row as a single integer, preserving sort order and equality."""
    composite = keys[0]
    for key in keys[1:]:
        n_bits = _max_bit_length(key)
        if _max_bit_length(composite) + n_bits > 63:
            composite = distinct_rows([composite])[1]
        composite = composite << n_bits | key
    return composite


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()
