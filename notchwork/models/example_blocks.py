"""Compressed block storage for training examples.

Each example has hundreds of values, most of them repeated in adjacent rows of the same company. Parquet would encode
each value separately, whereas a block is a single binary value in which the repeats compress well.

Every function here accepts examples in either format: rows of ``features``, ``notch`` and ``place``, or blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notchwork.sources.folders import materialize

BLOCK_ROWS = 1024

_COLUMNS = {
    "features": "struct<indexes: array<int>, values: array<double>>",
    "notch": "int",
    "place": "bigint",
}
_ROWS = ", ".join(map(" ".join, _COLUMNS.items()))


def materialize_blocks(examples: DataFrame) -> DataFrame:
    """Materialize the examples as compressed blocks, unless they are already in block format."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                rows = batch.slice(start, BLOCK_ROWS)
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
                    writer.write_batch(rows)
                yield pa.record_batch(
                    {"n_rows": [len(rows)], "block": [sink.getvalue().to_pybytes()]}
                )

    if "block" in examples.columns:
        return examples
    typed_df = examples.select(
        [F.col(name).cast(data_type) for name, data_type in _COLUMNS.items()]
    )
    return materialize(
        typed_df.withColumn("ticket", F.xxhash64("place")).mapInArrow(
            pack_blocks, "n_rows bigint, block binary"
        )
    )


def unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize each block into record batches. Runs on the executors."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for block in batch["block"]:
            yield from pa.ipc.open_stream(block.as_py(), options=options)


def as_rows(examples: DataFrame) -> DataFrame:
    if "block" not in examples.columns:
        return examples
    return examples.mapInArrow(
        lambda batches: (
            rows.drop_columns("ticket") for rows in unpack_blocks(batches)
        ),
        _ROWS,
    )


def sample_examples(examples: DataFrame, numerator: int, denominator: int) -> DataFrame:
    """Deterministically sample about ``numerator / denominator`` of the ``place`` values and return their rows."""

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in unpack_blocks(batches):
            yield rows.filter(
                rows["ticket"].to_numpy() % denominator < numerator
            ).drop_columns("ticket")

    return materialize_blocks(examples).mapInArrow(sample_partition, _ROWS)


def count_examples(examples: DataFrame) -> int:
    return (
        (examples.agg(F.sum("n_rows")).first()[0] or 0)
        if "block" in examples.columns
        else examples.count()
    )
