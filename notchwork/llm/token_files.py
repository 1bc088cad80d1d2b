"""Read and write a corpus as compressed token files with random access to individual documents.

Tasks read and write the files directly through Arrow filesystems. Each task attempt uses unique file
names, and only files listed in the manifest, which Spark commits, are part of the corpus. Executor loss
and speculative execution therefore cannot duplicate or corrupt a document.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from notchwork.llm.arrays import CHUNK_BYTES, chunks
from notchwork.llm.columns import text_or_empty
from notchwork.llm.scratch import LARGE_BATCH_BYTES, store
from notchwork.llm.seekable import FrameReader, FrameWriter
from notchwork.llm.token_ids import ID_TYPE, Encoder
from notchwork.session import broadcast_with_code
from notchwork.sources.folders import exists, qualify_path

TOKENS_PER_FILE = 2**27
DOCUMENTS_PER_FILE = 2**19

_FILE_STATS_COLUMNS = ("first_doc_id", "last_doc_id", "n_documents", "n_tokens")
_MANIFEST_SCHEMA = pa.schema(
    {"file": pa.string()} | dict.fromkeys(_FILE_STATS_COLUMNS, pa.int64())
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def write_token_files(
    documents: DataFrame,
    folder: str,
    encoder: Encoder,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Tokenize all documents, write them to a new folder in ascending ``doc_id`` order, and return the manifest.

    The manifest has one row per file, with its document id range, document and token counts, and ``start``,
    its token offset in the corpus. Files roll over after the document that reaches the size limit. Null ids
    sort first, rows with duplicate ids are all written, ordered by text, and a null or empty text is encoded
    as just the end-of-document token.
    """
    spark = documents.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    folder_uri = qualify_path(spark, folder)
    broadcast_encoder = broadcast_with_code(spark, encoder)
    bytes_per_token = 2 if encoder.largest_id < 2**16 else 4

    def encode_documents(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, int | None, np.ndarray]]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                ids, lengths = broadcast_encoder.value.encode(batch["text"][chunk])
                key_columns = (
                    batch[name][chunk].to_pylist() for name in ("part", "doc_id")
                )
                yield from zip(
                    *key_columns, np.split(ids, np.cumsum(lengths)[:-1]), strict=True
                )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(folder_uri)
        encoded_docs = encode_documents(batches)
        for file_index, first_doc in enumerate(encoded_docs):
            file_name = (
                f"tokens-{first_doc[0]:07d}-{file_index:07d}-{uuid.uuid4().hex}.zst"
            )
            file_system.create_dir(path)
            with file_system.open_output_stream(
                f"{path}/{file_name}", compression=None, buffer_size=2**20
            ) as stream:
                writer = FrameWriter(stream, bytes_per_token)
                for _, doc_id, ids in chain([first_doc], encoded_docs):
                    writer.add(doc_id, ids)
                    if (
                        writer.n_tokens >= tokens_per_file
                        or len(writer.doc_ids) >= DOCUMENTS_PER_FILE
                    ):
                        break
                writer.finish()
            yield _to_record_batch(
                [
                    (
                        file_name,
                        writer.doc_ids[0],
                        writer.doc_ids[-1],
                        len(writer.doc_ids),
                        writer.n_tokens,
                    )
                ],
                _MANIFEST_SCHEMA,
            )

    texts_df = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    # Include a text prefix in the partition key to avoid skew when many rows share an id, such as null.
    partition_keys = ["doc_id", F.substring("text", 1, 32)]
    sorted_df = texts_df.repartitionByRange(*partition_keys).sortWithinPartitions(
        "doc_id", "text"
    )
    file_stats_df = sorted_df.withColumn("part", F.spark_partition_id()).mapInArrow(
        write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
    )
    manifest_df = store(file_stats_df, batch_bytes=LARGE_BATCH_BYTES)
    # The unpartitioned window runs in a single task, which is fine with one row per file rather than per document.
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    return store(manifest_df.withColumn("start", start_offset), f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Iterable[int] | None = None
) -> DataFrame:
    """Read documents as ``doc_id``, ``start`` (corpus offset), ``n_tokens`` and ``ids`` (little-endian 32-bit).

    If ``doc_ids`` is given, files are pruned by id range and only the frames of the requested documents are
    decompressed. Ids that are not in the corpus produce no rows. A frame checksum mismatch fails the job.
    """
    folder_uri = qualify_path(spark, folder)
    manifest_df = spark.read.parquet(f"{folder}/manifest")
    requested_ids = None if doc_ids is None else frozenset(doc_ids)
    if requested_ids is not None:
        min_doc_id = F.coalesce("first_doc_id", F.lit(-(2**63)))
        id_array = F.lit(np.array(sorted(requested_ids), np.int64))
        manifest_df = manifest_df.where(
            F.exists(
                id_array,
                lambda doc_id: doc_id.between(min_doc_id, F.col("last_doc_id")),
            )
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(folder_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{path}/{entry['file']}") as stream:
                yield from _read_documents(
                    FrameReader(stream), entry["start"], requested_ids
                )

    return manifest_df.repartition(max(1, manifest_df.count())).mapInArrow(
        read_partition, from_arrow_schema(_DOCUMENT_SCHEMA)
    )


def _read_documents(
    reader: FrameReader, file_start: int, requested_ids: frozenset[int] | None
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for doc_index, doc_id in enumerate(reader.doc_ids):
        if requested_ids is None or doc_id in requested_ids:
            ids = reader.ids(doc_index).astype(ID_TYPE)
            rows.append(
                (
                    doc_id,
                    file_start + int(reader.starts[doc_index]),
                    len(ids),
                    ids.tobytes(),
                )
            )
            n_bytes += ids.nbytes
        if rows and (n_bytes >= CHUNK_BYTES or doc_index == len(reader.doc_ids) - 1):
            yield _to_record_batch(rows, _DOCUMENT_SCHEMA)
            rows, n_bytes = [], 0


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [list(column) for column in zip(*rows, strict=True)], schema=schema
    )
