"""Helpers for reading tables as streams, and the base class for streaming tables."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from notchwork.session import is_local
from notchwork.sources.folders import is_folder
from notchwork.sources.merged_table import MergeOnReadTable
from notchwork.sources.schemas import SCHEMAS
from notchwork.sources.tables import Tables
from notchwork.streaming.staging import stage_new_rows

REPLAY_BATCHES = 3
# Bounds the micro-batch size, and therefore the rows per key in a batch, regardless of backlog size.
MAX_FILES_PER_BATCH = 10_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def watch(
    spark: SparkSession,
    table: str,
    folder: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files arriving in a folder, using the table's declared schema."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_as_stream(
    tables: Tables, table: str, staging_folder: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches, for backfills.

    A Parquet folder is streamed in place regardless of its file count; files may be added but not modified.
    For single-file or CSV sources, new rows are first copied to a folder under ``staging_folder``.
    """
    spark, folder = tables.spark, tables.path(table)
    if tables.is_csv(table) or not is_folder(spark, folder):
        folder = stage_new_rows(
            tables, table, f"{staging_folder}/{table}_feed", n_batches
        )
        df = spark.read.schema(SCHEMAS[table]).parquet(folder)
    else:
        df = tables.read(table)
    files_per_batch = min(
        max(len(df.inputFiles()) // n_batches, 1), MAX_FILES_PER_BATCH
    )
    return watch(spark, table, folder, files_per_batch)


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query that resumes from its checkpoint in ``folder``.

    ``every`` is the trigger interval, such as ``"1 minute"``. Without it, the query processes all available
    data and then stops.

    The number of state partitions is fixed by ``spark.sql.shuffle.partitions`` on the first start, and every
    micro-batch commits every partition. Local sessions that leave it unset use one partition per core.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(
        **trigger
    )
    if not is_local(spark) or spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is not None:
        return writer.start()
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    try:
        return writer.start()
    finally:
        spark.conf.unset(_SHUFFLE_PARTITIONS_KEY)


class StreamingTable(ABC):
    """A table stored in a folder and updated by a streaming query.

    Each micro-batch is stored under its batch ID, so reprocessing it after a restart is idempotent,
    and ``merge`` makes the result independent of arrival order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.stored = MergeOnReadTable(spark, f"{folder}/table", self.merge)

    @abstractmethod
    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows that a micro-batch adds to the table."""

    @abstractmethod
    def merge(self, df: DataFrame) -> DataFrame:
        """Merge rows from any set of micro-batches into one row per key."""

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.stored.add(batch_id, self.changes(batch_df, batch_id)):
            # Force evaluation: upstream stateful operators commit their state only when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()

    def follow(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        return start(
            self.spark,
            stream_df.writeStream.foreachBatch(self.absorb),
            self.folder,
            every,
        )
