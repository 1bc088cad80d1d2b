"""Materialize intermediate DataFrames in the cluster's shared folder, so that they survive executor loss."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from notchwork.sources.folders import scratch_folder, temporary_folder_path

BATCH_BYTES = 8 * 2**20
LARGE_BATCH_BYTES = 64 * 2**20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# A row can be several megabytes, so check page sizes from the first row and keep row groups small.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}
_INPUT_BYTES_PER_FILE = 2 * 2**20

_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)
_active_writers: dict[tuple[SparkSession, str], tuple[int, str]] = {}
_active_writers_lock = threading.Lock()


def store(
    rows: DataFrame, folder: str | None = None, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Write the DataFrame as Parquet to a new folder (temporary by default) and read it back.

    Upstream shuffle files are cleaned up immediately, so a pipeline needs disk space for its largest step
    rather than for all steps combined. Arrow batches sent to Python are limited to about ``batch_bytes``, because
    workers and Arrow buffers hold on to the memory of their largest batch for the lifetime of the executor.
    """
    spark = rows.sparkSession
    if folder is None:
        folder = (
            f"{_workspace.get()}/{uuid.uuid4().hex}"
            if _workspace.get()
            else temporary_folder_path(spark)
        )
    with _override_conf(spark, _SHUFFLE_CLEANUP_CONF, "true"), _override_conf(
        spark, _ARROW_BATCH_BYTES_CONF, str(batch_bytes)
    ):
        rows.write.options(**_PARQUET_OPTIONS).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def store_coalesced(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Like ``store``, but coalesce to fewer partitions and use Spark's default Arrow batch size."""
    return store(coalesce_small_table(rows), folder, LARGE_BATCH_BYTES)


def coalesce_small_table(rows: DataFrame) -> DataFrame:
    """Coalesce based on the estimated input size, to avoid writing many small files.

    The shuffle partition count is tuned for the full corpus and is too high for much smaller inputs. Coalescing
    reduces the parallelism of the last stage, so avoid it for steps that are expensive relative to their input size.
    """
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    n_bytes = sum(
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(max(2 * n_cores, min(n_bytes // _INPUT_BYTES_PER_FILE, 2**30)))


@contextmanager
def stored_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large DataFrame for the ``with`` block only. Derived results must be stored before it exits."""
    with scratch_folder(rows.sparkSession) as folder:
        yield store(rows, folder)


def keeping_only_its_result(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate a DataFrame operator to materialize its result and then delete its intermediate tables."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        with scratch_folder(rows.sparkSession) as folder:
            token = _workspace.set(folder)
            try:
                result = operator(rows, *args, **kwargs)
            finally:
                _workspace.reset(token)
            return store(result)

    return wrapper


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value.

    The config is session-wide, so concurrent writers are reference-counted and the last to exit restores the original.
    """
    with _active_writers_lock:
        n_writers, original_value = _active_writers.get(
            (spark, key), (0, spark.conf.get(key))
        )
        _active_writers[spark, key] = n_writers + 1, original_value
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _active_writers_lock:
            n_writers, original_value = _active_writers.pop((spark, key))
            if n_writers > 1:
                _active_writers[spark, key] = n_writers - 1, original_value
            else:
                spark.conf.set(key, original_value)
