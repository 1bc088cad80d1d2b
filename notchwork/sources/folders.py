"""Utilities for intermediate tables and published results on the cluster's shared file system.

Existing data is never overwritten or deleted. Each result is written to a new folder
and becomes visible only after a commit marker is written or the folder is renamed to its final path,
so readers never see partial output.
"""

from __future__ import annotations

import json
import logging
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from notchwork.session import is_local

log = logging.getLogger(__name__)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="notchwork-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def temporary_folder_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder that is deleted when the application exits."""
    temp_folder = new_folder_path(spark, "intermediate")
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return f"{temp_folder}/content"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique path in the shared folder and delete it when the context exits."""
    temp_folder = temporary_folder_path(spark)
    try:
        yield temp_folder
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, temp_folder)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame as a Parquet table in the shared folder, kept until the application exits.

    The table survives executor loss, allows column pruning in downstream steps, and
    gives the optimizer accurate size statistics for join planning.
    """
    return write_table(rows, temporary_folder_path(rows.sparkSession), partition_by)


def write_table(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the rows to a new Parquet folder and return a DataFrame that reads from it."""
    rows.write.partitionBy(*partition_by).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small local DataFrame. The optimizer knows its size, and reading it triggers no Spark job."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path, resolved the same way as in Spark's readers."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI (with scheme and authority), so it resolves the same outside Spark's readers."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_files(spark: SparkSession, path: str) -> Iterator[tuple[str, int, int]]:
    """Yield the path, size and modification time of a file, or of all non-hidden files in a folder, recursively."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    for status in fs.listStatus(hadoop_path):
        entry_path = status.getPath().toString()
        if not entry_path.rpartition("/")[2].startswith(("_", ".")):
            if status.isDirectory():
                yield from list_files(spark, entry_path)
            else:
                yield entry_path, status.getLen(), status.getModificationTime()


@contextmanager
def appearing_at_once(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a hidden staging folder and rename it to ``folder`` if the context exits without an error.

    Any existing ``folder`` is first moved to a hidden sibling path prefixed with ``_superseded``.
    """
    parent = folder.rpartition("/")[0]
    staging_folder = f"{parent}/_incomplete-{uuid.uuid4().hex}"
    yield staging_folder
    if exists(spark, folder):
        _rename(spark, folder, f"{parent}/_superseded-{uuid.uuid4().hex}")
    _rename(spark, staging_folder, folder)


def _rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"{path} could not be renamed to {new_path}")


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document. Fails if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_job_report(spark: SparkSession, folder: str, **metrics: Any) -> None:
    """Log a job's metrics and write them to ``report.json`` in its output folder."""
    log.info("%s: %s", folder, metrics)
    write_json(spark, f"{folder}/report.json", metrics)


class Version(NamedTuple):
    label: str
    path: str


class VersionedFolder:
    """A folder of published versions, ordered oldest first. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._markers = f"{self.folder}/_published"

    @contextmanager
    def publish(self, label: str) -> Iterator[str]:
        """Yield a new version folder to write to, and publish it if the context exits without an error."""
        if not re.fullmatch(r"[A-Za-z0-9][\w-]*", label):
            raise ValueError(
                f"A label is made of letters, digits, '_' and '-', not {label!r}"
            )
        version_name = f"{label}.{uuid.uuid4().hex[:12]}"
        yield f"{self.folder}/{version_name}"
        version_number = len(list_names(self.spark, self._markers))
        write_json(
            self.spark,
            f"{self._markers}/{version_number:010d}.{version_name}",
            version_name,
        )
        log.info("Published %s/%s", self.folder, version_name)

    def all(self) -> list[Version]:
        markers = (
            marker.split(".") for marker in list_names(self.spark, self._markers)
        )
        return [
            Version(label, f"{self.folder}/{label}.{suffix}")
            for _, label, suffix in markers
        ]

    def latest(self) -> str:
        """Return the path of the latest published version."""
        versions = self.all()
        if not versions:
            raise FileNotFoundError(f"Nothing has been published in {self.folder}")
        return versions[-1].path


@contextmanager
def publish(spark: SparkSession, output: str | None, label: str) -> Iterator[str]:
    """Publish a job's result in ``output``, or in a new shared folder if ``output`` is None."""
    with VersionedFolder(spark, output or new_folder_path(spark, label)).publish(
        label
    ) as folder:
        yield folder
