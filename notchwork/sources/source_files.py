"""Track the source files behind a stored result, so that incremental runs ingest only new files."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import SparkSession

from notchwork.sources.folders import exists, list_files, read_json, write_json

_MANIFEST_FILE = "_sources.json"


class SourceFile(NamedTuple):
    """Identity of a source file. A file overwritten at the same path is treated as a new file."""

    path: str
    size: int
    modified: int


def list_source_files(spark: SparkSession, path: str) -> list[SourceFile]:
    """Recursively list the data files under ``path``, which may be a folder or a single file."""
    return sorted(SourceFile(*status) for status in list_files(spark, path))


def fingerprint_files(files: Iterable[SourceFile]) -> str:
    return hashlib.sha256(repr(sorted(files)).encode()).hexdigest()[:24]


def write_source_manifest(
    spark: SparkSession, folder: str, files: Iterable[SourceFile]
) -> None:
    write_json(spark, f"{folder}/{_MANIFEST_FILE}", sorted(files))


def read_source_manifest(spark: SparkSession, folder: str) -> set[SourceFile]:
    manifest_path = f"{folder}/{_MANIFEST_FILE}"
    return (
        {SourceFile(*file) for file in read_json(spark, manifest_path)}
        if exists(spark, manifest_path)
        else set()
    )
