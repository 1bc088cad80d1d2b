"""Registry of numbered rating model versions, with exactly one active version."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from notchwork.features.table import NotFittedError
from notchwork.sources.folders import VersionedFolder, read_json, write_job_report
