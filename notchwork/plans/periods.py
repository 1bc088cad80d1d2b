"""Cutoff date filters that separate the historical data used for fitting from new data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_CUTOFF = "2024-07-01"


def before(cutoff: str) -> Column:
    """Return a predicate for ``date < cutoff``, which is null when ``date`` is null."""
    return F.col("date") < F.lit(cutoff).cast("date")


def since(cutoff: str) -> Column:
    """Return a predicate for ``date >= cutoff``, which is null when ``date`` is null."""
    return F.col("date") >= F.lit(cutoff).cast("date")
