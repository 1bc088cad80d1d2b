"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from notchwork.plans import (
    calibration,
    companies,
    drafts,
    features,
    filings,
    inference,
    ingest,
    models,
    news,
    ratings,
    rules,
    run,
    streams,
    terms,
    upkeep,
    validation,
)

# Ordered by pipeline stage, from ingestion to the end-to-end run.
JOB_MODULES = [
    ingest,
    drafts,
    companies,
    filings,
    ratings,
    news,
    inference,
    terms,
    features,
    calibration,
    streams,
    models,
    rules,
    validation,
    upkeep,
    run,
]

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
}
