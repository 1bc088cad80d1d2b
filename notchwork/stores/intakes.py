"""Incremental ingestion planning: track which source rows a store has ingested and which files it still has to read.

An *ingest batch* covers the rows of a set of files within a date range. Data derived from a batch is stored under the
batch name. A batch is not reprocessed while its files are unchanged. If one of them is replaced or deleted, the
batch is invalidated (``void``): its derived data is ignored, and its remaining files are ingested again.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from notchwork.sources.source_files import SourceFile

# Sentinels for an unbounded date range. They sort before and after every ISO date, respectively.
ALWAYS, FOREVER = "", "forever"
# At this many batches, the latest small ones are compacted by re-ingesting them together, to limit the segment count.
MAX_INTAKES = 32


class IngestBatch(NamedTuple):
    name: str
    files: Sequence[SourceFile]
    since: str
    until: str

    @classmethod
    def from_json(cls, serialized: list) -> IngestBatch:
        name, files, since, until = serialized
        return cls(name, [SourceFile(*file) for file in files], since, until)

    @property
    def n_bytes(self) -> int:
        return sum(file.size for file in self.files)

    def in_span(self) -> Column:
        """Return a predicate for ``since <= date < until``. Null dates are treated as earlier than any other date."""
        at_or_after_start = (
            F.lit(True)
            if self.since == ALWAYS
            else F.col("date") >= F.lit(self.since).cast("date")
        )
        at_or_after_end = (
            F.lit(False)
            if self.until == FOREVER
            else F.col("date") >= F.lit(self.until).cast("date")
        )
        return at_or_after_start & ~F.coalesce(at_or_after_end, F.lit(False))


class IngestPlan(NamedTuple):
    """Batches to retain, invalidate and ingest. ``kept`` and ``fresh`` cover each row of the current files exactly once."""

    kept: list[IngestBatch]
    void: list[IngestBatch]
    fresh: list[IngestBatch]

    @property
    def is_needed(self) -> bool:
        return bool(self.void or self.fresh)


def plan_incremental_ingest(
    earlier: list[IngestBatch],
    files: Iterable[SourceFile],
    until: str,
    as_a_whole: bool = False,
) -> IngestPlan:
    """Plan the ingestion of ``files`` up to ``until`` (exclusive), or the latest ``earlier`` batch's cutoff if later.

    Set ``as_a_whole`` for tables whose rows are numbered across all files: any change then invalidates every batch.
    """
    current_files = set(files)
    until = max([until, *(batch.until for batch in earlier)])
    kept = [batch for batch in earlier if current_files.issuperset(batch.files)]
    if as_a_whole and any(len(batch.files) < len(current_files) for batch in kept):
        kept = []
    if len(kept) >= MAX_INTAKES and _plan_pending_batches(kept, current_files, until):
        kept = _drop_batches_for_compaction(kept)
    return IngestPlan(
        kept,
        [batch for batch in earlier if batch not in kept],
        _plan_pending_batches(kept, current_files, until),
    )


def _drop_batches_for_compaction(batches: list[IngestBatch]) -> list[IngestBatch]:
    """Drop the two latest batches, older ones until one is over twice the dropped size, and any sharing their files."""
    dropped_files, dropped_bytes = set(), 0
    for n_dropped, batch in enumerate(reversed(batches)):
        if n_dropped >= 2 and batch.n_bytes > 2 * dropped_bytes:
            break
        dropped_files.update(batch.files)
        dropped_bytes += batch.n_bytes
    return [batch for batch in batches if dropped_files.isdisjoint(batch.files)]


def _plan_pending_batches(
    kept: list[IngestBatch], current_files: set[SourceFile], until: str
) -> list[IngestBatch]:
    watermarks = {file: batch.until for batch in kept for file in batch.files}
    files_by_watermark = defaultdict(list)
    for file in sorted(current_files):
        files_by_watermark[watermarks.get(file, ALWAYS)].append(file)
    return [
        IngestBatch(uuid.uuid4().hex[:12], files, since, until)
        for since, files in files_by_watermark.items()
        if since < until
    ]
