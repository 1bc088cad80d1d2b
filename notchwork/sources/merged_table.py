"""A merge-on-read table that ingests each batch (a *delivery*) exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from notchwork.sources.folders import Version, VersionedFolder
from notchwork.sources.source_files import (
    SourceFile,
    write_source_manifest,
    read_source_manifest,
)

_DELIVERY_PREFIX = "delivery-"
_COMPACTED_PREFIX = "compacted-"


class _Segment(NamedTuple):
    path: str
    n_deliveries: int


class MergeOnReadTable:
    """A table that stores each delivery as a Parquet segment and merges the segments on read.

    ``merge_fn`` combines rows from any set of deliveries, for example by keeping the latest row per
    key or summing counts. It must accept its own output, so that one segment can replace
    several. Once a tier has ``fan_in`` segments, they are compacted into one segment of the next tier,
    so write amplification is logarithmic. An interrupted write always leaves the last
    committed version readable.

    Without ``merge_fn`` the table is append-only and is not compacted automatically.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
        fan_in: int = 32,
    ):
        self.spark = spark
        self._versions = VersionedFolder(spark, folder)
        self._merge = merge_fn
        self._fan_in = fan_in

    def n_deliveries(self) -> int:
        return sum(
            segment.n_deliveries
            for segment in _list_active_segments(self._versions.all())
        )

    def sources(self) -> set[SourceFile]:
        """Return the source files recorded as fully ingested in the delivery manifests."""
        return {
            file
            for version in self._versions.all()
            for file in read_source_manifest(self.spark, version.path)
        }

    def add(
        self,
        delivery_id: str | int,
        df: DataFrame,
        source_files: Sequence[SourceFile] = (),
    ) -> bool:
        """Add a delivery idempotently. Skip it and return False if its id was already committed."""
        label = f"{_DELIVERY_PREFIX}{delivery_id}"
        if any(version.label == label for version in self._versions.all()):
            return False
        with self._versions.publish(label) as folder:
            self._merged(df).write.parquet(folder)
            if source_files:
                write_source_manifest(self.spark, folder, source_files)
        while self._merge and (tier := self._full_tier()):
            self._compact(tier)
        return True

    def snapshot(self) -> None:
        """Compact the table into a single segment if it has more than one."""
        segments = _list_active_segments(self._versions.all())
        if len(segments) > 1:
            self._compact(segments)

    def read(self, as_of_delivery: str | int | None = None) -> DataFrame:
        """Read the current table, or its state just after ``as_of_delivery`` was added.

        Later deliveries do not change the returned DataFrame.
        """
        versions = self._versions.all()
        if as_of_delivery is not None:
            labels = [version.label for version in versions]
            versions = versions[
                : labels.index(f"{_DELIVERY_PREFIX}{as_of_delivery}") + 1
            ]
        segments = _list_active_segments(versions)
        return (
            self._scan(segments)
            if len(segments) == 1
            else self._merged(self._scan(segments))
        )

    def unmerged(self) -> DataFrame:
        """Read the stored rows without merging, for tables whose ``merge_fn`` only sorts or repartitions."""
        return self._scan(_list_active_segments(self._versions.all()))

    def _scan(self, segments: list[_Segment]) -> DataFrame:
        if not segments:
            raise FileNotFoundError(f"No delivery has reached {self._versions.folder}")
        return self.spark.read.parquet(*[segment.path for segment in segments])

    def _full_tier(self) -> list[_Segment]:
        latest_segments = _list_active_segments(self._versions.all())[-self._fan_in :]
        is_full = (
            len(latest_segments) == self._fan_in
            and latest_segments[0].n_deliveries == latest_segments[-1].n_deliveries
        )
        return latest_segments if is_full else []

    def _compact(self, latest_segments: list[_Segment]) -> None:
        with self._versions.publish(
            f"{_COMPACTED_PREFIX}{len(latest_segments)}"
        ) as folder:
            self._merged(self._scan(latest_segments)).write.parquet(folder)

    def _merged(self, df: DataFrame) -> DataFrame:
        return self._merge(df) if self._merge else df


def _list_active_segments(versions: list[Version]) -> list[_Segment]:
    """Return the active segments. ``compacted-N`` replaces the previous N; other non-delivery labels replace all."""
    segments: list[_Segment] = []
    for label, path in versions:
        if label.startswith(_DELIVERY_PREFIX):
            segments.append(_Segment(path, 1))
        else:
            start = (
                -int(label.removeprefix(_COMPACTED_PREFIX))
                if label.startswith(_COMPACTED_PREFIX)
                else 0
            )
            segments[start:] = [
                _Segment(
                    path, sum(segment.n_deliveries for segment in segments[start:])
                )
            ]
    return segments
