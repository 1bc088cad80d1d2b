"""Atomic commits across multiple stored tables.

A table is a list of immutable Parquet folders, called *parts*. A manifest lists the parts of every table. A commit
writes its new parts and manifest to a new folder and then publishes that folder, so readers see a consistent
snapshot of all tables and an interrupted run leaves no visible changes.

When rows are replaced by key, the parts act as merge-on-read *layers*: each stores the new rows and the keys they
replace, and supersedes those keys in older layers. A layer is compacted into the previous one once it reaches half
that layer's size, so both the layer count and write amplification grow only logarithmically with table size.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from notchwork.operators.groups import union_all
from notchwork.operators.joins import lookup_join
from notchwork.sources.folders import VersionedFolder, read_json, write_json

DEFAULT_PART = "all"
# Compaction keeps each layer more than this many times the size of the next newer one.
LAYER_SIZE_RATIO = 2


class ConcurrentCommitError(RuntimeError):
    """Raised when another writer has committed since this commit began."""


class Snapshot:
    """The tables and their ``notes`` metadata as of one commit. Unaffected by later commits."""

    def __init__(self, spark: SparkSession, folder: str, version: str | None):
        manifest = (
            read_json(spark, f"{version}/manifest.json")
            if version
            else {"tables": {}, "notes": {}}
        )
        self.spark, self.version = spark, version
        self.notes: dict[str, Any] = manifest["notes"]
        self._folder = folder
        self._tables = manifest["tables"]

    def has(self, table: str) -> bool:
        return table in self._tables

    def parts(self, table: str) -> dict[str, str]:
        """Return each part's folder, oldest first. A table without layers can be read from these as plain Parquet."""
        if not self.has(table):
            raise FileNotFoundError(
                f"No table {table} has been committed in {self._folder}"
            )
        return {
            part: f"{self._folder}/{path}"
            for part, path in self._tables[table]["parts"].items()
        }

    def read(self, table: str, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given parts."""
        part_paths = self.parts(table)
        if parts is None and self.has_layers(table):
            return self._overlaid(table, list(part_paths))
        schema = StructType.fromDDL(self._tables[table]["schema"])
        return self.spark.read.schema(schema).parquet(
            *map(part_paths.get, part_paths if parts is None else parts)
        )

    def has_layers(self, table: str) -> bool:
        return self.has(_replaced_keys_table_name(table)) and len(self.parts(table)) > 1

    def _overlaid(self, table: str, layers: list[str]) -> DataFrame:
        """Merge consecutive layers, dropping rows superseded by a later layer in the list."""

        def read_with_layer_index(name: str, start_index: int) -> DataFrame:
            indices = range(start_index, len(layers))
            return union_all(
                self.read(name, [layers[i]]).withColumn("_layer", F.lit(i))
                for i in indices
            )

        keys_df = read_with_layer_index(_replaced_keys_table_name(table), 1)
        key = keys_df.columns[0]
        joined_df = lookup_join(
            read_with_layer_index(table, 0),
            keys_df.groupBy(key).agg(F.max("_layer").alias("_top")),
            key,
        )
        return joined_df.where(F.col("_layer") >= F.coalesce("_top", F.lit(0))).select(
            self.read(table, []).columns
        )


class PendingSnapshot(Snapshot):
    """An uncommitted snapshot being written to the ``version`` folder. Reads reflect its own writes."""

    def put(self, table: str, rows: DataFrame, part: str = DEFAULT_PART) -> DataFrame:
        """Write or overwrite a part and return its stored rows. Writing ``DEFAULT_PART`` discards all layers."""
        path = f"{table}/{part}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(f"{self.version}/{path}")
        if part == DEFAULT_PART and self._tables.pop(
            _replaced_keys_table_name(table), None
        ):
            del self._tables[table]
        self.declare(table, rows.schema)
        self._tables[table]["parts"][part] = f"{self.version.rpartition('/')[2]}/{path}"
        return self.read(table, [part])

    def replace(self, table: str, keys_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Replace all rows matching ``keys_df`` with ``rows`` and return the new rows as stored.

        The table must have been written in full with ``put``. ``keys_df`` must contain only the key column and include
        every key in ``rows``. Keys without new rows are deleted, and null keys match nothing. The amortized write
        cost scales with the size of the changes rather than the size of the table.
        """
        layer = uuid.uuid4().hex[:12]
        stored_df = self.put(table, rows.select(self.read(table, []).columns), layer)
        self.put(_replaced_keys_table_name(table), keys_df, layer)
        older_layers = list(self.parts(table))[:-1]
        layers_to_compact = [layer]
        while older_layers and self._size(
            table, older_layers[-1]
        ) <= LAYER_SIZE_RATIO * sum(
            self._size(table, part) for part in layers_to_compact
        ):
            layers_to_compact.insert(0, older_layers.pop())
        if not older_layers:
            self.put(table, self._overlaid(table, layers_to_compact))
        elif len(layers_to_compact) > 1:
            compacted_layer = uuid.uuid4().hex[:12]
            all_keys_df = self.read(
                _replaced_keys_table_name(table), layers_to_compact
            ).distinct()
            for name, df in {
                table: self._overlaid(table, layers_to_compact),
                _replaced_keys_table_name(table): all_keys_df,
            }.items():
                self.leave_out(name, layers_to_compact)
                self.put(name, df, compacted_layer)
        return stored_df

    def _size(self, table: str, layer: str) -> int:
        """Return the larger of a layer's row count and key count. Computed once and cached in the manifest."""
        sizes = self._tables[table].setdefault("sizes", {})
        if layer not in sizes:
            tables_with_layer = [
                name
                for name in (table, _replaced_keys_table_name(table))
                if layer in self.parts(name)
            ]
            sizes[layer] = max(
                self.read(name, [layer]).count() for name in tables_with_layer
            )
        return sizes[layer]

    def declare(self, table: str, schema: StructType) -> None:
        """Register a table's schema so it can be read before it has any parts."""
        self._tables.setdefault(table, {"parts": {}})[
            "schema"
        ] = schema.toNullable().toDDL()

    def leave_out(self, table: str, parts: Iterable[str]) -> None:
        """Remove parts from the manifest. Their files are retained for earlier snapshots."""
        for part in parts:
            del self._tables[table]["parts"][part]
            self._tables[table].get("sizes", {}).pop(part, None)

    def write_manifest(self) -> None:
        write_json(
            self.spark,
            f"{self.version}/manifest.json",
            {"tables": self._tables, "notes": self.notes},
        )


class TableSet:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._versions = VersionedFolder(spark, folder)

    def current(self) -> Snapshot:
        """Return the latest committed snapshot, or an empty one before the first commit."""
        return Snapshot(self.spark, self._versions.folder, self._newest())

    @contextmanager
    def commit(self, label: str) -> Iterator[PendingSnapshot]:
        """Yield a pending snapshot of the current tables and commit it if the block exits without an error.

        Assumes a single writer. If another writer has committed by the end of the block, this commit is aborted.
        """
        base_version = self._newest()
        pending = PendingSnapshot(self.spark, self._versions.folder, base_version)
        with self._versions.publish(label) as pending.version:
            yield pending
            pending.write_manifest()
            if self._newest() != base_version:
                raise ConcurrentCommitError(
                    f"{self._versions.folder} has changed meanwhile; run the job again"
                )

    def flatten(self, table: str) -> list[str]:
        """Return the table's folders for plain Parquet readers, first compacting any layers in a new commit."""
        if self.current().has_layers(table):
            with self.commit("flattened") as pending:
                pending.put(table, pending.read(table))
        return list(self.current().parts(table).values())

    def _newest(self) -> str | None:
        versions = self._versions.all()
        return versions[-1].path if versions else None


def _replaced_keys_table_name(table: str) -> str:
    return f"{table}_replaced_keys"
