"""Incremental ingestion of delivered CSV files into the four source tables and their combined table.

A ledger records the checksum of every ingested file. A run reads only new or modified files, appends their rows, and
rebuilds the combined rows only for the affected companies. The sources, combined table, quarantine and ledger are
committed atomically, so they stay consistent and no file is ever ingested twice or partially.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notchwork.features.base import build_company_data
from notchwork.functions.csv_fields import validate_date_formats
from notchwork.operators.groups import union_all
from notchwork.operators.joins import lookup_join
from notchwork.session import run_concurrently
from notchwork.sources.deliveries import FILE_KEYS, parse_file_headers, parse_records
from notchwork.sources.folders import create_local_df, materialize, write_job_report
from notchwork.sources.schemas import NON_NULL_COLUMNS, SCHEMAS, SOURCE_TABLES
from notchwork.sources.source_files import fingerprint_files
from notchwork.sources.tables import Tables
from notchwork.stores.table_set import PendingSnapshot, TableSet

# Formats are tried in order, so 01/02/2024 parses as January 2 and 13/02/2024 as February 13.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "MM/dd/yyyy", "dd/MM/yyyy")
# A table's delivered parts are compacted into one when they reach this count.
MAX_PARTS = 64

_ORIGINALS = "originals"
_LEDGER = (
    "dataset string, file_name string, checksum string, missing_columns array<string>, "
    "n_records bigint, n_rejected bigint"
)
_QUARANTINE = (
    "dataset string, file_name string, line_no bigint, record string, reason string"
)


class SourceStore:
    """``tables`` holds the four sources, ``combined``, ``quarantine`` and ``ledger``.

    Source rows have a ``delivered`` flag. Delivered rows also have a ``file_name`` and store any columns outside the
    schema in the ``extra`` map.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        date_formats: Sequence[str] = DATE_FORMATS,
    ):
        validate_date_formats(date_formats)
        self.spark = spark
        self.tables = TableSet(spark, folder)
        self._date_formats = list(date_formats)

    def store_originals(self, tables: Tables) -> None:
        """Store the source tables that deliveries append to. Later calls reload only those whose files changed."""
        snapshot = self.tables.current()
        fingerprints = {
            name: fingerprint_files(tables.files(name))
            for name in SOURCE_TABLES
            if tables.has(name) or not snapshot.has(name)
        }
        changed_tables = [
            name
            for name in fingerprints
            if fingerprints[name] != snapshot.notes.get(name)
        ]
        if not changed_tables:
            return
        with self.tables.commit("originals") as pending:
            writes = [
                partial(
                    pending.put,
                    name,
                    _to_original_rows(tables.read(name), name),
                    _ORIGINALS,
                )
                for name in changed_tables
            ]
            run_concurrently(self.spark, *writes)
            pending.put("combined", _combine_sources(*map(pending.read, SOURCE_TABLES)))
            for name, schema in (("ledger", _LEDGER), ("quarantine", _QUARANTINE)):
                pending.declare(name, create_local_df(self.spark, [], schema).schema)
            pending.notes |= fingerprints

    def pending_files(self, records_df: DataFrame) -> DataFrame:
        """Return the files in ``records_df`` not yet ingested with their current content and date formats."""
        checksum = F.sum(
            F.xxhash64("line_no", "record", F.lit(self._date_formats)).cast(
                "decimal(38, 0)"
            )
        )
        files_df = records_df.groupBy(*FILE_KEYS).agg(
            checksum.cast("string").alias("checksum"),
            (F.count("*") - 1).alias("n_records"),
        )
        return materialize(
            files_df.join(
                self.tables.current().read("ledger"), [*FILE_KEYS, "checksum"], "anti"
            )
        )

    def apply(self, records_df: DataFrame, files_df: DataFrame) -> None:
        """Ingest a subset of ``pending_files`` in a single commit.

        A modified file replaces its previously ingested version. A file missing a required column is rejected: the
        ledger records the missing column, and all of the file's records are quarantined.
        """
        ledger_df = self.tables.current().read("ledger")
        files_df = materialize(
            files_df.join(ledger_df, [*FILE_KEYS, "checksum"], "anti")
        )
        if files_df.isEmpty():
            return
        records_df = materialize(
            lookup_join(records_df, files_df.select(FILE_KEYS), *FILE_KEYS, how="inner")
        )
        headers_df = materialize(parse_file_headers(records_df))
        part = uuid.uuid4().hex[:12]

        with self.tables.commit("deliveries") as pending:
            deleted_dfs = _delete_rows_from_files(
                pending,
                materialize(
                    ledger_df.join(files_df, FILE_KEYS, "semi").select(FILE_KEYS)
                ),
            )

            def ingest_dataset(dataset: str) -> DataFrame:
                parsed_df = materialize(
                    parse_records(
                        records_df,
                        dataset,
                        headers_df,
                        self._date_formats,
                        NON_NULL_COLUMNS[dataset],
                    )
                )
                pending.put(
                    dataset,
                    _to_delivered_rows(parsed_df.where("reason IS NULL"), dataset),
                    part,
                )
                return parsed_df.where("reason IS NOT NULL").withColumn(
                    "dataset", F.lit(dataset)
                )

            rejected_dfs = run_concurrently(
                self.spark,
                *(partial(ingest_dataset, dataset) for dataset in SOURCE_TABLES),
            )
            unknown_dataset_df = lookup_join(
                records_df.where(~F.col("dataset").isin(SOURCE_TABLES)),
                headers_df,
                *FILE_KEYS,
            )
            rejected_dfs.append(
                unknown_dataset_df.where("line_no != header_line").withColumn(
                    "reason", F.lit("unknown dataset")
                )
            )
            quarantined_df = pending.put(
                "quarantine",
                union_all(rejected_dfs).select(pending.read("quarantine").columns),
                part,
            )

            rejected_counts_df = quarantined_df.groupBy(*FILE_KEYS).agg(
                F.count("*").alias("n_rejected")
            )
            entries_df = (
                files_df.join(headers_df, FILE_KEYS)
                .join(rejected_counts_df, FILE_KEYS, "left")
                .fillna({"n_rejected": 0})
            )
            entries_df = ledger_df.join(files_df, FILE_KEYS, "anti").union(
                entries_df.select(ledger_df.columns)
            )
            changed_dfs = [
                *deleted_dfs,
                *(pending.read(dataset, [part]) for dataset in SOURCE_TABLES),
            ]
            run_concurrently(
                self.spark,
                lambda: pending.put("ledger", entries_df),
                lambda: _combine_again(
                    pending, union_all(df.select("company_id") for df in changed_dfs)
                ),
            )
            reason_counts = dict(
                sorted(quarantined_df.groupBy("reason").count().collect())
            )
            write_job_report(
                self.spark,
                pending.version,
                n_files=files_df.count(),
                quarantined=reason_counts,
            )


def _delete_rows_from_files(
    pending: PendingSnapshot, files_df: DataFrame
) -> list[DataFrame]:
    """Delete all rows from these files and return the deleted source rows. Also compact tables at ``MAX_PARTS``."""
    deleted_dfs = []
    has_files = not files_df.isEmpty()
    for table in (*SOURCE_TABLES, "quarantine"):
        parts = [part for part in pending.parts(table) if part != _ORIGINALS]
        table_files_df = (
            files_df.where(F.col("dataset") == table).drop("dataset")
            if table in SOURCE_TABLES
            else files_df
        )
        if len(parts) >= MAX_PARTS or (has_files and not table_files_df.isEmpty()):
            df = pending.read(table, parts)
            pending.leave_out(table, parts)
            pending.put(
                table,
                lookup_join(
                    df, table_files_df, *table_files_df.columns, how="anti"
                ).select(df.columns),
                "earlier",
            )
            if table in SOURCE_TABLES:
                deleted_dfs.append(
                    lookup_join(df, table_files_df, "file_name", how="inner")
                )
    return deleted_dfs


def _combine_again(pending: PendingSnapshot, company_ids_df: DataFrame) -> None:
    """Rebuild the combined rows for the given companies, leaving all other rows unchanged."""
    affected_df = materialize(company_ids_df.distinct())
    updated_df = _combine_sources(
        *(
            lookup_join(pending.read(name), affected_df, "company_id", how="inner")
            for name in SOURCE_TABLES
        )
    )
    pending.replace("combined", affected_df, updated_df)


def _combine_sources(*source_dfs: DataFrame) -> DataFrame:
    """Build the combined table. Wherever line order matters, delivered rows sort after all original rows."""
    combined_df = build_company_data(
        *(
            df.withColumn("line_no", F.struct("delivered", "line_no"))
            for df in source_dfs
        )
    ).rows
    return combined_df.select(
        "company_id",
        F.coalesce("metric_line.delivered", F.lit(False)).alias("delivered"),
        F.col("metric_line.line_no").alias("metric_line"),
        *combined_df.drop("company_id", "metric_line").columns,
    )


def _stored_columns(dataset: str) -> list[str]:
    schema_columns = [name for name in SCHEMAS[dataset].names if name != "line_no"]
    return ["delivered", "file_name", "line_no", *schema_columns, "extra"]


def _to_original_rows(rows: DataFrame, dataset: str) -> DataFrame:
    extra_columns = [
        name for name in rows.columns if name not in SCHEMAS[dataset].names
    ]
    extra = F.create_map(
        *(
            expr
            for name in extra_columns
            for expr in (F.lit(name), rows[f"`{name}`"].cast("string"))
        )
    )
    metadata_columns = {
        "delivered": F.lit(False),
        "file_name": F.lit(None).cast("string"),
        "line_no": (
            F.col("line_no")
            if "line_no" in SCHEMAS[dataset].names
            else F.lit(None).cast("bigint")
        ),
        "extra": extra.cast("map<string, string>"),
    }
    return rows.withColumns(metadata_columns).select(_stored_columns(dataset))


def _to_delivered_rows(df: DataFrame, dataset: str) -> DataFrame:
    if "publish_time" in df.columns:
        # An unparseable publish_time does not reject the article; the raw string is preserved in the extra map.
        raw_time = F.col("publish_time")
        parsed_time = raw_time.try_cast("timestamp_ntz")
        extra_with_raw_time = F.map_concat(
            "extra", F.create_map(F.lit("publish_time"), raw_time)
        )
        extra = F.when(
            raw_time.isNotNull() & parsed_time.isNull(), extra_with_raw_time
        ).otherwise(F.col("extra"))
        df = df.withColumns({"publish_time": parsed_time, "extra": extra})
    return df.withColumn("delivered", F.lit(True)).select(_stored_columns(dataset))
