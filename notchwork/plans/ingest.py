"""Jobs that validate, load, upsert and export the source tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notchwork.features.filings import newest_statements
from notchwork.functions.csv_fields import ISO_DATE_FORMATS
from notchwork.operators.groups import union_all
from notchwork.session import run_concurrently
from notchwork.sources import deliveries
from notchwork.sources.csv_files import (
    describe_table,
    read_header_names,
    read_written_csv,
    write_csv,
)
from notchwork.sources.folders import (
    appearing_at_once,
    new_folder_path,
    publish,
    write_job_report,
)
from notchwork.sources.large_csv import PLACE
from notchwork.sources.merged_table import MergeOnReadTable
from notchwork.sources.register import find_unknown_companies
from notchwork.sources.schemas import METRICS, SCHEMAS, SOURCE_TABLES
from notchwork.sources.source_files import fingerprint_files
from notchwork.sources.tables import Tables, require_columns


def validate_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each source CSV file for its required columns and count its malformed records."""
    return deliveries.validate_files(Tables(spark, data_dir).csv_records)


def _load_dataset(
    spark: SparkSession, data_dir: str, dataset: str, output: str | None
) -> DataFrame:
    records_df = Tables(spark, data_dir).csv_records
    with publish(spark, output, dataset) as output_dir:
        loaded_df, quarantined_df = deliveries.load_records(
            records_df, dataset, f"{output_dir}/records"
        )
        write_job_report(
            spark,
            output_dir,
            quarantined=dict(
                sorted(quarantined_df.groupBy("reason").count().collect())
            ),
        )
    return loaded_df.select(
        "line_no", *[name for name in SCHEMAS[dataset].names if name != "line_no"]
    )


def load_news_articles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load news source files into a typed table, quarantining invalid files and records."""
    return _load_dataset(spark, data_dir, "news_articles", output)


def load_company_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load profile source files into a typed table, quarantining invalid files and records."""
    return _load_dataset(spark, data_dir, "company_profiles", output)


def load_credit_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load rating source files into a typed table, quarantining invalid files and records."""
    return _load_dataset(spark, data_dir, "credit_ratings", output)


def load_financial_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load filing source files into a typed table, quarantining invalid files and records."""
    return _load_dataset(spark, data_dir, "financial_metrics", output)


def load_csv_file(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str = "news_articles",
    path: str | None = None,
    date_formats: Sequence[str] = ISO_DATE_FORMATS,
) -> DataFrame:
    """Load one CSV file of any size into a typed table, in parallel even if it has multiline fields.

    ``path`` defaults to ``<table>.csv`` in ``data_dir``. Each row includes its ``record_no``, starting
    ``byte_offset`` and ``first_line``. Invalid records are quarantined with the same position columns.
    """
    with publish(spark, output, table) as output_dir:
        path = path or f"{data_dir}/{table}.csv"
        loaded_df, quarantined_df = deliveries.load_file(
            spark, path, table, f"{output_dir}/records", date_formats
        )
        write_job_report(
            spark,
            output_dir,
            quarantined=dict(
                sorted(quarantined_df.groupBy("reason").count().collect())
            ),
        )
    data_columns = [name for name in SCHEMAS[table].names if name != "line_no"]
    return loaded_df.withColumnRenamed("line_no", "record_no").select(
        *PLACE, *data_columns
    )


def export_source_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the four source tables as CSV, then read back and summarise each to show the round trip is lossless.

    The files are published atomically to ``output/current``, replacing the previous export.
    """
    tables, output = Tables(spark, data_dir), output or new_folder_path(
        spark, "sources"
    )
    with appearing_at_once(spark, f"{output}/current") as staging_dir:
        run_concurrently(
            spark,
            *[
                partial(write_csv, tables.read(name), f"{staging_dir}/{name}.csv")
                for name in SOURCE_TABLES
            ],
        )

    def describe_export(name: str) -> DataFrame:
        path = f"{output}/current/{name}.csv"
        header = read_header_names(spark, path)
        require_columns(name, header)
        return describe_table(
            name, read_written_csv(spark, path, tables.read(name).schema), header
        )

    return union_all(map(describe_export, SOURCE_TABLES))


def unknown_company_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company ids that have no profile, whose rows would be dropped by joins and calibration."""
    tables = Tables(spark, data_dir)
    table_names = [
        "news_articles",
        "credit_ratings",
        "financial_metrics",
        "rating_forecasts",
    ]
    return find_unknown_companies(
        tables.company_profiles, {name: tables.read(name) for name in table_names}
    )


def upsert_financial_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None, n_deliveries: int = 2
) -> DataFrame:
    """Upsert filings into a table keyed by company and date, in batches of line number ranges.

    A rerun with the same ``output`` reads only new or replaced files. CSV rows without line numbers are
    ordered after all stored rows.
    """
    tables = Tables(spark, data_dir)
    table = MergeOnReadTable(
        spark, output or new_folder_path(spark, "filings"), newest_statements
    )
    if new_files := sorted(set(tables.files("financial_metrics")) - table.sources()):
        last_stored_line = (
            _get_line_range(table.read())[1] if table.n_deliveries() else 0
        )
        filings_df = tables.read_files("financial_metrics", new_files, last_stored_line)
        first_line, last_line = _get_line_range(filings_df)
        batch_size = (last_line - first_line) // n_deliveries + 1
        for start in range(first_line, last_line + 1, batch_size):
            batch_df = filings_df.where(
                F.col("line_no").between(start, min(start + batch_size - 1, last_line))
            )
            # Mark the source files as merged only when their final batch is committed.
            merged_files = new_files if start + batch_size > last_line else ()
            batch_name = f"{fingerprint_files(new_files)}_{start}_{batch_size}"
            table.add(
                batch_name,
                batch_df.select("company_id", "date", "line_no", *METRICS),
                merged_files,
            )
    table.snapshot()
    return table.read()


def _get_line_range(rows: DataFrame) -> tuple[int, int]:
    return rows.agg(
        F.zeroifnull(F.min("line_no")), F.zeroifnull(F.max("line_no"))
    ).first()
