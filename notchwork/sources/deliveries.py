"""Validating and loading delivered CSV files that were landed as one raw record per row.

The input has ``line_no``, ``dataset``, ``file_name`` and ``record``; a file's lowest-numbered line is its
header. Records are parsed in whichever partition holds them, so one large file is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from notchwork.functions.csv_fields import (
    ISO_DATE_FORMATS,
    validate_date_formats,
    parse_field,
    missing_to_null,
    split_record,
)
from notchwork.operators.groups import first_row_per_key
from notchwork.operators.joins import lookup_join
from notchwork.sources.folders import materialize, write_table
from notchwork.sources.large_csv import read_records
from notchwork.sources.schemas import REQUIRED_COLUMNS, SCHEMAS
from notchwork.sources.tables import require_columns

FILE_KEYS = ["dataset", "file_name"]


def parse_file_headers(records: DataFrame) -> DataFrame:
    """Return each file's header line number, column names (empty if malformed) and missing required columns."""
    empty_array = F.array().cast("array<string>")
    required_columns = F.coalesce(
        *[
            F.when(F.col("dataset") == name, F.lit(columns))
            for name, columns in REQUIRED_COLUMNS.items()
        ],
        empty_array,
    )
    return (
        first_row_per_key(records, FILE_KEYS, "line_no")
        .select(
            *FILE_KEYS,
            F.col("line_no").alias("header_line"),
            F.coalesce(split_record(F.col("record")), empty_array).alias("header"),
        )
        .withColumn("missing_columns", F.array_except(required_columns, "header"))
    )


def validate_files(records: DataFrame) -> DataFrame:
    """Check each file for its required columns and count its malformed records."""
    n_fields = F.array_size(split_record(F.col("record")))
    field_count_stats = records.groupBy(*FILE_KEYS, n_fields.alias("n_fields")).agg(
        F.count("*").alias("n_lines"), F.min("line_no").alias("first_line")
    )
    n_records = F.col("n_lines") - (F.col("first_line") == F.col("header_line")).cast(
        "int"
    )
    is_well_formed = F.col("n_fields") == F.array_size("header")
    return (
        field_count_stats.join(parse_file_headers(records), FILE_KEYS)
        .groupBy(
            *FILE_KEYS,
            (F.array_size("missing_columns") == 0).alias("accepted"),
            "missing_columns",
            F.array_size("header").alias("n_columns"),
        )
        .agg(
            F.sum(n_records).alias("n_records"),
            F.sum(F.when(is_well_formed, 0).otherwise(n_records)).alias("n_malformed"),
        )
    )


def parse_records(
    records: DataFrame,
    dataset: str,
    headers: DataFrame | None = None,
    date_formats: Sequence[str] = ISO_DATE_FORMATS,
    non_nullable_columns: Sequence[str] = (),
    kept: Sequence[str] = (),
) -> DataFrame:
    """Parse a dataset's records using each file's header. Pass ``headers`` to reuse a ``parse_file_headers`` result.

    Returns ``line_no``, ``file_name``, the pass-through columns in ``kept``, ``record``, the schema columns, ``extra``
    (a map of the file's other columns) and ``reason`` (the rejection reason, or null for a valid record).
    """
    schema_fields = [field for field in SCHEMAS[dataset] if field.name != "line_no"]
    column_names = [field.name for field in schema_fields]
    records = records.where(F.col("dataset") == dataset)
    headers = (
        parse_file_headers(records)
        if headers is None
        else headers.where(F.col("dataset") == dataset)
    )
    headers = headers.withColumns(
        {
            "positions": F.transform(F.lit(column_names), _position_in_header),
            "extra_names": F.array_except("header", F.lit(column_names)),
        }
    )
    tokenized_df = (
        lookup_join(records, headers.drop("dataset"), "file_name")
        # Compare null-safely so the join stays a left join and Spark cannot choose to broadcast the records.
        .where(~F.col("line_no").eqNullSafe(F.col("header_line")))
        .withColumn("fields", split_record(F.col("record")))
        .withColumn("texts", F.transform("positions", _field_at))
    )
    typed_columns = {
        field.name: parse_field(F.col("texts")[i], field.dataType, date_formats)
        for i, field in enumerate(schema_fields)
    }
    parse_errors = [
        F.when(
            F.col("texts")[i].isNotNull() & F.col(field.name).isNull(),
            f"bad value in {field.name}",
        )
        for i, field in enumerate(schema_fields)
        if field.dataType != StringType()
    ]
    missing_columns_error = F.concat(
        F.lit("file lacks required columns: "), F.array_join("missing_columns", ", ")
    )
    reason = F.coalesce(
        F.when(F.array_size("missing_columns") > 0, missing_columns_error),
        F.when(F.col("fields").isNull(), "broken quoting"),
        F.when(
            F.array_size("fields") != F.array_size("header"),
            "field count unlike the header's",
        ),
        *parse_errors,
        *[
            F.when(F.isnull(name), f"no value in {name}")
            for name in non_nullable_columns
        ],
    )
    extra_values = F.transform(
        "extra_names", lambda name: _field_at(_position_in_header(name))
    )
    return tokenized_df.withColumns(typed_columns).select(
        "line_no",
        "file_name",
        *kept,
        "record",
        *column_names,
        F.map_from_arrays("extra_names", extra_values).alias("extra"),
        reason.alias("reason"),
    )


def load_records(
    records: DataFrame, dataset: str, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Parse and write a dataset in one pass, and return the typed table and the quarantined records.

    They are written to the ``outcome=loaded`` and ``outcome=quarantined`` partitions of ``folder``. If a file
    is missing a required column, all its records are quarantined, with the column named in the reason.
    """
    return _write_loaded_and_quarantined(parse_records(records, dataset), folder)


def load_file(
    spark: SparkSession,
    path: str,
    dataset: str,
    folder: str,
    date_formats: Sequence[str] = ISO_DATE_FORMATS,
    range_bytes: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Like ``load_records``, but read a CSV file of any size in byte ranges. Raises if a required column is missing.

    ``line_no`` numbers the data records from 1; ``byte_offset`` and ``first_line`` locate the start of each record.
    """
    validate_date_formats(date_formats)
    records = read_records(spark, [path], range_bytes).withColumn(
        "dataset", F.lit(dataset)
    )
    records = records.withColumnsRenamed({"file": "file_name", "record_no": "line_no"})
    headers = materialize(parse_file_headers(records.where("line_no = 0")))
    least_complete_header = headers.orderBy(
        F.array_size("missing_columns").desc()
    ).first()
    require_columns(
        dataset, least_complete_header.header if least_complete_header else []
    )
    location_columns = ["byte_offset", "first_line"]
    return _write_loaded_and_quarantined(
        parse_records(records, dataset, headers, date_formats, kept=location_columns),
        folder,
        location_columns,
    )


def _write_loaded_and_quarantined(
    parsed_df: DataFrame, folder: str, kept: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    is_rejected = F.col("reason").isNotNull()
    parsed_df = parsed_df.withColumns(
        {
            "record": F.when(is_rejected, F.col("record")),
            "outcome": F.when(is_rejected, "quarantined").otherwise("loaded"),
        }
    )
    stored_df = write_table(parsed_df, folder, partition_by=["outcome"])
    loaded_df = stored_df.where(F.col("outcome") == "loaded").drop(
        "record", "reason", "outcome"
    )
    quarantined_df = stored_df.where(F.col("outcome") == "quarantined")
    return loaded_df, quarantined_df.select(
        "line_no", "file_name", *kept, "record", "reason"
    )


def _position_in_header(name: Column) -> Column:
    """Return the zero-based index of a column name in the header, or -1 if it is absent."""
    return F.array_position("header", name).cast("int") - 1


def _field_at(position: Column) -> Column:
    return missing_to_null(F.get("fields", position))
