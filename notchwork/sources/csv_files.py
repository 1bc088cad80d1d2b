"""Reading and writing CSV files with a header, using options that round-trip values losslessly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from notchwork.functions.csv_fields import missing_to_null

_BASE_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# An explicit line separator stops the parser from normalizing carriage returns inside values.
_INTERNAL_CSV_OPTIONS = {
    **_BASE_CSV_OPTIONS,
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_STRICT_READ_OPTIONS = {
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}

# Spark cannot split a multiline CSV file across tasks, so cap the size of each file.
ROWS_PER_FILE = 1_000_000


def write_csv(rows: DataFrame, folder: str) -> DataFrame:
    """Write the rows to a new CSV folder and return a DataFrame that reads them back."""
    rows.write.options(
        **_INTERNAL_CSV_OPTIONS, quoteAll="true", maxRecordsPerFile=ROWS_PER_FILE
    ).csv(folder)
    return read_written_csv(rows.sparkSession, folder, rows.schema)


def read_written_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv``. A header or value that does not match the schema fails the job."""
    return (
        spark.read.schema(schema)
        .options(**_INTERNAL_CSV_OPTIONS, **_STRICT_READ_OPTIONS)
        .csv(folder)
    )


def read_header_names(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header of a CSV file or folder."""
    return (
        spark.read.options(**_BASE_CSV_OPTIONS, **_STRICT_READ_OPTIONS)
        .csv(path)
        .columns
    )


def read_csv_as_strings(
    spark: SparkSession, paths: list[str], *extra_columns: Column
) -> DataFrame:
    """Read external CSV files as string columns, converting common missing-value markers to null."""
    rows = spark.read.options(**_BASE_CSV_OPTIONS, **_STRICT_READ_OPTIONS).csv(paths)
    return rows.select(
        *(missing_to_null(rows[f"`{name}`"]).alias(name) for name in rows.columns),
        *extra_columns,
    )


def describe_table(
    table_name: str, rows: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Return a one-row summary of a table: name, row and column counts, column names and total string length."""
    string_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]
    n_chars = sum(
        (F.zeroifnull(F.sum(F.length(column))) for column in string_columns), F.lit(0)
    )
    return rows.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("n_records"),
        F.lit(len(column_names)).alias("n_columns"),
        F.lit(list(column_names)).alias("column_names"),
        n_chars.cast("bigint").alias("n_chars"),
    )
