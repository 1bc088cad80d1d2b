"""Read input tables from a folder, validating them and casting them to their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType

from notchwork.operators.ordered import number_rows
from notchwork.sources.csv_files import read_header_names, read_csv_as_strings
from notchwork.sources.folders import exists, is_folder, create_local_df, materialize
from notchwork.sources.large_csv import get_max_split_bytes, read_string_columns
from notchwork.sources.schemas import REQUIRED_COLUMNS, SCHEMAS
from notchwork.sources.source_files import SourceFile, list_source_files

ROW_ORIGIN_COLUMNS = ["_file", "_row"]


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(table: str, columns: Iterable[str]) -> None:
    """Raise if ``columns`` is missing any of the table's required columns. Names must match exactly."""
    actual_columns = set(columns)
    missing = [
        name
        for name in REQUIRED_COLUMNS.get(table, SCHEMAS[table].names)
        if name not in actual_columns
    ]
    if missing:
        raise MissingColumnsError(
            f"{table} lacks required columns: {', '.join(missing)}"
        )


def conform_to_schema(
    table: str, df: DataFrame, date_format: str | None = None
) -> DataFrame:
    """Validate required columns and cast declared columns to their schema types.

    Missing optional columns are added as nulls, and undeclared columns pass through unchanged.
    """
    require_columns(table, df.columns)
    actual_types = {field.name: field.dataType for field in df.schema}
    column_exprs = {}
    for field in SCHEMAS[table]:
        if field.name not in actual_types:
            if field.name != "line_no":
                column_exprs[field.name] = F.lit(None).cast(field.dataType)
        elif actual_types[field.name] == StringType() and field.dataType == DateType():
            column_exprs[field.name] = F.to_date(field.name, date_format)
        elif actual_types[field.name] == StringType() and field.dataType == LongType():
            # Tools without a nullable integer type write 1999 as 1999.0.
            column_exprs[field.name] = F.regexp_replace(field.name, r"\.0$", "").cast(
                field.dataType
            )
        elif actual_types[field.name] != field.dataType:
            column_exprs[field.name] = F.col(field.name).cast(field.dataType)
    return df.withColumns(column_exprs) if column_exprs else df


def with_line_numbers(table: str, df: DataFrame, offset: int = 0) -> DataFrame:
    """Add ``line_no``, ordered by ``ROW_ORIGIN_COLUMNS``, if the schema declares it and ``df`` lacks it.

    Order-dependent rules, such as keeping the first profile per company, rely on this column.
    """
    if not lacks_line_numbers(table, df):
        return df
    if "_row" not in df.columns:
        raise MissingColumnsError(
            f"{table} lacks line_no, which gives the order of its rows"
        )
    return number_rows(materialize(df), ROW_ORIGIN_COLUMNS, into="line_no").withColumn(
        "line_no", F.col("line_no") + offset
    )


def lacks_line_numbers(table: str, df: DataFrame) -> bool:
    return "line_no" in SCHEMAS[table].names and "line_no" not in df.columns


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row processing.

    A scan with at least as many partitions as the cluster has cores is returned unchanged, so large inputs
    avoid the shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


class Tables:
    """Expose the tables in a folder as attributes: ``Tables(spark, folder).credit_ratings``.

    A table is read from ``<name>.parquet``, falling back to ``<name>.csv``; either may be a file or a folder.
    ``path_overrides`` maps table names to custom paths; a path ending in ``.csv`` is read as CSV.
    ``date_format`` is a Spark pattern such as ``MM/dd/yyyy`` for parsing string dates. The default is ISO format.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        path_overrides: Mapping[str, str] | None = None,
        date_format: str | None = None,
    ):
        self.spark = spark
        self._date_format = date_format
        self._folder = str(folder).rstrip("/")
        self._locations = dict(path_overrides or {})
        self._opened: dict[str, DataFrame] = {}

    def path(self, table: str) -> str | None:
        """Return the table's path, or None if it is not found."""
        if table in self._locations:
            return self._locations[table]
        candidates = (
            f"{self._folder}/{table}.{extension}" for extension in ("parquet", "csv")
        )
        return next((path for path in candidates if exists(self.spark, path)), None)

    def read(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._read(table, [self._required_path(table)])
        return self._opened[table]

    def read_or_empty(self, table: str) -> DataFrame:
        return (
            self.read(table)
            if self.has(table)
            else create_local_df(self.spark, [], SCHEMAS[table].toDDL())
        )

    def files(self, table: str) -> list[SourceFile]:
        return list_source_files(self.spark, self._required_path(table))

    def read_files(
        self, table: str, files: Sequence[SourceFile], line_offset: int = 0
    ) -> DataFrame:
        """Read a subset of the table's files. Generated line numbers start after ``line_offset``."""
        return self._read(table, [file.path for file in files], line_offset)

    def read_with_origin(self, table: str, paths: list[str]) -> DataFrame:
        """Read rows with their source ``_file`` and, for CSV, a ``_row`` that increases within each file."""
        file_col = F.col("_metadata.file_path").alias("_file")
        if self.is_csv(table) and (large_files := self._beyond_one_task(paths)):
            df = read_string_columns(
                self.spark, paths, read_header_names(self.spark, large_files[0].path)
            )
        elif self.is_csv(table):
            # Each file is read by a single task, so its rows get consecutive ids.
            df = read_csv_as_strings(
                self.spark,
                paths,
                file_col,
                F.monotonically_increasing_id().alias("_row"),
            )
        else:
            read_options = (
                {"basePath": self.path(table)}
                if is_folder(self.spark, self.path(table))
                else {}
            )
            df = (
                self.spark.read.options(**read_options)
                .parquet(*paths)
                .select("*", file_col)
            )
        return conform_to_schema(table, df, self._date_format)

    def is_csv(self, table: str) -> bool:
        return self._required_path(table).rstrip("/").endswith(".csv")

    def _beyond_one_task(self, paths: list[str]) -> list[SourceFile]:
        max_split_bytes = get_max_split_bytes(self.spark)
        return [
            file
            for path in paths
            for file in list_source_files(self.spark, path)
            if file.size > max_split_bytes
        ]

    def _read(self, table: str, paths: list[str], line_offset: int = 0) -> DataFrame:
        return with_line_numbers(
            table, self.read_with_origin(table, paths), line_offset
        ).drop(*ROW_ORIGIN_COLUMNS)

    def _required_path(self, table: str) -> str:
        path = self.path(table)
        if path is None:
            raise FileNotFoundError(
                f"No {table}.parquet or {table}.csv in {self._folder}"
            )
        return path

    def has(self, table: str) -> bool:
        return self.path(table) is not None

    def __getattr__(self, table: str) -> DataFrame:
        if table not in SCHEMAS:
            raise AttributeError(table)
        return self.read(table)
