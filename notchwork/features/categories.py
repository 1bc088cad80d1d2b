"""Ordinal encoding of categorical company attributes."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notchwork.operators.joins import lookup_join
from notchwork.operators.ordered import number_rows
from notchwork.sources.folders import create_local_df, materialize

CATEGORICAL_COLUMNS = ["industry", "size", "country", "region"]
CODE_FEATURES = [f"{name}_code" for name in CATEGORICAL_COLUMNS]
UNKNOWN = "UNKNOWN"
CODES_SCHEMA = "column_name string, value string, code int"

# Codes are assigned on the driver for up to this many distinct values, and on the executors beyond that.
MAX_COLLECTED_VALUES = 10_000


def _category_or_unknown(name: str) -> Column:
    return F.coalesce(name, F.lit(UNKNOWN))


def unpivot_categories(df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the categorical columns into ``column_name`` and ``value`` rows, keeping ``id_cols``."""
    filled_df = df.select(
        *id_cols,
        *[_category_or_unknown(name).alias(name) for name in CATEGORICAL_COLUMNS],
    )
    return filled_df.unpivot(list(id_cols), CATEGORICAL_COLUMNS, "column_name", "value")


def find_unseen_categories(
    companies: DataFrame, known_categories: DataFrame
) -> DataFrame:
    """Return the category values in ``companies`` missing from ``known_categories``, with company and row counts.

    ``companies`` must have one row per company and an ``n_rows`` column.
    """
    keys = ["column_name", "value"]
    return (
        unpivot_categories(companies, "n_rows")
        .groupBy(*keys)
        .agg(F.count("*").alias("n_companies"), F.sum("n_rows").alias("n_rows"))
        .join(known_categories.select(*keys).distinct(), keys, "anti")
    )


@dataclass(frozen=True)
class CategoryCodes:
    """Lookup table mapping each category value to its zero-based index in Unicode code point order."""

    table: DataFrame

    @classmethod
    def fit(cls, df: DataFrame) -> CategoryCodes:
        distinct_df = unpivot_categories(df).distinct()
        collected_rows = distinct_df.limit(MAX_COLLECTED_VALUES + 1).collect()
        if len(collected_rows) > MAX_COLLECTED_VALUES:
            indexed_df = number_rows(
                materialize(distinct_df), ["value"], by="column_name"
            )
            code = (F.col("position") - 1).cast("int")
            return cls(
                materialize(
                    indexed_df.select("column_name", "value", code.alias("code"))
                )
            )
        rows_by_column = groupby(
            sorted(collected_rows), key=lambda row: row.column_name
        )
        code_rows = [
            (*row, code)
            for _, group in rows_by_column
            for code, row in enumerate(group)
        ]
        return cls(create_local_df(df.sparkSession, code_rows, CODES_SCHEMA))

    def encode(self, df: DataFrame, strict: bool = False) -> DataFrame:
        """Add ``CODE_FEATURES``. Unseen values are encoded as null, or fail the job if ``strict`` is set."""
        for name, code_col in zip(CATEGORICAL_COLUMNS, CODE_FEATURES):
            codes = self.table.where(F.col("column_name") == name).select(
                "value", "code"
            )
            df = lookup_join(
                df.withColumn("_value", _category_or_unknown(name)),
                codes.toDF("_value", code_col),
                "_value",
            )
            if strict:
                error_message = F.concat(F.lit(f"Unseen {name}: "), "_value")
                df = df.withColumn(
                    code_col, F.coalesce(code_col, F.raise_error(error_message))
                )
        return df.drop("_value")

    def save(self, path: str) -> None:
        self.table.write.parquet(f"{path}/category_codes")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryCodes:
        return cls(spark.read.schema(CODES_SCHEMA).parquet(f"{path}/category_codes"))
