"""Company register: deduplicate profiles and find company ids that have no profile."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notchwork.operators.groups import first_row_per_key, union_all


def companies(profiles_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per company, with the given columns from its first profile."""
    if not columns:
        return profiles_df.select("company_id").distinct()
    selected_df = profiles_df.select("company_id", "line_no", *columns)
    return first_row_per_key(selected_df, ["company_id"], "line_no").drop("line_no")


def find_unknown_companies(
    profiles_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the row count and date range per table for each company id without a profile, including null ids."""
    references_df = union_all(
        df.select(F.lit(name).alias("table_name"), "company_id", "date")
        for name, df in tables.items()
    )
    aggregations = [
        F.count("*").alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    ]
    stats_df = references_df.groupBy("table_name", "company_id").agg(*aggregations)
    return stats_df.join(companies(profiles_df), "company_id", "anti").select(
        stats_df.columns
    )
