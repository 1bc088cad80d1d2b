"""Stage tables that Spark cannot stream in place (single files and CSV) as Parquet batches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notchwork.operators.joins import lookup_join
from notchwork.operators.ordered import number_rows
from notchwork.sources.folders import appearing_at_once, list_names, materialize
from notchwork.sources.source_files import write_source_manifest, read_source_manifest
from notchwork.sources.tables import Tables, lacks_line_numbers, with_line_numbers

_DELIVERY_PREFIX = "delivery-"


def stage_new_rows(
    tables: Tables, table_name: str, staging_dir: str, n_files: int
) -> str:
    """Stage rows from new source files, if any, as one batch of about ``n_files`` files.

    For a replaced file, only rows that it did not contain before are staged. Rows without line numbers
    continue from the highest staged line number. Returns a glob pattern matching all committed batches.
    """
    spark = tables.spark
    batch_dirs = [
        f"{staging_dir}/{name}"
        for name in list_names(spark, staging_dir)
        if name.startswith(_DELIVERY_PREFIX)
    ]
    processed_files = {
        file
        for batch_dir in batch_dirs
        for file in read_source_manifest(spark, batch_dir)
    }
    new_files = [
        file for file in tables.files(table_name) if file not in processed_files
    ]
    batch_glob = f"{staging_dir}/{_DELIVERY_PREFIX}*"
    if not new_files:
        return batch_glob
    df = tables.read_with_origin(table_name, [file.path for file in new_files])
    if not {file.path for file in new_files}.isdisjoint(
        file.path for file in processed_files
    ):
        df = _exclude_staged_rows(df, spark.read.schema(df.schema).parquet(*batch_dirs))
    if lacks_line_numbers(table_name, df):
        max_line_no = (
            spark.read.parquet(*batch_dirs).agg(F.max("line_no")).first()[0]
            if batch_dirs
            else None
        )
        df = with_line_numbers(table_name, df, max_line_no or 0)
    with appearing_at_once(
        spark, f"{staging_dir}/{_DELIVERY_PREFIX}{len(batch_dirs):06d}"
    ) as temp_dir:
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_files)).parquet(
            temp_dir
        )
        write_source_manifest(spark, temp_dir, new_files)
    return batch_glob


def _exclude_staged_rows(df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Drop as many copies of each row as were already staged from its file, matching on content, not position."""
    if "_row" not in df.columns:
        return df.exceptAll(staged_df)
    content_hash = F.sha2(
        F.to_json(F.struct(*(f"`{name}`" for name in df.columns if name != "_row"))),
        256,
    )
    numbered_df = number_rows(
        materialize(df.withColumn("_content", content_hash)),
        ["_row"],
        by="_content",
        into="_copy",
    )
    staged_counts_df = staged_df.groupBy(content_hash.alias("_content")).agg(
        F.count("*").alias("_staged")
    )
    is_new = F.col("_copy") > F.zeroifnull("_staged")
    return (
        lookup_join(numbered_df, staged_counts_df, "_content")
        .where(is_new)
        .drop("_content", "_copy", "_staged")
    )
