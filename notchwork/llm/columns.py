"""Column expressions and joins shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_TYPE = "struct<id: long, text: long>"


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z only, so the result is independent of locale and Unicode version."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for each array element."""
    return F.transform(F.array(value), body)[0]


def indices(n: Column) -> Column:
    """Return the array ``[0, ..., n - 1]``, or an empty array unless ``n`` is positive."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(
        F.array().cast("array<int>")
    )


def document_key() -> Column:
    """Return a non-null join key that is equal for rows with the same id and text."""
    # Match the exact type the key has when read from a table, so joins need no cast and preserve partitioning.
    return F.struct(F.xxhash64("doc_id"), F.xxhash64(text_or_empty())).cast(KEY_TYPE)


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for name in (f"_work{suffix}" for suffix in count())
        if name not in existing_names
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    struct_col = unused_column_name(df)
    return _flatten_struct(df.withColumn(struct_col, struct), struct_col)


def attach(df: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join ``lookup_df`` on ``key``, adding its non-key columns to ``df``.

    ``lookup_df`` must have one row per key; ``df`` may be skewed. Including the key's hash in the join
    condition forces a dedicated shuffle, whose skewed partitions adaptive query execution can split.
    Temporary columns never collide with the columns of ``df``.
    """
    key_col = unused_column_name(df)
    keyed_df = df.withColumn(key_col, key)
    lookup_col = unused_column_name(keyed_df)
    lookup_key = F.col(lookup_col)["key"]
    join_condition = (F.col(key_col) == lookup_key) & (
        F.xxhash64(key_col) == F.xxhash64(lookup_key)
    )
    joined_df = keyed_df.join(
        lookup_df.select(F.struct("*").alias(lookup_col)), join_condition, "left"
    )
    return _flatten_struct(joined_df.drop(key_col), lookup_col, without="key")


def replace_text(documents: DataFrame, text: Column, where: Column) -> DataFrame:
    """Replace the text of rows matching ``where`` and recompute their ``n_chars`` if that column exists."""
    updated_df = documents.withColumn(
        "text", F.when(where, text).otherwise(F.col("text"))
    )
    if "n_chars" not in documents.columns:
        return updated_df
    length = F.length("text").cast(documents.schema["n_chars"].dataType)
    return updated_df.withColumn(
        "n_chars", F.when(where, length).otherwise(F.col("n_chars"))
    )


def _flatten_struct(
    df: DataFrame, struct_col: str, without: str | None = None
) -> DataFrame:
    fields = [
        field for field in df.schema[struct_col].dataType.names if field != without
    ]
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )
