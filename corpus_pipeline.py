"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet in the shared directory,
so losing an executor only requires recomputing the current stage. Every stage except the last preserves
its input columns, including any extra ones, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from notchwork.llm import decontamination, jobs, near_duplicates, quality, repeats
from notchwork.llm.scratch import keeping_only_its_result


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents whose text is null, short, repetitive or an outlier for its language and source."""
    return quality.drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per cluster.

    Clusters link duplicate rows and documents with at least 80% five-word shingle similarity.
    Null and blank texts never match other documents.
    """
    return near_duplicates.drop_near_duplicates(docs, near_duplicates.find_groups(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once, and drop documents left empty.

    Null texts and texts under 200 bytes pass through unchanged.
    """
    return repeats.remove_repeats(docs, repeats.find_repeats(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a word 10-gram from a benchmark item, or an entire shorter item. Null texts are kept."""
    overlaps = decontamination.find_overlaps(
        docs, jobs.read(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, overlaps)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids as chunks with their positions in 1,024-token sequences.

    A null text produces only the end-of-sequence token.
    """
    return jobs.pack_for_training(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which must also contain the ``benchmark`` table."""
    df = jobs.read(spark, sf_dir)
    for _, stage in STAGES:
        df = keeping_only_its_result(partial(stage, spark))(df, sf_dir)
    return df
