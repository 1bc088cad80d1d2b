"""Detect benchmark text in training documents to prevent test set leakage.

Texts are tokenized into words, ignoring ASCII case and punctuation. The hashes of the benchmark's word
windows (n-grams) are broadcast, and every document window is looked up map-side. Only candidate matches are
shuffled, to be verified word by word. Only built-in Spark functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notchwork.llm.columns import (
    attach,
    document_key,
    indices,
    let,
    lower_ascii,
    unused_column_name,
    text_or_empty,
    replace_text,
)
from notchwork.llm.scratch import keeping_only_its_result, store
from notchwork.operators.groups import union_all
from notchwork.operators.joins import lookup_join

WINDOW_WORDS = 10
MAX_BROADCAST_HASHES = 4_000_000

# ASCII characters other than letters and digits.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_SEPARATORS}]+"


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each distinct ``window`` of consecutive words with the benchmark ``items`` that contain it.

    An item shorter than ``window_words`` yields one window, and an item without words yields none. An item
    with a null id is still matched, but is not listed in ``items``.
    """
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item"), _words().alias("words")
    )
    starts = indices(F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    return (
        items.where(F.size("words") > 0)
        .select("item", "words", F.explode(starts).alias("start"))
        .groupBy(F.slice("words", F.col("start") + 1, window_words).alias("window"))
        .agg(F.collect_set("item").alias("items"))
    )


@keeping_only_its_result
def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Return the sorted matched word positions (``hit_words``) and ``items`` per contaminated document ``key``.

    Each broadcast is limited to roughly ``max_broadcast_hashes``; a larger benchmark is processed in batches.
    """
    windows = store(build_benchmark_windows(benchmark, window_words))
    n_batches = max(1, math.ceil(windows.count() / max_broadcast_hashes))
    batch_id = F.pmod(F.xxhash64("window"), F.lit(n_batches))
    candidates = union_all(
        store(_scan(documents, windows.where(batch_id == batch)))
        for batch in range(n_batches)
    )

    def collect_sorted_union(arrays: Column) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))

    positions = F.sequence("start", F.col("start") + F.size("window") - 1)
    verified = lookup_join(candidates, windows, "window", how="inner")
    return verified.groupBy("key").agg(
        collect_sorted_union(positions).alias("hit_words"),
        collect_sorted_union(F.col("items")).alias("items"),
    )


def annotate_contamination(documents: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words inside any benchmark window), ``items`` and ``contaminated``."""
    hit_counts = overlaps.select(
        "key", F.size("hit_words").cast("long").alias("n_hit"), "items"
    )
    with_word_counts = documents.withColumn(
        "n_words", F.regexp_count(text_or_empty(), F.lit(_WORD)).cast("long")
    )
    return attach(with_word_counts, document_key(), hit_counts).withColumns(
        {
            "contaminated": F.col("n_hit").isNotNull(),
            "n_hit": F.zeroifnull("n_hit"),
            "items": F.coalesce("items", F.array()),
        }
    )


def drop_contaminated(documents: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return the documents with no benchmark match, unchanged. Null and empty texts never match."""
    is_hit_col = unused_column_name(documents)
    flagged_df = attach(
        documents, document_key(), overlaps.select("key", F.lit(True).alias(is_hit_col))
    )
    return flagged_df.where(F.col(is_hit_col).isNull()).drop(is_hit_col)


def remove_spans(documents: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Remove each matched word and its trailing separators. All rows are kept; unmatched rows are unchanged."""
    hits_col = unused_column_name(documents)
    joined_df = attach(
        documents,
        document_key(),
        overlaps.select("key", F.col("hit_words").alias(hits_col)),
    )

    def concat_unmatched_words(words: Column) -> Column:
        return F.concat_ws(
            "",
            F.transform(
                F.array_except(indices(F.size(words)), hits_col), lambda i: words[i]
            ),
        )

    prefix = F.regexp_extract("text", f"^[{_SEPARATORS}]*", 0)
    cleaned_text = let(
        F.regexp_extract_all("text", F.lit(f"{_WORD}[{_SEPARATORS}]*"), 0),
        concat_unmatched_words,
    )
    return replace_text(
        joined_df, F.concat(prefix, cleaned_text), where=F.col(hits_col).isNotNull()
    ).drop(hits_col)


def _words() -> Column:
    return F.regexp_extract_all(lower_ascii(text_or_empty()), F.lit(_WORD), 0)


def _scan(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the document windows whose hash matches a benchmark window.

    Each word is first joined to the lengths of the benchmark windows that start with it, so one pass covers
    all lengths and most positions are filtered out before their window is hashed.
    """
    first_words = windows.select(
        F.xxhash64(F.col("window")[0]).alias("opening"),
        F.size("window").alias("length"),
    )
    hashes = windows.select(F.xxhash64("window").alias("hash"))
    return (
        documents.select(document_key().alias("key"), _words().alias("words"))
        # A non-outer explode would make Spark tokenize each text twice, once to check that it has words.
        .select("key", "words", F.posexplode_outer("words").alias("start", "word"))
        .join(
            F.broadcast(first_words.distinct()), F.xxhash64("word") == F.col("opening")
        )
        .select(
            "key",
            "start",
            F.slice("words", F.col("start") + 1, F.col("length")).alias("window"),
        )
        .join(F.broadcast(hashes), F.xxhash64("window") == F.col("hash"), "semi")
    )
