"""Quality filtering with adaptive limits per language and source.

A fixed cutoff for word length or symbols only suits one language and one kind of source. Here the limits
are Tukey fences: a few interquartile ranges (IQRs) beyond the quartiles of the document's own group. Unlike
a percentile cutoff, this rejects nothing in a clean group, and low-quality documents do not shift the limits
until they make up a quarter of the group. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notchwork.llm import quantiles
from notchwork.llm.columns import (
    attach,
    indices,
    let,
    unused_column_name,
    text_or_empty,
    with_struct_fields,
)
from notchwork.llm.scratch import store

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3

# Lower bound on the IQR of each signal. Most clean texts have no symbols or duplicate lines, so an IQR of
# zero would reject a text for a single occurrence.
MIN_IQR = {
    "word_length": 0.6,
    "symbols_per_word": 0.03,
    "duplicate_lines": 0.15,
    "repeated_words": 0.12,
}


@dataclass(frozen=True)
class QualityRules:
    """``min_words`` and ``max_repeated_percent`` apply to every group; the other fields configure the adaptive limits.

    Limits lie ``spreads`` IQRs beyond the quartiles. The corpus sketch is merged into each language's sketch as a
    prior with the weight of ``parent_weight`` documents, and the result is merged likewise into each of its sources.
    Small groups therefore shrink towards their language, and a group's own data gains weight as it grows.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    spreads: float = 3.0
    parent_weight: int = 50
    least_spread: Mapping[str, float] = field(default_factory=MIN_IQR.copy)


def add_quality_metrics(documents: DataFrame) -> DataFrame:
    """Add the counts used by the quality rules; all are 0 for a null or blank text.

    The columns are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (non-blank lines),
    ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words`` (words in a trigram that
    occurs more than once in the text).
    """
    text = text_or_empty()

    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return with_struct_fields(
        documents,
        let(
            all_words,
            lambda words: let(all_lines, lambda lines: build_metrics(words, lines)),
        ),
    )


def sketch_signals(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a quantile sketch per language, source and signal from the documents that pass the fixed rules."""
    values = metrics.where(~_fails_fixed_rules(rules)).select(
        "lang", "source", F.explode(_build_signal_map()).alias("signal", "value")
    )
    return quantiles.sketch(values, ["lang", "source", "signal"], "value")


def fit_limits(sketches: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute the ``low`` and ``high`` limits per language, source and signal from any union of sketches."""
    merged, keys = sketches, ["signal"]
    for child_key in ("lang", "source"):
        priors = quantiles.condense(merged, keys, rules.parent_weight)
        priors = priors.groupBy(F.struct(*keys).alias("key")).agg(
            F.collect_list(F.struct("bucket", "count")).alias("lent")
        )
        child_priors = attach(
            sketches.select(*keys, child_key).distinct(), F.struct(*keys), priors
        )
        keys = [*keys, child_key]
        merged = sketches.select(*keys, "bucket", "count").union(
            child_priors.select(*keys, F.inline("lent"))
        )
    q1, q3 = F.col("lower"), F.col("upper")
    min_iqr = _as_map(
        {name: F.lit(float(value)) for name, value in rules.least_spread.items()}
    )[F.col("signal")]
    margin = rules.spreads * F.greatest(q3 - q1, min_iqr)
    quartiles = quantiles.quantiles(merged, keys, {"lower": 0.25, "upper": 0.75})
    return quartiles.select(
        "lang",
        "source",
        "signal",
        (q1 - margin).alias("low"),
        (q3 + margin).alias("high"),
    )


def apply_quality_rules(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``base_failed`` (fails a fixed rule), ``unusual`` (signals outside their limits) and ``kept`` (neither).

    Limits are inclusive. A null language or source forms its own group. The input is materialized because
    it is read twice, so drop the text column beforehand if it is not needed.
    """
    metrics = store(metrics)
    group_key = F.struct("lang", "source")
    limits = fit_limits(store(sketch_signals(metrics, rules)), rules)
    # The limits are joined in as ``unusual``, which is then overwritten with the signals that violate them.
    group_limits = limits.groupBy(group_key.alias("key")).agg(
        F.sort_array(F.collect_list(F.struct("signal", "low", "high"))).alias("unusual")
    )
    violations = F.filter(
        "unusual",
        lambda limit: ~_build_signal_map()[limit["signal"]].between(
            limit["low"], limit["high"]
        ),
    )
    return (
        attach(metrics, group_key, store(group_limits))
        .withColumns(
            {
                "base_failed": _fails_fixed_rules(rules),
                "unusual": F.coalesce(violations["signal"], F.array()),
            }
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("unusual") == 0))
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass the quality rules, unchanged.

    Null and empty texts are dropped, and duplicate rows get the same result.
    """
    row_col = unused_column_name(documents)
    wrapped = documents.select(F.struct("*").alias(row_col), "lang", "source", "text")
    return (
        apply_quality_rules(add_quality_metrics(wrapped).drop("text"), rules)
        .where("kept")
        .select(f"{row_col}.*")
    )


def _fails_fixed_rules(rules: QualityRules) -> Column:
    n_words = F.col("n_words")
    return (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeated_percent * n_words
    )


def _build_signal_map() -> Column:
    return _as_map(
        {
            "word_length": F.try_divide("word_chars", "n_words"),
            "symbols_per_word": F.try_divide("n_symbols", "n_words"),
            "duplicate_lines": F.try_divide("n_dup_lines", "n_lines"),
            "repeated_words": F.try_divide("n_repeat_words", "n_words"),
        }
    )


def _as_map(values: Mapping[str, Column]) -> Column:
    return F.map_from_arrays(F.lit(list(values)), F.array(*values.values()))


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated n-grams. Sort by hash first, then compare the few with duplicate hashes by text."""
    start_mask = 2**32 - 1

    def ngram_at(start: Column) -> Column:
        return F.slice(words, start + 1, REPEAT_WINDOW)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(start_mask).cast("int")
        return F.struct(
            F.concat_ws(" ", ngram_at(start)).alias("words"), start.alias("start")
        )

    starts = indices(F.size(words) - REPEAT_WINDOW + 1)
    hash_and_start = F.transform(
        starts, lambda start: F.shiftleft(F.xxhash64(ngram_at(start)), 32) + start
    )
    candidates = _filter_duplicates_by_prefix(
        hash_and_start, lambda packed: F.shiftright(packed, 32)
    )
    repeated_ngrams = _filter_duplicates_by_prefix(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )
    covered_positions = F.transform(
        repeated_ngrams["start"],
        lambda start: F.sequence(start, start + REPEAT_WINDOW - 1),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _filter_duplicates_by_prefix(
    items: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return the items that share their sort key prefix with another item."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        def matches_neighbour(item: Column, index: Column) -> Column:
            return get_prefix(item).isin(
                get_prefix(F.get(sorted_items, index - 1)),
                get_prefix(F.get(sorted_items, index + 1)),
            )

        return F.filter(sorted_items, matches_neighbour)

    return let(F.sort_array(items), filter_adjacent_duplicates)
