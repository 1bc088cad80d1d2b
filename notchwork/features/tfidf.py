"""TF-IDF weights of each company's news.

A company's document consists of all its texts and is counted once per row the company has in the base
table. Documents are never materialized. Terms are counted per company on the map side and the counts
are multiplied by the row count, which gives the same result without shuffling any text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from notchwork.features import term_lists
from notchwork.features.term_lists import (
    TermCountChunk,
    group_term_counts,
    explode_term_counts,
    sum_counts,
)
from notchwork.news.articles import deduplicate_articles, filter_has_text
from notchwork.operators.groups import top_n_per_key
from notchwork.operators.joins import lookup_join
from notchwork.sources.folders import create_local_df, read_json, write_json
from notchwork.sources.tables import Tables

MAX_TERMS = 1000
# Placeholder document for a company without any text.
NO_TEXT = "nan"
# A term whose weights have a standard deviation below this is treated as constant.
MIN_DEVIATION = 1e-12
# Up to this many stop words are filtered out on the map side; a longer list also needs an anti join.
MAX_COLLECTED_STOP_WORDS = 10_000


def load_word_lists(tables: Tables) -> DataFrame:
    """Load the ``word_lists`` table, falling back to Spark's English stop words if it is missing."""
    if tables.has("word_lists"):
        return tables.word_lists
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    return create_local_df(
        tables.spark,
        [(word, "stop") for word in stop_words],
        "word string, list_name string",
    )


def remove_stop_words(rows: DataFrame, word_lists: DataFrame) -> DataFrame:
    """Drop rows whose ``term`` is in the ``stop`` word list."""
    stop_words = word_lists.where(F.col("list_name") == "stop").select(
        F.col("word").alias("term")
    )
    return rows.join(stop_words, "term", "anti")


def stop_words_checksum(word_lists: DataFrame) -> int:
    """Return an order-independent checksum of the distinct stop words, ignoring the other word lists."""
    stop_words = (
        word_lists.where(F.col("list_name") == "stop").select("word").distinct()
    )
    return stop_words.agg(F.bit_xor(F.xxhash64("word"))).first()[0] or 0


def count_terms(news: DataFrame, word_lists: DataFrame) -> DataFrame:
    """Compute ``tf`` per ``company_id`` and ``term``, including duplicate articles.

    Counts from separate batches of news are additive. Each text is also counted once under a null
    term, which records that the company has texts even if they contain no terms.
    """
    return explode_term_counts(build_term_lists(news, word_lists))


def build_term_lists(news: DataFrame, word_lists: DataFrame) -> DataFrame:
    """Return ``count_terms`` grouped into per-company lists. ``Vocabulary`` accepts both, but this format is faster."""
    stop_words_df = (
        word_lists.where(F.col("list_name") == "stop").select("word").dropna()
    )
    stop_words = [
        word for (word,) in stop_words_df.limit(MAX_COLLECTED_STOP_WORDS).collect()
    ]
    counts = sum_counts(
        term_lists.count_terms_in_chunks(
            news.dropna(subset=["company_id", "text"]), stop_words
        )
    )
    if len(stop_words) < MAX_COLLECTED_STOP_WORDS:
        return counts
    return group_term_counts(remove_stop_words(explode_term_counts(counts), word_lists))


def merge_term_counts(counts: DataFrame) -> DataFrame:
    """Merge the rows of several ``count_terms`` results."""
    return explode_term_counts(sum_counts(counts))


def text_feature_name(feature_index: int) -> str:
    return f"text_feature_{feature_index}"


class Term(NamedTuple):
    term: str
    feature_index: int
    term_count: int
    doc_count: int
    idf: float


class _TfidfWeighter(NamedTuple):
    """Computes TF-IDF weights on executors from a vocabulary's terms and IDF values."""

    terms: pa.Array
    idf: np.ndarray

    def weighed(self, pairs: TermCountChunk) -> tuple[TermCountChunk, np.ndarray]:
        """Return the in-vocabulary pairs and their L2-normalized weights.

        ``pairs`` must already be summed. In the result, ``term`` is the feature index, ascending per owner.
        """
        feature_indexes = (
            pc.index_in(pairs.terms, self.terms)
            .fill_null(-1)
            .to_numpy()
            .take(pairs.term)
        )
        in_vocab = pairs._replace(terms=self.terms, term=feature_indexes).where(
            feature_indexes >= 0
        )
        order = np.argsort(in_vocab.owner << 32 | in_vocab.term, kind="stable")
        in_vocab = in_vocab._replace(
            term=in_vocab.term.take(order), tf=in_vocab.tf.take(order)
        )
        raw_weights = in_vocab.tf * self.idf.take(in_vocab.term)
        # Sum in term order so that floating-point rounding does not depend on how the counts are stored.
        return in_vocab, raw_weights / np.sqrt(
            np.bincount(in_vocab.owner, raw_weights * raw_weights)
        ).take(in_vocab.owner)

    def as_vectors(self, pairs: TermCountChunk) -> pa.RecordBatch:
        pairs = pairs.where(
            pairs.is_among(pa.concat_arrays([self.terms, pa.nulls(1, pa.string())]))
        )
        (in_vocab, weights), owners = (
            self.weighed(pairs),
            pairs.owner[term_lists.find_run_starts(pairs.owner)],
        )
        offsets = np.append(
            np.searchsorted(in_vocab.owner, owners), len(weights)
        ).astype(np.int32)
        lists = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (in_vocab.term, in_vocab.tf, weights)
        ]
        names = ["company_id", "text_indexes", "text_tfs", "text_weights"]
        return pa.record_batch([pairs.owners.take(owners), *lists], names)

    def as_article_rows(self, pairs: TermCountChunk) -> pa.RecordBatch:
        in_vocab, weights = self.weighed(
            pairs.where(pairs.is_among(self.terms)).summed()
        )
        ids, term, tf = in_vocab.as_rows().columns
        names = ["article_id", "term", "feature_index", "tf", "weight"]
        return pa.record_batch([ids, term, in_vocab.term, tf, weights], names)


def _aggregate_term_totals(pairs: TermCountChunk) -> pa.RecordBatch:
    """Sum term and document counts per term. ``pairs.owners`` must hold each document's weight, ``n_rows``."""
    n_rows = pairs.owners.to_numpy().take(pairs.owner)
    totals = np.zeros((2, len(pairs.terms)), np.int64)
    np.add.at(totals[0], pairs.term, pairs.tf * n_rows)
    np.add.at(totals[1], pairs.term, n_rows)
    return pa.record_batch([pairs.terms, *totals], ["term", "term_count", "doc_count"])


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent terms in code point order. Its size is bounded by ``max_terms``, so it is broadcast."""

    terms: list[Term]
    no_text: str | None = NO_TEXT

    @classmethod
    def fit(
        cls,
        companies: DataFrame,
        counts: DataFrame,
        max_terms: int = MAX_TERMS,
        no_text: str | None = NO_TEXT,
    ) -> Vocabulary:
        """Fit the vocabulary on ``companies``, weighting each company's document by ``n_rows``.

        Companies without texts get the placeholder term ``no_text``, unless it is None. The placeholder is
        added for all companies and subtracted for those with texts, so the counts are scanned only once.
        """
        term = F.col("term")
        n_rows = F.col("n_rows")
        placeholder = F.lit(no_text).cast("string")
        companies = companies.select("company_id", "n_rows")
        documents = lookup_join(
            group_term_counts(counts), companies, "company_id", how="inner"
        ).select(n_rows, "terms", "tfs")
        totals = term_lists.map_term_lists(
            documents,
            _aggregate_term_totals,
            "term string, term_count bigint, doc_count bigint",
        )
        adjusted_totals = totals.select(
            F.coalesce(term, placeholder).alias("term"),
            F.when(term.isNull(), -F.col("doc_count"))
            .otherwise(F.col("term_count"))
            .alias("term_count"),
            F.when(term.isNull(), -F.col("doc_count"))
            .otherwise(F.col("doc_count"))
            .alias("doc_count"),
        )
        top_terms = (
            adjusted_totals.union(companies.select(placeholder, n_rows, n_rows))
            .groupBy("term")
            .agg(
                F.sum("term_count").alias("term_count"),
                F.sum("doc_count").alias("doc_count"),
            )
            .where(term.isNotNull() & (F.col("doc_count") > 0))
            .withColumn("n_documents", companies.agg(F.sum(n_rows)).scalar())
            .orderBy(F.desc("term_count"), "term")
            .limit(max_terms)
            .collect()
        )
        entries = [
            Term(
                word,
                index,
                term_count,
                doc_count,
                math.log((1 + n_documents) / (1 + doc_count)) + 1,
            )
            for index, (word, term_count, doc_count, n_documents) in enumerate(
                sorted(top_terms)
            )
        ]
        return cls(entries, no_text)

    def table(self, spark: SparkSession) -> DataFrame:
        schema = "term string, feature_index int, term_count bigint, doc_count bigint, idf double"
        return create_local_df(spark, self.terms, schema)

    def save(self, spark: SparkSession, folder: str) -> None:
        payload = {
            "no_text": self.no_text,
            "terms": [entry._asdict() for entry in self.terms],
        }
        write_json(spark, f"{folder}/vocabulary.json", payload)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Vocabulary:
        payload = read_json(spark, f"{folder}/vocabulary.json")
        return cls([Term(**entry) for entry in payload["terms"]], payload["no_text"])

    def needed_counts(self, counts: DataFrame) -> DataFrame:
        """Filter to the counts the weights depend on: vocabulary terms and the null term that records texts."""
        filtered = term_lists.filter_terms(
            counts, [None, *(entry.term for entry in self.terms)]
        )
        return explode_term_counts(filtered) if "tf" in counts.columns else filtered

    def with_vectors(self, companies: DataFrame, counts: DataFrame) -> DataFrame:
        """Add each company's sparse vector as ascending ``text_indexes`` and L2-normalized ``text_weights``."""
        return self._with_lists(companies, counts, "text_indexes", "text_weights")

    def weigh_companies(self, companies: DataFrame, counts: DataFrame) -> DataFrame:
        """Return the ``with_vectors`` weights as one row per company and vocabulary term in its document."""
        array_columns = ["text_indexes", "text_tfs", "text_weights"]
        vectors = self._with_lists(
            companies.select("company_id"), counts, *array_columns
        )
        entries = vectors.select(
            "company_id",
            F.inline(F.arrays_zip(*array_columns)).alias(
                "feature_index", "tf", "weight"
            ),
        )
        return entries.join(
            self._known_terms(counts.sparkSession), "feature_index"
        ).select("company_id", "term", "feature_index", "tf", "weight")

    def weigh_articles(self, news: DataFrame) -> DataFrame:
        """Compute weights with each distinct article as a document. A task holds one chunk's terms in memory."""
        articles = deduplicate_articles(filter_has_text(news), "text")
        key_ddl = articles.select("article_id").schema.toNullable().toDDL()
        schema = f"{key_ddl}, term string, feature_index int, tf bigint, weight double"
        return term_lists.map_text_chunks(
            articles, "article_id", self._weigher().as_article_rows, schema
        )

    def _with_lists(
        self, companies: DataFrame, counts: DataFrame, *names: str
    ) -> DataFrame:
        """Add the named array columns. Their length is bounded by the vocabulary size, however long the document."""
        arrays_ddl = "text_indexes array<int>, text_tfs array<bigint>, text_weights array<double>"
        documents = term_lists.map_company_chunks(
            counts, self._weigher().as_vectors, arrays_ddl
        )
        no_text_index = [
            entry.feature_index for entry in self.terms if entry.term == self.no_text
        ]
        defaults = {
            "text_indexes": no_text_index,
            "text_tfs": [1] * len(no_text_index),
            "text_weights": [1.0] * len(no_text_index),
        }
        return companies.join(
            documents.select("company_id", *names), "company_id", "left"
        ).withColumns({name: F.coalesce(name, F.lit(defaults[name])) for name in names})

    def _weigher(self) -> _TfidfWeighter:
        words = pa.array([entry.term for entry in self.terms], pa.string())
        return _TfidfWeighter(words, np.array([entry.idf for entry in self.terms]))

    def _known_terms(self, spark: SparkSession) -> DataFrame:
        return F.broadcast(self.table(spark).select("term", "feature_index", "idf"))


def diff_vocabularies(old: DataFrame, new: DataFrame) -> DataFrame:
    """Label each term of two vocabularies as ``added``, ``dropped`` or ``kept``, with its old and new index and IDF."""
    sides = [
        table.select(
            "term",
            F.col("feature_index").alias(f"{side}_index"),
            F.col("idf").alias(f"{side}_idf"),
        )
        for side, table in (("old", old), ("new", new))
    ]
    change = (
        F.when(F.isnull("old_index"), "added")
        .when(F.isnull("new_index"), "dropped")
        .otherwise("kept")
    )
    joined = sides[0].join(sides[1], "term", "full")
    return joined.select(
        "term", change.alias("change"), "old_index", "new_index", "old_idf", "new_idf"
    )


@dataclass(frozen=True)
class TextScaler:
    """The mean and population standard deviation of each text feature over the rows of the base table."""

    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, vectors: DataFrame, n_terms: int) -> TextScaler:
        """Fit on the companies' sparse text vectors, weighted by ``n_rows``, without densifying them.

        Companies are grouped by row count so that each group's variance comes from Spark's numerically
        stable algorithm; the groups and the implicit zeros are then pooled around the overall mean.
        """
        total_rows = vectors.agg(F.sum("n_rows")).first()[0]
        entries = vectors.select(
            "n_rows", F.inline(F.arrays_zip("text_indexes", "text_weights"))
        )
        group_stats = entries.groupBy("text_indexes", "n_rows").agg(
            (F.sum("n_rows") / total_rows).alias("share"),
            F.sum("n_rows").alias("rows"),
            F.avg("text_weights").alias("centre"),
            F.var_pop("text_weights").alias("variance"),
        )
        share = F.col("share")
        group_mean = F.col("centre")
        mean = F.col("mean")
        variance_from_entries = F.sum(
            share * (F.col("variance") + (group_mean - mean) ** 2)
        )
        variance_from_zeros = (total_rows - F.sum("rows")) / total_rows * mean**2
        moments = (
            group_stats.withColumn(
                "mean",
                F.sum(share * group_mean).over(Window.partitionBy("text_indexes")),
            )
            .groupBy("text_indexes", "mean")
            .agg(F.sqrt(variance_from_entries + variance_from_zeros))
        )
        means = [0.0] * n_terms
        deviations = [0.0] * n_terms
        for index, term_mean, term_deviation in moments.collect():
            means[index], deviations[index] = term_mean, term_deviation
        return cls(means, deviations)

    def by_feature_name(self) -> dict[str, dict[str, float]]:
        return {
            text_feature_name(index): {"mean": mean, "deviation": deviation}
            for index, (mean, deviation) in enumerate(zip(self.means, self.deviations))
        }

    def standardize(self, vectors: DataFrame) -> DataFrame:
        """Replace the sparse text vector with a dense ``features`` array scaled to zero mean and unit variance."""
        means = np.array(self.means)
        deviations = np.array(self.deviations)

        def scale(weights: np.ndarray, index: np.ndarray | slice) -> np.ndarray:
            has_variance = ~(deviations[index] < MIN_DEVIATION)
            return np.divide(
                weights - means[index],
                deviations[index],
                out=np.zeros(len(weights)),
                where=has_variance,
            )

        def to_scaled_dense(indexes: pa.Array, weights: pa.Array) -> pa.Array:
            flat_indexes = indexes.flatten().to_numpy()
            offsets = np.arange(len(indexes) + 1) * len(means)
            values = np.tile(scale(np.zeros(len(means)), slice(None)), len(indexes))
            positions = (
                offsets[:-1].repeat(indexes.value_lengths().to_numpy()) + flat_indexes
            )
            values[positions] = scale(weights.flatten().to_numpy(), flat_indexes)
            return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

        features = F.arrow_udf(to_scaled_dense, "array<double>")(
            "text_indexes", "text_weights"
        )
        return vectors.withColumn("features", features).drop(
            "text_indexes", "text_weights"
        )


def to_wide_columns(rows: DataFrame, n_terms: int) -> DataFrame:
    """Replace the ``features`` array with one column per term, for tools that cannot read arrays."""
    columns = [
        f"features[{index}] AS {text_feature_name(index)}" for index in range(n_terms)
    ]
    return rows.selectExpr("*", *columns).drop("features")


def top_terms_by_industry(
    industries: DataFrame, weights: DataFrame, n: int = 20
) -> DataFrame:
    """Return each industry's top ``n`` terms by mean weight across all its companies."""
    # Wrap the join key in a struct so that the join on industry is null-safe.
    industries = industries.select("company_id", F.struct("industry").alias("group"))
    sizes = industries.groupBy("group").agg(F.count("*").alias("size"))
    totals = (
        weights.join(industries, "company_id", "left")
        .groupBy("group", "term")
        .agg(F.sum("weight").alias("weight"), F.count("*").alias("n_companies"))
    )
    means = lookup_join(totals, sizes, "group").withColumn(
        "mean_weight", F.col("weight") / F.col("size")
    )
    # Round so that floating-point differences caused by summation order do not affect the ranking.
    ranked = top_n_per_key(
        means, "group", [F.round("mean_weight", 9).desc(), "term"], n
    )
    return ranked.select("group.industry", "rank", "term", "mean_weight", "n_companies")
