"""A lightweight text classifier distilled from the labels of a more expensive model."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notchwork.functions.text import terms
from notchwork.operators.joins import lookup_join
from notchwork.sources.folders import materialize

# A term is informative if it appears in at least this many documents and its chi-square statistic is more than
# this many standard deviations above its expected value under independence.
MIN_DOC_FREQUENCY = 5
MIN_CHI_SQUARE_Z_SCORE = 3.0


@dataclass(frozen=True)
class TextClassifier:
    """Naive Bayes on term presence, with Laplace smoothing and chi-square feature selection.

    Most terms are unrelated to the label, and in naive Bayes their accumulated noise overwhelms the signal.
    ``weights`` holds each selected term's log probability per label in a DataFrame, so vocabulary size is unbounded.
    """

    labels: list[str]
    log_priors: list[float]
    weights: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> TextClassifier:
        """Learn to predict a low-cardinality ``label`` from ``text``. Uses all terms if none is informative."""
        label_counts = dict(sorted(train_df.groupBy("label").count().collect()))
        if not label_counts:
            raise ValueError("There is no labelled text to train on")
        counts_per_label = F.array(
            *(F.count_if(F.col("label") == label) for label in label_counts)
        )
        term_counts_df = materialize(
            train_df.select("label", _explode_distinct_terms())
            .groupBy("term")
            .agg(counts_per_label.alias("counts"))
        )
        counts = [F.col("counts")[i] for i in range(len(label_counts))]
        informative_df = term_counts_df.where(
            _is_informative(counts, list(label_counts.values()))
        )
        vocab_df = term_counts_df if informative_df.isEmpty() else informative_df
        totals = vocab_df.agg(*(F.sum(count + 1) for count in counts)).first()
        weights = F.array(
            *(
                F.log((count + 1) / total)
                for count, total in zip(counts, totals, strict=True)
            )
        )
        log_priors = [math.log(n_docs + 1) for n_docs in label_counts.values()]
        return cls(
            list(label_counts),
            log_priors,
            materialize(vocab_df.select("term", weights.alias("weights"))),
        )

    def predict(
        self, df: DataFrame, output_col: str, key: str = "article_id"
    ) -> DataFrame:
        """Replace ``text`` with the predicted label in ``output_col`` and its ``confidence``. ``key`` must be unique."""
        label_indexes = range(len(self.labels))
        log_likelihoods_df = (
            lookup_join(
                df.select(key, _explode_distinct_terms()),
                self.weights,
                "term",
                how="inner",
            )
            .groupBy(key)
            .agg(
                F.array(*(F.sum(F.col("weights")[i]) for i in label_indexes)).alias(
                    "_scores"
                )
            )
        )
        scores = F.array(
            *(
                F.zeroifnull(F.col("_scores")[i]) + self.log_priors[i]
                for i in label_indexes
            )
        )
        max_score = F.array_max("_scores")
        normalizer = F.aggregate(
            "_scores", F.lit(0.0), lambda acc, score: acc + F.exp(score - max_score)
        )
        label = F.element_at(
            F.lit(self.labels), F.array_position("_scores", max_score).cast("int")
        )
        scored_df = (
            df.drop("text")
            .join(log_likelihoods_df, key, "left")
            .withColumn("_scores", scores)
        )
        return scored_df.withColumns(
            {output_col: label, "confidence": 1 / normalizer}
        ).drop("_scores")


def _explode_distinct_terms() -> Column:
    return F.explode(F.array_distinct(terms(F.col("text")))).alias("term")


def _is_informative(term_counts: list[Column], label_counts: list[int]) -> Column:
    n_docs = sum(label_counts)
    doc_frequency = sum(term_counts)
    term_rate = doc_frequency / n_docs
    weighted_squares = sum(
        F.pow(count, 2) / label_count
        for count, label_count in zip(term_counts, label_counts, strict=True)
    )
    chi_square = F.try_divide(
        weighted_squares - n_docs * term_rate * term_rate, term_rate * (1 - term_rate)
    )
    dof = len(label_counts) - 1
    return (doc_frequency >= MIN_DOC_FREQUENCY) & (
        chi_square > dof + MIN_CHI_SQUARE_Z_SCORE * math.sqrt(2 * dof)
    )
