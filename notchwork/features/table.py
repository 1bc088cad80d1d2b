"""The feature table used to train rating models, and the fitted state used to build it.

``FeatureInputs`` holds the features that need no fitting. ``FeatureState.fit`` learns from all or a
subset of them, and the same ``transform`` is then used for both training and scoring.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notchwork.features.base import ROW_KEYS, join_to_filings
from notchwork.features.categories import (
    CATEGORICAL_COLUMNS,
    CODE_FEATURES,
    CategoryCodes,
    find_unseen_categories,
)
from notchwork.features.filings import (
    DATE_FEATURES,
    METRIC_FEATURES,
    build_filing_features,
)
from notchwork.features.scaling import Scaler
from notchwork.features.term_lists import group_term_counts, explode_term_counts
from notchwork.features.tfidf import (
    MAX_TERMS,
    Vocabulary,
    build_term_lists,
    text_feature_name,
    load_word_lists,
)
from notchwork.operators.joins import lookup_join
from notchwork.ratings.history import (
    HISTORY_FEATURES,
    current_ratings,
    compute_history_features,
)
from notchwork.session import run_concurrently
from notchwork.sources.folders import exists, create_local_df, materialize, write_json
from notchwork.sources.register import companies
from notchwork.sources.schemas import SCHEMAS
from notchwork.sources.tables import Tables, repartition_small_scan

PROFILE_FEATURES = ["year_founded", "employee_count"]
SCALED_FEATURES = [*PROFILE_FEATURES, *METRIC_FEATURES]
NUMERIC_FEATURES = [*SCALED_FEATURES, *CODE_FEATURES, *DATE_FEATURES, *HISTORY_FEATURES]
FEATURE_TABLE_COLUMNS = [
    *ROW_KEYS,
    "rating",
    *NUMERIC_FEATURES,
    "text_indexes",
    "text_weights",
]


class NotFittedError(ValueError):
    """Raised when a directory contains no fitted state or trained model."""


@dataclass(frozen=True)
class FeatureInputs:
    """Base table rows with their raw features, plus term counts from news articles."""

    rows: DataFrame
    terms: DataFrame

    @property
    def term_counts(self) -> DataFrame:
        """``terms`` exploded to one row per company and term."""
        return explode_term_counts(self.terms)

    @classmethod
    def build(cls, tables: Tables, known: Column | None = None) -> FeatureInputs:
        """Build the inputs, sorting filings and scanning article text once for both fitting and transforming.

        The ratings and news tables are optional, e.g. when scoring new companies. If given, ``known`` is a
        point-in-time filter: only matching filings, reviews and articles are used, as if the rest had not arrived yet.
        """
        ratings, news = tables.read_or_empty("credit_ratings"), tables.read_or_empty(
            "news_articles"
        )
        filings = tables.financial_metrics
        if known is not None:
            filings, ratings, news = (
                df.where(known) for df in (filings, ratings, news)
            )
        term_counts = build_term_lists(
            repartition_small_scan(news.select("company_id", "text")),
            load_word_lists(tables),
        )
        return cls.of(tables.company_profiles, filings, ratings, term_counts)

    @classmethod
    def of(
        cls,
        profiles: DataFrame,
        filings: DataFrame,
        ratings: DataFrame | None = None,
        term_counts: DataFrame | None = None,
    ) -> FeatureInputs:
        """Build the inputs from arbitrary DataFrames. Each company's rows depend only on its own data."""
        spark = profiles.sparkSession
        if ratings is None:
            ratings = create_local_df(spark, [], SCHEMAS["credit_ratings"].toDDL())
        if term_counts is None:
            term_counts = create_local_df(
                spark, [], "company_id string, terms binary, tfs binary"
            )
        term_lists = group_term_counts(term_counts)
        company_attrs = (
            companies(profiles, *CATEGORICAL_COLUMNS, *PROFILE_FEATURES)
            .withColumns(
                {name: F.col(name).cast("double") for name in PROFILE_FEATURES}
            )
            .join(current_ratings(ratings), "company_id", "left")
            .join(
                compute_history_features(ratings).select(
                    "company_id", *HISTORY_FEATURES
                ),
                "company_id",
                "left",
            )
        )
        materialized_dfs = run_concurrently(
            spark,
            lambda: materialize(
                join_to_filings(company_attrs, build_filing_features(filings))
            ),
            lambda: materialize(term_lists),
        )
        return cls(*materialized_dfs)

    def where(self, condition: Column) -> FeatureInputs:
        """Filter the rows by ``condition``. Values forward-filled from other rows are not recomputed."""
        return replace(self, rows=self.rows.where(condition))

    def companies(self) -> DataFrame:
        """Return the distinct companies with their categorical columns and row count (``n_rows``)."""
        return self.rows.groupBy("company_id", *CATEGORICAL_COLUMNS).agg(
            F.count("*").alias("n_rows")
        )


@dataclass(frozen=True)
class FeatureState:
    """Fitted preprocessing state: scaler statistics, category codes and the vocabulary with its IDF weights."""

    scaler: Scaler
    codes: CategoryCodes
    vocabulary: Vocabulary

    @classmethod
    def fit(cls, inputs: FeatureInputs, max_terms: int = MAX_TERMS) -> FeatureState:
        fitted_components = run_concurrently(
            inputs.rows.sparkSession,
            lambda: Scaler.fit(inputs.rows, SCALED_FEATURES),
            lambda: CategoryCodes.fit(inputs.rows),
            lambda: Vocabulary.fit(inputs.companies(), inputs.terms, max_terms),
        )
        return cls(*fitted_components)

    @property
    def feature_names(self) -> list[str]:
        """All feature names, in model input order."""
        return NUMERIC_FEATURES + [
            text_feature_name(term.feature_index) for term in self.vocabulary.terms
        ]

    def transform(self, inputs: FeatureInputs) -> DataFrame:
        """Return the rows with ``FEATURE_TABLE_COLUMNS``, passing through other columns such as ``date``.

        Category codes and text vectors are computed once per company and joined to the rows last.
        """
        encoded_df = self.codes.encode(inputs.companies()).select(
            "company_id", *CODE_FEATURES
        )
        company_features = self.vocabulary.with_vectors(encoded_df, inputs.terms)
        return lookup_join(
            self.scaler.standardize(inputs.rows.drop(*CATEGORICAL_COLUMNS)),
            company_features,
            "company_id",
        )

    def unseen_categories(self, inputs: FeatureInputs) -> DataFrame:
        """Return the category values in ``inputs`` that were not seen during fitting."""
        return find_unseen_categories(inputs.companies(), self.codes.table)

    def save(self, spark: SparkSession, path: str) -> None:
        self.scaler.save(spark, path)
        self.codes.save(path)
        self.vocabulary.save(spark, path)
        # Written last as a success marker: a directory without this file is treated as not fitted.
        write_json(spark, f"{path}/feature_names.json", self.feature_names)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureState:
        if not exists(spark, f"{path}/feature_names.json"):
            raise NotFittedError(f"{path} holds no fitted feature state")
        return cls(
            Scaler.load(spark, path),
            CategoryCodes.load(spark, path),
            Vocabulary.load(spark, path),
        )
