"""Tests for fitted feature state: learned values, reuse on new data and edge cases."""

import math

import pytest

from notchwork.features import tfidf
from notchwork.features.categories import CategoryCodes
from notchwork.features.filings import with_date_features
from notchwork.features.scaling import Scaler
from notchwork.features.table import FeatureState, NotFittedError
from notchwork.plans import features, terms
from notchwork.sources.folders import create_local_df
from tests.support import index_by_key, make_df, collect_dicts


def test_scaler_imputes_mean_and_divides_by_population_stddev(spark):
    values = [1.0, 3.0, math.inf, math.nan, None, None, None, None]
    train_df = create_local_df(
        spark,
        [(value, 0.1, None) for value in values],
        "varied double, constant double, empty double",
    )
    scaler = Scaler.fit(train_df, train_df.columns)
    assert (scaler.means["varied"], scaler.deviations["varied"]) == (2.0, 0.5)
    assert scaler.standardize(train_df).collect() == [
        (scaled, 0.0, None) for scaled in [-2.0, 2.0] + [0.0] * 6
    ]

    test_df = create_local_df(spark, [(4.0, 2.1, 5.0)], train_df.schema.toDDL())
    assert scaler.standardize(test_df).collect() == [(4.0, 2.0, None)]


def test_scaler_handles_values_whose_sum_overflows(spark):
    df = create_local_df(
        spark, [(1.5e308,), (1.5e308,), (1.0,), (2.0,)], "value double"
    )
    scaled_df = Scaler.fit(df, ["value"]).standardize(df)
    assert [row.value for row in scaled_df.collect()] == pytest.approx(
        [1.0, 1.0, -1.0, -1.0]
    )


def test_unseen_category_encodes_as_null_or_raises_in_strict_mode(spark):
    codes = CategoryCodes.fit(
        make_df(spark, "company_profiles", [{"country": "b"}, {"country": "a"}, {}])
    )
    test_df = make_df(
        spark,
        "company_profiles",
        [{"country": name} for name in ("UNKNOWN", None, "b", "B")],
    )
    encoded = {
        row["country"]: row["country_code"]
        for row in collect_dicts(codes.encode(test_df))
    }
    assert encoded == {"UNKNOWN": 0, None: 0, "b": 2, "B": None}
    with pytest.raises(Exception, match="Unseen country: B"):
        codes.encode(test_df, strict=True).collect()


def test_with_date_features_is_noop_without_date_column(spark):
    df = spark.range(2)
    assert with_date_features(df) is df


def test_vocabulary_weights_documents_by_row_count_and_breaks_ties_by_term(spark):
    companies_df = create_local_df(
        spark, [("A", 3), ("B", 1), ("silent", 2)], "company_id string, n_rows bigint"
    )
    texts = [
        ("A", "Bond the"),
        ("A", "zeal"),
        ("B", "bond BOND loan"),
        ("stranger", "loan " * 9),
    ]
    news_df = make_df(
        spark,
        "news_articles",
        [{"company_id": company_id, "text": text} for company_id, text in texts],
    )
    word_lists_df = make_df(spark, "word_lists", [{"word": "the", "list_name": "stop"}])
    term_counts = tfidf.count_terms(news_df, word_lists_df)

    vocabulary = tfidf.Vocabulary.fit(companies_df, term_counts, max_terms=3)
    assert [term[:4] for term in vocabulary.terms] == [
        ("bond", 0, 5, 4),
        ("nan", 1, 2, 2),
        ("zeal", 2, 3, 3),
    ]
    assert vocabulary.terms[0].idf == pytest.approx(math.log(7 / 5) + 1)
    assert index_by_key(
        vocabulary.with_vectors(companies_df, term_counts), "company_id"
    )["silent"]["text_weights"] == [1.0]

    no_placeholder_vocabulary = tfidf.Vocabulary.fit(
        companies_df, term_counts, no_text=None
    )
    assert [term.term for term in no_placeholder_vocabulary.terms] == [
        "bond",
        "loan",
        "zeal",
    ]
    assert no_placeholder_vocabulary.terms[0].idf == vocabulary.terms[0].idf
    assert (
        index_by_key(
            no_placeholder_vocabulary.with_vectors(companies_df, term_counts),
            "company_id",
        )["silent"]["text_weights"]
        == []
    )

    tied_vocabulary = tfidf.Vocabulary.fit(
        companies_df, tfidf.count_terms(news_df, word_lists_df.limit(0)), max_terms=2
    )
    assert [term.term for term in tied_vocabulary.terms] == ["bond", "the"]


def test_constant_text_feature_scales_to_zero(spark):
    schema = "n_rows bigint, text_indexes array<int>, text_weights array<double>"
    vectors_df = create_local_df(
        spark, [(1, [0, 1], [0.1, 1.0]), (3, [0], [0.1]), (6, [0], [0.1])], schema
    )
    wide_df = tfidf.to_wide_columns(
        tfidf.TextScaler.fit(vectors_df, 2).standardize(vectors_df), 2
    )
    assert index_by_key(wide_df, "n_rows")[1] == pytest.approx(
        {"n_rows": 1, "text_feature_0": 0.0, "text_feature_1": 3.0}
    )


def test_loading_missing_feature_state_raises_not_fitted_error(spark, tmp_path):
    with pytest.raises(NotFittedError):
        FeatureState.load(spark, str(tmp_path))
