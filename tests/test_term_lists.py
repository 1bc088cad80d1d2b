"""Tests for per-company term count lists, compared with pure Python counts of synthetic news articles."""

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from notchwork.features import term_lists, tfidf
from notchwork.functions.text import terms
from notchwork.sources.folders import create_local_df, materialize
from tests.support import get_physical_plan, settings

_random = random.Random(4)
WORDS = ["the", *(f"word{i}" for i in range(40))]
NEWS = [
    (
        _random.choice(["busy", f"C{i % 23}"]),
        " ".join(_random.choices(WORDS, k=_random.randrange(12))),
    )
    for i in range(300)
]
EXPECTED_TERM_COUNTS = Counter(
    (company, term)
    for company, text in NEWS
    for term in [*text.split(), None]
    if term != "the"
)


@pytest.fixture
def counts(spark, monkeypatch):
    monkeypatch.setattr(term_lists, "PAIRS_AT_ONCE", 25)
    news_df = create_local_df(
        spark,
        [*NEWS, (None, "word1"), ("silent", None)],
        "company_id string, text string",
    )
    return tfidf.count_terms(
        news_df,
        create_local_df(spark, [("the", "stop")], "word string, list_name string"),
    )


def test_terms_are_counted_in_bounded_chunks(counts):
    assert "HashAggregate" not in get_physical_plan(counts)
    assert Counter(map(tuple, counts.collect())) == Counter(
        (*pair, tf) for pair, tf in EXPECTED_TERM_COUNTS.items()
    )


def test_materialized_counts_are_merged_in_bounded_chunks(counts):
    materialized_df = materialize(counts)
    merged_df = tfidf.merge_term_counts(
        materialized_df.union(materialized_df.repartition(3, "term"))
    )
    assert "HashAggregate" not in get_physical_plan(merged_df)
    assert Counter(map(tuple, merged_df.collect())) == Counter(
        (*pair, 2 * tf) for pair, tf in EXPECTED_TERM_COUNTS.items()
    )
    assert tfidf.merge_term_counts(materialized_df.limit(0)).collect() == []


def test_vectorization_shuffles_one_row_per_company_and_is_order_independent(counts):
    materialized_df = materialize(counts)
    companies_df = materialize(
        materialized_df.selectExpr("company_id", "2 AS n_rows").distinct()
    )
    assert term_lists.group_term_counts(materialized_df).count() == companies_df.count()
    vocabulary = tfidf.Vocabulary.fit(companies_df, materialized_df, max_terms=9)
    repartitioned_df = materialized_df.repartition(3, "term")
    assert (
        tfidf.Vocabulary.fit(companies_df, repartitioned_df, max_terms=9) == vocabulary
    )
    vectors_df = vocabulary.with_vectors(companies_df, materialized_df)
    assert not any(
        "buf#" in columns
        for columns in re.findall(
            r"\) Exchange\nInput (.*)", get_physical_plan(vectors_df)
        )
    )
    assert sorted(
        vocabulary.with_vectors(companies_df, repartitioned_df).collect()
    ) == sorted(vectors_df.collect())


def test_term_lists_are_bounded_and_match_row_based_counts_vocabulary_and_vectors(
    counts, monkeypatch
):
    monkeypatch.setattr(term_lists, "PAIRS_PER_LIST", 4)
    materialized_df = materialize(counts)
    lists_df = materialize(term_lists.sum_counts(materialized_df))
    companies_df = materialized_df.selectExpr("company_id", "2 AS n_rows")
    assert 4 <= lists_df.selectExpr("max(length(tfs)) / 8").first()[0] <= 8
    assert Counter(term_lists.explode_term_counts(lists_df).collect()) == Counter(
        materialized_df.collect()
    )
    vocabulary = tfidf.Vocabulary.fit(companies_df.distinct(), lists_df, max_terms=9)
    for entry in vocabulary.terms:
        term_frequencies = [
            tf for (_, term), tf in EXPECTED_TERM_COUNTS.items() if term == entry.term
        ]
        assert (entry.term_count, entry.doc_count) == (
            2 * sum(term_frequencies),
            2 * len(term_frequencies),
        )
    for company, _, indexes, weights in vocabulary.with_vectors(
        companies_df.distinct(), lists_df
    ).collect():
        raw_weights = [
            EXPECTED_TERM_COUNTS[company, entry.term] * entry.idf
            for entry in vocabulary.terms
        ]
        assert indexes == [index for index, weight in enumerate(raw_weights) if weight]
        assert weights == pytest.approx(
            [raw_weights[index] / math.hypot(*raw_weights) for index in indexes],
            abs=1e-14,
        )


@pytest.mark.parametrize("most_collected", [2, 10])
def test_stop_words_are_joined_only_above_collect_limit(
    spark, monkeypatch, most_collected
):
    monkeypatch.setattr(tfidf, "MAX_COLLECTED_STOP_WORDS", most_collected)
    word_list_rows = [
        (None, "stop"),
        ("word1", "stop"),
        ("word2", "stop"),
        ("the", "stop"),
        ("word3", "positive"),
    ]
    news_df = create_local_df(spark, NEWS, "company_id string, text string")
    counts_df = tfidf.count_terms(
        news_df, create_local_df(spark, word_list_rows, "word string, list_name string")
    )
    assert ("Join" in get_physical_plan(counts_df)) == (most_collected == 2)
    expected = Counter(
        (*pair, tf)
        for pair, tf in EXPECTED_TERM_COUNTS.items()
        if pair[1] not in ("word1", "word2")
    )
    assert Counter(map(tuple, counts_df.collect())) == expected


def test_ascii_tokenization_matches_general_tokenizer(spark):
    chunk = term_lists.TermCountChunk.of_texts(
        pa.array(["A"]), pa.array(["Bond, a BOND_2!"])
    )
    assert chunk.as_rows()["term"].to_pylist() == ["bond", "bond_2", None]

    texts = [f"{chr(code)}Ab{chr(code)}C {chr(code)}" for code in range(256)] + [
        "",
        "é ÉTÉ’s İx 債券 債 ½½",
        "ΟΔΟΣ",
    ]
    # The last text is deliberately not valid UTF-8.
    input_rows = list(enumerate([*map(str.encode, texts), b"ab\x80cd"]))
    news_df = create_local_df(spark, input_rows, "id int, raw binary").selectExpr(
        "string(id) AS company_id", "string(raw) AS text"
    )
    tokenized_rows = news_df.select("company_id", terms(news_df["text"])).collect()
    expected = Counter(
        (company, term)
        for company, tokens in tokenized_rows
        for term in [*tokens, None]
    )
    counts_df = tfidf.count_terms(
        news_df, create_local_df(spark, [], "word string, list_name string")
    )
    assert {
        (company, term): tf for company, term, tf in counts_df.collect()
    } == expected


def test_article_weights_are_computed_without_hash_aggregate_window_or_explode(
    spark, monkeypatch
):
    monkeypatch.setattr(term_lists, "PAIRS_AT_ONCE", 25)
    vocabulary = tfidf.Vocabulary(
        [tfidf.Term(f"word{i}", i, 1, 1, 1 + i / 4) for i in range(9)]
    )
    articles = [(f"A{i}", text) for i, (_, text) in enumerate(NEWS)]
    expected = {}
    news_df = create_local_df(
        spark,
        [*articles, *articles[:50], ("empty", None)],
        "article_id string, text string",
    )
    weights_df = vocabulary.weigh_articles(news_df)
    assert not re.search("HashAggregate|Window|Generate", get_physical_plan(weights_df))
    for article_id, text in articles:
        matched_terms = [
            (entry, tf)
            for entry in vocabulary.terms
            if (tf := text.split().count(entry.term))
        ]
        l2_norm = math.hypot(*(tf * entry.idf for entry, tf in matched_terms))
        expected |= {
            (article_id, entry.term, entry.feature_index, tf): tf * entry.idf / l2_norm
            for entry, tf in matched_terms
        }
    rows = weights_df.collect()
    assert len(rows) == len(expected) and {
        row[:4]: row.weight for row in rows
    } == pytest.approx(expected, abs=1e-14)


def test_dense_vectors_are_standardized_in_batches(spark):
    input_rows = [(1, [0, 2], [0.75, 0.5]), (2, [], []), (3, [1], [1.0])]
    vectors_df = materialize(
        create_local_df(
            spark,
            input_rows,
            "id int, text_indexes array<int>, text_weights array<double>",
        )
    )
    scaled_df = tfidf.TextScaler([0.25, 0.5, 0.5], [0.5, 0.25, 1e-13]).standardize(
        vectors_df
    )
    assert "lambdafunction" not in get_physical_plan(scaled_df)
    assert dict(scaled_df.collect()) == {
        1: [1.0, -2.0, 0.0],
        2: [-0.5, -2.0, 0.0],
        3: [-0.5, 2.0, 0.0],
    }


def test_vectors_are_shuffled_without_term_counts(counts):
    companies_df = materialize(
        counts.selectExpr("company_id", "2 AS n_rows").distinct()
    )
    with settings(counts.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            tfidf.Vocabulary.fit(companies_df, counts).with_vectors(
                companies_df, counts
            )
        )
    shuffle_inputs = [
        columns
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan)
        if "weight" in columns
    ]
    assert shuffle_inputs and not any("tf" in columns for columns in shuffle_inputs)
