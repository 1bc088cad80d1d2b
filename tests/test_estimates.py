"""Tests that approximate jobs stay within their error bounds of the exact results."""

import pytest
from pyspark.sql import functions as F
from notchwork.news.articles import compute_source_coverage
from notchwork.news.frequent_terms import find_frequent_terms
from notchwork.plans import terms
from tests.support import index_by_key, make_df, settings


@pytest.fixture(params=["awkward_data", "medium_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_coverage_estimates_ignore_duplicates_and_row_order(spark):
    articles_df = spark.range(0, 100_000, 1, 1).selectExpr(
        "string(id) AS article_id",
        "string(id DIV 20) AS company_id",
        "'Wire' AS source",
        "DATE '2024-01-01' AS date",
    )
    baseline = index_by_key(compute_source_coverage(articles_df), "month")
    with_duplicates = index_by_key(
        compute_source_coverage(articles_df.union(articles_df).repartition(7)), "month"
    )
    assert with_duplicates == {
        month: row | {"n_rows": 200_000} for month, row in baseline.items()
    }
    assert baseline[None]["est_articles"] == pytest.approx(100_000, rel=0.05)


def test_find_frequent_terms_returns_n_terms_when_sketch_overflows(spark):
    n_texts = 1_000_000
    texts_df = spark.range(n_texts).select(
        F.concat(F.lit("common t"), "id").alias("text")
    )
    estimates = dict(
        find_frequent_terms(
            texts_df, make_df(spark, "word_lists", []), n_terms=50
        ).collect()
    )
    error_bound = 2 * n_texts / 100_000
    assert len(estimates) == 50
    assert abs(estimates.pop("common") - n_texts) <= error_bound
    assert all(abs(estimate - 1) <= error_bound for estimate in estimates.values())
