"""Test physical plans. Text columns dominate the data size, so jobs must not scan or shuffle them unnecessarily."""

import re

import pytest

from notchwork.features.tfidf import count_terms
from notchwork.news.sentiment import lexicon_scores
from notchwork.plans.catalog import JOBS
from notchwork.sources.tables import Tables
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    "name",
    [
        "approx_news_coverage",
        "calibrate_latest_ratings",
        "calibration_backtest",
        "combine_company_data",
        "industry_topic_sentiment",
        "point_in_time_features",
        "sentiment_before_rating_actions",
        "unknown_company_references",
    ],
)
def test_unused_text_columns_are_pruned(spark, small_data, name):
    scans = re.findall(
        r"ReadSchema: (.*)", get_physical_plan(JOBS[name](spark, small_data))
    )
    assert scans and not any(
        re.search("text|headline|rationale", scan) for scan in scans
    )


@pytest.mark.parametrize("step", [count_terms, lexicon_scores])
def test_word_counts_do_not_shuffle_the_text_column(spark, small_data, step):
    tables = Tables(spark, small_data)
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput (.*)",
        get_physical_plan(step(tables.news_articles, tables.word_lists)),
    )
    assert len(shuffle_inputs) == 1 and "text" not in shuffle_inputs[0]


def test_response_kind_filter_is_pushed_down(spark, small_data):
    assert "EqualTo(kind,metrics)" in get_physical_plan(
        JOBS["parse_metric_responses"](spark, small_data)
    )
