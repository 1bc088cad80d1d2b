"""Tests for the backtest steps that turn dated filings into model features, using synthetic data."""

import math
from datetime import date

from notchwork.models.layout import MAX_FEATURE_VALUE, MISSING_SENTINEL, FeatureLayout
from notchwork.ratings.point_in_time import with_point_in_time_features
from notchwork.sources.folders import create_local_df


def capture_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_uses_latest_review_per_day_and_sort_aggregates_only_reviews(spark, capsys):
    days = [date(2024, 1, 1), date(2024, 1, 2), date(2024, 3, 31), date(2024, 4, 1)]
    filings_df = create_local_df(
        spark, [("a", day) for day in days], "company_id string, date date"
    )
    reviews = [
        ("a", days[1], 1, "B"),
        ("a", days[1], 2, "A"),
        ("a", days[2], 3, None),
        ("a", None, 4, "D"),
    ]
    features_df = with_point_in_time_features(
        filings_df,
        create_local_df(
            spark, reviews, "company_id string, date date, line_no long, rating string"
        ),
        create_local_df(
            spark,
            [("a", days[1], 1), ("a", days[2], 0)],
            "company_id string, date date, tone int",
        ),
    )
    assert not [
        line
        for line in capture_plan(features_df, capsys).splitlines()
        if "SortAggregate" in line and "tone" in line
    ]
    expected = [
        (None, None, 0, None),
        ("A", 0, 1, 1.0),
        ("A", 89, 2, 0.5),
        ("A", 90, 1, 0.0),
    ]
    assert [row[2:] for row in sorted(features_df.collect())] == expected


def test_features_are_imputed_and_clipped_without_higher_order_functions(spark, capsys):
    rows = [(value,) for value in (None, math.nan, math.inf, -math.inf, 1e300, 0.25)]
    features_df = spark.createDataFrame(rows, "`net margin` double").select(
        FeatureLayout(["net margin"]).features()
    )
    assert "lambdafunction" not in capture_plan(features_df, capsys)
    assert [vector["values"][0] for (vector,) in features_df.collect()] == [
        MISSING_SENTINEL,
        MISSING_SENTINEL,
        MAX_FEATURE_VALUE,
        -MAX_FEATURE_VALUE,
        MAX_FEATURE_VALUE,
        0.25,
    ]
