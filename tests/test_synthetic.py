"""Tests for synthetic filings and rating histories: invariants, sampling distributions and determinism."""

import json
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from notchwork.functions.scale import RATING_SCALE
from notchwork.plans.drafts import generate_quarterly_filings, generate_rating_histories
from notchwork.sources import drafts, synthetic
from notchwork.sources.folders import VersionedFolder
from notchwork.sources.synthetic import FALLBACK_RANGES, OUTLOOKS
from notchwork.sources.tables import Tables
from tests.support import day, with_row_numbers, collect_dicts, write_tables

TODAY = day("2024-06-30")


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    """Mock metrics and rating responses, both valid and invalid. One would abort the process if evaluated as code."""
    responses = [
        (
            "metrics",
            json.dumps({"revenue": 200, "debt_ratio": 0.5, "operating_margin": 0.1}),
        ),
        ("metrics", "__import__('os').abort()"),
        (
            "rating",
            json.dumps({"rating": "AAA", "outlook": "odd", "rationale": "Sound"}),
        ),
        (
            "rating",
            json.dumps({"rating": "B-", "outlook": "odd", "rationale": "Sound"}),
        ),
        ("rating", None),
    ]
    rows = [
        {"kind": kind, "company_id": "C1", "date": TODAY, "response": response}
        for kind, response in responses * 600
    ]
    return write_tables(
        tmp_path_factory.mktemp("replies"),
        record_responses=with_row_numbers(rows, "response_id"),
    )


def assert_matches_distribution(probabilities: dict, samples: list) -> None:
    counts = Counter(samples)
    assert counts.keys() == probabilities.keys()
    assert all(
        abs(counts[value] - len(samples) * p) <= 3 * len(samples) ** 0.5
        for value, p in probabilities.items()
    )


def assert_uniform(values, low, high) -> None:
    assert_matches_distribution(
        dict.fromkeys(range(4), 0.25),
        [4 * (value - low) // (high - low) for value in values],
    )


def test_filings_vary_around_draft_or_fall_back_to_random_values(spark, data, tmp_path):
    rows = collect_dicts(generate_quarterly_filings(spark, data, str(tmp_path)))
    assert (
        len({(row["response_id"], row["quarters_back"]) for row in rows})
        == len(rows)
        == 1200 * 8
    )
    assert all(
        row["date"] == TODAY - timedelta(90 * row["quarters_back"]) for row in rows
    )
    perturbed, fallback = (
        [row for row in rows if row["ok"] == ok] for ok in (True, False)
    )
    assert_uniform([row["revenue"] for row in perturbed], 190, 210)
    for row in perturbed:
        assert row["roa"] is None and row["debt_to_equity"] == row["debt_ratio"] / (
            1 - row["debt_ratio"]
        )
        assert (
            row["interest_coverage_ratio"]
            == row["operating_margin"] / row["debt_ratio"]
        )
    for name, (low, high) in FALLBACK_RANGES.items():
        assert_uniform([row[name] for row in fallback], low, high)
    correlations = np.corrcoef(
        [[row[name] for row in fallback] for name in FALLBACK_RANGES]
    )
    assert np.abs(correlations - np.eye(12)).max() < 0.06
    written_df = Tables(
        spark, VersionedFolder(spark, str(tmp_path)).latest()
    ).financial_metrics
    assert sorted(row["revenue"] for row in collect_dicts(written_df)) == sorted(
        row["revenue"] for row in rows
    )


def test_histories_stay_within_one_notch_of_draft_or_fall_back_to_random_values(
    spark, data, tmp_path
):
    rows = collect_dicts(generate_rating_histories(spark, data, str(tmp_path)))
    assert_matches_distribution(
        dict.fromkeys([2, 3, 4], 1 / 3), [len(row["reviews"]) for row in rows]
    )
    perturbed, fallback = (
        [review for row in rows if row["ok"] == ok for review in row["reviews"]]
        for ok in (True, False)
    )
    assert_matches_distribution(
        {"AAA": 1 / 3, "AA+": 1 / 6, "B": 1 / 6, "B-": 1 / 3},
        [review["rating"] for review in perturbed],
    )
    assert_matches_distribution(
        {"odd": 0.7, **dict.fromkeys(OUTLOOKS, 0.075)},
        [review["outlook"] for review in perturbed],
    )
    assert_uniform([(TODAY - review["date"]).days for review in perturbed], 1, 731)
    for reviews in (row["reviews"] for row in rows if row["ok"]):
        assert list(reviews[0].values())[3:] == ["Sound", None, "Regular Review"]
        for previous, current in zip(reviews, reviews[1:]):
            change = RATING_SCALE.index(current["rating"]) - RATING_SCALE.index(
                previous["rating"]
            )
            rationale = (
                synthetic.ACTION_RATIONALE % ("upgrade" if change < 0 else "downgrade")
                if change
                else "Sound"
            )
            assert list(current.values())[3:] == [
                rationale,
                previous["rating"],
                "Rating Action",
            ]
            assert previous["date"] <= current["date"]
    assert_matches_distribution(
        dict.fromkeys(RATING_SCALE[:16], 1 / 16),
        [review["rating"] for review in fallback],
    )
    assert_matches_distribution(
        dict.fromkeys(OUTLOOKS, 1 / 4), [review["outlook"] for review in fallback]
    )
    constant_fields = {
        (review["date"], *list(review.values())[3:]) for review in fallback
    }
    assert constant_fields == {(TODAY, "Regular rating review", None, "Regular Review")}
    assert Tables(
        spark, VersionedFolder(spark, str(tmp_path)).latest()
    ).credit_ratings.count() == len(perturbed) + len(fallback)


@pytest.mark.parametrize(
    ("parse", "grow"),
    [
        (drafts.parse_metrics, synthetic.quarterly_filings),
        (drafts.parse_ratings, synthetic.rating_histories),
    ],
)
def test_generated_rows_depend_only_on_draft_and_seed(spark, data, parse, grow):
    parsed_df = parse(Tables(spark, data).record_responses)
    subset_filter = "response_id BETWEEN 100 AND 120"
    expected = sorted(
        row for row in grow(parsed_df, 42).collect() if 100 <= row.response_id <= 120
    )
    assert (
        sorted(grow(parsed_df.where(subset_filter).repartition(3), 42).collect())
        == expected
    )
    assert sorted(grow(parsed_df.where(subset_filter), 43).collect()) != expected
