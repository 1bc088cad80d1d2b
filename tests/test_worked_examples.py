"""Tests that compare job output with hand-calculated results for three synthetic companies."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from notchwork.plans.catalog import JOBS
from tests.support import close, day, with_row_numbers, write_tables

NEGATIVE = [math.log(2), 0, 0]
POSITIVE = [0, 0, math.log(8)]


def table(columns: str, *rows: tuple) -> list[dict]:
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return [
        row | {name: day(row[name]) for name in ("date", "as_of") if name in row}
        for row in records
    ]


TABLES = {
    "company_profiles": with_row_numbers(
        table(
            "company_id industry size",
            ("C1", "retail", "small"),
            ("C2", "retail", "large"),
            ("C3", "energy", "medium"),
            ("C1", "energy", "large"),
        )
    ),
    "credit_ratings": with_row_numbers(
        table(
            "company_id date rating outlook rationale",
            ("C1", "2024-01-01", "A", "stable", "first"),
            ("C1", "2024-04-01", "BBB", None, None),
            ("C1", "2024-04-01", "BBB+", "negative", None),
            ("C2", "2024-06-01", "A", "watch", None),
            ("C2", "2024-07-01", None, None, "withdrawn"),
            ("C2", "2024-01-01", "A", "stable", None),
            ("C3", "2024-02-01", "C", None, None),
        )
    ),
    # March 30 is the last date whose 90-day lookback window includes January 1.
    "financial_metrics": with_row_numbers(
        table(
            "company_id date debt_ratio operating_margin",
            ("C1", "2024-03-30", 0.1, 0.1),
            ("C1", "2024-03-31", 0.1, 0.1),
            ("C1", "2024-04-01", 0.5, 0.2),
            ("C1", "2024-04-01", 0.9, 0.9),
            ("C2", "2023-12-31", 0.0, 0.1),
        )
    ),
    "news_articles": table(
        "article_id company_id date text",
        ("N1", "C1", "2024-01-01", "loss"),
        *[("N2", "C1", "2024-02-10", None)] * 2,
        ("N3", "C1", "2024-04-01", ""),
        ("N4", "C2", "2024-01-20", "gain"),
    ),
    "sentiment_logits": table(
        "article_id logits", *zip(["N1", "N2", "N3", "N4"], [NEGATIVE, POSITIVE] * 2)
    ),
    "topic_responses": table(
        "response_id article_id response",
        (1, "N1", "PRIMARY: 1\nCONFIDENCE: 0.8\nKEYWORDS: Debt, debt, bid"),
        (2, "N2", "PRIMARY: 1\nCONFIDENCE: 0.6\nKEYWORDS: debt"),
        (3, "N3", None),
        (4, "N4", "PRIMARY: 1\nCONFIDENCE: 1\nKEYWORDS: cash"),
    ),
    "rating_forecasts": table(
        "forecast_id company_id date model_name predicted_rating",
        (1, "C1", "2024-01-15", "m1", "BBB+"),
        (2, "C1", "2024-05-01", "m1", "A"),
        (3, "C2", "2024-05-01", "m2", "A"),
        (4, "C3", "2024-05-01", "m2", "C"),
        (5, "C2", "2024-05-01", "m2", "NR"),
    ),
    "industry_adjustments": table(
        "line_no industry adjustment_factor", (1, "retail", -0.5)
    ),
    "market_conditions": table(
        "as_of economic_growth", ("2024-02-01", -2.5), ("2024-03-01", 2.5)
    ),
    "record_responses": table(
        "response_id kind company_id date response",
        (
            1,
            "article",
            "C1",
            "2024-01-01",
            "HEADLINE: Up\nARTICLE: One.\n\nTwo more.\nAUTHOR: Kim",
        ),
    ),
}

EXPECTED = {
    "latest_rating": (
        "company_id date rating outlook rationale",
        ("C1", "2024-04-01", "BBB+", "negative", "first"),
        ("C2", "2024-07-01", "A", "watch", "withdrawn"),
        ("C3", "2024-02-01", "C", None, None),
    ),
    "latest_company_metrics": (
        "company_id industry size metric_line interest_coverage_ratio",
        ("C1", "retail", "small", 3, 0.4),
        ("C2", "retail", "large", 5, 10.0),
    ),
    "point_in_time_features": (
        "line_no rating rating_age_days n_articles avg_sentiment",
        (1, "A", 89, 2, 0.0),
        (2, "A", 90, 1, 1.0),
        (3, "BBB+", 0, 2, 0.0),
        (4, "BBB+", 0, 2, 0.0),
        (5, None, None, 0, None),
    ),
    "sentiment_before_rating_actions": (
        "line_no previous_date action notch_change n_articles avg_sentiment negative_ratio",
        (2, "2024-01-01", "downgrade", 3, 2, 0.0, 0.5),
        (3, "2024-04-01", "upgrade", -1, 0, None, None),
    ),
    "rating_migration_matrix": (
        "from_rating to_rating n_moves probability",
        ("A", "A", 1, 0.5),
        ("A", "BBB+", 1, 0.5),
    ),
    "forecast_accuracy": (
        "model_name n_forecasts n_judged n_correct accuracy mean_notch_error",
        ("m1", 2, 2, 1, 0.5, 1.0),
        ("m2", 3, 2, 2, 1.0, 0.0),
    ),
    "forecast_confusion_matrix": (
        "actual_rating predicted_rating n_forecasts share",
        ("A", "A", 1, 1.0),
        ("BBB+", "A", 1, 0.5),
        ("BBB+", "BBB+", 1, 0.5),
        ("C", "C", 1, 1.0),
    ),
    "forecast_classification_report": (
        "label precision recall f1 support",
        ("A", 0.5, 1.0, 2 / 3, 1),
        ("BBB+", 1.0, 0.5, 2 / 3, 2),
        ("C", 1.0, 1.0, 1.0, 1),
        ("accuracy", 0.75, 0.75, 0.75, 4),
        ("macro avg", 5 / 6, 5 / 6, 7 / 9, 4),
        ("weighted avg", 0.875, 0.75, 0.75, 4),
    ),
    "calibration_backtest": (
        "forecast_id total calibrated_rating actual_rating error_before error_after",
        (1, -0.5, "A-", "A", 2, 1),
        (2, 1 / 6, "A", "BBB+", -2, -2),
        (3, 1.5, "A-", "A", 0, 1),
        (4, 2.0, "D", "C", 0, 1),
        (5, 1.5, "NR", "A", None, None),
    ),
    "calibration_impact": (
        "industry_name n_forecasts n_better n_same n_worse n_clamped mean_shift",
        ("energy", 1, 0, 0, 1, 1, 1.0),
        ("retail", 3, 0, 2, 1, 0, 1 / 3),
    ),
    "market_scenario_ratings": (
        "as_of calibrated_rating n_companies share",
        *(("2024-02-01", rating, 1, 1 / 3) for rating in ("A", "A+", "C")),
        *(("2024-03-01", rating, 1, 1 / 3) for rating in ("A-", "BBB+", "D")),
    ),
    "company_sentiment_features": (
        "company_id n_articles avg_sentiment sentiment_std positive_ratio negative_ratio avg_confidence",
        ("C1", 3, -1 / 3, math.sqrt(8) / 3, 1 / 3, 2 / 3, 0.6),
        ("C2", 1, 1.0, 0.0, 1.0, 0.0, 0.8),
    ),
    "company_topic_mix": (
        "company_id primary_topic n_articles share avg_confidence",
        ("C1", "earnings", 2, 2 / 3, 0.7),
        ("C1", "others", 1, 1 / 3, 0.0),
        ("C2", "earnings", 1, 1.0, 1.0),
    ),
    "topic_top_keywords": (
        "rank keyword n_articles",
        (1, "debt", 2),
        (2, "bid", 1),
        (3, "cash", 1),
    ),
    "industry_topic_sentiment": (
        "industry month primary_topic n_articles n_companies n_scored avg_sentiment",
        ("retail", "2024-01-01", "earnings", 2, 2, 2, 0.0),
        ("retail", "2024-02-01", "earnings", 1, 1, 1, 1.0),
        ("retail", "2024-04-01", "others", 1, 1, 1, -1.0),
    ),
    "industry_top_terms": (
        "industry rank term mean_weight n_companies",
        ("energy", 1, "nan", 1.0, 1),
        ("retail", 1, "gain", 0.5, 1),
        ("retail", 2, "loss", 0.5, 1),
    ),
    "parse_full_article_responses": (
        "headline text author word_count",
        ("Up", "One.\n\nTwo more.", "Kim", 3),
    ),
}


@pytest.fixture(scope="module")
def book(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("book"), **TABLES)


@pytest.fixture(scope="module")
def results(spark, book):
    def run_job(name):
        rows = JOBS[name](spark, book).select(EXPECTED[name][0].split()).collect()
        return sorted(
            [str(value) if isinstance(value, date) else value for value in row]
            for row in rows
        )

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_job, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_hand_calculated_result(results, name):
    actual = results[name].result()
    assert close(actual, list(map(list, EXPECTED[name][1:]))), actual


def test_half_of_a_rated_companies_migrate_at_each_step(spark, book):
    outlook_df = JOBS["rating_migration_outlook"](spark, book).where(
        "expected_companies > 0 AND step IN (0, 3)"
    )
    assert sorted(
        outlook_df.select("step", "industry", "rating", "expected_companies").collect()
    ) == [
        (0, "energy", "C", 1),
        (0, "retail", "A", 1),
        (0, "retail", "BBB+", 1),
        (3, "energy", "C", 1),
        (3, "retail", "A", 0.125),
        (3, "retail", "BBB+", 1.875),
    ]


def test_pagination_starts_new_page_when_page_size_is_exceeded(spark, book):
    pages_df = JOBS["company_news_pages"](spark, book, page_size=2).select(
        "company_id", "page", "article_ids", "texts"
    )
    assert sorted(pages_df.collect()) == [
        ("C1", 1, ["N1", "N2"], ["loss", None]),
        ("C1", 2, ["N3"], [""]),
        ("C2", 1, ["N4"], ["gain"]),
    ]
