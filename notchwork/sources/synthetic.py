"""Generate synthetic histories from draft metrics and ratings, for testing models when real data is scarce.

Each random value is a hash of the seed, the draft id and a salt. A draft's output is therefore deterministic,
regardless of other drafts, partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notchwork.functions import ratios
from notchwork.functions.scale import (
    notch_change_to_action,
    rating_to_notch,
    notch_to_rating,
)
from notchwork.sources.drafts import DEFAULT_RATIONALE, DRAFT_RATINGS
from notchwork.sources.schemas import METRICS

N_QUARTERS = 8
DAYS_PER_QUARTER = 90
# Multiplicative noise applied to each draft metric per quarter.
NOISE_FACTOR_RANGE = (0.95, 1.05)
# Ranges from which all metrics are sampled when a draft is invalid.
FALLBACK_RANGES = {
    "revenue": (100, 1000),
    "debt_ratio": (0.2, 0.6),
    "current_ratio": (1.2, 2.5),
    "quick_ratio": (0.8, 1.8),
    "roa": (0.05, 0.15),
    "roe": (0.1, 0.25),
    "operating_margin": (0.08, 0.2),
    "ebitda_margin": (0.1, 0.3),
    "net_profit_margin": (0.05, 0.15),
    "asset_turnover": (0.8, 2),
    "interest_coverage_ratio": (2, 5),
    "debt_to_equity": (0.3, 1.5),
}
GENERATED_METRICS = list(FALLBACK_RANGES)

# Inclusive bounds on the number of reviews per history and on how many days they precede the draft date.
REVIEW_COUNT_RANGE = (2, 4)
DAYS_BACK_RANGE = (1, 730)
OUTLOOKS = ["stable", "positive", "negative", "watch"]
DRAFT_OUTLOOK_PROBABILITY = 0.7
ACTION_RATIONALE = (
    "Rating %s reflects changes in financial metrics and market conditions"
)


@dataclass(frozen=True)
class _RowSampler:
    """Deterministic sampler for the ``nth`` row generated from a draft. Each salt gives an independent sample."""

    seed: int
    nth: Column

    def between(self, salt: str, low: float, high: float) -> Column:
        bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(f"{self.seed} {salt}"), "response_id", self.nth), 11
        )
        return low + (high - low) * (bits / 2.0**53)

    def whole(self, salt: str, low: int, high: int) -> Column:
        return F.floor(self.between(salt, 0, high - low + 1)).cast("int") + low

    def one_of(self, salt: str, choices: Sequence[str]) -> Column:
        return F.lit(list(choices))[self.whole(salt, 0, len(choices) - 1)]


def quarterly_filings(drafts: DataFrame, seed: int) -> DataFrame:
    """Generate two years of quarterly filings from each parsed metrics draft, ending on the draft date."""
    sampler = _RowSampler(seed, F.col("quarters_back"))
    is_valid = F.col("ok")
    operating_margin = F.col("operating_margin")
    debt_ratio = F.col("debt_ratio")

    def with_random_fallback(metrics: dict[str, Column]) -> dict[str, Column]:
        return {
            name: F.when(is_valid, value).otherwise(
                sampler.between(name, *FALLBACK_RANGES[name])
            )
            for name, value in metrics.items()
        }

    derived_metrics = {
        "interest_coverage_ratio": ratios.floored_interest_coverage(
            operating_margin, debt_ratio
        ),
        "debt_to_equity": ratios.debt_to_equity(debt_ratio),
    }
    return (
        drafts.withColumn(
            "quarters_back", F.explode(F.sequence(F.lit(0), F.lit(N_QUARTERS - 1)))
        )
        .withColumn(
            "date", F.date_sub("date", DAYS_PER_QUARTER * F.col("quarters_back"))
        )
        .withColumns(
            with_random_fallback(
                {
                    name: F.col(name) * sampler.between(name, *NOISE_FACTOR_RANGE)
                    for name in METRICS
                }
            )
        )
        .withColumns(with_random_fallback(derived_metrics))
        .select(
            "response_id",
            "quarters_back",
            "company_id",
            "ok",
            "date",
            *GENERATED_METRICS,
        )
    )


def rating_histories(drafts: DataFrame, seed: int) -> DataFrame:
    """Generate an array of ``reviews`` within one notch of each parsed draft rating, oldest first.

    An invalid draft produces independent reviews on the draft date, with random ratings and outlooks.
    """

    def sample_near_draft(review_date: Column, index: Column) -> Column:
        sampler = _RowSampler(seed, index)
        notch = rating_to_notch(F.col("rating")) + sampler.whole("shift", -1, 1)
        use_draft_outlook = (
            sampler.between("as drafted", 0, 1) < DRAFT_OUTLOOK_PROBABILITY
        )
        return F.struct(
            review_date.alias("date"),
            F.greatest(F.lit(0), F.least(notch, F.lit(len(DRAFT_RATINGS) - 1))).alias(
                "notch"
            ),
            F.when(use_draft_outlook, F.col("outlook"))
            .otherwise(sampler.one_of("outlook", OUTLOOKS))
            .alias("outlook"),
        )

    def build_sequential_review(current: Column, index: Column) -> Column:
        previous_notch = F.get("drawn", index - 1)["notch"]
        notch_change = current["notch"] - previous_notch
        rationale = F.when(
            notch_change != 0,
            F.format_string(ACTION_RATIONALE, notch_change_to_action(notch_change)),
        )
        rating = notch_to_rating(current["notch"])
        return _build_review_struct(
            current["date"],
            rating,
            current["outlook"],
            F.coalesce(rationale, "rationale"),
            notch_to_rating(previous_notch),
        )

    def build_random_review(index: Column) -> Column:
        sampler = _RowSampler(seed, index)
        rating = sampler.one_of("rating", DRAFT_RATINGS)
        outlook = sampler.one_of("outlook", OUTLOOKS)
        return _build_review_struct(
            F.col("date"),
            rating,
            outlook,
            F.lit(DEFAULT_RATIONALE),
            F.lit(None).cast("string"),
        )

    review_indices = F.sequence(
        F.lit(1), _RowSampler(seed, F.lit(0)).whole("reviews", *REVIEW_COUNT_RANGE)
    )
    review_dates = F.transform(
        review_indices,
        lambda index: F.date_sub(
            "date", _RowSampler(seed, index).whole("days back", *DAYS_BACK_RANGE)
        ),
    )
    reviews = F.when(
        F.col("ok"), F.transform("drawn", build_sequential_review)
    ).otherwise(F.transform(review_indices, build_random_review))
    sampled_df = drafts.withColumn(
        "drawn", F.transform(F.sort_array(review_dates), sample_near_draft)
    )
    return sampled_df.select(
        "response_id", "company_id", "ok", reviews.alias("reviews")
    )


def _build_review_struct(
    review_date: Column,
    rating: Column,
    outlook: Column,
    rationale: Column,
    previous_rating: Column,
) -> Column:
    return F.struct(
        review_date.alias("date"),
        rating.alias("rating"),
        outlook.alias("outlook"),
        rationale.alias("rationale"),
        previous_rating.alias("previous_rating"),
        F.when(previous_rating.isNull(), "Regular Review")
        .otherwise("Rating Action")
        .alias("review_type"),
    )
