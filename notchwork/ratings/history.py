"""Rating review history per company: current state, rating changes and history features.

Reviews are ordered by date, then by line number, so a late-arriving review never overrides a newer one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notchwork.functions.scale import notch_change_to_action, rating_to_notch
from notchwork.operators.groups import last_non_null
from notchwork.operators.ordered import with_previous_values

HISTORY_FEATURES = [
    "rating_updates",
    "unique_ratings",
    "rating_history_days",
    "rating_change_frequency",
]


def review_order() -> Column:
    return F.struct("date", "line_no")


def get_latest_reviews(ratings: DataFrame) -> DataFrame:
    """Return each company's latest review date and its latest non-null rating, outlook and rationale."""
    fields = ["rating", "outlook", "rationale"]
    return ratings.groupBy("company_id").agg(
        F.max("date").alias("date"),
        *[last_non_null(F.col(name), review_order()).alias(name) for name in fields],
    )


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest non-null ``rating`` for each rated company, without normalizing it."""
    non_null_ratings = ratings.where(F.col("rating").isNotNull())
    return non_null_ratings.groupBy("company_id").agg(
        F.max_by("rating", review_order()).alias("rating")
    )


def compute_history_features(
    ratings: DataFrame, same_day_frequency: float | None = math.inf
) -> DataFrame:
    """Compute the rating history length and update frequency for each reviewed company.

    ``same_day_frequency`` is the frequency used when all of a company's ratings fall on one day.
    """
    n_updates = F.col("rating_updates")
    history_days = F.col("rating_history_days")
    frequency = F.when(history_days > 0, n_updates / history_days).when(
        n_updates > 0, same_day_frequency
    )
    return (
        ratings.groupBy("company_id")
        .agg(
            F.count("rating").alias("rating_updates"),
            F.count_distinct("rating").alias("unique_ratings"),
            F.min("date").alias("first_rating_date"),
            F.max("date").alias("last_rating_date"),
        )
        .withColumn(
            "rating_history_days", F.datediff("last_rating_date", "first_rating_date")
        )
        .withColumn("rating_change_frequency", frequency)
    )


def with_previous_review(ratings: DataFrame, tie_breaker: str = "line_no") -> DataFrame:
    """Add ``previous_date``, ``previous_rating`` and ``review_type`` based on the preceding review."""
    lag_columns = {"previous": F.struct("date", "rating")}
    is_first = F.col("previous").isNull()
    return (
        with_previous_values(
            ratings, lag_columns, ["date", tie_breaker], by="company_id"
        )
        .withColumns(
            {
                "previous_date": F.col("previous.date"),
                "previous_rating": F.col("previous.rating"),
                "review_type": F.when(is_first, "Regular Review").otherwise(
                    "Rating Action"
                ),
            }
        )
        .drop("previous")
    )


def label_actions(ratings: DataFrame) -> DataFrame:
    """Add the previous review's columns, ``notch_change`` and ``action`` to each review.

    The change is null and the action is ``none`` unless both ratings are on the rating scale.
    """
    return (
        with_previous_review(ratings)
        .withColumn(
            "notch_change",
            rating_to_notch(F.col("rating"))
            - rating_to_notch(F.col("previous_rating")),
        )
        .withColumn("action", notch_change_to_action(F.col("notch_change")))
    )
