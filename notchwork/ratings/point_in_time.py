"""Point-in-time rating and news sentiment features, free of look-ahead bias.

``articles`` has one row per scored article with its ``company_id``, ``date`` and ``tone``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notchwork.operators import timeline
from notchwork.operators.joins import lookup_join
from notchwork.operators.timeline import DAY_KEYS
from notchwork.ratings.history import label_actions


def _daily_sentiment_aggregates() -> dict[str, Column]:
    return {
        "n_articles": F.count("tone"),
        "tone_sum": F.sum("tone"),
        "n_negative": F.count_if(F.col("tone") < 0),
    }


def with_point_in_time_features(
    df: DataFrame, ratings: DataFrame, articles: DataFrame, news_days: int | None = 90
) -> DataFrame:
    """Add features for each row's company as of the row's date (inclusive).

    Adds ``rating`` and ``rating_age_days``, plus ``n_articles`` and ``avg_sentiment`` over the trailing
    ``news_days`` days, or over all news to date if ``news_days`` is None.
    """
    # Taking the max of a struct needs a sort. Aggregate reviews separately to avoid sorting the much larger inputs.
    last_review = F.max(F.struct("date", "line_no", "rating")).alias("review")
    daily_reviews = (
        ratings.where(F.col("rating").isNotNull()).groupBy(*DAY_KEYS).agg(last_review)
    )
    news_window = (
        timeline.cumulative_window()
        if news_days is None
        else timeline.trailing_window(news_days)
    )
    features = timeline.aggregate_as_of_dates(
        asked=df,
        events=[articles.select(*DAY_KEYS, "tone")],
        per_day=_daily_sentiment_aggregates(),
        daily=[daily_reviews],
        over_days={
            "review": F.last("review", ignorenulls=True).over(
                timeline.cumulative_window()
            ),
            "n_articles": F.sum("n_articles").over(news_window),
            "tone_sum": F.sum("tone_sum").over(news_window),
        },
    ).select(
        *DAY_KEYS,
        "review.rating",
        F.datediff("date", "review.date").alias("rating_age_days"),
        "n_articles",
        F.try_divide("tone_sum", "n_articles").alias("avg_sentiment"),
    )
    return lookup_join(df, features, *DAY_KEYS)


def compute_sentiment_before_actions(
    ratings: DataFrame, articles: DataFrame
) -> DataFrame:
    """Return each upgrade and downgrade with the news sentiment since the previous review.

    The period includes the previous review date and excludes the action date. Its metrics are
    computed from the difference between the running totals on the two review dates.
    """
    aggregates = _daily_sentiment_aggregates()
    running_totals = timeline.aggregate_as_of_dates(
        asked=ratings,
        events=[articles.select(*DAY_KEYS, "tone")],
        per_day=aggregates,
        over_days={
            name: F.zeroifnull(F.sum(name).over(timeline.prior_days_window()))
            for name in aggregates
        },
    )
    period_totals = running_totals.withColumns(
        {
            name: F.col(name) - F.lag(name).over(timeline.company_date_window())
            for name in aggregates
        }
    )
    actions = label_actions(ratings).where(F.col("action") != "none")
    n_articles = F.when(
        F.col("previous_date") < F.col("date"), F.col("n_articles")
    ).otherwise(0)
    return lookup_join(actions, period_totals, *DAY_KEYS).select(
        "line_no",
        "company_id",
        "previous_date",
        "date",
        "action",
        "notch_change",
        n_articles.alias("n_articles"),
        F.try_divide("tone_sum", n_articles).alias("avg_sentiment"),
        F.try_divide("n_negative", n_articles).alias("negative_ratio"),
    )
