"""Industry and monthly adjustments estimated from past forecast errors."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from notchwork.functions.numbers import sparse_to_dense
from notchwork.functions.scale import rating_to_notch
from notchwork.operators import timeline
from notchwork.operators.groups import last_non_null
from notchwork.operators.joins import lookup_join
from notchwork.operators.timeline import DAY_KEYS
from notchwork.sources.folders import create_local_df, materialize
from notchwork.sources.register import companies


def compute_forecast_errors(
    forecasts: DataFrame, profiles: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return ``industry``, ``month`` and ``error`` (actual minus predicted notch) for each valid forecast.

    The actual rating is the latest one as of the forecast date.
    """
    actual_ratings = timeline.aggregate_as_of_dates(
        asked=forecasts,
        events=[ratings.select(*DAY_KEYS, "line_no", "rating")],
        per_day={"rating": last_non_null(F.col("rating"), F.col("line_no"))},
        over_days={
            "rating": F.last("rating", ignorenulls=True).over(
                timeline.cumulative_window()
            )
        },
    ).join(companies(profiles, "industry"), "company_id")
    errors = lookup_join(forecasts, actual_ratings, *DAY_KEYS, how="inner").select(
        "industry",
        F.format_string("%04d-%02d", F.year("date"), F.month("date")).alias("month"),
        (
            rating_to_notch(F.col("rating"))
            - rating_to_notch(F.col("predicted_rating"))
        ).alias("error"),
    )
    return errors.dropna()


def fit_factors(errors: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit the ridge regression ``error = industry factor + month factor`` in closed form.

    Given the month factors, an industry's factor is its regularized mean residual. Substituting it
    leaves a linear system with one equation per calendar month. Spark aggregates the coefficients
    over any number of industries, and only this small system is collected to the driver.
    """
    if penalty <= 0:
        raise ValueError("The penalty must be positive, or the factors are not unique")
    spark = errors.sparkSession
    error_totals = materialize(
        errors.groupBy("industry", "month").agg(
            F.count("*").alias("n"), F.sum("error").alias("error")
        )
    )
    month_factors = create_local_df(
        spark,
        _solve_month_factors(error_totals, penalty),
        "month string, n bigint, factor double",
    )
    residual_sum = F.sum(F.col("error") - F.col("n") * F.col("factor"))
    industry_factors = (
        error_totals.join(F.broadcast(month_factors.drop("n")), "month")
        .groupBy("industry")
        .agg(F.sum("n"), residual_sum / (F.sum("n") + penalty))
    )
    factors = industry_factors.select(F.lit("industry"), "*").union(
        month_factors.select(F.lit("month"), "*")
    )
    return factors.toDF("kind", "name", "n_forecasts", "factor")


def _solve_month_factors(
    error_totals: DataFrame, penalty: float
) -> list[tuple[str, int, float]]:
    """Solve for the month factors and return ``(month, forecast count, factor)`` tuples."""
    months = sorted(
        row.month for row in error_totals.select("month").distinct().collect()
    )
    if not months:
        return []
    industry_window = Window.partitionBy("industry")
    month_index = F.array_position(F.lit(months), F.col("month")).cast("int") - 1
    with_industry_stats = error_totals.withColumns(
        {
            "profile": F.sort_array(
                F.collect_list(F.struct(month_index.alias("index"), "n")).over(
                    industry_window
                )
            ),
            "weight": F.col("n") / (F.sum("n").over(industry_window) + penalty),
            "industry_error": F.sum("error").over(industry_window),
        }
    )
    dense_counts = sparse_to_dense(
        F.col("profile.index"), F.col("profile.n").cast("array<double>"), len(months)
    )
    equations = sorted(
        with_industry_stats.groupBy("month")
        .agg(
            F.sum("n").alias("n"),
            Summarizer.sum(array_to_vector(dense_counts), F.col("weight")).alias(
                "coupling"
            ),
            F.sum(F.col("error") - F.col("weight") * F.col("industry_error")).alias(
                "target"
            ),
        )
        .collect()
    )
    forecast_counts = [row.n for row in equations]
    coefficients = np.diag(np.add(forecast_counts, penalty)) - np.array(
        [row.coupling.toArray() for row in equations]
    )
    return list(
        zip(
            months,
            forecast_counts,
            np.linalg.solve(coefficients, [row.target for row in equations]),
        )
    )
