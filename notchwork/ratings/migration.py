"""Rating migration matrices and Markov chain projections of the rating distribution."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notchwork.functions.scale import RATING_SCALE, is_valid_rating
from notchwork.operators.groups import share_of_group
from notchwork.operators.timeline import DAY_KEYS, company_date_window
from notchwork.sources.folders import create_local_df


def build_migration_matrix(ratings: DataFrame) -> DataFrame:
    """Compute the transition count and probability for each observed pair of consecutive ratings.

    Reviews are first deduplicated to the last valid rating per company and day.
    """
    transitions = (
        ratings.where(is_valid_rating(F.col("rating")))
        .groupBy(*DAY_KEYS)
        .agg(F.max_by("rating", "line_no").alias("to_rating"))
        .withColumn("from_rating", F.lag("to_rating").over(company_date_window()))
        .where(F.col("from_rating").isNotNull())
    )
    counts = transitions.groupBy("from_rating", "to_rating").agg(
        F.count("*").alias("n_moves")
    )
    return counts.withColumn("probability", share_of_group("n_moves", "from_rating"))


def project_ratings(
    portfolio: DataFrame, matrix: DataFrame, n_steps: int = 8
) -> DataFrame:
    """Project the expected number of companies per industry and rating after 0 to ``n_steps`` reviews.

    ``portfolio`` has one row per company with its ``industry`` and a valid ``rating``. A rating
    with no observed outgoing transitions is treated as an absorbing state.
    """
    initial_counts = portfolio.groupBy(
        "industry", F.col("rating").alias("start")
    ).count()
    return (
        initial_counts.join(
            F.broadcast(_compute_matrix_powers(matrix, n_steps)), "start"
        )
        .groupBy("industry", "step", "rating")
        .agg(F.sum(F.col("count") * F.col("probability")).alias("expected_companies"))
    )


def _compute_matrix_powers(matrix: DataFrame, n_steps: int) -> DataFrame:
    """Return the transition probabilities after 0 to ``n_steps`` steps, as 22 x 22 rows per step."""
    transition_matrix = np.zeros((len(RATING_SCALE), len(RATING_SCALE)))
    for start, end, probability in matrix.select(
        "from_rating", "to_rating", "probability"
    ).collect():
        transition_matrix[RATING_SCALE.index(start), RATING_SCALE.index(end)] = (
            probability
        )
    transition_matrix += np.diag(~transition_matrix.any(axis=1))
    rows = [
        (RATING_SCALE[start], step, RATING_SCALE[end], probability)
        for step in range(n_steps + 1)
        for (start, end), probability in np.ndenumerate(
            np.linalg.matrix_power(transition_matrix, step)
        )
    ]
    return create_local_df(
        matrix.sparkSession,
        rows,
        "start string, step int, rating string, probability double",
    )
