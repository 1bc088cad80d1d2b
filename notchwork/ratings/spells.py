"""Survival analysis of rating durations, with downgrades and upgrades as competing risks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from notchwork.functions.scale import rating_to_notch, is_valid_rating
from notchwork.operators.timeline import DAY_KEYS, company_date_window


def build_rating_spells(ratings: DataFrame) -> DataFrame:
    """Return one row per spell (period of constant ``rating``) with its start ``date``, ``days`` and ``notch_change``.

    Reviews are deduplicated to the last valid rating per company and day. A company's last spell is right-censored:
    it has a null change and runs until the latest review date in the dataset.
    """
    max_date = ratings.agg(F.max("date")).scalar()
    return (
        ratings.where(is_valid_rating(F.col("rating")))
        .groupBy(*DAY_KEYS)
        .agg(F.max_by("rating", "line_no").alias("rating"))
        .withColumn("previous", F.lag("rating").over(company_date_window()))
        .where(~F.equal_null("rating", "previous"))
        .withColumn(
            "next", F.lead(F.struct("date", "rating")).over(company_date_window())
        )
        .select(
            *DAY_KEYS,
            "rating",
            F.datediff(F.coalesce("next.date", max_date), "date").alias("days"),
            (
                rating_to_notch(F.col("next.rating")) - rating_to_notch(F.col("rating"))
            ).alias("notch_change"),
        )
    )


def estimate_change_probabilities(spells: DataFrame) -> DataFrame:
    """Estimate the survival probability and cumulative downgrade and upgrade probabilities per rating and duration.

    Uses the Aalen-Johansen estimator. A censored spell stays in the risk set for its observed duration and does not
    count as an event. Spells are pre-aggregated, so each window partition has at most one row per duration in days.
    """
    notch_change = F.col("notch_change")
    duration_window = Window.partitionBy("rating").orderBy("days")
    preceding_window = duration_window.rowsBetween(Window.unboundedPreceding, -1)
    conditional_survival = 1 - (F.col("n_downgraded") + F.col("n_upgraded")) / F.col(
        "n_at_risk"
    )
    return (
        spells.groupBy("rating", "days")
        .agg(
            F.count("*").alias("n_spells"),
            F.count_if(notch_change > 0).alias("n_downgraded"),
            F.count_if(notch_change < 0).alias("n_upgraded"),
            F.count_if(notch_change.isNull()).alias("n_open"),
        )
        .withColumn(
            "n_at_risk",
            F.sum("n_spells").over(
                Window.partitionBy("rating").orderBy(F.desc("days"))
            ),
        )
        .withColumn(
            "standing",
            F.coalesce(
                F.product(conditional_survival).over(preceding_window), F.lit(1.0)
            ),
        )
        .select(
            "rating",
            "days",
            "n_at_risk",
            "n_downgraded",
            "n_upgraded",
            "n_open",
            (F.col("standing") * conditional_survival).alias("p_unchanged"),
            *[
                F.sum(F.col("standing") * F.col(f"n_{event}") / F.col("n_at_risk"))
                .over(duration_window)
                .alias(f"p_{event}")
                for event in ("downgraded", "upgraded")
            ],
        )
    )
