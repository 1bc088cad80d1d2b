"""Data quality checks that flag filing metrics that are out of range or outliers within their peer group.

Outlier detection uses the median and median absolute deviation (MAD), which are robust to the outliers themselves
(Iglewicz and Hoaglin, 1993). Both are computed exactly.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notchwork.features.filings import FILING_KEYS
from notchwork.functions.numbers import is_finite, nan_to_null
from notchwork.operators.joins import lookup_join
from notchwork.operators.medians import compute_lower_medians
from notchwork.sources.folders import materialize
from notchwork.sources.register import companies
from notchwork.sources.schemas import METRICS

# Typical range of each metric, with inclusive bounds.
EXPECTED_RANGES = {
    "revenue": (-sys.float_info.max, sys.float_info.max),
    "debt_ratio": (0.0, 1.0),
    "current_ratio": (1.0, 3.0),
    "quick_ratio": (0.5, 2.0),
    "roa": (0.0, 0.2),
    "roe": (0.0, 0.3),
    "operating_margin": (0.0, 0.3),
    "ebitda_margin": (0.0, 0.4),
    "net_profit_margin": (0.0, 0.25),
    "asset_turnover": (0.5, 2.5),
}
# The MAD of the standard normal distribution, and the modified z-score threshold for outliers.
MODIFIED_Z_FACTOR = 0.6745
MAX_MODIFIED_Z_SCORE = 3.5

FINDING_COLUMNS = ["missing", "out_of_range", "outliers", "quarantined"]
SCREENING_COLUMNS = [*FILING_KEYS, *FINDING_COLUMNS]


def screen(filings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``FINDING_COLUMNS``: arrays of missing, out-of-range and outlier metric names, plus a quarantine flag.

    A filing is quarantined if any metric is both out of range and an outlier. Peer groups are keyed by industry and
    size, with null treated as a regular value; both are null for companies without a profile. Infinite values are
    always outliers, while finite values never are if the peer group's MAD is 0. Null and NaN values are reported
    only as missing.
    """
    enriched_df = lookup_join(
        filings,
        companies(profiles, "industry", "size").toDF("company_id", "_a", "_b"),
        "company_id",
    )
    keyed_df = materialize(
        enriched_df.withColumn("_peers", F.to_json(F.array("_a", "_b"))).drop(
            "_a", "_b"
        )
    )

    def filter_metrics(predicate: Callable[[str, Column], Column]) -> Column:
        return F.array_compact(
            F.array(
                *[
                    F.when(predicate(name, nan_to_null(F.col(name))), name)
                    for name in METRICS
                ]
            )
        )

    def is_outlier(name: str, value: Column) -> Column:
        median, mad = (F.col("_usual")[name][stat] for stat in ("median", "deviation"))
        exceeds_threshold = (mad > 0) & (
            MODIFIED_Z_FACTOR * F.abs(value - median) > MAX_MODIFIED_Z_SCORE * mad
        )
        return ~is_finite(value) | exceeds_threshold

    findings = {
        "missing": filter_metrics(lambda name, value: value.isNull()),
        "out_of_range": filter_metrics(
            lambda name, value: ~value.between(*EXPECTED_RANGES[name])
        ),
        "outliers": filter_metrics(is_outlier),
    }
    return (
        lookup_join(keyed_df, _compute_peer_stats(keyed_df), "_peers")
        .withColumns(findings)
        .withColumn("quarantined", F.arrays_overlap("out_of_range", "outliers"))
        .select(*(f"`{name}`" for name in filings.columns), *FINDING_COLUMNS)
    )


def _compute_peer_stats(df: DataFrame) -> DataFrame:
    """Return one row per peer group, with a map from each metric to its ``median`` and ``deviation`` (MAD)."""
    keys = ["_peers", "metric"]
    values = df.unpivot("_peers", METRICS, "metric", "value").where(
        is_finite(F.col("value"))
    )
    medians = materialize(compute_lower_medians(values, keys, "value", into="median"))
    abs_deviations = lookup_join(values, medians, *keys).withColumn(
        "distance", F.abs(F.col("value") - F.col("median"))
    )
    stats_df = medians.join(
        compute_lower_medians(abs_deviations, keys, "distance", into="deviation"), keys
    )
    stats_map = F.map_from_entries(
        F.collect_list(F.struct("metric", F.struct("median", "deviation")))
    )
    return stats_df.groupBy("_peers").agg(stats_map.alias("_usual"))
