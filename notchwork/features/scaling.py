"""Mean imputation and standardization of numeric columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notchwork.functions.numbers import finite_or_null
from notchwork.sources.folders import read_json, write_json

# Squaring values above this magnitude may overflow. Such columns are divided by the threshold before
# fitting, which is lossless because it is a power of two.
_HUGE_VALUE_THRESHOLD = 2.0**400


@dataclass(frozen=True)
class Scaler:
    """Per-column mean and population standard deviation after imputation; None for columns with no finite values."""

    means: dict[str, float | None]
    deviations: dict[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Fit in one pass, since mean imputation changes neither the mean nor the sum of squared deviations."""
        agg_exprs = [
            F.struct(
                F.count(name), F.avg(name), F.var_pop(name), F.min(name), F.max(name)
            ).alias(name)
            for name in columns
        ]
        finite_df = df.select(
            [finite_or_null(F.col(name)).alias(name) for name in columns]
        )
        n_rows, *column_stats = finite_df.agg(F.count("*"), *agg_exprs).first()

        means, stddevs = {}, {}
        for name, (n_finite, mean, variance, min_value, max_value) in zip(
            columns, column_stats
        ):
            if n_finite == 0:
                means[name], stddevs[name] = None, None
            elif min_value == max_value:
                # Constant column: use the exact value so rounding error in the mean isn't scaled up to 1.
                means[name], stddevs[name] = min_value, 0.0
            elif max(-min_value, max_value) > _HUGE_VALUE_THRESHOLD:
                rescaled = cls.fit(
                    finite_df.withColumn(name, F.col(name) / _HUGE_VALUE_THRESHOLD),
                    [name],
                )
                means[name], stddevs[name] = (
                    rescaled.means[name] * _HUGE_VALUE_THRESHOLD,
                    rescaled.deviations[name] * _HUGE_VALUE_THRESHOLD,
                )
            else:
                means[name], stddevs[name] = mean, math.sqrt(
                    variance * (n_finite / n_rows)
                )
        return cls(means, stddevs)

    def rounded(self, digits: int = 11) -> Scaler:
        """Return a copy with rounded statistics, since the last digits depend on floating-point summation order."""

        def round_stats(stats: dict[str, float | None]) -> dict[str, float | None]:
            return {
                name: value and float(f"{value:.{digits}e}")
                for name, value in stats.items()
            }

        return Scaler(round_stats(self.means), round_stats(self.deviations))

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute null, NaN and infinite values with the fitted means."""
        return df.withColumns({name: self._filled(name) for name in self.means})

    def standardize(self, df: DataFrame) -> DataFrame:
        """Impute missing values, subtract the mean and divide by the standard deviation (or by 1 if it is 0)."""
        return df.withColumns(
            {
                name: (self._filled(name) - mean) / (self.deviations[name] or 1.0)
                for name, mean in self.means.items()
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(spark, f"{path}/scaler.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scaler:
        return cls(**read_json(spark, f"{path}/scaler.json"))

    def _filled(self, name: str) -> Column:
        return F.coalesce(finite_or_null(F.col(name)), F.lit(self.means[name]))
