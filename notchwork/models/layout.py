"""The input columns of a model and their order in the feature vector."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from notchwork.features.tfidf import text_feature_name

# Trees only compare values, so infinities can be clamped to a large finite magnitude. Missing values get a
# sentinel below that range, which lets a single split isolate them.
MAX_FEATURE_VALUE = 1e30
MISSING_SENTINEL = -2 * MAX_FEATURE_VALUE


@dataclass(frozen=True)
class FeatureLayout:
    """Numeric columns first, then ``n_terms`` weights from ``text_indexes`` and ``text_weights``."""

    numeric: list[str]
    n_terms: int = 0

    @property
    def names(self) -> list[str]:
        return [*self.numeric, *map(text_feature_name, range(self.n_terms))]

    @property
    def size(self) -> int:
        return len(self.numeric) + self.n_terms

    def features(self) -> Column:
        """Build a sparse feature vector of sorted ``indexes`` and finite ``values``. Omitted features are 0."""

        def build_finite_expr(name: str) -> str:
            value = f"double(`{name}`)"
            clamped = (
                f"least(greatest({value}, {-MAX_FEATURE_VALUE}D), {MAX_FEATURE_VALUE}D)"
            )
            return (
                f"if({value} IS NULL OR isnan({value}), {MISSING_SENTINEL}D, {clamped})"
            )

        n_numeric = len(self.numeric)
        indexes = F.lit(list(range(n_numeric))).cast("array<int>")
        # Per-column expressions use codegen, whereas a higher-order function over the array would be interpreted.
        values = F.expr(
            f"array({', '.join(map(build_finite_expr, self.numeric))})"
        ).cast("array<double>")
        if self.n_terms:
            shifted_indexes = (
                F.transform("text_indexes", lambda index: index + n_numeric)
                if n_numeric
                else "text_indexes"
            )
            indexes = F.concat(indexes, shifted_indexes)
            values = F.concat(values, "text_weights")
        return F.named_struct(F.lit("indexes"), indexes, F.lit("values"), values)
