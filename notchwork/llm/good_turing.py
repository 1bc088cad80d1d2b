"""Good-Turing discounts for Katz backoff, which reserve part of each low count for unseen events."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Counts above this threshold are considered reliable.
MAX_DISCOUNTED_COUNT = 5
# Discounted counts are integer multiples of 1 / FIXED_POINT_SCALE, so their sums are exact and order-independent.
FIXED_POINT_SCALE = 2**16

_FALLBACK_DISCOUNT = 0.5
_FROM_RELIABLE = 0.01


def counts_of_counts(
    counts: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    """Return the number of events with each count from 1 to ``MAX_DISCOUNTED_COUNT + 1``."""
    overflow_bin = MAX_DISCOUNTED_COUNT + 2
    return np.bincount(np.minimum(counts, overflow_bin), weights, overflow_bin + 1)[
        1:overflow_bin
    ].astype(np.int64)


@dataclass(frozen=True)
class Discounts:
    """Fixed-point discounts for counts 0 to ``MAX_DISCOUNTED_COUNT``, followed by one for all larger counts."""

    units: Sequence[int]

    @classmethod
    def estimate(cls, count_histogram: Sequence[int]) -> Discounts:
        """Estimate discounts from ``counts_of_counts``, falling back to 0.5 if the data is too sparse or repetitive.

        Reliable counts are discounted by 0.01, so a context with no rare continuation still has backoff mass.
        """
        n = [0, *map(int, count_histogram)]
        katz_correction = (
            (MAX_DISCOUNTED_COUNT + 1) * n[MAX_DISCOUNTED_COUNT + 1] / n[1]
            if n[1]
            else 1
        )

        def compute_discount(count: int) -> int:
            if n[count] and katz_correction < 1:
                adjusted_count = (count + 1) * n[count + 1] / n[count]
                units = round(
                    FIXED_POINT_SCALE * (count - adjusted_count) / (1 - katz_correction)
                )
                if 0 < units < count * FIXED_POINT_SCALE:
                    return units
            return round(FIXED_POINT_SCALE * _FALLBACK_DISCOUNT)

        return cls(
            [
                0,
                *map(compute_discount, range(1, MAX_DISCOUNTED_COUNT + 1)),
                round(FIXED_POINT_SCALE * _FROM_RELIABLE),
            ]
        )

    def taken(self, counts: np.ndarray) -> np.ndarray:
        return np.take(self.units, counts, mode="clip")

    def kept(self, counts: np.ndarray) -> np.ndarray:
        return counts * FIXED_POINT_SCALE - self.taken(counts)
