"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

Suffixes are sorted one bucket at a time, so the full suffix array is never held in memory. Two suffixes are
compared byte by byte for at most one period. Within that distance both reach a position in the cover
sample, whose precomputed ranks break the tie regardless of the length of the common prefix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from notchwork.llm.arrays import changes

COVER_PERIOD = 64
# A minimal difference cover: every residue modulo the period is the difference of two of these values.
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)
SUFFIXES_PER_BUCKET = 2**16

_SAMPLES_PER_BUCKET = 32


class SuffixSorter:
    """Sorts any subset of the suffixes of a byte array."""

    def __init__(
        self, text: np.ndarray, suffixes_per_bucket: int = SUFFIXES_PER_BUCKET
    ):
        self._size = len(text)
        self._bucket_suffixes = suffixes_per_bucket
        self._heads = sliding_windows(
            np.concatenate([text, np.zeros(3 * COVER_PERIOD, np.uint8)]), COVER_PERIOD
        )
        is_covered = np.isin(np.arange(COVER_PERIOD), DIFFERENCE_COVER)
        self._place_in_cover = np.cumsum(is_covered) - 1
        reaches_cover = is_covered[
            np.add.outer(np.arange(COVER_PERIOD), np.arange(COVER_PERIOD))
            % COVER_PERIOD
        ]
        self._common_step = (reaches_cover[:, None] & reaches_cover[None, :]).argmax(
            axis=2
        )
        self._ranks = self._rank_sample()

    def buckets(self, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield ``starts`` in ascending suffix order, one bucket at a time. The positions must be distinct."""
        n_buckets = -(-len(starts) // self._bucket_suffixes)
        n_samples = min(len(starts), n_buckets * _SAMPLES_PER_BUCKET)
        samples = self._sort(
            np.random.default_rng(0).choice(starts, n_samples, replace=False)
        )
        splitters = samples[np.arange(1, n_buckets) * n_samples // max(n_buckets, 1)]
        batches = np.array_split(starts, max(n_buckets, 1))
        bucket_ids = np.concatenate(
            [self._splitters_passed(batch, splitters) for batch in batches]
        )
        for bucket_id in np.unique(bucket_ids):
            yield self._sort(starts[bucket_ids == bucket_id])

    def _rank_sample(self) -> np.ndarray:
        """Rank the sampled suffixes by their first period, then resolve ties by prefix doubling."""
        sample = np.add.outer(
            np.arange(self._size // COVER_PERIOD + 2) * COVER_PERIOD, DIFFERENCE_COVER
        ).ravel()
        # Past the end of the text, a later position represents a shorter suffix, which sorts first.
        ranks = self._size - 1 - sample
        prefixes = self._heads[sample[sample < self._size]]
        tied = np.argsort(prefixes, kind="stable")
        slots = np.arange(len(tied))
        is_group_start = changes(prefixes[tied])
        step = len(DIFFERENCE_COVER)
        while len(tied):
            ranks[tied] = np.maximum.accumulate(np.where(is_group_start, slots, 0))
            is_tied = _non_singleton_mask(is_group_start)
            tied, slots = tied[is_tied], slots[is_tied]
            keys = (ranks[tied] << 32) + ranks[tied + step]
            order = np.argsort(keys)
            tied = tied[order]
            is_group_start = changes(keys[order])
            step = 2 * step
        return ranks

    def _wins_tie(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each left suffix sorts before the right one, given that their first periods are equal."""
        step = self._common_step[left % COVER_PERIOD, right % COVER_PERIOD]
        return self._rank_at(left + step) < self._rank_at(right + step)

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        return self._ranks[
            positions // COVER_PERIOD * len(DIFFERENCE_COVER)
            + self._place_in_cover[positions % COVER_PERIOD]
        ]

    def _splitters_passed(
        self, starts: np.ndarray, splitters: np.ndarray
    ) -> np.ndarray:
        prefixes = self._heads[starts]
        splitter_prefixes = self._heads[splitters]
        low = np.searchsorted(splitter_prefixes, prefixes, "left")
        high = np.searchsorted(splitter_prefixes, prefixes, "right")
        while len(tied := np.flatnonzero(low < high)):
            middle = (low[tied] + high[tied]) // 2
            is_before = self._wins_tie(starts[tied], splitters[middle])
            high[tied[is_before]], low[tied[~is_before]] = (
                middle[is_before],
                middle[~is_before] + 1,
            )
        return low

    def _sort(self, starts: np.ndarray) -> np.ndarray:
        """Sort suffixes by their first period, then quicksort all tied groups at once using the sample ranks."""
        sorted_starts = starts[np.argsort(self._heads[starts], kind="stable")]
        slots = np.arange(len(sorted_starts))
        is_group_start = changes(self._heads[sorted_starts])
        rng = np.random.default_rng(0)
        while (is_tied := _non_singleton_mask(is_group_start)).any():
            slots = slots[is_tied]
            is_group_start = is_group_start[is_tied]
            tied = sorted_starts[slots]
            group_starts = np.flatnonzero(is_group_start)
            group_ids = np.cumsum(is_group_start) - 1
            pivot = tied[
                rng.integers(group_starts, np.append(group_starts[1:], len(tied)))
            ][group_ids]
            keys = 3 * group_ids + np.where(
                tied == pivot, 1, np.where(self._wins_tie(tied, pivot), 0, 2)
            )
            order = np.argsort(keys, kind="stable")
            sorted_starts[slots], is_group_start = tied[order], changes(keys[order])
        return sorted_starts


def sliding_windows(text: np.ndarray, length: int) -> np.ndarray:
    """Return a zero-copy view of every window of ``length`` bytes as a comparable fixed-width string."""
    return np.ndarray(max(len(text) - length + 1, 0), f"S{length}", text, strides=(1,))


def _non_singleton_mask(is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of the items whose group has more than one member, given a mask of group starts."""
    return ~(is_group_start & np.roll(is_group_start, -1))
