"""Test per-level tree histograms against naive reference counts on synthetic binned features."""

import tracemalloc
from collections import Counter

import numpy as np
import pytest

from notchwork.models import gini
from notchwork.models.gini import N_BINS, Counts, TreeGrower, TreeLevel
from notchwork.models.layout import FeatureLayout


def assert_counts_match_reference(n_terms: int, n_nodes: int) -> None:
    rng = np.random.default_rng(3)
    layout = FeatureLayout(list("abcde"), n_terms)
    n_rows = 3000
    grower = TreeGrower(
        layout,
        np.zeros((layout.size + 5, N_BINS)),
        max_depth=30,
        min_leaves=(1,),
        seed=1,
    )
    company_ids = np.arange(n_rows) // 10
    term_bins = rng.integers(N_BINS, size=(300, n_terms)) * (
        rng.random((300, n_terms)) < 0.3
    )
    flags = rng.random((n_rows, 5)) < [0, 0, 0, 0.1, 1]
    bins = np.hstack(
        [rng.integers(N_BINS, size=(n_rows, 5)), term_bins[company_ids], flags]
    ).astype(np.uint8)
    labels = (company_ids % 21 + (rng.random(n_rows) < 0.1)).astype(np.uint8)
    band = grower.band(np.arange(n_rows), labels, bins)
    level = TreeLevel.joined(*map(TreeLevel.top, range(512, 512 + n_nodes)))
    sample = grower.draw(0, band.places)
    sample = sample._replace(
        at=(company_ids[sample.rows] + rng.integers(2, size=len(sample.rows))) % n_nodes
    )

    expected = Counter()
    candidate_features = grower.tried(0, level)
    for row, weight, node in np.column_stack(sample).tolist():
        nonzero_bins = [
            (i, bin_id)
            for i, bin_id in enumerate(bins[row, candidate_features[node]].tolist())
            if bin_id
        ]
        for i, bin_id in [(0, 0), *nonzero_bins]:
            expected[
                ((node * grower.n_tried + i) * N_BINS + int(labels[row])) * N_BINS
                + N_BINS
                - 1
                - bin_id
            ] += weight
    assert list(zip(*grower.count(0, level, band, sample), strict=True)) == sorted(
        expected.items()
    )


@pytest.mark.parametrize("n_cells", [10, 10**9])
def test_counts_aggregate_identically_for_small_and_large_histograms(n_cells):
    counts = Counts.tallied(
        np.array([7, 0, 7, 3]), np.array([2, 1, 500_000, 4]), n_cells
    )
    assert (counts.cells.tolist(), counts.n_rows.tolist()) == (
        [0, 3, 7],
        [1, 4, 500_002],
    )


@pytest.mark.parametrize("n_nodes", [1, 12, 300])
def test_numeric_features_and_flags_are_counted(n_nodes):
    assert_counts_match_reference(0, n_nodes)


@pytest.mark.parametrize("n_nodes", [1, 12, 300])
def test_shared_text_features_are_counted_per_row(n_nodes):
    assert_counts_match_reference(40, n_nodes)


def test_rows_are_grouped_by_text_without_a_full_sort(monkeypatch):
    monkeypatch.setattr(np, "sort", None)
    assert_counts_match_reference(40, 2)


def make_random_band(grower: TreeGrower, n_rows: int) -> gini.Band:
    rng = np.random.default_rng(4)
    bins = rng.integers(N_BINS, size=(n_rows, grower.width), dtype=np.uint8)
    return grower.band(
        np.arange(n_rows), bins[:, 0] // 8 + (rng.random(n_rows) < 0.1), bins
    )


@pytest.mark.parametrize("n_terms", [0, 40])
@pytest.mark.parametrize("min_leaves", [(1,), (1, 60)])
def test_chunked_traversal_matches_unchunked_counts(monkeypatch, n_terms, min_leaves):
    monkeypatch.setattr(gini, "_ROWS_AT_ONCE", 700)
    grower = TreeGrower(
        FeatureLayout(list("abc"), n_terms),
        np.zeros((n_terms + 6, N_BINS)),
        9,
        min_leaves,
        seed=1,
    )
    band = make_random_band(grower, 3501)
    level = grower.root
    steps = []
    sample = grower.draw(0, band.places)
    while len(level.node):
        with monkeypatch.context() as patched:
            patched.setattr(gini, "_MAX_CELLS", 0)
            expected = grower.count(0, level, band, sample)
        np.testing.assert_array_equal(grower.count(0, level, band, sample), expected)
        np.testing.assert_array_equal(
            grower.count_after(0, steps, level, band), expected
        )
        _, step, level, _ = grower.descend(
            0, level, grower.best_splits(0, level, expected), small=20
        )
        steps.append(step)
        sample = step.take(band, sample).remaining()
    assert len(steps) > 5


def test_counting_a_full_band_uses_under_eight_bytes_per_row():
    grower = TreeGrower(
        FeatureLayout(list("abc")), np.zeros((6, N_BINS)), 9, (1,), seed=1
    )
    n_rows = 2**19
    band = make_random_band(grower, n_rows)
    sample = grower.draw(0, band.places)
    tracemalloc.start()
    try:
        grower.count(0, grower.root, band, sample)
        assert tracemalloc.get_traced_memory()[1] < 8 * n_rows
    finally:
        tracemalloc.stop()
