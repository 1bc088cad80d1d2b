"""Test nearest-neighbour search within a cell against brute-force pairwise distances."""

import numpy as np
import pyarrow as pa
import pytest

from notchwork.operators import neighbours


@pytest.mark.parametrize("offset", [0.0, 1e8])
def test_search_block_returns_only_nearest_candidates_within_radius(offset):
    """Grid points produce many ties, and far from the origin a matrix product lacks the precision to rank distances."""
    rng = np.random.default_rng(2)
    query_points, candidate_points = (
        rng.integers(0, 5, (n, 3)) + offset for n in (60, 200)
    )
    radii = rng.choice([0.0, 1.0, 2**0.5, np.inf], len(query_points))
    ids = [f"{i:03}" for i in range(len(candidate_points))]
    candidates = pa.table(
        {"id": ids, "place": candidate_points.tolist(), "cell": [0] * len(ids)}
    )
    actual = neighbours._search_block(
        pa.table({"place": query_points.tolist(), "reach": radii}), candidates, 11
    )
    expected = [
        {
            "place": point.tolist(),
            "neighbour": neighbour_id,
            "distance": distance,
            "cell": 0,
        }
        for point, radius in zip(query_points, radii, strict=True)
        for distance, neighbour_id in sorted(
            zip(np.linalg.norm(candidate_points - point, axis=1), ids, strict=True)
        )[:11]
        if distance <= radius
    ]
    assert actual.to_pylist() == expected
