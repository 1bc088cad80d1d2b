"""Test company peer comparison: exact medians, screening and nearest neighbours. Small inputs are synthetic."""

import math
import random
import statistics

import numpy as np

from notchwork.features.filings import METRIC_FEATURES
from notchwork.functions.scale import RATING_SCALE
from notchwork.operators import neighbours
from notchwork.operators.medians import compute_lower_medians
from notchwork.operators.neighbours import find_nearest_neighbours
from notchwork.plans.filings import comparable_companies, screen_filings
from notchwork.sources.folders import VersionedFolder, create_local_df
from notchwork.sources.schemas import SCHEMAS
from tests.support import (
    index_by_key,
    day,
    with_row_numbers,
    collect_dicts,
    run_reference_sql,
    write_tables,
)

POINTS_SCHEMA = "id string, place array<double>"


def compute_neighbour_recall(
    results: list[tuple], vectors: dict, candidate_ids: list[str], k: int
) -> float:
    """Return recall@k for ``(id, rank, neighbour, distance)`` rows, asserting that ranks and distances are correct."""
    matrix = np.array([vectors[point_id] for point_id in candidate_ids])
    n_hits = 0
    rows_by_id = {point_id: [] for point_id in vectors}
    for row in sorted(results):
        rows_by_id[row[0]].append(row)
    for point_id, rows in rows_by_id.items():
        distances = dict(
            zip(
                candidate_ids,
                np.linalg.norm(matrix - vectors[point_id], axis=1),
                strict=True,
            )
        )
        distances.pop(point_id, None)
        assert [row[1] for row in rows] == list(range(1, min(k, len(distances)) + 1))
        assert [(row[3], row[2]) for row in rows] == sorted(
            {(row[3], row[2]) for row in rows}
        )
        assert np.allclose(
            [row[3] for row in rows],
            [distances[row[2]] for row in rows],
            rtol=0,
            atol=1e-9,
        )
        kth_distance = sorted(distances.values())[len(rows) - 1]
        n_hits += sum(row[3] <= kth_distance + 1e-9 for row in rows)
    return n_hits / len(results)


def test_neighbour_recall_stays_high_with_many_duplicate_points(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 400)
    rng = np.random.default_rng(0)
    matrix = np.vstack([rng.standard_t(3, (1200, 12)), np.ones((600, 12))])
    vectors = {f"C{i}": vector for i, vector in enumerate(matrix.tolist())}
    points_df = create_local_df(spark, vectors.items(), POINTS_SCHEMA)
    candidate_ids = [key for key in vectors if key[-1] != "7"]
    results = find_nearest_neighbours(
        points_df, points_df.where("id NOT LIKE '%7'"), 10
    ).collect()
    assert compute_neighbour_recall(results, vectors, candidate_ids, 10) >= 0.97


def test_neighbour_search_handles_few_or_no_candidates(spark):
    points_df = create_local_df(
        spark, [("a", [0.0, 0.0]), ("b", [3.0, 4.0]), ("c", [3.0, 4.0])], POINTS_SCHEMA
    )
    result_df = find_nearest_neighbours(points_df, points_df.where("id != 'c'"), 10)
    assert sorted(result_df.collect()) == [
        ("a", 1, "b", 5),
        ("b", 1, "a", 5),
        ("c", 1, "b", 0),
        ("c", 2, "a", 5),
    ]
    empty_df = find_nearest_neighbours(points_df, points_df.limit(0), 10)
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes


def test_comparable_companies_are_nearest_rated_peers_by_latest_filing(
    spark, medium_data
):
    ratings = {
        row["company_id"]: row["rating"]
        for row in run_reference_sql(medium_data, "combine_company_data")
    }
    filings = sorted(
        run_reference_sql(medium_data, "scale_metrics"),
        key=lambda row: (row["date"], row["line_no"]),
    )
    latest_filings = {
        row["company_id"]: row for row in filings if row["company_id"] in ratings
    }
    vectors = {
        company: [row[name] or 0.0 for name in METRIC_FEATURES]
        for company, row in latest_filings.items()
    }
    rows = collect_dicts(comparable_companies(spark, medium_data))
    assert all(
        row["metric_line"] == latest_filings[row["company_id"]]["line_no"]
        for row in rows
    )
    assert all(row["peer_rating"] == ratings[row["peer_id"]] for row in rows)
    results = [
        (row["company_id"], row["rank"], row["peer_id"], row["distance"])
        for row in rows
    ]
    rated_ids = [company for company in vectors if ratings[company] in RATING_SCALE]
    assert compute_neighbour_recall(results, vectors, rated_ids, 10) >= 0.97


def test_lower_medians_of_large_small_tied_and_null_groups(spark):
    rng = random.Random(2)
    groups = {
        "large": [rng.random() for _ in range(6000)],
        "tied": [1.0] * 3000 + [2.0] * 3000,
        None: [3.0, 1.0, 2.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    medians_df = compute_lower_medians(
        create_local_df(spark, rows, "name string, value double"),
        ["name"],
        "value",
        "median",
    )
    assert dict(medians_df.collect()) == {
        name: statistics.median_low(values) for name, values in groups.items()
    }


def test_filing_is_quarantined_only_if_a_metric_is_out_of_range_and_a_peer_outlier(
    spark, tmp_path
):
    ratios = {
        "C1": [0.9, 0.95, 1.0, 1.05, 1.1, 0.2, 9.0, math.inf, math.nan],
        "no profile": [5.0, 5.0, 9.0],
    }
    filings = [
        {"company_id": company, "date": day("2024-01-01"), "debt_ratio": ratio}
        for company in ratios
        for ratio in ratios[company]
    ]
    profiles = [{"line_no": 1, "company_id": "C1", "industry": "mining"}]
    data_dir = write_tables(
        tmp_path / "data",
        financial_metrics=with_row_numbers(filings),
        company_profiles=profiles,
    )
    screened = index_by_key(
        screen_filings(spark, data_dir, str(tmp_path / "out")), "line_no"
    )

    def get_flagged(flag_col):
        return sorted(
            line_no
            for line_no, row in screened.items()
            if "debt_ratio" in row[flag_col]
        )

    assert (
        get_flagged("missing"),
        get_flagged("out_of_range"),
        get_flagged("outliers"),
    ) == ([9], [4, 5, 7, 8, 10, 11, 12], [6, 7, 8])
    version_dir = VersionedFolder(spark, str(tmp_path / "out")).latest()
    passed_df, quarantined_df = (
        spark.read.parquet(f"{version_dir}/{name}")
        for name in ("passed", "quarantined")
    )
    assert (
        passed_df.columns == SCHEMAS["financial_metrics"].names
        and passed_df.count() == 10
    )
    assert sorted(quarantined_df.select("line_no", "outliers").collect()) == [
        (7, ["debt_ratio"]),
        (8, ["debt_ratio"]),
    ]
