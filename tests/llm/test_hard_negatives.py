"""Compare hard-negative mining with brute-force all-pairs ranking on synthetic vectors."""

import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from notchwork.llm import hard_negatives, jobs
from notchwork.llm.hard_negatives import (
    MiningConfig,
    generate_triplets,
    mine_hard_negatives,
    encode_sort_keys,
    unpack_key,
)
from notchwork.sources.folders import create_local_df
from tests.llm.corpus import with_internal_column_names

SCHEMA = "vec_id long, embedding array<double>, label int"
LONGS = st.integers(-(2**63), 2**63 - 1)


def brute_force_triplets(rows, anchor_interval, config=MiningConfig()):
    valid_rows = {
        vec_id: ([math.floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    triplets = []
    for anchor in (vec_id for vec_id in valid_rows if vec_id % anchor_interval == 0):
        anchor_vector, anchor_label = valid_rows[anchor]
        dot_products = {
            vec_id: sum(x * y for x, y in zip(anchor_vector, vector))
            for vec_id, (vector, _) in valid_rows.items()
        }
        scores = {
            vec_id: max(1 - 2**63, min(value, 2**63 - 1))
            for vec_id, value in dot_products.items()
        }
        ranked_ids = sorted(
            valid_rows.keys() - {anchor}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        for positive in [
            vec_id for vec_id in ranked_ids if valid_rows[vec_id][1] == anchor_label
        ][: config.n_positives]:
            low, high = (
                config.lowest * scores[positive],
                config.highest * scores[positive],
            )
            negatives = [
                vec_id
                for vec_id in ranked_ids
                if valid_rows[vec_id][1] != anchor_label
                and low <= 100 * scores[vec_id] <= high
            ]
            for rank, negative in enumerate(negatives[: config.n_negatives], 1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triplets)


def collect_mined_triplets(df, anchor_interval, config=MiningConfig()):
    return sorted(
        map(
            tuple,
            mine_hard_negatives(
                df, F.col("vec_id") % anchor_interval == 0, config
            ).collect(),
        )
    )


@pytest.mark.parametrize(
    "mining",
    [
        MiningConfig(),
        MiningConfig(n_positives=2, n_negatives=7, lowest=0, highest=100, scale=2),
    ],
)
def test_small_tiles_with_tied_scores_match_brute_force(spark, monkeypatch, mining):
    """A third of the rows share one vector and one label."""
    monkeypatch.setattr(hard_negatives, "TILE_SIDE", 25)
    rng = random.Random(3)
    rows = [
        (vec_id, rng.choices([-0.5, 0.0, 0.5, 1.0], k=4), rng.randrange(4))
        for vec_id in range(-100, 100)
    ]
    rows += [(vec_id, [1.0, 0.5, 0.0, 0.5], 0) for vec_id in range(100, 200)]
    expected = brute_force_triplets(rows, 5, mining)
    assert (
        len(expected) > 500
        and collect_mined_triplets(create_local_df(spark, rows, SCHEMA), 5, mining)
        == expected
    )


def test_edge_cases_match_brute_force(spark):
    rng = random.Random(4)
    rows = [
        (vec_id, [rng.gauss(0.3, 0.5) for _ in range(3)], vec_id % 3)
        for vec_id in range(60)
    ]
    rows += [
        *rows[:7],
        (None, [1.0, 1.0, 1.0], 0),
        (100, None, 0),
        (102, [1.0, None, 1.0], 0),
        (104, [1.0, math.nan, 1.0], 1),
        (106, [math.inf, 1.0, 1.0], 1),
        (108, [1.0, 1.0, 1.0], None),
        (110, [], 0),
        (112, [0.9], 1),
        (114, [0.1] * 5000, 2),
        (116, [0.0, 0.0, 0.0], 2),
        (118, [0.5, 0.5, 0.5], 77),
        (120, [-3e12, 3e12 + 1, 0.3], 0),
        (122, [-1e30, 0.0, -1e30], 1),
        (-(2**63), [0.4, 0.4, 0.4], 1),
        (2**63 - 1, [0.9, 0.9, 0.9], 1),
    ]
    input_df = with_internal_column_names(
        create_local_df(spark, rows, SCHEMA),
        "id",
        "row",
        "is_anchor",
        "score",
        "row_blocks",
    )
    assert collect_mined_triplets(input_df, 2) == brute_force_triplets(rows, 2)


def test_duplicate_ids_keep_first_row_by_label_and_vector(spark):
    rows = [(0, [1.0], 0), (1, [1.0], 0), (3, [0.75], 1)]
    assert collect_mined_triplets(
        create_local_df(spark, [*rows, (1, [2.0], 0), (3, [0.6], 2)], SCHEMA), 2
    ) == [(0, 1, 1, 3, 65536, 49152)]


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 0)], [(2, [], 0), (4, [], 0)]])
def test_returns_no_triplets_without_rows_anchors_or_negatives(spark, rows):
    assert collect_mined_triplets(create_local_df(spark, rows, SCHEMA), 2) == []


def test_job_matches_brute_force_on_full_table(spark, medium_data):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{medium_data}/embeddings.parquet").to_pylist()
    ]
    triplets = jobs.hard_negative_triplets(spark, medium_data).collect()
    assert sorted(map(tuple, triplets)) == brute_force_triplets(rows, 50)


@given(
    st.lists(
        st.tuples(st.sampled_from([-(2**63), -1, 0, 5]), LONGS, st.booleans(), LONGS)
    )
)
def test_keys_sort_by_anchor_descending_score_kind_and_id(pairs):
    keys = [
        encode_sort_keys(np.int64([a]), np.int64([s]), kind, np.int64([i]))[0].as_py()
        for a, s, kind, i in pairs
    ]
    assert list(map(unpack_key, sorted(keys))) == sorted(
        pairs, key=lambda pair: (pair[0], -pair[1], *pair[2:])
    )


def test_triplets_are_generated_lazily():
    pairs = iter(
        [(1, 100, False, 7), (1, 96, True, 8), (1, 95, True, 9), (1, 60, True, 10)]
    )
    assert next(generate_triplets(pairs, MiningConfig())) == (1, 7, 1, 9, 100, 95)
    assert list(pairs) == [(1, 60, True, 10)]


def test_rejects_upper_bound_above_positive_score():
    with pytest.raises(ValueError, match="percentages"):
        MiningConfig(highest=101)
