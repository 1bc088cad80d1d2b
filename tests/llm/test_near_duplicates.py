"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest

from notchwork.llm import lsh_forest, near_duplicates
from notchwork.llm.components import connected_components
from notchwork.llm.near_duplicates import Likeness
from notchwork.sources.folders import create_local_df
from tests.llm import brute_force
from tests.llm.corpus import (
    row_multiset,
    documents,
    replace_words,
    random_text,
    collect_checked_rows,
    with_internal_column_names,
)
from tests.support import collect_dicts


def assert_matches_brute_force(input_df, config):
    groups = near_duplicates.find_groups(input_df, config)
    rows = collect_checked_rows(
        near_duplicates.annotate_near_duplicates(input_df, groups), input_df
    )
    texts = [row["text"] for row in rows]
    expected = brute_force.find_similar_groups(
        texts, config.shingle_words, round(100 * config.similarity)
    )
    for row, members in zip(rows, expected, strict=True):
        min_doc_id = min(
            {rows[member]["doc_id"] for member in members} - {None}, default=None
        )
        n_shingles = len(brute_force.shingles(row["text"], config.shingle_words))
        assert (row["n_shingles"], row["component_id"]) == (n_shingles, min_doc_id)
        assert row["kept"] == (row["doc_id"] == min_doc_id)
    return groups, rows


def test_deduplication_keeps_one_row_per_group_for_edge_case_rows(odd):
    input_df = with_internal_column_names(odd, "kept", "n_shingles")
    groups, rows = assert_matches_brute_force(input_df, Likeness())
    deduped_df = near_duplicates.drop_near_duplicates(input_df, groups)
    assert deduped_df.columns == input_df.columns
    assert row_multiset(collect_dicts(deduped_df), "doc_id", "text") == {
        (row["doc_id"], row["text"]): 1 for row in rows if row["kept"]
    }


def test_no_edges_are_missed_in_clusters_and_chains_near_threshold(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_NODES", 40)
    rng = random.Random(0)
    cluster = [
        replace_words(random_text(1, 100), *rng.sample(range(100), rng.randint(1, 5)))
        for _ in range(250)
    ]
    chain = [
        replace_words(random_text(2, 100), *range(5, 5 + 8 * step, 4))
        for step in range(12)
    ]
    boilerplate = [
        f"{random_text(3, 100)} {random_text(100 + i, rng.randint(6, 40))}"
        for i in range(150)
    ]
    at_threshold = [
        random_text(4, 102),
        random_text(4, 87),
        random_text(5, 102),
        random_text(5, 86),
    ]
    texts = [
        *at_threshold,
        *cluster,
        *chain,
        *boilerplate,
        "a b",
        "A  b",
        "a",
        "a b a",
        "",
        "",
    ]
    _, rows = assert_matches_brute_force(
        documents(spark, texts), Likeness(shingle_words=3, similarity=0.85)
    )
    assert {
        row["doc_id"]: row["component_id"] for row in rows if row["doc_id"] < 4
    } == {0: 0, 1: 0, 2: 2, 3: 3}


def test_lsh_forest_merges_sparse_cluster_before_exact_join(spark, monkeypatch):
    """Texts share a template with 30 binary slots. A pair matches if at most 8 slots differ (1 pair in 124)."""
    variants = np.random.default_rng(0).integers(2, size=(1000, 30))
    texts = [
        replace_words(random_text(1, 300), *(5 + 10 * np.flatnonzero(variant)))
        for variant in variants
    ]
    exact_join_group_counts = []
    exact_join = near_duplicates._pairs_across_groups

    def spy_exact_join(entries, *args):
        exact_join_group_counts.append(entries.select("group").distinct().count())
        return exact_join(entries, *args)

    monkeypatch.setattr(near_duplicates, "_pairs_across_groups", spy_exact_join)
    input_df = documents(spark, texts)
    result_df = near_duplicates.annotate_near_duplicates(
        input_df, near_duplicates.find_groups(input_df, Likeness(3, 0.85))
    )
    adjacency = (variants[:, None] != variants).sum(axis=2) <= 8
    component_ids = np.arange(1000)
    for _ in range(30):
        component_ids = np.where(adjacency, component_ids, 1000).min(axis=1)
    assert sorted(result_df.select("doc_id", "component_id").collect()) == list(
        enumerate(component_ids)
    )
    assert exact_join_group_counts[0] <= 10


def test_candidate_pairs_scale_linearly_for_identical_signatures(spark):
    nodes_df = create_local_df(
        spark,
        [(node, bytes(80)) for node in range(2000)],
        "node long, signature binary",
    )
    pairs_df = lsh_forest.find_candidate_pairs(
        lsh_forest.build_forest(nodes_df, n_values=40)
    )
    assert 1999 <= pairs_df.count() <= 3 * 2000


def test_long_chain_forms_single_component(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [(501, 500)] * 2
    components_df = connected_components(
        create_local_df(spark, edges, "high long, low long")
    )
    assert sorted(components_df.collect()) == [(node, 0) for node in range(1, 100)] + [
        (501, 500)
    ]


def test_empty_input_returns_no_rows_and_low_threshold_is_rejected(nothing):
    assert (
        near_duplicates.annotate_near_duplicates(
            nothing, near_duplicates.find_groups(nothing)
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        Likeness(similarity=0.1)
