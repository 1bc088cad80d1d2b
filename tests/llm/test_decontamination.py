"""Tests for detecting and removing benchmark contamination, using synthetic benchmark items."""

import pytest

from notchwork.llm import decontamination
from notchwork.sources.folders import create_local_df
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    random_text,
    collect_checked_rows,
    with_internal_column_names,
)
from tests.support import index_by_key

SCHEMA = "item_id long, text string"
BENCHMARK_ITEMS = [
    (2, random_text(1, 30)),
    (2, random_text(1, 30)),
    (10, random_text(1, 12).replace(" ", ", ")),
    (3, "It's 3"),
    (4, None),
    (5, "?!"),
    (None, random_text(3, 10)),
    (6, f"{random_text(4, 9)} different"),
    (7, "éa éa"),
    (8, random_text(8, 20_000)),
]


@pytest.mark.parametrize("max_broadcast_hashes", [10**6, 8000])
def test_edge_cases_match_brute_force_regardless_of_broadcast_limit(
    spark, odd, max_broadcast_hashes
):
    input_df = with_internal_column_names(odd, "items", "n_hit", "n_words")
    overlaps_df = decontamination.find_overlaps(
        input_df,
        create_local_df(spark, BENCHMARK_ITEMS, SCHEMA),
        10,
        max_broadcast_hashes,
    )
    rows = collect_checked_rows(
        decontamination.annotate_contamination(input_df, overlaps_df), input_df
    )
    for row in rows:
        assert (
            brute_force.find_benchmark_hits(row["text"], BENCHMARK_ITEMS).items()
            <= row.items()
        )
    assert {tuple(row["items"]) for row in rows if row["contaminated"]} == {
        ("10", "2"),
        ("3",),
        ("8",),
        (),
    }


def test_removes_only_contaminated_spans_or_documents(spark):
    benchmark_df = create_local_df(spark, [(1, "what is the answer")], SCHEMA)
    texts = [
        '"Well: What is - THE answer? Nobody knows.',
        "what is the question",
        None,
        "what is the answer",
    ]
    input_df = with_internal_column_names(documents(spark, texts), "hit_words", "items")
    overlaps_df = decontamination.find_overlaps(input_df, benchmark_df)
    expected = index_by_key(input_df, "doc_id")
    assert index_by_key(
        decontamination.drop_contaminated(input_df, overlaps_df), "doc_id"
    ) == {1: expected[1], 2: expected[2]}
    expected[0] |= {"text": '"Well: Nobody knows.', "n_chars": 20}
    expected[3] |= {"text": "", "n_chars": 0}
    assert (
        index_by_key(decontamination.remove_spans(input_df, overlaps_df), "doc_id")
        == expected
    )


def test_empty_benchmark_or_corpus_returns_no_rows(spark, odd, nothing):
    assert (
        decontamination.find_overlaps(odd, create_local_df(spark, [], SCHEMA)).count()
        == 0
    )
    overlaps_df = decontamination.find_overlaps(
        nothing, create_local_df(spark, BENCHMARK_ITEMS[:3], SCHEMA)
    )
    assert decontamination.annotate_contamination(nothing, overlaps_df).collect() == []
