"""Tests for suffix sorting and repeated-substring removal against naive sorting and sliding-window counts."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from notchwork.llm import repeats
from notchwork.llm.suffix_sort import DIFFERENCE_COVER, COVER_PERIOD, SuffixSorter
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    random_text,
    collect_checked_rows,
    with_internal_column_names,
)
from tests.support import index_by_key

REPEAT_UNITS = st.sampled_from([b"\0", b"a", b"ab", b"\xff\0a", b"abaab"])
REPEATED_SEGMENTS = st.lists(st.tuples(REPEAT_UNITS, st.integers(1, 150)), max_size=5)


def assert_matches_brute_force(input_df, min_bytes, **options):
    rows = collect_checked_rows(
        repeats.annotate_repeats(
            input_df, repeats.find_repeats(input_df, min_bytes, **options)
        ),
        input_df,
    )
    expected = brute_force.find_repeated_spans([row["text"] for row in rows], min_bytes)
    assert any(expected) and not all(expected)
    for row, spans in zip(rows, expected, strict=True):
        assert [(span["start"], span["end"]) for span in row["spans"]] == spans
        assert row["kept_bytes"] == brute_force.remove_spans(row["text"], spans)


def test_difference_cover_generates_every_residue():
    assert {
        (a - b) % COVER_PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@settings(deadline=None, database=None)
@given(REPEATED_SEGMENTS, st.integers(1, 3), st.sampled_from([40, 10_000]))
def test_sorts_suffixes_into_bounded_buckets_despite_long_common_prefixes(
    segments, stride, bucket_size
):
    text = b"".join(unit * count for unit, count in segments)
    starts = np.arange(0, len(text), stride)
    buckets = list(
        SuffixSorter(np.frombuffer(text, np.uint8), bucket_size).buckets(starts)
    )
    assert [start for bucket in buckets for start in bucket] == sorted(
        starts, key=lambda start: text[start:]
    )
    assert all(len(bucket) <= 2 * bucket_size for bucket in buckets)


def test_edge_case_rows_match_brute_force(odd):
    assert_matches_brute_force(with_internal_column_names(odd, "spans"), 200)


def test_min_length_is_inclusive_and_matches_do_not_cross_documents(spark):
    at_min, below_min, split_text = (
        random_text(seed, 60, n_distinct=999)[:length]
        for seed, length in enumerate((200, 199, 300))
    )
    texts = [
        f"<{at_min}>",
        f"[{at_min}]",
        f"<{below_min}>",
        f"[{below_min}]",
        split_text[:150],
        split_text[150:],
        split_text,
    ]
    assert_matches_brute_force(
        documents(spark, [*texts, "y" * 200, "z" * 201, "pq" * 100 + "p", "rs" * 101]),
        200,
    )


def test_skewed_buckets_and_small_shards_do_not_affect_results(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("ab", weights=[6, 1], k=rng.randint(10, 200)))
        for _ in range(60)
    ]
    assert_matches_brute_force(documents(spark, texts), 26, shard_bytes=800)


def test_removal_preserves_valid_utf8_and_drops_only_emptied_documents(spark):
    shared = random_text(1, 60)
    texts = [
        f"one é{shared}é end",
        f"two ©{shared}è end",
        f" {shared}",
        "untouched",
        None,
        "",
    ]
    input_df = with_internal_column_names(documents(spark, texts), "spans")
    cleaned_df = repeats.remove_repeats(input_df, repeats.find_repeats(input_df))
    assert cleaned_df.columns == input_df.columns
    actual = {
        doc_id: (row["text"], row["n_chars"])
        for doc_id, row in index_by_key(cleaned_df, "doc_id").items()
    }
    assert actual == {
        0: ("one  end", 8),
        1: ("two  end", 8),
        3: ("untouched", 9),
        4: (None, 0),
        5: ("", 0),
    }


def test_empty_input_returns_no_rows(nothing):
    assert (
        repeats.annotate_repeats(nothing, repeats.find_repeats(nothing)).collect() == []
    )
