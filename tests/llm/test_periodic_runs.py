"""Tests for periodic run detection on synthetic texts, against a brute-force search of all periods and offsets."""

import random
from collections import Counter
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from notchwork.llm import jobs, periodic_runs
from notchwork.llm.periodic_runs import (
    PeriodicityConfig,
    collapse_runs,
    find_runs,
    z_function,
)
from tests.llm.corpus import (
    documents,
    random_text,
    collect_checked_rows,
    with_internal_column_names,
)
from tests.support import index_by_key, collect_dicts


def split_words(text):
    return [word.decode() for word in (text or "").encode().split()]


def brute_force_runs(text, periodicity=PeriodicityConfig()):
    """Return sorted (start, period, length) runs, using the smallest period when several match the same span."""
    vocab = {}
    word_ids = np.array(
        [vocab.setdefault(word, len(vocab)) for word in split_words(text)]
    )
    periods = {}
    for period in range(1, len(word_ids) // 2 + 1):
        breaks = np.flatnonzero(
            np.concatenate([[True], word_ids[period:] != word_ids[:-period], [True]])
        )
        lengths = np.diff(breaks) - 1 + period
        for i in np.flatnonzero(
            lengths >= max(periodicity.min_words, periodicity.min_repeats * period)
        ):
            periods.setdefault((int(breaks[i]), int(lengths[i])), period)
    return sorted(
        (start, period, length) for (start, length), period in periods.items()
    )


def expected_run_summary(text):
    runs = brute_force_runs(text)
    dropped_positions = {
        pos
        for start, period, length in runs
        for pos in range(start + period, start + length)
    }
    remaining_words = [
        word
        for pos, word in enumerate(split_words(text))
        if pos not in dropped_positions
    ]
    start, period, length = max(
        runs, key=lambda run: Fraction(run[2], run[1]), default=[None] * 3
    )
    return {
        "n_runs": len(runs),
        "start": start,
        "length": length,
        "period": period,
        "exponent_milli": 1000 * length // period if runs else None,
        "runs_sha256": sha256(
            "".join(f"{a},{n},{q}\n" for a, q, n in runs).encode()
        ).hexdigest(),
        "collapsed_sha256": sha256(" ".join(remaining_words).encode()).hexdigest(),
    }


def repetitive_texts():
    """Generate texts with runs of varied periods and offsets, including boundary-length, nested and overlapping runs."""
    rng = random.Random(2)
    texts = []
    for period in [*range(1, 20), 31, 32, 33, 63, 64, 100]:
        for extra in (-1, 0, 1, 40):
            run_words = (random_text(period, period).split() * 70)[
                : max(24, 3 * period) + extra
            ]
            texts.append(
                " ".join(
                    [
                        random_text(extra, rng.randrange(40)),
                        *run_words,
                        random_text(period + 500, rng.randrange(3)),
                    ]
                )
            )
    for _ in range(60):
        words = rng.choices("ab", k=rng.randint(1, 6))
        while len(words) < 300:
            words = words * rng.randint(1, 9) + rng.choices("abc", k=rng.randint(0, 3))
        texts.append(" ".join(words[rng.randrange(20) :]))
    previous, fibonacci = ["b"], ["a"]
    while len(fibonacci) < 2500:
        previous, fibonacci = fibonacci, fibonacci + previous
    return [
        *texts,
        " ".join(fibonacci),
        "same " * 5000,
        " ".join(rng.choices("ab", k=3000)),
    ]


@pytest.mark.parametrize(
    "periodicity",
    [PeriodicityConfig(), PeriodicityConfig(2, 2), PeriodicityConfig(50, 5)],
)
def test_runs_merged_across_tiles_match_brute_force(spark, periodicity):
    input_df = documents(spark, repetitive_texts())
    rows = collect_dicts(periodic_runs.annotate_runs(input_df, periodicity))
    assert sum(len(row["runs"]) for row in rows) > 100
    for row in rows:
        assert [tuple(run.values()) for run in row["runs"]] == brute_force_runs(
            row["text"], periodicity
        )


def test_summary_reports_highest_exponent_run_and_collapsed_text_hash(spark):
    texts = repetitive_texts()
    summaries = index_by_key(jobs.summarise_runs(documents(spark, texts)), "doc_id")
    assert summaries == {
        doc_id: {"doc_id": doc_id, **expected_run_summary(text)}
        for doc_id, text in enumerate(texts)
    }


def test_edge_case_rows_are_summarised_independently(odd):
    input_df = with_internal_column_names(odd, "runs", "strongest", "period", "octave")
    collect_checked_rows(periodic_runs.annotate_runs(input_df), input_df)
    expected = Counter(
        (row["doc_id"], *expected_run_summary(row["text"]).values())
        for row in collect_dicts(odd)
    )
    assert Counter(map(tuple, jobs.summarise_runs(input_df).collect())) == expected


def test_collapse_keeps_first_period_and_surrounding_whitespace(spark):
    texts = ["Title\n\n" + "é b\tc\n" * 9 + " end.\n", "a b c " * 7, None, ""]
    input_df = with_internal_column_names(documents(spark, texts), "runs")
    collapsed_df = collapse_runs(input_df)
    assert collapsed_df.columns == input_df.columns
    actual = [
        (row["text"], row["n_chars"])
        for _, row in sorted(index_by_key(collapsed_df, "doc_id").items())
    ]
    assert actual == [
        ("Title\n\né b\tc\n end.\n", 19),
        (texts[1], 42),
        (None, 0),
        ("", 0),
    ]


def test_very_long_repetition_is_detected_as_single_run(spark):
    input_df = documents(spark, [f"start {(random_text(1, 40_000) + ' ') * 5}"])
    assert find_runs(input_df).first().runs == [(1, 40_000, 200_000)]


def test_empty_input_returns_no_rows(nothing):
    assert (
        jobs.summarise_runs(nothing).collect() == collapse_runs(nothing).collect() == []
    )


@given(st.lists(st.integers(0, 1), min_size=1, max_size=60))
def test_z_function_returns_longest_common_prefix_lengths(items):
    def get_lcp_length(pos):
        return max(
            size
            for size in range(len(items) - pos + 1)
            if items[:size] == items[pos : pos + size]
        )

    assert z_function(items, len(items)) == list(map(get_lcp_length, range(len(items))))
