"""Test column expressions against hand-computed expected values."""

import csv
import io
import math
import random

import pytest
from pyspark.sql import functions as F

from notchwork.functions import (
    csv_fields,
    dates,
    json_fields,
    numbers,
    ratios,
    scale,
    text,
    tone,
)
from notchwork.sources.folders import create_local_df
from tests.support import close, day, collect_dicts

NAN, INF = math.nan, math.inf


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function, given its input types and ``(*inputs, expected)`` cases."""

    def assert_cases(column_fn, input_types, cases):
        schema = ", ".join(
            f"c{i} {dtype}" for i, dtype in enumerate(input_types.split())
        )
        df = create_local_df(spark, [case[:-1] for case in cases], schema)
        results = collect_dicts(
            df.select(column_fn(*map(F.col, df.columns)).alias("result"))
        )
        for case, row in zip(cases, results, strict=True):
            assert close(row["result"], case[-1]), (case, row)

    return assert_cases


def test_shift_rating_truncates_toward_zero_and_clamps_to_scale(check):
    cases = [
        ("A", 1.9, "A-"),
        ("A", -0.1, "A+"),
        ("AAA", -0.9, "AAA"),
        ("AA", -1e300, "AAA"),
        ("C", INF, "D"),
        ("A", None, "A"),
        ("A", NAN, "A"),
        ("bbb", 3.0, "bbb"),
        (None, 3.0, None),
    ]
    check(scale.shift_rating, "string double", cases)


def test_shift_leaves_scale_checks_bounds_after_truncation(check):
    cases = [
        ("AAA", -0.9, False),
        ("AAA", -1.0, True),
        ("D", 0.9, False),
        ("D", 1.0, True),
    ]
    check(scale.shift_leaves_scale, "string double", cases)


def test_ratios_return_null_instead_of_infinity(check):
    check(
        ratios.debt_to_equity,
        "double",
        [(0.5, 1.0), (2.0, -2.0), (1.0, None), (INF, None), (NAN, None)],
    )
    pairs = [
        (0.2, 0.5),
        (0.2, 0.0),
        (0.2, INF),
        (0.2, -INF),
        (0.2, None),
        (NAN, 0.5),
        (1e308, 1e-9),
    ]
    unfloored = [0.4] + [None] * 6
    floored = [0.4, 20.0] + [None] * 5
    check(
        ratios.interest_coverage,
        "double double",
        [(*pair, value) for pair, value in zip(pairs, unfloored)],
    )
    check(
        ratios.floored_interest_coverage,
        "double double",
        [(*pair, value) for pair, value in zip(pairs, floored)],
    )


def test_clamp_returns_null_for_nan(check):
    cases = [(5.0, 2.0), (-5.0, -2.0), (0.5, 0.5), (NAN, None), (None, None)]
    check(lambda value: numbers.clamp(value, -2.0, 2.0), "double", cases)


def test_sparse_to_dense(check):
    cases = [
        ([], [], [0.0] * 4),
        ([0, 3], [1.0, 2.0], [1.0, 0.0, 0.0, 2.0]),
        ([1], [5.0], [0.0, 5.0, 0.0, 0.0]),
    ]
    check(
        lambda indices, values: numbers.sparse_to_dense(indices, values, 4),
        "array<int> array<double>",
        cases,
    )


def test_words_split_on_any_unicode_whitespace(check):
    spaced_text = "A".join(text.WHITE_SPACE)
    n_words = len(text.WHITE_SPACE) - 1
    check(text.word_count, "string", [(spaced_text, n_words), (" \xa0", 0), ("a-b", 1)])
    check(
        text.clean_text,
        "string",
        [(spaced_text, " ".join("a" * n_words)), (" \xa0", ""), ("É, É", "é, é")],
    )


def test_terms_have_at_least_two_code_points(check):
    check(
        text.terms,
        "string",
        [("It's A_1, Café! \U0001d41a", ["it", "a_1", "café"]), ("", [])],
    )


def test_ids_are_padded_but_never_truncated(check):
    check(
        lambda number: text.format_padded_id("ART", number, 6),
        "bigint",
        [(7, "ART000007"), (12345678, "ART12345678")],
    )


def test_article_url(check):
    cases = [
        (
            "Daily Wire",
            day("2024-03-09"),
            "Q1: Up  Again",
            "https://www.dailywire.com/news/2024/03/09/q1:-up--again",
        ),
        (None, day("2024-03-09"), "X", "https://www..com/news/2024/03/09/x"),
    ]
    # The outlet and its URLs are synthetic test data.
    check(text.article_url, "string date string", cases)


def test_weeks_start_on_monday(check):
    sunday = day("2024-03-10")
    monday = day("2024-03-11")
    check(dates.week_start, "date", [(sunday, day("2024-03-04")), (monday, monday)])
    check(
        lambda value: dates.calendar_parts(value)["dayofweek"],
        "date",
        [(sunday, 6), (monday, 0)],
    )


def test_softmax_is_numerically_stable_and_ties_resolve_to_first_class(check):
    scores = {"negative": 0.25, "neutral": 0.25, "positive": 0.5}
    check(
        tone.softmax,
        "array<double>",
        [([x, x, x + math.log(2)], scores) for x in (0.0, 900.0, -900.0)],
    )
    check(
        tone.tone_of_logits,
        "array<double>",
        [([1.0, 1.0, 1.0], -1), ([0.0, 1.0, 1.0], 0), ([0.0, 1.0, 2.0], 1)],
    )
    invalid_logits = [
        None,
        [],
        [1.0, 2.0],
        [1.0] * 4,
        [None, 1.0, 2.0],
        [1.0, NAN, 2.0],
        [1.0, 2.0, -INF],
    ]
    check(
        tone.usable_logits,
        "array<double>",
        [(logits, False) for logits in invalid_logits],
    )


def test_split_record_round_trips_csv_writer_output(check):
    rng = random.Random(1)
    cases = []
    for _ in range(300):
        fields = [
            "".join(rng.choices('a,"\n\r\\ é', k=rng.randrange(5)))
            for _ in range(rng.randint(1, 4))
        ]
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        cases.append((buffer.getvalue().removesuffix("\r\n"), fields))
    malformed = ['"open', 'a"b', '"a"b', '"a" ,b', '"a""']
    check(
        csv_fields.split_record,
        "string",
        [*cases, ("", [""]), *((record, None) for record in malformed)],
    )


def test_object_keys_requires_a_single_valid_json_object(check):
    rejected = [
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1}{"a": 1}',
        '[{"a": 1}]',
        "{'a': 1}",
        '{"a": 1',
        "1 + 1",
        "",
        None,
    ]
    cases = [
        ('{"a": null, "b": "}"}', ["a", "b"]),
        ("{}", []),
        *((response, None) for response in rejected),
    ]
    check(json_fields.object_keys, "string", cases)
