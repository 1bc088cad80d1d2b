"""Fuzz tests that run the reply parsers on thousands of randomly corrupted synthetic replies."""

import json
import random

import pytest

from notchwork.functions.text import WHITE_SPACE
from notchwork.plans.catalog import JOBS
from notchwork.sources import drafts
from notchwork.sources.schemas import METRICS, PROFILE_FIELDS
from tests.awkward_data import DRAFT_REPLIES, TOPIC_REPLIES
from tests.support import (
    assert_same_rows,
    index_by_key,
    day,
    make_df,
    with_row_numbers,
    run_sql,
    get_reference_sql,
    write_tables,
)

FUZZ_FRAGMENTS = [
    *"{}[]\",:\\/' \n\r\t\xa0-+.eE019#",
    "```",
    "null",
    "true",
    "Infinity",
    "//",
    "PRIMARY:",
    "ARTICLE:",
]


def corrupt_replies(replies: list[str | None], n_samples: int = 4000) -> list[str]:
    rng = random.Random(11)
    corrupted = []
    for reply in rng.choices([reply for reply in replies if reply], k=n_samples):
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(reply))
            reply = (
                reply[:pos]
                + rng.choice([rng.choice(FUZZ_FRAGMENTS), ""])
                + reply[pos + rng.randint(0, 1) :]
            )
        corrupted.append(reply)
    return corrupted


def make_corrupted_draft_rows(kind: str) -> list[dict]:
    common_fields = {"kind": kind, "company_id": "C", "date": day("2024-01-01")}
    return with_row_numbers(
        [
            {**common_fields, "response": reply}
            for reply in corrupt_replies(DRAFT_REPLIES[kind])
        ],
        "response_id",
    )


def parse_json_object(reply: str) -> dict | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            reply.replace("```json", "").replace("```", "").strip(WHITE_SPACE),
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_parse_profiles_matches_python_json_parser(spark):
    rows = make_corrupted_draft_rows("profile")
    parsed = index_by_key(
        drafts.parse_profiles(make_df(spark, "record_responses", rows)), "response_id"
    )
    for row in rows:
        expected = parse_json_object(row["response"])
        actual = parsed[row["response_id"]]
        assert actual["ok"] == (expected is not None), row
        for name in PROFILE_FIELDS if actual["ok"] else []:
            value = expected.get(name)
            is_int_field = name in ("year_founded", "employee_count")
            is_valid = (
                type(value) is int and -(2**63) <= value < 2**63
                if is_int_field
                else type(value) is str
            )
            assert actual[name] == (value if is_valid else None), row


def test_parse_metrics_matches_python_json_parser(spark):
    rows = make_corrupted_draft_rows("metrics")
    parsed = index_by_key(
        drafts.parse_metrics(make_df(spark, "record_responses", rows)), "response_id"
    )
    for row in rows:
        expected = {
            name: value
            for name, value in (parse_json_object(row["response"]) or {}).items()
            if name in METRICS
        }
        all_numeric = all(type(value) in (int, float) for value in expected.values())
        is_valid = (
            all_numeric
            and "operating_margin" in expected
            and expected.get("debt_ratio", 1) != 1
        )
        actual = parsed[row["response_id"]]
        assert actual["ok"] == is_valid, row
        assert {name: actual[name] for name in METRICS if actual[name] is not None} == (
            expected if is_valid else {}
        ), row


@pytest.mark.parametrize(
    "name",
    [
        "classify_article_topics",
        "parse_article_responses",
        "parse_full_article_responses",
    ],
)
def test_labelled_line_parsers_match_reference_sql(spark, tmp_path, name):
    replies = [
        {"article_id": f"A{i}", "response": reply}
        for i, reply in enumerate(corrupt_replies(TOPIC_REPLIES))
    ]
    data_dir = write_tables(
        tmp_path,
        topic_responses=with_row_numbers(replies, "response_id"),
        record_responses=make_corrupted_draft_rows("article"),
    )
    assert_same_rows(
        JOBS[name](spark, data_dir), run_sql(data_dir, get_reference_sql(name))
    )
