"""Tests for rule-based and model-based URL classification on synthetic URLs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from notchwork.llm import jobs
from notchwork.llm.urls import UrlModel, classify_urls, build_rule_table
from notchwork.sources.folders import create_local_df
from tests.llm.corpus import collect_checked_rows, with_internal_column_names
from tests.support import get_physical_plan, collect_dicts

RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "a.example.org/e": "allow",
    "com/de/": "block",
}
LABELLED_URL_SCHEMA = "url string, blocked boolean"
BLOCK_ALL_MODEL = UrlModel([0.0] * 8, 1.0)


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        "https://WWW.Example.ORG/es/Page?next=/x#y": (
            "www.example.org",
            "/es/Page",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://a.example.org/es/": (
            "a.example.org",
            "/es/",
            "a.example.org/e",
            "allow",
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://org/": ("org", "/", "org/", "allow"),
        "http://example.org?to=http://b.com/de/": ("example.org", "", None, "block"),
        "ftp://É.borg/a\nb#/c": ("É.borg", "/a\nb", None, "block"),
        f"http://a.org/{'é' * 50_000}": ("a.org", f"/{'é' * 50_000}", "org/", "allow"),
        "example.org/es/": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    pages_df = create_local_df(
        spark, [(None, url) for url in expected] * 2, "page_id long, url string"
    )
    input_df = with_internal_column_names(pages_df, "host", "rule", "verdict")
    for row in collect_checked_rows(
        classify_urls(input_df, BLOCK_ALL_MODEL, build_rule_table(spark, RULES)),
        input_df,
    ):
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == expected[
            row["url"]
        ]


def test_url_verdicts_job_matches_brute_force_on_thousands_of_rules(spark, tmp_path):
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "org", ""], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("ab/", k=rng.randint(1, 6)))

    rules = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(3000)
    }
    url_parts = [generate_host_and_path() for _ in range(500)]
    rule_rows = [("".join(rule), verdict) for rule, verdict in rules.items()]
    tables = {
        "pages": (
            enumerate(f"http://{host}{path}?q=a" for host, path in url_parts),
            "page_id long, url string",
        ),
        "url_rules": (
            [*rule_rows, *rule_rows[:9], (None, "block"), ("a/", None)],
            "rule string, verdict string",
        ),
        "url_labels": ([], LABELLED_URL_SCHEMA),
    }
    for name, table in tables.items():
        create_local_df(spark, *table).write.parquet(str(tmp_path / f"{name}.parquet"))
    results = collect_dicts(jobs.url_verdicts(spark, str(tmp_path)))
    assert len(results) == 500 and len({row["rule"] for row in results}) > 100
    for row in results:
        host, path = url_parts[row["page_id"]]
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        assert (row["rule"], row["verdict"]) == (
            best_rule and "".join(best_rule),
            rules.get(best_rule, "allow"),
        )


def test_block_probability_uses_distinct_ngram_hash_buckets(spark):
    model = UrlModel([math.sin(bucket) for bucket in range(101)], intercept=-0.3)
    for host, path in [("www.é-shop.example", "/aaaaaaa/1"), ("a", ""), ("", "")]:
        padded = {"host": f"^^{host}$", "path": f"^^{path}$"}
        suffixes = [
            (part, text[start:])
            for part, text in padded.items()
            for start in range(len(text))
        ]
        ngrams = [
            (part, suffix[:length])
            for part, suffix in suffixes
            for length in (3, 4, 5)
            if len(suffix) >= length
        ]
        hashes_df = create_local_df(spark, ngrams, "part string, gram string").select(
            F.hash("part", F.split("gram", ""))
        )
        margin = (
            sum(
                model.weights[bucket]
                for bucket in {value % 101 for (value,) in hashes_df.collect()}
            )
            - 0.3
        )
        result = classify_urls(
            create_local_df(spark, [[f"http://{host}{path}"]], "url string"), model
        ).first()
        assert result.block_probability == pytest.approx(1 / (1 + math.exp(-margin)))
        assert result.verdict == ("block" if margin > 0 else "allow")


def test_model_generalizes_to_unseen_hosts(spark):
    rng = random.Random(0)

    def make_example(blocked):
        word = rng.choice(
            ["casino", "pills", "tracker"]
            if blocked
            else ["garden", "library", "weather"]
        )
        filler = "".join(rng.choices("abcdefghijklmnop", k=6))
        return (
            rng.choice(
                [
                    f"http://{filler}-{word}.example/",
                    f"http://{filler}.example/{word}/1",
                ]
            ),
            blocked,
        )

    examples = [make_example(i % 3 == 0) for i in range(600)]
    train_df = create_local_df(
        spark,
        examples[:400] + [(None, True), ("http://a.example/", None), examples[0]],
        LABELLED_URL_SCHEMA,
    )
    model = UrlModel.fit(
        with_internal_column_names(train_df, "label", "features"),
        n_buckets=2**12,
        max_examples=300,
    )
    result_df = classify_urls(
        create_local_df(spark, examples[400:], LABELLED_URL_SCHEMA).coalesce(1), model
    )
    assert (
        sum(
            (row["verdict"] == "block") == row["blocked"]
            for row in collect_dicts(result_df)
        )
        >= 196
    )
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], "allow"), ([False], "allow"), ([True], "block")]
)
def test_empty_or_single_class_training_set_gives_constant_verdict(
    spark, labels, verdict
):
    model = UrlModel.fit(
        create_local_df(
            spark,
            [("http://a.example/", label) for label in labels],
            LABELLED_URL_SCHEMA,
        ),
        n_buckets=8,
    )
    assert (
        classify_urls(
            create_local_df(spark, [("http://b.example/",)], "url string"), model
        )
        .first()
        .verdict
        == verdict
    )


def test_handles_empty_input_and_rejects_malformed_rule(spark):
    pages_df = create_local_df(spark, [], "url string")
    assert (
        classify_urls(
            pages_df, BLOCK_ALL_MODEL, build_rule_table(spark, RULES)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="host/path"):
        classify_urls(
            pages_df, BLOCK_ALL_MODEL, build_rule_table(spark, {"example.org": "allow"})
        )
