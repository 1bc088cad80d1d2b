"""Tests for quality metrics, quantile sketches and the outlier thresholds derived from them."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from notchwork.llm import quality, quantiles
from notchwork.sources.folders import create_local_df
from tests.llm import brute_force
from tests.llm.corpus import (
    SCHEMA,
    documents,
    random_text,
    collect_checked_rows,
    with_internal_column_names,
)
from tests.support import index_by_key, get_physical_plan, collect_dicts


def test_metrics_and_rules_handle_edge_case_rows(odd):
    input_df = with_internal_column_names(odd, "kept", "n_words", "unusual")
    result_df = quality.apply_quality_rules(quality.add_quality_metrics(input_df))
    for row in collect_checked_rows(result_df, input_df):
        assert brute_force.quality_counts(row["text"]).items() <= row.items()
        assert row["kept"] == (not row["base_failed"])
    assert "Python" not in get_physical_plan(
        quality.add_quality_metrics(input_df)
    ) + get_physical_plan(result_df)


def test_fixed_rules_at_boundary_values(spark):
    half_repeated = f"{random_text(1, 15)} {random_text(2, 30)} {random_text(1, 15)}"
    texts = [
        random_text(0, 49),
        random_text(0, 50),
        half_repeated,
        f"{random_text(1, 15)} {random_text(2, 29)} {random_text(1, 15)}",
    ]
    results = index_by_key(
        quality.apply_quality_rules(
            quality.add_quality_metrics(documents(spark, texts))
        ),
        "doc_id",
    )
    assert [results[doc_id]["base_failed"] for doc_id in range(4)] == [
        True,
        False,
        False,
        True,
    ]


def test_thresholds_are_per_group_and_small_groups_fall_back_to_language(spark):
    def make_tabular(seed):
        return random_text(seed, 60).replace(" ", " | ", 20)

    def make_long_words(seed):
        return random_text(seed, 60).replace(" ", "ungskeit ")

    def make_plain(seed):
        return random_text(seed, 60)

    baseline = (
        [("en", "web", make_plain)] * 200
        + [("en", "tables", make_tabular)] * 50
        + [("de", "web", make_long_words)] * 50
    )
    expected_flags = {
        ("en", "web", make_tabular): ["symbols_per_word"],
        ("en", "web", make_long_words): ["word_length"],
        ("de", "web", make_plain): ["word_length"],
        ("de", "rare", make_long_words): [],
        ("en", None, make_long_words): ["word_length"],
        (None, None, make_tabular): ["symbols_per_word"],
    }
    rows = [
        (i, make_text(i), lang, source, 0)
        for i, (lang, source, make_text) in enumerate([*expected_flags, *baseline])
    ]
    results = index_by_key(
        quality.apply_quality_rules(
            quality.add_quality_metrics(create_local_df(spark, rows, SCHEMA))
        ),
        "doc_id",
    )
    assert [results[doc_id]["unusual"] for doc_id in range(len(rows))] == [
        *expected_flags.values(),
        *[[]] * len(baseline),
    ]
    assert all(row["kept"] == (not row["unusual"]) for row in results.values())


def test_outlier_filter_matches_reference_implementation(spark):
    rng = random.Random(3)
    rules = quality.QualityRules(spreads=1.0)
    gamma = (1 + quantiles.RELATIVE_ERROR) / (1 - quantiles.RELATIVE_ERROR)
    rows = []
    for i, group_size in enumerate([1, 2, 5, 11, 12, 13, 30, 49, 50, 200]):
        for _ in range(group_size):
            text = random_text(rng.random(), 60).replace(
                " ", "# ", int(rng.expovariate(1 / (1 + 3 * (i % 4))))
            )
            text = text.replace(
                " ", "ungskeit ", int(rng.expovariate(1 / (1 + 4 * (i % 3))))
            )
            rows.append((len(rows), text, ["en", "de", None][i % 3], f"source {i}", 0))
    results = collect_dicts(
        quality.apply_quality_rules(
            quality.add_quality_metrics(create_local_df(spark, rows, SCHEMA)), rules
        )
    )

    def is_inlier(row, signal, count_col):
        values, n_prior = [], rules.parent_weight
        for keys in ([], ["lang"], ["lang", "source"]):
            prior_samples = [
                values[-(-(2 * i + 1) * len(values) // (2 * n_prior)) - 1]
                for i in range(n_prior)
                if values
            ]
            group_rows = [
                other
                for other in results
                if all(other[key] == row[key] for key in keys)
            ]
            values = sorted(
                prior_samples
                + [
                    max(other[count_col] / other["n_words"], 1e-6)
                    for other in group_rows
                ]
            )
        exact_quartiles = np.quantile(values, [0.25, 0.75], method="inverted_cdf")
        q1, q3 = (
            2 * gamma ** math.ceil(math.log(value, gamma)) / (gamma + 1)
            for value in exact_quartiles
        )
        margin = max(q3 - q1, rules.least_spread[signal])
        return q1 - margin <= row[count_col] / row["n_words"] <= q3 + margin

    assert 20 < sum(not row["kept"] for row in results) < 150
    for row in results:
        signals = ("word_length", "word_chars"), ("symbols_per_word", "n_symbols")
        assert row["kept"] == all(is_inlier(row, *signal) for signal in signals)


def test_merged_partial_sketches_give_accurate_quantiles(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 5000), np.zeros(100))
    input_df = create_local_df(
        spark, enumerate([*values, None]), "id long, value double"
    )
    probabilities = {"low": 0.01, "middle": 0.5, "high": 0.99}
    partial_sketches = quantiles.sketch(
        input_df.withColumn("part", F.col("id") % 7), ["part"], "value"
    )
    (merged,) = collect_dicts(quantiles.quantiles(partial_sketches, [], probabilities))
    assert [merged] == collect_dicts(
        quantiles.quantiles(quantiles.sketch(input_df, [], "value"), [], probabilities)
    )
    exact = {
        name: np.quantile(values, prob, method="inverted_cdf")
        for name, prob in probabilities.items()
    }
    assert merged == pytest.approx(
        {"count": 5100, **exact}, rel=quantiles.RELATIVE_ERROR, abs=2e-6
    )


def test_empty_input_returns_no_rows(nothing):
    assert (
        quality.apply_quality_rules(quality.add_quality_metrics(nothing))
        .select("kept")
        .collect()
        == []
    )
