"""Compare the Katz backoff model with an in-memory reference and check its normalisation."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from notchwork.llm import katz, packets
from notchwork.llm.good_turing import FIXED_POINT_SCALE, Discounts
from notchwork.llm.word_blocks import ANY, BOUNDARY, UNKNOWN
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    random_text,
    collect_checked_rows,
    with_internal_column_names,
)
from tests.support import collect_dicts


def assert_scores_match_reference(rows, reference_model):
    for row in rows:
        expected = reference_model.figures(row["text"])
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, rel=1e-9
        )


def test_scores_edge_cases_in_training_and_held_out_sets(odd):
    input_df = with_internal_column_names(odd, "score", "n_tokens")
    rows = collect_checked_rows(
        katz.fit_and_score(input_df, F.col("doc_id") % 3 != 0), input_df
    )
    assert_scores_match_reference(
        rows,
        brute_force.ReferenceKatzModel(
            [row["text"] for row in rows if row["doc_id"] and row["doc_id"] % 3]
        ),
    )


def test_saved_partitioned_model_with_frequent_bigram_scores_new_texts(spark, tmp_path):
    texts = [
        random_text(seed, 12, n_distinct=60).replace(" ", " of the ")
        for seed in range(30)
    ]
    katz.fit(
        documents(spark, texts).coalesce(2), str(tmp_path / "model"), shard_tokens=200
    )
    model = katz.KatzModel(spark, str(tmp_path / "model"))
    assert sorted(path.name for path in (tmp_path / "model/contexts").iterdir()) == [
        "partition=0",
        "partition=1",
    ]
    assert model.estimates.common_pair_counts.tolist() == [330]

    new_docs_df = documents(
        spark,
        [
            *texts[:3],
            "unseen of the of the unseen words",
            "the of",
            random_text(99, 50, 80),
            None,
        ],
    )
    assert_scores_match_reference(
        collect_dicts(model.score(new_docs_df.coalesce(2))),
        brute_force.ReferenceKatzModel(texts),
    )


def test_probabilities_sum_to_one_in_every_context():
    model = brute_force.ReferenceKatzModel(
        [random_text(seed, 40, n_distinct=25) for seed in range(30)]
        + ["always this"] * 9
    )
    words = [*model.followers[()], "unknown"]
    for context in [*model.followers, ("unknown", "ka1"), ("ka1", "unknown")]:
        assert sum(model.probability(context, word) for word in words) == pytest.approx(
            1, abs=1e-12
        )


def test_saved_model_probabilities_sum_to_one(spark, tmp_path):
    texts = [
        random_text(seed, 12, n_distinct=40).replace(" ", " of the ")
        for seed in range(30)
    ] + ["always this"] * 9
    model = katz.fit(
        documents(spark, texts).coalesce(2), str(tmp_path / "model"), shard_tokens=200
    )
    estimates = model.estimates

    def read_model_table(table_name):
        shards = spark.read.parquet(f"{model.folder}/{table_name}").collect()
        return [
            row
            for shard in shards
            for row in zip(*packets.deserialize_packet(shard.packet), strict=True)
        ]

    counts = Counter()
    for prev1, word_id, prev2, count in read_model_table("trigrams"):
        counts.update({(prev1, prev2, word_id): count, (prev1, ANY, word_id): count})
    contexts = {
        (prev1, prev2): stats for prev1, prev2, *stats in read_model_table("contexts")
    }
    assert set(contexts) == {key[:2] for key in counts}
    word_ids = [BOUNDARY, UNKNOWN, *(row.number for row in model.vocabulary.collect())]
    unigram_probs = 10 ** estimates.word_log_probability(
        estimates.word_counts[np.array(word_ids)]
    )

    def compute_probabilities(prev1, prev2):
        total, log_weight = contexts[prev1, prev2]
        ngram_counts = np.array([counts[prev1, prev2, word_id] for word_id in word_ids])
        order, backoff_probs = (
            (1, unigram_probs)
            if prev2 == ANY
            else (2, compute_probabilities(prev1, ANY))
        )
        return np.where(
            ngram_counts > 0,
            estimates.discounts[order].kept(ngram_counts) / (total * FIXED_POINT_SCALE),
            10**log_weight * backoff_probs,
        )

    for context in contexts:
        assert compute_probabilities(*context).sum() == pytest.approx(1, abs=1e-12)


def test_discounts_match_katz_formula():
    count_of_counts = [1000, 300, 150, 90, 60, 45]
    correction = 6 * 45 / 1000
    ratios = [
        (
            (count + 1) * count_of_counts[count] / count_of_counts[count - 1] / count
            - correction
        )
        / (1 - correction)
        for count in range(1, 6)
    ]
    discounted_counts = (
        Discounts.estimate(count_of_counts).kept(np.arange(1, 6)) / FIXED_POINT_SCALE
    )
    assert discounted_counts / np.arange(1, 6) == pytest.approx(ratios, abs=1e-4)


@pytest.mark.parametrize(
    "n_seen", [[0] * 6, [5, 0, 0, 0, 0, 0], [1, 9, 9, 9, 9, 9], [10, 50, 1, 0, 3, 0]]
)
def test_degenerate_counts_leave_mass_for_seen_and_unseen_ngrams(n_seen):
    counts = np.arange(1, 9)
    discounts = Discounts.estimate(n_seen)
    assert (discounts.kept(counts) > 0).all() and (discounts.taken(counts) > 0).all()


def test_empty_model_scores_zero_and_empty_input_returns_no_rows(spark, nothing):
    model = katz.fit(nothing)
    (row,) = collect_dicts(model.score(documents(spark, ["two words"])))
    assert [
        row[name]
        for name in ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    ] == [3, 0, 0, 0, 0]
    assert model.score(nothing).count() == 0


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(*[st.sampled_from([0, 1, 255, 256, 2**35])] * 3)),
    st.sampled_from([1, 20]),
)
def test_packets_round_trip_and_group_like_tuples(rows, n_repeats):
    rows = rows * n_repeats
    columns = list(np.array(rows, np.int64).reshape(-1, 3).T)
    deserialized = packets.deserialize_packet(
        packets.serialize_packet(*columns, columns[0] / 3)
    )
    assert [column.tolist() for column in deserialized] == [
        column.tolist() for column in (*columns, columns[0] / 3)
    ]
    *distinct_keys, counts = packets.sum_by_key(columns, 1)
    assert list(zip(*distinct_keys, strict=True)) == sorted(set(rows))
    assert packets.lookup_values(columns[::-1], distinct_keys, counts)[0].tolist() == [
        rows.count(row[::-1]) for row in rows
    ]
