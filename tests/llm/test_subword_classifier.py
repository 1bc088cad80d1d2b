"""Tests for the subword classifier's features, gradients and held-out accuracy. Most texts are synthetic."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from notchwork.llm import jobs
from notchwork.llm.subword_classifier import TrainingConfig, SubwordClassifier
from notchwork.llm.subwords import FeatureBags, Embeddings, EmbeddingConfig, softmax
from notchwork.sources.folders import create_local_df
from tests.llm.corpus import documents, collect_checked_rows, with_internal_column_names
from tests.support import index_by_key, collect_dicts

SHAPE = EmbeddingConfig(n_classes=3, bucket_bits=14)
DESCENT = TrainingConfig(n_rounds=2, min_steps=300)
ENDINGS = ["ing", "ción", "$$$"]
TEXTS = [
    "the cat the cat sat",
    "",
    " \n",
    "é\U0001f600 a a b b",
    "x" * 300,
    "Case case, <b>",
]


def with_ending(seed):
    """Generate a text of random words unique to it, so that only their suffix predicts the class."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bdfhklmprstv", k=6)) + ENDINGS[seed % 3]
        for _ in range(rng.randint(3, 30))
    )


def make_labels_df(spark, pairs):
    return create_local_df(spark, pairs, "doc_id long, label int")


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, map(with_ending, range(300)))


@pytest.fixture(scope="module")
def model(spark, corpus):
    return SubwordClassifier.fit(
        corpus, make_labels_df(spark, [(n, n % 3) for n in range(150)]), SHAPE, DESCENT
    )


def test_features_are_words_bigrams_char_ngrams_and_end_token():
    for text, (_, feature_weights) in zip(
        TEXTS, FeatureBags.of(pa.array(TEXTS), (2, 3, 4), 31).shares(), strict=True
    ):
        words = text.split()
        bigrams = [
            ("pair", prev, word) if prev != word else ("twice",)
            for prev, word in zip([None, *words], words)
        ]
        char_ngrams = [
            f" {word} "[i : i + n]
            for word in words
            for n in (2, 3, 4)
            for i in range(len(word) + 3 - n)
        ]
        features = Counter(
            [("end",), *(("word", word) for word in words), *bigrams, *char_ngrams]
        )
        assert sorted(feature_weights) == pytest.approx(
            sorted(count / features.total() for count in features.values())
        )


def test_sgd_step_follows_numerical_cross_entropy_gradient():
    weights = np.random.default_rng(0).normal(size=(2**3 + 2, 4))
    buckets = np.array([1, 4, 6])
    feature_weights = np.array([0.5, 0.3, 0.2])
    lr = 0.01

    def compute_loss(params):
        return -np.log(softmax(params[-2:] @ (feature_weights @ params[buckets]))[1])

    perturbations = 1e-6 * np.eye(weights.size).reshape(-1, *weights.shape)
    gradient = np.reshape(
        [
            (compute_loss(weights + delta) - compute_loss(weights - delta)) / 2e-6
            for delta in perturbations
        ],
        weights.shape,
    )
    model = Embeddings(EmbeddingConfig(dimensions=4, bucket_bits=3), weights.copy())
    model.step(buckets, feature_weights, 1, lr)
    mean = feature_weights @ weights[buckets]
    assert weights[:-2] - model.vectors == pytest.approx(
        lr / (feature_weights @ feature_weights) * gradient[:-2], abs=1e-8
    )
    assert weights[-2:] - model.output == pytest.approx(
        lr / (1 + mean @ mean) * gradient[-2:], abs=1e-8
    )


def test_classifies_out_of_vocabulary_texts_by_subwords(spark, corpus, model):
    held_out_df = corpus.where("doc_id >= 150").withColumn(
        "shares", model.probabilities(spark, F.col("text"))
    )
    assert all(
        row["shares"][row["doc_id"] % 3] > 0.7 for row in collect_dicts(held_out_df)
    )


def test_score_matches_softmax_of_mean_embedding_for_edge_case_rows(odd, model):
    input_df = with_internal_column_names(odd, "score", "label", "shard")
    for row in collect_checked_rows(model.score(input_df), input_df):
        ((buckets, feature_weights),) = next(
            SHAPE.bags(pa.array([row["text"] or ""]))
        ).shares()
        mean = feature_weights @ model.embeddings.vectors[buckets]
        assert row["score"] == pytest.approx(
            softmax(model.embeddings.output @ mean)[1], abs=1e-4
        )


def test_fit_ignores_invalid_labels_duplicates_and_row_order(spark, corpus, model):
    valid_labels = [(n, n % 3) for n in range(150)]
    labels_df = make_labels_df(
        spark,
        [
            (200, None),
            (None, 1),
            (201, 3),
            (202, 0),
            (202, 1),
            (9999, 1),
            *valid_labels * 2,
        ],
    )
    retrained_model = SubwordClassifier.fit(
        corpus.union(corpus).repartition(5), labels_df, SHAPE, DESCENT
    )
    assert np.array_equal(retrained_model.embeddings.weights, model.embeddings.weights)


def test_fit_handles_edge_case_rows_and_respects_max_examples(spark, odd, corpus):
    one_round_config = TrainingConfig(n_rounds=1, min_steps=20)
    trained_model = SubwordClassifier.fit(
        odd,
        odd.select("doc_id", F.isnull("text").alias("label")),
        SHAPE,
        one_round_config,
    )
    assert (
        np.isfinite(trained_model.embeddings.weights).all()
        and trained_model.embeddings.vectors.any()
    )
    labels_df = corpus.select("doc_id", F.lit(0).alias("label"))
    single_example_model = SubwordClassifier.fit(
        corpus,
        labels_df,
        SHAPE,
        TrainingConfig(max_examples=1, n_rounds=1, min_steps=1),
    )
    assert 0 < single_example_model.embeddings.vectors.any(axis=1).sum() < 1000


def test_untrained_model_scores_uniformly_and_empty_input_returns_no_rows(
    spark, corpus, nothing
):
    untrained_model = SubwordClassifier.fit(nothing, make_labels_df(spark, []))
    assert untrained_model.score(corpus).select("score").distinct().collect() == [
        (0.5,)
    ]
    assert untrained_model.score(nothing).collect() == []


def test_loaded_model_filter_matches_original_model_scores(
    spark, corpus, model, tmp_path
):
    model.save(spark, str(tmp_path))
    filtered_df = SubwordClassifier.load(spark, str(tmp_path)).keep_likely(corpus, 0.7)
    assert index_by_key(filtered_df, "doc_id") == index_by_key(
        model.score(corpus).where("score >= 0.7").drop("score"), "doc_id"
    )


def test_quality_job_classifies_held_out_documents_accurately(spark, medium_data):
    scored = index_by_key(jobs.quality_scores(spark, medium_data), "doc_id")
    assert len(scored) == pq.read_metadata(f"{medium_data}/documents.parquet").num_rows
    for doc_id, row in scored.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert row["predicted"] == (row["score"] >= 0.7)
    labels = pq.read_table(f"{medium_data}/labels.parquet").to_pylist()
    held_out = [
        (row["quality"], scored[row["doc_id"]])
        for row in labels
        if scored[row["doc_id"]]["held_out"]
    ]
    confusion = Counter((label, row["predicted"]) for label, row in held_out)
    assert confusion[1, 1] >= 30 * confusion[1, 0] and confusion[0, 0] >= max(
        3 * confusion[0, 1], 5
    )
