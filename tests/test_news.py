"""Test topic response parsing, reports, model inference and trained classifiers. All responses are synthetic."""

import io
import json
from collections import Counter

import pytest

from notchwork.models.text_classifier import TextClassifier
from notchwork.news import topics
from notchwork.news.topic_requests import INSTRUCTIONS, HttpCompleter
from notchwork.plans import inference, news
from notchwork.sources.folders import VersionedFolder, create_local_df
from notchwork.sources.merged_table import MergeOnReadTable
from notchwork.sources.tables import Tables
from tests.onnx_fixture import write_word_model
from tests.support import index_by_key, collect_dicts, write_tables

UNPARSED = ("others", 0.5, None, [], "unparsed")
FAILED = ("others", 0.0, None, None, "failed")


def test_parse_topic_responses(spark):
    expected = {
        "PRIMARY: 1\nCONFIDENCE: .8\nSECONDARY: 4": (
            "earnings",
            0.8,
            ["regulatory"],
            [],
            "ok",
        ),
        "PRIMARY: 1\nKEYWORDS: a, ,b": ("earnings", 0.0, None, ["a", "", "b"], "ok"),
        "Sure!\n  PRIMARY: 2 \r\nPRIMARY: -1": ("restructuring", 0.0, None, [], "ok"),
        "PRIMARY: 0\nSECONDARY: -13\nSECONDARY: None": (
            "others",
            0.0,
            ["earnings"],
            [],
            "ok",
        ),
        "PRIMARY: 15\nPRIMARY: 1": UNPARSED,
        "PRIMARY: -14": UNPARSED,
        "PRIMARY: 1\nCONFIDENCE: 85%": UNPARSED,
        "CONFIDENCE: high": UNPARSED,
        "primary: 1\nCONFIDENCE: 0.9": FAILED,
        "": FAILED,
        None: FAILED,
    }
    responses_df = create_local_df(
        spark, [(text, text) for text in expected], "reply string, response string"
    )
    assert {
        row[0]: row[1:] for row in topics.parse_responses(responses_df).collect()
    } == expected


def test_pretrained_model_scores_each_article_once_and_reads_past_the_first_window(
    spark, tmp_path
):
    texts = {
        "good": "Strong gain",
        "bad": "loss",
        "blank": "",
        "long": "filler " * 600 + "loss " * 9,
        "none": None,
    }
    articles = [
        {"article_id": article_id, "text": text} for article_id, text in texts.items()
    ]
    data_dir = write_tables(tmp_path / "data", news_articles=articles * 2)
    model = write_word_model(
        tmp_path / "model", {"gain": "positive", "loss": "negative"}
    )

    scored = index_by_key(
        inference.pretrained_sentiment_inference(
            spark, data_dir, model, str(tmp_path / "out")
        ),
        "article_id",
    )
    sentiments = {article_id: row["sentiment"] for article_id, row in scored.items()}
    assert sentiments == {
        "good": "positive",
        "bad": "negative",
        "blank": "neutral",
        "long": "negative",
    }
    assert (
        Tables(
            spark, VersionedFolder(spark, str(tmp_path / "out")).latest()
        ).sentiment_logits.count()
        == 4
    )


def test_topic_requests_are_retried_persisted_and_skipped_on_rerun(spark, tmp_path):
    articles = [
        {"article_id": text, "text": text} for text in ("easy", "flaky", "hopeless")
    ]
    data_dir = write_tables(
        tmp_path / "data",
        news_articles=[*articles, *articles, {"article_id": "no text"}],
    )
    output_dir = str(tmp_path / "out")
    call_counts = Counter()

    def fake_complete(prompt):
        call_counts[prompt] += 1
        if prompt.endswith("hopeless") or (
            prompt.endswith("flaky") and call_counts[prompt] == 1
        ):
            raise TimeoutError
        return "PRIMARY: 4"

    for _ in range(2):
        classified = index_by_key(
            inference.language_model_topic_inference(
                spark, data_dir, fake_complete, output_dir, 0
            ),
            "article_id",
        )
        statuses = {article_id: row["status"] for article_id, row in classified.items()}
        assert statuses == {"easy": "ok", "flaky": "ok", "hopeless": "failed"}
        stored_responses = index_by_key(
            MergeOnReadTable(spark, output_dir).read(), "response_id"
        ).values()
        assert Counter(row["article_id"] for row in stored_responses) == {
            "easy": 1,
            "flaky": 2,
            "hopeless": 3,
        }


def test_service_outage_fails_the_job_and_rerun_requests_only_remaining_articles(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data",
        news_articles=[{"article_id": text, "text": text} for text in "abc"],
    )
    output_dir = str(tmp_path / "out")
    health_checks = []

    def fake_complete(prompt):
        if prompt == INSTRUCTIONS:
            health_checks.append(prompt)
            if len(health_checks) == 2:
                raise ConnectionError
        return "PRIMARY: 4"

    def get_requested_ids():
        return sorted(
            row["article_id"]
            for row in collect_dicts(MergeOnReadTable(spark, output_dir).read())
        )

    with pytest.raises(ConnectionError):
        inference.language_model_topic_inference(
            spark, data_dir, fake_complete, output_dir, articles_per_delivery=2
        )
    assert get_requested_ids() == ["a", "b"]
    inference.language_model_topic_inference(
        spark, data_dir, fake_complete, output_dir, articles_per_delivery=2
    )
    assert get_requested_ids() == ["a", "b", "c"]


def test_http_completer_posts_the_prompt(monkeypatch):
    payloads = []

    def fake_urlopen(request, timeout):
        payloads.append(json.loads(request.data))
        return io.BytesIO(b'{"response": "PRIMARY: 1"}')

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    assert (
        HttpCompleter("http://models.invalid/generate", "small")(INSTRUCTIONS)
        == "PRIMARY: 1"
    )
    assert (payloads[0]["model"], payloads[0]["prompt"]) == ("small", INSTRUCTIONS)


@pytest.mark.parametrize(
    ("job", "predicted", "margin"),
    [
        (news.learned_sentiment_scorer, "sentiment", 0.1),
        (news.learned_topic_classifier, "primary_topic", 0.2),
    ],
)
def test_trained_classifiers_beat_majority_baseline_on_later_articles(
    spark, medium_data, job, predicted, margin
):
    rows = list(index_by_key(job(spark, medium_data), "article_id").values())
    train_counts = Counter(row["label"] for row in rows if row["in_training"])
    held_out_rows = [row for row in rows if row["label"] and not row["in_training"]]
    n_correct = sum(row[predicted] == row["label"] for row in held_out_rows)
    n_baseline_correct = sum(
        row["label"] == train_counts.most_common(1)[0][0] for row in held_out_rows
    )
    assert (n_correct - n_baseline_correct) / len(held_out_rows) >= margin
    assert all(
        row[predicted] in train_counts
        and 1 / len(train_counts) <= row["confidence"] <= 1
        for row in rows
    )


def test_text_classifier_handles_empty_text_and_a_single_label(spark):
    train_df = create_local_df(
        spark,
        [("up", "gain"), ("down", "loss"), ("down", "")],
        "label string, text string",
    )
    test_df = create_local_df(
        spark,
        [(text, text) for text in ("GAIN!", "loss", "")],
        "name string, text string",
    )
    predictions_df = TextClassifier.fit(train_df).predict(test_df, "guess", key="name")
    assert dict(predictions_df.select("name", "guess").collect()) == {
        "GAIN!": "up",
        "loss": "down",
        "": "down",
    }
    single_label_df = TextClassifier.fit(train_df.where("label = 'up'")).predict(
        test_df, "guess", key="name"
    )
    assert set(single_label_df.select("guess", "confidence").collect()) == {("up", 1.0)}
