"""Tests for streaming queries, covering interruptions, restarts and late-arriving data."""

import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from notchwork.models import rule_table
from notchwork.models.forest import ForestParams
from notchwork.models.layout import FeatureLayout
from notchwork.models.rating_model import RatingModel
from notchwork.models.training import train
from notchwork.plans import streams
from notchwork.sources.folders import VersionedFolder
from notchwork.sources.merged_table import MergeOnReadTable
from notchwork.sources.schemas import METRICS
from notchwork.sources.tables import Tables
from notchwork.streaming.feeds import replay_as_stream, watch
from notchwork.streaming.news import NewsArchive
from notchwork.streaming.ratings import CurrentRatings, FilingPredictions, RatingAlerts
from tests.support import make_arrow_table, assert_same_rows, index_by_key, day, stop


class FeedFolder:
    """A streaming source directory that tests write input files to."""

    def __init__(self, spark, base_dir: Path, table: str):
        self.spark = spark
        self.folder = base_dir / f"{table}.parquet"
        self.table = table
        self.folder.mkdir()

    def deliver(self, *rows: dict):
        """Atomically add a Parquet file and return a stream over the whole directory."""
        file_name = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(
            make_arrow_table(self.table, list(rows)), self.folder / f"_{file_name}"
        )
        (self.folder / f"_{file_name}").rename(self.folder / file_name)
        return watch(self.spark, self.table, str(self.folder))


def review(line_no, month, rating):
    return {
        "line_no": line_no,
        "company_id": "C",
        "date": day(f"2024-{month:02d}-01"),
        "rating": rating,
    }


def test_late_reviews_update_and_retract_alerts(spark, tmp_path):
    feed = FeedFolder(spark, tmp_path, "credit_ratings")
    alerts = RatingAlerts(spark, str(tmp_path / "alerts"))

    def ingest_and_get_alerts(*reviews):
        alerts.follow(feed.deliver(*reviews)).awaitTermination()
        return {
            line_no: (row["action"], row["notch_change"])
            for line_no, row in index_by_key(alerts.read(), "line_no").items()
        }

    assert ingest_and_get_alerts(review(1, 1, "A"), review(2, 9, "A-")) == {
        2: ("downgrade", 1)
    }
    assert ingest_and_get_alerts(review(3, 3, "BBB")) == {
        3: ("downgrade", 3),
        2: ("upgrade", -2),
    }
    assert ingest_and_get_alerts(review(4, 6, None)) == {3: ("downgrade", 3)}


def test_stream_with_trigger_interval_keeps_processing_new_files(spark, tmp_path):
    feed = FeedFolder(spark, tmp_path, "credit_ratings")
    current = CurrentRatings(spark, str(tmp_path / "current"))
    query = current.follow(feed.deliver(review(1, 1, "A")), every="200 milliseconds")
    try:
        query.processAllAvailable()
        feed.deliver(review(2, 2, "BB"))
        deadline = time.monotonic() + 60
        while current.read().first().n_reviews < 2 and time.monotonic() < deadline:
            query.processAllAvailable()
        assert query.isActive and current.read().first().rating == "BB"
    finally:
        query.stop()


def test_deduplicates_articles_regardless_of_arrival_time(spark, tmp_path):
    feed = FeedFolder(spark, tmp_path, "news_articles")
    archive = NewsArchive(spark, str(tmp_path / "archive"))
    valid_article = {
        "article_id": "whole",
        "company_id": "C",
        "date": day("2001-01-01"),
        "text": "",
        "author": "A",
    }
    invalid_article = {"article_id": "lacking", "text": "x"}
    for _ in range(2):
        archive.follow(
            feed.deliver(valid_article, invalid_article, valid_article)
        ).awaitTermination()
    assert_same_rows(
        archive.accepted(), make_arrow_table("news_articles", [valid_article])
    )
    assert archive.quarantined().select("article_id", "reason").collect() == [
        ("lacking", "no company_id, no date")
    ]


def test_multi_file_table_replays_in_micro_batches_without_staging(spark, tmp_path):
    feed = FeedFolder(spark, tmp_path, "credit_ratings")
    for line_no, (month, rating) in enumerate([(5, "B"), (2, "AAA"), (7, None)]):
        feed.deliver(review(line_no, month, rating))
    current = CurrentRatings(spark, str(tmp_path / "current"))
    query = current.follow(
        replay_as_stream(
            Tables(spark, str(tmp_path)), "credit_ratings", str(tmp_path / "staging")
        )
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1, 1]
    assert not (tmp_path / "staging").exists()
    assert current.read().collect() == [
        ("C", day("2024-07-01"), "B", day("2024-05-01"), None, 3)
    ]


def test_streamed_predictions_match_batch_scoring_and_restart_reuses_model(
    spark, small_data, tmp_path
):
    first_run_df = streams.stream_score_filings(spark, small_data, str(tmp_path)).where(
        "rating IS NOT NULL"
    )
    majority_class = (
        first_run_df.where("date < '2024-07-01'")
        .selectExpr("mode(rating, true)")
        .first()[0]
    )
    holdout_df = first_run_df.where("date >= '2024-07-01'")
    assert (
        holdout_df.where("rating = predicted_rating").count()
        > holdout_df.where(holdout_df.rating == majority_class).count()
    )
    streamed_df = streams.stream_score_filings(spark, small_data, str(tmp_path)).drop(
        "rating"
    )
    (model_version,) = VersionedFolder(spark, str(tmp_path / "model")).all()
    batch_df = RatingModel.load(spark, model_version.path).predict(
        Tables(spark, small_data).financial_metrics
    )
    assert_same_rows(streamed_df, batch_df.select(streamed_df.columns).toArrow())


def test_stream_switches_to_multi_pass_scoring_and_back_without_duplicates(
    spark, small_data, tmp_path, monkeypatch
):
    filings_df = Tables(spark, small_data).financial_metrics
    model_path = str(tmp_path / "model")
    feed_dir = tmp_path / "feed"
    labelled_df = filings_df.selectExpr(
        "*", "IF(debt_ratio > 0.5 OR roa < 0, 'B', 'A') AS rating"
    )
    train(
        labelled_df, FeatureLayout(METRICS), params=ForestParams(n_trees=2, max_depth=4)
    ).save(spark, model_path)
    filings_table = pq.read_table(f"{small_data}/financial_metrics.parquet")
    predictions = FilingPredictions(spark, str(tmp_path))
    assert predictions.read().isEmpty()
    feed_dir.mkdir()

    def write_batch(batch_index: int) -> None:
        pq.write_table(
            filings_table[batch_index::3], feed_dir / f"{batch_index}.parquet"
        )

    def process_available_files() -> None:
        predictions.follow(
            watch(spark, "financial_metrics", str(feed_dir)), model_path
        ).awaitTermination()

    write_batch(0)
    process_available_files()
    with monkeypatch.context() as batch_limit_patch:
        batch_limit_patch.setattr(rule_table, "NODES_PER_BATCH", 2)
        write_batch(1)
        with monkeypatch.context() as failure_patch, pytest.raises(
            StreamingQueryException, match="Stop"
        ):
            original_add = MergeOnReadTable.add
            failure_patch.setattr(
                MergeOnReadTable, "add", lambda *args: stop(original_add(*args))
            )
            process_available_files()
        process_available_files()
    write_batch(2)
    process_available_files()
    streamed_df = predictions.read()
    assert_same_rows(
        streamed_df,
        RatingModel.load(spark, model_path)
        .predict(filings_df)
        .select(streamed_df.columns)
        .toArrow(),
    )


def test_single_file_batch_is_scored_on_all_cores(spark, tmp_path, monkeypatch):
    labelled_df = spark.range(20).selectExpr(
        "double(id) AS roa", "IF(id < 10, 'B', 'A') AS rating"
    )
    train(labelled_df, FeatureLayout(["roa"]), params=ForestParams(n_trees=2)).save(
        spark, str(tmp_path / "model")
    )
    (tmp_path / "feed").mkdir()
    filings = [
        {"line_no": line_no, "company_id": "A", "roa": float(line_no)}
        for line_no in range(60)
    ]
    pq.write_table(
        make_arrow_table("financial_metrics", filings),
        tmp_path / "feed" / "only.parquet",
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    predictions = FilingPredictions(spark, str(tmp_path))
    feed = watch(spark, "financial_metrics", f"{tmp_path}/feed")
    predictions.follow(feed, str(tmp_path / "model")).awaitTermination()
    assert sorted(index_by_key(predictions.read(), "line_no")) == list(range(60))
    assert len(predictions.read().inputFiles()) == 3
