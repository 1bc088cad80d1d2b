"""Test rerunning incremental jobs against the same output directory after new input arrives."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from notchwork.plans import ingest, streams, terms
from notchwork.plans.catalog import JOBS
from notchwork.sources.buckets import filter_to_batch_buckets, bucket_and_sort
from notchwork.sources.folders import materialize
from notchwork.sources.schemas import SCHEMAS
from tests.support import assert_same_rows, run_sql, get_reference_sql

GROWING_TABLES_BY_JOB = {
    "stream_news_ingest": ["news_articles"],
    "stream_company_sentiment": ["news_articles", "sentiment_logits"],
    "stream_weekly_sentiment": ["sentiment_logits"],
    "stream_topic_distribution": ["topic_responses"],
    "stream_latest_rating": ["credit_ratings"],
    "stream_rating_actions": ["credit_ratings"],
    "stream_calibrate_forecasts": ["rating_forecasts"],
    "stream_score_filings": ["financial_metrics"],
    "upsert_financial_metrics": ["financial_metrics"],
    "refresh_vocabulary": ["news_articles"],
}


def add_a_file(path: Path, rows, start: int, end: int) -> None:
    path.mkdir(exist_ok=True)
    pq.write_table(rows[start:end], path / f"{end}.parquet")


def replace_the_file(path: Path, rows, start: int, end: int) -> None:
    pq.write_table(rows[:end], path)


CASES = [
    *((name, add_a_file) for name in GROWING_TABLES_BY_JOB),
    *(
        (name, replace_the_file)
        for name in (
            "stream_latest_rating",
            "upsert_financial_metrics",
            "refresh_vocabulary",
        )
    ),
]


def check_incremental_runs(
    spark, full_data_dir: str, work_dir: Path, job_name: str, write_batch
) -> None:
    data_dir = work_dir / "data"
    data_dir.mkdir()
    for table in SCHEMAS.keys() - GROWING_TABLES_BY_JOB[job_name]:
        pq.write_table(
            pq.read_table(f"{full_data_dir}/{table}.parquet"),
            data_dir / f"{table}.parquet",
        )
    for batch in range(3):
        for table in GROWING_TABLES_BY_JOB[job_name]:
            rows = pq.read_table(f"{full_data_dir}/{table}.parquet")
            write_batch(
                data_dir / f"{table}.parquet",
                rows,
                len(rows) * batch // 3,
                len(rows) * (batch + 1) // 3,
            )
        result_df = JOBS[job_name](spark, str(data_dir), str(work_dir / "output"))
    if get_reference_sql(job_name):
        assert_same_rows(result_df, run_sql(full_data_dir, get_reference_sql(job_name)))
    else:
        assert_same_rows(
            result_df.select("line_no"),
            run_sql(full_data_dir, "SELECT line_no FROM financial_metrics"),
        )


def test_upsert_merges_equal_length_csv_files_and_keeps_latest_record(spark, tmp_path):
    source_dir = tmp_path / "financial_metrics.csv"
    header = "company_id,date,revenue,debt_ratio,current_ratio\n"
    source_dir.mkdir()
    batches = {
        "march.csv": "C1,2024-03-31,1,1,1\nC2,2024-03-31,2,1,1\n",
        "june.csv": "C1,2024-06-30,3,1,1\nC2,2024-03-31,4,1,1\n",
    }
    for name, lines in batches.items():
        (source_dir / name).write_text(header + lines)
        merged_df = ingest.upsert_financial_metrics(
            spark, str(tmp_path), str(tmp_path / "output")
        )
    assert sorted(merged_df.select("line_no", "revenue").collect()) == [
        (1, 1),
        (3, 3),
        (4, 4),
    ]


def test_growing_csv_feed_is_streamed_exactly_once_in_arrival_order(spark, tmp_path):
    source_dir = tmp_path / "credit_ratings.csv"
    header = "company_id,date,rating\n"
    source_dir.mkdir()
    for name, ratings in (
        ("b.csv", ["A", "A"]),
        ("a.csv", ["B"]),
        ("b.csv", ["A", "A", "A", "C"]),
    ):
        (source_dir / name).write_text(
            header + "".join(f"C1,2024-01-01,{rating}\n" for rating in ratings)
        )
        latest = streams.stream_latest_rating(
            spark, str(tmp_path), str(tmp_path / "output")
        ).first()
        assert latest.rating == ratings[-1]
    assert latest.n_reviews == 5


def test_small_batch_prunes_scan_by_bucket(spark):
    bucketed_df = materialize(bucket_and_sort(spark.range(400_000), "id"))
    pruned_df = filter_to_batch_buckets(bucketed_df, spark.range(7, 8), "id")
    assert (7,) in pruned_df.collect() and pruned_df.agg(F.count("*")).first()[0] < 100
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 40_000
