"""Jobs that run inference on news articles with a caller-provided model and store its raw output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notchwork.news import topics
from notchwork.news.articles import deduplicate_articles
from notchwork.news.pretrained import OnnxSentimentModel, infer_logits
from notchwork.news.sentiment import score_logits
from notchwork.news.topic_requests import INSTRUCTIONS, Completer, request_topics
from notchwork.sources.folders import (
    create_local_df,
    materialize,
    new_folder_path,
    publish,
    write_table,
)
from notchwork.sources.merged_table import MergeOnReadTable
from notchwork.sources.schemas import SCHEMAS
from notchwork.sources.tables import Tables

# A response id encodes the delivery number, the partition id and the row offset within the partition.
_TASKS_PER_DELIVERY = 2**18
_CALLS_PER_TASK = 2**24


def pretrained_sentiment_inference(
    spark: SparkSession, data_dir: str, model_folder: str, output: str | None = None
) -> DataFrame:
    """Score the full text of every article with a pretrained ONNX model, in chunks of 512 tokens.

    The logits are stored as a ``sentiment_logits`` table, which the other sentiment jobs can read.
    """
    logits_df = infer_logits(
        Tables(spark, data_dir).news_articles, OnnxSentimentModel(model_folder).load
    )
    with publish(spark, output, "sentiment_logits") as output_dir:
        timestamped_df = logits_df.select(
            "article_id", F.localtimestamp().alias("scored_at"), "logits"
        )
        return score_logits(
            write_table(timestamped_df, f"{output_dir}/sentiment_logits.parquet")
        )


def language_model_topic_inference(
    spark: SparkSession,
    data_dir: str,
    complete: Completer,
    output: str | None = None,
    backoff_seconds: float = 1.0,
    articles_per_delivery: int = 1_000_000,
) -> DataFrame:
    """Request each article's topic from a language model, with up to three attempts, and store every response.

    Responses are committed one batch at a time, and a rerun with the same ``output`` only processes articles
    that are still pending. A health check precedes each batch, so that a service outage fails the job
    instead of exhausting the articles' retries.
    """
    news_df = Tables(spark, data_dir).news_articles
    response_table = MergeOnReadTable(
        spark, output or new_folder_path(spark, "topic_responses")
    )

    def read_responses() -> DataFrame:
        return (
            response_table.read()
            if response_table.n_deliveries()
            else create_local_df(spark, [], SCHEMAS["topic_responses"].toDDL())
        )

    pending_df = topics.assign_batches(
        topics.find_pending_articles(news_df, read_responses()), articles_per_delivery
    )
    queue_df = materialize(
        pending_df.join(deduplicate_articles(news_df, "text"), "article_id"),
        partition_by=["batch_no"],
    )
    for batch_no in range(
        1, queue_df.agg(F.zeroifnull(F.max("batch_no"))).first()[0] + 1
    ):
        complete(INSTRUCTIONS)
        responses_df = request_topics(
            queue_df.where(F.col("batch_no") == batch_no),
            complete,
            backoff_seconds=backoff_seconds,
        )
        # An article's attempts run sequentially in one task, so a later attempt gets a higher id.
        delivery_no = response_table.n_deliveries() + 1
        row_offset = F.monotonically_increasing_id() % _CALLS_PER_TASK
        task_id = (
            F.lit(delivery_no * _TASKS_PER_DELIVERY).cast("long")
            + F.spark_partition_id()
        )
        response_table.add(
            f"replies_{delivery_no}",
            responses_df.withColumn(
                "response_id", task_id * _CALLS_PER_TASK + row_offset
            ),
        )
    return topics.classify_articles(read_responses()).drop("response_id")
