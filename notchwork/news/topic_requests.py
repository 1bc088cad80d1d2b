"""Send topic classification requests to a language model from the executors."""

from __future__ import annotations

import json
import time
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notchwork.news.articles import repartition_for_inference
from notchwork.news.topics import MAX_ATTEMPTS, TOPICS

# Takes a prompt and returns the model's response. Raises if the request fails.
Completer = Callable[[str], str]

_NUMBERED_TOPICS = "; ".join(
    f"{number} {topic.replace('_', ' ')}" for number, topic in enumerate(TOPICS, 1)
)
INSTRUCTIONS = (
    f"Company news is filed under these numbered topics: {_NUMBERED_TOPICS}.\n"
    "Read the article below and answer with four lines and nothing else:\n"
    "PRIMARY: the number of the topic that fits best\n"
    "CONFIDENCE: how sure you are, from 0 to 1\n"
    "SECONDARY: the number of a second topic, or none\n"
    "KEYWORDS: at most three words from the article, with commas between them\n\n"
)


def build_topic_prompt(text: Column) -> Column:
    """Prepend the instructions to the article's full text."""
    return F.concat(F.lit(INSTRUCTIONS), text)


@dataclass(frozen=True)
class HttpCompleter:
    """HTTP client for a JSON endpoint that accepts ``model`` and ``prompt`` and returns a ``response``."""

    url: str
    model: str
    temperature: float = 0.3
    timeout_seconds: float = 30.0

    def __call__(self, prompt: str) -> str:
        payload = {"model": self.model, "prompt": prompt, "stream": False}
        body = json.dumps(
            {**payload, "options": {"temperature": self.temperature}}
        ).encode()
        request = urllib.request.Request(
            self.url, body, {"Content-Type": "application/json"}
        )
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["response"]


def request_topics(
    articles: DataFrame,
    completer: Completer,
    calls_per_task: int = 4,
    backoff_seconds: float = 1.0,
) -> DataFrame:
    """Request each article's topic, retrying with exponential backoff up to ``MAX_ATTEMPTS`` total attempts.

    ``articles`` has ``article_id``, ``text`` and the number of previous ``attempts``. Each request produces a
    row with ``attempt``, ``answered_at``, and ``response`` or ``error``. Concurrent requests are limited to the
    number of cores times ``calls_per_task``. Every action on the result calls the model again, so write it
    once and read it back.
    """

    def request_with_retries(
        article_id: str, prompt: str, prior_attempts: int
    ) -> list[tuple]:
        records = []
        for attempt in range(prior_attempts + 1, MAX_ATTEMPTS + 1):
            if records:
                time.sleep(backoff_seconds * 2 ** (len(records) - 1))
            try:
                response, error = completer(prompt), None
            except Exception as exc:
                response, error = None, repr(exc)
            records.append(
                (
                    article_id,
                    attempt,
                    datetime.now(UTC).replace(tzinfo=None),
                    response,
                    error,
                )
            )
            if response is not None:
                break
        return records

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(calls_per_task) as pool:
            for batch in batches:
                results = pool.map(
                    request_with_retries,
                    batch["article_id"],
                    batch["prompt"],
                    batch["attempts"],
                )
                records = [
                    record for article_records in results for record in article_records
                ]
                if records:
                    yield pd.DataFrame(
                        records,
                        columns=[
                            "article_id",
                            "attempt",
                            "answered_at",
                            "response",
                            "error",
                        ],
                    )

    prompts = repartition_for_inference(articles).select(
        "article_id", build_topic_prompt(F.col("text")).alias("prompt"), "attempts"
    )
    schema = "article_id string, attempt int, answered_at timestamp_ntz, response string, error string"
    return prompts.mapInPandas(process_partition, schema)
