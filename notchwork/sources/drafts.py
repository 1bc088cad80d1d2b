"""Parsing stored LLM responses into source table records.

The input has ``response_id``, ``kind``, ``company_id``, ``date`` and ``response``. Each parser
returns one row per response of its kind, with an ``ok`` flag marking valid responses.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notchwork.functions import json_fields, ratios, text
from notchwork.functions.scale import RATING_SCALE
from notchwork.operators.ordered import number_rows
from notchwork.ratings.history import with_previous_review
from notchwork.sources.schemas import METRICS, PROFILE_FIELDS

# Maps each output column to its label in an article response.
ARTICLE_LABELS = {
    "headline": "HEADLINE:",
    "text": "ARTICLE:",
    "source": "SOURCE:",
    "author": "AUTHOR:",
    "category": "CATEGORY:",
}

# Fallback values for missing fields and invalid responses.
DEFAULT_AUTHOR = "Financial Reporter"
DEFAULT_RATIONALE = "Regular rating review"
FALLBACK_HEADLINE = "Company %s Reports Quarterly Results"
FALLBACK_TEXT = "The company reported its regular quarterly results today."
FALLBACK_CATEGORY = "Earnings"
FALLBACK_PROFILE = {
    "country": "USA",
    "region": "North America",
    "main_product": "General Services",
    "sector": "General",
    "market_cap_category": "mid-cap",
}

# A draft may suggest any rating down to B-.
DRAFT_RATINGS = RATING_SCALE[: RATING_SCALE.index("B-") + 1]

_REPLY_KEYS = ["response_id", "company_id", "date"]


def _filter_by_kind(responses: DataFrame, kind: str) -> DataFrame:
    return responses.where(F.col("kind") == kind)


def _with_article_fields(
    responses: DataFrame, all_paragraphs: bool = False
) -> DataFrame:
    extracted_fields = {
        name: F.nullif(
            text.last_element(text.extract_labelled_values(F.col("lines"), label)),
            F.lit(""),
        )
        for name, label in ARTICLE_LABELS.items()
    }
    if all_paragraphs:
        body = text.extract_labelled_section(
            F.col("lines"), ARTICLE_LABELS["text"], list(ARTICLE_LABELS.values())
        )
        extracted_fields["text"] = F.nullif(body, F.lit(""))
    is_valid = F.col("headline").isNotNull() & F.col("text").isNotNull()
    fallback_headline = F.format_string(FALLBACK_HEADLINE, "company_id")
    return (
        responses.withColumn("lines", F.split(text.strip(F.col("response")), "\n"))
        .withColumns(extracted_fields)
        .withColumns(
            {
                "ok": is_valid,
                "headline": F.when(is_valid, F.col("headline")).otherwise(
                    fallback_headline
                ),
                "text": F.when(is_valid, F.col("text")).otherwise(FALLBACK_TEXT),
                "source": F.when(is_valid, F.col("source")),
                "author": F.coalesce(
                    F.when(is_valid, F.col("author")), F.lit(DEFAULT_AUTHOR)
                ),
                "category": F.when(is_valid, F.col("category")).otherwise(
                    FALLBACK_CATEGORY
                ),
            }
        )
        .withColumn("word_count", text.word_count(F.col("text")))
    )


def parse_articles(responses: DataFrame, all_paragraphs: bool = False) -> DataFrame:
    """Parse articles from labelled lines, using the fallback article if the headline or text is missing.

    The text is the ARTICLE line only or, with ``all_paragraphs``, everything up to the next label.
    """
    articles = _with_article_fields(
        _filter_by_kind(responses, "article"), all_paragraphs
    )
    return articles.select(*_REPLY_KEYS, "ok", *ARTICLE_LABELS, "word_count")


def numbered_articles(responses: DataFrame) -> DataFrame:
    """Like ``parse_articles``, but add sequential IDs in ``response_id`` order and a URL for valid responses."""
    numbered_df = number_rows(_filter_by_kind(responses, "article"), ["response_id"])
    url = text.article_url(F.col("source"), F.col("date"), F.col("headline"))
    return _with_article_fields(numbered_df).select(
        text.format_padded_id("ART", F.col("position"), 6).alias("article_id"),
        *_REPLY_KEYS,
        "ok",
        *ARTICLE_LABELS,
        F.when(F.col("ok"), url).alias("url"),
        "word_count",
    )


def fill_nulls_from_choices(
    parsed_df: DataFrame, choices: Mapping[str, Sequence[str]], seed: int = 0
) -> DataFrame:
    """Fill nulls in each given column with one of its choices, selected deterministically by hashing ``response_id``."""
    filled_columns = {}
    for name, values in choices.items():
        choice_index = F.pmod(
            F.hash(F.lit(seed), F.lit(name), "response_id"), F.lit(len(values))
        )
        filled_columns[name] = F.coalesce(
            name, F.get(F.lit(list(values)), choice_index)
        )
    return parsed_df.withColumns(filled_columns)


def _parse_json_replies(
    responses: DataFrame, kind: str, fields: Sequence[str]
) -> DataFrame:
    """Parse responses into ``keys`` (null unless the response is a single JSON object) and ``json`` (its fields)."""
    body = F.col("body")
    return (
        _filter_by_kind(responses, kind)
        .withColumn("body", json_fields.strip_code_fences(F.col("response")))
        .select(
            *_REPLY_KEYS,
            json_fields.object_keys(body).alias("keys"),
            json_fields.parse_json_fields(body, fields).alias("json"),
        )
    )


def parse_profiles(responses: DataFrame) -> DataFrame:
    """Parse profiles from JSON objects. Wrongly typed values become null; other responses get the fallback profile."""
    is_valid = F.col("keys").isNotNull()
    columns = []
    for name in PROFILE_FIELDS:
        is_integer = name in ("year_founded", "employee_count")
        parse_value = (
            json_fields.json_integer if is_integer else json_fields.json_string
        )
        value = F.when(is_valid, parse_value(F.col("json")[name])).otherwise(
            FALLBACK_PROFILE.get(name)
        )
        columns.append(value.alias(name))
    parsed_df = _parse_json_replies(responses, "profile", PROFILE_FIELDS)
    return parsed_df.select("response_id", "company_id", is_valid.alias("ok"), *columns)


def parse_metrics(responses: DataFrame) -> DataFrame:
    """Parse financial metrics from JSON objects and derive interest coverage and debt-to-equity.

    A response is valid if every metric it contains is numeric and both ratios can be computed.
    """
    margin = F.col("operating_margin")
    debt_ratio = F.col("debt_ratio")
    n_present = F.array_size(F.array_intersect("keys", F.lit(METRICS)))
    n_numeric = F.array_size(F.array_compact(F.array(*METRICS)))
    is_valid = (n_present == n_numeric) & margin.isNotNull() & (debt_ratio != 1)
    metric_columns = {
        **{name: F.col(name) for name in METRICS},
        "interest_coverage_ratio": ratios.floored_interest_coverage(margin, debt_ratio),
        "debt_to_equity": ratios.debt_to_equity(debt_ratio),
    }
    return (
        _parse_json_replies(responses, "metrics", METRICS)
        .withColumns(
            {name: json_fields.json_number(F.col("json")[name]) for name in METRICS}
        )
        .withColumn("ok", F.coalesce(is_valid, F.lit(False)))
        .select(
            *_REPLY_KEYS,
            "ok",
            *[
                F.when(F.col("ok"), column).alias(name)
                for name, column in metric_columns.items()
            ],
        )
    )


def parse_ratings(responses: DataFrame) -> DataFrame:
    """Parse suggested ratings from JSON objects. A valid response has an outlook and a rating in ``DRAFT_RATINGS``."""
    fields = ["rating", "outlook", "rationale"]
    is_valid = (
        F.col("keys").isNotNull()
        & F.col("rating").isin(DRAFT_RATINGS)
        & F.col("outlook").isNotNull()
    )
    return (
        _parse_json_replies(responses, "rating", fields)
        .withColumns(
            {name: json_fields.json_string(F.col("json")[name]) for name in fields}
        )
        .withColumn("ok", F.coalesce(is_valid, F.lit(False)))
        .fillna({"rationale": DEFAULT_RATIONALE})
        .select(
            *_REPLY_KEYS,
            "ok",
            *[F.when(F.col("ok"), F.col(name)).alias(name) for name in fields],
        )
    )


# Maps each source table to the parser for its responses.
PARSERS = {
    "company_profiles": parse_profiles,
    "news_articles": numbered_articles,
    "financial_metrics": parse_metrics,
    "credit_ratings": parse_ratings,
}


def build_source_table(dataset: str, parsed_df: DataFrame) -> DataFrame:
    """Build a source table from its parsed responses.

    Profiles and articles keep their fallback rows. Invalid metrics and ratings are dropped,
    because a placeholder value would end up as a feature or a label.
    """
    if dataset in ("financial_metrics", "credit_ratings"):
        parsed_df = parsed_df.where("ok")
    if dataset == "credit_ratings":
        parsed_df = with_previous_review(parsed_df, tie_breaker="response_id").drop(
            "previous_date"
        )
    return parsed_df.drop("response_id", "ok")
