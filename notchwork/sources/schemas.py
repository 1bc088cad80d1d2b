"""Schema definitions for all input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

METRICS = [
    "revenue",
    "debt_ratio",
    "current_ratio",
    "quick_ratio",
    "roa",
    "roe",
    "operating_margin",
    "ebitda_margin",
    "net_profit_margin",
    "asset_turnover",
]

# Required columns of the four source tables. Their other schema columns are optional.
REQUIRED_COLUMNS = {
    "company_profiles": ["company_id", "industry", "size", "country"],
    "news_articles": ["article_id", "company_id", "text", "date"],
    "credit_ratings": ["company_id", "rating", "date"],
    "financial_metrics": [
        "company_id",
        "date",
        "revenue",
        "debt_ratio",
        "current_ratio",
    ],
}
SOURCE_TABLES = list(REQUIRED_COLUMNS)
# Columns that are never null in a stored source table.
NON_NULL_COLUMNS = {
    "company_profiles": ["company_id"],
    "news_articles": ["article_id"],
    "credit_ratings": ["company_id", "date"],
    "financial_metrics": ["company_id", "date"],
}

_TEXT = StringType()
_WHOLE = LongType()
_NUMBER = DoubleType()
_DAY, _MOMENT = DateType(), TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# ``line_no`` is a row's position in its source file; rows from later deliveries have higher values.
SCHEMAS = {
    "company_profiles": _build_schema(
        line_no=_WHOLE,
        company_id=_TEXT,
        industry=_TEXT,
        size=_TEXT,
        country=_TEXT,
        region=_TEXT,
        main_product=_TEXT,
        year_founded=_WHOLE,
        sector=_TEXT,
        employee_count=_WHOLE,
        market_cap_category=_TEXT,
    ),
    "news_articles": _build_schema(
        article_id=_TEXT,
        company_id=_TEXT,
        date=_DAY,
        headline=_TEXT,
        text=_TEXT,
        source=_TEXT,
        author=_TEXT,
        category=_TEXT,
        publish_time=_MOMENT,
    ),
    "credit_ratings": _build_schema(
        line_no=_WHOLE,
        company_id=_TEXT,
        date=_DAY,
        rating=_TEXT,
        outlook=_TEXT,
        rationale=_TEXT,
    ),
    "financial_metrics": _build_schema(
        line_no=_WHOLE, company_id=_TEXT, date=_DAY, **dict.fromkeys(METRICS, _NUMBER)
    ),
    "rating_forecasts": _build_schema(
        forecast_id=_WHOLE,
        company_id=_TEXT,
        date=_DAY,
        model_name=_TEXT,
        predicted_rating=_TEXT,
    ),
    "sentiment_logits": _build_schema(
        article_id=_TEXT, scored_at=_MOMENT, logits=ArrayType(_NUMBER)
    ),
    "topic_responses": _build_schema(
        response_id=_WHOLE, article_id=_TEXT, answered_at=_MOMENT, response=_TEXT
    ),
    "record_responses": _build_schema(
        response_id=_WHOLE, kind=_TEXT, company_id=_TEXT, date=_DAY, response=_TEXT
    ),
    "csv_records": _build_schema(
        line_no=_WHOLE, dataset=_TEXT, file_name=_TEXT, record=_TEXT
    ),
    "industry_adjustments": _build_schema(
        line_no=_WHOLE, industry=_TEXT, adjustment_factor=_NUMBER
    ),
    "market_conditions": _build_schema(
        as_of=_DAY,
        market_volatility=_NUMBER,
        interest_rates=_NUMBER,
        economic_growth=_NUMBER,
    ),
    "word_lists": _build_schema(word=_TEXT, list_name=_TEXT),
}

PROFILE_FIELDS = [
    name
    for name in SCHEMAS["company_profiles"].names
    if name not in ("line_no", "company_id")
]
