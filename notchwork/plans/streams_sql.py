"""DuckDB reference SQL for the streaming jobs' results after all input is processed."""

from notchwork.plans.calibration_sql import CALIBRATE_FORECASTS
from notchwork.plans.common_sql import FIRST_PROFILES
from notchwork.plans.news_sql import (
    ARTICLES,
    COMPANY_SENTIMENT_FEATURES,
    SCORED_ARTICLES,
    TOPIC_DISTRIBUTION,
)
from notchwork.plans.ratings_sql import RATING_ACTIONS

STREAM_NEWS_INGEST = f"""
SELECT article_id, company_id, date, length(text)::INT AS n_chars,
       company_id IS NOT NULL AND text IS NOT NULL AND date IS NOT NULL AS accepted
FROM ({ARTICLES})
"""

STREAM_COMPANY_SENTIMENT = COMPANY_SENTIMENT_FEATURES
STREAM_TOPIC_DISTRIBUTION = TOPIC_DISTRIBUTION

STREAM_WEEKLY_SENTIMENT = f"""
SELECT industry, date_trunc('week', scored_at)::DATE AS week_start, count(*) FILTER (tone = -1) AS n_negative,
       count(*) FILTER (tone = 0) AS n_neutral, count(*) FILTER (tone = 1) AS n_positive, avg(tone) AS avg_sentiment
FROM ({SCORED_ARTICLES})
JOIN (SELECT DISTINCT article_id, scored_at FROM sentiment_logits) USING (article_id)
JOIN ({FIRST_PROFILES}) USING (company_id)
GROUP BY ALL
"""

STREAM_LATEST_RATING = """
SELECT company_id, max(date) AS date, last(rating ORDER BY date, line_no) FILTER (rating IS NOT NULL) AS rating,
       max(date) FILTER (rating IS NOT NULL) AS rating_date,
       last(outlook ORDER BY date, line_no) FILTER (outlook IS NOT NULL) AS outlook, count(*) AS n_reviews
FROM credit_ratings GROUP BY company_id
"""

STREAM_RATING_ACTIONS = (
    f"SELECT * EXCLUDE (review_type) FROM ({RATING_ACTIONS}) WHERE action <> 'none'"
)

STREAM_CALIBRATE_FORECASTS = f"""
SELECT company_id, forecast_id, date, original_rating, calibrated_rating, industry, market, sentiment, total
FROM ({CALIBRATE_FORECASTS}) JOIN rating_forecasts USING (forecast_id, company_id)
WHERE original_rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY date DESC, forecast_id DESC) = 1
"""
