"""DuckDB reference queries for the calibration jobs."""

from notchwork.plans.common_sql import (
    CURRENT_RATINGS,
    DAILY_RATINGS,
    FIRST_PROFILES,
    RATING_SCALE,
    finite_or_null,
    notch,
)
from notchwork.plans.news_sql import COMPANY_SENTIMENT_FEATURES, SCORED_ARTICLES

COMPANY_INDUSTRY_FACTORS = f"""
SELECT company_id, industry, if(listed.line_no IS NULL, 1, {finite_or_null("adjustment_factor")}) AS factor,
       listed.line_no IS NULL AS is_default
FROM ({FIRST_PROFILES}) LEFT JOIN industry_adjustments AS listed USING (industry)
QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY listed.line_no DESC) = 1
"""

MARKET_FACTOR_HISTORY = f"""
SELECT as_of, lead(as_of) OVER (ORDER BY as_of) AS valid_until,
       CASE WHEN coalesce(volatility, rates, growth) IS NULL THEN 1
            ELSE 0.3 * coalesce(volatility, 0) + 0.3 * coalesce(rates, 0) + 0.4 * coalesce(growth, 0)
       END AS market_factor
FROM (
    SELECT as_of, {finite_or_null("market_volatility")} AS volatility, {finite_or_null("interest_rates")} AS rates,
           {finite_or_null("economic_growth")} AS growth
    FROM market_conditions
)
"""

_ADJUSTMENTS = f"""
SELECT company_id, factor AS industry, coalesce(avg_sentiment, 0) AS sentiment
FROM ({COMPANY_INDUSTRY_FACTORS}) LEFT JOIN ({COMPANY_SENTIMENT_FEATURES}) USING (company_id)
"""

_TARGET_NOTCH = f"trunc({notch('original_rating')} + (industry + market + sentiment))"
_CALIBRATED_COLUMNS = f"""
original_rating,
if({_TARGET_NOTCH} IS NULL, original_rating, {RATING_SCALE}[least(greatest({_TARGET_NOTCH}, 0), 21)::INT + 1]) AS calibrated_rating,
industry, market, sentiment, industry + market + sentiment AS total
"""


def _market(offset: int) -> str:
    latest_first_query = (
        f"SELECT market_factor FROM ({MARKET_FACTOR_HISTORY}) ORDER BY as_of DESC"
    )
    return f"coalesce(({latest_first_query} LIMIT 1 OFFSET {offset}), 1)"


def _calibrated_forecasts_sql(market_expr: str) -> str:
    return f"""
    SELECT forecast_id, company_id, {_CALIBRATED_COLUMNS} FROM (
        SELECT *, predicted_rating AS original_rating, {market_expr} AS market
        FROM rating_forecasts JOIN ({_ADJUSTMENTS}) USING (company_id)
    )
    """


CALIBRATE_FORECASTS = _calibrated_forecasts_sql(_market(0))

CALIBRATE_LATEST_RATINGS = f"""
SELECT company_id, {_CALIBRATED_COLUMNS} FROM (
    SELECT *, rating AS original_rating, {_market(0)} AS market
    FROM ({CURRENT_RATINGS}) JOIN ({_ADJUSTMENTS}) USING (company_id)
)
"""

CALIBRATION_IMPACT = f"""
SELECT industry_name, count(*) AS n_forecasts, count(*) FILTER (shift < 0) AS n_better,
       count(*) FILTER (shift = 0) AS n_same, count(*) FILTER (shift > 0) AS n_worse,
       count(*) FILTER ({_TARGET_NOTCH} NOT BETWEEN 0 AND 21) AS n_clamped, avg(shift) AS mean_shift
FROM (SELECT *, {notch("calibrated_rating")} - {notch("original_rating")} AS shift FROM ({CALIBRATE_FORECASTS}))
JOIN (SELECT company_id, industry AS industry_name FROM ({FIRST_PROFILES})) USING (company_id)
WHERE shift IS NOT NULL GROUP BY industry_name
"""

CALIBRATION_BACKTEST = f"""
WITH known AS (
    SELECT forecast_id, forecast.company_id, forecast.date, predicted_rating AS original_rating, factor AS industry,
           coalesce(market_factor, 1) AS market, rating AS actual_rating,
           coalesce(sum(tone)::DOUBLE / count(tone), 0) AS sentiment
    FROM rating_forecasts AS forecast
    JOIN ({COMPANY_INDUSTRY_FACTORS}) AS factors ON factors.company_id = forecast.company_id
    ASOF LEFT JOIN ({MARKET_FACTOR_HISTORY}) ON as_of <= forecast.date
    ASOF LEFT JOIN ({DAILY_RATINGS}) AS review
        ON review.company_id = forecast.company_id AND review.date <= forecast.date
    LEFT JOIN ({SCORED_ARTICLES}) AS news ON news.company_id = forecast.company_id AND news.date <= forecast.date
    GROUP BY ALL
)
SELECT forecast_id, company_id, date, {_CALIBRATED_COLUMNS}, actual_rating,
       ({notch("original_rating")} - {notch("actual_rating")})::INT AS error_before,
       ({notch("calibrated_rating")} - {notch("actual_rating")})::INT AS error_after
FROM known
"""

MARKET_SCENARIO_RATINGS = f"""
WITH readings AS (SELECT list({{as_of: as_of, market: market_factor}}) FROM ({MARKET_FACTOR_HISTORY})), book AS (
    SELECT original_rating, industry, sentiment, unnest((FROM readings), recursive := true)
    FROM ({CALIBRATE_LATEST_RATINGS}) WHERE list_contains({RATING_SCALE}, original_rating)
)
SELECT as_of, calibrated_rating, count(*) AS n_companies, count(*) / sum(count(*)) OVER (PARTITION BY as_of) AS share
FROM (SELECT as_of, {_CALIBRATED_COLUMNS} FROM book) GROUP BY as_of, calibrated_rating
"""

RECALIBRATE_ON_MARKET_UPDATE = f"""
SELECT forecast_id, old.company_id, old.original_rating, old.calibrated_rating AS old_rating,
       new.calibrated_rating AS new_rating, old.total AS old_total, new.total AS new_total
FROM ({_calibrated_forecasts_sql(_market(1))}) AS old JOIN ({CALIBRATE_FORECASTS}) AS new USING (forecast_id)
WHERE old_rating <> new_rating
"""
