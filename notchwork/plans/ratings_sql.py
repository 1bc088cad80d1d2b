"""DuckDB reference SQL for the rating history and forecast evaluation jobs."""

from notchwork.plans.common_sql import (
    CURRENT_RATINGS,
    DAILY_RATINGS,
    FIRST_PROFILES,
    RATING_SCALE,
    notch,
)
from notchwork.plans.news_sql import SCORED_ARTICLES

LATEST_RATING = """
SELECT company_id, max(date) AS date,
       last(rating ORDER BY date, line_no) FILTER (rating IS NOT NULL) AS rating,
       last(outlook ORDER BY date, line_no) FILTER (outlook IS NOT NULL) AS outlook,
       last(rationale ORDER BY date, line_no) FILTER (rationale IS NOT NULL) AS rationale
FROM credit_ratings GROUP BY company_id
"""

RATING_HISTORY_FEATURES = """
SELECT * FROM (SELECT DISTINCT company_id FROM company_profiles) LEFT JOIN (
    SELECT company_id, count(rating) AS rating_updates, count(DISTINCT rating) AS unique_ratings,
           min(date) AS first_rating_date, max(date) AS last_rating_date,
           (max(date) - min(date))::INT AS rating_history_days,
           CASE WHEN rating_history_days > 0 THEN rating_updates / rating_history_days
                WHEN rating_updates > 0 THEN 'infinity'::DOUBLE END AS rating_change_frequency
    FROM credit_ratings GROUP BY company_id
) USING (company_id)
"""

_REVIEWS = f"""
SELECT line_no, company_id, date, rating, lag(date) OVER reviews AS previous_date,
       lag(rating) OVER reviews AS previous_rating,
       if(row_number() OVER reviews = 1, 'Regular Review', 'Rating Action') AS review_type,
       ({notch("rating")} - {notch("previous_rating")})::INT AS notch_change,
       CASE WHEN notch_change < 0 THEN 'upgrade' WHEN notch_change > 0 THEN 'downgrade' ELSE 'none' END AS action
FROM credit_ratings WINDOW reviews AS (PARTITION BY company_id ORDER BY date, line_no)
"""

RATING_ACTIONS = f"SELECT * EXCLUDE (previous_date) FROM ({_REVIEWS})"

RATING_MIGRATION_MATRIX = f"""
WITH kept AS (
    SELECT * FROM credit_ratings WHERE list_contains({RATING_SCALE}, rating)
    QUALIFY line_no = max(line_no) OVER (PARTITION BY company_id, date)
), moves AS (
    SELECT lag(rating) OVER (PARTITION BY company_id ORDER BY date) AS from_rating, rating AS to_rating FROM kept
)
SELECT from_rating, to_rating, count(*) AS n_moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_rating) AS probability
FROM moves WHERE from_rating IS NOT NULL GROUP BY from_rating, to_rating
"""

TIME_TO_RATING_CHANGE = f"""
WITH kept AS (
    SELECT * FROM credit_ratings WHERE list_contains({RATING_SCALE}, rating)
    QUALIFY line_no = max(line_no) OVER (PARTITION BY company_id, date)
), starts AS (
    SELECT * FROM kept QUALIFY rating IS DISTINCT FROM lag(rating) OVER (PARTITION BY company_id ORDER BY date)
), spells AS (
    SELECT rating, (coalesce(lead(date) OVER own, (SELECT max(date) FROM credit_ratings)) - date)::INT AS days,
           {notch("lead(rating) OVER own")} - {notch("rating")} AS change
    FROM starts WINDOW own AS (PARTITION BY company_id ORDER BY date)
), counts AS (
    SELECT rating, days, (SELECT count(*) FROM spells WHERE rating = own.rating AND days >= own.days) AS n_at_risk,
           count(*) FILTER (change > 0) AS n_downgraded, count(*) FILTER (change < 0) AS n_upgraded,
           count(*) FILTER (change IS NULL) AS n_open
    FROM spells AS own GROUP BY rating, days
), survival AS (
    SELECT *,
        product(1 - (n_downgraded + n_upgraded) / n_at_risk) OVER (PARTITION BY rating ORDER BY days) AS p_unchanged
    FROM counts
)
SELECT * EXCLUDE (standing), sum(standing * n_downgraded / n_at_risk) OVER so_far AS p_downgraded,
       sum(standing * n_upgraded / n_at_risk) OVER so_far AS p_upgraded
FROM (SELECT *, lag(p_unchanged, 1, 1) OVER (PARTITION BY rating ORDER BY days) AS standing FROM survival)
WINDOW so_far AS (PARTITION BY rating ORDER BY days)
"""

RATING_MIGRATION_OUTLOOK = f"""
WITH RECURSIVE observed AS ({RATING_MIGRATION_MATRIX}), matrix AS (
    SELECT from_rating, to_rating, CASE WHEN from_rating IN (SELECT from_rating FROM observed)
        THEN coalesce(probability, 0) ELSE (from_rating = to_rating)::INT END AS probability
    FROM (SELECT from_rating, unnest({RATING_SCALE}) AS to_rating FROM unnest({RATING_SCALE}) AS scale(from_rating))
    LEFT JOIN observed USING (from_rating, to_rating)
), book AS (
    SELECT industry, rating AS held
    FROM credit_ratings JOIN ({FIRST_PROFILES}) USING (company_id) WHERE list_contains({RATING_SCALE}, rating)
    QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY date DESC, credit_ratings.line_no DESC) = 1
), steps AS (
    SELECT industry, 0 AS step, rating, (count(*) FILTER (held = rating))::DOUBLE AS expected_companies
    FROM (SELECT *, unnest({RATING_SCALE}) AS rating FROM book) GROUP BY industry, rating
    UNION ALL
    SELECT industry, step + 1, to_rating, sum(expected_companies * probability)
    FROM steps JOIN matrix ON from_rating = rating WHERE step < 8 GROUP BY ALL
)
SELECT * FROM steps
"""

POINT_IN_TIME_FEATURES = f"""
SELECT filing.line_no, filing.company_id, filing.date, rating, (filing.date - known.date)::INT AS rating_age_days,
       count(tone) AS n_articles, avg(tone) AS avg_sentiment
FROM financial_metrics AS filing
ASOF LEFT JOIN ({DAILY_RATINGS}) AS known ON known.company_id = filing.company_id AND known.date <= filing.date
LEFT JOIN ({SCORED_ARTICLES}) AS news
    ON news.company_id = filing.company_id AND news.date BETWEEN filing.date - 89 AND filing.date
GROUP BY ALL
"""

SENTIMENT_BEFORE_RATING_ACTIONS = f"""
SELECT line_no, review.company_id, previous_date, review.date, action, notch_change,
       count(tone) AS n_articles, avg(tone) AS avg_sentiment, avg((tone = -1)::INT) AS negative_ratio
FROM ({_REVIEWS}) AS review
LEFT JOIN ({SCORED_ARTICLES}) AS news
    ON news.company_id = review.company_id AND news.date >= previous_date AND news.date < review.date
WHERE action <> 'none' GROUP BY ALL
"""

_FORECAST_ERRORS = f"""
SELECT model_name, rating AS actual_rating, predicted_rating, {notch("predicted_rating")} - {notch("rating")} AS error
FROM rating_forecasts LEFT JOIN ({CURRENT_RATINGS}) USING (company_id)
"""

FORECAST_ACCURACY = f"""
SELECT model_name, count(*) AS n_forecasts, count(error) AS n_judged, count(*) FILTER (error = 0) AS n_correct,
       avg((error = 0)::INT) AS accuracy, avg(abs(error)) AS mean_notch_error
FROM ({_FORECAST_ERRORS}) GROUP BY model_name
"""

FORECAST_CONFUSION_MATRIX = f"""
SELECT actual_rating, predicted_rating, count(*) AS n_forecasts,
       count(*) / sum(count(*)) OVER (PARTITION BY actual_rating) AS share
FROM ({_FORECAST_ERRORS}) WHERE error IS NOT NULL GROUP BY actual_rating, predicted_rating
"""

FORECAST_CLASSIFICATION_REPORT = f"""
WITH judged AS (SELECT *, (error = 0)::INT AS hit FROM ({_FORECAST_ERRORS}) WHERE error IS NOT NULL), ratings AS (
    SELECT label, coalesce(p, 0) AS "precision", coalesce(r, 0) AS recall,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1, coalesce(n, 0) AS support
    FROM (SELECT actual_rating AS label, avg(hit) AS r, count(*) AS n FROM judged GROUP BY ALL)
    FULL JOIN (SELECT predicted_rating AS label, avg(hit) AS p FROM judged GROUP BY ALL) USING (label)
)
SELECT * FROM ratings
UNION ALL
SELECT 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM ratings HAVING count(*) > 0
UNION ALL
SELECT 'weighted avg', wavg("precision", support), wavg(recall, support), wavg(f1, support), sum(support)::BIGINT
FROM ratings HAVING count(*) > 0
UNION ALL
SELECT 'accuracy', avg(hit), avg(hit), avg(hit), count(*) FROM judged HAVING count(*) > 0
"""
