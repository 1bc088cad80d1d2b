"""DuckDB reference SQL for the news jobs."""

from notchwork.news.topics import TOPICS
from notchwork.plans.common_sql import (
    FIRST_PROFILES,
    WHITESPACE_CHARS,
    labelled,
    unicode_lower,
    strip_whitespace,
)

ARTICLES = "SELECT DISTINCT * FROM news_articles"
_ARTICLE_ORDER = "ORDER BY date NULLS LAST, article_id"

COMPANY_NEWS_LISTS = f"""
SELECT company_id, count(*) AS n_articles, list(article_id {_ARTICLE_ORDER}) AS article_ids,
       list(date {_ARTICLE_ORDER}) AS news_dates, coalesce(sum(length(text)), 0)::BIGINT AS n_chars
FROM news_articles WHERE company_id IS NOT NULL GROUP BY company_id
"""

COMPANY_NEWS_PAGES = f"""
SELECT company_id, page, list(article_id {_ARTICLE_ORDER}) AS article_ids, list(date {_ARTICLE_ORDER}) AS news_dates,
       list(text {_ARTICLE_ORDER}) AS texts
FROM (SELECT *, (row_number() OVER (PARTITION BY company_id {_ARTICLE_ORDER}) + 99) // 100 AS page FROM ({ARTICLES}))
WHERE company_id IS NOT NULL GROUP BY company_id, page
"""

NORMALIZE_NEWS_TEXT = f"""
SELECT article_id, company_id,
       CASE WHEN company_id IS NOT NULL THEN row_number() OVER (PARTITION BY company_id {_ARTICLE_ORDER}) END AS position,
       coalesce(array_to_string(words, ' '), '') AS clean_text, len(words)::INT AS word_count
FROM (SELECT *, regexp_extract_all({unicode_lower("text")}, '[^{WHITESPACE_CHARS}]+') AS words FROM ({ARTICLES}))
WHERE text IS NOT NULL
"""

SCORE_ARTICLE_SENTIMENT = """
WITH usable AS (
    SELECT DISTINCT article_id, logits, [exp(logit - list_max(logits)) FOR logit IN logits] AS odds
    FROM sentiment_logits
    WHERE len(logits) = 3 AND isfinite(logits[1]) AND isfinite(logits[2]) AND isfinite(logits[3])
)
SELECT article_id, ['negative', 'neutral', 'positive'][list_position(logits, list_max(logits))] AS sentiment,
       1 / list_sum(odds) AS confidence,
       {negative: odds[1] * confidence, neutral: odds[2] * confidence, positive: odds[3] * confidence} AS scores
FROM usable
"""

SCORED_ARTICLES = f"""
SELECT article_id, company_id, date, confidence,
       CASE sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END AS tone
FROM ({ARTICLES}) JOIN ({SCORE_ARTICLE_SENTIMENT}) USING (article_id)
"""

COMPANY_SENTIMENT_FEATURES = f"""
SELECT company_id, count(*) AS n_articles, sum(tone)::DOUBLE / count(*) AS avg_sentiment,
       stddev_pop(tone) AS sentiment_std, avg((tone = 1)::INT) AS positive_ratio,
       avg((tone = -1)::INT) AS negative_ratio, avg(confidence) AS avg_confidence
FROM ({SCORED_ARTICLES}) WHERE company_id IS NOT NULL GROUP BY company_id
"""

LEXICON_SENTIMENT = rf"""
WITH texts AS (SELECT * FROM ({ARTICLES}) WHERE text IS NOT NULL),
words AS (SELECT article_id, unnest(regexp_extract_all({unicode_lower("text")}, '[\pL\pN_]+')) AS word FROM texts),
counts AS (
    SELECT article_id, company_id, (count(*) FILTER (list_name = 'positive'))::INT AS n_positive,
           (count(*) FILTER (list_name = 'negative'))::INT AS n_negative
    FROM texts LEFT JOIN words USING (article_id) LEFT JOIN word_lists USING (word) GROUP BY ALL
)
SELECT *, ['negative', 'neutral', 'positive'][sign(n_positive - n_negative) + 2] AS sentiment,
       1 / (1 + exp(-abs(n_positive - n_negative)) + exp(-2 * abs(n_positive - n_negative))) AS confidence
FROM counts
"""

CLASSIFY_ARTICLE_TOPICS = rf"""
WITH newest AS (
    SELECT article_id, [{strip_whitespace("line")} FOR line IN string_split(response, chr(10))] AS lines
    FROM topic_responses QUALIFY response_id = max(response_id) OVER (PARTITION BY article_id)
), given AS (
    SELECT article_id, {labelled("lines", "PRIMARY:")} AS firsts, {labelled("lines", "CONFIDENCE:")} AS confidences,
           list_filter({labelled("lines", "SECONDARY:")}, lambda value: lower(value) <> 'none') AS seconds,
           {labelled("lines", "KEYWORDS:")}[-1] AS listed
    FROM newest
), judged AS (
    SELECT *, CASE
        WHEN list_bool_or([
            NOT (regexp_full_match(value, '[+-]?\d+') AND try_cast(value AS DOUBLE) BETWEEN -13 AND 14)
            FOR value IN firsts || seconds
        ]) THEN 'unparsed'
        WHEN list_bool_or([
            NOT regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') FOR value IN confidences
        ]) THEN 'unparsed'
        WHEN len(firsts) > 0 THEN 'ok' ELSE 'failed' END AS status
    FROM given
)
SELECT article_id,
       if(status = 'ok', {TOPICS}[(firsts[-1]::INT + 13) % 14 + 1], 'others') AS primary_topic,
       CASE status WHEN 'ok' THEN coalesce(confidences[-1]::DOUBLE, 0) WHEN 'unparsed' THEN 0.5 ELSE 0 END
           AS confidence,
       CASE WHEN status = 'ok' AND len(seconds) > 0 THEN [{TOPICS}[(seconds[-1]::INT + 13) % 14 + 1]] END
           AS secondary_topics,
       CASE status WHEN 'ok' THEN coalesce([{strip_whitespace("word")} FOR word IN string_split(listed, ',')], [])
           WHEN 'unparsed' THEN [] END AS keywords,
       status
FROM judged
"""

PENDING_TOPIC_REQUESTS = f"""
SELECT article_id, count(response_id)::INT AS attempts, (row_number() OVER (ORDER BY article_id) + 9) // 10 AS batch_no
FROM ({ARTICLES}) LEFT JOIN topic_responses USING (article_id)
WHERE text IS NOT NULL GROUP BY article_id HAVING attempts < 3 AND count(response) = 0
"""

TOPIC_DISTRIBUTION = f"""
SELECT primary_topic, count(*) AS n_articles, count(*) / sum(count(*)) OVER () AS share
FROM ({CLASSIFY_ARTICLE_TOPICS}) GROUP BY primary_topic
"""

COMPANY_TOPIC_MIX = f"""
SELECT company_id, primary_topic, count(*) AS n_articles,
       count(*) / sum(count(*)) OVER (PARTITION BY company_id) AS share, avg(confidence) AS avg_confidence
FROM ({ARTICLES}) JOIN ({CLASSIFY_ARTICLE_TOPICS}) USING (article_id)
WHERE company_id IS NOT NULL GROUP BY company_id, primary_topic
"""

TOPIC_TOP_KEYWORDS = f"""
WITH listed AS (
    SELECT article_id, primary_topic, unnest(keywords) AS word FROM ({CLASSIFY_ARTICLE_TOPICS}) WHERE status = 'ok'
), counts AS (
    SELECT primary_topic, {unicode_lower("word")} AS keyword, count(DISTINCT article_id) AS n_articles
    FROM listed WHERE word <> '' GROUP BY ALL
)
SELECT primary_topic, row_number() OVER (PARTITION BY primary_topic ORDER BY n_articles DESC, keyword)::INT AS rank,
       keyword, n_articles
FROM counts QUALIFY rank <= 10
"""

INDUSTRY_TOPIC_SENTIMENT = f"""
SELECT industry, date_trunc('month', date)::DATE AS month, primary_topic, count(*) AS n_articles,
       count(DISTINCT company_id) AS n_companies, count(tone) AS n_scored, avg(tone) AS avg_sentiment
FROM ({ARTICLES})
JOIN ({FIRST_PROFILES}) USING (company_id)
JOIN ({CLASSIFY_ARTICLE_TOPICS}) USING (article_id)
LEFT JOIN (SELECT article_id, tone FROM ({SCORED_ARTICLES})) USING (article_id)
WHERE date IS NOT NULL GROUP BY ALL
"""
