"""DuckDB reference SQL for the vocabulary and TF-IDF jobs."""

from notchwork.plans.common_sql import CUTOFF, FIRST_PROFILES, unicode_lower
from notchwork.plans.news_sql import ARTICLES

_TERMS = rf"regexp_extract_all({unicode_lower('text')}, '[\pL\pN_]{{2,}}')"
_OLD_NEWS = f"(SELECT * FROM news_articles WHERE date < {CUTOFF})"

BASE_ROWS = """
SELECT company_id, date
FROM (SELECT DISTINCT company_id FROM company_profiles) LEFT JOIN financial_metrics USING (company_id)
"""


def term_frequencies_sql(news_table: str) -> str:
    """Return SQL for term frequencies per company, concatenating each company's articles into one document."""
    return f"""
    SELECT company_id, term, count(*) AS tf FROM (
        SELECT company_id, unnest({_TERMS}) AS term FROM (
            SELECT company_id, coalesce(string_agg(text, ' '), 'nan') AS text
            FROM (SELECT DISTINCT company_id FROM company_profiles) LEFT JOIN {news_table} USING (company_id)
            GROUP BY company_id
        )
    ) WHERE term NOT IN (SELECT word FROM word_lists WHERE list_name = 'stop') GROUP BY ALL
    """


def vocabulary(news_table: str, documents_sql: str) -> str:
    """Return SQL for the vocabulary, treating each row of ``documents_sql`` as a document."""
    return f"""
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS feature_index, term_count, doc_count,
           ln((1 + (SELECT count(*) FROM ({documents_sql}))) / (1 + doc_count)) + 1 AS idf
    FROM (
        SELECT term, sum(tf)::BIGINT AS term_count, count(*) AS doc_count
        FROM ({term_frequencies_sql(news_table)}) JOIN ({documents_sql}) USING (company_id)
        GROUP BY term ORDER BY term_count DESC, term LIMIT 1000
    )
    """


def weights(key: str, frequencies_sql: str, vocabulary_sql: str) -> str:
    return f"""
    SELECT {key}, term, feature_index, tf, tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY {key})) AS weight
    FROM ({frequencies_sql}) JOIN ({vocabulary_sql}) USING (term)
    """


TFIDF_VOCABULARY = vocabulary("news_articles", BASE_ROWS)
TFIDF_COMPANY_WEIGHTS = weights(
    "company_id", term_frequencies_sql("news_articles"), TFIDF_VOCABULARY
)

_OLD_VOCABULARY = vocabulary(_OLD_NEWS, BASE_ROWS)
_NEW_ARTICLE_TERMS = f"""
SELECT article_id, term, count(*) AS tf
FROM (SELECT article_id, unnest({_TERMS}) AS term FROM ({ARTICLES}) WHERE date >= {CUTOFF}) GROUP BY ALL
"""

TFIDF_NEW_ARTICLES = weights("article_id", _NEW_ARTICLE_TERMS, _OLD_VOCABULARY)

SCALED_TEXT_VECTORS = f"""
WITH cells AS (
    SELECT company_id, n_rows, feature_index, coalesce(weight, 0) AS x FROM (
        SELECT company_id, n_rows, unnest((SELECT list(feature_index) FROM ({TFIDF_VOCABULARY}))) AS feature_index
        FROM (SELECT company_id, count(*) AS n_rows FROM ({BASE_ROWS}) GROUP BY company_id)
    ) LEFT JOIN ({TFIDF_COMPANY_WEIGHTS}) USING (company_id, feature_index)
), centred AS (
    SELECT *, x - sum(x * n_rows) OVER term / sum(n_rows) OVER term AS distance
    FROM cells WINDOW term AS (PARTITION BY feature_index)
), spread AS (
    SELECT *, sqrt(sum(distance ** 2 * n_rows) OVER term / sum(n_rows) OVER term) AS deviation
    FROM centred WINDOW term AS (PARTITION BY feature_index)
)
SELECT company_id, n_rows, list(if(deviation < 1e-12, 0, distance / deviation) ORDER BY feature_index) AS features
FROM spread GROUP BY company_id, n_rows
"""

INDUSTRY_TOP_TERMS = f"""
WITH means AS (
    SELECT industry, term, sum(weight) / any_value(peers) AS mean_weight, count(*) AS n_companies
    FROM (SELECT *, count(*) OVER (PARTITION BY industry) AS peers FROM ({FIRST_PROFILES}))
    JOIN ({TFIDF_COMPANY_WEIGHTS}) USING (company_id) GROUP BY industry, term
)
SELECT industry, row_number() OVER (PARTITION BY industry ORDER BY round(mean_weight, 9) DESC, term)::INT AS rank,
       term, mean_weight, n_companies
FROM means QUALIFY rank <= 20
"""

REFRESH_VOCABULARY = f"""
SELECT term, CASE WHEN old.idf IS NULL THEN 'added' WHEN new.idf IS NULL THEN 'dropped' ELSE 'kept' END AS change,
       old.feature_index AS old_index, new.feature_index AS new_index, old.idf AS old_idf, new.idf AS new_idf
FROM ({_OLD_VOCABULARY}) AS old FULL JOIN ({TFIDF_VOCABULARY}) AS new USING (term)
"""
