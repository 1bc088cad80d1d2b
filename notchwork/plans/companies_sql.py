"""DuckDB reference queries for the company jobs."""

from notchwork.features.categories import CATEGORICAL_COLUMNS
from notchwork.plans.common_sql import (
    CURRENT_RATINGS,
    CUTOFF,
    FIRST_PROFILES,
    expand_template,
)
from notchwork.plans.filings_sql import DERIVED_RATIOS
from notchwork.sources.schemas import METRICS, PROFILE_FIELDS

COMBINE_COMPANY_DATA = f"""
SELECT company_id, filing.line_no AS metric_line, {", ".join(PROFILE_FIELDS)},
       (SELECT count(*) FROM news_articles WHERE company_id = profile.company_id) AS n_articles,
       rating, date, {", ".join(METRICS)}
FROM ({FIRST_PROFILES}) AS profile
LEFT JOIN ({CURRENT_RATINGS}) USING (company_id)
LEFT JOIN financial_metrics AS filing USING (company_id)
"""

LATEST_COMPANY_METRICS = f"""
SELECT filing.company_id, industry, size, filing.line_no AS metric_line, filing.date,
       revenue, debt_ratio, roe, operating_margin, interest_coverage_ratio
FROM financial_metrics AS filing
JOIN ({DERIVED_RATIOS}) AS ratios ON ratios.line_no = filing.line_no
JOIN ({FIRST_PROFILES}) AS profile ON profile.company_id = filing.company_id
QUALIFY row_number() OVER (PARTITION BY filing.company_id ORDER BY filing.date DESC, filing.line_no) = 1
"""

ENCODE_CATEGORIES = f"""
SELECT company_id, {expand_template("(dense_rank() OVER (ORDER BY coalesce($, 'UNKNOWN')) - 1)::INT AS $_code", CATEGORICAL_COLUMNS)}
FROM ({FIRST_PROFILES})
"""

_CATEGORY_VALUES = expand_template(
    "SELECT *, '$' AS column_name, coalesce($, 'UNKNOWN') AS value FROM filers",
    CATEGORICAL_COLUMNS,
    " UNION ALL ",
)

UNSEEN_CATEGORIES = f"""
WITH filers AS (SELECT profile.*, date FROM ({FIRST_PROFILES}) AS profile JOIN financial_metrics USING (company_id))
SELECT column_name, value, count(DISTINCT company_id) AS n_companies, count(*) AS n_rows
FROM ({_CATEGORY_VALUES}) GROUP BY ALL HAVING min(date) >= {CUTOFF}
"""
