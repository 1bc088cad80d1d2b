"""DuckDB reference SQL for the combined source table after all deliveries are applied."""

from notchwork.plans.ingest_sql import loaded
from notchwork.sources.schemas import METRICS, NON_NULL_COLUMNS, PROFILE_FIELDS


def _parse_date_sql(regex: str, date_format: str) -> str:
    parsed_date = f"try_strptime($, '{date_format}')::DATE"
    return f"CASE WHEN regexp_full_match($, '{regex}') AND year({parsed_date}) > 0 THEN {parsed_date} END"


_DATE_FORMATS = [
    (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
    (r"\d{4}/\d\d/\d\d", "%Y/%m/%d"),
    (r"\d\d/\d\d/\d{4}", "%m/%d/%Y"),
    (r"\d\d/\d\d/\d{4}", "%d/%m/%Y"),
]
_PARSE_ANY_DATE_FORMAT = f"coalesce({', '.join(_parse_date_sql(*format_spec) for format_spec in _DATE_FORMATS)})"


def _union_with_deliveries_sql(dataset: str) -> str:
    not_null_filter = " AND ".join(
        f"{column} IS NOT NULL" for column in NON_NULL_COLUMNS[dataset]
    )
    return f"""(
        SELECT false AS delivered, * FROM {dataset} UNION ALL BY NAME
        SELECT true AS delivered, * FROM ({loaded(dataset, _PARSE_ANY_DATE_FORMAT)}) WHERE {not_null_filter}
    )"""


APPLY_CSV_DELIVERIES = f"""
WITH profiles AS (
    SELECT * FROM {_union_with_deliveries_sql("company_profiles")}
    QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY delivered, line_no) = 1
), ratings AS (
    SELECT company_id, rating FROM {_union_with_deliveries_sql("credit_ratings")} WHERE rating IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY date DESC, delivered DESC, line_no DESC) = 1
), news AS (SELECT company_id, count(*) AS n_articles FROM {_union_with_deliveries_sql("news_articles")} GROUP BY company_id)
SELECT company_id, coalesce(filing.delivered, false) AS delivered, filing.line_no AS metric_line,
       {", ".join(PROFILE_FIELDS)}, coalesce(n_articles, 0) AS n_articles, rating, date, {", ".join(METRICS)}
FROM profiles
LEFT JOIN news USING (company_id)
LEFT JOIN ratings USING (company_id)
LEFT JOIN {_union_with_deliveries_sql("financial_metrics")} AS filing USING (company_id)
"""
