"""Expected results of the jobs that parse generated records, in DuckDB SQL."""

from notchwork.plans.common_sql import (
    RATING_SCALE,
    WHITESPACE_CHARS,
    expand_template,
    labelled,
    unicode_lower,
    strip_whitespace,
)
from notchwork.sources.schemas import METRICS

_IS_LABEL_LINE = (
    "regexp_matches(lines[nth], '^(HEADLINE|SOURCE|AUTHOR|CATEGORY|ARTICLE):')"
)
_BODY_START = "list_max([nth FOR nth IN generate_series(1, len(lines)) IF starts_with(lines[nth], 'ARTICLE:')])"
_BODY_END = f"list_min([nth - 1 FOR nth IN generate_series({_BODY_START} + 1, len(lines)) IF {_IS_LABEL_LINE}])"
_BODY = (
    f"array_to_string(lines[{_BODY_START}:coalesce({_BODY_END}, len(lines))], chr(10))"
)


def _parse_articles_sql(text_expr: str) -> str:
    return f"""
    WITH given AS (
        SELECT response_id, company_id, date,
               nullif({labelled("lines", "HEADLINE:")}[-1], '') AS h,
               nullif({text_expr}, '') AS t,
               nullif({labelled("lines", "SOURCE:")}[-1], '') AS s,
               nullif({labelled("lines", "AUTHOR:")}[-1], '') AS a,
               nullif({labelled("lines", "CATEGORY:")}[-1], '') AS c
        FROM (SELECT *, string_split({strip_whitespace("response")}, chr(10)) AS lines FROM record_responses)
        WHERE kind = 'article'
    )
    SELECT response_id, company_id, date, h IS NOT NULL AND t IS NOT NULL AS ok,
           if(ok, h, 'Company ' || company_id || ' Reports Quarterly Results') AS headline,
           if(ok, t, 'The company reported its regular quarterly results today.') AS text,
           if(ok, s, NULL) AS source,
           if(ok AND a IS NOT NULL, a, 'Financial Reporter') AS author,
           if(ok, c, 'Earnings') AS category,
           len(regexp_extract_all(text, '[^{WHITESPACE_CHARS}]+'))::INT AS word_count
    FROM given
    """


PARSE_ARTICLE_RESPONSES = _parse_articles_sql(labelled("lines", "ARTICLE:") + "[-1]")
PARSE_FULL_ARTICLE_RESPONSES = _parse_articles_sql(
    strip_whitespace(f"replace({_BODY}, 'ARTICLE:', '')")
)

ARTICLE_IDS_AND_LINKS = f"""
SELECT response_id, printf('ART%06d', row_number() OVER (ORDER BY response_id)) AS article_id,
       CASE WHEN ok THEN 'https://www.' || coalesce(replace({unicode_lower("source")}, ' ', ''), '') || '.com/news/'
           || strftime(date, '%Y/%m/%d/') || replace({unicode_lower("headline")}, ' ', '-') END AS url
FROM ({PARSE_ARTICLE_RESPONSES})
"""

# Reject trailing commas, NaN and Infinity explicitly: DuckDB accepts them, but they are not valid JSON.
_JSON_OBJECTS = rf"""
SELECT response_id, kind, company_id, date,
       CASE WHEN starts_with(body, '{{') AND json_valid(body) AND NOT regexp_matches(
           regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}}\]]|nan|inf'
       ) THEN body END AS object
FROM (SELECT *, {strip_whitespace("replace(replace(response, '```json', ''), '```', '')")} AS body FROM record_responses)
"""

_JSON_MEMBERS = f"""
WITH objects AS ({_JSON_OBJECTS}), members AS (
    SELECT response_id, member.key, member.type, member.value ->> '$' AS text
    FROM objects, json_each(objects.object) AS member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY response_id, member.key)
)
SELECT * FROM objects LEFT JOIN (
    SELECT response_id, map(list(key ORDER BY key), list(type ORDER BY key)) AS types,
           map(list(key ORDER BY key), list(text ORDER BY key)) AS texts
    FROM members GROUP BY ALL
) USING (response_id)
"""

_STRING_FIELD = "CASE WHEN types['$'] = 'VARCHAR' THEN texts['$'] END"
_INTEGER_FIELD = "CASE WHEN types['$'] IN ('BIGINT', 'UBIGINT') THEN try_cast(texts['$'] AS BIGINT) END"
_IS_NUMBER_OR_ABSENT = "coalesce(types['$'] IN ('BIGINT', 'UBIGINT', 'DOUBLE'), true)"


def _string_field(key: str) -> str:
    return expand_template(_STRING_FIELD, [key])


PARSE_PROFILE_RESPONSES = f"""
SELECT response_id, company_id, object IS NOT NULL AS ok,
       {_string_field("industry")} AS industry,
       {_string_field("size")} AS size,
       if(ok, {_string_field("country")}, 'USA') AS country,
       if(ok, {_string_field("region")}, 'North America') AS region,
       if(ok, {_string_field("main_product")}, 'General Services') AS main_product,
       {expand_template(_INTEGER_FIELD, ["year_founded"])} AS year_founded,
       if(ok, {_string_field("sector")}, 'General') AS sector,
       {expand_template(_INTEGER_FIELD, ["employee_count"])} AS employee_count,
       if(ok, {_string_field("market_cap_category")}, 'mid-cap') AS market_cap_category
FROM ({_JSON_MEMBERS}) WHERE kind = 'profile'
"""

PARSE_METRIC_RESPONSES = f"""
SELECT response_id, company_id, date,
       coalesce({expand_template(_IS_NUMBER_OR_ABSENT, METRICS, " AND ")} AND types['operating_margin'] IS NOT NULL
           AND try_cast(texts['debt_ratio'] AS DOUBLE) <> 1, false) AS ok,
       {expand_template("CASE WHEN ok THEN try_cast(texts['$'] AS DOUBLE) END AS $", METRICS)},
       operating_margin / greatest(debt_ratio, 0.01) AS interest_coverage_ratio,
       debt_ratio / (1 - debt_ratio) AS debt_to_equity
FROM ({_JSON_MEMBERS}) WHERE kind = 'metrics'
"""

PARSE_RATING_RESPONSES = f"""
SELECT response_id, company_id, date,
       coalesce(types['outlook'] = 'VARCHAR' AND list_contains({RATING_SCALE}[:16], {_string_field("rating")}), false) AS ok,
       CASE WHEN ok THEN texts['rating'] END AS rating,
       CASE WHEN ok THEN texts['outlook'] END AS outlook,
       CASE WHEN ok THEN coalesce({_string_field("rationale")}, 'Regular rating review') END AS rationale
FROM ({_JSON_MEMBERS}) WHERE kind = 'rating'
"""


def _dataset_summary_sql(
    dataset: str, parsed_sql: str, record_filter: str, n_columns: int
) -> str:
    return f"""
    SELECT '{dataset}' AS dataset, count(*) AS n_responses, count(*) FILTER (NOT ok) AS n_failed,
           count(*) FILTER ({record_filter}) AS n_records, count(DISTINCT company_id) FILTER ({record_filter}) AS n_companies,
           {n_columns} AS n_columns
    FROM ({parsed_sql})
    """


BUILD_DATASET_FROM_RESPONSES = "UNION ALL".join(
    [
        _dataset_summary_sql("company_profiles", PARSE_PROFILE_RESPONSES, "true", 10),
        _dataset_summary_sql("news_articles", PARSE_ARTICLE_RESPONSES, "true", 10),
        _dataset_summary_sql("financial_metrics", PARSE_METRIC_RESPONSES, "ok", 14),
        _dataset_summary_sql("credit_ratings", PARSE_RATING_RESPONSES, "ok", 7),
    ]
)
