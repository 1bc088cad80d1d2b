"""Expected results of the ingest jobs, in DuckDB SQL."""

from notchwork.plans.common_sql import expand_template
from notchwork.sources.schemas import METRICS, REQUIRED_COLUMNS, SCHEMAS, SOURCE_TABLES

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_REQUIRED_COLUMNS_CASES = " ".join(
    f"WHEN '{name}' THEN {columns}" for name, columns in REQUIRED_COLUMNS.items()
)

_RECORDS_WITH_HEADER = f"""
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(record, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*') THEN [
        CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(record || ',', '({_CSV_FIELD_PATTERN}),', 1)
    ] END AS fields
    FROM csv_records
), headed AS (
    SELECT *, coalesce(first_value(fields) OVER file, []) AS header, row_number() OVER file > 1 AS is_record
    FROM split WINDOW file AS (PARTITION BY dataset, file_name ORDER BY line_no)
)
SELECT *, list_filter(CASE dataset {_REQUIRED_COLUMNS_CASES} ELSE [] END, lambda name: NOT list_contains(header, name)) AS missing
FROM headed
"""

VALIDATE_SOURCE_FILES = f"""
SELECT dataset, file_name, len(missing) = 0 AS accepted, missing AS missing_columns, len(header)::INT AS n_columns,
       count(*) FILTER (is_record) AS n_records,
       count(*) FILTER (is_record AND len(fields) IS DISTINCT FROM len(header)) AS n_malformed
FROM ({_RECORDS_WITH_HEADER}) GROUP BY ALL
"""

_CAST_TEMPLATES = {
    "date": r"CASE WHEN regexp_full_match($, '\d{4}-\d\d-\d\d') AND $ > '0001' THEN try_cast($ AS DATE) END",
    "bigint": r"CASE WHEN regexp_full_match($, '[+-]?\d+(\.0)?') THEN try_cast(split_part($, '.', 1) AS BIGINT) END",
    "double": r"CASE WHEN regexp_full_match($, '-?inf|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN $::DOUBLE END",
}


def loaded(dataset: str, date_template: str = _CAST_TEMPLATES["date"]) -> str:
    """Build the query for the dataset's valid records. ``date_template`` casts the ``$`` placeholder to a date."""
    cast_templates = {**_CAST_TEMPLATES, "date": date_template}
    columns = [name for name in SCHEMAS[dataset].names if name != "line_no"]
    cast_exprs = {
        name: expand_template(
            cast_templates.get(SCHEMAS[dataset][name].dataType.simpleString(), "$"),
            [name],
        )
        for name in columns
    }
    field_template = "fields[list_position(header, '$')]"
    raw_projection = expand_template(
        f"CASE WHEN {field_template} NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN {field_template} END AS $",
        columns,
    )
    typed_projection = ", ".join(
        f"{expr} AS {name}" for name, expr in cast_exprs.items()
    )
    all_casts_valid = " AND ".join(
        f"({name} IS NULL OR {expr} IS NOT NULL)" for name, expr in cast_exprs.items()
    )
    return f"""
    SELECT line_no, {typed_projection} FROM (
        SELECT line_no, {raw_projection} FROM ({_RECORDS_WITH_HEADER})
        WHERE dataset = '{dataset}' AND is_record AND len(missing) = 0 AND len(fields) = len(header)
    ) WHERE {all_casts_valid}
    """


LOAD_NEWS_ARTICLES = loaded("news_articles")
LOAD_COMPANY_PROFILES = loaded("company_profiles")
LOAD_CREDIT_RATINGS = loaded("credit_ratings")
LOAD_FINANCIAL_METRICS = loaded("financial_metrics")


def _table_summary_sql(table: str) -> str:
    columns = SCHEMAS[table].names
    string_columns = [
        field.name
        for field in SCHEMAS[table]
        if field.dataType.simpleString() == "string"
    ]
    return f"""
    SELECT '{table}' AS table_name, count(*) AS n_records, {len(columns)} AS n_columns, {columns} AS column_names,
           ({expand_template("coalesce(sum(length($)), 0)", string_columns, " + ")})::BIGINT AS n_chars
    FROM {table}
    """


EXPORT_SOURCE_TABLES = "UNION ALL".join(map(_table_summary_sql, SOURCE_TABLES))

_COMPANY_REFERENCES = expand_template(
    "SELECT '$' AS table_name, company_id, date FROM $",
    ["news_articles", "credit_ratings", "financial_metrics", "rating_forecasts"],
    " UNION ALL ",
)

UNKNOWN_COMPANY_REFERENCES = f"""
SELECT table_name, company_id, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date
FROM ({_COMPANY_REFERENCES})
WHERE company_id IS NULL OR company_id NOT IN (SELECT company_id FROM company_profiles)
GROUP BY ALL
"""

UPSERT_FINANCIAL_METRICS = f"""
SELECT company_id, date, line_no, {", ".join(METRICS)} FROM financial_metrics
QUALIFY line_no = max(line_no) OVER (PARTITION BY company_id, date)
"""
