"""Expected results of the financial filing jobs, in DuckDB SQL."""

from notchwork.features.filings import FORWARD_FILL_METRICS, METRIC_FEATURES
from notchwork.features.screening import EXPECTED_RANGES
from notchwork.plans.common_sql import (
    CURRENT_RATINGS,
    FIRST_PROFILES,
    RATING_SCALE,
    expand_template,
    finite_or_null,
)
from notchwork.sources.schemas import METRICS

METRIC_COLUMN_STATS = expand_template(
    f"""
    SELECT '$' AS metric, count(*) FILTER ($ IS NULL) AS n_null, count(*) FILTER (isnan($)) AS n_nan,
           count(*) FILTER (isinf($)) AS n_infinite, count({finite_or_null("$")}) AS n_finite, avg({finite_or_null("$")}) AS mean,
           stddev_pop({finite_or_null("$")}) AS std, min({finite_or_null("$")}) AS min_value, max({finite_or_null("$")}) AS max_value
    FROM financial_metrics
    """,
    METRICS,
    "UNION ALL",
)

DERIVED_RATIOS = f"""
SELECT line_no, company_id, date,
       {finite_or_null("debt / nullif(1 - debt, 0)")} AS debt_to_equity,
       {finite_or_null("margin / nullif(debt, 0)")} AS interest_coverage,
       {finite_or_null("margin / if(debt < 0.01, 0.01, debt)")} AS interest_coverage_ratio
FROM (SELECT *, {finite_or_null("debt_ratio")} AS debt, {finite_or_null("operating_margin")} AS margin FROM financial_metrics)
"""

_FORWARD_FILLED = expand_template(
    "last_value(CASE WHEN NOT isnan($) THEN $ END IGNORE NULLS) OVER so_far AS $",
    FORWARD_FILL_METRICS,
)

FORWARD_FILL_BY_COMPANY = f"""
SELECT line_no, company_id, date, {_FORWARD_FILLED}
FROM financial_metrics WINDOW so_far AS (PARTITION BY company_id ORDER BY date, line_no)
"""

FORWARD_FILL_FILE_ORDER = f"""
SELECT line_no, company_id, date, {_FORWARD_FILLED} FROM financial_metrics WINDOW so_far AS (ORDER BY line_no)
"""

CARRIED_METRICS_AND_RATIOS = f"""
SELECT carried.*, ebitda_margin, net_profit_margin, asset_turnover, debt_to_equity, interest_coverage
FROM ({FORWARD_FILL_BY_COMPANY}) AS carried
JOIN financial_metrics USING (line_no)
JOIN ({DERIVED_RATIOS}) USING (line_no)
"""

_MEAN_IMPUTED = (
    f"coalesce({finite_or_null('$')}, avg({finite_or_null('$')}) OVER ()) AS $"
)
_SCALED = "CASE WHEN min($) OVER () = max($) OVER () THEN 0 ELSE ($ - avg($) OVER ()) / stddev_pop($) OVER () END AS $"

IMPUTE_METRICS = f"""
SELECT line_no, company_id, date, {expand_template(_MEAN_IMPUTED, METRIC_FEATURES)} FROM ({CARRIED_METRICS_AND_RATIOS})
"""

SCALE_METRICS = f"SELECT line_no, company_id, date, {expand_template(_SCALED, METRIC_FEATURES)} FROM ({IMPUTE_METRICS})"

TEMPORAL_FEATURES = """
SELECT line_no, company_id, date, year(date)::INT AS year, month(date)::INT AS month,
       quarter(date)::INT AS quarter, (isodow(date) - 1)::INT AS dayofweek,
       (date - lag(date) OVER (PARTITION BY company_id ORDER BY date, line_no))::INT AS days_since_last_update,
       sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
       sin(2 * pi() * dayofweek / 7) AS day_sin, cos(2 * pi() * dayofweek / 7) AS day_cos
FROM financial_metrics
"""

_METRIC_MEANS = expand_template(
    f"avg({finite_or_null('$')}) AS avg_$",
    ["debt_ratio", "current_ratio", "roe", "operating_margin"],
)

METRICS_BY_RATING = f"""
SELECT industry, rating, count(DISTINCT company_id) AS n_companies, count(*) AS n_filings, {_METRIC_MEANS}
FROM financial_metrics JOIN ({FIRST_PROFILES}) USING (company_id) JOIN ({CURRENT_RATINGS}) USING (company_id)
WHERE list_contains({RATING_SCALE}, rating) GROUP BY ALL
"""

_UNPIVOTED_METRICS = " UNION ALL ".join(
    f"SELECT line_no, industry, size, {index} AS nth, '{name}' AS metric, '{low}'::DOUBLE AS low, "
    f"CASE WHEN NOT isnan({name}) THEN {name} END AS value, '{high}'::DOUBLE AS high FROM with_peers"
    for index, (name, (low, high)) in enumerate(EXPECTED_RANGES.items())
)

SCREEN_FILINGS = f"""
WITH with_peers AS (
    SELECT filing.*, industry, size FROM financial_metrics AS filing LEFT JOIN ({FIRST_PROFILES}) USING (company_id)
), centred AS (
    SELECT *, abs({finite_or_null("value")} - quantile_disc({finite_or_null("value")}, 0.5) OVER peers) AS distance
    FROM ({_UNPIVOTED_METRICS}) WINDOW peers AS (PARTITION BY industry, size, metric)
), flagged AS (
    SELECT *, quantile_disc(distance, 0.5) OVER (PARTITION BY industry, size, metric) AS deviation,
           value NOT BETWEEN low AND high AS is_out_of_range,
           isinf(value) OR (deviation > 0 AND 0.6745 * distance > 3.5 * deviation) AS is_outlier
    FROM centred
)
SELECT line_no, company_id, date, coalesce(list(metric ORDER BY nth) FILTER (value IS NULL), []) AS missing,
       coalesce(list(metric ORDER BY nth) FILTER (is_out_of_range), []) AS out_of_range,
       coalesce(list(metric ORDER BY nth) FILTER (is_outlier), []) AS outliers,
       count(*) FILTER (is_out_of_range AND is_outlier) > 0 AS quarantined
FROM flagged JOIN financial_metrics USING (line_no) GROUP BY line_no, company_id, date
"""
