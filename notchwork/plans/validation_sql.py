"""DuckDB reference SQL for the feature drift report."""

from notchwork.features.categories import CATEGORICAL_COLUMNS
from notchwork.features.table import PROFILE_FEATURES
from notchwork.plans.common_sql import CUTOFF, expand_template, finite_or_null
from notchwork.plans.companies_sql import COMBINE_COMPANY_DATA
from notchwork.sources.schemas import METRICS

_NUMERIC_FEATURES = METRICS + PROFILE_FEATURES
_NUMERIC_VALUES = expand_template(
    f"SELECT '$' AS feature, is_old, {finite_or_null('$::DOUBLE')} AS value FROM dated",
    _NUMERIC_FEATURES,
    " UNION ALL ",
)
_CATEGORICAL_VALUES = expand_template(
    "SELECT '$', is_old, $ FROM dated", CATEGORICAL_COLUMNS, " UNION ALL "
)

FEATURE_DRIFT_REPORT = f"""
WITH dated AS (SELECT *, date < {CUTOFF} AS is_old FROM ({COMBINE_COMPANY_DATA}) WHERE date IS NOT NULL),
numbers AS ({_NUMERIC_VALUES}),
deciles AS (
    SELECT feature, [sorted[(j * len(sorted) + 9) // 10] FOR j IN range(1, 10)] AS cuts
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM numbers WHERE is_old AND value NOTNULL GROUP BY 1)
), binned AS (
    SELECT feature, is_old,
           CASE WHEN value NOTNULL THEN coalesce(len([cut FOR cut IN cuts IF cut < value]), 0)::VARCHAR END AS bin
    FROM numbers LEFT JOIN deciles USING (feature)
    UNION ALL {_CATEGORICAL_VALUES}
), bins AS (
    SELECT feature, bin, count(*) FILTER (is_old) AS in_old, count(*) FILTER (NOT is_old) AS in_new
    FROM binned GROUP BY ALL
), shares AS (
    SELECT *, (in_old + 0.5::DOUBLE) / sum(in_old + 0.5::DOUBLE) OVER (PARTITION BY feature) AS old_share,
              (in_new + 0.5::DOUBLE) / sum(in_new + 0.5::DOUBLE) OVER (PARTITION BY feature) AS new_share
    FROM bins
), gaps AS (
    SELECT feature, abs(count(*) FILTER (is_old) OVER so_far / nullif(count(*) FILTER (is_old) OVER whole, 0)
        - count(*) FILTER (NOT is_old) OVER so_far / nullif(count(*) FILTER (NOT is_old) OVER whole, 0)) AS gap
    FROM numbers WHERE value NOTNULL
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY value)
)
SELECT feature, coalesce(sum(in_old), 0)::BIGINT AS n_old, coalesce(sum(in_new), 0)::BIGINT AS n_new,
       coalesce(sum(in_old) FILTER (bin IS NULL), 0)::BIGINT AS missing_old,
       coalesce(sum(in_new) FILTER (bin IS NULL), 0)::BIGINT AS missing_new, count(in_old) AS n_bins,
       coalesce(sum((new_share - old_share) * ln(new_share / old_share)), 0) AS psi, any_value(ks) AS ks
FROM (SELECT unnest({_NUMERIC_FEATURES + CATEGORICAL_COLUMNS}) AS feature)
LEFT JOIN shares USING (feature)
LEFT JOIN (SELECT feature, max(gap) AS ks FROM gaps GROUP BY feature) USING (feature)
GROUP BY feature
"""
