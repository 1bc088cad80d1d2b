"""Expected results of the feature jobs, in DuckDB SQL."""

from notchwork.features.categories import CATEGORICAL_COLUMNS
from notchwork.features.filings import DATE_FEATURES
from notchwork.features.table import SCALED_FEATURES
from notchwork.plans.common_sql import (
    CURRENT_RATINGS,
    CUTOFF,
    FIRST_PROFILES,
    expand_template,
    finite_or_null,
)
from notchwork.plans.filings_sql import CARRIED_METRICS_AND_RATIOS, TEMPORAL_FEATURES
from notchwork.plans.ratings_sql import RATING_HISTORY_FEATURES
from notchwork.plans.terms_sql import term_frequencies_sql, vocabulary, weights
from notchwork.ratings.history import HISTORY_FEATURES

_FINITE_VALUE = finite_or_null("$::DOUBLE")
_MEAN_IMPUTED = (
    f"coalesce({_FINITE_VALUE}, avg({_FINITE_VALUE}) FILTER (fitted) OVER ()) AS $"
)
_SCALED = "($ - avg($) FILTER (fitted) OVER ()) / coalesce(nullif(stddev_pop($) FILTER (fitted) OVER (), 0), 1) AS $"
_CATEGORY_CODE = """
(list_position((SELECT list_sort(list(DISTINCT coalesce($, 'UNKNOWN'))) FROM base WHERE fitted),
               coalesce($, 'UNKNOWN')) - 1)::INT AS $_code
"""
_TERM_WEIGHTS = weights(
    "company_id",
    term_frequencies_sql("news_articles"),
    vocabulary("news_articles", "SELECT * FROM base WHERE fitted"),
)


def _feature_table_sql(fit_filter: str, output_filter: str) -> str:
    return f"""
    WITH base AS (
        SELECT profile.* EXCLUDE (line_no), filing.* EXCLUDE (company_id), {fit_filter} AS fitted
        FROM ({FIRST_PROFILES}) AS profile LEFT JOIN ({CARRIED_METRICS_AND_RATIOS}) AS filing USING (company_id)
    ), texts AS (
        SELECT company_id, list(feature_index ORDER BY feature_index) AS indexes,
               list(weight ORDER BY feature_index) AS weights
        FROM ({_TERM_WEIGHTS}) GROUP BY company_id
    ), features AS (
        SELECT date, company_id, line_no AS metric_line, rating, {expand_template(_SCALED, SCALED_FEATURES)},
               {expand_template(_CATEGORY_CODE, CATEGORICAL_COLUMNS)}, {", ".join([*DATE_FEATURES, *HISTORY_FEATURES])},
               coalesce(indexes, []) AS text_indexes, coalesce(weights, []) AS text_weights
        FROM (SELECT * REPLACE ({expand_template(_MEAN_IMPUTED, SCALED_FEATURES)}) FROM base)
        LEFT JOIN (SELECT * EXCLUDE (company_id, date) FROM ({TEMPORAL_FEATURES})) USING (line_no)
        LEFT JOIN ({CURRENT_RATINGS}) USING (company_id)
        LEFT JOIN ({RATING_HISTORY_FEATURES}) USING (company_id)
        LEFT JOIN texts USING (company_id)
    )
    SELECT * EXCLUDE (date) FROM features WHERE {output_filter}
    """


PREPARE_FEATURE_TABLE = _feature_table_sql("true", "true")
TRANSFORM_NEW_ROWS = _feature_table_sql(f"date < {CUTOFF}", f"date >= {CUTOFF}")
