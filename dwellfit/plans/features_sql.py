"""DuckDB reference SQL for the imputation, scaling and encoding jobs."""

from dwellfit.plans.shared_sql import (
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    format_per_column,
    union_per_column,
)
from dwellfit.plans.splits_sql import PRICED_LISTINGS

_MEDIAN = "(SELECT median({c}::DOUBLE) FILTER (isfinite({c})) FROM training)"
_MODE = "(SELECT {c} FROM training WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"
_IMPUTED_NUMERIC = f"if(isfinite({{c}}), {{c}}::DOUBLE, {_MEDIAN})"
_IMPUTED_CATEGORY = f"coalesce({{c}}, {_MODE})"

_NUMERIC_STATE = f"""
SELECT 0 AS block, {{i}} AS column_no, 'num__{{c}}' AS feature, '{{c}}' AS column_name, {_MEDIAN} AS fill_number,
       avg(filled) AS mean, if(min(filled) = max(filled), 1, stddev_pop(filled)) AS scale,
       NULL::VARCHAR AS level, NULL::VARCHAR AS fill_level, NULL::VARCHAR AS dropped_level
FROM (SELECT {_IMPUTED_NUMERIC} AS filled FROM training)"""

_CATEGORY_STATE = f"""
SELECT 1, {{i}}, 'cat__{{c}}_' || level, '{{c}}', NULL, NULL, NULL, level, {_MODE}, min(level) OVER () AS dropped
FROM (SELECT DISTINCT {{c}} AS level FROM training) QUALIFY level > dropped"""


def _state_ctes(training_query: str) -> str:
    return f"""
training AS ({training_query}),
state AS (
    SELECT (row_number() OVER (ORDER BY block, column_no, level) - 1)::INTEGER AS feature_no,
           * EXCLUDE (block, column_no)
    FROM ({union_per_column(NUMERIC_COLUMNS, _NUMERIC_STATE)} UNION ALL {union_per_column(CATEGORICAL_COLUMNS, _CATEGORY_STATE)}))"""


def _encoded_features_sql(table: str, key: str, scaled: bool) -> str:
    numeric_template = f"SELECT {key}, '{{c}}' AS column_name, {_IMPUTED_NUMERIC} AS amount, NULL::VARCHAR AS found FROM {table}"
    categorical_template = (
        f"SELECT {key}, '{{c}}', NULL, {_IMPUTED_CATEGORY} FROM {table}"
    )
    return f"""
SELECT {key}, feature_no, feature,
       coalesce({"(amount - mean) / scale" if scaled else "amount"}, (found = level)::DOUBLE) AS feature_value
FROM ({union_per_column(NUMERIC_COLUMNS, numeric_template)} UNION ALL {union_per_column(CATEGORICAL_COLUMNS, categorical_template)}) JOIN state USING (column_name)"""


def _design_matrix_sql(scaled: bool) -> str:
    return f"""
WITH {_state_ctes("FROM listings")}
SELECT listing_id, list(feature_value ORDER BY feature_no) AS features
FROM ({_encoded_features_sql("listings", "listing_id", scaled)}) GROUP BY listing_id"""


MEDIAN_IMPUTED = f"""
WITH training AS (FROM listings) SELECT listing_id, {format_per_column(NUMERIC_COLUMNS, _IMPUTED_NUMERIC + " AS {c}")} FROM listings"""

MODE_IMPUTED = f"""
WITH training AS (FROM listings) SELECT listing_id, {format_per_column(CATEGORICAL_COLUMNS, _IMPUTED_CATEGORY + " AS {c}")} FROM listings"""

Z_SCORES = f"""
SELECT listing_id, {format_per_column(NUMERIC_COLUMNS, "features[{i} + 1] AS {c}")} FROM ({_design_matrix_sql(scaled=True)})"""

PREPARATION_STATE = f"WITH {_state_ctes('FROM listings')} SELECT * FROM state"

SCALED_DESIGN_MATRIX = _design_matrix_sql(scaled=True)

UNSCALED_DESIGN_MATRIX = _design_matrix_sql(scaled=False)

NAMED_APPRAISAL_FEATURES = f"WITH {_state_ctes(PRICED_LISTINGS)} {_encoded_features_sql('appraisals', 'appraisal_id', scaled=True)}"

_APPRAISAL_LEVELS = f"SELECT appraisal_id, '{{c}}' AS column_name, {_IMPUTED_CATEGORY} AS level FROM appraisals"

ONE_HOT_INDICATORS = f"""
WITH {_state_ctes("FROM listings")},
cells AS ({union_per_column(CATEGORICAL_COLUMNS, _APPRAISAL_LEVELS)}),
indicators AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY level) - 1 AS place FROM state)
SELECT appraisal_id, column_name,
       (SELECT count(*) FROM state WHERE state.column_name = cells.column_name)::INTEGER AS width,
       place::INTEGER AS hot_index, feature
FROM cells LEFT JOIN indicators USING (column_name, level)"""
