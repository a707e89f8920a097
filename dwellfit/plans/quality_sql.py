"""DuckDB reference SQL for the data quality jobs."""

from dwellfit.plans.shared_sql import (
    CATEGORICAL_COLUMNS,
    FINITE_DECIMALS,
    NUMERIC_COLUMNS,
    unpivot_sql,
    union_per_column,
)

MISSING_COUNTS = f"""
SELECT column_name, count(*) AS n_rows, count(*) FILTER (missing) AS n_missing, n_missing / n_rows AS missing_share
FROM ({unpivot_sql("listings", "listing_id")}) GROUP BY column_name"""

_NUMERIC_ROLE = "SELECT '{c}', 'numeric', {i}, count(DISTINCT {c}) FILTER (isfinite({c})), 1 FROM listings"
_CATEGORY_ROLE = "SELECT '{c}', 'category', {i}, count(DISTINCT {c}) AS n, greatest(n - 1, 0) FROM listings"

ROLES_AND_WIDTHS = f"""
SELECT 'price' AS column_name, 'label' AS role, 0 AS role_no, count(DISTINCT price) AS n_distinct, 0 AS n_features
FROM listings
UNION ALL {union_per_column(NUMERIC_COLUMNS, _NUMERIC_ROLE)}
UNION ALL {union_per_column(CATEGORICAL_COLUMNS, _CATEGORY_ROLE)}"""

RELOAD_DIFF = f"""
WITH first_load AS (SELECT * REPLACE ({FINITE_DECIMALS}) FROM listings),
     second_load AS (SELECT * REPLACE ({FINITE_DECIMALS}) FROM listings_reload)
SELECT *, 'listings' AS side, count(*) AS surplus FROM (FROM first_load EXCEPT ALL FROM second_load) GROUP BY ALL
UNION ALL
SELECT *, 'listings_reload', count(*) FROM (FROM second_load EXCEPT ALL FROM first_load) GROUP BY ALL"""

UNSEEN_LEVELS = f"""
WITH known AS (FROM ({unpivot_sql("listings", "price")}) WHERE price IS NOT NULL)
SELECT column_name, level, count(*) AS n_rows, count(*) / (SELECT count(*) FROM appraisals) AS share,
       (SELECT min(level) FROM known WHERE known.column_name = tested.column_name) AS encoded_as
FROM ({unpivot_sql("appraisals", "price")}) AS tested ANTI JOIN known USING (column_name, level)
WHERE level IS NOT NULL GROUP BY column_name, level"""

ROWS_AT_POSITIONS = """
SELECT row_number() OVER (ORDER BY listing_id) - 1 AS row_no, * FROM listings
QUALIFY row_no < 5 OR row_no = count(*) OVER () - 1
     OR row_no IN (SELECT (SELECT count(*) FROM listings) * tenth // 10 FROM range(1, 10) AS tenths(tenth))"""
