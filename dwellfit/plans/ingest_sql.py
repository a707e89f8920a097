"""DuckDB reference SQL for the ingestion jobs."""

from dwellfit.plans.shared_sql import (
    CATEGORICAL_COLUMNS,
    COLUMNS,
    FINITE_DECIMALS,
    COLUMN_LIST_SQL,
    format_per_column,
)

_FIELD = """("(?:[^"]|"")*"|[^",]*)"""
_INTEGER = "-?[0-9]{1,18}"
_DECIMAL = _INTEGER + r"(\.[0-9]+)?"

_CLASSIFIED_LINES = f"""
split AS (
    SELECT *, regexp_full_match(line_text || ',', '(?:{_FIELD},){{10}}') AS shaped,
           [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '{_FIELD},', 1)] AS fields
    FROM listing_lines),
judged AS (
    SELECT *, CASE
        WHEN line_text IN ('', '{",".join(COLUMNS)}') THEN 'skipped'
        WHEN NOT shaped THEN 'bad_shape'
        WHEN list_bool_and([regexp_full_match(fields[i], '({_INTEGER})?') FOR i IN [2, 3, 4, 10]])
         AND list_bool_and([regexp_full_match(fields[i], '({_DECIMAL})?') FOR i IN [1, 9]]) THEN 'accepted'
        ELSE 'bad_number' END AS verdict
    FROM split)"""

ACCEPTED_LINES = f"""
WITH {_CLASSIFIED_LINES}
SELECT line_id, file_name, f[1]::DOUBLE AS area, f[2]::BIGINT AS bedrooms, f[3]::BIGINT AS bathrooms,
       f[4]::BIGINT AS built, f[5] AS city, f[6] AS kind, f[7] AS garage, f[8] AS garden,
       f[9]::DOUBLE AS distance, f[10]::BIGINT AS price
FROM (SELECT *, [nullif(field, '') FOR field IN fields] AS f FROM judged WHERE verdict = 'accepted')"""

LINE_STATUS_COUNTS_PER_FILE = f"""
WITH {_CLASSIFIED_LINES}
SELECT file_name, count(*) AS n_lines,
       {format_per_column(("skipped", "bad_shape", "bad_number", "accepted"), "count(*) FILTER (verdict = '{c}') AS {c}")}
FROM judged GROUP BY file_name"""

COLUMN_TYPES_PER_FILE = f"""
WITH {_CLASSIFIED_LINES},
cells AS (
    SELECT file_name, unnest({list(COLUMNS)}) AS column_name, unnest(fields) AS field
    FROM judged WHERE verdict IN ('accepted', 'bad_number'))
SELECT file_name, column_name, count(*) FILTER (field = '') AS n_empty,
       CASE WHEN bool_and(regexp_full_match(field, '{_INTEGER}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(field, '({_DECIMAL})?')) THEN 'double' ELSE 'string' END AS inferred_type,
       CASE WHEN column_name = 'price' THEN 'label'
            WHEN inferred_type = 'string' THEN 'category' ELSE 'numeric' END AS role
FROM cells GROUP BY file_name, column_name"""

EXPORTED_LISTINGS = f"""
SELECT * REPLACE ({FINITE_DECIMALS}, {format_per_column(CATEGORICAL_COLUMNS, "nullif({c}, '') AS {c}")}) FROM listings"""

LATEST_EVENTS = """
SELECT * FROM listing_feed
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY changed_at DESC, event_id DESC) = 1"""

MERGED_LISTINGS = f"""
SELECT listing_id, {COLUMN_LIST_SQL}, event_id,
       if(listing_id IN (SELECT listing_id FROM listings), 'updated', 'inserted') AS outcome
FROM ({LATEST_EVENTS})
UNION ALL
SELECT listing_id, {COLUMN_LIST_SQL}, NULL, 'kept' FROM listings ANTI JOIN listing_feed USING (listing_id)"""
