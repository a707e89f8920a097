"""DuckDB reference SQL for the jobs that split the listings."""

PRICED_LISTINGS = "SELECT * FROM listings WHERE price IS NOT NULL"

CONTIGUOUS_FOLDS = """
SELECT listing_id, row_number() OVER by_id - 1 AS row_no, (ntile(5) OVER by_id - 1)::INTEGER AS fold
FROM listings WHERE price IS NOT NULL WINDOW by_id AS (ORDER BY listing_id)"""
