"""DuckDB reference queries for the valuer evaluation jobs."""

from dwellfit.plans.shared_sql import ERROR_METRICS

VALUATION_RESIDUALS = """
SELECT valuations.*, city, price, price - estimate AS residual
FROM valuations JOIN listings USING (listing_id) WHERE isfinite(estimate) AND price IS NOT NULL"""


def _bin_expr(column: str) -> str:
    return f"if(high = low, 11, least(floor(20 * ({column} - low) / (high - low)) + 1, 20))::INTEGER"


def _binned_sql(column: str) -> str:
    return f"""
SELECT *, {_bin_expr(column)} AS bin FROM (
    SELECT *, if(min({column}) OVER own = max({column}) OVER own, 0.5, 0) AS margin,
           min({column}) OVER own - margin AS low, max({column}) OVER own + margin AS high
    FROM ({VALUATION_RESIDUALS}) WINDOW own AS (PARTITION BY valuer))"""


SIGNED_ERRORS = f"""
SELECT valuation_id, listing_id, valuer, price, estimate, residual, estimate - price AS error FROM ({VALUATION_RESIDUALS})"""

METRICS_PER_VALUER = (
    f"SELECT valuer, {ERROR_METRICS} FROM ({VALUATION_RESIDUALS}) GROUP BY valuer"
)

METRICS_PER_CITY = f"""
SELECT *, (rank() OVER (PARTITION BY city ORDER BY round(rmse, 2)))::INTEGER AS rank
FROM (SELECT city, valuer, {ERROR_METRICS}, avg(residual) AS mean_residual FROM ({VALUATION_RESIDUALS}) GROUP BY city, valuer)"""

RESIDUAL_SUMMARY = f"""
SELECT valuer, count(*) AS n, avg(residual) AS mean_residual, stddev_samp(residual) AS std_residual,
       min(residual) AS min_residual, max(residual) AS max_residual
FROM ({VALUATION_RESIDUALS}) GROUP BY valuer"""

RESIDUAL_BINS = f"""
WITH binned AS ({_binned_sql("residual")}),
bins AS (SELECT *, unnest(range(1, 21))::INTEGER AS bin FROM (SELECT DISTINCT valuer, low, high FROM binned))
SELECT valuer, bin, low + (bin - 1) * (high - low) / 20 AS bin_low, low + bin * (high - low) / 20 AS bin_high,
       (SELECT count(*) FROM binned WHERE binned.valuer IS NOT DISTINCT FROM bins.valuer AND binned.bin = bins.bin) AS n
FROM bins"""

RESIDUALS_PER_ESTIMATE_BIN = f"""
SELECT valuer, bin, count(*) AS n, avg(estimate) AS mean_estimate,
       avg(residual) AS mean_residual, stddev_samp(residual) AS std_residual
FROM ({_binned_sql("estimate")}) GROUP BY valuer, bin"""

PRICE_ESTIMATE_GRID = f"""
SELECT valuer, {_bin_expr("price")} AS actual_bin, {_bin_expr("estimate")} AS predicted_bin, count(*) AS n,
       low AS line_low, high AS line_high
FROM (SELECT *, min(least(price, estimate)) OVER own AS low, max(greatest(price, estimate)) OVER own AS high
      FROM ({VALUATION_RESIDUALS}) WINDOW own AS (PARTITION BY valuer))
GROUP BY ALL"""
