"""DuckDB SQL for the expected output of the daily metrics job once all input has been processed."""

from dwellfit.plans.shared_sql import ERROR_METRICS
from dwellfit.plans.valuers_sql import VALUATION_RESIDUALS

DAILY_METRICS = f"""
SELECT make_timestamp(epoch_us(made_at))::DATE AS made_on, valuer, {ERROR_METRICS}
FROM ({VALUATION_RESIDUALS}) GROUP BY made_on, valuer"""
