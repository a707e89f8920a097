"""DuckDB SQL for the expected output of the feed jobs once all input has been processed."""

from dwellfit.plans.ingest_sql import LATEST_EVENTS
from dwellfit.plans.shared_sql import CATEGORICAL_COLUMNS, unpivot_sql
from dwellfit.plans.tree_models_sql import node_visits_ctes

LATEST_TREE_PREDICTIONS = f"""
{node_visits_ctes(LATEST_EVENTS)}
SELECT listing_id, model_name, event_id, changed_at, prediction FROM predictions JOIN routed USING (listing_id)"""

DAILY_INPUT_PROFILE = f"""
WITH events AS (SELECT DISTINCT ON (event_id) * FROM listing_feed),
known AS (
    SELECT DISTINCT column_name, level, true AS known FROM ({unpivot_sql("listings", "price")}) WHERE price IS NOT NULL)
SELECT make_timestamp(epoch_us(changed_at))::DATE AS changed_on, column_name, count(*) AS n_events,
       count(*) FILTER (missing) AS n_missing,
       if(column_name IN {CATEGORICAL_COLUMNS}, count(*) FILTER (NOT missing AND known IS NULL), NULL) AS n_unseen
FROM ({unpivot_sql("events", "changed_at")}) LEFT JOIN known USING (column_name, level)
GROUP BY changed_on, column_name"""
