"""DuckDB reference queries for the jobs that traverse saved trees."""

from dwellfit.plans.shared_sql import (
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    format_per_column,
)

TREE_NODES = "SELECT tree_id, model_name, weight, unnest(nodes, recursive := true) FROM saved_trees"

_FEATURE_VALUE = f"""CASE
    {format_per_column(NUMERIC_COLUMNS, "WHEN feature = 'num__{c}' THEN if(isfinite({c}), {c}::DOUBLE, NULL)", " ")}
    {format_per_column(CATEGORICAL_COLUMNS, "WHEN feature ^@ 'cat__{c}_' THEN (feature = 'cat__{c}_' || {c})::DOUBLE", " ")} END"""


def node_visits_ctes(listings_sql: str) -> str:
    """Build a WITH clause whose `visits` CTE lists the nodes on the decision path of each row in `listings_sql`."""
    return f"""
WITH RECURSIVE routed AS ({listings_sql}), tree_nodes AS ({TREE_NODES}),
visits AS (
    SELECT listing_id, unnest((SELECT list(tree_id) FROM saved_trees)) AS tree_id, 0 AS node_no FROM routed
    UNION ALL
    SELECT listing_id, tree_id, if(coalesce({_FEATURE_VALUE} <= threshold, missing_left), left_child, right_child)
    FROM visits JOIN tree_nodes USING (tree_id, node_no) JOIN routed USING (listing_id) WHERE feature IS NOT NULL),
predictions AS (
    SELECT model_name, listing_id, sum(weight * node_value) AS prediction
    FROM visits JOIN tree_nodes USING (tree_id, node_no) WHERE feature IS NULL GROUP BY model_name, listing_id)"""


STORED_MODEL_PREDICTIONS = (
    f"{node_visits_ctes('FROM listings')} SELECT * FROM predictions"
)

PRICES_PER_NODE = f"""
{node_visits_ctes("FROM listings WHERE price IS NOT NULL")},
depths AS (
    SELECT tree_id, 0 AS node_no, 0 AS depth FROM saved_trees
    UNION ALL
    SELECT tree_id, unnest([left_child, right_child]), depth + 1
    FROM depths JOIN tree_nodes USING (tree_id, node_no) WHERE feature IS NOT NULL)
SELECT tree_id, node_no, model_name, depth, feature, threshold,
       count(price) AS n, avg(price) AS mean_price, var_pop(price) AS squared_error
FROM tree_nodes JOIN depths USING (tree_id, node_no)
LEFT JOIN visits USING (tree_id, node_no) LEFT JOIN routed USING (listing_id)
GROUP BY ALL"""
