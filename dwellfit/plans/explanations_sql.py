"""DuckDB reference SQL for the feature importance of saved tree models."""

from dwellfit.plans.shared_sql import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from dwellfit.plans.tree_models_sql import TREE_NODES

IMPURITY_IMPORTANCES = f"""
WITH tree_nodes AS (SELECT *, weight * samples * squared_error AS error FROM ({TREE_NODES})),
gains AS (
    SELECT node.model_name, node.feature, count(*) AS n_splits, sum(node.error - l.error - r.error) AS gain
    FROM tree_nodes AS node
    JOIN tree_nodes AS l ON (l.tree_id, l.node_no) = (node.tree_id, node.left_child)
    JOIN tree_nodes AS r ON (r.tree_id, r.node_no) = (node.tree_id, node.right_child)
    GROUP BY ALL),
shares AS (
    SELECT *, coalesce(gain / nullif(sum(gain) OVER (PARTITION BY model_name), 0), 0) AS importance,
           list_position({list(NUMERIC_COLUMNS + CATEGORICAL_COLUMNS)}, split_part(feature, '_', 3)) AS column_no
    FROM gains)
SELECT model_name, feature, n_splits, importance,
       (row_number() OVER (PARTITION BY model_name ORDER BY round(importance, 9) DESC, column_no, feature))::INTEGER
           AS rank
FROM shares"""
