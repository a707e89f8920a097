"""Node-level tree statistics, either from training or computed on another dataset."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dwellfit.dataset import Dataset
from dwellfit.functions.arrays import to_float_array
from dwellfit.functions.sql import ident
from dwellfit.models import node_statistics
from dwellfit.models.blocks import BlockedTable
from dwellfit.models.trees import TreeEnsemble
from dwellfit.runtime import partition_count, create_small_df, task_slots
from dwellfit.sources.tree_tables import StoredTrees


def describe_tree(
    spark: SparkSession, model: TreeEnsemble, tree_index: int = 0
) -> DataFrame:
    """Return one row per node of the selected tree, with its parent, split rule and training statistics."""
    tree = model.trees[tree_index]
    parents = [None if parent < 0 else parent for parent in tree.parents.tolist()]
    rows = (
        (
            node,
            parents[node],
            depth,
            *rule,
            tree.samples[node],
            tree.value[node],
            tree.squared_error[node],
        )
        for node, (depth, rule) in enumerate(zip(tree.depths, model.rules(tree)))
    )
    return create_small_df(
        spark,
        rows,
        "node_no int, parent_no int, depth int, feature string, threshold double, "
        "samples bigint, mean_label double, squared_error double",
    )


def profile_nodes(stored_trees: StoredTrees, data: Dataset) -> DataFrame:
    """Return the count, label mean and label variance of the labelled rows that reach each node.

    Tasks compute leaf statistics only. These are merged and rolled up to the ancestor nodes, so
    rows are not shuffled or duplicated per tree.
    """
    models = list(stored_trees.models.values())
    label_col = data.label

    def compute_block_stats(block: pa.Table) -> list[np.ndarray]:
        labels = to_float_array(block[label_col])
        block_stats = []
        for model in models:
            split_values = model.split_values(block)
            block_stats += [
                node_statistics.compute_leaf_statistics(
                    shape, shape.route(split_values), labels
                )
                for shape in model.shapes
            ]
        return block_stats

    labelled_df = data.labelled().spread().rows.select(*map(ident, data.values))
    num_tasks = max(partition_count(data.rows), task_slots(data.spark))
    row_width = max((len(model.split_features) for model in models), default=0)
    leaf_stats_iter = iter(
        BlockedTable.scan(labelled_df, num_tasks, row_width).total(
            compute_block_stats, node_statistics.merge
        )
    )
    rows = []
    for name, model in stored_trees.models.items():
        for tree_id, tree in zip(stored_trees.tree_ids[name], model.trees):
            node_stats = node_statistics.roll_up_statistics(
                tree, next(leaf_stats_iter, np.zeros((3, len(tree))))
            ).T.tolist()
            for node, (depth, rule, (n, mean, sse)) in enumerate(
                zip(tree.depths, model.rules(tree), node_stats)
            ):
                rows.append(
                    (
                        tree_id,
                        node,
                        name,
                        depth,
                        *rule,
                        int(n),
                        *((mean, sse / n) if n else (None, None)),
                    )
                )
    return create_small_df(
        data.spark,
        rows,
        "tree_id bigint, node_no int, model_name string, depth int, feature string, threshold double, "
        "n bigint, mean_label double, squared_error double",
    )
