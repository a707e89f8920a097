"""Tree models stored as tables: one row per tree, with its model name, weight and array of nodes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from dwellfit.dataset import Dataset
from dwellfit.functions.shapes import LEAF
from dwellfit.models.trees import Tree, TreeEnsemble
from dwellfit.operators.preparation import Feature
from dwellfit.runtime import create_small_df
from dwellfit.sources.paths import get_next_version_path
from dwellfit.sources.tables import SCHEMAS, read_table, table_path, write_new_table

# Approximate number of nodes collected to the driver per batch. They are held in arrays, at 60 bytes per node.
NODES_PER_FETCH = 1_000_000


@dataclass(frozen=True)
class StoredTrees:
    """The models in a tree table and their tree ids, both keyed by model name."""

    models: dict[str, TreeEnsemble]
    tree_ids: dict[str, list[int]]


def read_saved_trees(spark: SparkSession, data_dir: str, data: Dataset) -> StoredTrees:
    """Load the models in the `saved_trees` table, resolving their features against the columns of `data`."""
    return models_from_table(read_table(spark, data_dir, "saved_trees"), data)


def models_from_table(table: DataFrame, data: Dataset) -> StoredTrees:
    """Collect the models in a tree table. Each model keeps only the features it splits on, in feature order."""
    columns = data.numeric + data.categorical
    feature_ids = {}
    trees_by_model = defaultdict(dict)
    for name, tree_id, weight, tree in _fetch_trees(table, feature_ids):
        trees_by_model[name][tree_id] = tree, weight
    features = [parse_feature(name, data) for name in feature_ids]

    models = {}
    tree_ids = {name: sorted(trees_by_model[name]) for name in sorted(trees_by_model)}
    for name, ids in tree_ids.items():
        trees, weights = zip(*(trees_by_model[name][tree_id] for tree_id in ids))
        used_features = np.unique(
            np.concatenate([tree.feature[tree.splits] for tree in trees])
        ).tolist()
        used_features.sort(
            key=lambda i: (columns.index(features[i].column), features[i].level)
        )
        index_map = np.full(len(features) + 1, LEAF)
        index_map[used_features] = range(len(used_features))
        reindexed_trees = tuple(
            replace(tree, feature=index_map[tree.feature]) for tree in trees
        )
        models[name] = TreeEnsemble(
            tuple(features[i] for i in used_features), reindexed_trees, weights
        )
    return StoredTrees(models, tree_ids)


def publish_models(
    spark: SparkSession, models: Mapping[str, TreeEnsemble], folder: str
) -> DataFrame:
    """Write `<folder>/<version>/saved_trees.parquet`, and return it as stored. Earlier versions stay whole."""
    version_path = get_next_version_path(spark, folder, exclusive=False)
    return write_new_table(
        models_to_table(spark, models), table_path(version_path, "saved_trees")
    )


def models_to_table(
    spark: SparkSession, models: Mapping[str, TreeEnsemble]
) -> DataFrame:
    """Convert named models to a tree table, numbering the trees from 1 and their nodes in preorder."""
    rows = (
        (name, weight, list(_iter_node_records(tree.cut_at(len(tree)), model)))
        for name, model in models.items()
        for tree, weight in zip(model.trees, model.weights)
    )
    return create_small_df(
        spark,
        ((tree_id, *row) for tree_id, row in enumerate(rows, start=1)),
        SCHEMAS["saved_trees"],
    )


def parse_feature(name: str, data: Dataset) -> Feature:
    """Parse `num__<column>` or `cat__<column>_<level>`, using the longest matching column name."""
    for column in data.numeric:
        if name == Feature(column).name:
            return Feature(column)
    for column in sorted(data.categorical, key=len, reverse=True):
        if name.startswith(prefix := Feature(column, "").name):
            return Feature(column, name.removeprefix(prefix))
    raise ValueError(f"feature {name!r} belongs to no column")


def _fetch_trees(
    table: DataFrame, numbers: dict[str, int]
) -> Iterator[tuple[str, int, float, Tree]]:
    """Yield `(model_name, tree_id, weight, tree)` per tree, adding an id to `numbers` for each new feature name."""
    num_batches = table.selectExpr(
        f"coalesce(ceil(sum(size(nodes)) / {NODES_PER_FETCH}), 0)"
    ).first()[0]
    for batch in range(num_batches):
        batch_df = table.where(f"pmod(xxhash64(tree_id), {num_batches}) = {batch}")
        nodes = (
            batch_df.selectExpr("tree_id", "model_name", "weight", "inline(nodes)")
            .toArrow()
            .to_pandas()
        )
        nodes = nodes.sort_values(["tree_id", "node_no"])
        for name in nodes["feature"].dropna().unique():
            numbers.setdefault(name, len(numbers))
        arrays = (
            nodes["feature"].map(numbers).to_numpy(np.intp, na_value=LEAF),
            nodes["threshold"].to_numpy(float, na_value=0.0),
            nodes["left_child"].to_numpy(np.intp, na_value=LEAF),
            nodes["right_child"].to_numpy(np.intp, na_value=LEAF),
            nodes["missing_left"].to_numpy(bool, na_value=True),
            *(
                nodes[name].to_numpy()
                for name in ("samples", "node_value", "squared_error")
            ),
        )
        roots = np.flatnonzero(nodes["node_no"] == 0)
        tree_metadata = (
            nodes[name].iloc[roots].tolist()
            for name in ("model_name", "tree_id", "weight")
        )
        yield from zip(
            *tree_metadata, map(Tree, *(np.split(array, roots[1:]) for array in arrays))
        )


def _iter_node_records(tree: Tree, model: TreeEnsemble) -> Iterator[tuple]:
    routes = zip(tree.missing_left.tolist(), tree.left.tolist(), tree.right.tolist())
    statistics = zip(
        tree.samples.tolist(), tree.value.tolist(), tree.squared_error.tolist()
    )
    for node_no, (rule, route, node_stats) in enumerate(
        zip(model.rules(tree), routes, statistics)
    ):
        yield node_no, *rule, *(
            route if rule[0] is not None else [None] * len(route)
        ), *node_stats
