"""Impurity-based feature importance: each feature's share of the total reduction in squared error."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from dwellfit.functions.sql import to_aliased_columns, text, string_array_literal
from dwellfit.models.trees import TreeEnsemble
from dwellfit.operators.preparation import Feature
from dwellfit.runtime import create_small_df


def compute_pooled_impurity_importance(
    trees_df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Return each split feature's share of the total weighted gain, ranked within each model of a tree table.

    The column lists map each feature to its source `column_name`, and their order breaks ties.
    """

    def sse_expr(node_expr: str) -> str:
        return f"{node_expr}.samples * {node_expr}.squared_error"

    gain_expr = f"weight * ({sse_expr('node')} - {sse_expr('nodes[node.left_child]')} - {sse_expr('nodes[node.right_child]')})"
    splits_expr = f"transform(filter(nodes, node -> node.feature IS NOT NULL), node -> struct(node.feature, {gain_expr} AS gain))"
    split_gains_df = trees_df.selectExpr("model_name", f"inline({splits_expr})")
    feature_gains_df = split_gains_df.groupBy("model_name", "feature").agg(
        *to_aliased_columns(n_splits="count(*)", gain="sum(gain)")
    )
    importance_df = feature_gains_df.selectExpr(
        "model_name",
        f"{_source_column_expr('feature', numeric_cols, categorical_cols)} AS column_name",
        "feature",
        "n_splits",
        "coalesce(try_divide(gain, sum(gain) OVER (PARTITION BY model_name)), 0D) AS importance",
    )
    feature_order_expr = f"array_position({string_array_literal([*numeric_cols, *categorical_cols])}, column_name), feature"
    rank_expr = f"row_number() OVER (PARTITION BY model_name ORDER BY round(importance, 9) DESC, {feature_order_expr}) AS rank"
    return importance_df.selectExpr("*", rank_expr)


def compute_mean_impurity_importance(
    spark: SparkSession, model: TreeEnsemble
) -> DataFrame:
    """Rank every feature of a fitted model by its normalized gain, averaged over the trees with positive gain."""
    tree_importances = []
    for tree in model.trees:
        left = tree.left[tree.splits]
        right = tree.right[tree.splits]
        split_weights = (
            tree.samples[left] / tree.samples[tree.splits] * tree.samples[right]
        )
        gains = split_weights * np.square(tree.value[left] - tree.value[right])
        if gains.sum() > 0:
            tree_importances.append(
                np.bincount(
                    tree.feature[tree.splits], gains / gains.sum(), len(model.features)
                )
            )
    importance = (
        np.mean(tree_importances, axis=0)
        if tree_importances
        else np.zeros(len(model.features))
    )
    ranked_indices = np.argsort(-importance, kind="stable")
    rows = [
        (model.features[i].name, importance[i], rank)
        for rank, i in enumerate(ranked_indices, start=1)
    ]
    return create_small_df(spark, rows, "feature string, importance double, rank int")


def _source_column_expr(
    feature_expr: str, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> str:
    conditions = {
        column: f"{feature_expr} = {text(Feature(column).name)}"
        for column in numeric_cols
    }
    for column in sorted(categorical_cols, key=len, reverse=True):
        conditions[column] = (
            f"startswith({feature_expr}, {text(Feature(column, '').name)})"
        )
    return f"CASE {' '.join(f'WHEN {condition} THEN {text(column)}' for column, condition in conditions.items())} END"
