"""Fitted regression trees and tree ensembles, either trained here or loaded from a table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, fields, replace
from functools import cache, cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct

from dwellfit.dataset import Dataset
from dwellfit.functions.arrays import Batch, to_float_array, encode_levels
from dwellfit.functions.shapes import LEAF, TreeStructure
from dwellfit.functions.sql import ident, double_array_literal
from dwellfit.models.base import RowModel
from dwellfit.operators.preparation import Feature

# If the total node count across all folds' models exceeds this limit, each fold is scored in a separate scan.
MAX_NODES_PER_SCAN = 2**18


@dataclass(frozen=True, eq=False)
class Tree(TreeStructure):
    """A tree structure with each node's missing-value direction, sample count, mean and variance."""

    missing_left: np.ndarray
    samples: np.ndarray
    value: np.ndarray
    squared_error: np.ndarray

    def cut_at(self, max_depth: int) -> Tree:
        """Return the tree pruned to `max_depth`, with nodes renumbered in preorder (left child first)."""
        is_split = (self.feature != LEAF) & (self.depths < max_depth)
        preorder, stack = [], [0]
        while stack:
            preorder.append(node := stack.pop())
            if is_split[node]:
                stack += [self.right[node], self.left[node]]
        new_ids = np.zeros(len(self), np.intp)
        new_ids[preorder] = np.arange(len(preorder))
        reindexed = replace(
            self,
            feature=np.where(is_split, self.feature, LEAF),
            left=np.where(is_split, new_ids[self.left], LEAF),
            right=np.where(is_split, new_ids[self.right], LEAF),
        )
        return Tree(
            *(getattr(reindexed, field.name)[preorder] for field in fields(self))
        )


@dataclass(frozen=True, eq=False)
class TreeEnsemble(RowModel):
    """A weighted sum of trees. No imputation is needed because each split has a direction for missing values.

    `features` is in feature order, which is used to break all ties in model reports.
    """

    features: tuple[Feature, ...]
    trees: tuple[Tree, ...]
    weights: tuple[float, ...]

    @cached_property
    def _routing(self) -> tuple[np.ndarray, list[TreeStructure]]:
        """The encoded (feature, missing direction) pairs in use, and the trees reindexed to split on them."""
        keys = [2 * tree.feature + tree.missing_left for tree in self.trees]
        used_keys = np.unique(
            np.concatenate([key[tree.splits] for key, tree in zip(keys, self.trees)])
        )
        indices = [
            np.where(tree.feature == LEAF, LEAF, used_keys.searchsorted(key))
            for key, tree in zip(keys, self.trees)
        ]
        return used_keys, [
            TreeStructure(idx, tree.threshold, tree.left, tree.right)
            for idx, tree in zip(indices, self.trees)
        ]

    @property
    def shapes(self) -> list[TreeStructure]:
        """The tree structures, with feature indices that refer to rows of the `split_values` matrix."""
        return self._routing[1]

    @property
    def split_features(self) -> list[Feature]:
        """The feature for each row of the `split_values` matrix."""
        return [self.features[key // 2] for key in self._routing[0]]

    def split_values(self, batch: Batch) -> np.ndarray:
        """Build the split feature matrix, with missing values as -inf (left) or +inf (right). Runs on executors."""
        fill_values = np.where(self._routing[0] % 2, -np.inf, np.inf)
        return build_feature_matrix(batch, self.split_features, fill_values)

    def rules(self, tree: Tree) -> list[tuple[str | None, float | None]]:
        """Return the feature name and threshold of each node in `tree`, or (None, None) for leaves."""
        splits = zip(tree.feature.tolist(), tree.threshold.tolist())
        return [
            (None, None) if idx == LEAF else (self.features[idx].name, threshold)
            for idx, threshold in splits
        ]

    def first(self, num_trees: int) -> TreeEnsemble:
        """Return an ensemble of the first `num_trees` trees."""
        return TreeEnsemble(
            self.features, self.trees[:num_trees], self.weights[:num_trees]
        )

    def outputs(
        self, matrix: np.ndarray, tree_indices: Sequence[int] | None = None
    ) -> Iterator[np.ndarray]:
        """Yield the weighted output of all or selected trees on a `split_values` matrix. Runs on executors."""
        for idx in range(len(self.trees)) if tree_indices is None else tree_indices:
            yield self.shapes[idx].look_up(
                matrix, self.weights[idx] * self.trees[idx].value
            )

    def place_in_leaves(self, data: Dataset, tree_index: int = 0) -> DataFrame:
        """Return the rows of `data` with the `leaf_no` and `leaf_value` of the leaf they reach in one tree."""

        @arrow_udf("int")
        def predict_leaf(rows: pa.Array) -> pa.Array:
            matrix = self.split_values(pa.RecordBatch.from_struct_array(rows))
            return pa.array(self.shapes[tree_index].route(matrix), pa.int32())

        leaf_df = data.rows.withColumn(
            "leaf_no", predict_leaf(struct(*map(ident, data.predictors)))
        )
        return leaf_df.selectExpr(
            "*",
            f"{double_array_literal(self.trees[tree_index].value)}[leaf_no] AS leaf_value",
        )

    def predict_batch(self, batch: Batch) -> np.ndarray:
        return sum(self.outputs(self.split_values(batch)))

    @classmethod
    def predict_many(
        cls, models: Sequence[Sequence[TreeEnsemble]], data: Dataset
    ) -> DataFrame:
        """Score multiple models, sending each tree to the tasks once and without its training statistics."""
        strip_stats = cache(
            lambda tree: replace(
                tree, samples=np.zeros(0, np.int64), squared_error=np.zeros(0)
            )
        )
        stripped = [
            [
                replace(model, trees=tuple(map(strip_stats, model.trees)))
                for model in per_fold
            ]
            for per_fold in models
        ]
        trees, score = {
            tree for per_fold in stripped for model in per_fold for tree in model.trees
        }, super().predict_many
        if sum(map(len, trees)) <= MAX_NODES_PER_SCAN:
            return score(stripped, data)
        folds = range(len(stripped[0]))
        fold_dfs = (
            score(
                [{fold: per_fold[fold]} for per_fold in stripped],
                data.where(f"fold = {fold}"),
            )
            for fold in folds
        )
        return reduce(DataFrame.unionByName, fold_dfs)

    @classmethod
    def predict_batch_many(
        cls, models: Sequence[TreeEnsemble], batch: Batch
    ) -> list[np.ndarray]:
        """Score a batch with multiple models, reusing an ensemble's running total for any prefixes of it."""
        predictions = {}
        for longest in sorted(models, key=lambda model: -len(model.trees)):
            if longest in predictions:
                continue
            prefixes_by_length, total = defaultdict(list), 0.0
            for model in models:
                if model not in predictions and (factor := model._multiple_of(longest)):
                    prefixes_by_length[len(model.trees)].append((model, factor))
            for stage, output in enumerate(
                longest.outputs(longest.split_values(batch)), start=1
            ):
                total = total + output
                predictions.update(
                    (model, factor * total)
                    for model, factor in prefixes_by_length[stage]
                )
        return [predictions[model] for model in models]

    def shuffled_predictor(
        self, batch: pa.Table
    ) -> Callable[[str, np.ndarray], np.ndarray]:
        """Return a function that predicts with one column permuted, re-evaluating only the trees that split on it."""
        matrix = self.split_values(batch)
        source_columns = [feature.column for feature in self.split_features]
        columns_per_tree = [
            {source_columns[idx] for idx in tree.feature[tree.splits]}
            for tree in self.shapes
        ]
        unaffected_sums = {
            column: np.zeros(len(batch)) for column in batch.column_names
        }
        for columns, output in zip(columns_per_tree, self.outputs(matrix)):
            for column in unaffected_sums.keys() - columns:
                unaffected_sums[column] += output

        def predict(column: str, permutation: np.ndarray) -> np.ndarray:
            permuted = matrix.copy()
            feature_indices = [
                idx for idx, name in enumerate(source_columns) if name == column
            ]
            permuted[feature_indices] = matrix[feature_indices].take(
                permutation, axis=1
            )
            affected_trees = [
                idx for idx, columns in enumerate(columns_per_tree) if column in columns
            ]
            return sum(self.outputs(permuted, affected_trees), unaffected_sums[column])

        return predict

    def _multiple_of(self, other: TreeEnsemble) -> float | None:
        """Return the factor that scales a prefix of `other` to this ensemble, or None if none is found."""
        prefix_weights = other.weights[: len(self.trees)]
        if self.trees != other.trees[: len(self.trees)]:
            return None
        if self.weights == prefix_weights:
            return 1.0
        is_uniform = len(set(self.weights)) == len(set(prefix_weights)) == 1
        return (
            self.weights[0] / prefix_weights[0]
            if is_uniform and prefix_weights[0]
            else None
        )


def build_feature_matrix(
    batch: Batch, features: Sequence[Feature], fill_values: Sequence[float]
) -> np.ndarray:
    """Build a matrix with one row per feature, using `fill_values` for missing values. Runs on executors."""
    matrix = np.empty((len(features), len(batch)))
    encodings = {}
    for idx, (feature, fill_value) in enumerate(zip(features, fill_values)):
        if feature.level is None:
            matrix[idx] = to_float_array(batch[feature.column], missing=fill_value)
            continue
        if feature.column not in encodings:
            levels = list(
                dict.fromkeys(
                    other.level for other in features if other.column == feature.column
                )
            )
            codes = encode_levels(batch[feature.column], levels, unknown=-1, null=-2)
            encodings[feature.column] = levels, codes, np.flatnonzero(codes == -2)
        levels, codes, null_indices = encodings[feature.column]
        matrix[idx] = codes == levels.index(feature.level)
        matrix[idx, null_indices] = fill_value
    return matrix
