"""Mergeable statistics of the rows that reach each node of a tree.

The statistics are stored as a matrix with one column per node. The matrix rows hold the count, the mean
target and the sum of squared deviations, followed by the maximum of each additional quantity.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from dwellfit.functions.shapes import TreeStructure

COUNT, MEAN, SCATTER = range(3)
MAXIMA_SLICE = slice(3, None)


def compute_leaf_statistics(
    tree: TreeStructure,
    leaf_ids: np.ndarray,
    target: np.ndarray,
    weights: np.ndarray | None = None,
    max_quantities: Sequence[np.ndarray] = (),
) -> np.ndarray:
    """Compute per-leaf statistics for one block of rows, given each row's leaf in `leaf_ids`."""

    def sum_by_leaf(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            leaf_ids, values if weights is None else values * weights, len(tree)
        )

    count = np.bincount(leaf_ids, weights, len(tree))
    mean = sum_by_leaf(target) / np.maximum(count, 1)
    return np.vstack(
        [
            count,
            mean,
            sum_by_leaf(np.square(target - mean.take(leaf_ids))),
            compute_leaf_maxima(tree, leaf_ids, max_quantities),
        ]
    )


def compute_leaf_maxima(
    tree: TreeStructure, leaf_ids: np.ndarray, quantities: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the maximum of each quantity per leaf, or `-inf` for nodes with no rows assigned."""
    maxima = np.full((len(quantities), len(tree)), -np.inf)
    for quantity_maxima, values in zip(maxima, quantities):
        np.maximum.at(quantity_maxima, leaf_ids, values)
    return maxima


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge the statistics of two disjoint sets of rows."""
    count = first[COUNT] + second[COUNT]
    delta = second[MEAN] - first[MEAN]
    second_weight = second[COUNT] / np.maximum(count, 1)
    scatter = (
        first[SCATTER]
        + second[SCATTER]
        + first[COUNT] * second_weight * np.square(delta)
    )
    return np.vstack(
        [
            count,
            first[MEAN] + second_weight * delta,
            scatter,
            np.maximum(first[MAXIMA_SLICE], second[MAXIMA_SLICE]),
        ]
    )


def roll_up_statistics(tree: TreeStructure, statistics: np.ndarray) -> np.ndarray:
    """Aggregate leaf statistics bottom-up into all ancestor nodes."""
    statistics = statistics.copy()
    for split_nodes in reversed(list(tree.levels())):
        statistics[:, split_nodes] = merge(
            statistics[:, tree.left[split_nodes]],
            statistics[:, tree.right[split_nodes]],
        )
    return statistics
