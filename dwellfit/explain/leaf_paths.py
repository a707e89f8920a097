"""Exact SHAP values of a tree ensemble for a block of rows.

A feature outside the coalition follows both children of its splits, weighted by their training sample counts
(Lundberg, Erion and Lee, 2018). A leaf's value function is then a product with one factor per feature on
its path. The Shapley value of a product is the integral of a polynomial (Owen, 1972), which
Gauss-Legendre quadrature evaluates exactly with a few nodes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np

from dwellfit.functions.shapes import LEAF
from dwellfit.models.trees import TreeEnsemble


class _LeafPath(NamedTuple):
    """A leaf's weighted value and the sorted indices of the features on its path.

    For each feature, `shares` holds the fraction of training rows that satisfy all of the path's
    splits on that feature, and `passes` holds a boolean mask of the block rows that do.
    """

    value: float
    features: list[int]
    shares: np.ndarray
    passes: list[np.ndarray]


def compute_base_value(model: TreeEnsemble) -> float:
    """Return the SHAP base value: the model's mean output on its training rows."""
    tree_means = (
        np.average(tree.value[tree.leaves], weights=tree.samples[tree.leaves])
        for tree in model.trees
    )
    return float(sum(weight * mean for weight, mean in zip(model.weights, tree_means)))


def find_interacting_pairs(model: TreeEnsemble) -> list[tuple[int, int]]:
    """Return the feature index pairs, lower index first, that share a tree path. Other pairs have zero interaction."""
    empty_values = np.empty((len(model.split_features), 0))
    return sorted(
        {
            pair
            for leaf in _leaves(model, empty_values)
            for pair in combinations(leaf.features, 2)
        }
    )


def compute_shap_values(
    model: TreeEnsemble, split_values: np.ndarray, pairs: list[tuple[int, int]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return SHAP values (features x rows) and interaction values (pairs x rows) for the given `split_values`.

    `pairs` must be empty or the full result of `find_interacting_pairs`. Each interaction value is half the
    pair's Shapley interaction index.
    """
    shap_values = np.zeros((len(model.features), split_values.shape[1]))
    interactions = np.zeros((len(pairs), split_values.shape[1]))
    pair_to_index = {pair: i for i, pair in enumerate(pairs)}
    quadrature_cache = {}
    for leaf in _leaves(model, split_values):
        num_features = len(leaf.features)
        if num_features not in quadrature_cache:
            quadrature_cache[num_features] = (
                *np.polynomial.legendre.leggauss((num_features + 1) // 2),
                *np.triu_indices(num_features, 1),
            )
        nodes, weights, first_idx, second_idx = quadrature_cache[num_features]

        patterns, expand_to_rows = _enumerate_path_patterns(leaf.passes)
        deltas = patterns - leaf.shares[:, None]
        factors = leaf.shares[:, None] + (nodes[:, None, None] + 1) / 2 * deltas
        log_derivatives = deltas / factors
        effects = (
            log_derivatives
            * (leaf.value / 2 * weights[:, None] * factors.prod(axis=1))[:, None]
        )
        for feature, effect in zip(leaf.features, effects.sum(axis=0)):
            shap_values[feature] += expand_to_rows(effect)
        if pairs:
            pair_effects = (effects[:, first_idx] * log_derivatives[:, second_idx]).sum(
                axis=0
            ) / 2
            for pair, effect in zip(combinations(leaf.features, 2), pair_effects):
                interactions[pair_to_index[pair]] += expand_to_rows(effect)
    return shap_values, interactions


def _enumerate_path_patterns(
    masks: list[np.ndarray],
) -> tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]:
    """Return the pass/fail patterns to evaluate and a function that maps per-pattern results back to rows.

    This saves work on short paths, which have far fewer patterns than the block has rows.
    """
    if 2 ** len(masks) > len(masks[0]):
        return np.array(masks, float), lambda results: results
    min_int_type = np.min_scalar_type(2 ** len(masks) - 1).type
    pattern_ids = sum(
        mask * min_int_type(2**bit) for bit, mask in enumerate(masks)
    ).astype(np.intp)
    all_patterns = np.arange(2 ** len(masks)) >> np.arange(len(masks))[:, None] & 1
    return all_patterns, lambda results: results.take(pattern_ids)


def _leaves(model: TreeEnsemble, split_values: np.ndarray) -> Iterator[_LeafPath]:
    for tree, shape, weight in zip(model.trees, model.shapes, model.weights):
        stack = [(0, {})]
        while stack:
            node, path = stack.pop()
            if (feature := int(tree.feature[node])) != LEAF:
                fraction, mask = path.get(feature, (1.0, True))
                goes_right = split_values[shape.feature[node]] > tree.threshold[node]
                for child, branch_mask in (
                    (tree.left[node], ~goes_right),
                    (tree.right[node], goes_right),
                ):
                    path_entry = (
                        fraction * tree.samples[child] / tree.samples[node],
                        mask & branch_mask,
                    )
                    stack.append((child, {**path, feature: path_entry}))
            elif features := sorted(path):
                fractions, masks = zip(*(path[feature] for feature in features))
                yield _LeafPath(
                    weight * tree.value[node],
                    features,
                    np.array(fractions),
                    list(masks),
                )
