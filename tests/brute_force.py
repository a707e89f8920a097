"""Brute-force reference implementations of the algorithms. They share no code with the library."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd

NUMERIC_COLUMNS = ["area", "bedrooms", "bathrooms", "built", "distance"]
CATEGORICAL_COLUMNS = ["city", "kind", "garage", "garden"]


class Encoder:
    """Median and mode imputation, optional standardization, and one-hot encoding with the first level dropped."""

    def __init__(self, train: pd.DataFrame, scaled: bool = True):
        numeric = self._numbers(train)
        self.medians = numeric.median()
        self.means, self.scales = numeric.fillna(self.medians).mean(), numeric.fillna(
            self.medians
        ).std(ddof=0)
        self.scales[numeric.nunique() == 1] = 1.0
        self.scaled = scaled
        level_counts = {
            column: Counter(train[column].dropna()) for column in CATEGORICAL_COLUMNS
        }
        self.modes = {
            column: min(counts, key=lambda level: (-counts[level], level))
            for column, counts in level_counts.items()
        }
        self.levels = {
            column: sorted(counts) for column, counts in level_counts.items()
        }
        self.indicators = [
            (column, level)
            for column in CATEGORICAL_COLUMNS
            for level in self.levels[column][1:]
        ]
        self.names = [f"num__{column}" for column in NUMERIC_COLUMNS] + [
            f"cat__{c}_{level}" for c, level in self.indicators
        ]

    def __call__(self, rows: pd.DataFrame) -> np.ndarray:
        numeric = self._numbers(rows).fillna(self.medians)
        categorical = rows[CATEGORICAL_COLUMNS].fillna(self.modes)
        indicators = [categorical[column] == level for column, level in self.indicators]
        return np.column_stack(
            [
                (numeric - self.means) / self.scales if self.scaled else numeric,
                *indicators,
            ]
        )

    @staticmethod
    def _numbers(rows: pd.DataFrame) -> pd.DataFrame:
        numeric = rows[NUMERIC_COLUMNS].astype(float)
        return numeric.where(np.isfinite(numeric))


def metrics(actual, predicted) -> list[float]:
    errors = np.asarray(actual, float) - np.asarray(predicted)
    return [
        np.abs(errors).mean(),
        math.sqrt(np.square(errors).mean()),
        1 - np.square(errors).mean() / np.var(actual),
    ]


def folds(num_rows: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the train and test indices for each of five contiguous folds."""
    return [
        (np.setdiff1d(np.arange(num_rows), test_idx), test_idx)
        for test_idx in np.array_split(np.arange(num_rows), 5)
    ]


def ridge(x: np.ndarray, y, alpha: float = 0.0) -> tuple[np.ndarray, float]:
    y, num_features = np.asarray(y, float), x.shape[1]
    augmented = np.vstack([x - x.mean(axis=0), math.sqrt(alpha) * np.eye(num_features)])
    weights = np.linalg.lstsq(
        augmented, np.append(y - y.mean(), np.zeros(num_features)), rcond=1e-10
    )[0]
    return weights, y.mean() - x.mean(axis=0) @ weights


def linear_prices(train: pd.DataFrame, rows: pd.DataFrame, fit=ridge) -> np.ndarray:
    encode = Encoder(train)
    weights, intercept = fit(encode(train), train.price.to_numpy(float))
    return encode(rows) @ weights + intercept


def leave_one_out_error(x: np.ndarray, y: np.ndarray, alpha: float) -> float:
    """Return the leave-one-out MSE of ridge regression, refitting once per held-out row."""
    design = np.column_stack([x, np.ones(len(x))])
    gram = design.T @ design + np.diag([alpha] * x.shape[1] + [0])
    xty = design.T @ y
    errors = [
        target - row @ np.linalg.solve(gram - np.outer(row, row), xty - row * target)
        for row, target in zip(design, y)
    ]
    return np.square(errors).mean()


def fit_elastic_nets(
    x: np.ndarray, y: np.ndarray, alphas: np.ndarray, l1_ratio: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit all alphas at once by coordinate descent, returning a column of weights and an intercept per alpha."""
    centred = x - x.mean(axis=0)
    gram = centred.T @ centred / len(x)
    xty = centred.T @ y / len(x)
    weights = np.zeros((x.shape[1], len(alphas)))
    for _ in range(100_000):
        previous_weights = weights.copy()
        for j in np.flatnonzero(np.diag(gram)):
            rho = xty[j] - gram[j] @ weights + gram[j, j] * weights[j]
            soft_thresholded = np.sign(rho) * np.maximum(
                np.abs(rho) - alphas * l1_ratio, 0
            )
            weights[j] = soft_thresholded / (gram[j, j] + alphas * (1 - l1_ratio))
        if np.abs(weights - previous_weights).max() < 1e-7:
            break
    return weights, y.mean() - x.mean(axis=0) @ weights


def compute_regularization_path(
    x: np.ndarray, y: np.ndarray, l1_ratio: float
) -> tuple[np.ndarray, ...]:
    """Return 100 alphas, their five-fold cross-validation MSEs, and the weights and intercepts fitted on all rows."""
    alphas = (
        np.abs((x - x.mean(axis=0)).T @ y).max()
        / len(x)
        / l1_ratio
        * 0.001 ** (np.arange(100) / 99)
    )
    errors = []
    for train_idx, test_idx in folds(len(x)):
        weights, intercepts = fit_elastic_nets(
            x[train_idx], y[train_idx], alphas, l1_ratio
        )
        errors.append(
            np.square(y[test_idx, None] - x[test_idx] @ weights - intercepts).mean(
                axis=0
            )
        )
    return alphas, np.mean(errors, axis=0), *fit_elastic_nets(x, y, alphas, l1_ratio)


def support_vector_objective(x, y, weights, intercept, cost=1e5, epsilon=0.1) -> float:
    return (
        weights @ weights / 2
        + cost * np.maximum(np.abs(y - x @ weights - intercept) - epsilon, 0).sum()
    )


def support_vectors(
    x: np.ndarray, y: np.ndarray, cost=1e5, epsilon=0.1
) -> tuple[np.ndarray, float]:
    """Fit a linear SVR with a fixed number of ADMM iterations, using the residuals as the splitting variable."""
    design = np.column_stack([x, np.ones(len(x))])
    prox_step = y.std() / 20
    inverse = np.linalg.inv(
        design.T @ design + np.diag([prox_step / cost] * x.shape[1] + [0])
    )
    residuals = np.zeros(len(y))
    multipliers = np.zeros(len(y))
    for _ in range(4_000):
        solution = inverse @ (design.T @ (y - residuals + multipliers))
        prox_input = y - design @ solution + multipliers
        multipliers = np.sign(prox_input) * np.clip(
            np.abs(prox_input) - epsilon, 0, prox_step
        )
        residuals = prox_input - multipliers
    return solution[:-1], solution[-1]


def find_nearest_neighbors(
    points: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's `k` nearest neighbors. `points` must be sorted by id."""
    indices, distances = [], []
    for query in queries:
        all_distances = np.sqrt(np.square(points - query).sum(axis=1))
        indices.append(np.argsort(all_distances.round(6), kind="stable")[:k])
        distances.append(all_distances[indices[-1]])
    return np.array(indices), np.array(distances)


def grow_tree(
    x: np.ndarray, y: np.ndarray, max_depth: int, min_leaf: int = 1
) -> list[dict]:
    """Fit a regression tree by trying every midpoint of every feature, and return its nodes in preorder."""
    nodes = []

    def grow(rows: np.ndarray, depth: int, parent: int | None) -> int:
        node_id, labels = len(nodes), y[rows]
        nodes.append(
            {
                "parent": parent,
                "depth": depth,
                "samples": len(rows),
                "mean": labels.mean(),
                "var": labels.var(),
            }
        )
        if depth == max_depth or labels.min() == labels.max():
            return node_id
        candidates = []
        for feature, values in enumerate(x[rows].T):
            order = np.argsort(values, kind="stable")
            sorted_values = values[order]
            prefix_sums = np.cumsum(labels[order])
            for n_left in np.flatnonzero(np.diff(sorted_values)) + 1:
                if min(n_left, n_right := len(rows) - n_left) >= min_leaf:
                    mean_diff = (
                        prefix_sums[n_left - 1] / n_left
                        - (prefix_sums[-1] - prefix_sums[n_left - 1]) / n_right
                    )
                    candidates.append(
                        (
                            mean_diff**2 * n_left * n_right,
                            feature,
                            (sorted_values[n_left - 1] + sorted_values[n_left]) / 2,
                        )
                    )
        if candidates:
            best_gain = max(candidates)[0]
            _, feature, threshold = next(
                split for split in candidates if split[0] >= best_gain * (1 - 1e-9)
            )
            goes_left = x[rows, feature] <= threshold
            children = [
                grow(child_rows, depth + 1, node_id)
                for child_rows in (rows[goes_left], rows[~goes_left])
            ]
            nodes[node_id] |= {
                "feature": feature,
                "threshold": threshold,
                "children": children,
            }
        return node_id

    grow(np.arange(len(y)), 0, None)
    return nodes


def fit_boosted_trees(
    x: np.ndarray, y: np.ndarray, trees: int, max_depth: int, learning_rate: float
) -> list[list[dict]]:
    """Fit trees sequentially, each on the residuals of the mean and all previous trees."""
    ensemble, residuals = [], y - y.mean()
    for _ in range(trees):
        ensemble.append(grow_tree(x, residuals, max_depth))
        residuals = residuals - learning_rate * predict_tree(ensemble[-1], x)
    return ensemble


def find_leaves(
    nodes: list[dict], x: np.ndarray, max_depth: float = math.inf
) -> list[int]:
    leaf_ids = []
    for row in x.tolist():
        node_id = 0
        while "feature" in (node := nodes[node_id]) and node["depth"] < max_depth:
            node_id = node["children"][int(row[node["feature"]] > node["threshold"])]
        leaf_ids.append(node_id)
    return leaf_ids


def predict_tree(
    nodes: list[dict], x: np.ndarray, max_depth: float = math.inf
) -> np.ndarray:
    return np.array([nodes[leaf]["mean"] for leaf in find_leaves(nodes, x, max_depth)])


def tree_prices(
    train: pd.DataFrame, rows: pd.DataFrame, max_depth: int = 6, min_leaf: int = 1
) -> np.ndarray:
    encode = Encoder(train, scaled=False)
    return predict_tree(
        grow_tree(encode(train), train.price.to_numpy(float), max_depth, min_leaf),
        encode(rows),
    )


class StoredModel:
    """One model from a tree table, evaluated on fixed rows. Shapley values enumerate all feature subsets per leaf path."""

    def __init__(self, trees: list[dict], rows: pd.DataFrame):
        self.trees, self.rows = trees, rows
        used_features = {
            node["feature"] for tree in trees for node in tree["nodes"]
        } - {None}
        self.features = sorted(
            used_features,
            key=lambda name: (
                (NUMERIC_COLUMNS + CATEGORICAL_COLUMNS).index(self.column(name)),
                name,
            ),
        )
        self.inputs = {name: self._values(name) for name in self.features}

    @classmethod
    def all_of(cls, trees: list[dict], rows: pd.DataFrame) -> dict[str, StoredModel]:
        names = sorted({tree["model_name"] for tree in trees})
        return {
            name: cls([tree for tree in trees if tree["model_name"] == name], rows)
            for name in names
        }

    @staticmethod
    def column(feature: str) -> str:
        return feature.split("_")[2]

    def predictions(self) -> np.ndarray:
        return sum(
            self._worth(value, path, self.features) for value, path in self._leaves()
        )

    def base(self) -> float:
        return sum(self._worth(value, path, ()) for value, path in self._leaves())[0]

    def shapley(self) -> tuple[dict, dict]:
        """Return Shapley values keyed by feature, and interaction values keyed by feature pair in feature order."""
        contributions = {name: 0.0 for name in self.features}
        interactions = defaultdict(float)
        for value, path in self._leaves():
            path_features = [
                name for name in self.features if any(name == step[0] for step in path)
            ]
            value_fn = cache(
                lambda *coalition, value=value, path=path: self._worth(
                    value, path, coalition
                )
            )
            for a in path_features:
                for weight, others in _coalitions(
                    [name for name in path_features if name != a]
                ):
                    contributions[a] += weight * (
                        value_fn(*others, a) - value_fn(*others)
                    )
            for a, b in combinations(path_features, 2):
                for weight, others in _coalitions(
                    [name for name in path_features if name not in (a, b)]
                ):
                    joint_effect = (
                        value_fn(*others, a, b)
                        - value_fn(*others, a)
                        - value_fn(*others, b)
                        + value_fn(*others)
                    )
                    interactions[a, b] += weight * joint_effect / 2
        return contributions, dict(interactions)

    def _values(self, feature: str) -> np.ndarray:
        column = self.rows[self.column(feature)]
        if feature.startswith("num__"):
            return np.where(np.isfinite(column.astype(float)), column, np.nan)
        return np.where(column.isna(), np.nan, column == feature.split("_", 3)[3])

    def _leaves(self):
        for tree in self.trees:
            stack = [(tree["nodes"][0], [])]
            while stack:
                node, path = stack.pop()
                if node["feature"] is None:
                    yield tree["weight"] * node["node_value"], path
                    continue
                values = self.inputs[node["feature"]]
                goes_left = np.where(
                    np.isnan(values), node["missing_left"], values <= node["threshold"]
                )
                for child_key, mask in (
                    ("left_child", goes_left),
                    ("right_child", ~goes_left),
                ):
                    child = tree["nodes"][node[child_key]]
                    stack.append(
                        (
                            child,
                            [
                                *path,
                                (
                                    node["feature"],
                                    mask,
                                    child["samples"] / node["samples"],
                                ),
                            ],
                        )
                    )

    def _worth(self, value: float, path: list[tuple], coalition) -> np.ndarray:
        factors = (
            mask if feature in coalition else sample_fraction
            for feature, mask, sample_fraction in path
        )
        return math.prod(factors, start=np.full(len(self.rows), value))


def _coalitions(features: list[str]):
    for size in range(len(features) + 1):
        for coalition in combinations(features, size):
            yield 1 / ((len(features) + 1) * math.comb(len(features), size)), coalition
