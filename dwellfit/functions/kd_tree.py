"""A k-d tree over preprocessed rows, whose bounding boxes prune the nearest-neighbour search.

A point has one coordinate per raw column: a z-score for a numeric column, or a category code.
The distance between two codes is that between their indicator encodings, so the distance between points
equals the Euclidean distance between full feature vectors. Point matrices have shape (dimensions, points).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np

from dwellfit.functions.shapes import LEAF, TreeStructure

# Neighbours are ordered by distance rounded to this many decimals, then by id. A search extends its
# radius by `DISTANCE_TOLERANCE` so that it finds every row whose rounded distance could tie.
DISTANCE_DECIMALS = 6
DISTANCE_TOLERANCE = 2 * 10.0**-DISTANCE_DECIMALS

POINTS_PER_LEAF = 512

# Query-point pairs evaluated per batch, and extra candidate pairs buffered before pruning to the top k.
PAIRS_PER_BATCH = 2**17
MAX_EXTRA_PAIRS = 2**18

# Conservative error bound for a squared distance computed from dot products, relative to the two squared norms.
DOT_PRODUCT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class KdTree:
    """A k-d tree with a bounding box per node. The first `numbers` coordinates are numeric."""

    numbers: int
    shape: TreeStructure
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, numbers: int, max_leaf_size: int, min_leaf_size: int
    ) -> KdTree:
        """Build a tree with tight bounding boxes, splitting at the median until the leaves are small enough."""
        node_rows = [np.arange(points.shape[1])]
        nodes = []
        boxes = []
        for rows in node_rows:
            block = points.take(rows, axis=1)
            boxes.append((block.min(axis=1), block.max(axis=1)))
            split = (
                _choose_split(block, *boxes[-1], numbers, min_leaf_size)
                if len(rows) > max_leaf_size
                else None
            )
            if split is None:
                nodes.append((LEAF, 0.0, LEAF, LEAF))
                continue
            nodes.append((*split, len(node_rows), len(node_rows) + 1))
            goes_left = block[split[0]] <= split[1]
            node_rows += [rows[goes_left], rows[~goes_left]]
        return cls(
            numbers,
            TreeStructure(*map(np.array, zip(*nodes))),
            *map(np.array, zip(*boxes)),
        )

    def covering_space(self) -> KdTree:
        """Return a tree with the same splits whose boxes cover the whole space, including unseen points."""
        structure = self.shape
        low = np.full_like(self.low, -np.inf)
        high = np.full_like(self.high, np.inf)
        for splits in structure.levels():
            left = structure.left[splits]
            right = structure.right[splits]
            axis = structure.feature[splits]
            low[left], low[right], high[left], high[right] = (
                low[splits],
                low[splits],
                high[splits],
                high[splits],
            )
            high[left, axis] = structure.threshold[splits]
            low[right, axis] = structure.threshold[splits] + (axis >= self.numbers)
        return replace(self, low=low, high=high)

    def leaves_within(
        self, queries: np.ndarray, radius: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the queries whose radius reaches its box. Callers may shrink radii while iterating."""
        stack = [(0, np.arange(queries.shape[1]))]
        while stack:
            node, rows = stack.pop()
            block = queries.take(rows, axis=1)
            low = self.low[node, :, None]
            high = self.high[node, :, None]
            deltas = block - np.minimum(np.maximum(block, low), high)
            categorical = slice(self.numbers, None)
            deltas[categorical] = np.sqrt(
                (deltas[categorical] != 0)
                * np.add(block[categorical] > 0, low[categorical] > 0, dtype=float)
            )
            rows = rows[
                np.einsum("ij,ij->j", deltas, deltas)
                <= np.square(radius[rows] + DISTANCE_TOLERANCE)
            ]
            if len(rows) and self.shape.feature[node] == LEAF:
                yield node, rows
            elif len(rows):
                stack += [(self.shape.right[node], rows), (self.shape.left[node], rows)]


class PointIndex:
    """Exact nearest-neighbour index over one task's bounded set of points, stored in id order."""

    def __init__(
        self,
        points: np.ndarray,
        ids: np.ndarray,
        labels: np.ndarray,
        numbers: int,
        k: int,
    ):
        indices = _limit_duplicate_points(points, ids, k)
        indices = indices[np.argsort(ids[indices])]
        self.points = points.take(indices, axis=1)
        self.ids = ids[indices]
        self.labels = labels[indices]
        self.k = k
        self.tree = KdTree.build(self.points, numbers, max(POINTS_PER_LEAF, 4 * k), k)
        self.members = dict(_group_indices_by_label(self.tree.shape.route(self.points)))

    @np.errstate(over="ignore", invalid="ignore")
    def search(
        self, queries: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's k nearest points within its radius, as `(query_idx, point_idx, distance)` in rank order.

        Bounds from matrix products prune most pairs, and exact distances are computed only for the rest. A bound
        that has overflowed prunes nothing.
        """
        radius, nearest, candidates, num_buffered = (
            radius.copy(),
            np.full((len(radius), self.k), np.inf),
            [],
            0,
        )
        for leaf, rows in self._meetings(queries, radius):
            lower, max_error = self._squared_bounds(queries.take(rows, axis=1), leaf)
            cutoff = radius[rows]
            if np.isinf(cutoff).any() and lower.shape[1] >= self.k:
                cutoff = np.fmin(
                    cutoff,
                    np.sqrt(
                        np.partition(lower, self.k - 1, axis=1)[:, self.k - 1]
                        + max_error
                    ),
                )
            in_range = np.flatnonzero(
                ~(lower > np.square(cutoff + DISTANCE_TOLERANCE)[:, None])
            )
            (row_idx, member_idx), lower = np.divmod(
                in_range, lower.shape[1]
            ), lower.take(in_range)
            nearest[rows] = _merge_k_smallest(
                nearest[rows], row_idx, lower + max_error[row_idx]
            )
            radius[rows] = np.fmin(cutoff, np.sqrt(nearest[rows, -1]))
            candidates.append(
                (
                    rows[row_idx],
                    self.members[leaf][member_idx],
                    np.sqrt(np.fmax(lower, 0)),
                )
            )
            num_buffered += len(row_idx)
            if num_buffered > 2 * nearest.size + MAX_EXTRA_PAIRS:
                candidates = [self._best(queries, candidates, radius)]
                num_buffered = 0
        return self._best(queries, candidates, radius)

    def _meetings(
        self, queries: np.ndarray, radius: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield bounded `(leaf, query indices)` batches: each query's own leaf first, then other leaves in range."""
        own_leaf = self.tree.shape.route(queries)
        other_leaves = (
            (leaf, rows[own_leaf[rows] != leaf])
            for leaf, rows in self.tree.leaves_within(queries, radius)
        )
        for leaf, rows in chain(_group_indices_by_label(own_leaf), other_leaves):
            batch_size = max(PAIRS_PER_BATCH // len(self.members[leaf]), 1)
            yield from (
                (leaf, rows[start : start + batch_size])
                for start in range(0, len(rows), batch_size)
            )

    def _best(
        self, queries: np.ndarray, candidates: list[tuple], radius: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Select each query's k nearest points from candidate pairs that carry a lower bound on their distance."""
        query_idx, point_idx, lower_bound = map(np.concatenate, zip(*candidates))
        selected = np.flatnonzero(lower_bound <= radius[query_idx] + DISTANCE_TOLERANCE)
        query_idx = query_idx[selected]
        point_idx = point_idx[selected]
        distance = self._distances(queries, query_idx, point_idx)
        unique_distances, dense_rank = np.unique(
            distance.round(DISTANCE_DECIMALS), return_inverse=True
        )
        selected = np.argsort(
            (query_idx * len(unique_distances) + dense_rank) * len(self.ids) + point_idx
        )
        selected = selected[
            (distance <= radius[query_idx] + DISTANCE_TOLERANCE)[selected]
        ]
        selected = selected[_positions_within_runs(query_idx[selected]) < self.k]
        return query_idx[selected], point_idx[selected], distance[selected]

    def _squared_bounds(
        self, queries: np.ndarray, leaf: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower bounds on the squared distances to a leaf's points, and their maximum error per query."""
        points = self.points.take(self.members[leaf], axis=1)
        numbers = self.tree.numbers
        combined = np.hstack([queries, points])
        low = self.tree.low[leaf]
        high = self.tree.high[leaf]
        feature_blocks = [combined[:numbers] - low[:numbers, None]]
        sq_norms = np.einsum("ij,ij->j", feature_blocks[0], feature_blocks[0]) + (
            combined[numbers:] > 0
        ).sum(axis=0)
        for axis in range(numbers, len(combined)):
            levels = (
                np.unique(points[axis]) if low[axis] < high[axis] else points[axis, :1]
            )
            feature_blocks.append(combined[axis] == levels[levels > 0, None])
        features = np.vstack(
            [
                *feature_blocks,
                sq_norms * (1 - DOT_PRODUCT_TOLERANCE),
                np.ones(len(sq_norms)),
            ]
        )
        num_queries = queries.shape[1]
        query_factors = np.vstack(
            [-2 * features[:-2, :num_queries], features[:-3:-1, :num_queries]]
        )
        return query_factors.T @ features[
            :, num_queries:
        ], 2 * DOT_PRODUCT_TOLERANCE * (
            sq_norms[:num_queries] + sq_norms[num_queries:].max()
        )

    def _distances(
        self, queries: np.ndarray, query_idx: np.ndarray, point_idx: np.ndarray
    ) -> np.ndarray:
        sq_distances = np.zeros(len(query_idx))
        for axis, (query_coords, point_coords) in enumerate(zip(queries, self.points)):
            query_coords = query_coords.take(query_idx)
            point_coords = point_coords.take(point_idx)
            if axis < self.tree.numbers:
                sq_distances += np.square(query_coords - point_coords)
            elif len(mismatches := np.flatnonzero(query_coords != point_coords)):
                sq_distances[mismatches] += np.add(
                    query_coords[mismatches] > 0,
                    point_coords[mismatches] > 0,
                    dtype=float,
                )
        return np.sqrt(sq_distances)


def _merge_k_smallest(
    smallest: np.ndarray, rows: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Merge `values` into each row's k smallest, placing the largest of them last. `rows` must be sorted."""
    k = smallest.shape[1]
    columns = k + _positions_within_runs(rows)
    merged = np.full((len(smallest), columns.max(initial=k) + 1), np.inf)
    merged[:, :k], merged[rows, columns] = smallest, values
    merged.partition(k - 1, axis=1)
    return merged[:, :k]


def _positions_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    counts = np.bincount(sorted_values)
    return np.arange(len(sorted_values)) - (np.cumsum(counts) - counts).take(
        sorted_values
    )


def _choose_split(
    block: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    numbers: int,
    min_leaf_size: int,
) -> tuple[int, float] | None:
    """Split on a categorical axis if possible, since its levels are far apart; otherwise on the widest numeric axis."""
    num_points = block.shape[1]
    for axis in sorted(
        np.flatnonzero(low < high).tolist(),
        key=lambda axis: (axis < numbers, low[axis] - high[axis]),
    ):
        values = block[axis]
        median = np.partition(values, num_points // 2)[num_points // 2]
        values_below = values[values < median]
        num_above = np.count_nonzero(values > median)
        if max(len(values_below), num_above) >= min_leaf_size:
            return axis, (
                values_below.max() if len(values_below) >= num_above else median
            )
    return None


def _limit_duplicate_points(points: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the points to keep. Among duplicates, only the k lowest ids can be neighbours."""
    fingerprint = sum(coords / (np.pi + axis) for axis, coords in enumerate(points))
    order = np.lexsort((ids, fingerprint))
    is_run_start = np.append(True, np.diff(points.take(order, axis=1)).any(axis=0))
    positions = np.arange(len(order))
    return order[positions - np.maximum.accumulate(positions * is_run_start) < k]


def _group_indices_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return zip(unique_labels.tolist(), np.split(order, starts[1:]))
