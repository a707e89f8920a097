"""Branch-and-bound maximum inner product search over one shard's ball tree (Ram and Gray, 2012)."""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa

from dwellfit.llm.ragged import counts_to_offsets

SCHEMA = "ids array<bigint>, points array<bigint>, centres array<double>, radii array<double>"

# Placeholder score for an unfilled top-k slot.
SENTINEL_SCORE = np.iinfo(np.int64).min

# Relative padding on each radius, so that rounding error cannot prune a valid point.
_BOUND_TOLERANCE = 1e-9


@dataclass(frozen=True)
class BallTree:
    """A ball tree over integer points. Node `n` is a contiguous slice whose halves are nodes `2n + 1` and `2n + 2`."""

    ids: np.ndarray
    points: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_rows: int) -> BallTree:
        """Bisect each node along the line between two distant pivots until leaves have at most `leaf_rows` points."""
        num_nodes = 2 ** (((len(ids) - 1) // max(leaf_rows, 2)).bit_length() + 1) - 1
        order = np.arange(len(ids))
        centres = np.zeros((num_nodes, points.shape[1]))
        radii = np.zeros(num_nodes)
        segments = [order]
        for node, segment in zip(range(num_nodes), segments):
            node_points = points[segment].astype(np.float64)
            centres[node] = node_points.mean(axis=0)
            distances = np.linalg.norm(node_points - centres[node], axis=1)
            radii[node] = distances.max() + _BOUND_TOLERANCE * (
                distances.max() + np.linalg.norm(centres[node])
            )
            if len(segments) < num_nodes:
                left_pivot = node_points[distances.argmax()]
                right_pivot = node_points[
                    np.linalg.norm(node_points - left_pivot, axis=1).argmax()
                ]
                segment[:] = segment[
                    np.argsort(node_points @ (right_pivot - left_pivot), kind="stable")
                ]
                segments += [segment[: len(segment) // 2], segment[len(segment) // 2 :]]
        return cls(ids[order], points[order], centres, radii)

    @classmethod
    def from_table(cls, table: pa.Table) -> BallTree:
        """Deserialize a tree from the first row of a table matching `SCHEMA`."""
        ids, points, centres, radii = (
            table[field.name][0].values.to_numpy() for field in fields(cls)
        )
        return cls(
            ids, points.reshape(len(ids), -1), centres.reshape(len(radii), -1), radii
        )

    def to_table(self) -> pa.Table:
        """Serialize the tree to a single-row table matching `SCHEMA`."""
        return pa.table(
            {field.name: [getattr(self, field.name).ravel()] for field in fields(self)}
        )


class BallTreeSearch:
    """Search state for a batch of queries. Row `q` of `scores` and `ids` is query `q`'s current top k, best first."""

    def __init__(
        self,
        tree: BallTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
    ):
        self.scores = scores
        self.ids = ids
        self.products = 0
        self._tree = tree
        self._own_ids = query_ids
        self._directions = queries.astype(np.float64)
        self._norms = np.linalg.norm(self._directions, axis=1)
        # float64 multiplication is much faster, and is exact as long as every sum fits in 53 bits.
        max_product = self._norms.max(initial=0) * (
            np.linalg.norm(tree.centres[0]) + tree.radii[0]
        )
        dtype = np.float64 if max_product < 2**53 else np.int64
        self._queries = queries.astype(dtype)
        self._points = tree.points.astype(dtype)

    def run(self) -> BallTreeSearch:
        """Update each query's top k with every point that could beat its k-th result, excluding its own id."""
        query_idx = np.arange(len(self._queries))
        self._visit(0, 0, len(self._points), query_idx, self._bounds(0, query_idx))
        return self

    def _bounds(self, node: int, query_idx: np.ndarray) -> np.ndarray:
        return (
            self._directions[query_idx] @ self._tree.centres[node]
            + self._norms[query_idx] * self._tree.radii[node]
        )

    def _visit(
        self, node: int, start: int, end: int, query_idx: np.ndarray, bounds: np.ndarray
    ) -> None:
        query_idx = query_idx[bounds >= self.scores[query_idx, -1]]
        if not len(query_idx):
            return
        left = 2 * node + 1
        right = 2 * node + 2
        middle = (start + end) // 2
        if left >= len(self._tree.radii):
            self._scan(slice(start, end), query_idx)
            return
        # Each query visits the child with the higher bound first.
        left_bounds = self._bounds(left, query_idx)
        right_bounds = self._bounds(right, query_idx)
        left_first = left_bounds >= right_bounds
        self._visit(left, start, middle, query_idx[left_first], left_bounds[left_first])
        self._visit(right, middle, end, query_idx, right_bounds)
        self._visit(
            left, start, middle, query_idx[~left_first], left_bounds[~left_first]
        )

    def _scan(self, leaf: slice, query_idx: np.ndarray) -> None:
        products = self._queries[query_idx] @ self._points[leaf].T
        self.products += products.size
        row, column = np.nonzero(
            products >= self.scores[query_idx, -1:].astype(products.dtype)
        )
        query = query_idx[row]
        ids = self._tree.ids[leaf][column]
        scores = products[row, column].astype(np.int64)
        is_better = (
            (scores > self.scores[query, -1]) | (ids < self.ids[query, -1])
        ) & (ids != self._own_ids[query])
        updated_idx, candidate_counts = np.unique(query[is_better], return_counts=True)

        k = self.scores.shape[1]
        scores = np.append(self.scores[updated_idx], scores[is_better])
        ids = np.append(self.ids[updated_idx], ids[is_better])
        order = np.lexsort(
            (ids, ~scores, np.append(updated_idx.repeat(k), query[is_better]))
        )
        top_k = order[counts_to_offsets(candidate_counts + k)[:-1, None] + np.arange(k)]
        self.scores[updated_idx], self.ids[updated_idx] = scores[top_k], ids[top_k]
