"""Binary trees of threshold splits, with vectorized traversal for blocks of rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

LEAF = -1

# For this many top levels, evaluating every split on whole columns is faster than per-row traversal.
VECTORIZED_LEVELS = 6


@dataclass(frozen=True, eq=False)
class TreeStructure:
    """The splits of a binary tree, as arrays indexed by node. Node 0 is the root.

    A row goes left if its value of `feature` is at or below `threshold`. Leaves have `LEAF` for
    their feature and their children.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def __len__(self) -> int:
        return len(self.feature)

    @property
    def splits(self) -> np.ndarray:
        return np.flatnonzero(self.feature != LEAF)

    @property
    def leaves(self) -> np.ndarray:
        return np.flatnonzero(self.feature == LEAF)

    @property
    def parents(self) -> np.ndarray:
        """Each node's parent, or -1 for the root."""
        parents = np.full(len(self), -1)
        parents[self.left[self.splits]] = parents[self.right[self.splits]] = self.splits
        return parents

    @property
    def depths(self) -> np.ndarray:
        depths = np.zeros(len(self), np.int32)
        for depth, splits in enumerate(self.levels(), start=1):
            depths[self.left[splits]] = depths[self.right[splits]] = depth
        return depths

    def levels(self) -> Iterator[np.ndarray]:
        """Yield the internal nodes at each depth, starting from the root."""
        nodes = np.zeros(1, np.intp)
        while len(nodes := nodes[self.feature[nodes] != LEAF]):
            yield nodes
            nodes = np.concatenate([self.left[nodes], self.right[nodes]])

    def route(self, values: np.ndarray) -> np.ndarray:
        """Return the leaf that each row reaches, given a matrix of shape (features, rows)."""
        return self._router.route(values)

    def look_up(self, values: np.ndarray, node_values: np.ndarray) -> np.ndarray:
        """Return the entry of `node_values` for the leaf that each row reaches."""
        router = self._router
        if router.deeper_levels:
            return node_values.take(router.route(values))
        if node_values.dtype == np.uint8:
            return router.sweep(values, node_values.take(router.ends).tolist())
        return node_values.take(router.ends).take(router.sweep(values))

    @cached_property
    def _router(self) -> _Router:
        return _Router(self, np.zeros(len(self), int))


@dataclass(frozen=True, eq=False)
class CodedTreeStructure(TreeStructure):
    """A tree with categorical splits: a split with a positive `code` sends only that category code right."""

    code: np.ndarray

    @cached_property
    def _router(self) -> _Router:
        return _Router(self, self.code)


class _Router:
    """Traversal state for a tree, precomputed once and reused for all blocks."""

    def __init__(self, shape: TreeStructure, code: np.ndarray):
        stack, self.steps, ends = [(0, 0)], [], []
        while stack:
            node, depth = stack.pop()
            if shape.feature[node] == LEAF or depth == VECTORIZED_LEVELS:
                self.steps.append((LEAF, node, len(ends)))
                ends.append(node)
            else:
                self.steps.append((int(shape.feature[node]), node, int(code[node])))
                stack += [
                    (int(shape.right[node]), depth + 1),
                    (int(shape.left[node]), depth + 1),
                ]
        self.ends = np.array(ends)
        self.deeper_levels = max(len(list(shape.levels())) - VECTORIZED_LEVELS, 0)
        self.threshold = shape.threshold
        self.code = code
        self.lines = np.maximum(shape.feature, 0, dtype=np.intp)
        self.children = np.where(
            shape.feature == LEAF, np.arange(len(shape)), [shape.left, shape.right]
        ).T.ravel()

    def sweep(
        self, values: np.ndarray, end_values: Sequence[int] = range(256)
    ) -> np.ndarray:
        """Evaluate the top levels and return the byte in `end_values` for the node that each row reaches.

        By default this is the node's index in `ends`, the terminal nodes of the top levels.
        """
        threshold = self.threshold.astype(values.dtype)
        stack = []
        for feature, node, operand in reversed(self.steps):
            if feature == LEAF:
                stack.append(end_values[operand])
                continue
            # Selecting between two bytes with XOR is several times faster than `np.where`.
            left_result = stack.pop()
            right_result = stack.pop()
            selected = (
                values[feature] == operand
                if operand
                else values[feature] > threshold[node]
            ).view(np.uint8)
            selected *= left_result ^ right_result
            selected ^= left_result
            stack.append(selected)
        return (
            stack.pop()
            if len(self.ends) > 1
            else np.full(values.shape[1], end_values[0], np.uint8)
        )

    def route(self, values: np.ndarray) -> np.ndarray:
        """Evaluate the top levels on whole columns, then traverse the remaining levels per row."""
        nodes = self.ends.take(self.sweep(values))
        num_rows = values.shape[1]
        if not self.deeper_levels:
            return nodes
        threshold = np.where(self.code > 0, self.code, self.threshold).astype(
            values.dtype
        )
        is_categorical = self.code > 0
        flat_values = values.ravel()
        feature_offsets = self.lines * num_rows
        row_indices = np.arange(num_rows)
        for _ in range(self.deeper_levels):
            feature_values = flat_values.take(feature_offsets.take(nodes) + row_indices)
            split_values = threshold.take(nodes)
            goes_right = feature_values > split_values
            if is_categorical.any():
                goes_right ^= is_categorical.take(nodes) & (
                    feature_values >= split_values
                )
            nodes += nodes
            nodes += goes_right
            nodes = self.children.take(nodes)
        return nodes
