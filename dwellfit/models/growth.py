"""Level-wise growth of many independent trees, with bounded histogram memory per pass."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np

from dwellfit.functions.shapes import TreeStructure
from dwellfit.models.blocks import BlockedTable
from dwellfit.models.splitting import Bins, make_root_tree, apply_splits
from dwellfit.runtime import MAX_CONCURRENT_JOBS, run_concurrently

# Maximum number of (leaf, bin) histogram cells computed in one pass.
CELLS_PER_PASS = 2**20

# A level's histograms are cached for the next level only if the cell count across all trees is within this limit.
MAX_CACHED_CELLS = 2**21

# Every task returns a full set of histograms, so small tables are better parallelized by tree than by row.
MIN_ROWS_PER_TASK = 2**17
MIN_TREES_PER_PASS = 10


class Frontier(NamedTuple):
    """A subset of one tree's leaves that are still candidates for splitting."""

    tree: int
    shape: TreeStructure
    leaves: np.ndarray


class Splits(NamedTuple):
    """The frontier leaves to split, with the feature and threshold for each."""

    leaves: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray


class ParentHistograms(NamedTuple):
    """Histograms of a tree's most recently split nodes, and whether each node's left child has fewer rows."""

    histogram: np.ndarray
    left_is_smaller: np.ndarray

    @property
    def sides(self) -> np.ndarray:
        """Indices into the new leaves: smaller children in the first row, larger children in the second."""
        child_indices = np.arange(2 * len(self.left_is_smaller)).reshape(2, -1)
        return np.where(self.left_is_smaller, child_indices, child_indices[::-1])

    def children(self, smaller_histogram: np.ndarray) -> np.ndarray:
        """Return the histograms of all new leaves, computing each larger child as its parent minus its sibling."""
        histogram, (smaller_idx, larger_idx) = (
            np.empty_like(smaller_histogram).repeat(2, axis=1),
            self.sides,
        )
        histogram[:, smaller_idx], histogram[:, larger_idx] = (
            smaller_histogram,
            self.histogram - smaller_histogram,
        )
        return histogram


class HistogramSlots(NamedTuple):
    """Maps the leaves aggregated in a pass to histogram slots. All other nodes map to the sentinel slot `count`."""

    shape: TreeStructure
    slots: np.ndarray
    count: int

    @classmethod
    def of(
        cls, frontier: Frontier, bins: Bins, parents: ParentHistograms | None
    ) -> HistogramSlots:
        """Assign slots to all frontier leaves, or only to the smaller children if parent histograms are available."""
        leaves = frontier.leaves[parents.sides[0]] if parents else frontier.leaves
        slots = np.full(
            len(frontier.shape), len(leaves), np.min_scalar_type(len(leaves))
        )
        slots[leaves] = np.arange(len(leaves))
        return cls(bins.on_columns(frontier.shape), slots, len(leaves))

    def place(
        self, codes: np.ndarray, weights: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and slots of positive-weight rows that reach a selected leaf. Runs on executors."""
        slots = self.shape.look_up(codes, self.slots)
        row_indices = np.flatnonzero(
            slots < self.count
            if weights is None
            else (slots < self.count) & (weights > 0)
        )
        return row_indices, slots.take(row_indices).astype(np.intp)


def max_cached_splits(num_trees: int, num_bins: int) -> int:
    """Return the maximum splits per tree and level whose histograms are cached. All their children fit in one pass."""
    return min(MAX_CACHED_CELLS // num_trees, CELLS_PER_PASS // 2) // num_bins


def grow_trees(
    blocks: BlockedTable,
    max_depths: Sequence[int],
    num_bins: int,
    find_splits: Callable[[list[Frontier]], list[Splits]],
) -> list[TreeStructure]:
    """Grow one tree per depth limit. Each `find_splits` call is one pass, and a level's passes run concurrently."""
    trees = [make_root_tree() for _ in max_depths]
    frontier_starts = [0] * len(trees)
    for depth in range(max(max_depths)):
        frontiers = [
            Frontier(tree_idx, tree, np.arange(frontier_starts[tree_idx], len(tree)))
            for tree_idx, tree in enumerate(trees)
            if depth < max_depths[tree_idx]
        ]
        frontier_starts = [len(tree) for tree in trees]
        batches = list(
            _batch_frontiers(
                frontiers,
                max(CELLS_PER_PASS // num_bins, 1),
                choose_trees_per_pass(blocks, len(trees)),
            )
        )
        for batch, batch_splits in zip(
            batches,
            run_concurrently(blocks.spark, [partial(find_splits, b) for b in batches]),
        ):
            for frontier, splits in zip(batch, batch_splits):
                trees[frontier.tree] = apply_splits(trees[frontier.tree], *splits)
    return trees


def estimate_histogram_bytes(
    frontiers: Sequence[Frontier], num_bins: int, num_stats: int = 2
) -> int:
    """Return the size in bytes of the histograms computed by one pass over `frontiers`."""
    return (
        8 * num_stats * num_bins * sum(len(frontier.leaves) for frontier in frontiers)
    )


def choose_trees_per_pass(blocks: BlockedTable, num_trees: int) -> int:
    """Choose as many trees per pass as possible without leaving cores idle, since every pass scans the table."""
    return max(
        math.ceil(num_trees / min(blocks.passes_at_once, MAX_CONCURRENT_JOBS)),
        MIN_TREES_PER_PASS,
    )


def _batch_frontiers(
    frontiers: Sequence[Frontier], leaves_per_pass: int, max_trees: int
) -> Iterator[list[Frontier]]:
    batch, num_leaves = [], 0
    for frontier in frontiers:
        for start in range(0, len(frontier.leaves), leaves_per_pass):
            chunk = frontier._replace(
                leaves=frontier.leaves[start : start + leaves_per_pass]
            )
            if (
                num_leaves + len(chunk.leaves) > leaves_per_pass
                or len(batch) == max_trees
            ):
                yield batch
                batch, num_leaves = [], 0
            batch.append(chunk)
            num_leaves += len(chunk.leaves)
    if batch:
        yield batch
