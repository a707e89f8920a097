"""Histogram-based split finding for decision trees.

Tasks aggregate counts and sums by leaf and bin. The merged histograms, whose size is independent
of the row count, give the gain of every split between two bins. A categorical column is binned once
by level rather than once per one-hot indicator.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from dwellfit.functions.shapes import LEAF, CodedTreeStructure, TreeStructure
from dwellfit.models import node_statistics
from dwellfit.models.trees import Tree
from dwellfit.operators.histograms import Histogram
from dwellfit.operators.preparation import Preparation, Profile

# Gains within this relative tolerance of the best are tied. Ties go to the first feature, then the lowest threshold.
TIE_TOLERANCE = 1e-9

NO_GAIN = -1.0

# Columns with few bins are bundled and aggregated by their combined code. These limits set the maximum number of
# combinations per bundle and the minimum number of rows per combination and slot.
MAX_COMBINATIONS, ROWS_PER_COMBINATION = 512, 4


@dataclass(frozen=True)
class Bins:
    """The bins of all columns, concatenated: numeric value ranges first, then categorical levels.

    Each bin represents one candidate split, so the bin order is also the tie-breaking order.
    """

    preparation: Preparation
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, profile: Profile, max_bins: int) -> Bins:
        """Build bins from a profile, with at most `max_bins` ranges per numeric column."""
        preparation = profile.preparation
        ranges = [
            _merge_value_ranges(distribution, state.fill, profile.rows, max_bins)
            for distribution, state in zip(profile.distributions, preparation.numeric)
        ]
        ranges += [
            (np.arange(len(state.levels)),) * 2 for state in preparation.categorical
        ]
        low, high = (np.concatenate(edges).astype(float) for edges in zip(*ranges))
        return cls(
            preparation, np.cumsum([0, *(len(edges) for edges, _ in ranges)]), low, high
        )

    def __len__(self) -> int:
        return len(self.low)

    @property
    def numbers(self) -> int:
        """The number of numeric columns, each of which is one feature."""
        return len(self.preparation.numeric)

    @cached_property
    def lossless(self) -> bool:
        """Whether every bin holds a single value."""
        return bool(np.all(self.low == self.high))

    @cached_property
    def spans(self) -> list[slice]:
        """The slice of bins that belongs to each column."""
        return [slice(start, stop) for start, stop in pairwise(self.starts.tolist())]

    @cached_property
    def feature(self) -> np.ndarray:
        """The index of the feature that each bin splits on, or `LEAF` for a baseline level."""
        features = np.full(len(self), LEAF)
        next_feature = self.numbers
        for column, span in enumerate(self.spans):
            if column < self.numbers:
                features[span] = column
            else:
                num_indicators = span.stop - span.start - 1
                features[span][1:] = next_feature + np.arange(num_indicators)
                next_feature += num_indicators
        return features

    @cached_property
    def _sources(self) -> tuple[np.ndarray, np.ndarray]:
        """The source column and level code of each feature. Numeric features have code 0."""
        levels = [[0]] * self.numbers + [
            range(1, len(state.levels)) for state in self.preparation.categorical
        ]
        return np.repeat(
            np.arange(len(levels)), list(map(len, levels))
        ), np.concatenate(levels)

    def on_columns(self, tree: TreeStructure) -> CodedTreeStructure:
        """Remap a tree's feature indices for a matrix with one row per source column."""
        column, code = (
            source[tree.feature].astype(np.int32) for source in self._sources
        )
        return CodedTreeStructure(
            np.where(tree.feature == LEAF, LEAF, column),
            tree.threshold,
            tree.left,
            tree.right,
            code,
        )

    def histogram(
        self,
        codes: np.ndarray,
        row_slots: np.ndarray,
        num_slots: int,
        weights: Sequence[np.ndarray | None],
    ) -> np.ndarray:
        """Sum each weight array by slot and bin; None counts rows instead. Runs on executors."""
        sums = np.empty((len(weights), num_slots, len(self)))
        sizes = tuple(np.diff(self.starts).tolist())
        limit = min(
            2
            ** (len(row_slots) // (2 * ROWS_PER_COMBINATION * num_slots)).bit_length(),
            MAX_COMBINATIONS,
        )
        for (first, *others), size, bins, membership in _bundle_features(sizes, limit):
            combined_code = codes[first]
            for column in others:
                combined_code = combined_code * np.uint16(sizes[column]) + codes[column]
            flat_index = combined_code.astype(np.intp)
            if num_slots > 1:
                flat_index += row_slots * size
            for weight_sums, weight in zip(sums, weights):
                bundle_sums = np.bincount(flat_index, weight, num_slots * size).reshape(
                    num_slots, size
                )
                weight_sums[:, bins] = (
                    bundle_sums @ membership if others else bundle_sums
                )
        return sums

    def sides(self, histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the left and right child sums for each bin's split."""
        total = histogram[..., self.spans[0]].sum(axis=-1, keepdims=True)
        left = total - histogram
        for span in self.spans[: self.numbers]:
            np.cumsum(histogram[..., span], axis=-1, out=left[..., span])
        return left, total - left

    def code_thresholds(self, split_bins: np.ndarray) -> np.ndarray:
        """Return the split thresholds of the given bins, for routing rows by bin code."""
        feature = self.feature[split_bins]
        return np.where(
            feature < self.numbers,
            split_bins - self.starts[np.minimum(feature, self.numbers)],
            0,
        )

    def finish_coded(self, tree: TreeStructure, leaf_statistics: np.ndarray) -> Tree:
        """Build a `Tree` from a structure that splits on bin codes, with thresholds midway between adjacent bins."""
        thresholds = np.full(len(tree), 0.5)
        numeric_nodes = np.flatnonzero(
            (tree.feature != LEAF) & (tree.feature < self.numbers)
        )
        last_left_bin = self.starts[tree.feature[numeric_nodes]] + tree.threshold[
            numeric_nodes
        ].astype(int)
        thresholds[numeric_nodes] = midpoints(
            self.high[last_left_bin], self.low[last_left_bin + 1]
        )
        return self.finish(
            tree, thresholds, node_statistics.roll_up_statistics(tree, leaf_statistics)
        )

    def finish(
        self, tree: TreeStructure, thresholds: np.ndarray, statistics: np.ndarray
    ) -> Tree:
        """Build a `Tree` for raw rows. Missing values take the same branch as the value imputed in training."""
        fill_values = [state.fill for state in self.preparation.numeric]
        fill_values += [
            level == state.fill
            for state in self.preparation.categorical
            for level in state.levels[1:]
        ]
        count, mean, sum_squared_error = statistics[
            : node_statistics.MAXIMA_SLICE.start
        ]
        return Tree(
            tree.feature,
            thresholds,
            tree.left,
            tree.right,
            missing_left=np.append(fill_values, np.inf)[tree.feature] <= thresholds,
            samples=count.astype(np.int64),
            value=mean,
            squared_error=sum_squared_error / np.maximum(count, 1),
        )


class SplitCandidates(NamedTuple):
    """Candidate splits by leaf and bin: the row count and target sum of each child, and the gain."""

    left: np.ndarray
    right: np.ndarray
    gain: np.ndarray

    @classmethod
    def of(cls, histogram: np.ndarray, bins: Bins, min_leaf: int) -> SplitCandidates:
        """Compute each split's gain as its reduction in total squared error. Invalid splits get `NO_GAIN`."""
        left, right = bins.sides(histogram[:2])
        is_valid = (
            (histogram[0] > 0)
            & (left[0] >= min_leaf)
            & (right[0] >= min_leaf)
            & (bins.feature != LEAF)
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = np.square(left[1] / left[0] - right[1] / right[0]) * (
                left[0] * right[0] / (left[0] + right[0])
            )
        return cls(left, right, np.where(is_valid, gain, NO_GAIN))

    @property
    def best_gain(self) -> np.ndarray:
        return self.gain.max(axis=1)

    def first_tied_with(self, best_gain: np.ndarray) -> np.ndarray:
        """Return each leaf's first bin whose gain ties with `best_gain`, or -1 if there is none."""
        is_tied = self.gain >= np.maximum(best_gain, 0)[:, None] * (1 - TIE_TOLERANCE)
        return np.where(is_tied.any(axis=1), is_tied.argmax(axis=1), -1)

    def gainful(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the leaves with positive gain, and the best bin for each."""
        best_gain = self.best_gain
        leaf_indices = np.flatnonzero(best_gain > 0)
        return leaf_indices, self.first_tied_with(best_gain)[leaf_indices]


def make_root_tree() -> TreeStructure:
    """Create a tree with only a root node."""
    leaf = np.array([LEAF], np.int32)
    return TreeStructure(leaf, np.zeros(1), leaf, leaf)


def apply_splits(
    tree: TreeStructure, leaves: np.ndarray, feature: np.ndarray, threshold: np.ndarray
) -> TreeStructure:
    """Split the given leaves, appending all new left children and then all new right children."""
    num_splits = len(leaves)
    children = np.full(2 * num_splits, LEAF, np.int32)
    new_tree = TreeStructure(
        np.append(tree.feature, children),
        np.append(tree.threshold, np.zeros(2 * num_splits)),
        np.append(tree.left, children),
        np.append(tree.right, children),
    )
    new_tree.feature[leaves], new_tree.threshold[leaves] = feature, threshold
    new_tree.left[leaves] = len(tree) + np.arange(num_splits)
    new_tree.right[leaves] = new_tree.left[leaves] + num_splits
    return new_tree


def get_leaf_slots(
    tree: TreeStructure, leaves: np.ndarray, row_leaves: np.ndarray
) -> np.ndarray:
    """Return the index in `leaves` of each row's leaf, or `len(leaves)` for any other leaf. Runs on executors."""
    slots = np.full(len(tree), len(leaves))
    slots[leaves] = np.arange(len(leaves))
    return slots.take(row_leaves)


def midpoints(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return thresholds midway between two values, falling back to the lower one for adjacent doubles."""
    midpoint = lower / 2 + upper / 2
    return np.where(midpoint < upper, midpoint, lower)


class _FeatureBundle(NamedTuple):
    """Columns that are aggregated together. `members` maps each combination of codes to its `bins`."""

    columns: list[int]
    combinations: int
    bins: np.ndarray | slice
    members: np.ndarray | None = None


@lru_cache(maxsize=256)
def _bundle_features(
    sizes: tuple[int, ...], max_combinations: int
) -> list[_FeatureBundle]:
    """Greedily bundle columns in ascending order of their bin counts, given by `sizes`."""
    groups = []
    bundles = []
    spans = [slice(*offsets) for offsets in pairwise(np.cumsum([0, *sizes]))]
    for column in sorted(range(len(sizes)), key=sizes.__getitem__):
        if (
            not groups
            or math.prod(sizes[index] for index in (*groups[-1], column))
            > max_combinations
        ):
            groups.append([])
        groups[-1].append(column)
    for columns in groups:
        bin_counts = [sizes[column] for column in columns]
        if len(columns) == 1:
            bundles.append(_FeatureBundle(columns, bin_counts[0], spans[columns[0]]))
            continue
        combinations, strides = np.arange(math.prod(bin_counts)), math.prod(
            bin_counts
        ) // np.cumprod(bin_counts)
        members = np.hstack(
            [
                np.eye(size)[combinations // stride % size]
                for size, stride in zip(bin_counts, strides)
            ]
        )
        bundles.append(
            _FeatureBundle(
                columns,
                len(members),
                np.r_[*(spans[column] for column in columns)],
                members,
            )
        )
    return bundles


def _merge_value_ranges(
    distribution: Histogram, fill: float, num_rows: int, max_bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Add the fill value to a column's ranges and merge adjacent ranges until at most `max_bins` remain.

    Ranges are weighted by the square root of their count. This gives the tails more bins than quantile
    binning would, and avoids wasting bins on a single very frequent value.
    """
    low = distribution.low
    high = distribution.high
    count = distribution.count
    index = high.searchsorted(fill)
    if low[index] > fill:
        missing = num_rows - distribution.total
        low = np.insert(low, index, fill)
        high = np.insert(high, index, fill)
        count = np.insert(count, index, missing)
    if len(low) <= max_bins:
        return low, high
    weight = np.sqrt(count)
    starts = np.unique(
        ((np.cumsum(weight) - weight) / weight.sum() * max_bins).astype(int),
        return_index=True,
    )[1]
    return low[starts], np.maximum.reduceat(high, starts)
