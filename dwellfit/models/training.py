"""Training data for learners: a full dataset or its cross-validation training splits."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from dwellfit.dataset import Dataset
from dwellfit.functions.arrays import to_matrix
from dwellfit.functions.sql import ident
from dwellfit.models.blocks import BlockedTable
from dwellfit.operators.ordering import DEFAULT_FOLDS, Folds
from dwellfit.operators.preparation import (
    Preparation,
    Profile,
    Vocabulary,
    profile_columns,
)
from dwellfit.runtime import partition_count, task_slots

# Below the minimum, task startup overhead dominates. A table too small to give every core the
# target row count is repartitioned once, because its files may not split evenly.
MIN_ROWS_PER_TASK = 2**15
TARGET_ROWS_PER_TASK = 2**20


class RawBlock(NamedTuple):
    """A block of labelled rows shared by all training splits, with unimputed numeric values and vocabulary indices."""

    keys: np.ndarray
    folds: np.ndarray
    labels: np.ndarray
    numbers: np.ndarray
    positions: np.ndarray


class PreparedBlock(NamedTuple):
    """A block of training rows: keys, compact preprocessed columns and labels."""

    keys: np.ndarray
    columns: list[np.ndarray]
    labels: np.ndarray


@dataclass(frozen=True)
class SplitEncoding:
    """Preprocessing for one training split: its held-out fold, fill values and code for each vocabulary index."""

    held_out: int | None
    fills: list[float]
    codes: list[np.ndarray]

    def own(self, folds: np.ndarray) -> np.ndarray | slice:
        """Return an indexer for the rows of a block that belong to this split. Runs on executors."""
        return (
            slice(None)
            if self.held_out is None
            else np.flatnonzero(folds != self.held_out)
        )

    def filled(self, numeric_columns: np.ndarray) -> list[np.ndarray]:
        """Impute missing and non-finite values in the numeric columns. Runs on executors."""
        return [
            np.where(np.isfinite(values), values, fill)
            for fill, values in zip(self.fills, numeric_columns)
        ]

    def examples(self, block: RawBlock) -> PreparedBlock:
        """Return this split's rows from a block, imputed and encoded. Runs on executors."""
        rows = self.own(block.folds)
        codes = [
            lookup.take(indices[rows])
            for lookup, indices in zip(self.codes, block.positions)
        ]
        return PreparedBlock(
            block.keys[rows],
            self.filled(block.numbers[:, rows]) + codes,
            block.labels[rows],
        )


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows and their training splits, each of which gets its own model.

    A split contains all rows outside one fold, or all rows if its `held_out` entry is None. Each split has
    its own preprocessing. Learners fit all splits in the same passes over a single copy of the rows, so
    cross-validation reads and caches no more data than a single fit.
    """

    data: Dataset
    held_out: tuple[int | None, ...]
    profiles: tuple[Profile, ...]

    @classmethod
    def whole(cls, data: Dataset) -> TrainingSet:
        """Create a training set with a single split containing all labelled rows."""
        return cls._profiled(data.labelled(), [None])

    @classmethod
    def folded(cls, data: Dataset, folds: int = DEFAULT_FOLDS) -> TrainingSet:
        """Create one split per held-out contiguous fold, followed by one containing all labelled rows."""
        labelled = data.labelled()
        return cls._profiled(
            Folds.of(labelled, folds).assign(labelled), [*range(folds), None]
        )

    @classmethod
    def _profiled(cls, data: Dataset, held_out: Sequence[int | None]) -> TrainingSet:
        return cls(data, tuple(held_out), tuple(profile_columns(data, held_out)))

    @property
    def for_validation(self) -> TrainingSet:
        """This training set restricted to the splits that hold out a fold."""
        return replace(self, held_out=self.held_out[:-1], profiles=self.profiles[:-1])

    @property
    def for_refit(self) -> TrainingSet:
        """This training set restricted to the split that contains all rows."""
        return replace(self, held_out=self.held_out[-1:], profiles=self.profiles[-1:])

    @property
    def preparations(self) -> list[Preparation]:
        return [profile.preparation for profile in self.profiles]

    def part(self, index: int) -> Dataset:
        """Return the raw rows of one split."""
        held_out = self.held_out[index]
        return self.data if held_out is None else self.data.where(f"fold != {held_out}")

    @cached_property
    def readers(self) -> list[SplitEncoding]:
        """The encoding of each split."""
        return [
            SplitEncoding(
                held_out,
                [state.fill for state in preparation.numeric],
                list(
                    map(Vocabulary.codes, self._vocabularies, preparation.categorical)
                ),
            )
            for held_out, preparation in zip(self.held_out, self.preparations)
        ]

    def blocks(
        self, width: int, min_rows_per_task: int = MIN_ROWS_PER_TASK
    ) -> BlockedTable:
        """Return a table of `RawBlock`s, each small enough for a learner to expand its rows to `width` values.

        Each row is sent to Python as a single array of doubles, which is cheaper than separate columns.
        """
        data = self.data
        num_numeric = len(self.data.numeric)
        exprs = (
            "fold" if any(held_out is not None for held_out in self.held_out) else "0",
            f"DOUBLE({ident(data.label)})",
            *(
                f"coalesce(DOUBLE({ident(column)}), DOUBLE('NaN'))"
                for column in data.numeric
            ),
            *(vocabulary.position for vocabulary in self._vocabularies),
        )
        packed_df = data.rows.selectExpr(
            f"BIGINT({ident(data.key)}) AS key", f"array({', '.join(exprs)}) AS cells"
        )

        num_rows = max(profile.rows for profile in self.profiles)
        num_slots = task_slots(data.spark)
        array_size = len(exprs)
        if num_rows < num_slots * TARGET_ROWS_PER_TASK:
            num_partitions = min(
                num_slots, max(math.ceil(num_rows / min_rows_per_task), 2)
            )
            packed_df = packed_df.repartition(num_partitions, "key")
        else:
            num_partitions = partition_count(packed_df)

        def unpack_block(table: pa.Table) -> RawBlock:
            columns = np.ascontiguousarray(to_matrix(table["cells"], array_size).T)
            folds = columns[0].astype(np.int16)
            vocab_indices = columns[2 + num_numeric :].astype(np.int32)
            return RawBlock(
                table["key"].to_numpy(),
                folds,
                columns[1],
                columns[2 : 2 + num_numeric],
                vocab_indices,
            )

        return BlockedTable.scan(packed_df, num_partitions, width).map(unpack_block)

    @property
    def narrow_width(self) -> int:
        """The largest feature count of any split, excluding its highest-cardinality categorical column."""
        return max(
            preparation.width - len(preparation.widest_span)
            for preparation in self.preparations
        )

    @cached_property
    def _vocabularies(self) -> list[Vocabulary]:
        return Vocabulary.per_column(self.preparations)
