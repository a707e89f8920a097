"""A single binned copy of the training data, shared by all folds and tree learners.

Each fold learns its own bins. Rows are encoded once against the union of all bin edges, and a small lookup table
then maps these shared codes to the codes of a given fold.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from dwellfit.models.blocks import BlockedTable
from dwellfit.models.splitting import Bins
from dwellfit.models.training import (
    MIN_ROWS_PER_TASK,
    SplitEncoding,
    RawBlock,
    TrainingSet,
)


class EncodedBlock(NamedTuple):
    """A block sorted by fold, with one array of codes per column. Fields a learner does not need may be empty."""

    keys: np.ndarray
    folds: np.ndarray
    labels: np.ndarray
    codes: Sequence[np.ndarray]
    numbers: np.ndarray


@dataclass(frozen=True, eq=False)
class BinnedPart:
    """The bins of one training split, with a lookup table per column that maps shared codes to those bins."""

    reader: SplitEncoding
    bins: Bins
    tables: list[np.ndarray]

    @classmethod
    def of(
        cls, encoding: SplitEncoding, bins: Bins, edges: Sequence[np.ndarray]
    ) -> BinnedPart:
        """Build the lookup tables. Values beyond the split's last bin can only occur in its held-out fold."""
        lookup_tables = [
            bins.high[span][:-1].searchsorted(np.append(shared_edges, fill_value))
            for span, shared_edges, fill_value in zip(bins.spans, edges, encoding.fills)
        ]
        dtype = np.min_scalar_type(np.diff(bins.starts).max() - 1)
        return cls(
            encoding,
            bins,
            [table.astype(dtype) for table in lookup_tables + encoding.codes],
        )

    def own(self, rows: EncodedBlock) -> EncodedBlock:
        """Remap a block's codes to this split's bins as one matrix and drop the held-out fold. Runs on executors."""
        rows = rows._replace(
            codes=np.array(list(map(_remap_codes, rows.codes, self.tables)))
        )
        if self.reader.held_out is None:
            return rows
        start, stop = rows.folds.searchsorted(
            np.array([0, 1], rows.folds.dtype) + self.reader.held_out
        )
        return EncodedBlock(
            *(
                np.concatenate([array[..., :start], array[..., stop:]], axis=-1)
                for array in rows
            )
        )


@dataclass(frozen=True)
class BinnedTraining:
    """The binned splits of a training set, for each requested `max_bins` value."""

    training: TrainingSet
    edges: list[np.ndarray]
    parts: dict[int, list[BinnedPart]]

    @classmethod
    def of(cls, training: TrainingSet, max_bins: Iterable[int]) -> BinnedTraining:
        """Derive the bins from each split's profile, without another pass over the data."""
        bins_by_limit = {
            limit: [Bins.of(profile, limit) for profile in training.profiles]
            for limit in max_bins
        }
        all_bins = [
            bins for split_bins in bins_by_limit.values() for bins in split_bins
        ]
        edges = [
            np.unique(
                np.concatenate([bins.high[bins.spans[column]] for bins in all_bins])
            )
            for column in range(len(training.data.numeric))
        ]
        make_part = partial(BinnedPart.of, edges=edges)
        return cls(
            training,
            edges,
            {
                limit: list(map(make_part, training.readers, bins_by_limit[limit]))
                for limit in bins_by_limit
            },
        )

    def blocks(
        self, min_rows_per_task: int = MIN_ROWS_PER_TASK, with_numbers: bool = False
    ) -> BlockedTable:
        """Return the training data as a table of `EncodedBlock`s with the shared codes."""
        raw_blocks = self.training.blocks(
            len(self.training.data.predictors), min_rows_per_task
        )
        return raw_blocks.map(partial(_encode_rows, self.edges, with_numbers))


def _encode_rows(
    edges: Sequence[np.ndarray], with_numbers: bool, rows: RawBlock
) -> EncodedBlock:
    """Bin a block and sort it by fold. Missing and non-finite values get the code after that of the last edge."""
    binned = [
        np.where(np.isfinite(values), col_edges.searchsorted(values), len(col_edges))
        for col_edges, values in zip(edges, rows.numbers)
    ]
    order = np.argsort(rows.folds, kind="stable")
    codes = [
        col_codes.astype(np.min_scalar_type(col_codes.max()))[order]
        for col_codes in (*binned, *rows.positions)
    ]
    numeric_values = rows.numbers if with_numbers else rows.numbers[:0]
    return EncodedBlock(
        rows.keys[order],
        rows.folds[order],
        rows.labels[order],
        codes,
        numeric_values.take(order, axis=1),
    )


def _remap_codes(line: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Look up each code in `table`. For uint8, `bytearray.translate` avoids upcasting the codes to indices."""
    if line.dtype == table.dtype == np.uint8:
        return np.frombuffer(
            bytearray(line).translate(table[:256].tobytes().ljust(256)), np.uint8
        )
    return table.take(line)
