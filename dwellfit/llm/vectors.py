"""Helpers for DataFrames of embedding vectors and for converting them to matrices on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dwellfit.functions.arrays import ArrowColumn
from dwellfit.llm.ragged import find_run_starts
from dwellfit.runtime import task_slots

# SQL predicate: `vector` is not null and has no null, NaN or infinite components.
IS_FINITE_VECTOR_SQL = (
    "coalesce(forall(vector, x -> abs(x) < DOUBLE('Infinity')), false)"
)

TASKS_PER_SLOT = 4


def to_padded_matrix(vectors: ArrowColumn, width: int) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padding those shorter than `width`."""
    values = pc.list_flatten(vectors).to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy()
    if len(values) == len(vectors) * width:
        return values.reshape(len(vectors), width)
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def to_normalized_matrix(vectors: ArrowColumn, width: int) -> np.ndarray:
    """Return a float64 matrix of L2-normalized vectors. The input vectors must be non-zero."""
    matrix = to_padded_matrix(vectors, width).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[pa.Table]:
    """Regroup batches sorted by an integer key so that no key spans two output tables."""
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        if last_run_start := find_run_starts(buffer[key_col].to_numpy()).max(initial=0):
            yield buffer.slice(0, last_run_start)
            buffer = buffer.slice(last_run_start)
    if buffer:
        yield buffer


def map_tiles(
    left: DataFrame,
    right: DataFrame,
    tile_cols: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup both DataFrames by `tile_cols` and apply `func` to each tile.

    Tiles are compute-heavy for their size, so the partition count is fixed to prevent coalescing.
    """
    num_partitions = TASKS_PER_SLOT * task_slots(left.sparkSession)
    left, right = (
        df.repartition(num_partitions, *tile_cols).groupBy(*tile_cols)
        for df in (left, right)
    )
    return left.cogroup(right).applyInArrow(
        lambda left_table, right_table: func(left_table, right_table), schema
    )
