"""Conversions between Arrow columns and NumPy arrays, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batch = pa.RecordBatch | pa.Table
ArrowColumn = pa.Array | pa.ChunkedArray

# Blocks are large enough to amortize NumPy call overhead and small enough to bound task memory.
MAX_BLOCK_ROWS = 2**15
MAX_BLOCK_CELLS = 2**22


def in_blocks(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.Table]:
    """Rechunk batches into tables whose size stays bounded when each row expands to `width` values."""
    block_size = min(MAX_BLOCK_ROWS, MAX_BLOCK_CELLS // max(width, 1) + 1)
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while len(buffer) >= block_size:
            yield buffer.slice(0, block_size)
            buffer = buffer.slice(block_size)
    if buffer is not None and len(buffer):
        yield buffer


def to_float_array(column: ArrowColumn, missing: float = np.nan) -> np.ndarray:
    """Convert a numeric column to float64, replacing null, NaN and infinity with `missing`."""
    values = pc.cast(column, pa.float64(), safe=False).to_numpy(zero_copy_only=False)
    return np.where(np.isfinite(values), values, missing)


def encode_levels(
    column: ArrowColumn, levels: Sequence[str], unknown: int, null: int
) -> np.ndarray:
    """Encode each string as its index in `levels`, using `unknown` for unseen values and `null` for nulls."""
    matches = pc.index_in(column, value_set=pa.array([*levels, None], column.type))
    indices = matches.fill_null(len(levels) + 1).to_numpy(zero_copy_only=False)
    return np.append(np.arange(len(levels)), [null, unknown])[indices]


def sum_by_code(codes: np.ndarray, matrix: np.ndarray, num_codes: int) -> np.ndarray:
    """Sum the matrix rows grouped by code, returning one row for each code below `num_codes`."""
    return np.column_stack(
        [np.bincount(codes, column, num_codes) for column in matrix.T]
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row, replacing NaN with null."""
    num_rows, width = matrix.shape
    offsets = np.arange(num_rows + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def to_matrix(column: ArrowColumn, width: int) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    return (
        pc.list_flatten(column)
        .to_numpy(zero_copy_only=False)
        .reshape(len(column), width)
    )
