"""Helpers for processing a text column in size-limited blocks on the executors and splitting blocks into words."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dwellfit.functions.sql import ident
from dwellfit.llm.memory import configure_arrow_batch_size, release_unused
from dwellfit.llm.ragged import (
    counts_to_offsets,
    owners,
    chunk_by_size,
    concat_ranges,
    row_sums,
)
from dwellfit.runtime import ship_package, spread

BLOCK_BYTES = 4 * 2**20
MEMO_BYTES = 12 * 2**20

# Terminates each word in `joined_code_points`. It is a lone surrogate, so it never occurs in valid text.
SEPARATOR = "\ud800"

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

TextBlockFn = Callable[[pa.Array, pa.LargeStringArray], Sequence[pa.Array | np.ndarray]]


def select_keyed_texts(frame: DataFrame, key: str, text: str) -> DataFrame:
    """Select the integer key and the text as `key` and `text`. Null text becomes empty, and invalid UTF-8 U+FFFD."""
    return frame.select(
        col(ident(key)).cast("bigint").alias("key"), _sanitize_text(text).alias("text")
    )


def map_texts(
    texts: DataFrame, block_fn: TextBlockFn, schema: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Apply `block_fn(keys, strings)`, which returns the columns of `schema`, to blocks of `select_keyed_texts` rows.

    `block_fn` must be small enough to broadcast. Anything it caches persists for as long as a worker keeps using it.
    """
    ship_package(texts.sparkSession)
    configure_arrow_batch_size(texts.sparkSession)
    broadcast_fn = texts.sparkSession.sparkContext.broadcast(block_fn)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, strings in _iter_text_blocks(batch["text"], block_bytes):
                columns = broadcast_fn.value(batch["key"].take(row_idx), strings)
                yield pa.record_batch(list(columns), names=arrow_schema.names).cast(
                    arrow_schema
                )

    return spread(texts, "key").mapInArrow(process_batches, schema)


def filter_by_text(
    frame: DataFrame,
    text: str,
    predicate: Callable[[pa.LargeStringArray], np.ndarray],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows whose text satisfies `predicate`, which must be small enough to broadcast.

    Only the text column is sent to Python, and no key or join is needed.
    """
    ship_package(frame.sparkSession)
    configure_arrow_batch_size(frame.sparkSession)
    broadcast_predicate = frame.sparkSession.sparkContext.broadcast(predicate)

    @arrow_udf("boolean")
    def predicate_udf(texts: pa.Array) -> pa.Array:
        mask = np.zeros(len(texts), bool)
        for row_idx, strings in _iter_text_blocks(texts, block_bytes):
            mask[row_idx] = broadcast_predicate.value(strings)
        return pa.array(mask)

    # Mark the UDF nondeterministic so Spark does not push this expensive filter below the repartition of a small table.
    return spread(frame, ident(text)).where(
        predicate_udf.asNondeterministic()(_sanitize_text(text))
    )


def to_utf8_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a `large_string` array, and the string offsets into it."""
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """Wrap existing buffers in a `large_string` or `large_binary` array. Inverse of `to_utf8_buffers`."""
    return pa.Array.from_buffers(
        kind, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def split_strings(
    strings: pa.Array, boundary_fn: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Split strings before each byte flagged by `boundary_fn`. Return the parts and each string's offsets into them."""
    data, offsets = to_utf8_buffers(strings)
    is_boundary = np.append(boundary_fn(data), True)
    is_boundary[offsets] = True
    part_offsets = np.flatnonzero(is_boundary)
    return from_utf8_buffers(data, part_offsets, pa.large_string()), np.searchsorted(
        part_offsets, offsets
    )


def joined(words: pa.Array) -> str:
    """Concatenate the words into one string, appending `SEPARATOR` to each."""
    code_points = joined_code_points(words)
    return code_points.view(f"<U{len(code_points)}").item() if len(code_points) else ""


def joined_code_points(words: pa.Array) -> np.ndarray:
    """Return the code points of `joined(words)` without creating a Python string per word."""
    words = words.cast(pa.large_string())
    code_points = to_code_points(str(to_utf8_buffers(words)[0], "utf-8"))
    return np.insert(
        code_points,
        counts_to_offsets(pc.utf8_length(words).to_numpy())[1:],
        ord(SEPARATOR),
    )


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


class WordCache:
    """Computes a value once per distinct word and keeps a size-limited cache of the results across blocks."""

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        kind: pa.DataType,
        portion_bytes: int = 2**19,
    ):
        self._compute = compute
        self._portion_bytes = portion_bytes
        self._words = pa.array([], pa.large_string())
        self._values = pa.array([], kind)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing those that are not cached."""
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_words = encoded.dictionary[num_cached:]
        chunks = chunk_by_size(
            pc.binary_length(new_words).to_numpy(), self._portion_bytes
        )
        values = pa.concat_arrays(
            [self._values, *(self._compute(new_words[chunk]) for chunk in chunks)]
        )
        # Retain the earliest entries, since the words seen first tend to be the most frequent.
        num_retained = (
            len(values)
            * MEMO_BYTES
            // max(MEMO_BYTES, encoded.dictionary.nbytes + values.nbytes)
        )
        self._words, self._values = (
            encoded.dictionary[:num_retained],
            values[:num_retained],
        )
        return values.take(encoded.indices[num_cached:])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom permutation of the unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunk(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        remaining = end - start
        return mix64(
            mix64(uint64_view[start] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64)
        )

    hashes = hash_chunk(starts, ends)
    long_spans = np.flatnonzero(ends - starts > 8)
    extra_chunks = (ends[long_spans] - starts[long_spans] - 1) // 8
    span_idx = long_spans[owners(extra_chunks)]
    hashes[long_spans] += row_sums(
        hash_chunk(
            starts[span_idx] + 8 * concat_ranges(1, extra_chunks), ends[span_idx]
        ),
        counts_to_offsets(extra_chunks),
    )
    return hashes


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of words delimited by ASCII whitespace. Text `i` has the words in `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> WordSpans:
        """Find the word spans in a `large_string` array."""
        empty, space = pa.array(["", " "], strings.type)
        data, text_offsets = to_utf8_buffers(
            pc.binary_join_element_wise(strings, empty, space)
        )
        is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        starts, ends = (
            np.flatnonzero(np.diff(is_whitespace, prepend=True)).reshape(-1, 2).T.copy()
        )
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)


def _sanitize_text(text: str) -> Column:
    return coalesce(make_valid_utf8(col(ident(text)).cast("string")), lit(""))


def _iter_text_blocks(
    texts: pa.Array, block_bytes: int
) -> Iterator[tuple[np.ndarray, pa.LargeStringArray]]:
    """Yield (row indices, texts) blocks of whole texts, grouped by length to keep vectorized processing efficient."""
    sizes = pc.binary_length(texts).to_numpy()
    order = np.argsort(sizes, kind="stable")
    for chunk in chunk_by_size(sizes[order], block_bytes):
        yield order[chunk], texts.take(order[chunk]).cast(pa.large_string())
        release_unused()
