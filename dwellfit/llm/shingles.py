"""Compute the distinct word shingles of each text as 64-bit hashes."""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from dwellfit.llm.ragged import counts_to_offsets, owners, concat_ranges
from dwellfit.llm.texts import WordSpans, map_texts, mix64


def build_shingle_sets(texts: DataFrame, width: int, share: float = 1.0) -> DataFrame:
    """Return the shingle set's `size`, 128-bit `digest` and `shingles` for each row from `select_keyed_texts`.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `width` words has one shingle,
    and a text with no words has none. If `share` is below 1, `shingles` contains only those whose hash falls in
    that fraction of the hash space, so sampling is consistent across texts.
    """
    schema = "key bigint, size bigint, digest binary, shingles array<bigint>"
    return map_texts(
        texts, partial(_shingle_block, width, share), schema, block_bytes=2**20
    )


def _shingle_block(
    width: int, share: float, keys: pa.Array, strings: pa.Array
) -> tuple:
    words = WordSpans.of(pc.ascii_lower(strings))
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that one with fewer than `width` words still produces a full shingle.
    padded = np.zeros(len(words.starts) + width * len(strings), np.uint64)
    padded[np.arange(len(words.starts)) + width * owners(word_counts)] = words.hashes()
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        window_hashes = mix64(
            window_hashes + padded[shift : shift + len(window_hashes)]
        )

    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles, offsets = window_hashes[
        concat_ranges(
            words.bounds[:-1] + width * np.arange(len(strings)), shingle_counts
        )
    ], counts_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    shingles, offsets = shingles[is_first[:-1]], counts_to_offsets(is_first)[offsets]

    digests = [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(offsets.tolist())
    ]
    is_sampled = shingles <= np.uint64(max(int(share * 2**64) - 1, 0))
    shingle_lists = pa.LargeListArray.from_arrays(
        counts_to_offsets(is_sampled)[offsets], shingles[is_sampled].view(np.int64)
    )
    return keys, np.diff(offsets), pa.array(digests, pa.binary()), shingle_lists
