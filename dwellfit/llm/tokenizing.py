"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from dwellfit.functions.sql import ident
from dwellfit.llm.memory import release_unused
from dwellfit.llm.ragged import counts_to_offsets, owners, concat_ranges
from dwellfit.llm.texts import (
    WordCache,
    from_utf8_buffers,
    split_strings,
    select_keyed_texts,
    map_texts,
    to_utf8_buffers,
)

WORDS_PER_CALL = 256
BLOCK_BYTES = 2**20

# Lookup table of the bytes that can start a whitespace character in UTF-8.
_MAYBE_WHITESPACE_BYTE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


@dataclass(frozen=True)
class TokenEncoder:
    """Wrapper for a `tokenizers` tokenizer, stored as its JSON definition so that it can be broadcast."""

    definition: str

    @classmethod
    def load(cls, path: str | Path) -> TokenEncoder:
        """Load a tokenizer file. The file only needs to exist on the driver."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def encode(self, strings: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text, without adding special tokens."""
        if not self._splits_at_spaces:
            ids = pa.array(
                map(self._ids, strings.to_pylist()), pa.large_list(pa.uint32())
            )
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words, offsets = split_strings(
            strings, lambda data: _word_starts(data) | _mark_word_ends(data)
        )
        ids = self._memo(words)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[offsets]

    @cached_property
    def _splits_at_spaces(self) -> bool:
        """Whether tokens never cross a word boundary, as in byte-level BPE."""
        config = json.loads(self.definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        return (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                config["model"].get(affix)
                for affix in ("continuing_subword_prefix", "end_of_word_suffix")
            )
            and not any(
                set(token["content"]) & set(" ,.") for token in config["added_tokens"]
            )
            and not any(
                token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
            )
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        release_unused()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token's text, indexed by token id."""
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode_words, pa.large_list(pa.uint32()))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, then use byte offsets to split the token ids back into words."""
        data, offsets = to_utf8_buffers(words)
        is_batch_start = np.append(
            ~_word_starts(data)[offsets[:-1]] | (np.diff(offsets) == 1), True
        )
        is_batch_start[::WORDS_PER_CALL] = True
        batch_texts = from_utf8_buffers(
            data, offsets[is_batch_start], pa.large_string()
        ).to_pylist()
        ids = np.fromiter(chain.from_iterable(map(self._ids, batch_texts)), np.uint32)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets), ids
        )


def tokenize_into_pieces(
    documents: DataFrame,
    encoder: TokenEncoder,
    capacity: int,
    end_id: int,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append `end_id` and split the result into pieces of `capacity` tokens.

    Only the first piece of a document may be shorter. Returns the key, `piece` (zero-based), `start` (token offset
    within the document), `length`, and `token_ids` as little-endian unsigned 32-bit integers. Null or empty text
    yields a single piece containing only `end_id`. Rows are split independently, even with null or duplicate keys.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    schema = f"{ident(key_col)} bigint, piece int, start bigint, length bigint, token_ids binary"
    tokenize_fn = partial(_tokenize_block, encoder, capacity, end_id)
    return map_texts(
        select_keyed_texts(documents, key_col, text_col),
        tokenize_fn,
        schema,
        BLOCK_BYTES,
    )


def _tokenize_block(
    encoder: TokenEncoder, capacity: int, end_id: int, keys: pa.Array, strings: pa.Array
) -> tuple:
    ids, offsets = encoder.encode(strings)
    ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = owners(piece_counts)
    piece_idx = concat_ranges(0, piece_counts)
    end = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    start = np.maximum(end - capacity, 0)
    token_ids = from_utf8_buffers(
        ids, 4 * counts_to_offsets(end - start), pa.large_binary()
    )
    return keys.take(doc_idx), piece_idx, start, end - start, token_ids


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces followed by a byte that cannot start a whitespace character."""
    mask = np.zeros(len(data), bool)
    space_indices = np.flatnonzero(data[:-1] == 0x20)
    mask[space_indices] = ~_MAYBE_WHITESPACE_BYTE[data[space_indices + 1]]
    return mask


def _mark_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the commas and periods that follow a lowercase ASCII letter."""
    mask = (data == ord(",")) | (data == ord("."))
    mask[1:] &= (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    return mask
