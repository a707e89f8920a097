"""SentencePiece encoding and decoding.

The uncached words in each block are concatenated and indexed with a suffix array. Every vocabulary piece is looked
up in the index, the matches are sorted by position to form a lattice, and the edges are relaxed in that order. A
unigram model keeps the edge with the best total score at each position; a BPE model keeps the only edge that its
merge rules allow. In both cases the ids match those of the reference tokenizer.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from dwellfit.functions.sql import ident
from dwellfit.llm.lattice import Lattice
from dwellfit.llm.merge_rules import MergeRules
from dwellfit.llm.piece_model import SPACE_SYMBOL, SentencePieceModel, PieceType
from dwellfit.llm.ragged import counts_to_offsets, concat_ranges
from dwellfit.llm.suffix_array import SuffixArray
from dwellfit.llm.texts import (
    WordCache,
    from_utf8_buffers,
    to_code_points,
    joined_code_points,
    select_keyed_texts,
    map_texts,
    to_utf8_buffers,
)
from dwellfit.runtime import ship_package

# `surrogateescape` decodes each invalid byte to one of these surrogates. Map them to U+FFFD to match SentencePiece.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


def encode(
    documents: DataFrame,
    model: SentencePieceModel,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each row and return its key, token `ids` (without BOS or EOS) and `round_trips`.

    `round_trips` is true if decoding the ids reproduces the text. It is false if normalization changes the text or
    the text contains U+2581, the model's space symbol. Null and empty texts both encode to an empty list.
    Rows are encoded independently, even if their key is null or duplicated.
    """
    encoder = _Encoder(model, MergeRules.of(model))
    schema = f"{ident(key)} bigint, ids array<int>, round_trips boolean"
    return map_texts(
        select_keyed_texts(documents, key, text),
        partial(_encode_block, encoder, _Decoder(model)),
        schema,
    )


def decode(
    df: DataFrame, model: SentencePieceModel, ids: str = "ids", text: str = "text"
) -> DataFrame:
    """Decode the `ids` column into a `text` column, replacing any existing column of that name.

    A null list decodes to null. Control ids produce no output, null or out-of-vocabulary ids decode as the unknown
    piece, and each invalid UTF-8 byte becomes U+FFFD.
    """
    ship_package(df.sparkSession)
    decoder = df.sparkSession.sparkContext.broadcast(_Decoder(model))

    @arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return decoder.value.decode(id_lists).cast(pa.string())

    return df.withColumn(text, decode_udf(col(ident(ids))))


def _encode_block(
    encoder: _Encoder, decoder: _Decoder, keys: pa.Array, strings: pa.Array
) -> tuple:
    ids = encoder.encode(strings)
    return keys, ids, pc.equal(decoder.decode(ids), strings)


@dataclass(frozen=True)
class _Encoder:
    model: SentencePieceModel
    rules: MergeRules | None

    def encode(self, strings: pa.Array) -> pa.Array:
        words, word_offsets = self.model.words(strings)
        ids = self._memo(words)
        return pa.LargeListArray.from_arrays(
            ids.offsets.to_numpy()[word_offsets], ids.values
        )

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(
            self._encode_words, pa.large_list(pa.int32()), portion_bytes=2**17
        )

    @cached_property
    def _patterns(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the multi-character pieces, and their concatenated code points."""
        vocab = self.rules.reachable if self.rules else self.model.pieces
        pieces = sorted(piece for piece in vocab if len(piece) > 1)
        return np.array([vocab[piece] for piece in pieces], np.int64), to_code_points(
            "".join(pieces)
        )

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        piece_to_id = {
            piece.piece: piece_id
            for piece_id, piece in enumerate(self.model.proto.pieces)
            if piece.type == PieceType.BYTE
        }
        return np.array([piece_to_id[f"<0x{byte:02X}>"] for byte in range(256)])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        model = self.model
        code_points = joined_code_points(words)
        pattern_ids, pattern_code_points = self._patterns
        suffix_array = SuffixArray(code_points, model.lengths.max())
        starts, pattern_idx = suffix_array.occurrences(
            pattern_code_points, model.lengths[pattern_ids]
        )
        lattice = Lattice(model, code_points, starts, pattern_ids[pattern_idx])
        last_piece_ids = np.zeros(lattice.size + 1, np.int64)
        for ends, _, piece_ids in lattice.relax(self.rules):
            last_piece_ids[ends] = piece_ids

        on_path = np.zeros(lattice.size + 1, bool)
        frontier = lattice.segment_ends
        while len(frontier):
            on_path[frontier] = True
            frontier = lattice.sources(frontier, last_piece_ids[frontier])
            frontier = frontier[frontier > 0]
        return self._spell_out(last_piece_ids[on_path], code_points[on_path[1:]])

    def _spell_out(
        self, piece_ids: np.ndarray, last_code_points: np.ndarray
    ) -> pa.Array:
        """Split the path into ids per word, dropping separators. Unknown characters use byte fallback or are merged."""
        is_separator = piece_ids == self.model.gap_id
        is_unknown = piece_ids == self.model.unknown_id
        repeats = 1 - is_separator
        if self.model.byte_fallback:
            unknown_chars = pa.array(
                map(chr, last_code_points[is_unknown].tolist()), pa.large_string()
            )
            data, byte_offsets = to_utf8_buffers(unknown_chars)
            repeats[is_unknown] = np.diff(byte_offsets)
            ids = np.repeat(piece_ids, repeats)
            ids[ids == self.model.unknown_id] = self._byte_ids[data]
        else:
            repeats[1:] -= is_unknown[1:] & is_unknown[:-1]
            ids = np.repeat(piece_ids, repeats)
        return pa.LargeListArray.from_arrays(
            np.append(0, np.cumsum(repeats)[is_separator]), ids.astype(np.int32)
        )


@dataclass(frozen=True)
class _Decoder:
    model: SentencePieceModel

    def decode(self, id_lists: pa.Array) -> pa.Array:
        vocab_size = self.model.gap_id
        counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self.model.unknown_id)
        ids[self._opening(ids, counts)] += vocab_size
        data, offsets = to_utf8_buffers(self._surfaces.take(ids))
        decoded_bytes = pc.if_else(
            id_lists.is_valid(),
            from_utf8_buffers(
                data, offsets[counts_to_offsets(counts)], pa.large_binary()
            ),
            None,
        )
        try:
            return decoded_bytes.cast(pa.large_string())
        except pa.ArrowInvalid:
            texts = [
                raw
                and raw.decode(errors="surrogateescape").translate(
                    _INVALID_BYTE_REPLACEMENTS
                )
                for raw in decoded_bytes.to_pylist()
            ]
            return pa.array(texts, pa.large_string())

    @cached_property
    def _surfaces(self) -> pa.Array:
        """The surface form of every id as bytes, followed by the variants used at the start of a text."""
        proto = self.model.proto
        strip_leading_space = (
            proto.normalizer_spec.add_dummy_prefix
            or proto.normalizer_spec.remove_extra_whitespaces
        )

        def get_surface(piece: PieceType, prefix: str) -> bytes:
            if piece.type == PieceType.BYTE:
                return bytes.fromhex(piece.piece[3:5])
            special_surfaces = {
                PieceType.CONTROL: "",
                PieceType.UNKNOWN: proto.trainer_spec.unk_surface,
            }
            return special_surfaces.get(
                piece.type, piece.piece.removeprefix(prefix).replace(SPACE_SYMBOL, " ")
            ).encode()

        surfaces = [
            get_surface(piece, prefix)
            for prefix in ("", SPACE_SYMBOL * strip_leading_space)
            for piece in proto.pieces
        ]
        return pa.array(surfaces, pa.large_binary())

    @cached_property
    def _silent(self) -> np.ndarray:
        """Mask of the ids skipped when finding the start of a text: control pieces and trimmed whitespace."""
        trims_whitespace = self.model.proto.normalizer_spec.remove_extra_whitespaces
        pieces = self.model.proto.pieces
        return np.array(
            [
                piece.type == PieceType.CONTROL
                or (trims_whitespace and piece.piece == SPACE_SYMBOL)
                for piece in pieces
            ]
        )

    def _opening(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the positions of each text's leading ids, up to and including the first one that is not skipped."""
        offsets = counts_to_offsets(counts)
        skipped_positions = np.flatnonzero(self._silent[ids])
        text_idx = np.searchsorted(offsets, skipped_positions, side="right") - 1
        is_leading = skipped_positions - offsets[text_idx] == concat_ranges(
            0, np.bincount(text_idx)
        )
        return concat_ranges(
            offsets[:-1],
            np.minimum(
                np.bincount(text_idx[is_leading], minlength=len(counts)) + 1, counts
            ),
        )
