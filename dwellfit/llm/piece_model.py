"""SentencePiece model wrapper with lookup tables built lazily on the executors."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from dwellfit.llm.texts import SEPARATOR, split_strings

SPACE_SYMBOL = "\u2581"

# SentencePiece scores an out-of-vocabulary character as the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10.0

PieceType = ModelProto.SentencePiece


@dataclass(frozen=True)
class SentencePieceModel:
    """A unigram or BPE model. The vocabulary is extended with `gap_id`, which represents the word separator."""

    serialized: bytes

    def __post_init__(self) -> None:
        proto = ModelProto.FromString(self.serialized)
        if proto.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
            raise ValueError("only unigram and BPE models are supported")
        if any(
            piece.type in (PieceType.USER_DEFINED, PieceType.UNUSED)
            for piece in proto.pieces
        ):
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )

    @classmethod
    def load(cls, path: str | Path) -> SentencePieceModel:
        """Load a `.model` file. The file only needs to exist on the driver."""
        return cls(Path(path).read_bytes())

    def as_unigram(self) -> SentencePieceModel:
        """Return a unigram model with the same vocabulary.

        BPE scores are only ranks, so they are replaced with Zipfian scores, `-log(id + 1)`. These are rounded to
        multiples of 1/16 so that their sums are identical in single and double precision.
        """
        if self.is_unigram:
            return self
        proto = ModelProto.FromString(self.serialized)
        proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
        for piece_id in self.pieces.values():
            proto.pieces[piece_id].score = -round(16 * math.log(piece_id + 1)) / 16
        return SentencePieceModel(proto.SerializeToString())

    def __reduce__(self) -> tuple:
        return SentencePieceModel, (self.serialized,)

    @cached_property
    def proto(self) -> ModelProto:
        """The parsed model protobuf."""
        return ModelProto.FromString(self.serialized)

    @property
    def is_unigram(self) -> bool:
        """Whether this is a unigram model, which selects the segmentation with the highest total score."""
        return self.proto.trainer_spec.model_type == TrainerSpec.UNIGRAM

    @property
    def byte_fallback(self) -> bool:
        """Whether unknown characters are encoded as bytes. Otherwise, consecutive ones become one unknown piece."""
        return self.proto.trainer_spec.byte_fallback

    @property
    def unknown_id(self) -> int:
        """The id used for out-of-vocabulary characters."""
        return self._processor.unk_id()

    @property
    def gap_id(self) -> int:
        """The id of the word separator."""
        return len(self.proto.pieces)

    @cached_property
    def pieces(self) -> dict[str, int]:
        """Piece-to-id mapping for normal pieces, the only ones that can match text."""
        return {
            piece.piece: piece_id
            for piece_id, piece in enumerate(self.proto.pieces)
            if piece.type == PieceType.NORMAL
        }

    @cached_property
    def lengths(self) -> np.ndarray:
        """Piece lengths in characters, indexed by id."""
        lengths = np.ones(self.gap_id + 1, np.int64)
        lengths[list(self.pieces.values())] = list(map(len, self.pieces))
        return lengths

    @cached_property
    def scores(self) -> np.ndarray:
        """Piece scores, indexed by id."""
        scores = np.array([*(piece.score for piece in self.proto.pieces), 0.0])
        scores[self.unknown_id] = (
            scores[list(self.pieces.values())].min() - UNKNOWN_PENALTY
        )
        return scores

    def character_ids(self, code_points: np.ndarray) -> np.ndarray:
        """Return the single-character piece id for each code point."""
        return self._character_table[code_points]

    def words(self, strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Apply the model's normalization and split texts into words at boundaries that no piece can cross."""
        normalized = pa.array(
            map(self._processor.normalize, strings.to_pylist()), pa.large_string()
        )
        return split_strings(normalized, self._word_starts)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.serialized)

    @cached_property
    def _character_table(self) -> np.ndarray:
        table = np.full(0x110000, self.unknown_id, np.int32)
        for piece, piece_id in {**self.pieces, SEPARATOR: self.gap_id}.items():
            if len(piece) == 1:
                table[ord(piece)] = piece_id
        return table

    @cached_property
    def _spaces_only_lead(self) -> bool:
        return SPACE_SYMBOL in self.pieces and not any(
            SPACE_SYMBOL in piece.lstrip(SPACE_SYMBOL) for piece in self.pieces
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the first space in each run of spaces, or all False if any piece has a non-leading space."""
        is_word_start = np.zeros(len(data), bool)
        if self._spaces_only_lead:
            first, second, third = SPACE_SYMBOL.encode()
            is_word_start[:-2] = (
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_word_start[3:] &= ~is_word_start[:-3]
        return is_word_start
