"""Rules for determining which pieces can be adjacent in the output of a BPE model.

A piece sequence is the BPE encoding of its text if and only if each adjacent pair is the encoding of its own text
(Berglund and van der Merwe, 2023). Of all pieces that end at a given lattice position, exactly one can therefore
follow the piece selected at its start position.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np

from dwellfit.llm.piece_model import SentencePieceModel
from dwellfit.llm.texts import mix64

_CACHE_BITS = 20


class MergeRules:
    """Merge history of each BPE piece: the score of every merge, and the first and last symbols before it."""

    def __init__(self, model: SentencePieceModel):
        vocab, self._size = model.pieces, model.gap_id + 1
        if any(character not in vocab for piece in vocab for character in piece):
            raise ValueError("every character of a BPE piece must be a piece itself")
        scores = {
            piece: model.proto.pieces[piece_id].score
            for piece, piece_id in vocab.items()
        }
        shape = self._size, model.lengths.max()
        self._next_score = np.full(shape, -np.inf, np.float32)
        self._first = np.zeros(shape, np.int32)
        self._last = np.zeros(shape, np.int32)
        self._first[:, 0] = self._last[:, 0] = np.arange(self._size)
        self.reachable: dict[str, int] = {}
        merges = {self._size**2: -np.inf}
        for piece, piece_id in vocab.items():
            for step, (symbols, score) in enumerate(_iter_merge_steps(piece, scores)):
                self._first[piece_id, step], self._last[piece_id, step] = (
                    vocab[symbols[0]],
                    vocab[symbols[-1]],
                )
                self._next_score[piece_id, step] = score
                if len(symbols) == 2:
                    merges[vocab[symbols[0]] * self._size + vocab[symbols[1]]] = score
                elif len(symbols) == 1:
                    self.reachable[piece] = piece_id
        self._merge_pairs, self._merge_scores = map(
            np.array, zip(*sorted(merges.items()))
        )
        self._verdicts: np.ndarray | None = None

    @classmethod
    def of(cls, model: SentencePieceModel) -> MergeRules | None:
        """Build the merge rules for a BPE model, or return None for a unigram model."""
        return None if model.is_unigram else cls(model)

    def can_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of pieces is the encoding of its own text, caching results in a hash table."""
        if self._verdicts is None:
            self._verdicts = np.full(2**_CACHE_BITS, -1)
        pair_keys = left * self._size + right
        slots = (mix64(pair_keys.view(np.uint64)) >> np.uint64(64 - _CACHE_BITS)).view(
            np.int64
        )
        entries = self._verdicts[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            new_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            entries[misses] = (
                new_keys << 1 | self._stay_apart(*np.divmod(new_keys, self._size))
            )[inverse]
            self._verdicts[slots[misses]] = entries[misses]
        return entries & 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay each pair's merges (highest score, then leftmost) and return whether none crosses the boundary."""
        is_separate = np.ones(len(left), bool)
        indices = np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(indices):
            boundary_key = (
                self._last[left, left_step].astype(np.int64) * self._size
                + self._first[right, right_step]
            )
            merge_idx = np.searchsorted(self._merge_pairs, boundary_key)
            cross_score = np.where(
                self._merge_pairs[merge_idx] == boundary_key,
                self._merge_scores[merge_idx],
                -np.inf,
            )
            left_score = self._next_score[left, left_step]
            right_score = self._next_score[right, right_step]
            is_merged = (cross_score > left_score) & (cross_score >= right_score)
            is_separate[indices[is_merged]] = False
            is_active = ~is_merged & (np.maximum(left_score, right_score) > -np.inf)
            state = (
                indices,
                left,
                right,
                left_step + (left_score >= right_score),
                right_step + (left_score < right_score),
            )
            indices, left, right, left_step, right_step = (
                values[is_active] for values in state
            )
        return is_separate


def _iter_merge_steps(
    text: str, scores: Mapping[str, float]
) -> Iterator[tuple[list[str], float]]:
    """Yield the symbols before each merge with that merge's score, then the final symbols with a score of -inf."""
    symbols = list(text)
    while True:
        pair_scores = [
            scores.get(left + right, -np.inf)
            for left, right in zip(symbols, symbols[1:])
        ]
        best_score = max(pair_scores, default=-np.inf)
        yield symbols, best_score
        if best_score == -np.inf:
            return
        index = pair_scores.index(best_score)
        symbols = [
            *symbols[:index],
            symbols[index] + symbols[index + 1],
            *symbols[index + 2 :],
        ]
