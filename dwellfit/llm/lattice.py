"""Lattice of piece matches over a run of words, ordered so that all words can be segmented in one vectorized pass."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from dwellfit.llm.merge_rules import MergeRules
from dwellfit.llm.piece_model import SentencePieceModel
from dwellfit.llm.ragged import find_run_starts

_PIECE_BITS, _LENGTH_BITS = 22, 10


class Lattice:
    """Segmentation lattice over positions 0 to n of a text. A new segment starts at each position no edge spans.

    Segments are independent, so step `d` processes the `d`-th position of every segment at once.
    """

    def __init__(
        self,
        model: SentencePieceModel,
        code_points: np.ndarray,
        starts: np.ndarray,
        piece_ids: np.ndarray,
    ):
        """Build the lattice from multi-character piece matches, adding one edge for each single character."""
        size = len(code_points)
        char_ids = model.character_ids(code_points)
        ends = starts + model.lengths[piece_ids]
        span_counts = np.cumsum(
            np.bincount(starts + 1, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )
        if not model.byte_fallback:
            # Consecutive unknown characters may be fused into one token, so keep them in the same segment.
            span_counts[1:-1] += (char_ids[:-1] == model.unknown_id) & (
                char_ids[1:] == model.unknown_id
            )
        self.size = size
        self._model = model
        self._inside = span_counts > 0
        self.segment_ends = np.flatnonzero(span_counts == 0)[1:]

        positions = np.arange(size)
        depths = positions - np.maximum.accumulate(
            np.where(self._inside[:-1], 0, positions)
        )
        visit_keys = np.sort(depths << 32 | positions + 1)
        self._ends = visit_keys & 2**32 - 1
        self._steps = [*find_run_starts(visit_keys >> 32).tolist(), size]
        visit_rank = np.empty(size + 1, np.int64)
        visit_rank[self._ends] = positions

        # Pack each edge into one integer sort key: visit rank of its end position, then descending length.
        piece_keys = (2**_LENGTH_BITS - 1 - model.lengths) << _PIECE_BITS | np.arange(
            len(model.lengths)
        )
        edges = (
            np.concatenate([visit_rank[1:], visit_rank[ends]])
            << _LENGTH_BITS + _PIECE_BITS
        )
        edges |= piece_keys[np.concatenate([char_ids, piece_ids])]
        edges.sort()
        self._pieces = edges & 2**_PIECE_BITS - 1
        self._firsts = np.append(
            find_run_starts(edges >> _LENGTH_BITS + _PIECE_BITS), len(edges)
        )

    def sources(self, ends: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        """Return the start position of each edge, or 0 if the edge starts a segment."""
        starts = ends - self._model.lengths[piece_ids]
        return starts * self._inside[starts]

    def relax(
        self, rules: MergeRules | None
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the positions finalized at each step, with the source and piece ID of their best incoming edges.

        The best edge has the highest cumulative score (Viterbi), with ties going to the longest, as in the tokenizers.
        With BPE merge rules, it is the only edge whose piece can follow the piece selected at its source.
        """
        state = np.zeros(self.size + 1, np.int64 if rules else np.float64)
        for start, stop in pairwise(self._steps):
            ends = self._ends[start:stop]
            bounds = self._firsts[start : stop + 1]
            offsets = bounds[:-1] - bounds[0]
            counts = bounds[1:] - bounds[:-1]
            piece_ids = self._pieces[bounds[0] : bounds[-1]]
            sources = self.sources(ends.repeat(counts), piece_ids)
            if rules:
                scores = rules.can_follow(state[sources], piece_ids) | (sources == 0)
            else:
                scores = state[sources] + self._model.scores[piece_ids]
            max_indices = np.flatnonzero(
                scores == np.maximum.reduceat(scores, offsets).repeat(counts)
            )
            best = max_indices[max_indices.searchsorted(offsets)]
            state[ends] = (piece_ids if rules else scores)[best]
            yield ends, sources[best], piece_ids[best]
