"""Count unigram tokens without materializing them.

An Aho-Corasick automaton finds all vocabulary matches. A Viterbi pass then tracks only the best score and its
token count at each position, so no backpointers or token id lists are needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dwellfit.functions.sql import ident
from dwellfit.llm.lattice import Lattice
from dwellfit.llm.merge_rules import MergeRules
from dwellfit.llm.piece_model import SentencePieceModel
from dwellfit.llm.ragged import row_sums
from dwellfit.llm.texts import (
    SEPARATOR,
    WordCache,
    to_code_points,
    joined,
    select_keyed_texts,
    map_texts,
)

# The smallest code points that need two, three and four bytes in UTF-8.
_WIDTH_THRESHOLDS = (0x80, 0x800, 0x10000)


def count_tokens(
    documents: DataFrame,
    model: SentencePieceModel,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's key and `n_tokens`, the token count of its text excluding BOS and EOS tokens.

    Follows the tokenizer's rules: ties go to the longer last piece, and an unknown character counts as one token
    per byte or, without byte fallback, one token per run of unknown characters. Scores are summed in double
    precision, as in the `tokenizers` library. Counts are also exact for BPE models, which use merge rules instead
    of scores. Null or empty text counts as 0. Rows are counted independently, even with null or duplicate keys.
    """
    counter = _TokenCounter(model, MergeRules.of(model))
    schema = f"{ident(key_col)} bigint, n_tokens bigint"
    return map_texts(
        select_keyed_texts(documents, key_col, text_col), counter.count_block, schema
    )


@dataclass(frozen=True)
class _TokenCounter:
    model: SentencePieceModel
    rules: MergeRules | None

    def count_block(self, keys: pa.Array, strings: pa.Array) -> tuple:
        words, offsets = self.model.words(strings)
        return keys, row_sums(self._memo(words).to_numpy(), offsets)

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._count_words, pa.int64(), portion_bytes=2**18)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece, piece_id in (
            self.rules.reachable if self.rules else self.model.pieces
        ).items():
            if len(piece) > 1:
                automaton.add_word(piece, piece_id)
        automaton.make_automaton()
        return automaton

    def _count_words(self, words: pa.Array) -> pa.Array:
        model, text = self.model, joined(words)
        matches = self._automaton.iter(text) if len(self._automaton) else ()
        last_char_indices, piece_ids = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        code_points = to_code_points(text)
        lattice = Lattice(
            model,
            code_points,
            last_char_indices + 1 - model.lengths[piece_ids],
            piece_ids,
        )

        counts = np.zeros(lattice.size + 1, np.int64)
        ends_unknown = np.zeros(lattice.size + 1, bool)
        for ends, starts, best_ids in lattice.relax(self.rules):
            is_unknown = best_ids == model.unknown_id
            if model.byte_fallback:
                increments = 1 + is_unknown * np.searchsorted(
                    _WIDTH_THRESHOLDS, code_points[ends - 1], side="right"
                )
            else:
                increments = ~(is_unknown & ends_unknown[starts])
            counts[ends], ends_unknown[ends] = counts[starts] + increments, is_unknown

        is_separator = code_points[lattice.segment_ends - 1] == ord(SEPARATOR)
        cumulative_counts = np.cumsum(counts[lattice.segment_ends] * ~is_separator)
        return pa.array(np.diff(cumulative_counts[is_separator], prepend=0))
