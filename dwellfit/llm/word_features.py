"""Word features for language identification: affixes, character n-grams and lexicon entries."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dwellfit.llm.ragged import counts_to_offsets, owners, concat_ranges
from dwellfit.llm.texts import SEPARATOR, hash_spans, joined_code_points, mix64

FEATURE_BITS = 18
MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 4

# Minimum occurrences for a word to enter the lexicon, so that an entry does not just leak one occurrence's label.
LEXICON_MIN_COUNT = 3
PURITY_LEVELS = 4

# Fraction of a language's training documents allowed to fall below its trigram coverage floor.
COVERAGE_FLOOR_QUANTILE = 0.01

_CODE_POINT_BITS = 21

_NGRAM, _PREFIX, _SUFFIX, _LEXICON = np.arange(1, 5, dtype=np.uint64) << np.uint64(40)


@dataclass(frozen=True)
class NormalizedWords:
    """Lowercased words with all non-letter characters removed."""

    letters: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> NormalizedWords:
        """Normalize `words`. A word with no letters gets length 0."""
        code_points = joined_code_points(pc.utf8_lower(words))
        is_letter = np.strings.isalpha(code_points.view("<U1"))
        end_offsets = counts_to_offsets(is_letter)[
            np.flatnonzero(code_points == ord(SEPARATOR))
        ]
        return cls(code_points[is_letter], np.diff(end_offsets, prepend=0))

    def identities(self) -> np.ndarray:
        """Return a 64-bit hash of each normalized word."""
        byte_offsets = self.letters.itemsize * counts_to_offsets(self.lengths)
        return hash_spans(
            self.letters.view(np.uint8), byte_offsets[:-1], byte_offsets[1:]
        )

    def trigrams(self) -> np.ndarray:
        """Pack each letter and up to two preceding letters of the same word into one integer."""
        letters = self.letters.astype(np.int64)
        positions = concat_ranges(0, self.lengths)
        return sum(
            (np.roll(letters, lag) * (positions >= lag)) << (_CODE_POINT_BITS * lag)
            for lag in range(3)
        )


@dataclass(frozen=True)
class TrigramCoverageModel:
    """The trigrams seen in training, with a per-language floor on the fraction of a text's letters they cover.

    Floors are calibrated by leave-one-out over documents. They are therefore low for languages with few examples
    or a large character set, where even clean text contains many unseen trigrams.
    """

    trigrams: np.ndarray
    floors: np.ndarray

    @classmethod
    def learn(
        cls,
        words: pa.Array,
        doc_indices: np.ndarray,
        labels: np.ndarray,
        num_languages: int,
    ) -> TrigramCoverageModel:
        """Fit the model from word occurrences and the document index and language label of each."""
        seen_trigrams = []
        floors = np.zeros(num_languages)
        for language in range(num_languages):
            word_indices = np.flatnonzero(labels == language)
            normalized = NormalizedWords.of(words.take(word_indices))
            vocab, trigram_idx = np.unique(normalized.trigrams(), return_inverse=True)
            seen_trigrams.append(vocab)
            if len(vocab):
                doc_idx = np.repeat(doc_indices[word_indices], normalized.lengths)
                doc_freq = np.bincount(
                    np.unique(doc_idx * len(vocab) + trigram_idx) % len(vocab)
                )
                letter_counts = np.bincount(doc_idx)
                covered_counts = np.bincount(doc_idx, doc_freq[trigram_idx] > 1)
                coverage = (
                    covered_counts[letter_counts > 0] / letter_counts[letter_counts > 0]
                )
                floors[language] = np.quantile(
                    coverage, COVERAGE_FLOOR_QUANTILE, method="lower"
                )
        return cls(np.unique(np.concatenate(seen_trigrams)), floors)

    def covered_letters(self, normalized: NormalizedWords) -> np.ndarray:
        """Count the letters in each word that end a trigram seen in training."""
        trigrams = normalized.trigrams()
        is_seen = (
            np.append(self.trigrams, -1)[np.searchsorted(self.trigrams, trigrams)]
            == trigrams
        )
        return np.diff(
            counts_to_offsets(is_seen)[counts_to_offsets(normalized.lengths)]
        )


@dataclass(frozen=True)
class Lexicon:
    """Lookup table of frequent words. Each entry encodes a word's most common language and its purity level."""

    identities: np.ndarray
    entries: np.ndarray

    @classmethod
    def learn(
        cls, word_hashes: np.ndarray, labels: np.ndarray, num_languages: int
    ) -> Lexicon:
        """Build the lexicon from the hash and language label of each word occurrence."""
        vocab, word_idx = np.unique(word_hashes, return_inverse=True)
        counts = np.bincount(
            word_idx * num_languages + labels, minlength=len(vocab) * num_languages
        ).reshape(-1, num_languages)
        is_frequent = counts.sum(axis=1) >= LEXICON_MIN_COUNT
        purity = PURITY_LEVELS * counts.max(axis=1) // (counts.sum(axis=1) + 1)
        return cls(
            vocab[is_frequent],
            (1 + counts.argmax(axis=1) * PURITY_LEVELS + purity)[is_frequent],
        )

    def look_up(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the entry for each word, or 0 if the word is not in the lexicon."""
        indices = (
            pc.index_in(pa.array(word_hashes), pa.array(self.identities))
            .fill_null(-1)
            .to_numpy()
        )
        return np.append(self.entries, 0)[indices].astype(np.uint64)


def extract_word_features(
    normalized: NormalizedWords, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word indices and their features, hashed into `2**FEATURE_BITS` buckets."""
    lengths = normalized.lengths
    offsets = counts_to_offsets(normalized.lengths)
    word_hashes = normalized.identities()
    entries = lexicon.look_up(word_hashes)
    known_indices = np.flatnonzero(entries)
    features = [
        (np.arange(len(lengths)), entries + _LEXICON),
        (known_indices, word_hashes[known_indices]),
    ]

    word_idx = owners(lengths)
    starts = np.arange(len(word_idx))
    ngram_hashes = np.zeros(len(word_idx), np.uint64)
    for size in range(1, max(MAX_NGRAM_LENGTH, MAX_AFFIX_LENGTH) + 1):
        in_bounds = starts + size <= offsets[word_idx + 1]
        word_idx = word_idx[in_bounds]
        starts = starts[in_bounds]
        ngram_hashes = mix64(
            ngram_hashes[in_bounds] + normalized.letters[starts + size - 1]
        )
        if size <= MAX_NGRAM_LENGTH:
            features.append((word_idx, ngram_hashes + _NGRAM))
        if size <= MAX_AFFIX_LENGTH:
            for affix_type, is_affix in (_PREFIX, starts == offsets[word_idx]), (
                _SUFFIX,
                starts + size == offsets[word_idx + 1],
            ):
                features.append(
                    (word_idx[is_affix], ngram_hashes[is_affix] + affix_type)
                )
    word_indices, hashes = map(np.concatenate, zip(*features))
    return word_indices, (mix64(hashes) >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
