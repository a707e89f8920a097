"""Word-level language identification with a linear-chain conditional random field (CRF).

Each document has a single language label, so code-switched training data is synthesized by splicing runs of words.
The CRF learns an emission weight per word feature and language, and a transition weight per language pair. At
inference, forward-backward computes per-word language marginals, which are aggregated by a letter-weighted vote.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dwellfit.functions.arrays import sum_by_code
from dwellfit.functions.draws import DEFAULT_SEED
from dwellfit.functions.sql import ident
from dwellfit.llm.chains import forward_backward
from dwellfit.llm.ragged import (
    counts_to_offsets,
    owners,
    chunk_by_size,
    concat_ranges,
    row_sums,
    find_run_starts,
)
from dwellfit.llm.samples import sample_per_class
from dwellfit.llm.texts import (
    BLOCK_BYTES,
    WordCache,
    split_strings,
    filter_by_text,
    select_keyed_texts,
    map_texts,
)
from dwellfit.llm.word_features import (
    FEATURE_BITS,
    Lexicon,
    TrigramCoverageModel,
    NormalizedWords,
    extract_word_features,
)

UNDETERMINED = "und"

# Up to 200 characters, plus up to 40 more to finish the last word.
_PASSAGE_PATTERN = r"(?s).{1,200}\S{0,40}"

# Clip each word's log-potentials (natural log) to this distance below their maximum to prevent underflow.
_MAX_LOG_POTENTIAL_GAP = 60.0

# Smoothing pseudocount, in letters, for the familiarity ratio, so one unusual word cannot get a short text rejected.
_MAX_LETTERS_PER_WORD = 10


@dataclass(frozen=True)
class LanguageModel:
    """A fitted CRF. `weights` and `transitions` are in log space; `shares` holds the class prior of each language."""

    languages: tuple[str, ...]
    shares: np.ndarray
    alphabet: np.ndarray
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray
    orthography: TrigramCoverageModel

    def identify(
        self, documents: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return each row's key, `lang_pred`, `score`, `certainty` and `spans`, predicted from the text alone.

        `lang_pred` is the language with the largest expected fraction of the text's letters, with ties broken
        alphabetically, and `score` is that fraction. `spans` are runs of words with the same most likely language,
        given as a zero-based `start` and a `length` in code points, plus `lang`. `certainty` is the expected fraction
        of letters that the spans label correctly, counting letters outside the learned `alphabet` as incorrect. A text
        that mixes known languages therefore has a low score but high certainty. Texts that are null or contain no
        letters get `und`, zero score and certainty, and no spans, as do all texts if there were no training labels.
        """
        spans_type = "array<struct<start: bigint, length: bigint, lang: string>>"
        schema = f"{ident(key)} bigint, lang_pred string, score double, certainty double, spans {spans_type}"
        return map_texts(
            select_keyed_texts(documents, key, text),
            self._identify_block,
            schema,
            self._block_bytes,
        )

    def keep(
        self,
        documents: DataFrame,
        min_certainty: float,
        languages: Collection[str] | None = None,
        text: str = "text",
        min_familiarity: float = 0.0,
    ) -> DataFrame:
        """Filter to rows that meet both thresholds and whose `lang_pred` is in `languages` (any language by default).

        Certainty only compares the trained languages with each other, so it stays high for any text in their script.
        Familiarity detects such out-of-distribution text: it is the fraction of letters that end a known trigram,
        divided by the coverage floor measured on held-out documents in the text's languages. Clean text scores about
        1 or higher.
        """
        language_mask = [
            languages is None or name in languages for name in self.languages
        ]
        predicate = partial(
            self._accepts, min_certainty, min_familiarity, language_mask
        )
        return filter_by_text(documents, text, predicate, self._block_bytes)

    @property
    def _block_bytes(self) -> int:
        return 2 * BLOCK_BYTES // max(len(self.languages), 2)

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(
            self._describe,
            pa.list_(pa.float32(), len(self.languages) + 3),
            portion_bytes=2**17,
        )

    def _describe(self, words: pa.Array) -> pa.Array:
        """Return each word's language potentials, then its trigram-covered, total and in-alphabet letter counts."""
        normalized = NormalizedWords.of(words)
        potentials = _compute_potentials(
            self.weights, *extract_word_features(normalized, self.lexicon), len(words)
        )
        in_alphabet_counts = row_sums(
            np.isin(normalized.letters, self.alphabet),
            counts_to_offsets(normalized.lengths),
        )
        covered_counts = self.orthography.covered_letters(normalized)
        rows = np.column_stack(
            [potentials, covered_counts, normalized.lengths, in_alphabet_counts]
        ).astype(np.float32)
        return pa.FixedSizeListArray.from_arrays(rows.ravel(), rows.shape[1])

    def _label(self, texts: pa.Array) -> _WordPredictions:
        words, word_offsets = _words(texts)
        word_stats = (
            self._memo(words)
            .values.to_numpy()
            .reshape(len(words), len(self.languages) + 3)
        )
        is_trained = self.languages != (UNDETERMINED,)
        alpha_indices = np.flatnonzero(word_stats[:, -2] * is_trained)
        offsets = np.searchsorted(alpha_indices, word_offsets)
        word_stats = word_stats.take(alpha_indices, axis=0)
        marginals, _ = forward_backward(
            word_stats[:, :-3], np.diff(offsets), self.shares, np.exp(self.transitions)
        )
        return _WordPredictions(
            words,
            word_offsets,
            alpha_indices,
            offsets,
            *word_stats[:, -3:].T,
            marginals,
        )

    def _identify_block(self, keys: pa.Array, texts: pa.Array) -> tuple:
        predictions = self._label(texts)
        language_names = pa.array([*self.languages, UNDETERMINED])
        language_ids, scores, certainties = predictions.vote()
        return (
            keys,
            language_names.take(language_ids),
            scores,
            certainties,
            predictions.spans(language_names),
        )

    def _accepts(
        self,
        min_certainty: float,
        min_familiarity: float,
        language_mask: list[bool],
        texts: pa.Array,
    ) -> np.ndarray:
        predictions = self._label(texts)
        language_ids, _, certainties = predictions.vote()
        is_familiar = (
            predictions.familiarity(self.orthography.floors) >= min_familiarity
        )
        return (
            np.append(language_mask, False)[language_ids]
            & (certainties >= min_certainty)
            & is_familiar
        )


@dataclass(frozen=True)
class _WordPredictions:
    """Word-level predictions for a batch of texts.

    `spelt` indexes the `words` that contain letters. The letter counts and the language marginals (`chances`) cover
    only those words.
    """

    words: pa.Array
    word_bounds: np.ndarray
    spelt: np.ndarray
    spelt_bounds: np.ndarray
    covered_letters: np.ndarray
    letters: np.ndarray
    familiar_letters: np.ndarray
    chances: np.ndarray

    def vote(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's top language index (one past the last if undetermined), score and certainty."""
        letter_counts = np.maximum(
            row_sums(self.letters.astype(np.float64), self.spelt_bounds), 1
        )
        scores = (
            row_sums(self.chances * self.letters[:, None], self.spelt_bounds)
            / letter_counts[:, None]
        ).round(9)
        expected_correct = row_sums(
            reduce(np.maximum, self.chances.T) * self.familiar_letters,
            self.spelt_bounds,
        )
        language_ids = np.where(
            scores.any(axis=1), scores.argmax(axis=1), scores.shape[1]
        )
        return (
            language_ids,
            scores.max(axis=1),
            (expected_correct / letter_counts).round(9),
        )

    def familiarity(self, coverage_floors: np.ndarray) -> np.ndarray:
        """Return each text's smoothed ratio of trigram-covered letters to the count expected from the floors."""
        covered = row_sums(self.covered_letters.astype(np.float64), self.spelt_bounds)
        expected = row_sums(
            self.chances @ coverage_floors * self.letters, self.spelt_bounds
        )
        return (
            (covered + _MAX_LETTERS_PER_WORD) / (expected + _MAX_LETTERS_PER_WORD)
        ).round(9)

    def spans(self, language_names: pa.Array) -> pa.Array:
        """Return each text's spans of consecutive words with the same most likely language."""
        text_ids = owners(np.diff(self.spelt_bounds))
        labels = self.chances.argmax(axis=1)
        run_starts = find_run_starts(text_ids * len(language_names) + labels)
        first = self.spelt[run_starts]
        last = self.spelt[np.append(run_starts, len(labels))[1:] - 1]
        char_offsets = counts_to_offsets(pc.utf8_length(self.words).to_numpy())
        starts = (
            char_offsets[first + 1]
            - pc.utf8_length(
                pc.ascii_ltrim_whitespace(self.words.take(first))
            ).to_numpy()
        )
        fields = (
            starts - char_offsets[self.word_bounds[text_ids[run_starts]]],
            char_offsets[last + 1] - starts,
            language_names.take(labels[run_starts]),
        )
        spans = pa.StructArray.from_arrays(fields, names=["start", "length", "lang"])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(run_starts, self.spelt_bounds), spans
        )


@dataclass(frozen=True)
class LanguageLearner:
    """Fits the CRF to a bounded sample, maximizing the conditional likelihood with stochastic gradient updates.

    Samples up to `documents_per_language` random documents per language, then up to `passages_per_document` random
    passages of at most 240 characters from anywhere in each document.
    """

    documents_per_language: int = 1500
    passages_per_document: int = 2
    epochs: int = 2
    words_per_step: int = 4096
    mean_run_words: float = 6.0
    learning_rate: float = 0.15
    seed: int = DEFAULT_SEED

    def fit(
        self,
        documents: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        label: str = "lang",
    ) -> LanguageModel:
        """Fit a model on the rows with a non-null key and label."""
        labels = documents.selectExpr(
            f"BIGINT({ident(key)}) AS key", f"STRING({ident(label)}) AS label"
        )
        sample, class_counts = sample_per_class(
            select_keyed_texts(documents, key, text),
            labels,
            self.documents_per_language,
        )
        hashed_expr = f"transform(regexp_extract_all(text, r'{_PASSAGE_PATTERN}', 0), part -> struct(xxhash64(key, part), part))"
        passage_expr = f"explode(slice(sort_array({hashed_expr}).part, 1, {self.passages_per_document})) AS passage"
        passages = sample.selectExpr("key", "label", passage_expr).toArrow()
        passages = passages.sort_by([("label", "ascending"), ("passage", "ascending")])

        class_counts = class_counts or {UNDETERMINED: 1}
        words, offsets = _words(
            passages["passage"].cast(pa.large_string()).combine_chunks()
        )
        language_ids = pc.index_in(
            passages["label"], pa.array(list(class_counts), passages["label"].type)
        ).to_numpy()
        priors = np.array(list(class_counts.values())) / sum(class_counts.values())
        _, doc_indices = np.unique(passages["key"].to_numpy(), return_inverse=True)
        doc_indices, language_ids = (
            np.repeat(values, np.diff(offsets))
            for values in (doc_indices, language_ids)
        )
        coverage_model = TrigramCoverageModel.learn(
            words, doc_indices, language_ids, len(class_counts)
        )
        return LanguageModel(
            tuple(class_counts),
            priors,
            *self._learn(words, language_ids, len(class_counts)),
            coverage_model,
        )

    def _learn(self, words: pa.Array, labels: np.ndarray, num_languages: int) -> tuple:
        """Train the CRF and return the alphabet, lexicon, feature weights and transition weights."""
        encoded = words.dictionary_encode()
        normalized = NormalizedWords.of(encoded.dictionary)
        words = encoded.indices.to_numpy()
        has_letters = normalized.lengths[words] > 0
        words, labels = words[has_letters], labels[has_letters]
        lexicon = Lexicon.learn(normalized.identities()[words], labels, num_languages)
        feature_word_ids, features = extract_word_features(normalized, lexicon)
        features = features[np.argsort(feature_word_ids, kind="stable")]
        feature_counts = np.bincount(feature_word_ids)
        feature_offsets = counts_to_offsets(feature_counts)

        weights = _Adagrad(2**FEATURE_BITS, num_languages)
        transitions = _Adagrad(num_languages, num_languages)
        rng = np.random.default_rng(self.seed)
        for batch_indices, lengths in (
            batch for _ in range(self.epochs) for batch in self._spliced(labels, rng)
        ):
            word_ids = words[batch_indices]
            targets = labels[batch_indices]
            positions = owners(feature_counts[word_ids])
            active_features = features[
                concat_ranges(feature_offsets[word_ids], feature_counts[word_ids])
            ]
            potentials = _compute_potentials(
                weights.values, positions, active_features, len(word_ids)
            )
            marginals, transition_counts = forward_backward(
                potentials, lengths, np.ones(num_languages), np.exp(transitions.values)
            )

            marginals[np.arange(len(word_ids)), targets] -= 1
            unique_features, inverse = np.unique(active_features, return_inverse=True)
            weights.descend(
                unique_features,
                sum_by_code(inverse, marginals[positions], len(unique_features)),
                self.learning_rate,
            )
            successor_indices = np.flatnonzero(concat_ranges(0, lengths))
            np.subtract.at(
                transition_counts,
                (targets[successor_indices - 1], targets[successor_indices]),
                1,
            )
            transitions.descend(slice(None), transition_counts, 2 * self.learning_rate)
        return (
            np.unique(normalized.letters),
            lexicon,
            weights.values.astype(np.float32),
            transitions.values,
        )

    def _spliced(
        self, labels: np.ndarray, rng: np.random.Generator
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Build one epoch of code-switched mini-batches, each as word indices and sequence lengths.

        Every word appears once. Single-language runs are shuffled and spliced into sequences of about two runs each.
        """
        split_points = np.flatnonzero(rng.random(len(labels)) * self.mean_run_words < 1)
        starts = np.union1d(find_run_starts(labels), split_points)
        order = rng.permutation(len(starts))
        starts, sizes = starts[order], np.diff(starts, append=len(labels))[order]
        sequence_ids = np.cumsum(rng.random(len(starts)) < 0.5)
        return [
            (
                concat_ranges(starts[batch], sizes[batch]),
                np.add.reduceat(sizes[batch], find_run_starts(sequence_ids[batch])),
            )
            for batch in chunk_by_size(sizes, self.words_per_step)
        ]


class _Adagrad:
    """A weight matrix optimized with AdaGrad's per-weight adaptive learning rates (Duchi et al., 2011)."""

    def __init__(self, rows: int, columns: int):
        self.values = np.zeros((rows, columns))
        self._squares = np.ones((rows, columns))

    def descend(
        self, rows: np.ndarray | slice, gradient: np.ndarray, learning_rate: float
    ) -> None:
        self._squares[rows] += gradient**2
        self.values[rows] -= learning_rate * gradient / np.sqrt(self._squares[rows])


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each ASCII whitespace character, returning the words and per-text offsets."""
    return split_strings(
        texts, lambda data: (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    )


def _compute_potentials(
    weights: np.ndarray, word_indices: np.ndarray, features: np.ndarray, num_words: int
) -> np.ndarray:
    scores = sum_by_code(word_indices, weights.take(features, axis=0), num_words)
    return np.exp(
        np.maximum(scores - scores.max(axis=1, keepdims=True), -_MAX_LOG_POTENTIAL_GAP)
    )
