"""Text quality classification using k-nearest neighbours in a latent semantic analysis (LSA) space.

Each text is represented as a bag of terms: words, word shapes, and the repeat distances of words and bigrams.
The latent space comes from a truncated SVD of the labelled sample (Deerwester et al., 1990).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dwellfit.functions.arrays import to_list_array, to_matrix
from dwellfit.functions.draws import DEFAULT_SEED
from dwellfit.functions.sql import ident
from dwellfit.llm.ragged import owners
from dwellfit.llm.samples import sample_per_class
from dwellfit.llm.texts import (
    WordSpans,
    filter_by_text,
    select_keyed_texts,
    map_texts,
    mix64,
)

# Number of terms per family: hashed words, word shapes, last bytes, word repeat distances and bigram repeat distances.
TERM_FAMILY_SIZES = (1024, 256, 256, 32, 32)
NUM_TERMS = sum(TERM_FAMILY_SIZES)

# Batch size for comparing texts against all training vectors.
TEXTS_PER_MATMUL = 256
BLOCK_BYTES = 2**20

# Byte classes for word shapes: 0 = lowercase or non-ASCII, 1 = uppercase, 2 = digit, 3 = other.
_BYTE_CLASS = np.array(
    [
        (
            0
            if n > 127 or chr(n).islower()
            else 1 if chr(n).isupper() else 2 if chr(n).isdigit() else 3
        )
        for n in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class QualityModel:
    """A k-NN classifier holding the LSA projection and the L2-normalized training vectors (`voters`).

    `weights` holds the number of labelled documents that each training vector represents.
    """

    projection: np.ndarray
    voters: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    neighbours: int
    sharpness: float

    def score(
        self, documents: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return each row's key, `score` in [0, 1] and `predicted` (1 if score >= 0.5), based on the text alone.

        The score is the mean label of the nearest neighbours, weighted by cosine similarity and including all ties
        for k-th place. A text with no similar training vector, such as a null or empty one, gets the prior
        probability of label 1, or 0.5 if there was no training data.
        """
        schema = f"{ident(key)} bigint, score double"
        scored_df = map_texts(
            select_keyed_texts(documents, key, text),
            self._score_block,
            schema,
            BLOCK_BYTES,
        )
        return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def keep(
        self, documents: DataFrame, min_score: float = 0.5, text: str = "text"
    ) -> DataFrame:
        """Return the rows whose score is at least `min_score`."""
        return filter_by_text(
            documents, text, partial(self._accepts, min_score), BLOCK_BYTES
        )

    def _score_block(self, keys: pa.Array, strings: pa.Array) -> tuple:
        return keys, self._scores(strings)

    def _accepts(self, min_score: float, strings: pa.Array) -> np.ndarray:
        return self._scores(strings) >= min_score

    def _scores(self, strings: pa.Array) -> np.ndarray:
        batches = (
            strings[start : start + TEXTS_PER_MATMUL]
            for start in range(0, len(strings), TEXTS_PER_MATMUL)
        )
        return np.concatenate(
            [
                self._vote(_l2_normalize(compute_term_vectors(batch) @ self.projection))
                for batch in batches
            ]
        )

    def _vote(self, vectors: np.ndarray) -> np.ndarray:
        if not len(self.voters):
            return np.full(len(vectors), 0.5)
        similarities = vectors @ self.voters.T
        kth = max(len(self.voters) - self.neighbours, 0)
        # The tolerance lets identical training vectors tie despite floating-point error in their dot products.
        threshold = np.maximum(
            np.partition(similarities, kth, axis=1)[:, kth] - 1e-12, 1e-9
        )
        text_idx, neighbour_idx = np.nonzero(similarities >= threshold[:, None])
        votes = (
            similarities[text_idx, neighbour_idx] ** self.sharpness
            * self.weights[neighbour_idx]
        )
        total_votes = np.bincount(text_idx, votes, len(vectors))
        positive_votes = np.bincount(
            text_idx, votes * self.labels[neighbour_idx], len(vectors)
        )
        prior = np.full(len(vectors), np.average(self.labels, weights=self.weights))
        return np.divide(
            positive_votes, total_votes, out=prior, where=total_votes > 0
        ).round(9)


@dataclass(frozen=True)
class QualityLearner:
    """Fits a `QualityModel` on a random sample of up to `documents_per_label` documents per label.

    That limit and `dimensions` determine the size of the broadcast model: about 3 MB by default. Votes are weighted by
    cosine similarity raised to `sharpness`, so that distant neighbours do not outvote a text type with few examples.
    """

    documents_per_label: int = 2000
    dimensions: int = 64
    neighbours: int = 7
    sharpness: float = 8.0

    def fit(
        self,
        documents: DataFrame,
        labels: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        label: str = "quality",
    ) -> QualityModel:
        """Fit on the documents labelled 0 or 1 in `labels`, joined on `key`. Other labels are ignored."""
        targets = labels.where(f"{ident(label)} IN (0, 1)")
        targets = targets.selectExpr(
            f"BIGINT({ident(key)}) AS key", f"INT({ident(label)}) AS label"
        )
        sample_df, class_sizes = sample_per_class(
            select_keyed_texts(documents, key, text), targets, self.documents_per_label
        )
        # Use the label as the key, since the document key is not needed for training.
        examples = select_keyed_texts(sample_df, "label", "text")
        table = map_texts(
            examples, _vectorize_block, "label bigint, terms array<float>", BLOCK_BYTES
        ).toArrow()
        terms, targets = to_matrix(table["terms"], NUM_TERMS), table["label"].to_numpy()
        order = sorted(
            range(len(table)), key=lambda row: (targets[row], terms[row].tobytes())
        )
        terms, targets = terms[order], targets[order]

        idf = np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0))) + 1
        projection = idf[:, None] * _randomized_svd(
            _l2_normalize(terms * idf), self.dimensions
        )
        class_weights = np.array(
            [class_sizes.get(0, 0), class_sizes.get(1, 0)]
        ) / np.maximum(np.bincount(targets, minlength=2), 1)
        examples = _l2_normalize(terms @ projection)
        return QualityModel(
            projection,
            examples,
            targets,
            class_weights[targets],
            self.neighbours,
            self.sharpness,
        )


def compute_term_vectors(strings: pa.Array) -> np.ndarray:
    """Return a vector of sqrt(term count / word count) per `large_string`, which weights all term families equally."""
    words = WordSpans.of(strings)
    word_counts = np.diff(words.bounds)
    hashes = words.hashes()
    text_idx = owners(word_counts)
    lengths = words.ends - words.starts
    first = words.data[words.starts]
    middle = words.data[words.starts + lengths // 2]
    last = words.data[words.ends - 1]
    shapes = (
        _BYTE_CLASS[first] * 64
        + _BYTE_CLASS[middle] * 16
        + _BYTE_CLASS[last] * 4
        + np.minimum(lengths // 4, 3)
    )

    salted_hashes = mix64(hashes + text_idx.view(np.uint64))
    prev_hashes = np.where(np.diff(text_idx, prepend=-1) == 0, np.roll(hashes, 1), 0)
    buckets = (hashes % np.uint64(TERM_FAMILY_SIZES[0])).view(np.int64)
    endings = np.where(_BYTE_CLASS[last] == 3, last, _BYTE_CLASS[last] + ord("0"))
    families = (
        buckets,
        shapes,
        endings,
        _bucket_repeat_distances(salted_hashes),
        _bucket_repeat_distances(mix64(salted_hashes + prev_hashes)),
    )
    term_counts = [
        np.bincount(text_idx * size + terms, minlength=len(word_counts) * size).reshape(
            len(word_counts), size
        )
        for terms, size in zip(families, TERM_FAMILY_SIZES, strict=True)
    ]
    return np.sqrt(np.hstack(term_counts) / np.maximum(word_counts, 1)[:, None]).astype(
        np.float32
    )


def _vectorize_block(keys: pa.Array, strings: pa.Array) -> tuple:
    return keys, to_list_array(compute_term_vectors(strings))


def _bucket_repeat_distances(hashes: np.ndarray) -> np.ndarray:
    """Return the bit length of the distance to each value's previous occurrence, or 0 for a first occurrence."""
    index_bits = np.uint64(max(len(hashes).bit_length(), 20))
    sorted_keys = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    values = sorted_keys >> index_bits
    positions = (sorted_keys - (values << index_bits)).view(np.int64)
    repeat_idx = np.flatnonzero(values[1:] == values[:-1])
    buckets = np.zeros(len(hashes), np.int64)
    buckets[positions[repeat_idx + 1]] = np.frexp(
        positions[repeat_idx + 1] - positions[repeat_idx]
    )[1]
    return buckets


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-30)


def _randomized_svd(matrix: np.ndarray, num_components: int) -> np.ndarray:
    """Return the top right singular vectors as columns, using randomized subspace iteration (Halko et al., 2011)."""
    basis = np.random.default_rng(DEFAULT_SEED).standard_normal(
        (matrix.shape[1], num_components + 8)
    )
    for _ in range(4):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    projected = matrix @ basis
    return (
        basis
        @ np.linalg.eigh(projected.T @ projected).eigenvectors[
            :, : -num_components - 1 : -1
        ]
    )
