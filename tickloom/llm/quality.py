"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., Ad Click Prediction: a View from the Trenches. L1 regularisation keeps most
weights at zero, and a text's score is the dot product of its sparse feature vector with the weights.
"""

from dataclasses import dataclass
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tickloom.llm.arrays import (
    HASH_MULTIPLIER,
    sizes_to_offsets,
    hash_to_buckets,
    from_binary,
    sizes_to_row_indices,
)
from tickloom.llm.classifiers import SampleLimits, sample_labelled_texts, sigmoid
from tickloom.llm.words import SLICE_BYTES, Words, distinct, split_batches


def _build_char_class_bits() -> np.ndarray:
    """Map each byte to a character class bit: lowercase, uppercase, digit, one per punctuation mark, or other."""
    bits = np.ones(256, np.uint64)
    for bit_index, chars in enumerate(
        [ascii_lowercase, ascii_uppercase, digits, *punctuation], start=1
    ):
        bits[list(chars.encode())] = 1 << bit_index
    return bits


_CHAR_CLASS_BITS = _build_char_class_bits()
_REPEAT_BIT = np.uint64(1 << 40)


@dataclass(frozen=True)
class HashedNgrams:
    """Word n-grams of length 1 to `longest`, hashed into `2**bits` buckets.

    Each n-gram is counted twice: by its words and by their shapes. A word shape encodes the character classes in
    a word and whether it repeats the previous word, so it generalises to words not seen in training.
    """

    longest: int = 2
    bits: int = 20

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse unit vectors as (rows, buckets, values), sorted by row. Values are sqrt(relative frequency)."""
        words = Words.split(texts)
        vocabulary, codes = distinct(words.flat)
        word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        ).take(codes)
        data, sizes = from_binary(vocabulary)
        shapes = np.bitwise_or.reduceat(
            _CHAR_CLASS_BITS.take(data), sizes_to_offsets(sizes)[:-1]
        ).take(codes)
        row_indices = sizes_to_row_indices(words.sizes)
        shapes[1:][
            (codes[1:] == codes[:-1]) & (row_indices[1:] == row_indices[:-1])
        ] |= _REPEAT_BIT

        feature_keys = []
        for tokens in (hashes, shapes):
            ngrams = tokens
            for offset in range(self.longest):
                rows = row_indices[offset:]
                feature_keys.append(
                    (rows << self.bits | hash_to_buckets(ngrams, self.bits))[
                        rows == row_indices[: len(rows)]
                    ]
                )
                ngrams = ngrams[:-1] * HASH_MULTIPLIER + tokens[offset + 1 :]
        feature_keys, counts = np.unique(
            np.concatenate(feature_keys), return_counts=True
        )
        rows = feature_keys >> self.bits
        return (
            rows,
            feature_keys & (2**self.bits - 1),
            np.sqrt(counts / np.bincount(rows, counts).take(rows)),
        )


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL-Proximal hyperparameters. The learning rate is `alpha / (beta + sqrt(sum of squared gradients))`."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.001
    epochs: int = 4

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the regularised weights from the accumulated adjusted gradients `z` and squared gradients `n`."""
        thresholded_z = z - z.clip(-self.l1, self.l1)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def fit(
        self,
        examples: list[tuple[np.ndarray, np.ndarray]],
        targets: np.ndarray,
        num_features: int,
    ) -> np.ndarray:
        """Fit weights with one update per example. Each example is a pair of unique feature indices and values."""
        z = np.zeros(num_features)
        n = np.zeros(num_features)
        for _ in range(self.epochs):
            for (indices, values), target in zip(examples, targets):
                z_old, n_old = z.take(indices), n.take(indices)
                weights = self.weights(z_old, n_old)
                gradient = (sigmoid((weights * values).sum()) - target) * values
                n_new = n_old + gradient * gradient
                z[indices] = (
                    z_old
                    + gradient
                    - (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha * weights
                )
                n[indices] = n_new
        return self.weights(z, n)


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per feature bucket and an intercept."""

    features: HashedNgrams
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        targets: np.ndarray,
        features: HashedNgrams,
        optimiser: FtrlSettings,
    ) -> "QualityModel":
        """Fit the model on in-memory texts, in the order given."""
        intercept_index = 2**features.bits
        examples = []
        for batch in split_batches([texts], SLICE_BYTES):
            rows, buckets, values = features.of(batch)
            for start, stop in pairwise(
                np.searchsorted(rows, np.arange(len(batch) + 1))
            ):
                indices = np.append(buckets[start:stop], intercept_index).astype(
                    np.int32
                )
                examples.append(
                    (indices, np.append(values[start:stop], 1).astype(np.float32))
                )
        weights = optimiser.fit(examples, targets, intercept_index + 1)
        return cls(
            features,
            weights[:intercept_index].astype(np.float32),
            weights[intercept_index],
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability that each text is high quality."""
        dots = [
            self._dot_products(batch) for batch in split_batches([texts], SLICE_BYTES)
        ]
        return sigmoid(np.concatenate([np.empty(0), *dots]) + self.intercept)

    def _dot_products(self, texts: pa.Array) -> np.ndarray:
        rows, buckets, values = self.features.of(texts)
        return np.bincount(rows, self.weights.take(buckets) * values, len(texts))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    features: HashedNgrams = HashedNgrams(),
    optimiser: FtrlSettings = FtrlSettings(),
    bound: SampleLimits = SampleLimits(),
) -> QualityModel:
    """Fit a quality model on a sample, limited by `bound`, of the documents that `labels` marks 1 (good) or 0.

    Apply the model with `classify` or `filter_by_prediction`. Scores depend only on `text`, which is never
    truncated. Null or empty text has no features and is scored by the intercept alone. Training ignores null labels
    and ids and deduplicates rows. With no training data every score is 0.5, so no document is rejected.
    """
    return QualityModel.fit(
        *sample_labelled_texts(docs, labels, label, bound), features, optimiser
    )
