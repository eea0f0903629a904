"""Toxicity classification using a sentence-level SVM with a subsequence kernel and Nystrom landmarks.

The kernel between two sentences is the sum of the subsequence kernel over all their word pairs, which makes it
independent of word position and robust to inserted letters. The landmarks are single-word sentences, so a
sentence's margin is a sum over its words, and each distinct word is compared with the landmarks only once.

Labels apply to whole texts. All sentences in a clean text are clean, but only some in a toxic text are toxic, so
those containing its most indicative words are used as positive examples. Sentence margins are pooled into a text
score with weights learned from the same labels, so the labels decide whether one toxic word makes a long text toxic.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickloom.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    find_run_starts,
    to_binary,
)
from tickloom.llm.classifiers import (
    SampleLimits,
    TextClassifier,
    sample_labelled_texts,
    sigmoid,
)
from tickloom.llm.string_kernel import (
    LETTER_DTYPE,
    Landmarks,
    SentenceTokenizer,
    Sentences,
    SubsequenceKernel,
)
from tickloom.llm.words import WordCache, distinct

_STEM_LENGTHS = range(3, 10)
# A word in a toxic text is indicative if its score is at least this fraction of the text's highest word score.
_INDICATIVE_SHARE = 0.5
# Margins above this threshold count as evidence of toxicity. It is halfway from clean (-1) to the decision boundary.
_SUSPECT_MARGIN = -0.5
# Maps a margin of 1, the training target for toxic texts, to a score of 0.95.
_LOGITS_PER_MARGIN = 3.0


@dataclass(frozen=True)
class SvmSettings:
    """SVM training hyperparameters.

    Up to `landmarks` words are taken from toxic sentences, plus up to as many similar words from clean ones.
    Training runs `passes` fits, with hard negative mining in between: the `hard_sentences` clean sentences with
    the highest margins are added to the training set.
    """

    kernel: SubsequenceKernel = SubsequenceKernel()
    landmarks: int = 128
    cost: float = 1.0
    passes: int = 4
    hard_sentences: int = 1500
    seed: int = 0


@dataclass(frozen=True)
class SentenceSvm:
    """An SVM with one weight per landmark. The intercept is fixed at -1, so sentences unlike any landmark are clean."""

    landmarks: Landmarks
    weights: np.ndarray

    def word_terms(self, words: pa.Array) -> pa.Array:
        """Return each word's contribution to the margin of a sentence containing it."""
        return pa.array(self.landmarks.weighted_sums(words, self.weights))

    def margins(self, sentences: Sentences, word_terms: pa.Array) -> np.ndarray:
        """Return the decision value of each sentence; positive means toxic."""
        terms = word_terms.to_numpy().take(sentences.word)
        return np.bincount(sentences.sentence, terms, len(sentences.text)) - 1


class ToxicityModel:
    """A text-level classifier fitted on pooled features: maximum sentence margin, total evidence and length."""

    def __init__(
        self, svm: SentenceSvm, sentences: Sentences, is_toxic: np.ndarray, cost: float
    ):
        self.svm = svm
        pooled = _pool_margins(
            svm.margins(sentences, svm.word_terms(sentences.words)),
            sentences.text,
            len(is_toxic),
        )
        self._centre = pooled.mean(axis=0)
        weights = _fit_linear_svm(
            np.column_stack([pooled - self._centre, np.ones(len(is_toxic))]),
            is_toxic,
            0,
            cost,
        )
        self._normal = weights[:-1]
        self._intercept = weights[-1]
        self._reader = SentenceTokenizer()
        self._word_terms = WordCache(svm.word_terms)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a toxicity score from 0 to 1 for each text. Texts without letters score 0."""
        sentences = self._reader.read(texts)
        pooled = _pool_margins(
            self.svm.margins(sentences, self._word_terms(sentences.words)),
            sentences.text,
            len(texts),
        )
        max_margins, _, log_lengths = pooled.T
        # Cap the margin so that a text with no suspect sentence is never toxic, even at an out-of-distribution length.
        margins = np.minimum(
            (pooled - self._centre) @ self._normal + self._intercept,
            max_margins - _SUSPECT_MARGIN,
        )
        return sigmoid(_LOGITS_PER_MARGIN * margins) * (log_lengths > 0)


class _AlwaysCleanModel:
    """Fallback model used when the training data has no toxic sentences."""

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return np.zeros(len(texts))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    settings: SvmSettings = SvmSettings(),
    bound: SampleLimits = SampleLimits(documents=2000, text_bytes=6 * 2**20),
) -> TextClassifier:
    """Train on the `text` of a sample, limited by `bound`, of the documents labelled 1 (toxic) or 0 in `labels`.

    Documents may be single sentences. Apply the model with `classify` or `filter_by_prediction`. Scores depend
    only on the text, which is never truncated. Null texts and texts without letters score 0. Rows with a null
    label or id are ignored, and duplicate rows count once. Without toxic examples all scores are 0, so nothing
    is rejected.
    """
    texts, is_toxic = sample_labelled_texts(docs, labels, label, bound)
    sentences = SentenceTokenizer().read(texts)
    if not is_toxic[sentences.text].any():
        return _AlwaysCleanModel()
    return ToxicityModel(
        fit_sentence_svm(sentences, is_toxic, settings),
        sentences,
        is_toxic,
        settings.cost,
    )


def fit_sentence_svm(
    sentences: Sentences, is_toxic: np.ndarray, settings: SvmSettings
) -> SentenceSvm:
    """Train a sentence-level SVM from text-level labels. At least one sentence must belong to a toxic text."""
    rng = np.random.default_rng(settings.seed)
    indicative_pairs = _find_indicative_pairs(sentences, is_toxic)
    word_counts = np.bincount(
        sentences.word[indicative_pairs], minlength=len(sentences.words)
    )
    landmark_ids = _top_k_indices(
        word_counts, np.flatnonzero(word_counts), settings.landmarks
    )
    indicative_pairs = rng.permutation(indicative_pairs)[: 2 * settings.hard_sentences]
    positives = np.unique(sentences.sentence[indicative_pairs])
    augmented_words = _insert_random_letter(
        sentences.words.take(sentences.word[indicative_pairs]), rng
    )

    clean_sentences = np.flatnonzero(~is_toxic[sentences.text])
    clean_words = np.flatnonzero(
        np.bincount(sentences.word[~is_toxic[sentences.text[sentences.sentence]]])
    )
    negatives = np.sort(rng.permutation(clean_sentences)[: settings.hard_sentences])
    for remaining_passes in reversed(range(settings.passes)):
        landmarks = Landmarks(sentences.words.take(landmark_ids), settings.kernel)
        svm = _fit_examples(
            landmarks,
            sentences,
            is_toxic,
            np.union1d(positives, negatives),
            augmented_words,
            settings.cost,
        )
        if remaining_passes:
            terms = svm.word_terms(sentences.words)
            negatives = np.union1d(
                negatives,
                _top_k_indices(
                    svm.margins(sentences, terms),
                    clean_sentences,
                    settings.hard_sentences,
                ),
            )
            landmarks_per_pass = settings.landmarks // (settings.passes - 1)
            landmark_ids = np.union1d(
                landmark_ids,
                _top_k_indices(terms.to_numpy(), clean_words, landmarks_per_pass),
            )
    return svm


def _fit_examples(
    landmarks: Landmarks,
    sentences: Sentences,
    is_toxic: np.ndarray,
    sentence_ids: np.ndarray,
    augmented_words: pa.Array,
    cost: float,
) -> SentenceSvm:
    """Fit an SVM on the selected sentences, adding each augmented word as a single-word toxic sentence."""
    whitening = landmarks.whitening()
    features = (
        np.vstack(
            [
                _sentence_kernel(landmarks, sentences, sentence_ids),
                *landmarks.similarities(augmented_words),
            ]
        )
        @ whitening
    )
    labels = np.append(
        is_toxic[sentences.text[sentence_ids]], np.ones(len(augmented_words), bool)
    )
    return SentenceSvm(
        landmarks, whitening @ _fit_linear_svm(features, labels, -1, cost)
    )


def _pool_margins(
    margins: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> np.ndarray:
    """Pool sentence margins into per-text features: maximum margin, log total evidence and log sentence count.

    Margins are capped at 1. Otherwise, explicit insults would raise the threshold above what obfuscated ones score.
    """
    margins = np.minimum(margins, 1)
    max_margins = np.full(num_texts, -1.0)
    np.maximum.at(max_margins, text_ids, margins)
    evidence = np.bincount(text_ids, (margins - _SUSPECT_MARGIN).clip(0), num_texts)
    return np.column_stack(
        [
            max_margins,
            np.log1p(evidence),
            np.log1p(np.bincount(text_ids, minlength=num_texts)),
        ]
    )


def _top_k_indices(values: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    return candidates[np.argsort(-values[candidates], kind="stable")[:k]]


def _find_indicative_pairs(sentences: Sentences, is_toxic: np.ndarray) -> np.ndarray:
    """Return the indices of the (sentence, word) pairs that best explain each toxic label.

    A word's score is its document frequency in toxic texts relative to that expected from clean texts, or the
    same ratio for one of its stems if higher. Stems pool the counts of words whose individual forms are rare.
    """
    text_ids = sentences.text[sentences.sentence]
    text_word_keys = np.sort(text_ids.astype(np.int64) << 32 | sentences.word)
    text_word_keys = text_word_keys[find_run_starts(text_word_keys)]
    toxic_counts, clean_counts = (
        np.bincount(
            text_word_keys[is_toxic[text_word_keys >> 32] == label] & (2**32 - 1),
            minlength=len(sentences.words),
        )
        for label in (True, False)
    )
    expected = clean_counts * toxic_counts.sum() / max(1, clean_counts.sum())
    scores = toxic_counts / (expected + 1)

    for stem_length in _STEM_LENGTHS:
        _, stems = distinct(
            pc.binary_slice(sentences.words, 0, stem_length * LETTER_DTYPE.itemsize)
        )
        scores = np.maximum(
            scores,
            (np.bincount(stems, toxic_counts) / (np.bincount(stems, expected) + 1))[
                stems
            ],
        )

    pair_scores = scores[sentences.word]
    max_scores = np.zeros(len(is_toxic))
    np.maximum.at(max_scores, text_ids, pair_scores)
    return np.flatnonzero(
        is_toxic[text_ids] & (pair_scores >= _INDICATIVE_SHARE * max_scores[text_ids])
    )


def _insert_random_letter(words: pa.Array, rng: np.random.Generator) -> pa.Array:
    """Insert one random letter into each word, as data augmentation against obfuscated spellings."""
    letters, sizes = from_binary(words, LETTER_DTYPE)
    positions = sizes_to_offsets(sizes)[:-1] + rng.integers(1, np.maximum(sizes, 2))
    return to_binary(
        np.insert(letters, positions, rng.choice(letters, len(sizes))), sizes + 1
    )


def _sentence_kernel(
    landmarks: Landmarks, sentences: Sentences, sentence_ids: np.ndarray
) -> np.ndarray:
    """Compute the kernel matrix between the selected sentences and the landmarks. `sentence_ids` must be ascending."""
    pairs = np.flatnonzero(np.isin(sentences.sentence, sentence_ids))
    rows = np.searchsorted(sentence_ids, sentences.sentence[pairs])
    sums = np.zeros((len(sentence_ids), len(landmarks.words)))
    for block in landmarks.similarities(sentences.words.take(sentences.word[pairs])):
        block_rows = rows[: len(block)]
        rows = rows[len(block) :]
        run_starts = find_run_starts(block_rows)
        sums[block_rows[run_starts]] += np.add.reduceat(block, run_starts)
    return sums


def _fit_linear_svm(
    features: np.ndarray, is_positive: np.ndarray, intercept: float, cost: float
) -> np.ndarray:
    """Fit soft-margin linear SVM weights with a fixed intercept, using Newton's method on the squared hinge loss."""
    signs = np.where(is_positive, 1.0, -1.0)
    target_margins = 1 - signs * intercept

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + cost
            * np.square((target_margins - signs * (features @ weights)).clip(0)).sum()
        )

    weights = np.zeros(features.shape[1])
    while True:
        violates_margin = signs * (features @ weights) < target_margins
        active_set = features[violates_margin]
        targets = (signs * target_margins)[violates_margin]
        step = (
            np.linalg.solve(
                np.eye(len(weights)) / cost + active_set.T @ active_set,
                targets @ active_set,
            )
            - weights
        )
        previous_loss = loss(weights)
        while loss(weights + step) > previous_loss:
            step /= 2
        weights += step
        if previous_loss - loss(weights) <= 1e-6 * previous_loss:
            return weights
