"""Sentence tokenization into word sets, and a gap-weighted subsequence kernel for comparing words.

The kernel follows Lodhi et al., Text Classification using String Kernels: word similarity is based on shared
three-letter subsequences, and the weight of each occurrence decays with every letter it skips.
"""

from collections.abc import Iterator, Sequence, Sized
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickloom.llm.arrays import (
    sizes_to_offsets,
    hash_to_buckets,
    from_binary,
    sizes_to_row_indices,
    concat_ranges,
    find_run_starts,
    iter_batch_slices,
    to_binary,
)
from tickloom.llm.words import SLICE_BYTES, distinct, split_batches

LETTER_DTYPE = np.dtype("<u2")

_IGNORED, _SPACE, _STOP, _LINE_END = range(4)
_WORD_BOUNDARY = 1
_MAX_SENTENCE_LENGTH = 24
_FEATURE_BITS = 20
_GAP_BITS = 4
_LETTERS_PER_BATCH = 4096


class Sentences(NamedTuple):
    """Tokenized sentences as (`sentence`, `word`) index pairs over `words`; `text` maps each sentence to its text."""

    words: pa.Array
    sentence: np.ndarray
    word: np.ndarray
    text: np.ndarray


class SentenceTokenizer:
    """Splits texts into sentences of lowercase words and normalises simple obfuscations.

    Characters other than letters and whitespace are dropped, and consecutive single letters are merged, so
    `I.d*i0ot` and `i d i o t` produce the same word. A sentence ends at a newline, at a full stop, question mark
    or exclamation mark followed by whitespace, or after 24 words.
    """

    def __init__(self):
        # Map each UTF-16 code unit to its lowercase letter, or to a character class if it is not a letter.
        self._codes = np.full(2**16, _IGNORED, LETTER_DTYPE)
        for code_unit, character in enumerate(map(chr, range(2**16))):
            if character.isalpha():
                self._codes[code_unit] = ord(character.lower()[0])
            elif character.isspace():
                self._codes[code_unit] = _SPACE
        self._codes[list(b".!?")], self._codes[ord("\n")] = _STOP, _LINE_END

    def read(self, texts: pa.Array) -> Sentences:
        """Tokenize the texts into sentences. Texts without letters produce no sentences."""
        batches = list(split_batches([texts], SLICE_BYTES)) or [texts]
        words, sentence_ids, word_ids, text_ids = zip(*map(self._read_slice, batches))
        vocabulary, codes = distinct(pa.concat_arrays(words))
        word_ids = codes.take(_to_global_indices(word_ids, words))
        return Sentences(
            vocabulary,
            _to_global_indices(sentence_ids, text_ids),
            word_ids,
            _to_global_indices(text_ids, batches),
        )

    def _read_slice(self, texts: pa.Array) -> Sentences:
        lines = [f"{text}\n".encode("utf-16-le") for text in texts.to_pylist()]
        codes = self._codes.take(np.frombuffer(b"".join(lines), LETTER_DTYPE))
        is_letter = codes > _LINE_END
        ends = np.flatnonzero((codes == _SPACE) | (codes == _LINE_END))
        sizes = np.diff(np.cumsum(is_letter, dtype=np.int32).take(ends), prepend=0)
        segment_ids = sizes_to_offsets(
            (codes.take(ends) == _LINE_END) | (codes.take(ends - 1) == _STOP)
        )[:-1]
        text_ids = sizes_to_row_indices(
            np.diff(
                np.searchsorted(
                    ends, sizes_to_offsets([len(line) // 2 for line in lines])
                )
            )
        )
        sizes, segment_ids, text_ids = (
            sizes[sizes > 0],
            segment_ids[sizes > 0],
            text_ids[sizes > 0],
        )

        is_word_start = np.ones(len(sizes), bool)
        is_word_start[1:] = (
            (sizes[1:] > 1) | (sizes[:-1] > 1) | (text_ids[1:] != text_ids[:-1])
        )
        word_starts = np.flatnonzero(is_word_start)
        words, word_ids = distinct(
            to_binary(codes[is_letter], np.add.reduceat(sizes, word_starts))
        )

        words_per_segment = np.diff(
            find_run_starts(segment_ids[word_starts]), append=len(word_starts)
        )
        is_sentence_start = (
            concat_ranges(0, words_per_segment) % _MAX_SENTENCE_LENGTH == 0
        )
        pairs = np.sort((np.cumsum(is_sentence_start) - 1) << 32 | word_ids)
        pairs = pairs.take(find_run_starts(pairs))
        index_columns = (
            pairs >> 32,
            pairs & (2**32 - 1),
            text_ids[word_starts][is_sentence_start],
        )
        return Sentences(words, *(column.astype(np.int32) for column in index_columns))


def _to_global_indices(
    local_indices: Sequence[np.ndarray], batches: Sequence[Sized]
) -> np.ndarray:
    """Convert per-batch indices to indices into the concatenated batches."""
    offsets = sizes_to_offsets([len(batch) for batch in batches]).tolist()
    return np.concatenate(
        [indices + offset for indices, offset in zip(local_indices, offsets)]
    )


def _encode_with_boundaries(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return flat letter codes with boundary markers around each word, and the word index of each element."""
    letters, sizes = from_binary(words, LETTER_DTYPE)
    offsets = sizes_to_offsets(sizes + 2)
    padded = np.full(offsets[-1], _WORD_BOUNDARY, np.uint64)
    padded[concat_ranges(offsets[:-1] + 1, sizes)] = letters
    return padded, sizes_to_row_indices(sizes + 2)


@dataclass(frozen=True)
class SubsequenceKernel:
    """A normalised gap-weighted subsequence kernel, raised to the power `degree`.

    An occurrence may skip up to `most_skipped` letters, and its weight is multiplied by `decay` for each one.
    """

    decay: float = 0.7
    most_skipped: int = 2
    degree: int = 2

    def vectors(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalised vectors of hashed subsequences in sparse COO format: (rows, features, values)."""
        letters, word_ids = _encode_with_boundaries(words)
        occurrences = []
        for second, third in combinations(range(1, self.most_skipped + 3), 2):
            rows = word_ids[third:]
            trigrams = (
                letters[: len(rows)] << 32
                | letters[second : second + len(rows)] << 16
                | letters[third:]
            )
            keys = (
                rows << _FEATURE_BITS | hash_to_buckets(trigrams, _FEATURE_BITS)
            ) << _GAP_BITS | third - 2
            occurrences.append(keys[rows == word_ids[: len(rows)]])
        keys = np.sort(np.concatenate(occurrences))
        weights = (self.decay ** np.arange(2**_GAP_BITS)).take(
            keys & (2**_GAP_BITS - 1)
        )
        run_starts = find_run_starts(keys >> _GAP_BITS)
        flat_indices = keys.take(run_starts) >> _GAP_BITS
        values = np.add.reduceat(weights, run_starts)
        rows = flat_indices >> _FEATURE_BITS
        return (
            rows,
            flat_indices & (2**_FEATURE_BITS - 1),
            values / np.sqrt(np.bincount(rows, values * values)).take(rows),
        )


class Landmarks:
    """A small set of landmark words, with an inverted subsequence index to compare a word with all of them at once."""

    def __init__(self, words: pa.Array, kernel: SubsequenceKernel):
        self.words, self._kernel = words, kernel
        rows, features, values = kernel.vectors(words)
        order = np.argsort(features, kind="stable")
        self._landmarks = rows[order]
        self._values = values[order]
        self._bounds = sizes_to_offsets(
            np.bincount(features, minlength=2**_FEATURE_BITS)
        ).astype(np.int32)

    def similarities(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the kernel matrix between `words` and the landmarks in consecutive row blocks."""
        for span in iter_batch_slices(
            from_binary(words, LETTER_DTYPE)[1] + 2, _LETTERS_PER_BATCH
        ):
            rows, features, values = self._kernel.vectors(words[span])
            starts = self._bounds.take(features)
            counts = self._bounds.take(features + 1) - starts
            hits = np.flatnonzero(counts)
            postings = concat_ranges(starts.take(hits), counts.take(hits))
            query_indices = np.repeat(hits, counts.take(hits))
            flat_indices = rows.take(query_indices) * len(
                self.words
            ) + self._landmarks.take(postings)
            products = values.take(query_indices) * self._values.take(postings)
            cosines = np.bincount(
                flat_indices, products, (span.stop - span.start) * len(self.words)
            )
            yield reduce(np.multiply, [cosines] * self._kernel.degree).reshape(
                -1, len(self.words)
            )

    def whitening(self) -> np.ndarray:
        """Return the Nystrom projection from similarities to features whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.vstack(list(self.similarities(self.words)))
        )
        is_stable = eigenvalues > 1e-6
        return eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])

    def weighted_sums(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of landmark similarities for each word."""
        sums = [
            np.einsum("ij,j->i", block, weights) for block in self.similarities(words)
        ]
        return np.concatenate([np.empty(0), *sums])
