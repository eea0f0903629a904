"""Executor-side tokenization of text batches, with caching of expensive per-word computations."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from tickloom.llm.arrays import iter_batch_slices

# Bytes of text a task processes at a time. Intermediate arrays are about 20 times as large.
_BATCH_BYTES = 3 * 2**20
# Smaller slice size for operations that do not benefit from repeated words within a batch.
SLICE_BYTES = 2**19
_MEMO_BYTES = 32 * 2**20


def text_or_empty(text: Column | str) -> Column:
    """Sanitize text for executor tasks: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def split_batches(
    batches: Iterable[pa.Array | pa.RecordBatch], size: int = _BATCH_BYTES
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Split text arrays, or record batches with a `text` column, into slices of about `size` bytes.

    A single text is never split, even if it exceeds `size`.
    """
    for batch in batches:
        texts = batch["text"] if isinstance(batch, pa.RecordBatch) else batch
        for batch_slice in iter_batch_slices(pc.binary_length(texts).to_numpy(), size):
            yield batch[batch_slice]
    # The worker process is reused, and Arrow would otherwise retain its peak memory allocation.
    pa.default_memory_pool().release_unused()


class Words(NamedTuple):
    """A tokenized batch of texts: the flattened words in order, and the word count of each text."""

    flat: pa.Array
    sizes: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_non_empty = pc.not_equal(pc.binary_length(tokens), 0)
        text_indices = (
            pc.list_parent_indices(token_lists).filter(is_non_empty).to_numpy()
        )
        return cls(
            tokens.filter(is_non_empty), np.bincount(text_indices, minlength=len(texts))
        )


def distinct(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode `words`, returning the distinct words and each input word's index into them."""
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def find_word_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in the larger `vocabulary`, or -1 if absent. Neither array may contain duplicates."""
    matches = (
        pc.index_in(vocabulary, value_set=words.cast(vocabulary.type))
        .fill_null(-1)
        .to_numpy()
    )
    indices = np.full(len(words), -1)
    indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    return indices


class WordCache:
    """Memoizes a function over arrays of distinct words, up to a memory limit.

    Frequent words tend to appear early, so they get cached. Once the cache is full, misses are recomputed every time.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._words = self._results = None

    def __call__(self, words: pa.Array) -> pa.Array:
        if self._words is None:
            self._words, self._results = words, self._compute(words)
            return self._results
        indices = find_word_indices(words, self._words)
        uncached_words = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(uncached_words))
        results = pa.concat_arrays([self._results, self._compute(uncached_words)])
        if self._words.nbytes + self._results.nbytes < _MEMO_BYTES:
            self._words, self._results = (
                pa.concat_arrays([self._words, uncached_words]),
                results,
            )
        return results.take(indices)
