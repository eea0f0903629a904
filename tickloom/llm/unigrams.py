"""A corpus-wide word unigram model with add-one smoothing, used as a baseline for language model scores.

Each text is tokenized into ASCII-lowercased words followed by one end token. The vocabulary stays in a Spark
table. Only the most frequent words, up to a fixed size in bytes, are sent to the tasks; the few remaining tokens
are looked up with a join. Frequent words are therefore never join keys, which avoids skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    octet_length,
    when,
)

from tickloom import scratch
from tickloom.llm.arrays import sizes_to_offsets, sizes_to_row_indices
from tickloom.llm.words import Words, distinct, split_batches

FREQUENT_WORDS_MAX_BYTES = 12 * 2**20
PARTIAL_SCORE_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, rare array<string>"
)

# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = ""
_BYTES_PER_ENTRY = 12


def encode_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode ASCII-lowercased words. Return the distinct words, the codes and each text's word count."""
    words = Words.split(pc.ascii_lower(texts))
    return *distinct(words.flat), words.sizes


@dataclass(frozen=True)
class FrequentWords:
    """Counts of the most frequent words, held in memory by each task."""

    words: pa.Array
    counts: np.ndarray
    ends: int

    def partial_scores(
        self,
        words: pa.Array,
        codes: np.ndarray,
        sizes: np.ndarray,
        frequent_indices: np.ndarray,
    ) -> dict[str, pa.Array]:
        """Compute the `PARTIAL_SCORE_SCHEMA` columns: partial sums and the rare words still to be looked up.

        `words`, `codes` and `sizes` come from `encode_lowercase_words`. `frequent_indices` holds each word's index
        in the frequent words, or -1 if it is not among them.
        """
        counts = np.append(self.counts, 0).take(frequent_indices)
        text_ids = sizes_to_row_indices(sizes)
        is_rare = (counts == 0).take(codes)
        rare_sizes = np.bincount(text_ids[is_rare], minlength=len(sizes))
        log_counts = np.bincount(
            text_ids, np.log10(counts + 1).take(codes), len(sizes)
        ) + np.log10(self.ends + 1)
        return {
            "n_tokens": pa.array(sizes + 1),
            "n_known": pa.array(sizes - rare_sizes + (self.ends > 0)),
            "log_counts": pa.array(log_counts),
            "rare": pa.ListArray.from_arrays(
                sizes_to_offsets(rare_sizes).astype(np.int32),
                words.take(codes[is_rare]),
            ),
        }


class UnigramModel:
    """Token counts computed from a `text` column, which must not contain nulls."""

    def __init__(
        self, texts: DataFrame, frequent_bytes: int = FREQUENT_WORDS_MAX_BYTES
    ):
        partial_counts = texts.select("text").mapInArrow(
            _count_tokens, "word string, count long"
        )
        counts = scratch.materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "words"
        )
        frequency_buckets = counts.groupBy(floor(log2("count"))).agg(
            F.max("count").alias("most"),
            count("*").alias("words"),
            F.sum("count").alias("tokens"),
            F.sum(when(col("word") == _END_TOKEN, col("count")).otherwise(0)).alias(
                "ends"
            ),
            F.sum(octet_length("word") + _BYTES_PER_ENTRY).alias("bytes"),
        )
        frequency_buckets = sorted(
            frequency_buckets.collect(), key=lambda bucket: -bucket.most
        )
        self.tokens = sum(bucket.tokens for bucket in frequency_buckets)
        self.vocabulary_size = sum(bucket.words for bucket in frequency_buckets)

        cumulative_bytes = np.cumsum([bucket.bytes for bucket in frequency_buckets])
        rare_buckets = frequency_buckets[
            np.count_nonzero(cumulative_bytes <= frequent_bytes) :
        ]
        max_rare_count = rare_buckets[0].most if rare_buckets else 0
        self._rare = counts.filter(col("count") <= max_rare_count)
        frequent = counts.filter(col("count") > max_rare_count).toArrow()
        end_token_count = sum(bucket.ends for bucket in frequency_buckets)
        self.frequent = FrequentWords(
            frequent["word"].combine_chunks(),
            frequent["count"].to_numpy(),
            end_token_count,
        )

    def complete(self, partial_scores: DataFrame, key: str) -> DataFrame:
        """Join in the rare word counts and compute the final `n_known`, `train_tokens` and `base_score`.

        `partial_scores` must have the `PARTIAL_SCORE_SCHEMA` columns and a unique `key` column.
        """
        rare_counts = partial_scores.select(key, explode("rare").alias("word")).join(
            self._rare, "word"
        )
        rare_totals = rare_counts.groupBy(key).agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") + 1)).alias("rare_log_counts"),
        )
        log_counts = col("log_counts") + coalesce("rare_log_counts", lit(0.0))
        output_columns = {
            "n_known": col("n_known") + coalesce("rare_known", lit(0)),
            "train_tokens": lit(self.tokens).cast("long"),
            "base_score": log_counts
            - col("n_tokens") * log10(lit(self.tokens + self.vocabulary_size + 1)),
        }
        joined = partial_scores.join(rare_totals, key, "left").withColumns(
            output_columns
        )
        return joined.drop("log_counts", "rare", "rare_known", "rare_log_counts")


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words, codes, _ = encode_lowercase_words(batch["text"])
        tokens = pa.concat_arrays([words, pa.array([_END_TOKEN], words.type)])
        yield pa.record_batch(
            {"word": tokens, "count": np.append(np.bincount(codes), len(batch))}
        )
