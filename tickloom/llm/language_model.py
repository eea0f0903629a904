"""Document scoring with a self-attention language model trained on the same corpus.

Texts are tokenized once and their token ids are materialized to shared scratch storage. Training runs for one epoch
using iterative parameter mixing (McDonald et al., Distributed Training Strategies for the Structured Perceptron): in
each phase, every task starts from the global weights and trains on its partition, and Spark averages the results.
"""

import copy
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tickloom import scratch
from tickloom.llm.arrays import sizes_to_offsets, from_binary, to_binary
from tickloom.llm.attention import Adam, AttentionModel, ModelShape
from tickloom.llm.subwords import SubwordEncoder, concat_part_ids, load_tokenizer
from tickloom.llm.unigrams import (
    FREQUENT_WORDS_MAX_BYTES,
    PARTIAL_SCORE_SCHEMA,
    FrequentWords,
    UnigramModel,
    encode_lowercase_words,
)
from tickloom.llm.words import find_word_indices, split_batches, text_or_empty
from tickloom.models.shipping import broadcast

_WARM_UP_STEPS = 8
# Batch size grows with each step, so small partitions still get many updates and large ones are processed efficiently.
_FIRST_BATCH = 32
_BATCH_GROWTH = 4
_FULL_BATCH = 512


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. After each phase, weights are averaged and the learning rate is halved."""

    shape: ModelShape = ModelShape()
    phases: int = 4
    learning_rate: float = 0.06
    seed: int = 0


def score_documents(
    docs: DataFrame,
    held_out: Column,
    tokenizer_path: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
    frequent_bytes: int = FREQUENT_WORDS_MAX_BYTES,
) -> DataFrame:
    """Train on the documents that are not `held_out`, then score the full `text` of every document.

    Both models treat a text as its ASCII-lowercased words followed by an end-of-text token. Each input row,
    including duplicates, produces `doc_id`, `held_out` and:

    - `n_tokens`: word count plus one.
    - `n_known`: number of those tokens seen in training.
    - `train_tokens`: total number of training tokens.
    - `base_score`: log10 probability under a word unigram model with add-one smoothing.
    - `score`: log10 probability under the attention model.
    - `n_subwords`: number of subword tokens covered by `score`.

    A null text is treated as empty and has only the end-of-text token. A null `held_out` is treated as false, and
    null ids are preserved. Other columns are ignored. With no training data, the base score is 0 and all token ids
    are equally likely.
    """
    is_held_out = coalesce(held_out, lit(False)).alias("held_out")
    texts = docs.select("doc_id", is_held_out, text_or_empty("text").alias("text"))
    unigrams = UnigramModel(texts.filter(~col("held_out")), frequent_bytes)
    corpus = EncodedCorpus(
        texts, SubwordEncoder(load_tokenizer(tokenizer_path)), unigrams.frequent
    )
    model = corpus.train(~col("held_out"), settings)
    scored = unigrams.complete(
        corpus.rows.withColumn("score", corpus.log10_probability(model)), "row"
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )


class _CachedWordEncoder:
    """Subword encoder that caches the ids of frequent words per worker and tokenizes other words on demand."""

    def __init__(self, encoder: SubwordEncoder, frequent_words: FrequentWords):
        self.frequent = frequent_words
        self._encoder, self._frequent_ids = encoder, None

    def ids_of(self, words: pa.Array, word_indices: np.ndarray) -> pa.Array:
        """Return the subword ids of each word, given its index in the frequent word list (-1 if absent)."""
        if self._frequent_ids is None:
            self._frequent_ids = self._after_space(self.frequent.words)
        is_rare = word_indices < 0
        cached_ids = self._frequent_ids.take(word_indices[~is_rare])
        all_ids = pa.concat_arrays(
            [cached_ids, self._after_space(words.filter(is_rare))]
        )
        return all_ids.take(
            np.where(is_rare, len(cached_ids) + np.cumsum(is_rare), np.cumsum(~is_rare))
            - 1
        )

    def _after_space(self, words: pa.Array) -> pa.Array:
        return self._encoder.tokenize(pc.binary_replace_slice(words, 0, 0, " "))


class EncodedCorpus:
    """A tokenized corpus, materialized as `rows` with a unique `row` id, subword `ids` and partial unigram scores."""

    def __init__(
        self, texts: DataFrame, encoder: SubwordEncoder, frequent_words: FrequentWords
    ):
        end_id = self._end_id = encoder.vocabulary_size
        id_type = self._id_type = np.min_scalar_type(end_id)
        broadcast_encoder = broadcast(
            texts.sparkSession, _CachedWordEncoder(encoder, frequent_words)
        )

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            word_encoder = broadcast_encoder.value
            for batch in split_batches(batches):
                words, codes, word_counts = encode_lowercase_words(batch["text"])
                word_indices = find_word_indices(words, word_encoder.frequent.words)
                ids, sizes = concat_part_ids(
                    word_encoder.ids_of(words, word_indices), codes, word_counts
                )
                terminated_ids = np.insert(
                    ids.astype(id_type), sizes_to_offsets(sizes)[1:], end_id
                )
                columns = {
                    name: batch[name] for name in batch.column_names if name != "text"
                }
                columns |= {
                    "ids": to_binary(terminated_ids, sizes + 1),
                    "n_subwords": sizes + 1,
                }
                yield pa.record_batch(
                    columns
                    | word_encoder.frequent.partial_scores(
                        words, codes, word_counts, word_indices
                    )
                )

        schema = f"{texts.drop('text').schema.toDDL()}, ids binary, n_subwords long, {PARTIAL_SCORE_SCHEMA}"
        encoded = texts.mapInArrow(encode, schema).withColumn(
            "row", monotonically_increasing_id()
        )
        self.rows = scratch.materialize(encoded, "subwords")

    def train(self, train_filter: Column, settings: TrainingSettings) -> AttentionModel:
        """Train a model for one epoch on the rows matching `train_filter`."""
        train_df = self.rows.filter(train_filter)
        model = AttentionModel(self._count_ids(train_df), settings.shape, settings.seed)
        assigned_phase = pmod(xxhash64("doc_id", "n_subwords"), lit(settings.phases))
        for phase in range(settings.phases):
            phase_df = train_df.filter(assigned_phase == phase)
            model.weights += self._mean_change(
                phase_df, model, settings.learning_rate / 2**phase, settings.seed
            )
        return model

    def log10_probability(self, model: AttentionModel) -> Column:
        """Return a column with the log10 probability of each row's token ids under `model`."""
        broadcast_model = broadcast(self.rows.sparkSession, model)
        id_type = self._id_type

        @arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in split_batches(batches):
                yield pa.array(broadcast_model.value.score(*from_binary(ids, id_type)))

        return score("ids")

    def _count_ids(self, df: DataFrame) -> np.ndarray:
        vocab_size = self._end_id + 1
        id_type = self._id_type

        def count_tokens(batches: Iterator[pa.Array]) -> np.ndarray:
            counts = (
                np.bincount(from_binary(ids, id_type)[0], minlength=vocab_size)
                for ids in batches
            )
            return sum(counts, np.zeros(vocab_size))

        return _sum_over_tasks(df, count_tokens, vocab_size)

    def _mean_change(
        self, df: DataFrame, model: AttentionModel, learning_rate: float, seed: int
    ) -> np.ndarray:
        """Train on each partition and return the mean weight delta, weighted by each partition's window count."""
        broadcast_model = broadcast(df.sparkSession, model)
        id_type = self._id_type

        def train_partition(batches: Iterator[pa.Array]) -> np.ndarray:
            local_model = copy.copy(broadcast_model.value)
            local_model.weights = local_model.weights.copy()
            adam = Adam(local_model.weights)
            rng = np.random.default_rng(seed)
            num_windows = 0
            for ids in batches:
                windows = rng.permutation(
                    local_model.windows(*from_binary(ids, id_type))[0]
                )
                num_windows += len(windows)
                while len(windows):
                    batch, windows = np.split(
                        windows,
                        [min(_FULL_BATCH, _FIRST_BATCH + _BATCH_GROWTH * adam.steps)],
                    )
                    adam.step(
                        local_model.gradient(batch),
                        learning_rate * min(1, (adam.steps + 1) / _WARM_UP_STEPS),
                    )
            return (
                np.append(local_model.weights - broadcast_model.value.weights, 1.0)
                * num_windows
            )

        sums = _sum_over_tasks(df, train_partition, len(model.weights) + 1)
        broadcast_model.destroy()
        return sums[:-1] / max(1, sums[-1])


def _sum_over_tasks(
    df: DataFrame, partition_fn: Callable[[Iterator[pa.Array]], np.ndarray], size: int
) -> np.ndarray:
    """Apply `partition_fn` to each partition's `ids` and sum the vectors in Spark, collecting only the total."""

    def emit_nonzero_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = partition_fn(split_batches(batch["ids"] for batch in batches))
        indices = np.flatnonzero(vector)
        yield pa.record_batch({"place": indices, "value": vector[indices]})

    summed = (
        df.select("ids")
        .mapInArrow(emit_nonzero_entries, "place long, value double")
        .groupBy("place")
        .sum("value")
    )
    indices, values = (column.to_numpy() for column in summed.toArrow().columns)
    total = np.zeros(size)
    total[indices] = values
    return total
