"""Shared utilities for text classifiers: size-limited training samples and scoring UDFs."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length, xxhash64

from tickloom.llm.words import split_batches, text_or_empty
from tickloom.models.shipping import broadcast

THRESHOLD = 0.5


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text bytes per label in a training sample."""

    documents: int = 3000
    text_bytes: int = 12 * 2**20


class TextClassifier(Protocol):
    """A fitted binary classifier that can run on executors."""

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a score in [0, 1] for each text. Higher scores mean label 1 is more likely."""


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, limits: SampleLimits
) -> tuple[pa.Array, np.ndarray]:
    """Return a sample of untruncated texts and a boolean array marking those with label 1.

    Sampling uses a hash of `doc_id`, so it is independent of partitioning. Labels other than 0 and 1, and labels
    with no matching document, are ignored. Texts are deduplicated per label. Only ids are shuffled to select the
    sample; the texts are then fetched with a broadcast join on the sampled ids.
    """
    labelled = labels.select("doc_id", col(label).cast("int").alias("label")).filter(
        col("label").isin(0, 1)
    )
    labelled = labelled.join(docs.select("doc_id"), "doc_id", "left_semi").withColumn(
        "draw", xxhash64("doc_id")
    )
    labelled = labelled.distinct()
    negatives, positives = (
        labelled.filter(col("label") == value).orderBy("draw").limit(limits.documents)
        for value in (0, 1)
    )
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    candidates = texts.join(F.broadcast(negatives.union(positives)), "doc_id")
    candidates = candidates.filter(octet_length("text") <= limits.text_bytes)
    candidates = candidates.groupBy("label", "text").agg(F.min("draw").alias("draw"))
    cumulative_bytes = F.sum(octet_length("text")).over(
        Window.partitionBy("label").orderBy("draw")
    )
    sample = (
        candidates.withColumn("bytes", cumulative_bytes)
        .filter(col("bytes") <= limits.text_bytes)
        .toArrow()
    )
    sample = sample.sort_by([(name, "ascending") for name in ("draw", "label", "text")])
    return sample["text"].combine_chunks(), sample["label"].to_numpy() == 1


def make_scoring_udf(
    spark: SparkSession, model: TextClassifier
) -> Callable[[Column | str], Column]:
    """Return a function that scores the full text in a column. Nulls are scored as empty strings."""
    broadcast_model = broadcast(spark, model)

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in split_batches(batches):
            yield pa.array(broadcast_model.value.probabilities(texts), pa.float64())

    return lambda text: score(text_or_empty(text))


def classify(docs: DataFrame, model: TextClassifier) -> DataFrame:
    """Add or replace the `score` and `predicted` (0 or 1) columns, keeping all rows including duplicates."""
    scored = docs.withColumn(
        "score", make_scoring_udf(docs.sparkSession, model)("text")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def filter_by_prediction(
    docs: DataFrame, model: TextClassifier, label: int
) -> DataFrame:
    """Keep the rows predicted as `label`, without changing the schema or triggering a shuffle."""
    return docs.filter(
        (make_scoring_udf(docs.sparkSession, model)("text") >= THRESHOLD) == bool(label)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a numerically stable form that avoids overflow."""
    return np.exp(-np.logaddexp(0, -logits))
