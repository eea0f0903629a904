"""Resample sources to target weights using Poisson replication, with DataFrame functions only.

A source's sampling rate is its target size divided by its actual size, in bytes. Each document's copy count is
Poisson-distributed with that mean. Counts come from inverse transform sampling on a hash of the document, so no
ranking within a source is needed, and reruns or repartitioning produce the same rows in the same order.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    greatest,
    lit,
    map_from_arrays,
    octet_length,
    posexplode,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_element_at,
    xxhash64,
)

from tickloom import scratch
from tickloom.session import get_shuffle_partitions

# Higher rates are split into several draws, whose sum is still Poisson, to spread a document's copies across tasks.
_MAX_POISSON_MEAN = 256.0
_ADDED_COLUMNS = ("rate", "copy", "shuffle_key")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    other_weight: float = 1.0,
    scale: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample each `source` to its target share of bytes and return the documents in random order.

    Shares are proportional to `weights`; unlisted sources, including the null source, use `other_weight`. The
    expected output size is `scale` times the input. Input columns are preserved and three are added or overwritten:
    `rate`, a `copy` number that distinguishes copies of a row, and the `shuffle_key` that the output is sorted by.

    A document's size is its UTF-8 byte length plus one, so null and empty texts are sampled too. Rows with the same
    id (including null) and text get the same copy count. If every input source has zero weight, the result is empty.
    """
    copies = replicate(docs.drop(*_ADDED_COLUMNS), weights, other_weight, scale, seed)
    return copies.select("row.*", *_ADDED_COLUMNS)


def replicate(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    other_weight: float = 1.0,
    scale: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample like `mix_sources`, but nest the input columns in a `row` struct to avoid name collisions."""
    spark = docs.sparkSession
    rates = scratch.materialize(
        compute_source_rates(docs, weights, other_weight, scale).select(
            "source", "rate"
        ),
        "rates",
    )
    doc_hash = xxhash64(lit(seed), "doc_id", "text").alias("identity")
    rows = docs.select(struct("*").alias("row"), doc_hash)

    def explode_draws(source_rates: DataFrame) -> DataFrame:
        with_rate = rows.join(source_rates, col("row.source").eqNullSafe(col("source")))
        with_parts = with_rate.withColumn(
            "parts", greatest(ceil(col("rate") / _MAX_POISSON_MEAN), lit(1))
        )
        return with_parts.withColumn(
            "part", explode(sequence(lit(0), col("parts") - 1))
        )

    high_rates = rates.filter(col("rate") > _MAX_POISSON_MEAN)
    draws = explode_draws(rates.filter(col("rate") <= _MAX_POISSON_MEAN))
    num_partitions = get_shuffle_partitions(spark)
    if not high_rates.isEmpty():
        draws = draws.union(
            explode_draws(high_rates).repartition(num_partitions, "identity", "part")
        )

    num_copies = poisson_quantile(
        col("rate") / col("parts"), _hash_to_uniform("count", "identity", "part")
    )
    copies = draws.select("*", posexplode(array_repeat(lit(True), num_copies)))
    copies = copies.withColumn("copy", col("pos") * col("parts") + col("part"))
    keyed = copies.select(
        "row",
        "rate",
        "copy",
        _hash_to_uniform("order", "identity", "copy").alias("shuffle_key"),
    )
    # The keys are uniform, so equal-width ranges give a global sort without sampling for partition bounds.
    return keyed.repartitionById(
        num_partitions, (col("shuffle_key") * num_partitions).cast("int")
    ).sortWithinPartitions("shuffle_key")


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    other_weight: float = 1.0,
    scale: float = 1.0,
) -> DataFrame:
    """Return each `source` with its `size` in bytes, target `share`, and the sampling `rate` needed to reach it."""
    weights = weights or {}
    if not all(
        0 <= value < math.inf for value in (*weights.values(), other_weight, scale)
    ):
        raise ValueError("weights and scale must be finite and not negative")
    size = coalesce(octet_length("text"), lit(0)).cast("long") + 1
    weight_map = map_from_arrays(
        lit(list(weights)).cast("array<string>"),
        lit(list(map(float, weights.values()))).cast("array<double>"),
    )
    weight = coalesce(
        try_element_at(weight_map, col("source").cast("string")),
        lit(float(other_weight)),
    )
    sizes = (
        docs.select("source", size.alias("size"))
        .groupBy("source")
        .agg(F.sum("size").alias("size"))
    )
    sources = scratch.materialize(sizes.withColumn("weight", weight), "sources")
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = share * (scale * (total_size or 0)) / col("size")
    return sources.select("source", "size", share.alias("share"), rate.alias("rate"))


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds `probability`. Supports means up to 700."""

    def add_term(acc: Column, k: Column) -> Column:
        cumulative = acc.cumulative + acc.term
        quantile = acc.passed + (cumulative <= probability).cast("int")
        return _make_poisson_state(acc.term * mean / (k + 1), cumulative, quantile)

    # The tail probability beyond this count is below double precision.
    max_count = ceil(mean + 9 * sqrt(mean) + 12)
    return aggregate(
        sequence(lit(0), max_count),
        _make_poisson_state(exp(-mean), lit(0.0), lit(0)),
        add_term,
    ).passed


def _make_poisson_state(term: Column, cumulative: Column, quantile: Column) -> Column:
    return struct(
        term.alias("term"), cumulative.alias("cumulative"), quantile.alias("passed")
    )


def _hash_to_uniform(salt: str, *keys: str) -> Column:
    """Hash the salt and key columns to a deterministic uniform value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(salt), *keys), 12) / float(2**52)
