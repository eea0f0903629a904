"""Exponentially decayed sums over full histories, computed in parallel chunks."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence

from tickloom.functions.numbers import floor_div

# Maximum factor by which terms are scaled within a chunk, chosen to stay well clear of overflow.
_MAX_SCALE = 1e50
_MIN_POSITIVE_DOUBLE = math.ulp(0.0)


def compute_decayed_sums(
    df: DataFrame, keys: Sequence[str], index_column: str, decays: Mapping[str, float]
) -> DataFrame:
    """Replace each column x named in `decays` with y, where y[t] = decay * y[t - 1] + x[t] within a key.

    `index_column` must number each key's rows without gaps, and each decay must be strictly between 0 and 1. Within
    a chunk of consecutive rows, the recurrence is computed as a rescaled cumulative sum of x[t] / decay^t. Each
    chunk's total is carried over to all later chunks until its weight underflows to zero.
    """
    if not all(0 < decay < 1 for decay in decays.values()):
        raise ValueError(f"decays must lie between 0 and 1: {decays}")
    chunk_size = max(1, int(math.log(_MAX_SCALE) / -math.log(min(decays.values()))))
    max_distance = (
        math.ceil(
            math.log(_MIN_POSITIVE_DOUBLE)
            / (chunk_size * math.log(max(decays.values())))
        )
        + 1
    )

    offset = pmod(index_column, lit(chunk_size))
    scaled = df.withColumns(
        {"_chunk": floor_div(index_column, chunk_size)}
        | {
            name: col(name) / F.pow(lit(decay), offset)
            for name, decay in decays.items()
        }
    )
    distance = col("_distance")
    carryover = (
        scaled.groupBy(*keys, "_chunk")
        .agg(
            *[
                (F.sum(name) * decay**chunk_size).alias(name)
                for name, decay in decays.items()
            ]
        )
        .withColumn("_distance", explode(sequence(lit(0), lit(max_distance))))
        .select(
            *keys,
            (col("_chunk") + 1 + distance).alias("_chunk"),
            *[
                (col(name) * F.pow(lit(decay), distance * chunk_size)).alias(name)
                for name, decay in decays.items()
            ],
        )
    )
    cumulative_window = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(index_column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        scaled.unionByName(carryover, allowMissingColumns=True)
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window) * F.pow(lit(decay), offset)
                for name, decay in decays.items()
            }
        )
        .filter(col(index_column).isNotNull())
        .drop("_chunk")
    )
