"""Approximate nearest-neighbour search by cosine similarity of minute returns, avoiding an all-pairs comparison.

1. Hash each product's history into a fixed-width sketch that approximately preserves cosine similarity.
2. Sort the sketches by random-hyperplane locality-sensitive hash (LSH) so that similar ones are adjacent,
   then take each sketch's top matches within a bounded bucket of consecutive rows.
3. Compute the exact cosine similarity over the full histories for top candidates that have not been scored yet.
4. Repeat with new hashes and orderings, at the same cost per attempt, until the mean similarity over all
   products stops improving significantly.
"""

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    pmod,
    row_number,
    sqrt,
    struct,
    transform_values,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from tickloom import scratch
from tickloom.functions import clock
from tickloom.functions.numbers import floor_div
from tickloom.models.shipping import register_pickle_by_value
from tickloom.operators.returns import compute_log_returns
from tickloom.schemas import DOUBLE, STRING, build_schema
from tickloom.session import get_shuffle_partitions
from tickloom.sources.tables import create_empty_df

register_pickle_by_value(__name__)

SKETCH_WIDTH = 4096

_NUM_HYPERPLANES = 24
_ORDERINGS_PER_ATTEMPT = 6
_CANDIDATE_FACTOR = 2
_PAIR_KEY = ["product_id", "partner_id"]
_MATCH_SCHEMA = build_schema(product_id=STRING, partner_id=STRING, similarity=DOUBLE)


def find_similar_products(
    bars: DataFrame,
    num_neighbours: int = 5,
    min_gain: float = 0.001,
    cell_size: int = 1024,
) -> DataFrame:
    """Find the approximate top `num_neighbours` of each product with a non-zero return, with exact `similarity`.

    In each LSH ordering, products are compared within buckets of at most `cell_size`. The search stops once every
    product has all its neighbours and an attempt improves the mean similarity by no more than `min_gain`.
    """
    spark = bars.sparkSession
    days = scratch.materialize_and_clean_up(
        spark, "days", lambda: _build_normalized_return_vectors(bars)
    )
    num_products = days.select("product_id").distinct().count()
    expected_rows = num_products * min(num_neighbours, num_products - 1)
    num_candidates = num_neighbours * _CANDIDATE_FACTOR

    def score_new_candidates(attempt: int, scored_pairs: DataFrame) -> DataFrame:
        orders = range(
            attempt * _ORDERINGS_PER_ATTEMPT, (attempt + 1) * _ORDERINGS_PER_ATTEMPT
        )
        sketches = scratch.materialize(_build_sketches(days, attempt), "sketches")
        candidates = _select_top_matches(
            _find_lsh_candidates(
                sketches, orders, num_products, num_candidates, cell_size
            ),
            num_candidates,
        ).select(*_PAIR_KEY)
        return _true_cosines(
            scratch.materialize(
                candidates.join(scored_pairs, _PAIR_KEY, "left_anti"), "shortlist"
            ),
            days,
        )

    all_scores = top_matches = create_empty_df(spark, _MATCH_SCHEMA)
    total_similarity = -math.inf
    for attempt in itertools.count():
        new_scores = scratch.materialize_and_clean_up(
            spark,
            "cosines",
            functools.partial(score_new_candidates, attempt, all_scores),
        )
        all_scores = all_scores.union(new_scores)
        top_matches = scratch.materialize(
            _select_top_matches(top_matches.union(new_scores), num_neighbours),
            "partners",
        )
        previous_total, (row_count, total_similarity) = (
            total_similarity,
            top_matches.agg(F.count("*"), zeroifnull(F.sum("similarity"))).first(),
        )
        if (
            row_count == expected_rows
            and total_similarity - previous_total <= min_gain * expected_rows
        ):
            return top_matches


def _build_normalized_return_vectors(bars: DataFrame) -> DataFrame:
    """Build a minute-to-return map per product and day, L2-normalized over the product's full history."""
    log_return = col("log_return")
    by_day = (
        compute_log_returns(bars)
        .where(log_return != 0)
        .groupBy("product_id", clock.utc_epoch_day("start_time").alias("day"))
    )
    days = by_day.agg(
        map_from_entries(collect_list(struct("start_time", log_return))).alias("moves"),
        F.sum(log_return**2).alias("sum"),
    )
    days = scratch.materialize(days, "moves")
    norms = days.groupBy("product_id").agg(sqrt(F.sum("sum")).alias("norm"))
    normalized = transform_values("moves", lambda _, value: value / col("norm")).alias(
        "moves"
    )
    return scratch.join_summary(days, norms, "product_id").select(
        "product_id", "day", normalized
    )


def _true_cosines(shortlist: DataFrame, days: DataFrame) -> DataFrame:
    partner_days = days.toDF("partner_id", "day", "other")
    joined = shortlist.join(days, "product_id").join(
        partner_days, ["partner_id", "day"], "left"
    )
    terms = map_values(
        map_zip_with("moves", "other", lambda _, a, b: coalesce(a * b, lit(0.0)))
    )
    daily_dot_product = aggregate(terms, lit(0.0), lambda acc, x: acc + x)
    return joined.groupBy(*_PAIR_KEY).agg(
        zeroifnull(F.sum(daily_dot_product)).alias("similarity")
    )


def _build_sketches(days: DataFrame, seed: int) -> DataFrame:
    """Feature-hash each product's minute returns into `SKETCH_WIDTH` slots using random signs and cyclic shifts."""
    returns = days.select("product_id", explode("moves").alias("start_time", "value"))
    minute = floor_div(unix_micros("start_time"), clock.micros(clock.MINUTE))
    slot = pmod(
        minute + F.hash(floor_div(minute, SKETCH_WIDTH), lit(seed)), lit(SKETCH_WIDTH)
    )
    sign = when(xxhash64("start_time", lit(seed)) < 0, -1).otherwise(1)
    by_slot = returns.groupBy("product_id", slot.cast("short").alias("slot"))
    slot_weights = by_slot.agg(F.sum(sign * col("value")).cast("float").alias("weight"))
    sketches = slot_weights.groupBy("product_id").agg(
        collect_list(struct("slot", "weight")).alias("entries")
    )
    return sketches.select("product_id", "entries.slot", "entries.weight")


def _find_lsh_candidates(
    sketches: DataFrame, orders: range, products: int, keep: int, cell_size: int
) -> DataFrame:
    hashed_schema = f"{sketches.schema.toDDL()}, ordering int, code long"
    hashed = sketches.mapInPandas(
        functools.partial(_add_lsh_codes, orders, cell_size), hashed_schema
    )
    sort_keys = ["ordering", "code", xxhash64("ordering", "product_id")]
    num_partitions = max(
        1,
        min(
            get_shuffle_partitions(sketches.sparkSession),
            products * len(orders) // (4 * cell_size),
        ),
    )
    sorted_sketches = hashed.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return sorted_sketches.mapInPandas(
        functools.partial(_match_within_buckets, cell_size, keep), _MATCH_SCHEMA
    )


def _select_top_matches(matches: DataFrame, count: int) -> DataFrame:
    """Deduplicate matches and return the top `count` per product by similarity."""
    deduplicated = matches.groupBy("product_id", "partner_id").agg(
        F.max("similarity").alias("similarity")
    )
    rank_window = Window.partitionBy("product_id").orderBy(
        desc("similarity"), "partner_id"
    )
    return (
        deduplicated.withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= count)
        .drop("rank")
    )


def _add_lsh_codes(
    orders: range, cell_size: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for bucket in _split_into_buckets(batches, cell_size):
        vectors = _to_dense_matrix(bucket)
        for ordering in orders:
            planes = np.random.default_rng(ordering).standard_normal(
                (SKETCH_WIDTH, _NUM_HYPERPLANES), dtype=np.float32
            )
            yield bucket.assign(
                ordering=ordering,
                code=(vectors @ planes > 0) @ (1 << np.arange(_NUM_HYPERPLANES)),
            )


def _match_within_buckets(
    cell_size: int, keep: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    groups = (group for batch in batches for _, group in batch.groupby("ordering"))
    return (
        _find_nearest_neighbours(bucket, keep)
        for bucket in _split_into_buckets(groups, cell_size)
    )


def _split_into_buckets(
    groups: Iterator[pd.DataFrame], size: int
) -> Iterator[pd.DataFrame]:
    """Split each group into evenly sized buckets of at most `size` rows."""
    for group in filter(len, groups):
        yield from (
            group.iloc[indices]
            for indices in np.array_split(
                np.arange(len(group)), math.ceil(len(group) / size)
            )
        )


def _to_dense_matrix(sketches: pd.DataFrame) -> np.ndarray:
    vectors = np.zeros((len(sketches), SKETCH_WIDTH), dtype=np.float32)
    for vector, slots, weights in zip(vectors, sketches["slot"], sketches["weight"]):
        vector[slots] = weights
    return vectors


def _find_nearest_neighbours(bucket: pd.DataFrame, keep: int) -> pd.DataFrame:
    """Return each sketch's `keep` nearest neighbours within its bucket, excluding self-matches."""
    ids = bucket["product_id"].to_numpy()
    vectors = _to_dense_matrix(bucket)
    similarity = vectors @ vectors.T
    top_k = min(keep + 1, len(ids))
    columns = np.argpartition(-similarity, top_k - 1, axis=1)[:, :top_k].ravel()
    rows = np.repeat(np.arange(len(ids)), top_k)
    matches = pd.DataFrame(
        {
            "product_id": ids[rows],
            "partner_id": ids[columns],
            "similarity": similarity[rows, columns].astype(float),
        }
    )
    return matches[rows != columns]
