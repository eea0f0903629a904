"""Partition a corpus into contiguous shards, minimizing the largest shard, with DataFrame functions only.

Identical texts form a group that is never split, and groups are ordered by their minimum `doc_id`. Spark computes
running totals in that order. A binary search finds the minimum capacity at which greedy filling needs no more than
the requested number of shards, and that greedy assignment determines the cut points.

The search only needs group boundaries near a cut point. It collects a coarse grid of boundaries and refines it
around the cuts, so the driver holds a few hundred values per shard regardless of the number of groups.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    count_if,
    crc32,
    get,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
    when,
)

from tickloom import scratch
from tickloom.operators.series import Series

_REFINEMENT_FACTOR = 16


class Boundary(NamedTuple):
    """A position between two groups, given as the number of groups, rows and bytes before it."""

    groups: int
    rows: int
    size: int


def assign_shards(docs: DataFrame, num_shards: int) -> DataFrame:
    """Return a manifest of each row's `doc_id`, `size`, `text_crc32`, `digest`, `shard` and `slot`.

    `size` is the text's UTF-8 byte length plus one, and `slot` is the zero-based position within the shard. Null
    text is treated as empty. Duplicate rows each get a slot, and null ids sort first. A group larger than the
    capacity gets its own shard. If there are too few groups, trailing shards are empty. Other columns are ignored,
    and the text is never shuffled.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    with_offsets = scratch.materialize_and_clean_up(
        docs.sparkSession, "placed", lambda: _with_cumulative_offsets(docs)
    )
    totals = with_offsets.agg(
        count_if("starts_group"), count("*"), coalesce(F.sum("size"), lit(0))
    ).first()

    def fetch_boundaries(group_offsets: Iterable[int]) -> list[Boundary]:
        boundary_rows = with_offsets.filter(
            f"starts_group AND groups_before IN ({', '.join(map(str, group_offsets))})"
        )
        return [
            Boundary(*row)
            for row in boundary_rows.select(
                "groups_before", "rows_before", "size_before"
            ).collect()
        ]

    cuts = find_minimax_cuts(fetch_boundaries, Boundary(*totals), num_shards)
    shard_starts = lit([0, *(cut.rows for cut in cuts[:-1])]).cast("array<long>")
    sharded = with_offsets.withColumn(
        "shard", _find_floor_index(shard_starts, num_shards, col("rows_before"))
    )
    slot = col("rows_before") - get(shard_starts, "shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", "digest", "shard", slot.alias("slot")
    )


def write_shards(docs: DataFrame, manifest: DataFrame, path: str) -> None:
    """Write the documents to a new directory as Parquet, partitioned by `shard` and ordered by slot across files.

    Large shards are written by multiple tasks. An existing `shard` column in `docs` is replaced.
    """
    assignments = manifest.groupBy("doc_id", "digest").agg(
        F.min("shard").alias("shard"), F.min("slot").alias("slot")
    )
    rows = docs.drop("shard").select(
        struct("*").alias("row"), _digest().alias("row_digest")
    )
    joined = rows.join(
        assignments,
        col("row.doc_id").eqNullSafe(col("doc_id"))
        & (rows.row_digest == assignments.digest),
    )
    ordered = joined.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.select("row.*", "shard").write.partitionBy("shard").parquet(path)


def find_minimax_cuts(
    fetch_boundaries: Callable[[Iterable[int]], list[Boundary]],
    end: Boundary,
    num_shards: int,
) -> list[Boundary]:
    """Return the end boundary of each shard. `fetch_boundaries` looks up the boundaries at given group offsets.

    A capacity that is feasible on a subset of boundaries is feasible on the full set. It is minimal once greedy
    filling with one byte less fails without stopping at an interval whose interior boundaries are still unfetched.
    """
    boundaries = sorted({Boundary(0, 0, 0), end})
    group_offsets = _grid(0, end.groups, _REFINEMENT_FACTOR * num_shards)
    while True:
        boundaries = sorted({*boundaries, *fetch_boundaries(group_offsets)})
        capacity = bisect_left(
            range(end.size),
            True,
            key=lambda size: boundaries[
                _find_greedy_cuts(boundaries, size, num_shards)[-1]
            ]
            == end,
        )
        cut_indices = _find_greedy_cuts(boundaries, capacity, num_shards)
        coarse_intervals = {
            i
            for i in range(len(boundaries) - 1)
            if boundaries[i + 1].groups > boundaries[i].groups + 1
        }
        unresolved_cuts = coarse_intervals & {
            *cut_indices,
            *_find_greedy_cuts(boundaries, max(0, capacity - 1), num_shards),
        }
        if not unresolved_cuts:
            return [boundaries[cut_index] for cut_index in cut_indices]
        intervals_to_refine = coarse_intervals & {
            i + step for i in unresolved_cuts for step in (-1, 0, 1)
        }
        group_offsets = {
            offset
            for i in intervals_to_refine
            for offset in _grid(
                boundaries[i].groups, boundaries[i + 1].groups, _REFINEMENT_FACTOR
            )
        }


def _find_greedy_cuts(
    boundaries: list[Boundary], capacity: int, num_shards: int
) -> list[int]:
    """Return each shard's end index in `boundaries`, filling it up to `capacity` or with one oversized group."""
    cut_indices, index = [], 0
    for _ in range(num_shards):
        last_fitting_index = (
            bisect_right(
                boundaries, boundaries[index].size + capacity, key=attrgetter("size")
            )
            - 1
        )
        next_is_single_group = (
            index + 1 < len(boundaries)
            and boundaries[index + 1].groups == boundaries[index].groups + 1
        )
        index = max(last_fitting_index, index + next_is_single_group)
        cut_indices.append(index)
    return cut_indices


def _grid(start: int, stop: int, num_steps: int) -> set[int]:
    return {start + (stop - start) * step // num_steps for step in range(num_steps)}


def _text_bytes() -> Column:
    return coalesce("text", lit("")).cast("binary")


def _digest() -> Column:
    return unhex(sha2(_text_bytes(), 256))


def _with_cumulative_offsets(docs: DataFrame) -> DataFrame:
    """Compute each row's group, row and byte offsets. Even a skewed group with a third of all rows spans many tasks."""
    doc_stats = docs.select(
        "doc_id",
        monotonically_increasing_id().alias("row"),
        (F.length(_text_bytes()).cast("long") + 1).alias("size"),
        crc32(_text_bytes()).alias("text_crc32"),
        _digest().alias("digest"),
    )
    doc_stats = scratch.materialize(doc_stats, "measured")
    leaders = doc_stats.groupBy("digest").agg(
        F.min(struct("doc_id", "row")).alias("leader")
    )
    leaders = leaders.select("digest", "leader.doc_id", "leader.row").toDF(
        "digest", "leader_id", "leader_row"
    )
    grouped = scratch.join_summary(doc_stats, leaders, "digest")
    grouped = grouped.withColumn("starts_group", col("row") == col("leader_row"))
    increments = {
        "groups_before": col("starts_group").cast("long"),
        "rows_before": lit(1),
        "size_before": col("size"),
    }
    running_totals = (
        Series.by_volume(grouped, [], ["leader_id", "leader_row", "doc_id", "row"])
        .running(sums=increments)
        .rows
    )
    return running_totals.withColumns(
        {name: col(name) - increment for name, increment in increments.items()}
    )


def _find_floor_index(sorted_array: Column, length: int, value: Column) -> Column:
    """Binary search an ascending array for the index of the last element less than or equal to `value`."""
    steps = lit([2**power for power in reversed(range(length.bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda index, step: when(
            get(sorted_array, index + step) <= value, index + step
        ).otherwise(index),
    )
