"""Pack tokenized documents into fixed-capacity sequences using bulk-synchronous best-fit bin packing.

Each round range-sorts the pending pieces (document chunks) together with the gaps (free space in open sequences),
largest first. A sweep pushes each gap onto a stack, and each piece pops the top one: the smallest free gap it fits.
Pieces competing for a gap are assigned in rank order, with later ones taking the next larger gap. Gap sizes are then
updated, and unmatched pieces carry over. New sequences are opened only up to a lower bound on the number required.

The stack is implicit. A running total gives its depth at every row, and a piece matches the gap most recently
pushed at that depth. Each depth has at most two rows per size, so repeated sizes do not create hot keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from tickloom import scratch
from tickloom.llm.arrays import (
    sizes_to_offsets,
    sizes_to_row_indices,
    concat_ranges,
    to_binary,
)
from tickloom.llm.subwords import SubwordEncoder, load_tokenizer
from tickloom.llm.words import split_batches, text_or_empty
from tickloom.models.shipping import broadcast
from tickloom.operators.series import Series

CAPACITY = 2048
ID_TYPE = np.dtype("<u4")

# Large gaps are offered to several pieces per round. This limits the total number of offers per pending piece.
_OFFERS_PER_PIECE = 4


def tokenize_and_chunk(
    docs: DataFrame,
    capacity: int = CAPACITY,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and return chunks as `doc_id`, `piece`, `start`, `length` and `ids`.

    `piece` is zero-based and `ids` holds little-endian uint32 values. Only documents longer than `capacity` are
    split: the first piece holds the remainder and the rest are full. Null text is treated as empty and yields only
    the EOS token. Special token names in the text are encoded as those tokens. Every row is processed, including
    duplicates and rows with null ids. Other columns are ignored.
    """
    encoder = broadcast(
        docs.sparkSession, SubwordEncoder(load_tokenizer(tokenizer_path))
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ids, sizes = encoder.value.encode(batch["text"])
            ids = np.insert(ids.astype(ID_TYPE), sizes_to_offsets(sizes)[1:], eos_id)
            sizes = sizes + 1
            piece_counts = -(-sizes // capacity)
            row_indices = sizes_to_row_indices(piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            stops = (
                sizes[row_indices]
                - (piece_counts[row_indices] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(stops, capacity)
            columns = {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
            }
            columns |= {
                "start": stops - lengths,
                "length": lengths,
                "ids": to_binary(ids, lengths),
            }
            yield pa.record_batch(columns)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    return docs.select("doc_id", text_or_empty("text").alias("text")).mapInArrow(
        tokenize_batches, schema
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack rows by `length`, adding a `sequence_id` and an `offset`. Each sequence is filled contiguously from 0.

    Every row is assigned once, including duplicates, and ties on length follow input order. Raises ValueError if a
    length is null, below 1 or above `capacity`. Existing `sequence_id` and `offset` columns are replaced. Other
    columns are preserved but excluded from the packing rounds, which shuffle only three values per piece.
    """
    spark = pieces.sparkSession
    with_ids = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("row"),
        col("length").alias("size"),
        monotonically_increasing_id().alias("id"),
    )
    materialized = scratch.materialize(with_ids, "pieces")
    is_full = col("size").eqNullSafe(capacity)
    partial_pieces = materialized.filter(~is_full)
    assignments = scratch.materialize_and_clean_up(
        spark,
        "places",
        partial(_best_fit, partial_pieces.select("size", "id"), capacity),
    )

    # Full pieces are already complete sequences. They get odd sequence ids and need no shuffle.
    packed_full = materialized.filter(is_full).select(
        "row.*", 2 * col("id") + 1, lit(0)
    )
    packed_partial = partial_pieces.join(assignments, "id")
    return packed_partial.select(
        "row.*", (2 * col("sequence")).alias("sequence_id"), "offset"
    ).union(packed_full)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per `sequence_id`, with its pieces' concatenated `ids`, `doc_ids` and `offsets`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        token_ids.alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


@dataclass(frozen=True)
class _Census:
    """Histograms of pending piece sizes and gap sizes, up to the capacity."""

    pieces: np.ndarray
    gaps: np.ndarray

    @classmethod
    def take(cls, state: DataFrame, capacity: int) -> "_Census":
        """Build the histograms from `state`, collecting at most two counts per size to the driver."""
        counts = np.zeros((2, capacity + 1), np.int64)
        valid_size = when(col("size").between(1, capacity), col("size"))
        for is_piece, size, count in (
            state.groupBy("is_piece", valid_size).count().collect()
        ):
            if size is None:
                raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
            counts[int(is_piece), size] = count
        return cls(pieces=counts[1], gaps=counts[0])

    @property
    def lengths(self) -> list[int]:
        """The distinct lengths of pending pieces, in ascending order."""
        return np.flatnonzero(self.pieces).tolist()

    def sequences_needed(self) -> int:
        """Return a lower bound on the new sequences required, based on the pending pieces' count and total size.

        Sequences are opened for pieces above half the capacity first, so shorter pieces fill those gaps before
        using empty sequences.
        """
        capacity = len(self.pieces) - 1
        sizes = np.arange(len(self.pieces))
        piece_suffix_sums = _suffix_sums(self.pieces)
        gap_suffix_sums = _suffix_sums(self.gaps)
        shortfalls = [
            (
                piece_suffix_sums[size] - gap_suffix_sums[size::size].sum(),
                capacity // size,
            )
            for size in self.lengths
        ]
        if 2 * self.lengths[-1] <= capacity:
            shortfalls.append(
                (_suffix_sums((self.pieces - self.gaps) * sizes).max(), capacity)
            )
        return max(
            0,
            *(
                int(-(-shortfall // per_sequence))
                for shortfall, per_sequence in shortfalls
            ),
        )

    def offers(self, num_new_sequences: int) -> Column:
        """Return how many pieces each gap may accept this round, assuming the longest length. Piece rows get 1."""
        max_length = self.lengths[-1]
        max_offers = -(
            -_OFFERS_PER_PIECE
            * int(self.pieces.sum())
            // (int(self.gaps[max_length:].sum()) + num_new_sequences)
        )
        return greatest(lit(1), least(floor(col("size") / max_length), lit(max_offers)))


def _suffix_sums(values: np.ndarray) -> np.ndarray:
    return np.cumsum(values[::-1])[::-1]


def _best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Run packing rounds until every piece is assigned, and return each `id` with its `sequence` and `offset`."""
    spark = pieces.sparkSession
    state = pieces.withColumn("is_piece", lit(True))
    assignments = [
        spark.range(0).select(
            "id", col("id").alias("sequence"), col("id").alias("offset")
        )
    ]
    num_sequences = 0
    while (histogram := _Census.take(state, capacity)).lengths:
        num_new_sequences = histogram.sequences_needed()
        new_gaps = spark.range(num_sequences, num_sequences + num_new_sequences).select(
            lit(capacity), "id", lit(False)
        )
        num_sequences += num_new_sequences
        candidates = state.filter(col("size") >= histogram.lengths[0]).union(new_gaps)
        round_result = scratch.materialize_and_clean_up(
            spark,
            "step",
            partial(
                _run_packing_round,
                candidates,
                histogram.offers(num_new_sequences),
                capacity,
            ),
        )

        is_assigned = col("is_piece") & col("sequence").isNotNull()
        assignments.append(
            round_result.filter(is_assigned).select("id", "sequence", "offset")
        )
        state = round_result.filter(~is_assigned & (col("size") > 0)).select(
            "size", "id", "is_piece"
        )
    return reduce(DataFrame.union, assignments)


def _run_packing_round(state: DataFrame, offers: Column, capacity: int) -> DataFrame:
    """Match pieces to gaps, updating each gap's `size` and setting `sequence` and `offset` on matched pieces."""
    is_piece = col("is_piece")
    sort_keys = ["descending", "is_piece", "id", "offer"]
    events = state.withColumns(
        {"descending": -col("size"), "offer": explode(F.sequence(lit(1), offers))}
    )
    with_depth = (
        Series.by_volume(events, [], sort_keys)
        .running(sums={"stacked": when(is_piece, -1).otherwise(1)})
        .rows
    )
    depth_window = Window.partitionBy(col("stacked") + is_piece.cast("int")).orderBy(
        *sort_keys
    )
    sequence = when(is_piece, lag("id").over(depth_window)).otherwise(col("id"))
    matched = with_depth.withColumn("sequence", sequence).filter(col("offer") == 1)

    # A gap sorts before the pieces assigned to it. Each unmatched piece gets its own window partition.
    sequence_window = Window.partitionBy(coalesce("sequence", -1 - col("id"))).orderBy(
        *sort_keys
    )
    free_space = F.sum(when(is_piece, -col("size")).otherwise(col("size")))
    running_free_space = free_space.over(
        sequence_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    final_free_space = free_space.over(
        sequence_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    return matched.select(
        when(is_piece, col("size")).otherwise(final_free_space).alias("size"),
        "id",
        "is_piece",
        "sequence",
        (capacity - running_free_space - matched["size"]).alias("offset"),
    )
