"""Skew-resistant window computations that never process a whole series in one task.

A plain window partitioned by product sends the busiest product's entire history to a single task. A `Series`
splits each key's rows into consecutive blocks and evaluates the window per block. Context from other blocks,
such as adjacent rows or the running total of preceding blocks, is derived from small per-block summaries and
added as temporary overlap rows, which are dropped afterwards. Results match those of the plain window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lag,
    least,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    struct,
)

from tickloom import scratch
from tickloom.functions.clock import utc_date
from tickloom.functions.numbers import floor_div
from tickloom.session import get_shuffle_partitions

BLOCK_COLUMN = "_block"
_OVERLAP_COLUMN = "_lent"
_STEPS_PER_CHUNK = 10_000


@dataclass(frozen=True)
class Series:
    """Rows grouped by `keys` and sorted ascending by `order`, nulls first. `order` must be unique within a key.

    With no `keys`, the whole table is one series. Even then, only the block summaries go to a single task.
    """

    blocked: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    # Set when each block is sized for one task. Hash partitioning would put several such blocks in the same task.
    tasks: int | None = None

    @classmethod
    def by_day(
        cls, df: DataFrame, keys: Sequence[str], time_column: str, *tie_breakers: str
    ) -> "Series":
        """Create a series with one block per UTC day, for per-minute data such as bars and ratios."""
        return cls(
            df.withColumn(BLOCK_COLUMN, utc_date(time_column)),
            keys,
            [time_column, *tie_breakers],
        )

    @classmethod
    def by_counter(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], width: int
    ) -> "Series":
        """Create a series ordered first by a counter, with one block per `width` consecutive counter values."""
        return cls(df.withColumn(BLOCK_COLUMN, floor_div(order[0], width)), keys, order)

    @classmethod
    def by_volume(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Series":
        """Create a series whose blocks are evenly sized range partitions, for data of any density such as ticks.

        Partition bounds are sampled, so the rows are materialized once to give every consumer the same
        blocks. Select only the required columns first.
        """
        partitioned = df.repartitionByRange(*keys, *order).withColumn(
            BLOCK_COLUMN, spark_partition_id()
        )
        blocked = scratch.materialize(partitioned, "series")
        return cls(blocked, keys, order, tasks=len(blocked.inputFiles()))

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns computed so far, without the block column."""
        return self.blocked.drop(BLOCK_COLUMN)

    @property
    def within_block(self) -> WindowSpec:
        """The ordered window partitioned by key and block."""
        return Window.partitionBy(*self.keys, BLOCK_COLUMN).orderBy(*self.order)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Series":
        """Apply a transformation that filters rows or adds columns."""
        return replace(self, blocked=func(self.blocked))

    def rolling(
        self,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
        before: int = 0,
        after: int = 0,
    ) -> "Series":
        """Add window columns that use at most `before` preceding and `after` following rows, regardless of gaps."""
        overlaps = [
            self._margin(num_rows, lookahead)
            for num_rows, lookahead in ((before, False), (after, True))
            if num_rows
        ]
        return self.borrowing(
            overlaps, lambda df: df.withColumns(build_columns(self.within_block))
        )

    def running(
        self,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
    ) -> "Series":
        """Add cumulative sums and maxima per key, including the current row. Nulls are ignored."""
        input_columns = {**(sums or {}), **(maxima or {})}
        aggregates = {
            name: F.sum(name) if name in (sums or {}) else F.max(name)
            for name in input_columns
        }
        with_inputs = self.transform(lambda df: df.withColumns(input_columns))

        preceding_blocks = (
            Window.partitionBy(*self.keys)
            .orderBy(BLOCK_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggregates = (
            with_inputs.blocked.groupBy(*self.keys, BLOCK_COLUMN)
            .agg(*[agg.alias(name) for name, agg in aggregates.items()])
            .withColumns(
                {name: agg.over(preceding_blocks) for name, agg in aggregates.items()}
            )
        )
        cumulative_window = (
            Window.partitionBy(*self.keys, BLOCK_COLUMN)
            .orderBy(desc(_OVERLAP_COLUMN), *self.order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        cumulative_columns = {
            name: agg.over(cumulative_window) for name, agg in aggregates.items()
        }
        return with_inputs.borrowing(
            [prefix_aggregates], lambda df: df.withColumns(cumulative_columns)
        )

    def numbered(self, column_name: str) -> "Series":
        """Add a one-based row number within each key."""
        return self.running(sums={column_name: lit(1).cast("long")})

    def borrowing(
        self, overlaps: Sequence[DataFrame], func: Callable[[DataFrame], DataFrame]
    ) -> "Series":
        """Pad the blocks with the rows in `overlaps`, apply `func`, then drop the overlap rows."""
        padded = self.blocked.withColumn(_OVERLAP_COLUMN, lit(False))
        for overlap in overlaps:
            padded = padded.unionByName(
                overlap.withColumn(_OVERLAP_COLUMN, lit(True)), allowMissingColumns=True
            )
        if self.tasks:
            padded = padded.repartitionById(self.tasks, BLOCK_COLUMN)
        return replace(
            self,
            blocked=func(padded).filter(~col(_OVERLAP_COLUMN)).drop(_OVERLAP_COLUMN),
        )

    def _margin(self, num_rows: int, lookahead: bool) -> DataFrame:
        """Return the `num_rows` rows before each block, or after it if `lookahead`. They may span several blocks."""
        scan_order, reverse_order = (desc, asc) if lookahead else (asc, desc)
        boundary_window = Window.partitionBy(*self.keys, BLOCK_COLUMN).orderBy(
            *map(reverse_order, self.order)
        )
        boundary_rows = self.blocked.withColumn(
            "_depth", row_number().over(boundary_window)
        ).filter(col("_depth") <= num_rows)

        cross_block_window = Window.partitionBy(*self.keys).orderBy(
            *map(scan_order, self.order)
        )
        adjacent_rows = collect_list(struct(*self.rows.columns)).over(
            cross_block_window.rowsBetween(-num_rows, -1)
        )
        is_block_boundary = lag(BLOCK_COLUMN).over(cross_block_window) != col(
            BLOCK_COLUMN
        )
        overlaps = boundary_rows.select(
            BLOCK_COLUMN,
            adjacent_rows.alias("passed"),
            is_block_boundary.alias("enters"),
        ).filter("enters")
        return overlaps.select(BLOCK_COLUMN, inline("passed"))


def explode_steps(df: DataFrame, keys: Sequence[str], last_step: Column) -> DataFrame:
    """Explode each row into one row per `steps` value from 0 through `last_step`. `keys` must uniquely identify rows.

    Long ranges are split into chunks and repartitioned first, so no single task has to expand a whole range.
    """
    chunks = (
        df.withColumn("_last", last_step)
        .withColumn("_piece", explode(sequence(lit(0), "_last", lit(_STEPS_PER_CHUNK))))
        .repartition(get_shuffle_partitions(df.sparkSession), *keys, "_piece")
    )
    steps = sequence("_piece", least("_last", col("_piece") + _STEPS_PER_CHUNK - 1))
    return chunks.withColumn("steps", explode(steps)).drop("_last", "_piece")
