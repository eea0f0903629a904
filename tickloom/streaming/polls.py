"""Compute each tracked pair's ratio at fixed intervals, even when no new ticks arrive.

Polls are numbered from 0, and each tick is assigned to the first poll at or after its arrival. The stream stores
partial bars keyed by poll number, so any number of due polls can be computed in one pass, each using only the
ticks that had arrived by then. Processing a backlog therefore yields the same ratios as running live.
"""

import time
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lead,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tickloom import scratch
from tickloom.functions import clock
from tickloom.functions.numbers import floor_div
from tickloom.operators.bars import (
    PARTIAL_BAR_SCHEMA,
    PRICE_POINT_SCHEMA,
    build_partial_bars,
)
from tickloom.operators.messages import CORE_FIELDS, decode_ticks
from tickloom.operators.ratios import (
    BARS_PER_MEAN,
    divide_means,
    compute_point_in_time_means,
    explode_pair_legs,
)
from tickloom.operators.revisions import get_latest_n_per_product
from tickloom.operators.series import Series, explode_steps
from tickloom.operators.ticks import filter_by_products, filter_valid_ticks
from tickloom.schemas import BAR_KEY, DOUBLE, LONG, STRING, TIME, build_schema
from tickloom.sources.workspace import Workspace
from tickloom.streaming.runtime import Run, cached, supervise_queries

# In this schema, `batch_id` holds the poll number.
POLLED_RATIO = build_schema(
    pair_id=STRING, polled_at=TIME, time=TIME, ratio=DOUBLE, batch_id=LONG
)

_BAR_CLOSE = build_schema(
    product_id=STRING,
    start_time=TIME,
    end_time=TIME,
    poll=LONG,
    last=PRICE_POINT_SCHEMA,
)
_POLLS_PER_BLOCK = 4096


@dataclass(frozen=True)
class PollSchedule:
    """The delay from the first message to the first poll, and the interval between polls."""

    warm_up: timedelta = timedelta(minutes=3)
    every: timedelta = clock.MINUTE


DEFAULT_SCHEDULE = PollSchedule()


class RatioPoller:
    """Maintains two logs in a workspace: `bars` (`PARTIAL_BAR_SCHEMA`) and `ratios` (`POLLED_RATIO`)."""

    def __init__(
        self,
        workspace: Workspace,
        pairs: DataFrame,
        schedule: PollSchedule = DEFAULT_SCHEDULE,
        count: int = BARS_PER_MEAN,
    ):
        self._pairs = pairs
        self._schedule = schedule
        self._count = count
        self.bars = workspace.log(
            "bars",
            build_schema(PARTIAL_BAR_SCHEMA, poll=LONG, batch_id=LONG),
            [*BAR_KEY, "poll"],
            "start_time",
        )
        self.ratios = workspace.log(
            "ratios", POLLED_RATIO, ["pair_id"], dated_by="polled_at"
        )
        # State needed by future polls: closing prices not yet polled, plus a lookback of the latest earlier ones.
        self._closes = workspace.snapshot("closes", _BAR_CLOSE)
        self._arrivals = workspace.snapshot(
            "arrivals", build_schema(first_micros=LONG, last_micros=LONG)
        )
        self._progress = workspace.snapshot("progress", build_schema(next_poll=LONG))

    def run(self, messages: DataFrame, run: Run) -> None:
        """Poll up to the backlog's last arrival time or, in live mode, by wall-clock time.

        If any query fails, stop all queries and raise.
        """

        def start_store_query() -> StreamingQuery:
            ticks = decode_ticks(messages, CORE_FIELDS).select(
                "received_at", *CORE_FIELDS
            )
            return run.part("store").each_batch(ticks, self._store)

        def start_poll_query() -> StreamingQuery:
            spark = messages.sparkSession
            interval = self._schedule.every
            return run.part("poll").repeat(
                spark, lambda: self.poll(time.time_ns() // 1000), interval
            )

        supervise_queries(
            [start_store_query, start_poll_query] if run.live else [start_store_query]
        )
        with scratch.scope():
            self.poll()

    def poll(self, now_micros: int | None = None) -> None:
        """Append ratios for all pending polls due by `now_micros`, which defaults to the last arrival time."""
        arrival_range = self._arrivals.read().dropna().first()
        if arrival_range is None:
            return
        origin = arrival_range.first_micros + clock.micros(self._schedule.warm_up)
        interval = clock.micros(self._schedule.every)
        first_poll = self._next_poll()
        last_poll = ((now_micros or arrival_range.last_micros) - origin) // interval
        if last_poll < first_poll:
            return
        ratios = divide_means(
            self._means(first_poll, last_poll), self._pairs, "batch_id"
        )
        self.ratios.table.append(
            ratios.withColumn(
                "polled_at", timestamp_micros(col("batch_id") * interval + origin)
            )
        )
        self._progress.replace(
            ratios.sparkSession.range(last_poll + 1, last_poll + 2).toDF("next_poll")
        )

    def _next_poll(self) -> int:
        progress = self._progress.read().first()
        return 0 if progress is None else progress.next_poll

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as ticks:
            received_micros = unix_micros("received_at")
            arrivals = self._arrivals.read().union(
                ticks.select(received_micros, received_micros)
            )
            arrival_range = arrivals.agg(
                F.min("first_micros").alias("first_micros"),
                F.max("last_micros").alias("last_micros"),
            )
            # The poll schedule is anchored to the first non-empty batch.
            anchor = self._arrivals.read().dropna().first() or arrival_range.first()
            if anchor.first_micros is None:
                return
            elapsed_micros = (
                received_micros
                - anchor.first_micros
                - clock.micros(self._schedule.warm_up)
            )
            poll_number = greatest(
                -floor_div(-elapsed_micros, clock.micros(self._schedule.every)), lit(0)
            )
            partial_bars = build_partial_bars(
                filter_valid_ticks(ticks).withColumn("poll", poll_number),
                apart=["poll"],
            )
            partial_bars = scratch.materialize(partial_bars, "parts")
            self.bars.append(partial_bars, batch_id)
            closes = self._closes.read().union(partial_bars.select(*_BAR_CLOSE.names))
            self._closes.replace(self._needed(closes, self._next_poll()))
            self._arrivals.replace(
                arrival_range.withColumn(
                    "first_micros", lit(anchor.first_micros).cast(LONG)
                )
            )

    def _needed(self, closes: DataFrame, first_poll: int) -> DataFrame:
        """Prune closing prices to those needed from `first_poll` onward, keeping one per bar and poll.

        Rows from earlier polls are reassigned to `first_poll`.
        """
        compacted = closes.groupBy(
            *BAR_KEY, "end_time", greatest("poll", lit(first_poll)).alias("poll")
        )
        compacted = compacted.agg(F.max("last").alias("last"))
        lookback = get_latest_n_per_product(
            compacted.filter(col("poll") == first_poll), "start_time", self._count
        )
        return compacted.filter(col("poll") > first_poll).union(
            lookback.drop("recency")
        )

    def _means(self, first_poll: int, last_poll: int) -> DataFrame:
        """Return each leg's `mean` and latest bar end `time`, forward-filled to each poll (`batch_id`) in the range."""
        closes = filter_by_products(
            self._closes.read().filter(col("poll") <= last_poll),
            explode_pair_legs(self._pairs),
        )
        close_price = F.max("last").over(Window.partitionBy(*BAR_KEY).orderBy("poll"))[
            "price"
        ]
        revisions = self._needed(closes, first_poll).withColumns(
            {"close": close_price, "batch_id": col("poll")}
        )
        mean_updates = scratch.materialize(
            compute_point_in_time_means(revisions, self._count), "means"
        )

        def get_next_change(window: WindowSpec) -> dict[str, Column]:
            return {
                "next_change": coalesce(
                    lead("batch_id").over(window), lit(last_poll + 1)
                )
            }

        validity_ranges = Series.by_counter(
            mean_updates, ["product_id"], ["batch_id"], _POLLS_PER_BLOCK
        ).rolling(get_next_change, after=1)
        filled_means = explode_steps(
            validity_ranges.rows,
            ["product_id", "batch_id"],
            col("next_change") - col("batch_id") - 1,
        )
        return filled_means.select(
            "product_id",
            (col("batch_id") + col("steps")).alias("batch_id"),
            "time",
            "mean",
        )
