"""Streaming jobs that aggregate ticks into bars, store and push bar updates, and write finalized bars."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions import clock
from tickloom.operators.bars import (
    CHART_PERIODS,
    assign_periods,
    build_bars,
    aggregate_periods,
)
from tickloom.operators.messages import decode_ticks_of, decode_valid_ticks, encode_bars
from tickloom.schemas import (
    BAR_SCHEMA,
    BAR_REVISION_SCHEMA,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIME,
    build_schema,
)
from tickloom.sources.logs import BatchLog, KeyedTable, with_batch_id
from tickloom.sources.receivers import Receiver
from tickloom.sources.tables import Snapshot
from tickloom.streaming.runtime import Run, cached

DELIVERED_REVISION = build_schema(BAR_REVISION_SCHEMA, delivery=TIME)
CLOSED_BAR = build_schema(build_schema(period_minutes=INT), BAR_SCHEMA)
STREAM_CLOCK = build_schema(stream_time=TIME, batch_id=LONG)
LATE_TICK = build_schema(
    build_schema(
        msg_offset=LONG,
        product_id=STRING,
        time=TIME,
        sequence=LONG,
        price=DOUBLE,
        delivery=TIME,
    ),
    STREAM_CLOCK,
)


@dataclass(frozen=True)
class BarTiming:
    """Bar width, allowed lateness after a bar ends, and the trigger interval for writes in live mode."""

    width: timedelta = clock.MINUTE
    lateness: timedelta = timedelta(minutes=5)
    store_every: timedelta = clock.MINUTE

    @property
    def head_start(self) -> timedelta:
        """A time offset, in whole bars, that shifts the earliest parseable timestamp (year -9999) past 1970."""
        return self.width * (12_000 * 366 * clock.DAY // self.width)


DEFAULT_TIMING = BarTiming()


def with_shifted_watermark(ticks: DataFrame, timing: BarTiming) -> DataFrame:
    """Add a watermark that closes a window once the max event time is `timing.lateness` past its end.

    Spark's watermark starts at the Unix epoch and would drop earlier events, so `time` is shifted forward here.
    Callers must shift the window bounds back with `restore_event_times`.
    """
    shifted_ticks = ticks.withColumn("time", clock.shift("time", timing.head_start))
    return shifted_ticks.withWatermark("time", clock.format_duration(timing.lateness))


def restore_event_times(df: DataFrame, timing: BarTiming, *time_cols: str) -> DataFrame:
    """Reverse the time shift applied by `with_shifted_watermark` in the given columns."""
    return df.withColumns(
        {name: clock.shift(name, -timing.head_start) for name in time_cols}
    )


def stream_bar_updates(
    messages: DataFrame,
    timing: BarTiming = DEFAULT_TIMING,
    products: Sequence[str] | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Return a stream of bars for the given products (all by default), updating each bar until it closes."""
    ticks = (
        decode_valid_ticks(messages)
        if products is None
        else decode_ticks_of(messages, products)
    )
    bars = build_bars(with_shifted_watermark(ticks, timing), timing.width, extra)
    return restore_event_times(bars, timing, "start_time", "end_time")


def route_bars(
    bars: DataFrame, batch_id: int, tables: Mapping[str, KeyedTable]
) -> None:
    """Upsert a micro-batch of updated bars into the per-product tables."""
    for product, table in tables.items():
        table.upsert(bars.filter(col("product_id") == product), batch_id)


def store_bars(
    messages: DataFrame,
    tables: Mapping[str, KeyedTable],
    run: Run,
    timing: BarTiming = DEFAULT_TIMING,
) -> StreamingQuery:
    """Store bars for every product in `tables`, reading the topic only once."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as bars:
            route_bars(bars, batch_id, tables)

    return run.each_batch(
        stream_bar_updates(messages, timing, list(tables)),
        write_batch,
        timing.store_every,
    )


def push_bars(
    messages: DataFrame,
    products: Sequence[str],
    receiver: Receiver,
    run: Run,
    timing: BarTiming = DEFAULT_TIMING,
) -> StreamingQuery:
    """Push each bar update for the given products to the receiver as soon as it is available."""
    return run.each_batch(
        encode_bars(stream_bar_updates(messages, timing, products)), receiver
    )


def log_revisions(
    messages: DataFrame, log: BatchLog, run: Run, timing: BarTiming = DEFAULT_TIMING
) -> StreamingQuery:
    """Append every bar revision to a `DELIVERED_REVISION` log, with the `delivery` that triggered it."""
    return run.each_batch(
        stream_bar_updates(
            messages, timing, extra=[F.max("delivery").alias("delivery")]
        ),
        log.append,
    )


def quarantine_late_ticks(
    messages: DataFrame,
    quarantine: BatchLog,
    stream_clock: Snapshot,
    run: Run,
    timing: BarTiming = DEFAULT_TIMING,
) -> StreamingQuery:
    """Write ticks that arrive after their bar has closed, which `log_revisions` drops, to a `LATE_TICK` log.

    Spark does not expose rows dropped by a watermark, so the job tracks the max event time in a single-row
    `STREAM_CLOCK` table. That table is written last, so it also serves as the batch's commit marker.
    """
    bar_deadline = clock.shift(
        clock.floor_time("time", timing.width), timing.width + timing.lateness
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        state = (
            stream_clock.read()
            .select("batch_id", unix_micros("stream_time").alias("micros"))
            .first()
        )
        if state is not None and state.batch_id >= batch_id:
            return
        stream_time = timestamp_micros(lit(state and state.micros).cast("long"))
        with cached(batch_df) as ticks:
            quarantine.append(
                ticks.filter(bar_deadline <= stream_time).withColumn(
                    "stream_time", stream_time
                ),
                batch_id,
            )
            new_state = ticks.agg(
                greatest(F.max("time"), stream_time).alias("stream_time")
            )
            stream_clock.replace(with_batch_id(new_state, batch_id))

    return run.each_batch(decode_valid_ticks(messages), write_batch)


def write_closed_bars(
    messages: DataFrame,
    path: str,
    run: Run,
    periods: Sequence[int] = (1, *CHART_PERIODS),
    timing: BarTiming = DEFAULT_TIMING,
) -> StreamingQuery:
    """Append finalized bars for each period (in minutes) to `path` with the `CLOSED_BAR` schema.

    All periods are rolled up from the same closed base bars, so they are always consistent with each other.
    """
    if any(period * clock.MINUTE % timing.width for period in periods):
        raise ValueError(
            f"periods of {periods} minutes are not all multiples of {timing.width}"
        )
    ticks = with_shifted_watermark(decode_valid_ticks(messages), timing)
    base_bars = assign_periods(
        restore_event_times(build_bars(ticks, timing.width), timing, "start_time"),
        periods,
    )
    # Propagate the watermark to `period_end` so that one aggregation can finalize periods of different lengths.
    shifted_bars = base_bars.withColumn(
        "period_end", clock.shift("period_end", timing.head_start)
    )
    period_bars = aggregate_periods(
        shifted_bars.withMetadata("period_end", ticks.schema["time"].metadata)
    )
    closed_bars = restore_event_times(period_bars, timing, "start_time", "end_time")
    return run.append_final(
        closed_bars.select(*CLOSED_BAR.names), path, timing.store_every
    )
