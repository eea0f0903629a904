"""Streaming jobs that update pair ratios from the tick topic."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    explode,
    lit,
    sequence,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tickloom import scratch
from tickloom.functions import clock
from tickloom.operators.asof import asof_join
from tickloom.operators.messages import decode_valid_ticks
from tickloom.operators.ratios import (
    BARS_PER_MEAN,
    compute_latest_ratios,
    explode_pair_legs,
)
from tickloom.operators.revisions import get_latest_revisions, get_latest_n_per_product
from tickloom.operators.ticks import EVENT_ORDER, filter_by_products
from tickloom.schemas import BAR_KEY, DOUBLE, LONG, STRING, TIME, build_schema
from tickloom.sources.logs import KeyedTable, with_batch_id
from tickloom.sources.tables import ParquetTable, Snapshot
from tickloom.streaming.bars import DEFAULT_TIMING, BarTiming, stream_bar_updates
from tickloom.streaming.runtime import Run, cached

CURRENT_RATIO = build_schema(pair_id=STRING, time=TIME, ratio=DOUBLE)
LEG_TICK = build_schema(
    product_id=STRING, time=TIME, sequence=LONG, price=DOUBLE, msg_offset=LONG
)
TICK_RATIO = build_schema(
    pair_id=STRING,
    msg_offset=LONG,
    time=TIME,
    price=DOUBLE,
    denominator_price=DOUBLE,
    ratio=DOUBLE,
    batch_id=LONG,
)


def track_pair_ratios(
    messages: DataFrame,
    pairs: DataFrame,
    latest_bars: Snapshot,
    ratios: Snapshot,
    run: Run,
    num_bars: int = BARS_PER_MEAN,
    timing: BarTiming = DEFAULT_TIMING,
) -> StreamingQuery:
    """Maintain a `CURRENT_RATIO` table with one row per pair, updated whenever a bar of either leg changes.

    `latest_bars` stores only the latest `num_bars` bars per product, so a batch never scans the full history.
    """

    def process_batch(bar_updates: DataFrame, batch_id: int) -> None:
        revisions = latest_bars.read().unionByName(with_batch_id(bar_updates, batch_id))
        latest_bars.replace(
            get_latest_n_per_product(
                get_latest_revisions(revisions, BAR_KEY), "start_time", num_bars
            )
        )
        ratios.replace(compute_latest_ratios(latest_bars.read(), pairs, num_bars))

    return run.each_batch(stream_bar_updates(messages, timing), process_batch)


def track_tick_ratios(
    messages: DataFrame,
    pairs: DataFrame,
    leg_ticks: ParquetTable,
    ratios: KeyedTable,
    run: Run,
    max_age: timedelta = clock.MINUTE,
) -> StreamingQuery:
    """Upsert a `TICK_RATIO` row for each numerator tick, using the latest denominator price within `max_age`.

    A stream-stream join would match each tick with every denominator tick in that interval and delay the result
    until the watermark passed. Instead, ticks are stored in a date-partitioned `LEG_TICK` table. Ratios are computed
    immediately with an as-of join and recomputed when a nearby denominator tick arrives, however late.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(filter_by_products(batch, explode_pair_legs(pairs))) as new_ticks:
            leg_ticks.append(new_ticks)
            nearby_ticks = _read_nearby_ticks(leg_ticks, new_ticks, max_age)
            if nearby_ticks is not None:
                stale_slots = scratch.materialize(
                    _find_affected_slots(new_ticks, pairs, max_age), "stale-slots"
                )
                ratios.upsert(
                    _compute_tick_ratios(nearby_ticks, stale_slots, max_age), batch_id
                )

    return run.each_batch(decode_valid_ticks(messages), process_batch)


def _read_nearby_ticks(
    leg_ticks: ParquetTable, new_ticks: DataFrame, max_age: timedelta
) -> DataFrame | None:
    """Read stored ticks that may be within one slot of a new tick, or return None if there are no new ticks.

    The added `slot` column is the start of each tick's time bucket of length `max_age`.
    """
    slot = clock.floor_time("time", max_age)
    start = clock.shift(slot, -max_age)
    end = clock.shift(slot, 2 * max_age)
    tick_days = new_ticks.withColumn(
        "day", explode(sequence(clock.utc_epoch_day(start), clock.utc_epoch_day(end)))
    )
    days, min_start_micros = tick_days.agg(
        collect_set("day"), unix_micros(F.min(start))
    ).first()
    if not days:
        return None
    nearby_ticks = leg_ticks.read(days).filter(
        col("time") >= timestamp_micros(lit(min_start_micros))
    )
    return nearby_ticks.withColumn("slot", slot)


def _find_affected_slots(
    new_ticks: DataFrame, pairs: DataFrame, max_age: timedelta
) -> DataFrame:
    """Return each pair's slots where new ticks can change a ratio. A denominator tick also affects the next slot."""
    slots = new_ticks.select(
        "product_id", clock.floor_time("time", max_age).alias("slot")
    ).distinct()
    next_slot = when(
        col("product_id") == col("denominator"), clock.shift("slot", max_age)
    )
    affected = explode(array_compact(array("slot", next_slot)))
    return (
        explode_pair_legs(pairs)
        .join(slots, "product_id")
        .select(*pairs.columns, affected.alias("slot"))
        .distinct()
    )


def _compute_tick_ratios(
    ticks: DataFrame, stale_slots: DataFrame, max_age: timedelta
) -> DataFrame:
    numerators = ticks.withColumnRenamed("product_id", "numerator").join(
        stale_slots, ["numerator", "slot"]
    )
    keys = stale_slots.select(
        "denominator",
        explode(array("slot", clock.shift("slot", -max_age))).alias("slot"),
    )
    denominators = ticks.withColumnRenamed("product_id", "denominator").join(
        keys, keys.columns, "left_semi"
    )
    joined = asof_join(
        numerators.select("denominator", "pair_id", "msg_offset", "time", "price"),
        denominators.select("denominator", *EVENT_ORDER, "msg_offset"),
        "denominator",
        "time",
    )
    fresh_price = when(
        col("quote.time") >= clock.shift("time", -max_age), col("quote.price")
    )
    return joined.withColumns(
        {"denominator_price": fresh_price, "ratio": try_divide("price", fresh_price)}
    )
