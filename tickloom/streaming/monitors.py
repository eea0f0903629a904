"""Tick topic monitors: trade volume, price move alerts, activity sessions and feed health.

Counts are logged as partial aggregates per micro-batch. Readers sum them over the days they need.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    current_timestamp,
    lag,
    length,
    lit,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions import clock
from tickloom.operators.messages import CORE_FIELDS, decode_ticks, decode_valid_ticks
from tickloom.operators.series import Series
from tickloom.operators.ticks import is_valid_tick, trade_size
from tickloom.schemas import BAR_KEY, DOUBLE, LONG, STRING, TIME, build_schema
from tickloom.sources.logs import BatchLog, KeyedTable
from tickloom.streaming.bars import (
    DEFAULT_TIMING,
    BarTiming,
    with_shifted_watermark,
    restore_event_times,
)
from tickloom.streaming.runtime import Run

VOLUME = build_schema(
    product_id=STRING, start_time=TIME, trades=LONG, volume=DOUBLE, batch_id=LONG
)
ALERT = build_schema(
    product_id=STRING,
    window_start=TIME,
    window_end=TIME,
    low=DOUBLE,
    high=DOUBLE,
    batch_id=LONG,
)
ACTIVITY = build_schema(
    product_id=STRING, first_time=TIME, last_time=TIME, messages=LONG, batch_id=LONG
)
TRAFFIC = build_schema(
    minute_start=TIME,
    product_id=STRING,
    messages=LONG,
    total_bytes=LONG,
    max_delay_micros=LONG,
    batch_id=LONG,
)

SESSION_GAP = timedelta(minutes=5)


def log_trade_volume(
    messages: DataFrame, log: BatchLog, run: Run, timing: BarTiming = DEFAULT_TIMING
) -> StreamingQuery:
    """Append the count and volume of trades first seen in each micro-batch to a `VOLUME` log.

    Ticks are deduplicated on product, sequence, time, price and size. This uses an aggregation because
    `dropDuplicates` would shuffle every copy of a heavily duplicated message to one task. Deduplication state
    is kept until the trade's bar closes.
    """
    ticks = with_shifted_watermark(decode_valid_ticks(messages, "last_size"), timing)
    grouped_ticks = ticks.withColumn("batch_time", current_timestamp()).groupBy(
        F.window("time", clock.format_duration(timing.width)),
        "product_id",
        "sequence",
        unix_micros("time"),
        "price",
        trade_size().alias("size"),
    )
    unique_trades = grouped_ticks.agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )

    def write_batch(new_trades: DataFrame, batch_id: int) -> None:
        trades_by_bar = restore_event_times(new_trades, timing, "start_time").groupBy(
            *BAR_KEY
        )
        log.append(
            trades_by_bar.agg(
                count("*").alias("trades"), F.sum("size").alias("volume")
            ),
            batch_id,
        )

    start_time = col("window.start").alias("start_time")
    return run.each_batch(
        unique_trades.filter("is_new").select("product_id", start_time, "size"),
        write_batch,
    )


def aggregate_trade_volumes(volume_log: DataFrame) -> DataFrame:
    """Sum trade counts and volume per product and bar."""
    return volume_log.groupBy(*BAR_KEY).agg(
        F.sum("trades").alias("trades"), F.sum("volume").alias("volume")
    )


def upsert_price_move_alerts(
    messages: DataFrame,
    alerts: KeyedTable,
    run: Run,
    window_duration: timedelta = timedelta(minutes=5),
    threshold: float = 1.005,
    timing: BarTiming = DEFAULT_TIMING,
) -> StreamingQuery:
    """Upsert an `ALERT` row as soon as the high/low ratio exceeds `threshold` in a window that slides by one bar.

    A window's price range can only widen, so alerts never need to be retracted.
    """
    ticks = with_shifted_watermark(
        decode_valid_ticks(messages).filter(col("price") > 0), timing
    )
    window = F.window(
        "time",
        clock.format_duration(window_duration),
        clock.format_duration(timing.width),
    )
    price_ranges = ticks.groupBy("product_id", window).agg(
        F.min("price").alias("low"), F.max("price").alias("high")
    )
    breaches = price_ranges.filter(col("high") / col("low") > threshold).withColumns(
        {"window_start": col("window.start"), "window_end": col("window.end")}
    )
    return run.each_batch(
        restore_event_times(breaches, timing, "window_start", "window_end"),
        alerts.upsert,
    )


def log_activity(
    messages: DataFrame, log: BatchLog, run: Run, gap: timedelta = SESSION_GAP
) -> StreamingQuery:
    """Append first and last tick times and message counts per product and `gap`-sized bucket to an `ACTIVITY` log.

    Ticks in the same time bucket always belong to the same session. Unlike Spark's session windows, buckets
    pre-aggregate high-volume products before the shuffle and accept arbitrarily late ticks.
    """

    def write_batch(ticks: DataFrame, batch_id: int) -> None:
        intervals = ticks.withColumns(
            {"first_time": col("time"), "last_time": col("time"), "messages": lit(1)}
        )
        log.append(
            _merge_activity(intervals, clock.floor_time("first_time", gap)), batch_id
        )

    return run.each_batch(decode_valid_ticks(messages), write_batch)


def sessionize_activity(
    activity_log: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Group each product's activity into sessions of ticks at most `gap` apart, including the still-open session."""

    def flag_session_start(window: WindowSpec) -> dict[str, Column]:
        idle_micros = clock.micros_between(lag("last_time").over(window), "first_time")
        return {"opens": when(idle_micros <= clock.micros(gap), 0).otherwise(1)}

    buckets = _merge_activity(activity_log, clock.floor_time("first_time", gap))
    flagged_buckets = Series.by_day(buckets, ["product_id"], "first_time").rolling(
        flag_session_start, before=1
    )
    return _merge_activity(
        flagged_buckets.running(sums={"session": col("opens")}).rows, col("session")
    )


def log_traffic(messages: DataFrame, log: BatchLog, run: Run) -> StreamingQuery:
    """Append metrics per arrival minute and product to a `TRAFFIC` log. Invalid messages get a null `product_id`."""
    is_valid = is_valid_tick()
    message_metrics = decode_ticks(messages, CORE_FIELDS).select(
        clock.floor_time("received_at", clock.MINUTE).alias("minute_start"),
        when(is_valid, col("product_id")).alias("product_id"),
        zeroifnull(length("value")).alias("bytes"),
        when(is_valid, clock.micros_between("time", "received_at")).alias("delay"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = batch_df.groupBy("minute_start", "product_id").agg(
            count("*").alias("messages"),
            F.sum("bytes").alias("total_bytes"),
            F.max("delay").alias("max_delay_micros"),
        )
        log.append(totals, batch_id)

    return run.each_batch(message_metrics, write_batch)


def compute_feed_health(traffic_log: DataFrame) -> DataFrame:
    """Compute message count, total bytes, valid ticks, active products and max delay per arrival minute."""
    return traffic_log.groupBy("minute_start").agg(
        F.sum("messages").alias("messages"),
        F.sum("total_bytes").alias("total_bytes"),
        F.sum(when(col("product_id").isNotNull(), col("messages")).otherwise(0)).alias(
            "valid_ticks"
        ),
        count_distinct("product_id").alias("active_products"),
        F.max("max_delay_micros").alias("max_delay_micros"),
    )


def _merge_activity(intervals: DataFrame, group_key: Column) -> DataFrame:
    merged = intervals.groupBy("product_id", group_key.alias("group")).agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("messages").alias("messages"),
    )
    return merged.drop("group")
