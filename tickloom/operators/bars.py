"""Build OHLC bars from ticks, and compact, resample and gap-fill stored bars."""

import functools
import operator
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tickloom.functions import clock
from tickloom.functions.numbers import floor_div, is_finite
from tickloom.operators.revisions import deduplicate_revisions, get_latest_revisions
from tickloom.operators.series import Series, explode_steps
from tickloom.operators.ticks import EVENT_ORDER, deduplicate_ticks, trade_size
from tickloom.schemas import (
    BAR_KEY,
    DOUBLE,
    LONG,
    OHLC_COLUMNS,
    STRING,
    TIME,
    build_schema,
)

# Bar periods available on the chart, in minutes.
CHART_PERIODS = (5, 15, 30)

# Partial aggregate over a subset of a bar's ticks. The merged bar does not depend on how the ticks were split.
PRICE_POINT_SCHEMA = build_schema(time=TIME, sequence=LONG, price=DOUBLE)
PARTIAL_BAR_SCHEMA = build_schema(
    build_schema(product_id=STRING, start_time=TIME, end_time=TIME),
    build_schema(
        first=PRICE_POINT_SCHEMA,
        low=DOUBLE,
        high=DOUBLE,
        last=PRICE_POINT_SCHEMA,
        ticks=LONG,
    ),
)


def tick_ohlc_aggregates() -> list[Column]:
    """Return the open, low, high and close aggregates for a group of ticks, using event order."""
    price_point = struct(*EVENT_ORDER)
    return [
        F.min(price_point)["price"].alias("open"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
        F.max(price_point)["price"].alias("close"),
    ]


def has_finite_prices() -> Column:
    """Return a predicate that all four OHLC prices are finite. Treat a null result as false."""
    return functools.reduce(operator.and_, map(is_finite, OHLC_COLUMNS))


def build_bars(
    ticks: DataFrame, width: timedelta = clock.MINUTE, extra: Sequence[Column] = ()
) -> DataFrame:
    """Build one bar per product and non-empty window, with any `extra` aggregates. Supports streaming input."""
    window = F.window("time", clock.format_duration(width))
    bars = ticks.groupBy("product_id", window).agg(*tick_ohlc_aggregates(), *extra)
    bounds = [
        col("window.start").alias("start_time"),
        col("window.end").alias("end_time"),
    ]
    return bars.select(
        "product_id", *bounds, *bars.drop("product_id", "window").columns
    )


def build_partial_bars(
    ticks: DataFrame, width: timedelta = clock.MINUTE, apart: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ticks into `PARTIAL_BAR_SCHEMA` rows, grouped by product, period and any `apart` columns."""
    start = clock.floor_time("time", width)
    price_point = struct(*EVENT_ORDER)
    bounds = [start.alias("start_time"), clock.shift(start, width).alias("end_time")]
    return ticks.groupBy("product_id", *bounds, *apart).agg(
        F.min(price_point).alias("first"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
        F.max(price_point).alias("last"),
        count("*").alias("ticks"),
    )


def merge_partial_bars(
    partial_bars: DataFrame, extra: Sequence[Column] = ()
) -> DataFrame:
    """Merge `PARTIAL_BAR_SCHEMA` rows into bars, with any `extra` aggregates."""
    return partial_bars.groupBy(*BAR_KEY, "end_time").agg(
        F.min("first")["price"].alias("open"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.max("last")["price"].alias("close"),
        *extra,
    )


def rebuild_bars(
    ticks: DataFrame, missed_ticks: DataFrame, width: timedelta = clock.MINUTE
) -> DataFrame:
    """Recompute only the bars affected by `missed_ticks`, using all ticks, and count the missed ticks per bar."""
    start = clock.floor_time("time", width).alias("start_time")
    missed_counts = missed_ticks.groupBy("product_id", start).agg(
        count("*").alias("missed_ticks")
    )
    affected_ticks = ticks.select("*", start).join(missed_counts, list(BAR_KEY))
    return build_bars(
        affected_ticks, width, [F.max("missed_ticks").alias("missed_ticks")]
    )


def format_bar_times(bars: DataFrame) -> DataFrame:
    """Format bar start and end times as UTC strings for the dashboard."""
    return bars.withColumns(
        {name: clock.format_utc_time(name) for name in ("start_time", "end_time")}
    )


def build_volume_bars(ticks: DataFrame, width: timedelta = clock.MINUTE) -> DataFrame:
    """Build bars with trade count, volume, buy volume and VWAP, deduplicating ticks first."""
    trades = ticks.select(
        "product_id",
        "arrival_id",
        *EVENT_ORDER,
        trade_size().alias("size"),
        (col("side") == "buy").alias("is_buy"),
    )
    size = col("size")
    volume_aggregates = [
        count("*").alias("trades"),
        F.sum(size).alias("volume"),
        F.sum(when(col("is_buy"), size).otherwise(0.0)).alias("buy_volume"),
        try_divide(F.sum(size * col("price")), F.sum(size)).alias("vwap"),
    ]
    return build_bars(deduplicate_ticks(trades), width, volume_aggregates)


def build_tick_count_bars(ticks: DataFrame, ticks_per_bar: int = 100) -> DataFrame:
    """Deduplicate ticks and build bars of `ticks_per_bar` ticks, numbered from 0 per product."""
    order_columns = [*EVENT_ORDER, "arrival_id"]
    unique_ticks = deduplicate_ticks(ticks.select("product_id", *order_columns))
    numbered = (
        Series.by_volume(unique_ticks, ["product_id"], order_columns)
        .numbered("position")
        .rows
    )
    return numbered.groupBy(
        "product_id", floor_div(col("position") - 1, ticks_per_bar).alias("bar_number")
    ).agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        *tick_ohlc_aggregates(),
        count("*").alias("tick_count"),
    )


def rank_daily_gains(ticks: DataFrame) -> DataFrame:
    """Build daily bars ranked from 1 per day by descending `growth` (close / open). Expects positive prices."""
    growth = col("close") / col("open")
    daily_bars = build_bars(ticks, clock.DAY).select(
        clock.utc_date("start_time").alias("trade_date"),
        "product_id",
        *OHLC_COLUMNS,
        growth.alias("growth"),
        (-growth).alias("decline"),
    )
    ranking = Series.by_volume(daily_bars, ["trade_date"], ["decline", "product_id"])
    return ranking.numbered("gain_rank").rows.drop("decline")


def get_current_bars(bar_log: DataFrame) -> DataFrame:
    """Return the latest revision of each stored bar."""
    return get_latest_revisions(bar_log, BAR_KEY).drop("batch_id")


def compact_bars(bar_log: DataFrame) -> DataFrame:
    """Return the latest revision of each bar, with its batch ID and the number of batches that wrote the bar."""
    return get_latest_revisions(
        deduplicate_revisions(bar_log, BAR_KEY),
        BAR_KEY,
        extra=[count("*").alias("revisions")],
    )


def assign_periods(bars: DataFrame, periods: Sequence[int]) -> DataFrame:
    """Explode each bar into one row per `period_minutes`, adding the end of the period containing its start."""
    width = clock.minutes("period_minutes")
    exploded = bars.withColumn("period_minutes", explode(lit(list(periods))))
    return exploded.withColumn(
        "period_end", clock.shift(clock.floor_time("start_time", width), width)
    )


def aggregate_periods(assigned_bars: DataFrame) -> DataFrame:
    """Aggregate `assign_periods` output into one bar per product and period. `bars` counts the source bars."""
    aggregated = assigned_bars.groupBy(
        "period_minutes", "product_id", "period_end"
    ).agg(
        min_by("open", "start_time").alias("open"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        max_by("close", "start_time").alias("close"),
        count("*").alias("bars"),
    )
    return aggregated.select(
        "period_minutes",
        "product_id",
        clock.shift("period_end", -clock.minutes("period_minutes")).alias("start_time"),
        col("period_end").alias("end_time", metadata={}),
        *OHLC_COLUMNS,
        "bars",
    )


def roll_up_bars(bars: DataFrame, periods: Sequence[int] = CHART_PERIODS) -> DataFrame:
    """Resample bars to all `periods` in one shuffle, excluding bars with a null or non-finite price."""
    return aggregate_periods(assign_periods(bars.filter(has_finite_prices()), periods))


def fill_gaps(bars: DataFrame, step: timedelta = clock.MINUTE) -> DataFrame:
    """Keep bars with a finite close and forward-fill gaps with flat bars at the last close, flagged `filled`."""
    valid_bars = bars.filter(is_finite("close")).select(*BAR_KEY, *OHLC_COLUMNS)
    with_next_start = Series.by_day(valid_bars, ["product_id"], "start_time").rolling(
        lambda window: {"next_start": lead("start_time").over(window)}, after=1
    )
    missing_steps = floor_div(
        clock.micros_between("start_time", "next_start") - 1, clock.micros(step)
    )
    is_filled = col("steps") > 0
    return explode_steps(
        with_next_start.rows, BAR_KEY, zeroifnull(missing_steps)
    ).select(
        "product_id",
        clock.shift("start_time", col("steps") * clock.micros(step)).alias(
            "start_time"
        ),
        *[
            when(is_filled, col("close")).otherwise(col(name)).alias(name)
            for name in OHLC_COLUMNS
        ],
        is_filled.alias("filled"),
    )
