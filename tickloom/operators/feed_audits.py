"""Data quality checks for the tick feed: late, out-of-order, missing, duplicate and outlier ticks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    get,
    greatest,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    try_divide,
)

from tickloom.functions import clock
from tickloom.functions.numbers import BASIS_POINTS, finite_or_null
from tickloom.operators.bars import build_bars
from tickloom.operators.series import Series
from tickloom.operators.ticks import DELIVERY_ORDER, filter_by_products
from tickloom.schemas import BAR_KEY, OHLC_COLUMNS


def count_late_ticks(
    ticks: DataFrame, watermark_delays: Sequence[int] = (0, 1, 5, 15, 60)
) -> DataFrame:
    """Count ticks that would arrive after their bar was finalized, per product and watermark delay in minutes.

    Stream time is the maximum event time seen so far across all products. Including the current tick in
    that maximum is safe, because a tick cannot finalize its own bar.
    """
    arrivals = Series.by_volume(
        ticks.select("arrival_id", "product_id", "time"), [], ["arrival_id"]
    )
    with_stream_time = arrivals.running(maxima={"stream_time": col("time")}).rows
    bar_end = clock.shift(clock.floor_time("time", clock.MINUTE), clock.MINUTE)
    lateness = clock.micros_between(bar_end, "stream_time")
    bar_counts = with_stream_time.groupBy("product_id", bar_end.alias("end_time")).agg(
        count("*").alias("ticks"),
        *[
            count_if(lateness >= clock.micros(delay * clock.MINUTE)).alias(
                f"lost_{delay}"
            )
            for delay in watermark_delays
        ],
    )
    delay_stats = [
        struct(
            lit(delay).alias("allowance_minutes"),
            F.sum("ticks").alias("tick_count"),
            F.sum(f"lost_{delay}").alias("lost_ticks"),
            count_if(col(f"lost_{delay}") > 0).alias("affected_bars"),
        )
        for delay in watermark_delays
    ]
    product_stats = bar_counts.groupBy("product_id").agg(
        array(*delay_stats).alias("outcomes")
    )
    return product_stats.select("product_id", inline("outcomes"))


def find_misordered_bars(ticks: DataFrame) -> DataFrame:
    """Find minute bars whose open or close differs between event order and arrival order."""
    arrival_aggregates = [
        min_by("price", "arrival_id").alias("arrival_open"),
        max_by("price", "arrival_id").alias("arrival_close"),
        count("*").alias("tick_count"),
    ]
    has_mismatch = (col("open") != col("arrival_open")) | (
        col("close") != col("arrival_close")
    )
    bars = build_bars(ticks, extra=arrival_aggregates).filter(has_mismatch)
    return bars.select(
        *BAR_KEY, "open", "close", "arrival_open", "arrival_close", "tick_count"
    )


def find_trade_id_gaps(trades: DataFrame) -> DataFrame:
    """Find ranges of missing trade IDs, with the timestamps of the trades before and after each gap."""
    received_ids = trades.groupBy("product_id", "trade_id").agg(
        F.min("time").alias("earliest"), F.max("time").alias("latest")
    )

    def gap_start_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "first_missing": lag("trade_id").over(window) + 1,
            "time_before": lag("latest").over(window),
        }

    series = Series.by_volume(received_ids, ["product_id"], ["trade_id"])
    gaps = series.rolling(gap_start_columns, before=1).rows.filter(
        col("first_missing") < col("trade_id")
    )
    return gaps.select(
        "product_id",
        "first_missing",
        (col("trade_id") - 1).alias("last_missing"),
        "time_before",
        col("earliest").alias("time_after"),
    )


def find_duplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Find sequence numbers delivered more than once, flagging conflicts in time, price, side or size."""
    payload = struct("time", "price", "side", "last_size")
    by_sequence = ticks.filter(col("sequence").isNotNull()).groupBy(
        "product_id", "sequence"
    )
    return by_sequence.agg(
        count("*").alias("deliveries"),
        F.min("arrival_id").alias("first_arrival_id"),
        F.max("arrival_id").alias("last_arrival_id"),
        min_by("price", "arrival_id").alias("first_price"),
        max_by("price", "arrival_id").alias("last_price"),
        (F.min(payload) < F.max(payload)).alias("conflicting"),
    ).filter(col("deliveries") > 1)


def find_price_spikes(
    ticks: DataFrame, radius: int = 5, tolerance: float = 0.05
) -> DataFrame:
    """Find ticks whose price deviates from the centred rolling median by more than the relative `tolerance`."""

    def collect_prices(window: WindowSpec) -> dict[str, Column]:
        return {
            "nearby": collect_list("price").over(window.rowsBetween(-radius, radius))
        }

    series = Series.by_volume(
        ticks.select("product_id", *DELIVERY_ORDER, "price"),
        ["product_id"],
        DELIVERY_ORDER,
    )
    full_windows = series.rolling(collect_prices, radius, radius).rows.filter(
        size("nearby") == 2 * radius + 1
    )
    median = get(sort_array("nearby"), radius).alias("median_price")
    with_median = full_windows.select(
        "arrival_id", "product_id", "time", "price", median
    )
    return with_median.filter(
        F.abs(col("price") - col("median_price")) > tolerance * F.abs("median_price")
    )


def measure_precision_loss(ticks: DataFrame, price_type: str = "float") -> DataFrame:
    """Measure the precision lost in each product's minute bars when prices are cast to `price_type`.

    Rounding is monotonic, so rounding a bar is equivalent to building it from rounded ticks.
    """
    rounded = {
        name: finite_or_null(col(name).try_cast(price_type).cast("double"))
        for name in OHLC_COLUMNS
    }
    relative_errors = [
        F.abs(try_divide(rounded[name] - col(name), name)) for name in OHLC_COLUMNS
    ]
    return (
        build_bars(ticks)
        .groupBy("product_id")
        .agg(
            count("*").alias("bars"),
            count_if(
                (col("low") < col("high")) & (rounded["low"] == rounded["high"])
            ).alias("flattened_bars"),
            count_if(rounded["low"].isNull() | rounded["high"].isNull()).alias(
                "overflowing_bars"
            ),
            (BASIS_POINTS * F.max(greatest(*relative_errors))).alias("worst_error_bps"),
        )
    )


def summarize_subscription_coverage(
    ticks: DataFrame, subscriptions: DataFrame, products: DataFrame
) -> DataFrame:
    """Report each subscribed product's listing status, tick count, active minutes and event time range."""
    by_minute = filter_by_products(ticks, subscriptions).groupBy(
        "product_id", clock.floor_time("time", clock.MINUTE)
    )
    activity = (
        by_minute.agg(
            count("*").alias("ticks"),
            F.min("time").alias("first"),
            F.max("time").alias("last"),
        )
        .groupBy("product_id")
        .agg(
            F.sum("ticks").alias("tick_count"),
            count("*").alias("active_minutes"),
            F.min("first").alias("first_time"),
            F.max("last").alias("last_time"),
        )
    )
    return (
        subscriptions.select("product_id")
        .distinct()
        .join(
            products.select("product_id", lit(True).alias("listed")),
            "product_id",
            "left",
        )
        .join(activity, "product_id", "left")
        .fillna({"listed": False, "tick_count": 0, "active_minutes": 0})
    )
