"""Log returns of bars and the risk metrics derived from them."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    log,
    sqrt,
    struct,
    unix_micros,
    when,
)

from tickloom import scratch
from tickloom.functions import clock
from tickloom.functions.numbers import is_positive
from tickloom.operators.series import Series
from tickloom.schemas import BAR_KEY


def select_positive_closes(bars: DataFrame) -> DataFrame:
    """Select the product, start time and close of bars with a finite, positive close."""
    return bars.filter(is_positive("close")).select(*BAR_KEY, "close")


def with_previous_value(
    bars: DataFrame, value_column: str, interval: timedelta = clock.MINUTE
) -> DataFrame:
    """Add `previous`, the `value_column` of the bar exactly one `interval` earlier, and drop bars without one.

    The window is partitioned by product and day. A bar whose successor falls on another day is copied to that day.
    """
    bar_date = clock.utc_date("start_time")
    partition_dates = array_distinct(
        array(bar_date, clock.utc_date(clock.shift("start_time", interval)))
    )
    day_window = Window.partitionBy("product_id", "_day").orderBy(
        unix_micros("start_time")
    )
    previous = F.max(value_column).over(
        day_window.rangeBetween(-clock.micros(interval), -clock.micros(interval))
    )
    with_previous = bars.withColumn("_day", explode(partition_dates)).withColumn(
        "previous", previous
    )
    return with_previous.filter(
        (col("_day") == bar_date) & col("previous").isNotNull()
    ).drop("_day")


def compute_log_returns(
    bars: DataFrame, interval: timedelta = clock.MINUTE
) -> DataFrame:
    """Compute `log_return` between positive closes exactly one `interval` apart. Returns never span a gap."""
    log_return = log(col("close") / col("previous"))
    return with_previous_value(select_positive_closes(bars), "close", interval).select(
        *BAR_KEY, "close", log_return.alias("log_return")
    )


def compute_realized_volatility(
    bars: DataFrame, period: timedelta = clock.HOUR
) -> DataFrame:
    """Compute realized volatility (root sum of squared returns) and max absolute return per product and period."""
    log_return = col("log_return")
    by_period = compute_log_returns(bars).groupBy(
        "product_id", clock.floor_time("start_time", period).alias("period_start")
    )
    return by_period.agg(
        count("*").alias("return_count"),
        sqrt(F.sum(log_return * log_return)).alias("volatility"),
        F.max(F.abs(log_return)).alias("largest_move"),
    )


def compute_max_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute each product's maximum drawdown from its running peak close, and when it first recovered to that peak.

    Ties between peaks or between drawdowns resolve to the earliest.
    """
    closes = select_positive_closes(bars)
    peak_candidate = struct(
        "close", (-unix_micros("start_time")).alias("earliness"), "start_time"
    )
    with_peaks = (
        Series.by_day(closes, ["product_id"], "start_time")
        .running(maxima={"peak": peak_candidate})
        .rows
    )
    trough_candidate = struct(
        (col("close") / col("peak.close")).alias("share_left"),
        col("start_time").alias("trough_time"),
        col("peak.start_time").alias("peak_time"),
        col("peak.close").alias("peak_close"),
    )
    troughs = (
        with_peaks.groupBy("product_id")
        .agg(F.min(trough_candidate).alias("worst"))
        .select("product_id", "worst.*")
    )
    is_recovered = (col("start_time") > col("trough_time")) & (
        col("close") >= col("peak_close")
    )
    return (
        scratch.join_summary(closes, troughs, "product_id")
        .groupBy(
            "product_id",
            (1 - col("share_left")).alias("drawdown"),
            "peak_time",
            "trough_time",
        )
        .agg(F.min(when(is_recovered, col("start_time"))).alias("recovered_time"))
    )
