"""Technical indicators over each product's full bar history. Lookback lengths count bars, so they span time gaps."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    desc,
    explode,
    greatest,
    lag,
    least,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tickloom.functions import clock
from tickloom.functions.numbers import is_finite
from tickloom.operators.series import Series
from tickloom.operators.smoothing import compute_decayed_sums
from tickloom.schemas import BAR_KEY


def compute_bollinger_bands(
    bars: DataFrame, length: int = 20, num_stddevs: float = 2.0
) -> DataFrame:
    """Compute Bollinger bands: the moving average of `length` closes, +/- `num_stddevs` standard deviations."""

    def band_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - length, 0)
        return {
            "closes": count("*").over(frame),
            "middle_band": avg("close").over(frame),
            "distance": num_stddevs * stddev_pop("close").over(frame),
        }

    full_windows = (
        _closes(bars)
        .rolling(band_columns, before=length - 1)
        .rows.filter(col("closes") == length)
    )
    middle = col("middle_band")
    distance = col("distance")
    return full_windows.select(
        *BAR_KEY,
        "close",
        middle,
        (middle + distance).alias("upper_band"),
        (middle - distance).alias("lower_band"),
    )


def compute_macd(
    bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, their difference (`macd`) and its EMA (`signal`).

    Each EMA is seeded with its first input. An EMA of an EMA is a weighted difference of two EMAs of the
    close, so all four columns are computed in one pass. This requires three distinct spans.
    """
    spans = (fast, slow, signal)
    if len(set(spans)) < len(spans):
        raise ValueError(f"the three spans must differ: {spans}")
    decay = {span: 1 - 2 / (span + 1) for span in spans}

    def ema(span: int) -> Column:
        return col(f"ema_{span}")

    def signal_term(span: int) -> Column:
        """Return EMA(EMA(close, span), signal) - EMA(close, signal)."""
        weight = (1 - decay[signal]) * decay[span] / (decay[span] - decay[signal])
        return weight * (ema(span) - ema(signal))

    is_first = col("position") == 1
    terms = {
        f"ema_{span}": col("close") * when(is_first, 1.0).otherwise(1 - decay[span])
        for span in spans
    }
    numbered = _closes(bars).numbered("position").rows.withColumns(terms)
    emas = compute_decayed_sums(
        numbered,
        ["product_id"],
        "position",
        {f"ema_{span}": decay[span] for span in spans},
    )
    return emas.select(
        *BAR_KEY,
        ema(fast),
        ema(slow),
        (ema(fast) - ema(slow)).alias("macd"),
        (signal_term(fast) - signal_term(slow)).alias("signal"),
    )


def compute_rsi(bars: DataFrame, length: int = 14) -> DataFrame:
    """Compute Wilder's RSI: smoothed gains as a percentage of smoothed gains plus losses; null if both are zero."""
    decay = 1 - 1 / length
    seed_position = length + 1
    changes = _closes(bars).rolling(
        lambda window: {"change": col("close") - lag("close").over(window)}, before=1
    )
    # Seed the averages with simple means: scale up early changes to offset their decay during the warm-up period.
    weighted_change = col("change") * F.pow(
        lit(decay), least(col("position") - seed_position, lit(0))
    )
    gains_and_losses = changes.numbered("position").rows.withColumns(
        {
            "gains": greatest(weighted_change, lit(0.0)),
            "losses": greatest(-weighted_change, lit(0.0)),
        }
    )
    smoothed = compute_decayed_sums(
        gains_and_losses, ["product_id"], "position", {"gains": decay, "losses": decay}
    )
    rsi = 100 * try_divide("gains", col("gains") + col("losses"))
    return smoothed.filter(col("position") >= seed_position).select(
        *BAR_KEY, rsi.alias("rsi")
    )


def compute_rolling_24h_stats(volume_bars: DataFrame) -> DataFrame:
    """Compute the trailing 24-hour open, low, high and volume as of the end of each bar.

    The window splits into today up to the bar's time of day and yesterday after it. Two running aggregates per
    day cover both parts in linear time, whereas a sliding frame would scan 1,440 bars per row.
    """
    midnight = clock.floor_time("start_time", clock.DAY)
    exploded = volume_bars.withColumn("days_ago", explode(lit([0, 1]))).withColumns(
        {
            "day": date_add(clock.utc_date("start_time"), "days_ago"),
            "time_of_day": clock.micros_between(midnight, "start_time"),
        }
    )
    day_window = Window.partitionBy("product_id", "day")
    today_frame = day_window.orderBy("time_of_day").rangeBetween(
        Window.unboundedPreceding, 0
    )
    yesterday_frame = day_window.orderBy(desc("time_of_day")).rangeBetween(
        Window.unboundedPreceding, -1
    )

    def partial_aggregates(agg_func, value: Column) -> tuple[Column, Column]:
        yesterday, today = (
            agg_func(when(col("days_ago") == days_ago, value)) for days_ago in (1, 0)
        )
        return yesterday.over(yesterday_frame), today.over(today_frame)

    volume_yesterday, volume_today = partial_aggregates(F.sum, col("volume"))
    stats = exploded.select(
        "product_id",
        "end_time",
        "days_ago",
        least(*partial_aggregates(F.min, struct("start_time", "open")))["open"].alias(
            "open_24h"
        ),
        least(*partial_aggregates(F.min, col("low"))).alias("low_24h"),
        greatest(*partial_aggregates(F.max, col("high"))).alias("high_24h"),
        (zeroifnull(volume_yesterday) + volume_today).alias("volume_24h"),
    )
    return stats.filter(col("days_ago") == 0).drop("days_ago")


def _closes(bars: DataFrame) -> Series:
    return Series.by_day(
        bars.filter(is_finite("close")).select(*BAR_KEY, "close"),
        ["product_id"],
        "start_time",
    )
