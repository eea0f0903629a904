"""Backtest a mean-reversion strategy on each pair's price ratio."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lag,
    lit,
    nanvl,
    signum,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tickloom import scratch
from tickloom.functions.clock import utc_date
from tickloom.operators.divergence import BASELINE_POINTS
from tickloom.operators.ratios import BARS_PER_MEAN, join_legs
from tickloom.operators.returns import select_positive_closes
from tickloom.operators.series import Series

_CLOSE_COLUMNS = ("numerator_close", "denominator_close")
# A standard deviation below this fraction of the mean is rounding error, so no z-score is computed.
_MIN_STDDEV = 1e-9


@dataclass(frozen=True)
class Strategy:
    """Mean-reversion strategy: open a position when the ratio's absolute z-score exceeds `enter`, exit below `leave`.

    A signal starts earning `delay` bars later: it is observed at one close and can only be traded at the next.
    """

    bars_per_mean: int = BARS_PER_MEAN
    baseline: int = BASELINE_POINTS
    enter: float = 2.0
    leave: float = 0.5
    delay: int = 2


DEFAULT_STRATEGY = Strategy()


def compute_daily_profits(
    bars: DataFrame, pairs: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Compute each pair's `profit` per UTC day and cumulative `total_profit` over minutes where both legs have a close.

    A position is long one unit of notional in one leg and short one unit in the other.
    """

    def compute_return_and_signal(window: WindowSpec) -> dict[str, Column]:
        numerator_growth, denominator_growth = (
            col(close) / lag(close).over(window) for close in _CLOSE_COLUMNS
        )
        return {
            "gain": numerator_growth - denominator_growth,
            "order": lag(_position_signal(window, strategy), strategy.delay).over(
                window
            ),
        }

    pair_closes = join_legs(pairs, select_positive_closes(bars), "start_time").select(
        "pair_id", "start_time", *_CLOSE_COLUMNS
    )
    timestamped_order = when(col("order").isNotNull(), struct("start_time", "order"))
    positions = (
        Series.by_day(pair_closes, ["pair_id"], "start_time")
        .rolling(
            compute_return_and_signal,
            before=strategy.bars_per_mean - 1 + strategy.baseline + strategy.delay,
        )
        .transform(lambda df: scratch.materialize(df.drop(*_CLOSE_COLUMNS), "orders"))
        .running(maxima={"position": timestamped_order})
    )
    pnl = when(
        col("position.order") != 0, col("position.order") * col("gain")
    ).otherwise(0.0)
    daily_pnl = positions.rows.groupBy(
        "pair_id", utc_date("start_time").alias("trade_date")
    ).agg(F.sum(pnl).alias("profit"))
    return daily_pnl.withColumn(
        "total_profit",
        F.sum("profit").over(Window.partitionBy("pair_id").orderBy("trade_date")),
    )


def _position_signal(window: WindowSpec, strategy: Strategy) -> Column:
    """Return the target position for each row, or null to keep the current position."""
    mean_window = window.rowsBetween(1 - strategy.bars_per_mean, 0)
    baseline_window = window.rowsBetween(-strategy.baseline, -1)
    means = [avg(close).over(mean_window) for close in _CLOSE_COLUMNS]
    ratio = when(
        count("*").over(mean_window) == strategy.bars_per_mean, try_divide(*means)
    )
    baseline_mean = avg(ratio).over(baseline_window)
    stddev = stddev_samp(ratio).over(baseline_window)
    has_baseline = (count(ratio).over(baseline_window) == strategy.baseline) & (
        stddev >= _MIN_STDDEV * baseline_mean
    )
    z_score = when(
        has_baseline, nanvl(try_divide(ratio - baseline_mean, stddev), lit(None))
    )
    return when(F.abs(z_score) > strategy.enter, -signum(z_score)).when(
        F.abs(z_score) < strategy.leave, 0.0
    )
