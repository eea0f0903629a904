"""Per-product analytics jobs: trend, volatility, risk and trading cost."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import estimates, indicators, returns
from tickloom.operators.bars import build_bars, build_volume_bars
from tickloom.operators.quotes import compute_hourly_spreads
from tickloom.operators.ticks import filter_positive_ticks, filter_valid_ticks
from tickloom.sources.inputs import read_bars, read_table


def rolling_24h_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 24-hour open, low, high and volume per minute, as the exchange's figures are coarse."""
    return indicators.compute_rolling_24h_stats(
        build_volume_bars(filter_valid_ticks(read_table(spark, data_dir, "ticks")))
    )


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands: the 20-bar moving average of the close, plus and minus two standard deviations."""
    return indicators.compute_bollinger_bands(read_bars(spark, data_dir))


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-bar EMAs, the MACD line and its 9-bar signal line for each bar."""
    return indicators.compute_macd(read_bars(spark, data_dir))


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RSI (0 to 100) for each bar, smoothed over 14 bars."""
    return indicators.compute_rsi(read_bars(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's hourly realized volatility from the sum of its squared minute returns."""
    bars = build_bars(filter_positive_ticks(read_table(spark, data_dir, "ticks")))
    return returns.compute_realized_volatility(bars).withColumnRenamed(
        "period_start", "hour_start"
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's maximum drawdown and its recovery time."""
    return returns.compute_max_drawdowns(read_bars(spark, data_dir))


def time_weighted_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted average bid-ask spread per product and hour."""
    return compute_hourly_spreads(
        filter_valid_ticks(read_table(spark, data_dir, "ticks"))
    )


def price_quantile_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantile band containing 90% of each product's prices, which is robust to outlier ticks."""
    return estimates.estimate_price_quantiles(
        filter_valid_ticks(read_table(spark, data_dir, "ticks"))
    )
