"""Jobs that analyze relationships among products and currencies."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import backtest, comovement, currencies, divergence
from tickloom.operators.ticks import filter_positive_ticks
from tickloom.sources.inputs import read_bars, read_ratios, read_table


def ratio_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling z-score of each stored ratio against the preceding 36."""
    return divergence.compute_z_scores(read_ratios(spark, data_dir))


def ratio_divergence_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each ratio's divergence episodes, from breakout to mean reversion, for timing pair trades."""
    return divergence.find_divergence_episodes(read_ratios(spark, data_dir))


def pair_trade_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a mean-reversion strategy without look-ahead bias, returning daily and cumulative profit per pair."""
    return backtest.compute_daily_profits(
        read_bars(spark, data_dir), read_table(spark, data_dir, "product_pairs")
    )


def pair_rolling_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling correlation of each pair's legs over 36 returns, to show when their relationship weakens."""
    return comovement.compute_rolling_correlations(
        read_bars(spark, data_dir), read_table(spark, data_dir, "product_pairs")
    )


def pair_hedge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pair's hedge ratio by regressing one leg's log price on the other's."""
    return comovement.fit_hedge_ratios(
        read_bars(spark, data_dir), read_table(spark, data_dir, "product_pairs")
    )


def comoving_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the legs of correlated pairs into connected components, whose members have similar risk exposure."""
    return comovement.find_comoving_groups(
        read_bars(spark, data_dir), read_table(spark, data_dir, "product_pairs")
    )


def cross_rate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the per-minute gap between each traded cross rate and the rate implied by its USD legs."""
    return currencies.compute_cross_rates(
        read_bars(spark, data_dir), read_table(spark, data_dir, "products")
    )


def usd_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's daily turnover in USD so that currencies can be compared."""
    ticks = filter_positive_ticks(read_table(spark, data_dir, "ticks"))
    return currencies.compute_daily_turnover(
        ticks, read_table(spark, data_dir, "products")
    )


def currency_usd_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's USD rate, converting through other currencies if it has no direct USD market."""
    ticks = filter_positive_ticks(read_table(spark, data_dir, "ticks"))
    return currencies.compute_usd_rates(ticks, read_table(spark, data_dir, "products"))
