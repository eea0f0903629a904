"""Jobs that fit models to stored historical data."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.models.anomalies import score_ticks
from tickloom.models.direction import score_directions
from tickloom.models.factors import principal_factors
from tickloom.models.forecast import forecast_ratios
from tickloom.models.garch import fit_garch
from tickloom.models.neighbours import find_similar_products
from tickloom.models.regimes import cluster_regimes
from tickloom.operators.bars import get_current_bars
from tickloom.operators.ticks import (
    filter_by_products,
    filter_positive_ticks,
    filter_valid_ticks,
)
from tickloom.sources.inputs import read_bars, read_ratios, read_table


def pair_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's five nearest neighbours by minute returns, as candidate pairs to track."""
    return find_similar_products(read_bars(spark, data_dir))


def ratio_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the first 80% of each pair's ratios and forecast the last 20% one step ahead."""
    return forecast_ratios(read_ratios(spark, data_dir))


def next_bar_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the first 80% of all minutes and predict the probability of a higher close for the last 20%."""
    return score_directions(filter_positive_ticks(read_table(spark, data_dir, "ticks")))


def market_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each product's 30-minute windows into calm (0), active (1) and turbulent (2) regimes."""
    return cluster_regimes(read_bars(spark, data_dir))


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of the subscribed products' returns."""
    bar_log = filter_by_products(
        read_table(spark, data_dir, "bar_log"),
        read_table(spark, data_dir, "subscriptions"),
    )
    return principal_factors(get_current_bars(bar_log))


def volatility_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model per product to estimate shock response and persistence, and forecast volatility."""
    return fit_garch(read_bars(spark, data_dir))


def tick_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid tick by how far its return, spread, size and delay deviate from its product's baseline."""
    return score_ticks(filter_valid_ticks(read_table(spark, data_dir, "ticks")))
