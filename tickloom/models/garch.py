"""Fit GARCH(1,1) per product with a maximum-likelihood grid search, in parallel across both products and days.

With v the mean squared return, the variance is h = v * (1 + alpha * excess), where `excess` starts at 0 and
after a return r becomes beta * excess + r^2 / v - 1. This recurrence is linear and beta is its only parameter, so
each day is first summarised for every beta in the grid. The summaries give each day's initial excess, and each
day then evaluates the whole grid independently. An exhaustive grid search cannot get stuck in a local optimum.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    pandas_udf,
    size,
    sort_array,
    sqrt,
    struct,
)

from tickloom import scratch
from tickloom.functions.clock import utc_date
from tickloom.models.shipping import register_pickle_by_value
from tickloom.operators.returns import compute_log_returns
from tickloom.session import get_shuffle_partitions

register_pickle_by_value(__name__)

MAX_PERSISTENCE = 0.999


def _build_unit_grid(num_points: int) -> np.ndarray:
    """Build a grid from 0 to 1 inclusive, with log-odds spacing that is fine in the middle and coarse at the ends."""
    log_odds = 1 + 4 * np.sinh(np.linspace(-1.7, 1.35, num_points - 2))
    return np.concatenate([[0.0], 1 / (1 + np.exp(-log_odds)), [1.0]])


_BETAS = MAX_PERSISTENCE * _build_unit_grid(144)
# One column per beta: fractions of MAX_PERSISTENCE - beta, rounded down so alpha + beta never exceeds the limit.
_ALPHAS = np.outer(_build_unit_grid(88), np.nextafter(MAX_PERSISTENCE - _BETAS, 0))


def fit_garch(bars: DataFrame, min_returns: int = 36) -> DataFrame:
    """Estimate alpha, beta and next-minute volatility for products with `min_returns` or more returns, not all zero."""
    # Set the partition count explicitly: Spark coalesces shuffles by data size, which understates the CPU cost here.
    num_partitions = get_shuffle_partitions(bars.sparkSession)
    days = _collect_daily_squared_returns(bars)
    summaries = days.select(
        "product_id",
        "day",
        size("squares").alias("returns"),
        "total",
        pandas_udf(_compute_decayed_totals, "array<double>")("squares").alias(
            "decayed"
        ),
    )
    state_schema = "product_id string, day date, return_count long, mean_square double, excess array<double>"
    states = (
        summaries.repartition(num_partitions, "product_id")
        .groupBy("product_id")
        .applyInPandas(_compute_daily_states, state_schema)
    )
    states = scratch.materialize(
        states.where(col("return_count") >= min_returns), "garch-states"
    )

    best_params = (
        days.join(states, ["product_id", "day"])
        .repartition(num_partitions, "product_id", "day")
        .mapInPandas(_compute_partial_losses, "product_id string, losses array<float>")
        .groupBy("product_id")
        .applyInPandas(
            _select_best_params,
            "product_id string, alpha double, beta double, beta_index int",
        )
    )
    next_variance = col("mean_square") * (
        1 + col("alpha") * get("excess", "beta_index")
    )
    return best_params.join(states.where(col("day").isNull()), "product_id").select(
        "product_id",
        "return_count",
        "mean_square",
        "alpha",
        "beta",
        sqrt(next_variance).alias("next_volatility"),
    )


def _collect_daily_squared_returns(bars: DataFrame) -> DataFrame:
    """Collect the time-ordered squared returns and their sum for each product and UTC day."""
    square = (col("log_return") * col("log_return")).alias("square")
    by_day = compute_log_returns(bars).groupBy(
        "product_id", utc_date("start_time").alias("day")
    )
    ordered_squares = sort_array(collect_list(struct("start_time", square)))["square"]
    return scratch.materialize(
        by_day.agg(ordered_squares.alias("squares"), F.sum(square).alias("total")),
        "garch-days",
    )


def _compute_decayed_totals(squares: pd.Series) -> pd.Series:
    return squares.map(
        lambda daily_squares: np.vander(_BETAS, len(daily_squares)) @ daily_squares
    )


def _compute_daily_states(days: pd.DataFrame) -> pd.DataFrame:
    """Compute each day's initial excess from one product's daily summaries. The final excess gets a null `day`."""
    days = days.sort_values("day")
    return_count = days["returns"].sum()
    mean_square = days["total"].sum() / return_count
    if mean_square == 0:
        return pd.DataFrame()
    excess = [np.zeros_like(_BETAS)]
    for daily_count, decayed_total in zip(days["returns"], days["decayed"]):
        decay = _BETAS**daily_count
        excess.append(
            decay * excess[-1]
            + decayed_total / mean_square
            - (1 - decay) / (1 - _BETAS)
        )
    states = pd.DataFrame({"day": [*days["day"], None], "excess": excess})
    return states.assign(
        product_id=days["product_id"].iloc[0],
        return_count=return_count,
        mean_square=mean_square,
    )


def _compute_partial_losses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield one loss grid per product per batch, summed over the product's days in that batch."""
    for batch in batches:
        for product_id, days in batch.groupby("product_id"):
            losses = sum(
                _compute_daily_losses(day.squares / day.mean_square, day.excess)
                for day in days.itertuples()
            )
            yield pd.DataFrame({"product_id": [product_id], "losses": [losses]})


def _compute_daily_losses(
    normalized_squares: np.ndarray, excess: np.ndarray
) -> np.ndarray:
    """Return one day's sum of ln(h / v) + r^2 / h at every grid point, flattened with beta varying fastest."""
    excess_path = np.empty((len(normalized_squares), len(_BETAS)), dtype=np.float32)
    for step, square in enumerate(normalized_squares):
        excess_path[step] = excess
        excess = _BETAS * excess + (square - 1)
    # Single precision is sufficient for comparing grid points, and several times faster.
    squares = normalized_squares[:, None].astype(np.float32)
    losses = []
    for alphas in _ALPHAS.astype(np.float32):
        variance = 1 + excess_path * alphas
        losses.append((np.log(variance) + squares / variance).sum(axis=0))
    return np.concatenate(losses)


def _select_best_params(
    key: tuple, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Sum one product's partial losses incrementally and yield the parameters with the lowest total loss."""
    total_losses = sum(
        losses.astype(float) for batch in batches for losses in batch["losses"]
    )
    alpha_index, beta_index = divmod(total_losses.argmin(), len(_BETAS))
    yield pd.DataFrame(
        {
            "product_id": key,
            "alpha": _ALPHAS[alpha_index, beta_index],
            "beta": _BETAS[beta_index],
            "beta_index": beta_index,
        }
    )
