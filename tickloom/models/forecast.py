"""A pooled autoregressive model of log ratio changes across all pairs."""

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, log, zeroifnull

from tickloom import scratch
from tickloom.functions.numbers import is_positive
from tickloom.operators.series import Series


def forecast_ratios(
    ratios: DataFrame, lags: int = 3, training_percent: int = 80
) -> DataFrame:
    """Fit on the earlier part of each pair's history and return one-step-ahead forecasts for the rest."""
    examples = scratch.materialize(_build_lag_features(ratios, lags), "examples")
    counts = examples.groupBy("product_id").agg(count("*").alias("examples"))
    with_counts = scratch.join_summary(examples, counts, "product_id")
    is_training = col("position") * 100 <= col("examples") * training_percent
    weights = _fit_least_squares(with_counts.filter(is_training), lags)
    predicted_change = sum(
        weight * col(f"change_{lag}") for lag, weight in enumerate(weights, start=1)
    )
    forecast = col("previous") * exp(predicted_change)
    return with_counts.filter(~is_training).select(
        "product_id", "time", "ratio", forecast.alias("forecast")
    )


def _build_lag_features(ratios: DataFrame, lags: int) -> DataFrame:
    """Return rows that have a log change (`change_0`) and `lags` lagged changes, numbered within each pair."""

    def compute_log_changes(window: WindowSpec) -> dict[str, Column]:
        lagged = [F.lag("ratio", offset).over(window) for offset in range(lags + 2)]
        return {"previous": lagged[1]} | {
            f"change_{i}": log(lagged[i] / lagged[i + 1]) for i in range(lags + 1)
        }

    return (
        Series.by_day(ratios.filter(is_positive("ratio")), ["product_id"], "time")
        .rolling(compute_log_changes, before=lags + 1)
        .transform(lambda df: df.dropna(subset=f"change_{lags}"))
        .numbered("position")
        .rows
    )


def _fit_least_squares(train_df: DataFrame, lags: int) -> list[float]:
    """Aggregate the normal equations in one pass and return their minimum-norm solution."""
    terms = [col(f"change_{lag}") for lag in range(lags + 1)]
    sums = train_df.agg(
        *[zeroifnull(F.sum(a * b)) for a in terms[1:] for b in terms]
    ).first()
    moments = np.array(sums, dtype=float).reshape(lags, lags + 1)
    return np.linalg.lstsq(moments[:, 1:], moments[:, 0], rcond=1e-13)[0].tolist()
