"""Detect divergence of a pair's ratio from its rolling baseline."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tickloom import scratch
from tickloom.functions.numbers import is_finite
from tickloom.operators.series import Series

BASELINE_POINTS = 36


def compute_z_scores(ratios: DataFrame, baseline: int = BASELINE_POINTS) -> DataFrame:
    """Compute each finite ratio's z-score against the previous `baseline` ratios; null if they are all equal."""
    return _build_z_score_series(ratios, baseline).rows


def find_divergence_episodes(
    ratios: DataFrame,
    baseline: int = BASELINE_POINTS,
    entry_threshold: float = 2.0,
    exit_threshold: float = 0.5,
) -> DataFrame:
    """Find episodes that open when |z| exceeds `entry_threshold` and close when it falls below `exit_threshold`.

    No sequential state machine is needed: exit signals split the series into segments, each containing at
    most one episode, which runs from the segment's first entry signal to the exit signal that ends it.
    """
    abs_z, time = F.abs("z"), col("time")
    is_exit = abs_z < exit_threshold
    signals = (
        _build_z_score_series(ratios, baseline)
        .transform(
            lambda df: scratch.materialize(df.filter(col("z").isNotNull()), "scores")
        )
        .running(
            sums={"calm_points": is_exit.cast("long")},
            maxima={
                "last_signal": when(
                    is_exit | (abs_z > entry_threshold),
                    struct(time, (~is_exit).alias("opens")),
                )
            },
        )
    )
    is_open = col("last_signal.opens")
    segments = signals.rows.groupBy(
        "product_id", (col("calm_points") - is_exit.cast("long")).alias("stretch")
    ).agg(
        F.min(when(is_open, time)).alias("opened_at"),
        F.max(when(is_exit, time)).alias("closed_at"),
        count_if(is_open).alias("points"),
        F.max(abs_z).alias("peak_score"),
    )
    return segments.filter(col("points") > 0).drop("stretch")


def _build_z_score_series(ratios: DataFrame, baseline: int) -> Series:
    def z_score_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(-baseline, -1)
        mean = avg("ratio").over(frame)
        return {
            "baseline_mean": mean,
            "z": try_divide(col("ratio") - mean, stddev_samp("ratio").over(frame)),
            "has_baseline": count("*").over(frame) == baseline,
        }

    series = Series.by_day(ratios.filter(is_finite("ratio")), ["product_id"], "time")
    scored = series.rolling(z_score_columns, before=baseline)
    return scored.transform(lambda df: df.filter("has_baseline").drop("has_baseline"))
