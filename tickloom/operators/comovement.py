"""Correlations, hedge ratios and co-movement groups for the legs of tracked pairs."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, log, regr_intercept, regr_slope

from tickloom.functions.numbers import correlation
from tickloom.operators.graph import connected_components
from tickloom.operators.ratios import join_legs, explode_pair_legs
from tickloom.operators.returns import compute_log_returns, select_positive_closes
from tickloom.operators.series import Series

MIN_OBSERVATIONS = 10

_RETURN_COLUMNS = ("numerator_log_return", "denominator_log_return")


def compute_rolling_correlations(
    bars: DataFrame, pairs: DataFrame, length: int = 36
) -> DataFrame:
    """Compute each pair's return correlation over the last `length` minutes in which both legs have a return."""

    def correlation_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - length, 0)
        return {
            "correlation": correlation(*_RETURN_COLUMNS, over=frame),
            "minutes": count("*").over(frame),
        }

    leg_returns = _join_leg_returns(bars, pairs).select(
        "pair_id", "start_time", *_RETURN_COLUMNS
    )
    stats = (
        Series.by_day(leg_returns, ["pair_id"], "start_time")
        .rolling(correlation_columns, before=length - 1)
        .rows
    )
    return stats.filter(col("minutes") == length).select(
        "pair_id", "start_time", "correlation"
    )


def fit_hedge_ratios(
    bars: DataFrame, pairs: DataFrame, min_observations: int = MIN_OBSERVATIONS
) -> DataFrame:
    """Regress the numerator's log close on the denominator's (OLS), excluding pairs with a constant leg."""
    y = log("numerator_close")
    x = log("denominator_close")
    fits = (
        join_legs(pairs, select_positive_closes(bars), "start_time")
        .groupBy("pair_id")
        .agg(
            count("*").alias("observations"),
            regr_slope(y, x).alias("slope"),
            regr_intercept(y, x).alias("intercept"),
            F.pow(correlation(y, x), 2).alias("r_squared"),
            (
                _has_variance("numerator_close") & _has_variance("denominator_close")
            ).alias("both_move"),
        )
    )
    return fits.filter(
        col("both_move") & (col("observations") >= min_observations)
    ).drop("both_move")


def find_comoving_groups(
    bars: DataFrame,
    pairs: DataFrame,
    threshold: float = 0.5,
    min_observations: int = MIN_OBSERVATIONS,
) -> DataFrame:
    """Assign each leg to a connected component. Edges are pairs with a return correlation above `threshold`."""
    both_vary = _has_variance(_RETURN_COLUMNS[0]) & _has_variance(_RETURN_COLUMNS[1])
    is_correlated = (
        (count("*") >= min_observations)
        & both_vary
        & (correlation(*_RETURN_COLUMNS) > threshold)
    )
    edges = (
        _join_leg_returns(bars, pairs)
        .groupBy(*pairs.columns)
        .agg(is_correlated.alias("linked"))
    )
    roots = connected_components(
        edges.filter("linked"), "numerator", "denominator"
    ).toDF("product_id", "root")
    members = (
        explode_pair_legs(pairs)
        .select("product_id")
        .distinct()
        .join(roots, "product_id", "left")
        .select("product_id", coalesce("root", "product_id").alias("group_id"))
    )
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return members.join(group_sizes, "group_id").select(
        "product_id", "group_id", "group_size"
    )


def _join_leg_returns(bars: DataFrame, pairs: DataFrame) -> DataFrame:
    return join_legs(pairs, compute_log_returns(bars).drop("close"), "start_time")


def _has_variance(column: str) -> Column:
    return F.min(column) < F.max(column)
