"""Detect market regimes by k-means clustering on the volatility and swing of each product's half-hour periods.

These features are heavy-tailed, so k-means is prone to local optima and is run from many k-means++ initialisations.
The runs are batched: a single table scan samples a centre, or performs a Lloyd iteration, for all of them.
"""

import math
from collections import defaultdict
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    get,
    greatest,
    lit,
    log,
    min_by,
    posexplode,
    shiftrightunsigned,
    sqrt,
    stddev_pop,
    var_pop,
    xxhash64,
)

from tickloom import scratch
from tickloom.functions.clock import floor_time
from tickloom.functions.columns import nested_literal
from tickloom.operators.returns import compute_log_returns

FEATURES = ("volatility", "swing")

Centres = list[list[float]]

_CONVERGENCE_TOLERANCE = 1e-3
# Relative tolerance for treating values as equal, since floating-point sums depend on summation order.
_RESOLUTION = 1e-11


def cluster_regimes(
    bars: DataFrame,
    num_regimes: int = 3,
    period: timedelta = timedelta(minutes=30),
    min_returns: int = 10,
    num_restarts: int = 40,
) -> DataFrame:
    """Label each product's periods with a `regime`, numbered from 0 in ascending order of mean volatility."""
    periods = scratch.materialize(
        compute_period_features(bars, period, min_returns), "periods"
    )
    if periods.isEmpty():
        return periods.withColumn("regime", lit(0))
    scale_exprs = [
        greatest(stddev_pop(name), _RESOLUTION * avg(name)).alias(name)
        for name in FEATURES
    ]
    scales = periods.agg(*scale_exprs).first()
    # Distances are translation-invariant, so the features need scaling but not centring.
    points = periods.withColumn(
        "point", array(*[col(name) / (scales[name] or 1.0) for name in FEATURES])
    )
    centres = _fit_kmeans(points, _init_centres(points, num_regimes, num_restarts))
    return _assign_clusters(points, [centres]).select(
        *periods.columns, col("cluster").alias("regime")
    )


def compute_period_features(
    bars: DataFrame, period: timedelta, min_returns: int
) -> DataFrame:
    """Compute the root mean square return and log range of closes for periods with at least `min_returns` returns."""
    by_period = compute_log_returns(bars).groupBy(
        "product_id", floor_time("start_time", period).alias("period_start")
    )
    features = by_period.agg(
        sqrt(avg(col("log_return") * col("log_return"))).alias("volatility"),
        log(F.max("close") / F.min("close")).alias("swing"),
        count("*").alias("returns"),
    )
    return features.filter(col("returns") >= min_returns).drop("returns")


def _feature_columns() -> list[Column]:
    return [col("point")[i] for i in range(len(FEATURES))]


def _assign_clusters(points: DataFrame, centres_by_run: list[Centres]) -> DataFrame:
    """Return each point's nearest `cluster` and squared `distance` per `run`; both are null if it has no centres."""
    exploded_runs = posexplode(
        nested_literal(centres_by_run, "array<array<array<double>>>")
    ).alias("run", "centres")
    distances = [
        sum(
            (feature - get("centres", cluster)[i]) ** 2
            for i, feature in enumerate(_feature_columns())
        )
        for cluster in range(max(1, *map(len, centres_by_run)))
    ]
    min_distance = array_min("distances")
    with_distances = points.select("*", exploded_runs).withColumn(
        "distances", array(*distances)
    )
    return with_distances.withColumns(
        {
            "distance": min_distance,
            "cluster": array_position("distances", min_distance).cast("int") - 1,
        }
    )


def _init_centres(
    points: DataFrame, num_clusters: int, num_restarts: int
) -> list[Centres]:
    """Choose each run's initial centres with k-means++.

    Points are weighted by squared distance to the nearest existing centre, and sampled by taking the smallest
    exponential random variate divided by weight.
    """
    centres_by_run: list[Centres] = [[] for _ in range(num_restarts)]
    weight = coalesce("distance", lit(1.0))
    is_new = col("distance").isNull() | (
        sqrt("distance") > _RESOLUTION * sum(_feature_columns())
    )
    for draw in range(num_clusters):
        uniform = (
            shiftrightunsigned(
                xxhash64("product_id", "period_start", "run", lit(draw)), 12
            )
            + 1
        ) / 2**52
        candidates = _assign_clusters(points, centres_by_run).filter(is_new)
        for run, point in (
            candidates.groupBy("run")
            .agg(min_by("point", -log(uniform) / weight))
            .collect()
        ):
            centres_by_run[run].append(point)
    return centres_by_run


def _fit_kmeans(points: DataFrame, initial_centres: list[Centres]) -> Centres:
    """Run Lloyd's algorithm from each initialisation and return the lowest-cost centres, sorted by mean volatility."""
    active_runs, converged_runs = [
        (math.inf, centres) for centres in initial_centres
    ], []
    while active_runs:
        summaries = (
            _assign_clusters(points, [centres for _, centres in active_runs])
            .groupBy("run", "cluster")
            .agg(
                array(*map(avg, _feature_columns())).alias("mean"),
                (count("*") * sum(map(var_pop, _feature_columns()))).alias("scatter"),
            )
        )
        clusters_by_run = defaultdict(list)
        for cluster in sorted(summaries.collect(), key=lambda cluster: cluster.mean):
            clusters_by_run[cluster.run].append(cluster)
        improving_runs = []
        for run, (previous_cost, centres) in enumerate(active_runs):
            cost = sum(cluster.scatter for cluster in clusters_by_run[run])
            if cost < previous_cost * (1 - _CONVERGENCE_TOLERANCE):
                improving_runs.append(
                    (cost, [cluster.mean for cluster in clusters_by_run[run]])
                )
            else:
                converged_runs.append(
                    (
                        cost,
                        [centres[cluster.cluster] for cluster in clusters_by_run[run]],
                    )
                )
        active_runs = improving_runs
    return min(converged_runs)[1]
