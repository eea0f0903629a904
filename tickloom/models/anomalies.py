"""Per-product tick anomaly scoring using the Mahalanobis distance over four measures.

Unlike per-measure thresholds, the distance also flags ordinary values in a combination that is unusual for the
product, such as a large move on a tiny trade. A move is measured against the median price of the neighbouring ticks
and scaled by the product's median absolute move, so a spike neither flags the next tick nor inflates its own scale.
"""

import itertools

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    concat,
    count,
    get,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    regr_avgx,
    regr_avgy,
    regr_count,
    regr_sxy,
    shiftright,
    signum,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tickloom import scratch
from tickloom.functions.clock import micros_between
from tickloom.functions.numbers import BASIS_POINTS, finite_or_null
from tickloom.operators.series import Series
from tickloom.operators.ticks import DELIVERY_ORDER

MEASURES = ("move", "spread", "size", "delay")

# Shrinkage factor that keeps the correlation matrix invertible, even for a product with only two ticks.
SHRINKAGE = 0.95
# The median absolute value of a standard normal variable.
NORMAL_MEDIAN = 0.6745
# Lower bound on the move scale, in basis points, for products whose price rarely changes.
MIN_MOVE_SCALE = 1.0

_NEIGHBOURS = 3


def score_ticks(ticks: DataFrame) -> DataFrame:
    """Return each valid tick with its anomaly `score` (typically about 2) and most extreme measure as `main_cause`.

    A measure that is missing, or constant for the product, is treated as average.
    """
    measures = scratch.materialize(compute_tick_measures(ticks), "measures")
    scored = scratch.join_summary(
        measures, _compute_product_profiles(measures), "product_id"
    ).withColumns(
        {
            name: zeroifnull(try_divide(col(name) - col(f"mean_{name}"), f"sd_{name}"))
            for name in MEASURES
        }
    )
    for index, name in enumerate(MEASURES):
        explained = sum(
            col(f"l_{name}_{other}") * col(f"own_{other}") for other in MEASURES[:index]
        )
        scored = scored.withColumn(
            f"own_{name}", (col(name) - explained) / col(f"l_{name}_{name}")
        )
    score = sqrt(sum(col(f"own_{name}") ** 2 for name in MEASURES))
    extreme = greatest(
        *[
            struct(F.abs(name).alias("distance"), lit(name).alias("name"))
            for name in MEASURES
        ]
    )
    cause = when(score > 0, extreme["name"])
    return scored.select(
        "arrival_id",
        "product_id",
        "time",
        "price",
        score.alias("score"),
        cause.alias("main_cause"),
    )


def compute_tick_measures(ticks: DataFrame) -> DataFrame:
    """Compute each tick's move in basis points, plus its spread, size and delay, log-scaled to reduce heavy tails."""

    def collect_neighbour_prices(window: WindowSpec) -> dict[str, Column]:
        frames = [
            window.rowsBetween(-_NEIGHBOURS, -1),
            window.rowsBetween(1, _NEIGHBOURS),
        ]
        return {
            "nearby": sort_array(
                concat(*[collect_list("price").over(frame) for frame in frames])
            )
        }

    measures = ticks.select(
        "product_id",
        *DELIVERY_ORDER,
        "price",
        _signed_log(_relative_change_bps(col("best_bid"), col("best_ask"))).alias(
            "spread"
        ),
        log(finite_or_null("last_size")).alias("size"),
        _signed_log(micros_between("time", "received_at") / 1e6).alias("delay"),
    )
    with_neighbours = (
        Series.by_volume(measures, ["product_id"], DELIVERY_ORDER)
        .rolling(collect_neighbour_prices, _NEIGHBOURS, _NEIGHBOURS)
        .rows
    )
    median = sum(
        get("nearby", shiftright(size("nearby") - offset, 1)) / 2 for offset in (0, 1)
    )
    return with_neighbours.withColumn(
        "move", _relative_change_bps(median, col("price"))
    ).drop("sequence", "nearby")


def _signed_log(value: Column) -> Column:
    return signum(value) * log1p(F.abs(value))


def _relative_change_bps(start: Column, end: Column) -> Column:
    return BASIS_POINTS * finite_or_null(
        try_divide(end - start, greatest(F.abs(start), F.abs(end)))
    )


def _compute_product_profiles(measures: DataFrame) -> DataFrame:
    """Compute, per product, each measure's centre and scale and the Cholesky factor `l` of the correlation matrix."""
    move_scale = greatest(
        percentile_approx(F.abs("move"), 0.5) / NORMAL_MEDIAN, lit(MIN_MOVE_SCALE)
    )
    centres = {name: avg(name) for name in MEASURES} | {"move": lit(0.0)}
    scales = {name: stddev_pop(name) for name in MEASURES} | {"move": move_scale}
    profiles = measures.groupBy("product_id").agg(
        *[centre.alias(f"mean_{name}") for name, centre in centres.items()],
        *[scale.alias(f"sd_{name}") for name, scale in scales.items()],
        *[
            _correlation(a, b).alias(f"r_{a}_{b}")
            for b, a in itertools.combinations(MEASURES, 2)
        ],
    )
    for column, row in itertools.combinations_with_replacement(MEASURES, 2):
        preceding = MEASURES[: MEASURES.index(column)]
        dot_product = sum(
            (
                col(f"l_{row}_{other}") * col(f"l_{column}_{other}")
                for other in preceding
            ),
            lit(0.0),
        )
        if row == column:
            # Shrinkage guarantees this lower bound; the clamp only guards against rounding error.
            entry = sqrt(greatest(1 - dot_product, lit(1 - SHRINKAGE)))
        else:
            entry = (SHRINKAGE * col(f"r_{row}_{column}") - dot_product) / col(
                f"l_{column}_{column}"
            )
        profiles = profiles.withColumn(f"l_{row}_{column}", entry)
    return profiles


def _correlation(a: str, b: str) -> Column:
    """Compute the correlation with mean imputation. Unlike pairwise deletion, this always gives a valid matrix."""
    mean_correction = (regr_avgy(a, b) - avg(a)) * (regr_avgx(a, b) - avg(b))
    co_moment = regr_sxy(a, b) + regr_count(a, b) * mean_correction
    return zeroifnull(
        try_divide(co_moment, sqrt(var_pop(a) * count(a) * var_pop(b) * count(b)))
    )
