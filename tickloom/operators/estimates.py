"""Approximate quantiles and distinct counts using mergeable sketches that stay small as groups grow."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from tickloom.functions import clock
from tickloom.operators.ticks import deduplicate_ticks

# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 5_000
# HyperLogLog with 2^14 registers: about 8 KB, and a standard error below 1%.
SKETCH_BITS = 14
ALL_DAYS = "all"


def estimate_delay_quantiles(ticks: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 and the maximum of event-to-arrival latency per arrival hour."""
    delay = clock.micros_between("time", "received_at")
    return ticks.groupBy(
        clock.floor_time("received_at", clock.HOUR).alias("hour_start")
    ).agg(
        count("*").alias("tick_count"),
        *_quantile_aggregates(
            delay, {"p50_micros": 0.5, "p95_micros": 0.95, "p99_micros": 0.99}
        ),
        F.max(delay).alias("max_micros"),
    )


def estimate_price_quantiles(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks and estimate each product's p05, p50 and p95 price, per UTC day and across all days."""
    unique_ticks = deduplicate_ticks(
        ticks.select("product_id", "sequence", "arrival_id", "time", "price")
    )
    quantiles = (
        unique_ticks.withColumn("day", clock.utc_date("time"))
        .groupingSets([["product_id", "day"], ["product_id"]], "product_id", "day")
        .agg(
            count("*").alias("tick_count"),
            *_quantile_aggregates(col("price"), {"p05": 0.05, "p50": 0.5, "p95": 0.95}),
        )
    )
    return _label_periods(quantiles)


def build_trade_sketches(trades: DataFrame) -> DataFrame:
    """Count deliveries and build a HyperLogLog sketch of trade IDs per product and UTC arrival day."""
    return trades.groupBy("product_id", clock.utc_date("received_at").alias("day")).agg(
        count("*").alias("deliveries"),
        hll_sketch_agg("trade_id", SKETCH_BITS).alias("sketch"),
    )


def estimate_distinct_trades(sketches: DataFrame) -> DataFrame:
    """Estimate each product's distinct trade count per day and across all days, using only the daily sketches."""
    merged = sketches.groupingSets(
        [["product_id", "day"], ["product_id"]], "product_id", "day"
    ).agg(
        F.sum("deliveries").alias("deliveries"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_trades"),
    )
    return _label_periods(merged)


def _quantile_aggregates(
    value: Column, probabilities: Mapping[str, float]
) -> list[Column]:
    """Return one aggregate per quantile, all read from the same sketch so the results are monotonic."""
    quantiles = percentile_approx(
        value, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]


def _label_periods(df: DataFrame) -> DataFrame:
    labelled = df.withColumn("day", coalesce(col("day").cast("string"), lit(ALL_DAYS)))
    return labelled.withColumnRenamed("day", "period")
