"""Data quality audits of the application's outputs: stored bars, stored ratios and pushed messages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    first,
    lag,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from tickloom.functions import clock
from tickloom.functions.numbers import finite_or_null
from tickloom.operators.bars import build_bars, get_current_bars, has_finite_prices
from tickloom.operators.series import Series
from tickloom.schemas import BAR_KEY, OHLC_COLUMNS, RATIO_KEY

_BATCHES_PER_BLOCK = 2**16


def summarize_revisions(bar_log: DataFrame) -> DataFrame:
    """Count the stored rows, revisions and bars per product, along with invalid and narrowing revisions.

    A revision is invalid (`unsound_revisions`) if a price is missing, non-finite or outside its low-high range.
    It is narrowing if that range has shrunk since the previous valid revision, which means the writer lost ticks.
    """
    low, high = col("low"), col("high")
    is_valid = (
        has_finite_prices()
        & col("open").between(low, high)
        & col("close").between(low, high)
    )
    revisions = (
        bar_log.groupBy(*BAR_KEY, "batch_id")
        .agg(
            count("*").alias("copies"),
            *[first(price).alias(price) for price in OHLC_COLUMNS]
        )
        .select(
            *BAR_KEY,
            "batch_id",
            "copies",
            low,
            high,
            is_valid.eqNullSafe(True).alias("sound")
        )
    )

    def flag_narrowing(window: WindowSpec) -> dict[str, Column]:
        return {
            "narrows": (low > lag(low).over(window)) | (high < lag(high).over(window))
        }

    histories = Series.by_counter(
        revisions, [*BAR_KEY, "sound"], ["batch_id"], _BATCHES_PER_BLOCK
    )
    return (
        histories.rolling(flag_narrowing, before=1)
        .rows.groupBy("product_id")
        .agg(
            F.sum("copies").alias("stored_rows"),
            count("*").alias("revisions"),
            count_distinct("start_time").alias("bars"),
            count_if(~col("sound")).alias("unsound_revisions"),
            count_if(col("sound") & col("narrows")).alias("narrowing_revisions"),
        )
    )


def reconcile_bars(
    bar_log: DataFrame, ticks: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Return mismatches between stored bars and bars rebuilt from valid ticks, within the time range both cover.

    The range is computed first so that the scans can skip data outside it.
    """
    first_start, last_start = _get_overlap_bounds(bar_log, ticks)
    stored = get_current_bars(
        bar_log.filter(col("start_time").between(first_start, last_start))
    )
    stored = stored.select(
        *BAR_KEY, col("close").alias("stored_close"), lit(True).alias("is_stored")
    )
    rebuilt = build_bars(
        ticks.filter(
            (col("time") >= first_start)
            & (col("time") < clock.shift(last_start, clock.MINUTE))
        )
    )
    rebuilt = rebuilt.filter(col("start_time").between(first_start, last_start))
    rebuilt = rebuilt.select(*BAR_KEY, col("close").alias("rebuilt_close"))

    within_tolerance = F.abs(
        finite_or_null("stored_close") - col("rebuilt_close")
    ) <= tolerance * F.abs("rebuilt_close")
    finding = (
        when(col("is_stored").isNull(), "not_stored")
        .when(col("rebuilt_close").isNull(), "no_ticks")
        .otherwise("differs")
    )
    mismatches = stored.join(rebuilt, list(BAR_KEY), "full").filter(
        ~within_tolerance.eqNullSafe(True)
    )
    return mismatches.select(
        *BAR_KEY, finding.alias("finding"), "stored_close", "rebuilt_close"
    )


def summarize_polls(ratio_log: DataFrame) -> DataFrame:
    """Count the polls per pair that were stored, were lost, found no new bar or produced no finite ratio.

    Polls have consecutive batch IDs, so any ID missing between a pair's first and last is a lost poll.
    """
    polls = ratio_log.groupBy(*RATIO_KEY, "batch_id").agg(
        F.max(finite_or_null("ratio")).alias("ratio")
    )
    stored_count = count_distinct("batch_id")
    return polls.groupBy("product_id").agg(
        stored_count.alias("polls"),
        (F.max("batch_id") - F.min("batch_id") + 1 - stored_count).alias("lost_polls"),
        (count("*") - count_distinct("time")).alias("stalled_polls"),
        count_if(col("ratio").isNull()).alias("unusable_ratios"),
        F.max(when(col("ratio").isNotNull(), col("time"))).alias("last_usable_time"),
    )


def measure_push_delays(received_bars: DataFrame, open_for: timedelta) -> DataFrame:
    """Compute the mean and maximum delay from a bar's start to its first delivery to the chart, per product.

    A bar is overdue if a decoded message for it arrived more than `open_for` after its start, when it should be final.
    """
    delay = clock.micros_between("start_time", "received_at")
    bars = received_bars.groupBy(*BAR_KEY).agg(
        count("*").alias("messages"),
        F.min(delay).alias("first_delay"),
        F.max(delay).alias("last_delay"),
    )
    return bars.groupBy("product_id").agg(
        F.sum("messages").alias("messages"),
        count("*").alias("bars"),
        count_if(col("last_delay") > clock.micros(open_for)).alias("overdue_bars"),
        avg("first_delay").alias("mean_delay_micros"),
        F.max("first_delay").alias("worst_delay_micros"),
    )


def _get_overlap_bounds(bar_log: DataFrame, ticks: DataFrame) -> tuple[Column, Column]:
    """Return the first and last bar start covered by both inputs as literals, or nulls if either input is empty."""

    def get_time_bounds(df: DataFrame, start_time: Column) -> DataFrame:
        return df.agg(
            unix_micros(F.min(start_time)).alias("first"),
            unix_micros(F.max(start_time)).alias("last"),
        )

    bounds = get_time_bounds(bar_log, col("start_time")).union(
        get_time_bounds(ticks, clock.floor_time("time", clock.MINUTE))
    )
    lower_bounds, upper_bounds = zip(*bounds.collect(), strict=True)
    first_start, last_start = (
        (None, None) if None in lower_bounds else (max(lower_bounds), min(upper_bounds))
    )
    return timestamp_micros(lit(first_start).cast("long")), timestamp_micros(
        lit(last_start).cast("long")
    )
