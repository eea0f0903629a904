"""Pair ratios: the mean of one product's latest closes divided by the mean of another's.

This is a ratio of means. The lookback is measured in bars rather than minutes, so it spans gaps. Null and
non-finite closes are ignored, and a missing mean or a zero denominator yields a null ratio.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    col,
    count,
    dense_rank,
    desc,
    explode,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from tickloom import scratch
from tickloom.functions.numbers import finite_or_null
from tickloom.operators.asof import asof_join
from tickloom.operators.revisions import (
    deduplicate_revisions,
    get_latest_revisions,
    get_latest_n_per_product,
)
from tickloom.operators.series import BLOCK_COLUMN, Series
from tickloom.operators.ticks import filter_by_products
from tickloom.schemas import BAR_KEY, RATIO_KEY

# Number of closes averaged in each leg of a ratio.
BARS_PER_MEAN = 3

# Field order matters for struct comparison: a greater struct is a newer bar, or a newer revision of the same bar.
_REVISION_COLUMNS = ("start_time", "batch_id", "end_time", "close")


class Pair(NamedTuple):
    """A named pair of products that defines a ratio."""

    pair_id: str
    numerator: str
    denominator: str

    @property
    def legs(self) -> list[str]:
        """The numerator and denominator product IDs."""
        return [self.numerator, self.denominator]

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return this pair as a single-row DataFrame."""
        # Plain literals would be constant-folded into filters, leaving the joins without a join condition.
        fields = struct(
            *[lit(value).alias(name) for name, value in self._asdict().items()]
        )
        return spark.range(0, 1, numPartitions=1).select(inline(array(fields)))


# The pair that the application tracks by default.
DEFAULT_PAIR = Pair("BTC-ETH", "BTC-USD", "ETH-USD")


def explode_pair_legs(pairs: DataFrame) -> DataFrame:
    """Explode each pair into two rows, one with each leg as `product_id`."""
    return pairs.withColumn("product_id", explode(array("numerator", "denominator")))


def join_legs(pairs: DataFrame, df: DataFrame, *join_keys: str) -> DataFrame:
    """Join each pair to the rows of both its legs, matching the legs to each other on `join_keys`.

    The remaining columns are renamed to `numerator_<name>` and `denominator_<name>`.
    """

    def rename_for_leg(leg: str) -> DataFrame:
        value_columns = [
            name for name in df.columns if name not in ("product_id", *join_keys)
        ]
        return df.withColumnsRenamed(
            {"product_id": leg} | {name: f"{leg}_{name}" for name in value_columns}
        )

    return pairs.join(rename_for_leg("numerator"), "numerator").join(
        rename_for_leg("denominator"), ["denominator", *join_keys]
    )


def compute_latest_means(bars: DataFrame, num_bars: int = BARS_PER_MEAN) -> DataFrame:
    """Return the `mean` close and last end `time` of each product's latest `num_bars` bars, if it has that many."""
    means = (
        get_latest_n_per_product(bars, "start_time", num_bars)
        .groupBy("product_id")
        .agg(
            max_by("end_time", "start_time").alias("time"),
            avg(finite_or_null("close")).alias("mean"),
            count("*").alias("bars"),
        )
    )
    return means.filter(col("bars") == num_bars).drop("bars")


def compute_trailing_means(bars: DataFrame, num_bars: int = BARS_PER_MEAN) -> DataFrame:
    """Add `mean_close`, the moving average over the `num_bars` bars ending at each bar; null until the window fills."""

    def trailing_mean(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - num_bars, 0)
        return {
            "mean_close": when(
                count("*").over(frame) == num_bars,
                avg(finite_or_null("close")).over(frame),
            )
        }

    return (
        Series.by_day(bars, ["product_id"], "start_time")
        .rolling(trailing_mean, before=num_bars - 1)
        .rows
    )


def compute_latest_ratios(
    bars: DataFrame, pairs: DataFrame, num_bars: int = BARS_PER_MEAN
) -> DataFrame:
    """Compute the latest ratio of each pair whose legs have enough bars, regardless of the time gap between legs."""
    return divide_means(compute_latest_means(bars, num_bars), pairs)


def divide_means(means: DataFrame, pairs: DataFrame, *join_keys: str) -> DataFrame:
    """Compute the ratio of each pair's two `mean` values, matched on `join_keys`, keeping each leg's `time`."""
    return join_legs(pairs, means, *join_keys).select(
        "pair_id",
        *join_keys,
        col("numerator_time").alias("time"),
        "denominator_time",
        try_divide("numerator_mean", "denominator_mean").alias("ratio"),
    )


def build_ratio_series(
    bars: DataFrame, pairs: DataFrame, num_bars: int = BARS_PER_MEAN
) -> DataFrame:
    """Compute a ratio at the end of each numerator bar, using the denominator's latest mean as of that time."""
    closes = filter_by_products(
        bars.select(*BAR_KEY, "end_time", "close"), explode_pair_legs(pairs)
    )
    means = compute_trailing_means(closes, num_bars).dropna(subset="mean_close")
    means = means.select(
        "product_id", col("end_time").alias("time"), col("mean_close").alias("mean")
    )
    both_legs = posexplode(array("denominator", "numerator")).alias("leg", "product_id")
    legs = (
        pairs.select("pair_id", both_legs)
        .join(scratch.materialize(means, "means"), "product_id")
        .drop("product_id")
    )
    is_numerator = col("leg") == 1
    quote = when(~is_numerator, struct("time", "mean"))
    with_quotes = (
        Series.by_day(legs, ["pair_id"], "time", "leg")
        .running(maxima={"quote": quote})
        .rows
    )
    return with_quotes.filter(is_numerator & col("quote").isNotNull()).select(
        "pair_id",
        "time",
        col("quote.time").alias("denominator_time"),
        _ratio_to_quote(),
    )


def compute_point_in_time_ratios(
    bar_log: DataFrame, pairs: DataFrame, num_bars: int = BARS_PER_MEAN
) -> DataFrame:
    """Compute the ratio that a poll would have returned after each batch that wrote a numerator bar."""
    means = scratch.materialize(
        compute_point_in_time_means(
            filter_by_products(bar_log, explode_pair_legs(pairs)), num_bars
        ),
        "means",
    )
    numerators = pairs.join(
        means.withColumnRenamed("product_id", "numerator"), "numerator"
    ).drop("numerator")
    denominators = means.withColumnRenamed("product_id", "denominator").join(
        pairs, "denominator", "left_semi"
    )
    with_quotes = asof_join(numerators, denominators, "denominator", "batch_id").filter(
        col("quote").isNotNull()
    )
    return with_quotes.select("pair_id", "batch_id", "time", _ratio_to_quote())


def compute_point_in_time_means(
    bar_log: DataFrame, num_bars: int = BARS_PER_MEAN
) -> DataFrame:
    """Reproduce `compute_latest_means` as of each batch that wrote to a product, in one pass over the log.

    The log is replayed in equal-sized blocks, which can split even one product's single batch. Each block is seeded
    with the latest bars of all preceding blocks, found by running the same replay over each block's latest bars.
    """
    revisions = deduplicate_revisions(
        bar_log.select("product_id", *_REVISION_COLUMNS), BAR_KEY
    )
    history = Series.by_volume(revisions, ["product_id"], ["batch_id", "start_time"])

    newest_first = Window.partitionBy("product_id", BLOCK_COLUMN).orderBy(
        desc("start_time")
    )
    latest_per_block = history.blocked.withColumn(
        "age", dense_rank().over(newest_first)
    ).filter(col("age") <= num_bars)
    cross_block_window = Window.partitionBy("product_id").orderBy(*history.order)
    is_block_boundary = lag(BLOCK_COLUMN).over(cross_block_window) != col(BLOCK_COLUMN)
    seed_bars = (
        _track_latest_bars(latest_per_block, cross_block_window, num_bars)
        .withColumn(
            "inherited", when(is_block_boundary, lag("newest").over(cross_block_window))
        )
        .select("product_id", BLOCK_COLUMN, inline("inherited"))
    )
    replayed = history.borrowing(
        [seed_bars], lambda df: _track_latest_bars(df, history.within_block, num_bars)
    ).rows

    closes = array_compact(
        transform("newest", lambda bar: finite_or_null(bar["close"]))
    )
    mean = try_divide(
        aggregate(closes, lit(0.0), lambda total, close: total + close), size(closes)
    )
    return (
        replayed.filter(size("newest") == num_bars)
        .groupBy("product_id", "batch_id")
        .agg(
            max_by(get("newest", 0)["end_time"], "start_time").alias("time"),
            max_by(mean, "start_time").alias("mean"),
        )
    )


def to_ratio_store_schema(ratios: DataFrame) -> DataFrame:
    """Project ratios to the schema of the ratio store."""
    return ratios.select(col("pair_id").alias("product_id"), "time", "ratio")


def get_current_ratios(ratio_log: DataFrame) -> DataFrame:
    """Return the latest stored ratio for each pair and time."""
    return get_latest_revisions(ratio_log, RATIO_KEY).drop("batch_id")


def compact_ratios(ratio_log: DataFrame) -> DataFrame:
    """Compact the log to the latest ratio per pair and time, with its first and last batch ID and poll count."""
    poll_aggregates = [
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
        count("*").alias("polls"),
    ]
    return get_latest_revisions(
        deduplicate_revisions(ratio_log, RATIO_KEY), RATIO_KEY, extra=poll_aggregates
    ).drop("batch_id")


def _ratio_to_quote() -> Column:
    return try_divide("mean", "quote.mean").alias("ratio")


def _track_latest_bars(
    revisions: DataFrame, window: WindowSpec, num_bars: int
) -> DataFrame:
    """Add `newest`: the current revisions of the latest `num_bars` bars up to each row in the window, newest first.

    This is a running top-N. Each revision is compared with the top-ranked entry so far. If they are different
    bars, the older becomes the candidate for the next rank; if they are the same bar, the older revision is dropped.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    candidate = col("challenger")
    previous_max = col("holder")
    rank_columns = [f"place_{rank}" for rank in range(num_bars)]
    ranked = revisions.withColumn("challenger", struct(*_REVISION_COLUMNS))
    for rank_column in rank_columns:
        next_candidate = when(
            previous_max["start_time"] != candidate["start_time"],
            least(previous_max, candidate),
        )
        ranked = ranked.withColumn("holder", F.max(candidate).over(preceding_window))
        ranked = ranked.withColumns(
            {
                rank_column: greatest(previous_max, candidate),
                "challenger": next_candidate,
            }
        )
    return ranked.select(
        *revisions.columns, array_compact(array(*rank_columns)).alias("newest")
    )
