"""Data quality jobs for the tick feed and the tables derived from it."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import estimates, feed_audits, store_audits
from tickloom.operators.messages import decode_bars
from tickloom.operators.ticks import filter_ticks_with_trade_id, filter_valid_ticks
from tickloom.sources.inputs import read_table
from tickloom.sources.workspace import Workspace
from tickloom.streaming.bars import DEFAULT_TIMING


def lateness_allowance_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ticks per product that would be dropped with an allowed lateness of 0, 1, 5, 15 or 60 minutes."""
    return feed_audits.count_late_ticks(
        filter_valid_ticks(read_table(spark, data_dir, "ticks"))
    )


def arrival_order_bar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bars whose open or close differs between arrival order and event-time order."""
    return feed_audits.find_misordered_bars(
        filter_valid_ticks(read_table(spark, data_dir, "ticks"))
    )


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of missing trade ids so they can be backfilled."""
    return feed_audits.find_trade_id_gaps(
        filter_ticks_with_trade_id(read_table(spark, data_dir, "ticks"))
    )


def tick_repeat_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate ticks and flag those with conflicting values."""
    return feed_audits.find_duplicate_ticks(
        filter_valid_ticks(read_table(spark, data_dir, "ticks"))
    )


def price_spike_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ticks more than 5% from the centered 11-tick rolling median. These outliers distort highs and lows."""
    return feed_audits.find_price_spikes(
        filter_valid_ticks(read_table(spark, data_dir, "ticks"))
    )


def price_precision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the precision loss in each product's bars if a consumer or table stores prices as 32-bit floats."""
    return feed_audits.measure_precision_loss(
        filter_valid_ticks(read_table(spark, data_dir, "ticks"))
    )


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ticks received per subscription to detect misspelled, delisted or inactive products."""
    return feed_audits.summarize_subscription_coverage(
        filter_valid_ticks(read_table(spark, data_dir, "ticks")),
        read_table(spark, data_dir, "subscriptions"),
        read_table(spark, data_dir, "products"),
    )


def feed_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly quantiles of tick arrival delay, covering typical and tail latency."""
    return estimates.estimate_delay_quantiles(
        filter_valid_ticks(read_table(spark, data_dir, "ticks"))
    )


def distinct_trade_estimates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a cardinality sketch per product and day, then estimate distinct trades from the sketches alone."""
    sketches = estimates.build_trade_sketches(
        filter_ticks_with_trade_id(read_table(spark, data_dir, "ticks"))
    )
    return estimates.estimate_distinct_trades(
        Workspace(spark, out_dir).save("trade-sketches", sketches)
    )


def bar_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate, superseded and invalid bar revisions per product."""
    return store_audits.summarize_revisions(read_table(spark, data_dir, "bar_log"))


def bar_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the bar store against the tick archive and return the mismatched minutes."""
    ticks = filter_valid_ticks(read_table(spark, data_dir, "ticks"))
    return store_audits.reconcile_bars(read_table(spark, data_dir, "bar_log"), ticks)


def ratio_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, stalled and invalid polls per pair, which the ratio chart does not show."""
    return store_audits.summarize_polls(read_table(spark, data_dir, "ratio_log"))


def bar_push_delay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each product's bar push latency to the live chart and count bars updated past the allowed lateness."""
    received_bars = decode_bars(
        read_table(spark, data_dir, "bar_messages", spread=True)
    )
    return store_audits.measure_push_delays(
        received_bars, open_for=DEFAULT_TIMING.width + DEFAULT_TIMING.lateness
    )
