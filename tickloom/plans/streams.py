"""Streaming jobs that consume the tick topic and return their stored output."""

import functools

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.bars import rebuild_bars, format_bar_times
from tickloom.operators.charts import received_bars
from tickloom.operators.messages import decode_valid_ticks
from tickloom.operators.ratios import DEFAULT_PAIR
from tickloom.schemas import BAR_KEY, BAR_REVISION_SCHEMA, OHLC_COLUMNS
from tickloom.sources.inputs import read_table, stream_table
from tickloom.sources.receivers import INBOX_SCHEMA, make_inbox_receiver
from tickloom.sources.topics import SeekableSource
from tickloom.sources.workspace import Workspace
from tickloom.streaming import bars, monitors, ratios
from tickloom.streaming.launch import SplicedBars, stream_with_backfill
from tickloom.streaming.polls import RatioPoller
from tickloom.streaming.replay import RecordedTopic, replay_deliveries
from tickloom.streaming.runtime import Run


def stream_bar_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the BTC-USD and ETH-USD minute bars to one table per product."""
    messages, workspace, run = _set_up_stream(spark, data_dir, out_dir)
    tables = workspace.bar_tables(DEFAULT_PAIR.legs)
    bars.store_bars(messages, tables, run).awaitTermination()
    return functools.reduce(
        DataFrame.unionByName, [table.read() for table in tables.values()]
    )


def stream_bar_push(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Push BTC-USD bar updates to an inbox table as JSON and return the latest message for each bar."""
    messages, workspace, run = _set_up_stream(spark, data_dir, out_dir)
    inbox = workspace.table("inbox", INBOX_SCHEMA)
    bars.push_bars(
        messages, [DEFAULT_PAIR.numerator], make_inbox_receiver(inbox), run
    ).awaitTermination()
    return format_bar_times(received_bars(inbox.read()))


def stream_bar_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the topic in hourly deliveries and log the bar revisions from each delivery."""
    workspace = Workspace(spark, out_dir)
    log = workspace.log(
        "revisions", bars.DELIVERED_REVISION, BAR_KEY, dated_by="start_time"
    )
    replay_deliveries(
        read_table(spark, data_dir, "feed_messages", spread=True),
        workspace.path("deliveries"),
        lambda messages, run: bars.log_revisions(messages, log, run),
    )
    return log.read().select("delivery", *BAR_KEY, *OHLC_COLUMNS)


def stream_late_tick_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the topic in hourly deliveries and quarantine ticks that arrive after their bar closed, for backfill."""
    workspace = Workspace(spark, out_dir)
    quarantine = workspace.log("late-ticks", bars.LATE_TICK, ["msg_offset"])
    stream_clock = workspace.snapshot("stream-clock", bars.STREAM_CLOCK)
    replay_deliveries(
        read_table(spark, data_dir, "feed_messages", spread=True),
        workspace.path("deliveries"),
        lambda messages, run: bars.quarantine_late_ticks(
            messages, quarantine, stream_clock, run
        ),
    )
    return quarantine.read().drop("sequence", "batch_id")


def late_tick_bar_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the late-tick quarantine, then rebuild the affected bars and write them to a table."""
    workspace = Workspace(spark, out_dir)
    late_ticks = stream_late_tick_quarantine(spark, data_dir, workspace.folder)
    ticks = decode_valid_ticks(
        read_table(spark, data_dir, "feed_messages", spread=True)
    )
    return workspace.save("repaired-bars", rebuild_bars(ticks, late_ticks))


def live_start_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: SeekableSource | None = None,
) -> DataFrame:
    """Stream from the topic's latest offset and backfill earlier messages into the same bar table.

    Defaults to the recorded topic, simulating a job first started at the end of the recording's first hour.
    """
    workspace = Workspace(spark, out_dir)
    table = SplicedBars.in_workspace(workspace)
    stream_with_backfill(
        topic or RecordedTopic(spark, data_dir), table, Run(workspace.checkpoint)
    )
    return table.read()


def stream_closed_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write finalized 1-, 5-, 15- and 30-minute bars for consumers that cannot handle revisions."""
    messages, workspace, run = _set_up_stream(spark, data_dir, out_dir)
    bars.write_closed_bars(
        messages, workspace.path("closed-bars"), run
    ).awaitTermination()
    return workspace.table("closed-bars", bars.CLOSED_BAR).read()


def stream_pair_ratio(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the current ratio for each tracked pair, bypassing the bar store."""
    messages, workspace, run = _set_up_stream(spark, data_dir, out_dir)
    pairs = read_table(spark, data_dir, "product_pairs")
    latest_bars = workspace.snapshot("newest-bars", BAR_REVISION_SCHEMA)
    current_ratios = workspace.snapshot("current-ratios", ratios.CURRENT_RATIO)
    ratios.track_pair_ratios(
        messages, pairs, latest_bars, current_ratios, run
    ).awaitTermination()
    return current_ratios.read()


def stream_clocked_ratio_polls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each tracked pair's ratio every minute from the ticks received so far, even when the feed is idle."""
    messages, workspace, run = _set_up_stream(spark, data_dir, out_dir)
    poller = RatioPoller(workspace, read_table(spark, data_dir, "product_pairs"))
    poller.run(messages, run)
    return poller.ratios.read().drop("batch_id")


def stream_tick_ratio(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Divide each tracked pair's numerator ticks by the latest denominator price, if at most a minute old."""
    messages, workspace, run = _set_up_stream(spark, data_dir, out_dir)
    pairs = read_table(spark, data_dir, "product_pairs")
    leg_ticks = workspace.table("leg-ticks", ratios.LEG_TICK, dated_by="time")
    tick_ratios = workspace.keyed(
        "tick-ratios", ratios.TICK_RATIO, ["pair_id", "msg_offset"], dated_by="time"
    )
    ratios.track_tick_ratios(
        messages, pairs, leg_ticks, tick_ratios, run
    ).awaitTermination()
    return tick_ratios.read()


def stream_trade_volume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate trade count and volume per product and minute, deduplicating redelivered trades."""
    messages, workspace, run = _set_up_stream(spark, data_dir, out_dir)
    log = workspace.log("volume", monitors.VOLUME, BAR_KEY, dated_by="start_time")
    monitors.log_trade_volume(messages, log, run).awaitTermination()
    return monitors.aggregate_trade_volumes(log.read())


def stream_move_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert on price moves above 0.5% within five-minute windows that slide by one minute."""
    messages, workspace, run = _set_up_stream(spark, data_dir, out_dir)
    alerts = workspace.keyed(
        "alerts",
        monitors.ALERT,
        ["product_id", "window_start"],
        dated_by="window_start",
    )
    monitors.upsert_price_move_alerts(messages, alerts, run).awaitTermination()
    return alerts.read()


def stream_feed_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each product's activity. A gap of over five minutes ends a session and counts as an outage."""
    messages, workspace, run = _set_up_stream(spark, data_dir, out_dir)
    log = workspace.log(
        "activity",
        monitors.ACTIVITY,
        ["product_id", "first_time"],
        dated_by="first_time",
    )
    monitors.log_activity(messages, log, run).awaitTermination()
    return monitors.sessionize_activity(log.read())


def stream_feed_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the topic's throughput, valid tick count and latency per minute."""
    messages, workspace, run = _set_up_stream(spark, data_dir, out_dir)
    log = workspace.log(
        "traffic",
        monitors.TRAFFIC,
        ["minute_start", "product_id"],
        dated_by="minute_start",
    )
    monitors.log_traffic(messages, log, run).awaitTermination()
    return monitors.compute_feed_health(log.read())


def _set_up_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[DataFrame, Workspace, Run]:
    workspace = Workspace(spark, out_dir)
    return (
        stream_table(spark, data_dir, "feed_messages"),
        workspace,
        Run(workspace.checkpoint),
    )
