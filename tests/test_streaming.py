"""Test bar revisions, late data, failures and restarts in the streaming jobs."""

import json
import uuid
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests import market
from tests.compare import assert_rows_equal
from tests.market import at, make_tick
from tickloom.operators.ratios import DEFAULT_PAIR
from tickloom.schemas import INPUT_SCHEMAS, OHLC_COLUMNS
from tickloom.sources.database import Database
from tickloom.sources.inputs import stream_table
from tickloom.sources.receivers import (
    INBOX_SCHEMA,
    make_connection_receiver,
    make_inbox_receiver,
)
from tickloom.sources.topics import FolderTopic
from tickloom.sources.workspace import Workspace
from tickloom.streaming import bars
from tickloom.streaming.app import OutputSinks, AppSettings, run_market_app
from tickloom.streaming.launch import SplicedBars, stream_with_backfill
from tickloom.streaming.polls import RatioPoller, PollSchedule
from tickloom.streaming.replay import replay_deliveries
from tickloom.streaming.runtime import Run

LEGS = ["BTC-USD", "ETH-USD"]
IMMEDIATE_STORE_TIMING = bars.BarTiming(store_every=timedelta(0))
SHORT_INTERVAL = timedelta(milliseconds=200)

# Each tick is (sequence, minute, price). The fourth batch has one tick for a closed bar and one for an open bar.
TICK_BATCHES = [
    [(2, 0.2, 100.0), (3, 0.7, 105.0)],
    [(1, 0.1, 98.0), (6, 5.9, 110.0)],
    [(7, 6.0, 111.0)],
    [(4, 0.9, 1.0), (5, 1.2, 101.0)],
]
EXPECTED_REVISIONS = [
    (0, at(0), 100, 100, 105, 105),
    (1, at(0), 98, 98, 105, 105),
    (1, at(5), 110, 110, 110, 110),
    (2, at(6), 111, 111, 111, 111),
    (3, at(1), 101, 101, 101, 101),
]


class FakeFeed:
    """A file-backed topic that tests can publish ticks to."""

    def __init__(self, spark, folder):
        self.folder = folder
        self.deliver("BTC-USD", [])
        self.messages = stream_table(spark, str(folder), "feed_messages")

    def deliver(self, product: str, ticks) -> None:
        rows = [
            (row[0], at(row[1]), market.make_message(make_tick(product, *row)))
            for row in ticks
        ]
        market.add_file(
            self.folder,
            "feed_messages",
            market.make_arrow_table(INPUT_SCHEMAS["feed_messages"], rows),
        )


class FailAfterWriteTable:
    """A table wrapper that raises after each successful write, simulating a crash before the batch commits."""

    def __init__(self, table):
        self.table = table

    def append(self, df) -> None:
        self.table.append(df)
        raise OSError("the disk went away")


@pytest.fixture
def feed(spark, tmp_path):
    return FakeFeed(spark, tmp_path / "data")


@pytest.fixture
def work(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "out"))


def read_revisions(table):
    return table.table.read().select("batch_id", "start_time", *OHLC_COLUMNS)


def test_job_restarted_per_batch_updates_open_bars_and_evicts_closed_bars(feed, work):
    tables = work.bar_tables(["BTC-USD"])
    for batch in TICK_BATCHES:
        feed.deliver("BTC-USD", batch)
        query = bars.store_bars(feed.messages, tables, Run(work.checkpoint))
        query.awaitTermination()
    assert_rows_equal(read_revisions(tables["BTC-USD"]), EXPECTED_REVISIONS)
    state_metrics = query.lastProgress.stateOperators[0]
    assert (state_metrics.numRowsDroppedByWatermark, state_metrics.numRowsTotal) == (
        1,
        3,
    )


def test_live_job_stores_same_revisions_as_restarted_job(feed, work):
    tables = work.bar_tables(["BTC-USD"])
    feed.deliver("BTC-USD", TICK_BATCHES[0])
    query = bars.store_bars(
        feed.messages, tables, Run(work.checkpoint, live=True), IMMEDIATE_STORE_TIMING
    )
    try:
        query.processAllAvailable()
        for batch in TICK_BATCHES[1:]:
            feed.deliver("BTC-USD", batch)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(read_revisions(tables["BTC-USD"]), EXPECTED_REVISIONS)


def test_write_failure_fails_job_and_restart_does_not_double_count(feed, work):
    table = work.bar_tables(["BTC-USD"])["BTC-USD"]
    feed.deliver("BTC-USD", TICK_BATCHES[0])
    failing_tables = {"BTC-USD": replace(table, table=FailAfterWriteTable(table.table))}
    with pytest.raises(StreamingQueryException, match="the disk went away"):
        bars.store_bars(
            feed.messages, failing_tables, Run(work.checkpoint)
        ).awaitTermination()
    bars.store_bars(
        feed.messages, {"BTC-USD": table}, Run(work.checkpoint)
    ).awaitTermination()
    assert_rows_equal(read_revisions(table), EXPECTED_REVISIONS[:1] * 2)
    assert_rows_equal(table.read().select(*OHLC_COLUMNS), [(100, 100, 105, 105)])


def test_bars_are_pushed_over_provided_connection(feed, work, tmp_path):
    class FakeConnection(list):
        send = list.append

        def close(self):
            (tmp_path / f"{uuid.uuid4()}.sent").write_text("\n".join(self))

    feed.deliver("BTC-USD", TICK_BATCHES[0])
    feed.deliver("ETH-USD", TICK_BATCHES[0])
    bars.push_bars(
        feed.messages,
        ["BTC-USD"],
        make_connection_receiver(FakeConnection),
        Run(work.checkpoint),
    ).awaitTermination()
    bounds = {"start_time": "2024-03-10 00:00:00", "end_time": "2024-03-10 00:01:00"}
    assert [json.loads(path.read_text()) for path in tmp_path.glob("*.sent")] == [
        {
            "product_id": "BTC-USD",
            **bounds,
            "open": 100,
            "low": 100,
            "high": 105,
            "close": 105,
        }
    ]


def test_sink_failure_stops_all_live_queries(spark, feed, work):
    def refuse_connection(_messages_df, _batch_id):
        raise ConnectionRefusedError("nobody is listening")

    sinks = OutputSinks(refuse_connection, work.bar_tables(LEGS), work.ratio_table())
    with pytest.raises(StreamingQueryException, match="nobody is listening"):
        run_market_app(feed.messages, sinks, Run(work.checkpoint, live=True))
    assert spark.streams.active == []


@pytest.mark.parametrize("store", ["folder", "database"])
@pytest.mark.parametrize("ratio_per_bar", [False, True])
def test_ratio_handles_zero_denominator_and_multi_day_lookback(
    spark, feed, work, store, ratio_per_bar
):
    backend = work if store == "folder" else Database.in_memory(spark)
    sinks = OutputSinks(
        make_inbox_receiver(work.table("inbox", INBOX_SCHEMA)),
        backend.bar_tables(LEGS),
        backend.ratio_table(),
    )
    minute_offsets = [1440 * day for day in (0, 3, 4, 9, 20)]

    def deliver_and_run(minutes, btc_prices, eth_prices):
        for product, prices in zip(LEGS, (btc_prices, eth_prices)):
            feed.deliver(
                product,
                [(minute, minute, price) for minute, price in zip(minutes, prices)],
            )
        run_market_app(
            feed.messages,
            sinks,
            Run(work.checkpoint),
            AppSettings(ratio_per_bar=ratio_per_bar),
        )

    deliver_and_run(minute_offsets[:4], [5.0, 10.0, 20.0, 30.0], [7.0, 0.0, 0.0, 0.0])
    deliver_and_run(minute_offsets[4:], [40.0], [9.0])
    expected_per_bar = [
        ("BTC-ETH", at(minute + 1), ratio)
        for minute, ratio in zip(minute_offsets[2:], [5.0, None, 10.0])
    ]
    assert_rows_equal(
        sinks.ratios.read(), expected_per_bar if ratio_per_bar else expected_per_bar[1:]
    )


def test_invalid_settings_are_rejected_before_queries_start(feed, work):
    sinks = OutputSinks(print, work.bar_tables(["BTC-USD"]), work.ratio_table())
    with pytest.raises(ValueError, match="ETH-USD"):
        run_market_app(feed.messages, sinks, Run(work.checkpoint))
    two_minute_timing = bars.BarTiming(width=timedelta(minutes=2))
    with pytest.raises(ValueError, match="multiples"):
        bars.write_closed_bars(
            feed.messages,
            work.path("bars"),
            Run(work.checkpoint),
            [5],
            two_minute_timing,
        )


class FailOnThirdWriteTable:
    """A table wrapper that raises on the third write, stopping a live job at a deterministic point."""

    def __init__(self, table):
        self.table, self.writes = table, 0
        self.read = table.read

    def append(self, df) -> None:
        self.writes += 1
        if self.writes == 3:
            raise OSError("the table is full")
        self.table.append(df)


def deliver_three_bars(feed) -> None:
    for product, price in zip(LEGS, (8.0, 2.0)):
        feed.deliver(product, [(minute, minute, price) for minute in range(3)])


def test_live_app_polls_while_topic_is_idle_and_stops_on_poll_failure(
    spark, feed, work
):
    deliver_three_bars(feed)
    ratio_table = work.ratio_table()
    sinks = OutputSinks(
        make_inbox_receiver(work.table("inbox", INBOX_SCHEMA)),
        work.bar_tables(LEGS),
        ratio_table,
    )
    run_market_app(feed.messages, sinks, Run(work.checkpoint))
    failing_sinks = replace(
        sinks,
        ratios=replace(ratio_table, table=FailOnThirdWriteTable(ratio_table.table)),
    )
    with pytest.raises(StreamingQueryException, match="the table is full"):
        run_market_app(
            feed.messages,
            failing_sinks,
            Run(work.checkpoint, live=True),
            AppSettings(poll_every=SHORT_INTERVAL),
        )
    assert_rows_equal(
        ratio_table.table.read(),
        [("BTC-ETH", at(3), 4.0, batch_id) for batch_id in range(3)],
    )
    assert spark.streams.active == []


def test_scheduled_polls_use_point_in_time_data_and_resume_without_duplicates(
    spark, feed, work
):
    def run_poller():
        poller = RatioPoller(work, DEFAULT_PAIR.as_table(spark))
        poller.run(feed.messages, Run(work.checkpoint))
        return poller.ratios.table.read().select("polled_at", "time", "ratio")

    deliver_three_bars(feed)
    feed.deliver("ETH-USD", [(4, 4, -4.0)])
    expected = [(at(3), at(3), 4.0), (at(4), at(3), None)]
    assert_rows_equal(run_poller(), expected)
    feed.deliver("ETH-USD", [(5, 4.5, 8.0)])
    feed.deliver("BTC-USD", [(7, 7, 20.0)])
    assert_rows_equal(
        run_poller(),
        [*expected, (at(5), at(3), 2.0), (at(6), at(3), 2.0), (at(7), at(8), 3.0)],
    )


def test_live_scheduled_polls_follow_wall_clock_and_stop_on_failure(spark, feed, work):
    deliver_three_bars(feed)
    elapsed = datetime.now(UTC).replace(tzinfo=None) - at(0)
    poller = RatioPoller(
        work,
        DEFAULT_PAIR.as_table(spark),
        PollSchedule(warm_up=elapsed, every=SHORT_INTERVAL),
    )
    poller.ratios = replace(
        poller.ratios, table=FailOnThirdWriteTable(poller.ratios.table)
    )
    with pytest.raises(StreamingQueryException, match="the table is full"):
        poller.run(feed.messages, Run(work.checkpoint, live=True))
    polls_df = poller.ratios.table.read().select("batch_id", "ratio")
    assert_rows_equal(
        polls_df, [(batch_id, 4.0) for batch_id in range(max(2, polls_df.count()))]
    )
    assert spark.streams.active == []


def test_backfill_cutover_is_set_once_and_ticks_are_counted_exactly_once(feed, work):
    topic = FolderTopic(
        work.spark,
        str(feed.folder / "feed_messages.parquet"),
        INPUT_SCHEMAS["feed_messages"],
    )
    table = SplicedBars.in_workspace(work)
    for batch in (
        [(1, 0.5, 5.0), (2, 0.6, 9.0)],
        [(3, 0.1, 4.0), (4, 60, 1.0)],
        [(5, 0.9, 6.0)],
    ):
        feed.deliver("BTC-USD", batch)
        stream_with_backfill(topic, table, Run(work.checkpoint))
    expected = [(at(0), 4.0, 4.0, 9.0, 6.0, 2, 2), (at(60), 1.0, 1.0, 1.0, 1.0, 1, 0)]
    assert_rows_equal(table.read().drop("product_id", "end_time"), expected)


def test_replay_runs_hourly_batches_in_one_query_and_resumes_after_failure(
    spark, tmp_path
):
    messages_df = market.make_df(
        spark, "feed_messages", [(n, at(30 * n), b"") for n in range(12)]
    )
    batches, started_runs, inbox_sizes = [], [], []

    def process_batch(batch_df, batch_id):
        batches.append((batch_id, sorted(row.msg_offset for row in batch_df.collect())))
        inbox_sizes.append(len(list((tmp_path / "inbox").iterdir())))
        if len(batches) == 5:
            raise OSError("the disk went away")

    def start_query(stream_df, run):
        started_runs.append(run)
        return run.each_batch(stream_df, process_batch)

    with pytest.raises(StreamingQueryException, match="the disk went away"):
        replay_deliveries(messages_df, str(tmp_path), start_query)
    assert (len(started_runs), max(inbox_sizes)) == (1, 2)
    replay_deliveries(messages_df, str(tmp_path), start_query)
    assert batches == [
        (hour, [2 * hour, 2 * hour + 1]) for hour in (0, 1, 2, 3, 4, 4, 5)
    ]
