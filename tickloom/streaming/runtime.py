"""Helpers for starting, triggering and supervising streaming queries."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom import scratch
from tickloom.functions.clock import format_duration
from tickloom.session import SHUFFLE_PARTITIONS, get_shuffle_partitions

BatchHandler = Callable[[DataFrame, int], None]

NO_TRIGGER_DELAY = timedelta(0)

_MULTIPLE_STATEFUL_OPS_KEY = "spark.sql.streaming.statefulOperator.allowMultiple"
_NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"
# To support chained aggregations, Spark filters late rows using the previous batch's watermark, so whether a tick
# is dropped would depend on whether the job paused before it. No-data batches would not update any rows.
_UPDATE_MODE_CONF = {_MULTIPLE_STATEFUL_OPS_KEY: "false", _NO_DATA_BATCHES_KEY: "false"}
# Windows closed by the last data batch are emitted by the no-data batch that follows it.
_APPEND_MODE_CONF = {_MULTIPLE_STATEFUL_OPS_KEY: "true", _NO_DATA_BATCHES_KEY: "true"}

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Run:
    """A job's checkpoint location and trigger mode: keep running if `live`, otherwise process the backlog and stop.

    `after_batch` is called after each batch is processed, before the source is polled for the next one.
    """

    checkpoint: str
    live: bool = False
    after_batch: Callable[[], None] | None = None

    def part(self, name: str) -> "Run":
        """Return a copy with its own checkpoint subdirectory, for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def start(
        self, writer: DataStreamWriter, interval: timedelta = NO_TRIGGER_DELAY
    ) -> StreamingQuery:
        """Start or resume a query. In live mode, `interval` sets the processing-time trigger."""
        trigger = (
            {"processingTime": format_duration(interval)}
            if self.live
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def append_final(
        self, df: DataFrame, path: str, interval: timedelta = NO_TRIGGER_DELAY
    ) -> StreamingQuery:
        """Start or resume a query that appends each finalized row to a Parquet directory exactly once."""
        with _temporary_spark_conf(df.sparkSession, _APPEND_MODE_CONF):
            return self.start(
                df.writeStream.format("parquet").option("path", path), interval
            )

    def each_batch(
        self,
        df: DataFrame,
        handler: BatchHandler,
        interval: timedelta = NO_TRIGGER_DELAY,
    ) -> StreamingQuery:
        """Start or resume a query that passes each batch's new or updated rows to `handler`.

        An exception in `handler` fails the query, and the batch is reprocessed on restart.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch.scope():
                handler(batch, batch_id)
            if self.after_batch:
                self.after_batch()

        with _temporary_spark_conf(df.sparkSession, _UPDATE_MODE_CONF):
            return self.start(
                df.writeStream.outputMode("update").foreachBatch(process_batch),
                interval,
            )

    def repeat(
        self, spark: SparkSession, action: Callable[[], None], interval: timedelta
    ) -> StreamingQuery:
        """Start a query that calls `action` at a wall-clock interval, regardless of topic activity.

        An exception in `action` fails the query.
        """
        heartbeats = (
            spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        return self.each_batch(heartbeats, lambda _batch, _batch_id: action(), interval)


def supervise_queries(
    query_starters: Sequence[Callable[[], StreamingQuery]], poll_seconds: float = 0.2
) -> None:
    """Start the queries and wait for all to terminate. If one fails, stop the others and raise its error."""
    queries: list[StreamingQuery] = []
    try:
        for start_query in query_starters:
            queries.append(start_query())
        running = queries
        while running:
            running = [
                query for query in running if not query.awaitTermination(poll_seconds)
            ]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch while multiple outputs read it, so that it is decoded and aggregated only once."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


@contextmanager
def _temporary_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session config. A query copies it at startup, so it is safe to restore afterwards."""
    with _query_start_lock, ExitStack() as stack:
        for key, value in {
            SHUFFLE_PARTITIONS: str(get_shuffle_partitions(spark)),
            **settings,
        }.items():
            if (previous_value := spark.conf.get(key, None)) is None:
                stack.callback(spark.conf.unset, key)
            else:
                stack.callback(spark.conf.set, key, previous_value)
            spark.conf.set(key, value)
        yield
