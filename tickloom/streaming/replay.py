"""Replay recorded messages through a streaming job, batched by their original arrival time."""

import uuid
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tickloom import folders
from tickloom.functions import clock
from tickloom.sources.inputs import read_table, stream_table
from tickloom.sources.topics import MIN_OFFSET
from tickloom.streaming.runtime import Run

_PREFIX = "from="


def replay_deliveries(
    messages: DataFrame,
    work_dir: str,
    start_job: Callable[[DataFrame, Run], StreamingQuery],
    span: timedelta = clock.HOUR,
) -> None:
    """Replay messages in a single query, with one micro-batch per `span` of `received_at`, oldest first.

    The job must process its batches with `Run.each_batch`. Its stream has an extra `delivery` column holding the
    start of the span. A single parallel write partitions the messages by delivery, with any number of files each.
    Between batches, the next partition moves into the input directory and a processed one is archived, so the cost
    of file listing stays constant. Calling this again with the same `work_dir` resumes the job and continues after
    the last delivered partition.
    """
    spark = messages.sparkSession
    input_dir, archive_dir, checkpoint = (
        f"{work_dir}/{name}" for name in ("inbox", "finished", "checkpoint")
    )
    deliveries = messages.withColumn("delivery", clock.floor_time("received_at", span))
    folders.create(spark, input_dir)
    stream = (
        spark.readStream.schema(deliveries.schema)
        .option("recursiveFileLookup", "true")
        .parquet(input_dir)
    )

    delivered = {
        *folders.list_dir(spark, input_dir),
        *folders.list_dir(spark, archive_dir),
    }
    if delivered:
        start_job(stream, Run(checkpoint)).awaitTermination()
    staging = folders.OwnFolder(spark, f"{work_dir}/staging-{uuid.uuid4().hex}")
    pending, in_flight = deque(), deque()

    def deliver_next() -> None:
        # The batch just processed is not committed yet, so keep its files in case it is retried.
        if len(in_flight) > 1:
            name, partition_dir = in_flight.popleft()
            partition_dir.move_to(f"{archive_dir}/{name}")
        if pending:
            name = pending.popleft()
            in_flight.append((name, staging.hand_over(name, f"{input_dir}/{name}")))

    try:
        deliveries.withColumn("from", unix_micros("delivery")).write.partitionBy(
            "from"
        ).parquet(staging.path)
        staged = {
            name
            for name in folders.list_dir(spark, staging.path)
            if name.startswith(_PREFIX)
        }
        pending.extend(
            sorted(staged - delivered, key=lambda name: int(name.removeprefix(_PREFIX)))
        )
        if pending:
            folders.create(spark, archive_dir)
            deliver_next()
            _process_available_and_stop(
                start_job(stream, Run(checkpoint, live=True, after_batch=deliver_next))
            )
    finally:
        staging.remove()


@dataclass(frozen=True)
class RecordedTopic:
    """A simulated topic backed by the `feed_messages` table.

    The latest offset is the last one in the first `span`. Later messages are treated as future arrivals.
    """

    spark: SparkSession
    data_dir: str
    span: timedelta = clock.HOUR

    def latest_offset(self) -> int:
        messages = read_table(self.spark, self.data_dir, "feed_messages")
        offsets = messages.groupBy(
            clock.floor_time("received_at", self.span).alias("span")
        ).agg(F.max("msg_offset"))
        first_row = offsets.orderBy("span").drop("span").first()
        return MIN_OFFSET if first_row is None else first_row[0]

    def read(self, until: int | None = None) -> DataFrame:
        messages = read_table(self.spark, self.data_dir, "feed_messages", spread=True)
        return (
            messages if until is None else messages.filter(col("msg_offset") <= until)
        )

    def stream(self, after: int | None = None) -> DataFrame:
        messages = stream_table(self.spark, self.data_dir, "feed_messages")
        return messages if after is None else messages.filter(col("msg_offset") > after)


def _process_available_and_stop(query: StreamingQuery) -> None:
    try:
        query.processAllAvailable()
    finally:
        query.stop()
