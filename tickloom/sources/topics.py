"""Message topics backed by Kafka or by a directory of files. The binary payload is in the `value` column."""

import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, shiftleft, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tickloom import folders
from tickloom.functions.clock import format_iso_time
from tickloom.schemas import TIME

# Sentinel offset for an empty topic.
MIN_OFFSET = -(2**63)


class SeekableSource(Protocol):
    """A message source that can be split at an offset into a batch read and a streaming read."""

    def latest_offset(self) -> int:
        """Return the end offset of the messages published so far."""

    def read(self, until: int | None = None) -> DataFrame:
        """Read all published messages as a batch, or only those up to and including offset `until`."""

    def stream(self, after: int | None = None) -> DataFrame:
        """Stream messages from the beginning, or from offset `after` (exclusive)."""


class Topic(SeekableSource, Protocol):
    """A topic that supports publishing and consuming messages."""

    def publish(self, messages: DataFrame) -> None:
        """Publish a batch of messages."""

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        """Return an unstarted writer that publishes a stream of messages."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. The schema's first column is the offset, which increases in publish order.

    Spark's file sink records each micro-batch's files in a metadata log, so readers see every message exactly once.
    They then ignore files missing from that log: write to a directory with one stream or with batches, never both.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def publish(self, messages: DataFrame) -> None:
        messages.select(*self.schema.names).write.mode("append").parquet(self.path)

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        return (
            messages.select(*self.schema.names)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def latest_offset(self) -> int:
        return (
            self.read()
            .agg(coalesce(F.max(self.schema.names[0]), lit(MIN_OFFSET)))
            .first()[0]
        )

    def read(self, until: int | None = None) -> DataFrame:
        folders.create(self.spark, self.path)
        messages = self.spark.read.schema(self.schema).parquet(self.path)
        return messages if until is None else messages.filter(messages[0] <= until)

    def stream(self, after: int | None = None) -> DataFrame:
        folders.create(self.spark, self.path)
        messages = self.spark.readStream.schema(self.schema).parquet(self.path)
        return messages if after is None else messages.filter(messages[0] > after)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic accessed through Spark's Kafka connector, which must be on the classpath.

    Delivery is at-least-once; duplicate ticks do not affect bars. `options` are passed to the connector, e.g.
    security settings, `startingOffsets` or `maxOffsetsPerTrigger`. The topic-wide offset is a timestamp in
    milliseconds, which the brokers resolve to per-partition offsets.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, messages: DataFrame) -> None:
        to_kafka_records(messages).write.format("kafka").options(
            **self.producer_options()
        ).save()

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        return (
            to_kafka_records(messages)
            .writeStream.format("kafka")
            .options(**self.producer_options())
        )

    def latest_offset(self) -> int:
        return time.time_ns() // 10**6

    def read(self, until: int | None = None) -> DataFrame:
        return from_kafka_records(
            self.spark.read.format("kafka")
            .options(**self.consumer_options(until=until))
            .load()
        )

    def stream(self, after: int | None = None) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.consumer_options(after=after)
        )
        return from_kafka_records(reader.load())

    def producer_options(self) -> dict[str, str]:
        """Return the connector's write options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def consumer_options(
        self, after: int | None = None, until: int | None = None
    ) -> dict[str, str]:
        """Return the connector's read options. `minPartitions` uses all cores even if the topic has few partitions."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }
        if after is not None:
            options |= {
                "startingTimestamp": str(after + 1),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        if until is not None:
            options |= {
                "startingOffsets": "earliest",
                "endingTimestamp": str(until + 1),
            }
        return options


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records with non-`value` columns as headers, and no key to avoid partition skew."""

    def build_header(name: str) -> Column:
        text = (
            format_iso_time(name)
            if messages.schema[name].dataType == TIME
            else col(name).cast("string")
        )
        return struct(lit(name).alias("key"), text.cast("binary").alias("value"))

    headers = [build_header(name) for name in messages.columns if name != "value"]
    return (
        messages.select("value", array(*headers).alias("headers"))
        if headers
        else messages
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to feed messages. The low 16 bits of `msg_offset` hold the partition to make it unique."""
    msg_offset = shiftleft("offset", 16) + col("partition")
    return records.select(
        msg_offset.alias("msg_offset"), col("timestamp").alias("received_at"), "value"
    )
