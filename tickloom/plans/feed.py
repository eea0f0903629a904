"""Jobs that move ticks between the socket, the topic and the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, url_encode
from pyspark.sql.types import FractionalType

from tickloom.functions import wire
from tickloom.functions.clock import utc_date
from tickloom.maintenance import ARCHIVED_TICK, archive_new_ticks
from tickloom.operators import ledger, messages
from tickloom.operators.ticks import filter_by_products, filter_valid_ticks
from tickloom.schemas import INPUT_SCHEMAS, TICK_SCHEMA
from tickloom.sources.inputs import read_table, stream_table
from tickloom.sources.workspace import Workspace
from tickloom.streaming.bridge import BRIDGED_MESSAGE, publish_json_frames
from tickloom.streaming.runtime import Run


def feed_bridge_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the socket's JSON frames to a topic and return each message with its decoded payload."""
    workspace = Workspace(spark, out_dir)
    topic = workspace.topic("topic", BRIDGED_MESSAGE)
    publish_json_frames(
        stream_table(spark, data_dir, "socket_frames"), topic, Run(workspace.checkpoint)
    ).awaitTermination()
    return topic.read().withColumn("payload", wire.decode_message(col("value")))


def tick_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse topic messages into typed columns, with null for fields that cannot be parsed."""
    return messages.decode_ticks(_read_topic_messages(spark, data_dir)).select(
        "msg_offset", *TICK_SCHEMA.names
    )


def tick_decode_stripped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which messages can be parsed by a legacy consumer that only strips backslashes and outer quotes."""
    return messages.decode_stripped(_read_topic_messages(spark, data_dir))


def tick_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the topic into typed ticks and rejected messages, and return the reason for each rejection.

    A single write produces both tables as the partitions `verdict=loaded` and `verdict=rejected`. The topic is
    decoded once, and a failure cannot leave a message in both tables or in neither.
    """
    classified_messages = messages.classify_messages(
        _read_topic_messages(spark, data_dir)
    )
    stored_messages = Workspace(spark, out_dir).save(
        "messages", classified_messages, partition_by=["verdict"]
    )
    return stored_messages.filter(col("verdict") == "rejected").select(
        "msg_offset", "reason"
    )


def subscribed_ticks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the valid ticks of subscribed products, partitioned by product so each can be read independently."""
    ticks = filter_valid_ticks(read_table(spark, data_dir, "ticks"))
    filtered_ticks = filter_by_products(
        ticks, read_table(spark, data_dir, "subscriptions")
    )
    routed_ticks = filtered_ticks.withColumn("route", url_encode("product_id"))
    stored_ticks = Workspace(spark, out_dir).save(
        "ticks", routed_ticks, partition_by=["route"]
    )
    return stored_ticks.select("arrival_id", "product_id", "sequence", "time", "price")


def tick_replay_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the archive's valid ticks as topic messages so the streaming jobs can replay historical data.

    The topic is the `feed_messages` table in the output directory, which those jobs can use as their `data_dir`.
    It is append-only, so rerunning with the same output directory publishes every tick again.
    """
    topic = Workspace(spark, out_dir).topic(
        "feed_messages.parquet", INPUT_SCHEMAS["feed_messages"]
    )
    ticks = filter_valid_ticks(read_table(spark, data_dir, "ticks", spread=True))
    topic.publish(
        messages.encode_ticks(ticks).withColumnRenamed("arrival_id", "msg_offset")
    )
    columns = ("product_id", "sequence", "time", "price", "side", "last_size")
    return messages.decode_ticks(topic.read(), columns).select(
        col("msg_offset").alias("arrival_id"), "value", *columns
    )


def exact_trade_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    price_type: FractionalType = ledger.LEDGER_DECIMAL_TYPE,
) -> DataFrame:
    """Write the topic's deduplicated trades to an exact decimal ledger, then aggregate it by product and day."""
    trades = ledger.build_trade_ledger(
        _read_topic_messages(spark, data_dir), price_type
    )
    return ledger.aggregate_daily_trades(
        Workspace(spark, out_dir).save("ledger", trades)
    )


def tick_archive_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge recorded and topic ticks into a deduplicated, date-partitioned archive. Recorded ticks take precedence."""
    archive = Workspace(spark, out_dir).table("archive", ARCHIVED_TICK, dated_by="time")
    topic_ticks = messages.decode_ticks(_read_topic_messages(spark, data_dir))
    archive_new_ticks(
        archive,
        filter_valid_ticks(read_table(spark, data_dir, "ticks")),
        "arrival_id",
        origin="archive",
    )
    archive_new_ticks(
        archive, filter_valid_ticks(topic_ticks), "msg_offset", origin="topic"
    )
    tick_date = utc_date("time").alias("tick_date")
    return archive.read().select(
        "product_id", "sequence", "time", "price", tick_date, "origin"
    )


def _read_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_messages", spread=True)
