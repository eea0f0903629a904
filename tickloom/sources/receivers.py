"""Receivers of pushed bar messages. A receiver is called with each batch's messages in the `data` column."""

from collections.abc import Callable, Iterator
from contextlib import closing
from typing import Protocol

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit

from tickloom.schemas import LONG, STRING, build_schema
from tickloom.sources.tables import Table

Receiver = Callable[[DataFrame, int], None]

INBOX_SCHEMA = build_schema(message_id=LONG, data=STRING)


class Connection(Protocol):
    """An open connection to a client or relay, such as a WebSocket."""

    def send(self, message: str) -> object:
        """Send one message, raising an exception on failure."""

    def close(self) -> object:
        """Close the connection."""


def make_inbox_receiver(inbox: Table) -> Receiver:
    """Create a receiver that appends to an `INBOX_SCHEMA` table. Later messages for the same bar get higher IDs."""

    def append_batch(messages: DataFrame, batch_id: int) -> None:
        inbox.append(messages.withColumn("message_id", lit(batch_id).cast("long")))

    return append_batch


def make_connection_receiver(connect: Callable[[], Connection]) -> Receiver:
    """Create a receiver that sends messages from the executors, using one connection per non-empty partition.

    A failed send fails the batch, which is resent when the job resumes.
    """

    def send_partition(rows: Iterator[Row]) -> None:
        first_row = next(rows, None)
        if first_row is None:
            return
        with closing(connect()) as connection:
            connection.send(first_row.data)
            for row in rows:
                connection.send(row.data)

    return lambda messages, _batch_id: messages.foreachPartition(send_partition)
