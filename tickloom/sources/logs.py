"""Tables that tag rows with a batch ID and deduplicate on read, making batch writes idempotent for readers.

A streaming job replays its last batch after a failure, and a task may be retried after its rows were written.
Batch IDs restart with a new checkpoint, so each of these tables is tied to one checkpoint.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tickloom import folders
from tickloom.operators.revisions import deduplicate_revisions, get_latest_revisions
from tickloom.sources.tables import Table


@dataclass(frozen=True)
class BatchLog:
    """An append-only log of each batch's output. Rows are unique by `keys` within a batch."""

    table: Table
    keys: Sequence[str]

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append one batch."""
        self.table.append(with_batch_id(df, batch_id))

    def read(self, since_day: int | None = None) -> DataFrame:
        """Read the deduplicated rows of all batches, optionally from `since_day` (a `utc_epoch_day`) onward."""
        df = (
            self.table.read()
            if since_day is None
            else self.table.read_recent(0, since_day)
        )
        return deduplicate_revisions(df, self.keys)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per value of `keys`.

    An upsert appends new revisions, so its cost scales with the number of changed rows rather than the table size.
    """

    table: Table
    keys: Sequence[str]

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert rows by key under the given batch ID."""
        self.table.append(with_batch_id(df, batch_id))

    def next_batch(self) -> int:
        """Return the next batch ID. This scans the table; frequent writers should use a `BatchCounter`."""
        max_batch_id = self.table.read().agg(F.max("batch_id")).first()[0]
        return 0 if max_batch_id is None else max_batch_id + 1

    def read(self) -> DataFrame:
        """Read the latest revision of every key."""
        return self._current(self.table.read())

    def read_recent(
        self, num_timestamps: int, since_day: int | None = None
    ) -> DataFrame:
        """Read the latest revision of each key among the rows returned by `Table.read_recent`."""
        return self._current(self.table.read_recent(num_timestamps, since_day))

    def _current(self, revisions: DataFrame) -> DataFrame:
        return get_latest_revisions(revisions, self.keys).drop("batch_id")


@dataclass(frozen=True)
class BatchCounter:
    """Assigns batch IDs to a table's non-streaming writes, persisting the last ID in a small file."""

    spark: SparkSession
    path: str
    table: KeyedTable

    def advance(self) -> int:
        """Allocate the next batch ID. The table is scanned only if the file is missing or partially written."""
        saved_id = folders.read_text(self.spark, self.path)
        batch_id = (
            int(saved_id) + 1 if saved_id.endswith("\n") else self.table.next_batch()
        )
        folders.write_text(self.spark, self.path, f"{batch_id}\n")
        return batch_id


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add a `batch_id` column identifying the batch that writes the rows."""
    return df.withColumn("batch_id", lit(batch_id).cast("long"))
