"""The root directory for a job's tables, topics and checkpoints."""

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom import scratch
from tickloom.schemas import (
    BAR_KEY,
    BAR_REVISION_SCHEMA,
    RATIO_KEY,
    RATIO_REVISION_SCHEMA,
)
from tickloom.sources.logs import BatchLog, KeyedTable
from tickloom.sources.tables import ParquetTable, Snapshot
from tickloom.sources.topics import FolderTopic


class Workspace:
    """Named outputs under one root directory, which defaults to a new path in the cluster's shared storage."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or scratch.new_scratch_path(spark, "job")

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    @property
    def checkpoint(self) -> str:
        """The checkpoint location for a streaming job."""
        return self.path("checkpoint")

    def topic(self, name: str, schema: StructType) -> FolderTopic:
        """Return a file-backed message topic."""
        return FolderTopic(self.spark, self.path(name), schema)

    def table(
        self, name: str, schema: StructType, dated_by: str | None = None
    ) -> ParquetTable:
        """Return an append-only Parquet table."""
        return ParquetTable(self.spark, self.path(name), schema, dated_by)

    def log(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        dated_by: str | None = None,
    ) -> BatchLog:
        """Return a log of the rows written by each batch."""
        return BatchLog(self.table(name, schema, dated_by), keys)

    def keyed(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        dated_by: str | None = None,
    ) -> KeyedTable:
        """Return a table that supports upserts on `keys`."""
        return KeyedTable(self.table(name, schema, dated_by), keys)

    def snapshot(self, name: str, schema: StructType, **storage_options) -> Snapshot:
        """Return a snapshot table that is fully replaced on each write."""
        return Snapshot(self.spark, self.path(name), schema, **storage_options)

    def save(self, name: str, df: DataFrame, **storage_options) -> DataFrame:
        """Replace the named snapshot table with `df` and read it back."""
        table = self.snapshot(name, df.schema, **storage_options)
        table.replace(df)
        return table.read()

    def bar_tables(self, products: Sequence[str]) -> dict[str, KeyedTable]:
        """Return a bar revision table for each product."""
        return {
            product: self.keyed(
                f"bars-{quote(product, safe='')}",
                BAR_REVISION_SCHEMA,
                BAR_KEY,
                dated_by="start_time",
            )
            for product in products
        }

    def ratio_table(self) -> KeyedTable:
        """Return the ratio revision table."""
        return self.keyed("ratios", RATIO_REVISION_SCHEMA, RATIO_KEY, dated_by="time")
