"""Parquet output tables: an append-only table and a versioned, full-refresh snapshot.

Neither overwrites existing files, so a job that fails midway leaves all previously written data readable.
"""

import bisect
import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tickloom import folders
from tickloom.functions.clock import utc_date
from tickloom.schemas import DATE, build_schema


class Table(Protocol):
    """An append-only table, implemented by `ParquetTable` and `DatabaseTable`."""

    def append(self, df: DataFrame) -> None:
        """Append the rows, creating the table if it does not exist."""

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if the table does not exist."""

    def read_recent(
        self, num_timestamps: int, since_day: int | None = None
    ) -> DataFrame:
        """Read a table with a `dated_by` column from `since_day` (a `utc_epoch_day`) onward, plus a lookback.

        The lookback covers at least the latest `num_timestamps` timestamps before that day, or in the whole table
        if no day is given. The cost does not grow with the table's history.
        """


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(*[lit(None).cast(f.dataType).alias(f.name) for f in schema])
        .limit(0)
    )


@dataclass(frozen=True)
class ParquetTable:
    """A directory of Parquet files, partitioned by the UTC date of the `dated_by` column if one is set."""

    spark: SparkSession
    path: str
    schema: StructType
    dated_by: str | None = None

    def append(self, df: DataFrame) -> None:
        df = df.select(*self.schema.names)
        if self.dated_by is None:
            df.write.mode("append").parquet(self.path)
            return
        df = df.withColumn("day", utc_date(self.dated_by))
        # Rebalance by day to avoid writing a small file per task and day. Only adaptive query execution (AQE)
        # splits a skewed day back up, and it is disabled for stateful streams.
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
            df = df.hint("rebalance", "day")
        df.write.mode("append").partitionBy("day").parquet(self.path)

    def read(self, days: Collection[int] | None = None) -> DataFrame:
        """Read all rows, or only the given `days` of a date-partitioned table."""
        if days is not None:
            paths = [path for day, path in self._day_folders().items() if day in days]
        else:
            paths = [self.path] if folders.exists(self.spark, self.path) else []
        if not paths:
            return create_empty_df(self.spark, self.schema)
        read_schema = (
            self.schema
            if self.dated_by is None
            else build_schema(self.schema, day=DATE)
        )
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def read_recent(
        self, num_timestamps: int, since_day: int | None = None
    ) -> DataFrame:
        days = self.days()
        num_earlier_days = (
            len(days) if since_day is None else bisect.bisect_left(days, since_day)
        )
        # Every day partition contains at least one timestamp, so N partitions cover at least N timestamps.
        return self.read(days[max(0, num_earlier_days - num_timestamps) :])

    def days(self) -> list[int]:
        """Return the table's partition dates as UTC days since 1970-01-01, in ascending order."""
        return sorted(self._day_folders())

    def _day_folders(self) -> dict[int, str]:
        names = [
            name
            for name in folders.list_dir(self.spark, self.path)
            if name.startswith("day=")
        ]
        return {
            int(
                np.datetime64(name.removeprefix("day=")).astype(int)
            ): f"{self.path}/{name}"
            for name in names
        }


class Snapshot:
    """A versioned table that is fully replaced on each write, possibly with rows derived from its current version.

    Each write goes to a new numbered directory, and readers use the latest one with a `_SUCCESS` marker.
    Old versions are deleted only if this instance wrote them, and the most recent few are retained for
    in-flight reads.
    """

    VERSIONS_KEPT = 3

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self.file_format = file_format
        self._written: list[folders.OwnFolder] = []

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents by writing `df` as a new version."""
        version_dir = folders.OwnFolder(
            self.spark, self._folder(max(self._versions(), default=0) + 1)
        )
        writer = df.select(*self.schema.names).write.format(self.file_format)
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            version_dir.path
        )
        self._written.append(version_dir)
        if len(self._written) > self.VERSIONS_KEPT:
            self._written.pop(0).remove()

    def current_folder(self) -> str | None:
        """Return the path of the latest committed version, or None if there is none."""
        newest_first = map(self._folder, sorted(self._versions(), reverse=True))
        return next(
            (
                path
                for path in newest_first
                if folders.exists(self.spark, f"{path}/_SUCCESS")
            ),
            None,
        )

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        folder = self.current_folder()
        if folder is None:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).format(self.file_format).load(folder)

    def _versions(self) -> list[int]:
        names = folders.list_dir(self.spark, self.path)
        return [int(name[1:]) for name in names if re.fullmatch(r"v\d{10}", name)]

    def _folder(self, version: int) -> str:
        return f"{self.path}/v{version:010d}"
