"""Spark session configuration tuned for these jobs. The settings do not affect results."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

COMMON_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default, INT96, has no statistics, which prevents timestamp filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Every streaming query clones the session; with isolation, each clone recompiles its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

CLUSTER_SETTINGS = {
    # Keep streaming state off-heap and upload only each batch's state changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local session with `local_cores` threads, or use the spark-submit master if it is None."""
    deployment_settings = (
        CLUSTER_SETTINGS if local_cores is None else _local_settings(local_cores)
    )
    merged_settings = {**COMMON_SETTINGS, **deployment_settings, **(settings or {})}
    return (
        SparkSession.builder.appName("tickloom")
        .config(map=merged_settings)
        .getOrCreate()
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, running all tasks in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.conf.get("spark.master")) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE cannot coalesce. The default of 200 is too high locally."""
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None and is_local_mode(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def _local_settings(cores: int) -> dict[str, str]:
    return {
        "spark.master": f"local[{cores}]",
        SHUFFLE_PARTITIONS: str(cores),
        "spark.ui.showConsoleProgress": "false",
    }
