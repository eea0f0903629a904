"""Readers for the input tables in a data directory. Each table is a file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.bars import get_current_bars
from tickloom.operators.ratios import BARS_PER_MEAN, get_current_ratios
from tickloom.operators.revisions import get_latest_n_current_rows
from tickloom.schemas import INPUT_SCHEMAS
from tickloom.session import is_local_mode

# Target partition count for messages before decoding. 0 disables repartitioning.
REPARTITION_TASKS_SETTING = "spark.tickloom.spreadTasks"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table with its declared schema.

    Set `spread` before work that costs far more per row than a shuffle, such as JSON parsing or serialization.
    This repartitions the rows into `spark.tickloom.spreadTasks` partitions. The default is one per core in local
    mode, and no repartitioning on a cluster, where tables already have enough files for parallelism.
    """
    df = spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return _repartition_if_configured(df) if spread else df


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a message table, repartitioned if configured: existing files as one backlog, then any new files."""
    # The file stream source rejects a single-file path, but accepts a glob that matches one.
    return _repartition_if_configured(
        spark.readStream.schema(INPUT_SCHEMAS[name]).parquet(
            f"{data_dir}/{{{name}.parquet}}"
        )
    )


def read_latest_bars(
    spark: SparkSession, data_dir: str, num_bars: int = BARS_PER_MEAN
) -> DataFrame:
    """Read the current revision of each product's latest `num_bars` bars from `bar_log`."""
    return get_latest_n_current_rows(
        read_table(spark, data_dir, "bar_log"), "start_time", num_bars
    )


def read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current revision of every bar from `bar_log`."""
    return get_current_bars(read_table(spark, data_dir, "bar_log"))


def read_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current ratio for every pair and timestamp from `ratio_log`."""
    return get_current_ratios(read_table(spark, data_dir, "ratio_log"))


def _repartition_if_configured(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    default_partitions = (
        spark.sparkContext.defaultParallelism if is_local_mode(spark) else 0
    )
    num_partitions = int(
        spark.conf.get(REPARTITION_TASKS_SETTING, str(default_partitions))
    )
    return df.repartition(num_partitions) if num_partitions else df
