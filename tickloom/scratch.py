"""Intermediate results, written to shared storage so that they survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tickloom.folders import OwnFolder
from tickloom.session import is_local_mode

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scoped_scratch_dirs: ContextVar[list[OwnFolder]] = ContextVar("scratch_folders")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared scratch directory."""
    scratch_dir = OwnFolder(
        spark, f"{_get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"
    )
    _scoped_scratch_dirs.get([]).append(scratch_dir)
    return scratch_dir.path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back.

    This truncates the lineage, freezes nondeterministic results, and gives Spark accurate sizes for join planning.
    """
    return materialize_and_clean_up(df.sparkSession, label, lambda: df)


def materialize_and_clean_up(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame returned by `compute`, then delete any intermediate results it created."""
    path = new_scratch_path(spark, label)
    with scope():
        df = compute()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_summary(df: DataFrame, summary_df: DataFrame, join_key: str) -> DataFrame:
    """Join `df` to a summary that has one row per join key and may be derived from a large table.

    Without size statistics, Spark overestimates the summary and starts shuffling `df` on a possibly skewed key.
    Once materialized, the summary is broadcast if small enough. Otherwise, the join splits skewed partitions.
    """
    return df.join(materialize(summary_df, "summary"), join_key)


@contextmanager
def scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in this context. Results must be consumed before then."""
    scratch_dirs: list[OwnFolder] = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    return _get_local_scratch_root()


@functools.cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="tickloom-")
