"""Deduplication and latest-record queries for append-only stores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, dense_rank, desc, max_by, row_number


def get_latest_revisions(
    log: DataFrame,
    keys: Sequence[str],
    version_column: str = "batch_id",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Return the full row with the highest version per key, preserving nulls, plus any `extra` aggregates.

    Rows with the same key and version must be exact duplicates. Using an aggregate lets Spark collapse
    heavily revised or duplicated rows before the shuffle.
    """
    latest_values = [
        max_by(name, version_column).alias(name)
        for name in log.columns
        if name not in keys
    ]
    return log.groupBy(*keys).agg(*latest_values, *extra)


def deduplicate_revisions(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop duplicate rows left by batches that were written twice."""
    return log.dropDuplicates([*keys, "batch_id"])


def get_latest_n_per_product(df: DataFrame, time_column: str, n: int) -> DataFrame:
    """Return the latest `n` rows per product, ranked by `recency` with 1 as the latest.

    Spark applies the limit in each task before the shuffle, so a product's full history is never shuffled.
    """
    newest_first = Window.partitionBy("product_id").orderBy(desc(time_column))
    return df.withColumn("recency", row_number().over(newest_first)).filter(
        col("recency") <= n
    )


def get_latest_n_current_rows(log: DataFrame, time_column: str, n: int) -> DataFrame:
    """Return the current revision of each product's latest `n` rows. Older rows are dropped before the shuffle."""
    recency_rank = dense_rank().over(
        Window.partitionBy("product_id").orderBy(desc(time_column))
    )
    latest_rows = (
        log.withColumn("_age", recency_rank).filter(col("_age") <= n).drop("_age")
    )
    return get_latest_revisions(latest_rows, ["product_id", time_column]).drop(
        "batch_id"
    )
