"""Tick validation, deduplication and ordering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, min_by, when

from tickloom.functions.numbers import is_finite, is_positive

TICKER = "ticker"

# Event order. Price is the final tie-breaker so that first and last never depend on delivery order.
EVENT_ORDER = ("time", "sequence", "price")
# Event order for computations that treat each delivery as a separate record.
DELIVERY_ORDER = ("time", "sequence", "arrival_id")


def is_valid_tick() -> Column:
    """Return whether the row is a price tick with a product, a time and a finite price. Treat null as false."""
    return _is_ticker() & col("time").isNotNull() & is_finite("price")


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks that can be aggregated into bars, including those with zero or negative prices."""
    return ticks.filter(is_valid_tick())


def filter_positive_ticks(ticks: DataFrame) -> DataFrame:
    """Keep valid ticks with a positive price, as required for ratios and logarithms."""
    return filter_valid_ticks(ticks).filter(col("price") > 0)


def filter_ticks_with_trade_id(ticks: DataFrame) -> DataFrame:
    """Keep price ticks that have a product ID and a trade ID, regardless of price and time."""
    return ticks.filter(_is_ticker() & col("trade_id").isNotNull())


def trade_size() -> Column:
    """Return the tick's trade size, or zero if it is missing or invalid."""
    return when(is_positive("last_size"), col("last_size")).otherwise(0.0)


def deduplicate_ticks(
    ticks: DataFrame, arrival_column: str = "arrival_id"
) -> DataFrame:
    """Deduplicate ticks by product and sequence, keeping the first arrival. All ticks with a null sequence are kept.

    Duplicates collapse before the shuffle, and null sequences are distributed by `arrival_column` to avoid skew.
    """
    keys = ("product_id", "sequence")
    null_sequence_key = when(col("sequence").isNull(), col(arrival_column)).alias(
        "_unsequenced"
    )
    first_values = [
        min_by(name, arrival_column).alias(name)
        for name in ticks.columns
        if name not in keys
    ]
    return (
        ticks.groupBy(*keys, null_sequence_key)
        .agg(*first_values)
        .select(*ticks.columns)
    )


def filter_by_products(df: DataFrame, products: DataFrame) -> DataFrame:
    """Keep rows whose product appears in `products`. The semi join prevents repeated products from duplicating rows."""
    return df.join(products.select("product_id"), "product_id", "left_semi")


def _is_ticker() -> Column:
    return (col("type") == TICKER) & col("product_id").isNotNull()
