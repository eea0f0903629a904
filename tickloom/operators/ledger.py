"""Build a trade ledger with a configurable numeric type and aggregate it by day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_sum
from pyspark.sql.types import DecimalType, FractionalType

from tickloom.functions.clock import utc_date
from tickloom.functions.columns import with_pushdown_barrier
from tickloom.functions.numbers import exact_product, is_finite, is_positive
from tickloom.operators.messages import CORE_FIELDS, decode_ticks
from tickloom.operators.ticks import deduplicate_ticks, filter_positive_ticks

LEDGER_DECIMAL_TYPE = DecimalType(38, 12)


def build_trade_ledger(
    messages: DataFrame, price_type: FractionalType = LEDGER_DECIMAL_TYPE
) -> DataFrame:
    """Return the first delivery of each tick with a positive price and size, adding `amount` (price * size).

    Ticks whose price, size or amount does not fit `price_type` are dropped.
    """
    price, size = col("price"), col("last_size")
    amount = (
        exact_product(price, size, price_type)
        if isinstance(price_type, DecimalType)
        else price * size
    )
    ticks = filter_positive_ticks(
        decode_ticks(messages, (*CORE_FIELDS, "last_size"), price_type)
    ).filter(is_positive(size))
    trades = ticks.select(
        "msg_offset",
        "product_id",
        "sequence",
        "time",
        price,
        size,
        with_pushdown_barrier(amount).alias("amount"),
    )
    return deduplicate_ticks(
        trades.filter(is_finite("amount")), "msg_offset"
    ).withColumn("trade_date", utc_date("time"))


def aggregate_daily_trades(ledger: DataFrame) -> DataFrame:
    """Compute trade count, low, high, volume and turnover per product and UTC day. Sums are null on overflow."""
    return ledger.groupBy("product_id", "trade_date").agg(
        count("*").alias("trades"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
        try_sum("last_size").alias("volume"),
        try_sum("amount").alias("turnover"),
    )
