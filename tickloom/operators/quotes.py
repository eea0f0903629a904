"""Top-of-book quotes and bid-ask spreads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, least, struct

from tickloom.functions import clock
from tickloom.functions.numbers import BASIS_POINTS, is_positive
from tickloom.operators.series import Series
from tickloom.operators.ticks import DELIVERY_ORDER


def compute_hourly_spreads(ticks: DataFrame) -> DataFrame:
    """Compute the time-weighted bid-ask spread per product and hour, in basis points.

    A quote is in effect until the next quote or the end of its hour. Crossed and empty books are excluded.
    """
    bid, ask = col("best_bid"), col("best_ask")
    quotes = ticks.filter(is_positive(bid) & is_positive(ask) & (bid <= ask)).select(
        "product_id",
        *DELIVERY_ORDER,
        (BASIS_POINTS * (ask - bid) / ((ask + bid) / 2)).alias("spread")
    )
    with_next_time = Series.by_volume(quotes, ["product_id"], DELIVERY_ORDER).rolling(
        lambda window: {"replaced_at": lead("time").over(window)}, after=1
    )
    hour_start = clock.floor_time("time", clock.HOUR)
    duration_micros = clock.micros_between(
        "time", least("replaced_at", clock.shift(hour_start, clock.HOUR))
    )
    return with_next_time.rows.groupBy(
        "product_id", hour_start.alias("hour_start")
    ).agg(
        count("*").alias("quote_count"),
        F.sum(duration_micros).alias("covered_micros"),
        (F.sum(duration_micros * col("spread")) / F.sum(duration_micros)).alias(
            "spread_bps"
        ),
    )


def get_latest_ticks(ticks: DataFrame) -> DataFrame:
    """Return each product's latest tick in event order, with all columns. The highest message offset breaks ties."""
    order_columns = ["time", "sequence", "msg_offset"]
    other_columns = [
        name for name in ticks.columns if name not in ("product_id", *order_columns)
    ]
    latest = F.max(struct(*order_columns, *other_columns)).alias("last")
    return ticks.groupBy("product_id").agg(latest).select("product_id", "last.*")
