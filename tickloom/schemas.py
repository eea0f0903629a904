"""Schemas of the records that the library reads and writes. Schemas are never inferred from data."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIME = TimestampType()


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `fields`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The fields of the exchange's ticker message, in wire order.
TICK_SCHEMA = build_schema(
    type=STRING,
    sequence=LONG,
    product_id=STRING,
    price=DOUBLE,
    open_24h=DOUBLE,
    volume_24h=DOUBLE,
    low_24h=DOUBLE,
    high_24h=DOUBLE,
    volume_30d=DOUBLE,
    best_bid=DOUBLE,
    best_bid_size=DOUBLE,
    best_ask=DOUBLE,
    best_ask_size=DOUBLE,
    side=STRING,
    time=TIME,
    trade_id=LONG,
    last_size=DOUBLE,
)

OHLC_COLUMNS = ("open", "low", "high", "close")
BAR_SCHEMA = build_schema(
    product_id=STRING,
    start_time=TIME,
    end_time=TIME,
    **dict.fromkeys(OHLC_COLUMNS, DOUBLE)
)
BAR_KEY = ("product_id", "start_time")

# Ratios store the pair label in `product_id`, so charts can treat a pair like any other product.
RATIO_SCHEMA = build_schema(product_id=STRING, time=TIME, ratio=DOUBLE)
RATIO_KEY = ("product_id", "time")

BAR_REVISION_SCHEMA = build_schema(BAR_SCHEMA, batch_id=LONG)
RATIO_REVISION_SCHEMA = build_schema(RATIO_SCHEMA, batch_id=LONG)

INPUT_SCHEMAS = {
    "ticks": build_schema(build_schema(arrival_id=LONG, received_at=TIME), TICK_SCHEMA),
    "feed_messages": build_schema(msg_offset=LONG, received_at=TIME, value=BINARY),
    "socket_frames": build_schema(frame_id=LONG, received_at=TIME, frame=STRING),
    "bar_log": BAR_REVISION_SCHEMA,
    "bar_messages": build_schema(message_id=LONG, received_at=TIME, data=STRING),
    "ratio_log": RATIO_REVISION_SCHEMA,
    "news_responses": build_schema(
        response_id=LONG, fetched_at=TIME, source_id=STRING, body=STRING
    ),
    "products": build_schema(
        product_id=STRING, base_currency=STRING, quote_currency=STRING
    ),
    "product_pairs": build_schema(pair_id=STRING, numerator=STRING, denominator=STRING),
    "subscriptions": build_schema(product_id=STRING, channel=STRING),
}
