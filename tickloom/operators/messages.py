"""Encode, decode and validate messages in batch or streaming queries. Malformed messages never fail the query."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, when
from pyspark.sql.types import FractionalType

from tickloom.functions import json_text, wire
from tickloom.functions.columns import with_pushdown_barrier
from tickloom.functions.numbers import finite_or_null
from tickloom.operators.ticks import TICKER, filter_valid_ticks
from tickloom.schemas import BAR_KEY, DOUBLE, TICK_SCHEMA

# Fields needed to validate ticks and sort them in event order.
CORE_FIELDS = ("type", "sequence", "product_id", "price", "time")


def encode_frames(frames: DataFrame) -> DataFrame:
    """Encode socket frames containing any well-formed JSON as topic messages, and drop the rest."""
    frame = col("frame")
    return (
        frames.filter(json_text.is_well_formed(frame))
        .withColumn("value", wire.encode_message(frame))
        .drop("frame")
    )


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Replace the tick columns with a losslessly encoded topic message in `value`."""
    return ticks.withColumn("value", wire.encode_message(wire.serialize_tick())).drop(
        *TICK_SCHEMA.names
    )


def decode_ticks(
    messages: DataFrame,
    fields: Sequence[str] = tuple(TICK_SCHEMA.names),
    price_type: FractionalType = DOUBLE,
) -> DataFrame:
    """Add the parsed tick `fields` and an `is_object` flag to each message. Missing or malformed fields are null."""
    tick = wire.parse_tick(wire.decode_message(col("value")), fields, price_type)
    parsed = messages.withColumn("_tick", with_pushdown_barrier(tick))
    return parsed.select(
        *messages.columns, "_tick.*", col("_tick").isNotNull().alias("is_object")
    )


def decode_valid_ticks(messages: DataFrame, *extra_fields: str) -> DataFrame:
    """Decode messages and keep the valid ticks, parsing only `CORE_FIELDS` and `extra_fields`."""
    return filter_valid_ticks(
        decode_ticks(messages, (*CORE_FIELDS, *extra_fields))
    ).drop("value", "is_object", "type")


def decode_ticks_of(messages: DataFrame, product_ids: Sequence[str]) -> DataFrame:
    """Decode valid ticks for a small set of products, prefiltering to avoid parsing messages that cannot match."""
    candidates = messages.filter(wire.may_contain_any(col("value"), product_ids))
    return decode_valid_ticks(candidates).filter(
        col("product_id").isin(list(product_ids))
    )


def decode_stripped(messages: DataFrame) -> DataFrame:
    """Simulate a consumer that strips backslashes and outer quotes before parsing. Skips non-UTF-8 messages."""
    decoded = messages.select(
        "msg_offset", wire.decode_utf8(col("value")).alias("text")
    ).dropna(subset="text")
    return (
        decoded.select("msg_offset", wire.strip_wrapping(col("text")).alias("stripped"))
        .withColumn(
            "tick",
            with_pushdown_barrier(
                wire.parse_tick(col("stripped"), ["product_id", "side", "price"])
            ),
        )
        .select(
            "msg_offset",
            "stripped",
            col("tick").isNotNull().alias("readable"),
            "tick.*",
        )
    )


def classify_messages(messages: DataFrame) -> DataFrame:
    """Set each message's `verdict` to 'loaded' (with typed fields) or 'rejected' (with raw value and reason)."""
    is_valid = col("reason").isNull()
    return (
        decode_ticks(messages)
        .withColumn("reason", _rejection_reason())
        .withColumns(
            {name: when(is_valid, col(name)) for name in TICK_SCHEMA.names}
            | {
                "value": when(~is_valid, col("value")),
                "verdict": when(is_valid, "loaded").otherwise("rejected"),
            }
        )
        .drop("is_object")
    )


def encode_bars(bars: DataFrame) -> DataFrame:
    """Serialize each bar as a dashboard message in the `data` column."""
    return bars.select(wire.serialize_bar().alias("data"))


def decode_bars(messages: DataFrame) -> DataFrame:
    """Replace `data` with the parsed bar columns, dropping messages without a product ID or start time."""
    parsed = messages.withColumn(
        "_bar", with_pushdown_barrier(wire.parse_bar(col("data")))
    )
    return parsed.select(*messages.drop("data").columns, "_bar.*").dropna(
        subset=BAR_KEY
    )


def _rejection_reason() -> Column:
    return (
        when(coalesce(length("value"), lit(0)) == 0, "empty")
        .when(~col("is_object"), "not_object")
        .when(~col("type").eqNullSafe(TICKER), "not_ticker")
        .when(col("product_id").isNull(), "no_product")
        .when(col("time").isNull(), "bad_time")
        .when(finite_or_null("price").isNull(), "bad_price")
    )
