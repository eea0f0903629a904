"""Serialization and parsing of topic and bar messages.

A topic message is a tick's JSON, double-encoded as a JSON string, in UTF-8. A bar message is a
JSON object of a bar's seven fields, with timestamps as UTC strings.
"""

import functools
import operator
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    replace,
    struct,
    to_json,
    try_validate_utf8,
)
from pyspark.sql.types import FractionalType

from tickloom.functions import json_text
from tickloom.functions.clock import (
    format_iso_time,
    parse_iso_time,
    parse_utc_text,
    format_utc_time,
)
from tickloom.functions.columns import as_column, bind_once
from tickloom.functions.numbers import finite_or_null, parse_long, parse_number
from tickloom.schemas import (
    BAR_SCHEMA,
    DOUBLE,
    LONG,
    OHLC_COLUMNS,
    STRING,
    TICK_SCHEMA,
    TIME,
)

_TICK_FIELD_PARSERS = {STRING: as_column, LONG: parse_long, TIME: parse_iso_time}
_BAR_FIELD_PARSERS = {
    STRING: as_column,
    DOUBLE: functools.partial(parse_number, kind=DOUBLE),
    TIME: parse_utc_text,
}


def encode_message(payload: Column) -> Column:
    """Encode a JSON payload as a topic message."""
    return json_text.quote(payload).cast("binary")


def decode_utf8(value: Column) -> Column:
    """Decode message bytes to a string, returning null for invalid UTF-8."""
    return try_validate_utf8(value.cast("string"))


def decode_message(value: Column) -> Column:
    """Extract the JSON payload from a single- or double-encoded topic message."""
    return bind_once(decode_utf8(value), json_text.unquote)


def may_contain_any(value: Column, names: Sequence[str]) -> Column:
    """Return false only if the message cannot contain any of the names. This prefilter is much cheaper than parsing.

    A name without special characters can appear in JSON only literally or with \\u escapes.
    """
    if not all(re.fullmatch(r"[A-Za-z0-9_.-]+", name) for name in names):
        return lit(True)
    text = value.cast("string")
    return functools.reduce(
        operator.or_, [text.contains(substring) for substring in (*names, "\\u")]
    )


def strip_wrapping(text: Column) -> Column:
    """Strip backslashes and outer quotes, as legacy consumers do. This corrupts escape sequences."""
    return regexp_replace(replace(text, lit("\\")), r'\A"|"\z', "")


def parse_tick(
    text: Column, fields: Sequence[str], price_type: FractionalType = DOUBLE
) -> Column:
    """Parse the named tick fields into a struct, or return null if the input is not a JSON object.

    Missing or invalid fields are null. Prices and sizes are parsed directly as `price_type`: float, double or decimal.
    """
    parsers = _TICK_FIELD_PARSERS | {
        DOUBLE: functools.partial(parse_number, kind=price_type)
    }
    lossless_json = text if price_type == DOUBLE else json_text.quote_numbers(text)
    return json_text.parse_object(
        lossless_json, {name: parsers[TICK_SCHEMA[name].dataType] for name in fields}
    )


def parse_bar(text: Column) -> Column:
    """Parse a bar into a struct, with null for missing or invalid fields. Return null if it is not a JSON object."""
    return json_text.parse_object(
        text, {field.name: _BAR_FIELD_PARSERS[field.dataType] for field in BAR_SCHEMA}
    )


def serialize_tick() -> Column:
    """Serialize the current row's tick as JSON. Non-finite values are written as strings."""
    fields = {name: col(name) for name in TICK_SCHEMA.names} | {
        "time": format_iso_time("time")
    }
    return to_json(struct(*[value.alias(name) for name, value in fields.items()]))


def serialize_bar() -> Column:
    """Serialize the current row as a bar message. Non-finite prices become null, as JSON cannot represent them."""
    fields = struct(
        "product_id",
        format_utc_time("start_time").alias("start_time"),
        format_utc_time("end_time").alias("end_time"),
        *[finite_or_null(price).alias(price) for price in OHLC_COLUMNS],
    )
    return to_json(fields, {"ignoreNullFields": "false"})
