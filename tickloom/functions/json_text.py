"""Strict JSON parsing: the entire input must be exactly one well-formed value.

Spark's parsers stop after the first value, so they accept trailing garbage, and they return partial results for
truncated input. This module parses the input as the only element of an array, in an envelope that ends with a
sentinel key. Truncation or garbage corrupts the envelope, adds an element or stops the parser before the sentinel.
"""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    from_json,
    get,
    lit,
    ltrim,
    regexp_replace,
    replace,
    size,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from tickloom.functions.columns import bind_once
from tickloom.schemas import INT, STRING, build_schema

# Generated randomly per process so that a message cannot spoof the sentinel.
_SENTINEL = uuid.uuid4().hex
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
_QUOTE_PLACEHOLDER = f"quote{_SENTINEL}"

_BEFORE_NUMBER_PATTERN = r'(?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+'
_UNQUOTED_NUMBER_PATTERN = (
    r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,}\]])"
)


def parse_value(text: Column, kind: DataType) -> Column:
    """Parse a single JSON value of the given type, returning null if invalid."""
    return get(_parse_envelope(text, kind)["items"], 0)


def parse_object(
    text: Column, parsers: Mapping[str, Callable[[Column], Column]]
) -> Column:
    """Parse the named top-level fields into a struct, or return null if the input is not a JSON object.

    Each field is passed to its parser as a string, so numbers may be quoted or unquoted, and an invalid
    field does not affect the others.
    """

    def parse_fields(raw_fields: Column) -> Column:
        fields = [parser(raw_fields[key]).alias(key) for key, parser in parsers.items()]
        return when(raw_fields.isNotNull(), struct(*fields))

    return bind_once(
        parse_value(text, build_schema(**dict.fromkeys(parsers, STRING))), parse_fields
    )


def parse_objects(
    text: Column, field_name: str, kind: StructType, limit: int | None = None
) -> Column:
    """Parse up to `limit` elements of the array in `field_name`, or return null if there is no such array.

    Elements are parsed independently: a non-object keeps its position, with null fields, and does not affect the rest.
    Escaped quotes are masked during the outer parse. Otherwise a string containing JSON would be parsed as an object.
    """
    masked = replace(text, lit(r"\\"), lit(r"\u005c"))
    for escaped_quote in (r"\"", r"\u0022"):
        masked = replace(masked, lit(escaped_quote), lit(_QUOTE_PLACEHOLDER))
    elements = parse_value(masked, build_schema(**{field_name: ArrayType(STRING)}))[
        field_name
    ]

    def parse_element(element: Column) -> Column:
        return from_json(
            replace(element, lit(_QUOTE_PLACEHOLDER), lit(r"\"")),
            kind,
            {"allowSingleQuotes": "false"},
        )

    return transform(
        elements if limit is None else F.slice(elements, 1, limit), parse_element
    )


def quote_numbers(text: Column) -> Column:
    """Quote JSON numbers to preserve precision. Spark converts them through a double even when read as strings."""
    return regexp_replace(
        text, rf"\G({_BEFORE_NUMBER_PATTERN})({_UNQUOTED_NUMBER_PATTERN})", '$1"$2"'
    )


def is_well_formed(text: Column) -> Column:
    """Return whether the input is exactly one JSON value of any type. Never returns null."""
    return _parse_envelope(text, STRING).isNotNull()


def quote(text: Column) -> Column:
    """Encode the text as a JSON string."""
    return btrim(to_json(array(text)), lit("[]"))


def unquote(text: Column) -> Column:
    """Decode a JSON string, returning null if malformed. Other input is returned unchanged."""
    is_string = ltrim(text, lit(" \t\r\n")).startswith('"')
    return when(is_string, parse_value(text, STRING)).otherwise(text)


def _parse_envelope(text: Column, kind: DataType) -> Column:
    envelope_json = concat(lit('{"items":['), text, lit(f'],"{_SENTINEL}":1}}'))
    schema = build_schema(items=ArrayType(kind), damaged=STRING, **{_SENTINEL: INT})

    def validate_envelope(envelope: Column) -> Column:
        is_valid = (
            envelope[_SENTINEL].isNotNull()
            & envelope["damaged"].isNull()
            & (size(envelope["items"]) == 1)
        )
        return when(is_valid, envelope)

    return bind_once(
        from_json(envelope_json, schema, _STRICT_JSON_OPTIONS), validate_envelope
    )
