"""UTC timestamp arithmetic that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    timestamp_micros,
    translate,
    unix_micros,
    when,
)

from tickloom.functions.columns import ColumnOrName, as_column
from tickloom.functions.numbers import floor_div

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# A UTC offset can push a timestamp outside years 0000-9999, where the year is written with a sign.
_YEAR = r"(?:-?\d{4}|\+\d{5})"
_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_PLAIN_TIME_PATTERN = rf"\A{_YEAR}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_COMMON_ISO_TIME_PATTERN = (
    rf"\A{_YEAR}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?{_OFFSET}\z"
)
_GENERAL_ISO_TIME_PATTERN = rf"\A({_YEAR})-?(\d\d)-?(\d\d)[T ](\d\d):?(\d\d)(?::?(\d\d(?:[.,]\d+)?))?({_OFFSET})?\z"

Duration = timedelta | Column


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def minutes(count: ColumnOrName) -> Column:
    """Convert a column of minutes to a per-row duration in microseconds, for `floor_time` and `shift`."""
    return as_column(count).cast("long") * micros(MINUTE)


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{micros(duration)} microseconds"


def floor_time(time: ColumnOrName, duration: Duration) -> Column:
    """Round `time` down to the start of its epoch-aligned interval."""
    epoch_micros = unix_micros(time)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros, _to_micros_column(duration))
    )


def shift(time: ColumnOrName, duration: Duration) -> Column:
    """Add an elapsed duration to `time`, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(time) + _to_micros_column(duration))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)


def utc_epoch_day(time: ColumnOrName) -> Column:
    """Return the number of UTC days since 1970-01-01. Unlike a Python date, this supports any year."""
    return floor_div(unix_micros(time), micros(DAY)).cast("int")


def utc_date(time: ColumnOrName) -> Column:
    """Return the UTC calendar date of `time`."""
    return date_from_unix_date(utc_epoch_day(time))


def format_utc_time(time: ColumnOrName) -> Column:
    """Format `time` in UTC, e.g. `2024-03-10 02:30:00`."""
    return _format_to_seconds(time, " ")


def format_iso_time(time: ColumnOrName) -> Column:
    """`time` in ISO-8601, like `2024-03-10T02:30:00.000000Z`."""
    return concat(
        _format_to_seconds(time, "T"),
        lit("."),
        _format_time_field(time, SECOND, timedelta.resolution, 6),
        lit("Z"),
    )


def parse_utc_text(text: Column) -> Column:
    """Parse a timestamp in the `format_utc_time` format, returning null if invalid."""
    return when(
        text.rlike(_PLAIN_TIME_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO-8601 calendar date and time, assuming UTC if it has no offset. Return null if invalid.

    Supports the extended and basic formats, optional seconds, and either a decimal point or comma.
    """
    minute_prefix = regexp_replace(text, _GENERAL_ISO_TIME_PATTERN, "$1-$2-$3T$4:$5:")
    seconds, offset = (
        regexp_extract(text, _GENERAL_ISO_TIME_PATTERN, group) for group in (6, 7)
    )
    normalized = concat(
        minute_prefix,
        _default_if_empty(translate(seconds, ",", "."), "00"),
        _default_if_empty(offset, "Z"),
    )
    return (
        when(text.rlike(_COMMON_ISO_TIME_PATTERN), text)
        .when(text.rlike(_GENERAL_ISO_TIME_PATTERN), normalized)
        .try_cast("timestamp")
    )


def _format_to_seconds(time: ColumnOrName, separator: str) -> Column:
    """Format to second precision using arithmetic, since Spark applies the session time zone even to TIMESTAMP_NTZ."""
    hour, minute, second = (
        _format_time_field(time, *units, 2)
        for units in ((DAY, HOUR), (HOUR, MINUTE), (MINUTE, SECOND))
    )
    return concat(
        utc_date(time).cast("string"),
        lit(separator),
        hour,
        lit(":"),
        minute,
        lit(":"),
        second,
    )


def _format_time_field(
    time: ColumnOrName, period: timedelta, unit: timedelta, width: int
) -> Column:
    field_value = call_function(
        "div", pmod(unix_micros(time), micros(period)), lit(micros(unit))
    )
    return lpad(field_value.cast("string"), width, "0")


def _default_if_empty(text: Column, default: str) -> Column:
    return when(text == "", default).otherwise(text)


def _to_micros_column(duration: Duration) -> Column:
    return duration if isinstance(duration, Column) else lit(micros(duration))
