"""Numeric parsing and validation expressions that never raise, regardless of ANSI mode."""

import functools
import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    covar_pop,
    floor,
    lit,
    stddev_pop,
    try_add,
    try_divide,
    try_multiply,
    when,
)
from pyspark.sql.types import DecimalType, FractionalType

from tickloom.functions.columns import ColumnOrName, as_column

BASIS_POINTS = 10_000

# A cast alone would also accept Java numeric literals, such as "1d" and "0x1p3".
_NUMBER_PATTERN = (
    r"\A(?:[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|Infinity)|NaN)\z"
)


def parse_number(text: Column, kind: FractionalType) -> Column:
    """Parse a string as the given numeric type, returning null if invalid.

    Floating-point types also accept NaN and infinity. Decimals round half away from zero and are null on overflow.
    """
    number = text.try_cast(kind)
    if isinstance(kind, DecimalType):
        # Guard against extreme exponents: rounding 1e-999999999 digit by digit would hang.
        magnitude = F.abs(text.try_cast("double"))
        number = when(magnitude < 1e-40, lit(0).cast(kind)).when(
            magnitude < 1e40, number
        )
    return when(text.rlike(_NUMBER_PATTERN), number)


def parse_long(text: Column) -> Column:
    """Parse a 64-bit integer, returning null if invalid. Fractional values are rejected, not truncated."""
    return text.try_cast("long")


def is_finite(value: ColumnOrName) -> Column:
    """Return whether the value is finite, or null for null. Uses a range check to allow predicate pushdown."""
    number = as_column(value)
    return (number > -math.inf) & (number < math.inf)


def is_positive(value: ColumnOrName) -> Column:
    """Return whether the value is finite and greater than zero."""
    number = as_column(value)
    return (number > 0.0) & (number < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without converting to double."""
    number = as_column(value)
    return call_function("div", number, lit(divisor)) - (number % divisor < 0).cast(
        "long"
    )


def exact_product(left: Column, right: Column, kind: DecimalType) -> Column:
    """Multiply two positive decimals of type `kind`, rounding half up once to that type. Return null on overflow.

    Spark reduces the scale when multiplying high-precision decimals. To avoid this, integer and fractional parts
    are multiplied separately, and the partial products are summed as unscaled integers.
    """
    if not 0 < kind.scale <= 18:
        raise ValueError("exact products need from 1 to 18 decimals")
    scale_factor = lit(10**kind.scale).cast(DecimalType(kind.scale + 1))

    def split_decimal(number: Column) -> tuple[Column, Column, Column]:
        fraction = (number % 1).cast(DecimalType(kind.scale, kind.scale))
        return (
            floor(number),
            fraction,
            (fraction * scale_factor).cast(DecimalType(kind.scale)),
        )

    (left_int, left_frac, left_frac_unscaled), (right_int, _, right_frac_unscaled) = (
        split_decimal(left),
        split_decimal(right),
    )
    terms = [
        try_multiply(try_multiply(left_int, right_int), scale_factor),
        try_multiply(left_int, right_frac_unscaled),
        try_multiply(right_int, left_frac_unscaled),
        F.round(left_frac * right_frac_unscaled),
    ]
    return concat(
        functools.reduce(try_add, terms).cast("string"), lit(f"e-{kind.scale}")
    ).try_cast(kind)


def correlation(
    x: ColumnOrName, y: ColumnOrName, over: WindowSpec | None = None
) -> Column:
    """Compute Pearson correlation over a group or window. Return null for a constant input, where `corr` raises."""
    moments = [covar_pop(x, y), stddev_pop(x), stddev_pop(y)]
    covariance, x_stddev, y_stddev = (
        moments if over is None else [moment.over(over) for moment in moments]
    )
    return try_divide(covariance, x_stddev * y_stddev)
