"""Small helpers for handling columns."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, from_json, get, lit, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def nested_literal(value: list | dict, kind: str) -> Column:
    """Build a single typed literal from nested lists of numbers. `lit` would create a column per element."""
    return from_json(lit(json.dumps(value)), kind)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once regardless of how often `func` references it."""
    return get(transform(array(value), func), 0)


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap `value` for a `select` so it is evaluated once per row, regardless of downstream filters.

    Predicate pushdown inlines the projected expression into the filter, which would re-parse a message
    for every field tested. Spark does not push down predicates on generator output.
    """
    return explode(array(value))
