"""Small helpers for writing column expressions."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def pushdown_barrier(**columns: Column) -> Column:
    """Wrap columns in a generator that blocks predicate pushdown, for use in ``select``.

    Spark pushes a filter below a projection by inlining the projected expressions at every
    reference. The barrier avoids re-evaluating expensive expressions such as parsing or hashing.
    """
    fields = (value.alias(name) for name, value in columns.items())
    return inline_outer(array(struct(*fields)))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def all_null(column_names: Iterable[str]) -> Column:
    """Check whether all the given columns are null."""
    return all_of(isnull(name) for name in column_names)


def none_null(column_names: Iterable[str]) -> Column:
    """Check whether all the given columns are non-null."""
    return all_of(isnotnull(name) for name in column_names)


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a number is neither infinite nor NaN. Spark sorts NaN above infinity."""
    return F.abs(value) < math.inf


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Perform integer floor division, exact over the full 64-bit range."""
    value = as_column(value)
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))
