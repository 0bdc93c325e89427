"""The producer's rules for a valid location event, as predicates that are never null."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, isnull, lit, when

from fleetwake.functions.columns import (
    ColumnOrName,
    all_of,
    as_column,
    is_finite,
    none_null,
)
from fleetwake.schema import EVENT_FIELDS


@dataclass(frozen=True)
class Bounds:
    """A numeric range with an inclusive lower bound."""

    low: float
    high: float
    includes_high: bool = True

    def contains(self, value: ColumnOrName) -> Column:
        """Check whether the value is in range. NaN always fails because it sorts above infinity."""
        value = as_column(value)
        within_upper_bound = (
            value <= self.high if self.includes_high else value < self.high
        )
        return (value >= self.low) & within_upper_bound


# Valid ranges for the numeric fields. Elevation is unconstrained.
VALID_RANGES = {
    "latitude": Bounds(-90.0, 90.0),
    "longitude": Bounds(-180.0, 180.0),
    "speed": Bounds(0.0, math.inf),
    "direction": Bounds(0.0, 360.0, includes_high=False),
}


def in_range(field: str, value: Column | None = None) -> Column:
    """Check whether ``value`` (by default, the field's column) is in the field's valid range."""
    if field not in VALID_RANGES:
        return lit(True)
    return VALID_RANGES[field].contains(field if value is None else value)


def is_valid() -> Column:
    """Check whether all nine event fields are non-null and in range."""
    return none_null(EVENT_FIELDS) & all_of(in_range(field) for field in VALID_RANGES)


def violations() -> Column:
    """Return all violations as comma-separated ``field:missing`` or ``field:range`` codes."""
    violation_codes = (
        when(isnull(field), f"{field}:missing").when(~in_range(field), f"{field}:range")
        for field in EVENT_FIELDS
    )
    return concat_ws(",", *violation_codes)


def first_invalid_field() -> Column:
    """Return the name of the first null or out-of-range field, or null for a valid event."""
    return coalesce(
        *(when(isnull(field) | ~in_range(field), field) for field in EVENT_FIELDS)
    )


def has_valid_position() -> Column:
    """Check whether latitude and longitude are both non-null and in range."""
    return (
        none_null(["latitude", "longitude"])
        & in_range("latitude")
        & in_range("longitude")
    )


def usable_speed() -> Column:
    """Return the reported speed if it is finite and non-negative, otherwise null."""
    return when(is_finite("speed") & (col("speed") >= 0), col("speed"))
