"""Date and timestamp expressions.

All timestamps are UTC and stored as ``TIMESTAMP_NTZ``. Spark's ``date_trunc``, ``date_format`` and
``timestampdiff`` convert these values through the session time zone, which shifts them around
daylight saving transitions. Nothing in this module depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    expr,
    hour,
    lit,
    rpad,
    substring,
    timestamp_add,
    to_timestamp_ntz,
    translate,
    unix_micros,
    when,
)

from fleetwake.functions.columns import ColumnOrName, as_column, floor_div

MICROS_PER_SECOND = 1_000_000

# Device timestamp format: yyyy-MM-ddTHH:mm:ss, an optional six-digit fraction, and no time zone.
_DEVICE_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{6})?\z"


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def interval(seconds: int) -> Column:
    """Return an interval literal of the given number of seconds."""
    return expr(f"INTERVAL {seconds:d} SECONDS")


def event_time(text: ColumnOrName = "timestamp") -> Column:
    """Parse a device timestamp, returning null if it is invalid or not in the exact format."""
    text = as_column(text)
    return when(text.rlike(_DEVICE_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def exact_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` as decimal seconds with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in integer microseconds."""
    return (exact_seconds_between(start, end) * MICROS_PER_SECOND).cast("long")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(_epoch(), timestamp)


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return timestamp_add("MICROSECOND", micros, _epoch())


def time_bucket_index(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width time bucket, counted from the Unix epoch."""
    return floor_div(epoch_micros(timestamp), bucket_seconds * MICROS_PER_SECOND)


def slot_start(bucket_index: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the start timestamp of a bucket from ``time_bucket_index``."""
    return from_epoch_micros(
        as_column(bucket_index) * (bucket_seconds * MICROS_PER_SECOND)
    )


def date_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_add(
        "HOUR", hour(timestamp), date_of(timestamp).cast("timestamp_ntz")
    )


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a time-zone-aware timestamp to ``TIMESTAMP_NTZ`` in UTC."""
    return from_epoch_micros(unix_micros(timestamp))


def utc_now() -> Column:
    """Return the UTC start time of the query or micro-batch, which is stable on task retries."""
    return to_utc_ntz(current_timestamp())


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format as an ISO 8601 device timestamp: six fractional digits, or none for whole seconds."""
    text = translate(as_column(timestamp).cast("string"), " ", "T")
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)


def format_path_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyyMMdd_HHmmss`` for file and directory names."""
    return translate(substring(as_column(timestamp).cast("string"), 1, 19), " -:", "_")


def parse_path_timestamp(text: ColumnOrName) -> Column:
    """Parse a string produced by ``format_path_timestamp``."""
    return to_timestamp_ntz(text, lit("yyyyMMdd_HHmmss"))
