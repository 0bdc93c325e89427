"""Helpers for events with both an event time (from the device) and a message time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from fleetwake.functions.clock import event_time, interval
from fleetwake.functions.columns import pushdown_barrier
from fleetwake.operators.codec import decode_events
from fleetwake.schema import MESSAGE_POSITION_COLUMNS

# How far an event time may be ahead of the message time before it is considered implausible.
MAX_CLOCK_SKEW_SECONDS = 300
# Maximum arrival delay before an event is considered late.
MAX_DELAY_SECONDS = 600


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_time``, which is null where ``timestamp`` is invalid."""
    return events.select("*", pushdown_barrier(event_time=event_time()))


def decode_timed_events(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Decode ``fields`` along with the message position, ``message_time`` and ``event_time``."""
    required_fields = list(dict.fromkeys([*fields, "timestamp"]))
    return with_event_time(
        decode_events(
            messages, required_fields, [*MESSAGE_POSITION_COLUMNS, "message_time"]
        )
    )


def has_plausible_event_time() -> Column:
    """Return whether ``event_time`` is at most ``message_time`` plus the allowed clock skew."""
    return col("event_time") <= col("message_time") + interval(MAX_CLOCK_SKEW_SECONDS)
