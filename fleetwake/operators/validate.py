"""Applies the producer's rules to tables and streams of events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, coalesce, col, format_string, raise_error

from fleetwake.functions.rules import is_valid, violations


def flag_events(events: DataFrame) -> DataFrame:
    """Add ``is_valid`` and ``violations``, the list of broken rules."""
    return events.withColumns({"is_valid": is_valid(), "violations": violations()})


def split_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The valid events, and the others with their ``violations``."""
    # A negated range would be pushed down to Parquet statistics, which leave NaN out, and would
    # skip files whose only fault is a NaN. The list of violations is never pushed down.
    invalid = events.withColumn("violations", violations()).filter(
        col("violations") != ""
    )
    return events.filter(is_valid()), invalid


def require_valid(events: DataFrame) -> DataFrame:
    """The same events, but any job that reads an invalid one fails and names the broken rules."""
    complaint = format_string("invalid location event %s: %s", "id", violations())
    # The check is a filter, not a column, so that it still runs when columns are pruned.
    return events.filter(assert_true(is_valid(), complaint).isNull())


def require_offsets(messages: DataFrame) -> DataFrame:
    """The same messages, but any job that uses a missing offset fails and says why."""
    complaint = (
        "this job needs offsets, which messages published to a folder do not have"
    )
    # A separate filter could end up behind the one for nulls that a join on the offset implies.
    return messages.withColumn("offset", coalesce("offset", raise_error(complaint)))
