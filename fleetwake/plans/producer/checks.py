"""Validation and data quality checks for producer input, run before publishing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from fleetwake.functions.columns import is_finite
from fleetwake.functions.rules import in_range
from fleetwake.operators.validate import flag_events, require_valid
from fleetwake.schema import NUMBER_FIELDS, PRODUCED_NUMBER, STORED_NUMBER
from fleetwake.sources.tables import read_table


def narrowing_loss(events: DataFrame) -> DataFrame:
    """Summarize, per numeric field, the precision lost by casting finite values to float32."""

    def summarize_field(field: str) -> Column:
        value = when(is_finite(field), col(field))
        narrowed = value.cast(STORED_NUMBER).cast(PRODUCED_NUMBER)
        abs_error = F.abs(value - narrowed)
        valid_before = in_range(field, value)
        valid_after = in_range(field, narrowed)
        return struct(
            lit(field).alias("column_name"),
            count(value).alias("n_values"),
            count_if(abs_error > 0).alias("n_changed"),
            F.max(abs_error).alias("max_error"),
            avg(abs_error).alias("mean_error"),
            count_if(valid_before & ~valid_after).alias("n_turned_invalid"),
            count_if(~valid_before & valid_after).alias("n_turned_valid"),
        )

    summaries = events.agg(array(*map(summarize_field, NUMBER_FIELDS)).alias("fields"))
    return summaries.select(inline("fields"))


def validate_location_events(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Flag each event with its rule violations. With ``strict``, any violation fails the job."""
    events = read_table(spark, data_dir, "location_events")
    return flag_events(require_valid(events) if strict else events)


def float_narrowing_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure float32 precision loss, including values rounded across a validation bound."""
    return narrowing_loss(read_table(spark, data_dir, "location_events"))
