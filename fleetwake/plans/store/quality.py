"""Data quality reports for stored rows, which are not validated on ingestion."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from fleetwake.functions.clock import date_of, event_time, hour_start, seconds_between
from fleetwake.functions.columns import is_finite, or_zero
from fleetwake.operators.arrivals import MAX_DELAY_SECONDS
from fleetwake.operators.joins import lookup_join
from fleetwake.operators.quantiles import percentile_position, rank_values, values_at
from fleetwake.schema import EVENT_FIELDS, NUMBER_FIELDS
from fleetwake.sources.tables import read_table

LATENCY_PERCENTILES = (50, 95, 99)


def _sum_rows_where(condition: Column) -> Column:
    """Sum ``n_rows`` over the value counts that match ``condition``."""
    return or_zero(F.sum(when(condition, col("n_rows"))))


def column_profile(stored: DataFrame) -> DataFrame:
    """Compute null, distinct and unusable counts and min/max per event field and write date.

    Pre-aggregating by distinct value makes every metric a simple aggregate over a single scan.
    """

    def to_field_struct(field: str) -> Column:
        null, value = lit(None), col(field)
        text, number = (null, value) if field in NUMBER_FIELDS else (value, null)
        return struct(
            lit(field).alias("column_name"),
            text.cast("string").alias("text"),
            number.cast("double").alias("number"),
        )

    unpivoted = stored.select(
        date_of("written_at").alias("written_date"),
        inline(array(*map(to_field_struct, EVENT_FIELDS))),
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).agg(count("*").alias("n_rows"))
    text, number = col("text"), col("number")
    is_null = text.isNull() & number.isNull()
    finite_value = when(is_finite(number), number)
    return value_counts.groupBy("written_date", "column_name").agg(
        F.sum("n_rows").alias("n_rows"),
        _sum_rows_where(is_null).alias("n_null"),
        count_if(~is_null).alias("n_distinct"),
        _sum_rows_where((text == "") | ~is_finite(number)).alias("n_unusable"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        F.max(length(text)).alias("max_length"),
    )


def id_conflicts(stored: DataFrame) -> DataFrame:
    """Return each duplicate id with the fields that differ between its rows.

    Duplicates are found first, using only the id column, so the expensive field comparison runs
    only on their rows.
    """
    compared_fields = EVENT_FIELDS[1:]
    rows_with_id = stored.filter(isnotnull("id"))
    duplicate_ids = (
        rows_with_id.groupBy("id").count().filter(col("count") > 1).select("id")
    )

    def count_identical_rows(df: DataFrame) -> DataFrame:
        return df.groupBy(*df.columns).agg(count("*").alias("n_rows"))

    def name_if_conflicting(field: str) -> Column:
        is_partly_null = count(field).between(1, count("*") - 1)
        return when(is_partly_null | (F.min(field) != F.max(field)), field)

    duplicates = lookup_join(
        rows_with_id,
        duplicate_ids,
        ["id"],
        "semi",
        stored.columns,
        count_identical_rows,
    )
    return duplicates.groupBy("id").agg(
        F.sum("n_rows").alias("n_rows"),
        count_distinct("batch_id").alias("n_batches"),
        count_distinct(struct(*compared_fields)).alias("n_versions"),
        concat_ws(",", *map(name_if_conflicting, compared_fields)).alias(
            "differing_fields"
        ),
        F.min("written_at").alias("first_written_at"),
        F.max("written_at").alias("last_written_at"),
    )


def hourly_latency(stored: DataFrame) -> DataFrame:
    """Compute exact percentiles of the latency from event time to write time, per write hour."""
    delays = stored.select(
        hour_start("written_at").alias("hour_start"),
        seconds_between(event_time(), "written_at").alias("delay"),
    )
    ranked = rank_values(delays, ["hour_start"], "delay")
    positions = {f"p{p}_seconds": percentile_position(p) for p in LATENCY_PERCENTILES}
    return ranked.groupBy("hour_start").agg(
        F.sum("n_rows").alias("n_rows"),
        _sum_rows_where(isnull("delay")).alias("n_undated"),
        _sum_rows_where(col("delay") > MAX_DELAY_SECONDS).alias("n_late"),
        *values_at("delay", positions),
    )


def stored_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every stored event field by write date."""
    return column_profile(read_table(spark, data_dir, "stored_locations"))


def repeated_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish exact duplicates of an event from conflicting versions."""
    return id_conflicts(read_table(spark, data_dir, "stored_locations"))


def landing_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report end-to-end ingestion latency by hour."""
    return hourly_latency(read_table(spark, data_dir, "stored_locations"))
