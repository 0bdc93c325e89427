"""Forecasts a day's hourly event volume for topic and consumer capacity planning."""

from calendar import SATURDAY
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_diff,
    explode,
    hour,
    lit,
    map_from_entries,
    sequence,
    size,
    struct,
    timestamp_add,
    try_element_at,
    weekday,
    when,
)

from fleetwake.functions.clock import date_of
from fleetwake.functions.columns import or_zero
from fleetwake.operators.arrivals import with_event_time
from fleetwake.sources.tables import read_table
from fleetwake.sources.workspace import truncate_lineage

# Default date to forecast.
FORECAST_DATE = date(2025, 3, 11)
# Weights decay hyperbolically: 1/2 at this age and 1/3 at twice this age.
HALF_LIFE_DAYS = 14


def compute_hourly_forecast(
    locations: DataFrame,
    day: date = FORECAST_DATE,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return the actual row count and a forecast from earlier days for each hour of ``day``.

    The forecast is the recency-weighted median of that hour over days of the same type (weekday
    or weekend). A median is robust to a single load test or outage.
    """
    event_date = col("event_date")
    counts_by_day = truncate_lineage(
        with_event_time(locations)
        .withColumn("event_date", date_of("event_time"))
        .filter(event_date <= day)
        .groupBy("event_date", hour("event_time").alias("hour"))
        .agg(count("*").alias("n_rows"))
        .groupBy("event_date")
        .agg(map_from_entries(collect_list(struct("hour", "n_rows"))).alias("by_hour"))
    )
    weight = 1 / (1 + date_diff(lit(day), event_date) / half_life_days)
    window = Window.partitionBy("hour")
    cumulative_share = F.sum(weight).over(window.orderBy("n_rows")) / F.sum(
        weight
    ).over(window)
    medians = (
        _fill_missing_hours(
            _select_training_days(counts_by_day.filter(event_date < day), day)
        )
        .withColumn("share", cumulative_share)
        .filter(col("share") >= 0.5)
        .groupBy("hour")
        .agg(F.min("n_rows").alias("median"))
    )
    return (
        locations.sparkSession.range(24)
        .toDF("hour")
        .join(
            _fill_missing_hours(counts_by_day.filter(event_date == day)), "hour", "left"
        )
        .join(medians, "hour", "left")
        .select(
            timestamp_add("HOUR", "hour", lit(day).cast("timestamp_ntz")).alias(
                "hour_start"
            ),
            or_zero("n_rows").alias("actual_rows"),
            or_zero("median").cast("double").alias("forecast_rows"),
        )
    )


def _select_training_days(history: DataFrame, day: date) -> DataFrame:
    """Select days with enough hourly coverage, of the same type as ``day`` if there are any.

    Days with rows in only a few hours are caused by incorrect clocks or a partial load.
    """
    n_hours = size("by_hour")
    is_same_type = (weekday("event_date") >= SATURDAY) == (day.weekday() >= SATURDAY)
    max_hours, max_same_type_hours = (
        history.agg(F.max(n_hours), F.max(when(is_same_type, n_hours)))
        .fillna(0)
        .first()
    )
    full_days = history.filter(2 * n_hours >= max_hours)
    return (
        full_days.filter(is_same_type)
        if 2 * max_same_type_hours >= max_hours
        else full_days
    )


def _fill_missing_hours(counts_by_day: DataFrame) -> DataFrame:
    hours = counts_by_day.withColumn("hour", explode(sequence(lit(0), lit(23))))
    return hours.withColumn("n_rows", or_zero(try_element_at("by_hour", "hour"))).drop(
        "by_hour"
    )


def forecast_hourly_volume(
    spark: SparkSession, data_dir: str, first_date: date = FORECAST_DATE
) -> DataFrame:
    """Forecast one day's hourly event counts, alongside the actual counts."""
    return compute_hourly_forecast(
        read_table(spark, data_dir, "stored_locations"), first_date
    )
