"""Fleet activity by vehicle type and time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    count,
    count_distinct,
    get,
    grouping_id,
    hour,
    isnotnull,
    lit,
    try_divide,
)

from fleetwake.functions.clock import date_of
from fleetwake.functions.rules import usable_speed
from fleetwake.operators.arrivals import with_event_time
from fleetwake.schema import EVENT_FIELDS
from fleetwake.sources.tables import read_table

# Rollup level names, indexed by the number of grouping columns that are rolled up.
LEVELS = ("hour", "day", "type", "all")


def activity_rollup(stored: DataFrame) -> DataFrame:
    """Roll up distinct event and device counts and speed metrics by vehicle type, date and hour.

    Rows are pre-aggregated per device and hour, as the rollup replicates its input for each level.
    """
    group_cols = ["vehicle_type", "event_date", "event_hour"]
    speed = usable_speed()
    hourly_device_stats = (
        with_event_time(stored.select(*EVENT_FIELDS).distinct())
        .filter(isnotnull("event_time"))
        .withColumns(
            {"event_date": date_of("event_time"), "event_hour": hour("event_time")}
        )
        .groupBy(*group_cols, "device_id")
        .agg(
            count("*").alias("n_events"),
            count(speed).alias("n_speeds"),
            F.sum(speed).alias("speed_sum"),
            F.max(speed).alias("max_speed"),
        )
    )
    totals = hourly_device_stats.rollup(*group_cols).agg(
        get(lit(list(LEVELS)), bit_count(grouping_id())).alias("level"),
        F.sum("n_events").alias("n_events"),
        count_distinct("device_id").alias("n_devices"),
        try_divide(F.sum("speed_sum"), F.sum("n_speeds")).alias("mean_speed"),
        F.max("max_speed").alias("max_speed"),
    )
    return totals.select(
        "level", *group_cols, "n_events", "n_devices", "mean_speed", "max_speed"
    )


def vehicle_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize events, devices and speeds by vehicle type, day and hour."""
    return activity_rollup(read_table(spark, data_dir, "stored_locations"))
