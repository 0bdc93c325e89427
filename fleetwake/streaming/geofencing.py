"""Detects geofence entries and exits, and corrects them as late GPS fixes arrive.

A transition depends on a fix and the previous one, so a new fix affects only its own transitions
and those of the next fix. Three tables in the output directory support this incremental update:

``days``
    each device's first and last fix per date, which is enough to process in-order fixes, and the
    arrival dates of that day's fixes. Each row is indexed by the range from the device's previous
    active date to its next, so a lookup on a fix's own date finds both adjacent fixes;
``fixes``
    every fix, read only when a new fix falls between a day's first and last. It is partitioned by
    arrival date, so bad device clocks cannot spread a batch over thousands of partitions;
``transitions``
    the result, partitioned by date.
"""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from fleetwake.functions.clock import date_of, epoch_micros
from fleetwake.operators.codec import decode_events
from fleetwake.operators.joins import lookup_join
from fleetwake.operators.slices import KeySlices
from fleetwake.operators.zones import ZoneIndex
from fleetwake.plans.tracks.fixes import POSITION, device_fixes
from fleetwake.sources.batches import DatedTable
from fleetwake.sources.tables import read_table
from fleetwake.sources.topics import stream_messages
from fleetwake.sources.upserts import UpsertTable
from fleetwake.sources.workspace import save
from fleetwake.streaming.runner import StreamJob, StreamSettings, start_foreach_batch

_FIX_SCHEMA = (
    "event_time timestamp_ntz, latitude float, longitude float, zones array<bigint>"
)
_FIX_COLUMNS = ("event_time", *POSITION, "zones")
_DAY_SCHEMA = "device_id string, event_date date"
_DAY_KEY = ["device_id", "event_date"]
_TRANSITION_SCHEMA = (
    "device_id string, zone_id bigint, event_time timestamp_ntz, transition string"
)


class TransitionTracker:
    """Updates the ``days``, ``fixes`` and ``transitions`` tables for each micro-batch."""

    def __init__(self, geofences: DataFrame, output: str):
        spark = geofences.sparkSession
        parse_ddl = StructType.fromDDL
        self._zones = ZoneIndex.build(geofences.select("zone_id", "ring"))
        fix_schema = parse_ddl(f"{_FIX_SCHEMA}, {_DAY_SCHEMA}, arrived_on date")
        self._fixes = DatedTable(spark, f"{output}/fixes", fix_schema, "arrived_on")
        day_schema = parse_ddl(
            f"{_DAY_SCHEMA}, first struct<{_FIX_SCHEMA}>, last struct<{_FIX_SCHEMA}>, arrivals array<date>,"
            " day_before date, day_after date"
        )
        self._days = UpsertTable(
            spark,
            f"{output}/days",
            day_schema,
            _DAY_KEY,
            period=("day_before", "day_after"),
        )
        self.transitions = UpsertTable(
            spark,
            f"{output}/transitions",
            parse_ddl(_TRANSITION_SCHEMA),
            ["device_id", "event_time", "zone_id"],
            period=("event_time", "event_time"),
        )

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        fixes = device_fixes(events, arrived_on=date_of("message_time"))
        with ExitStack() as stack:

            def materialize_temp(df: DataFrame) -> DataFrame:
                table = save(df)
                stack.callback(table.discard)
                return table.rows

            new_fixes = materialize_temp(self._locate(fixes))
            self._fixes.append(new_fixes, batch_id)
            candidate_days = self._days.read_near(
                new_fixes, "event_date", "event_date", batch_id
            )
            existing_days = candidate_days.join(
                new_fixes.select("device_id").distinct(), "device_id", "semi"
            )
            days = materialize_temp(_merge_daily_state(existing_days, new_fixes))
            tracks = materialize_temp(self._with_context(new_fixes, days))

            affected_keys = tracks.filter("is_checked").select(
                "device_id", "event_time"
            )
            stale_transitions = self.transitions.read_near(
                affected_keys, "event_time", "event_time", batch_id
            )
            stale_transitions = stale_transitions.join(
                affected_keys, affected_keys.columns, "semi"
            )
            self.transitions.exchange(
                stale_transitions, _detect_transitions(tracks), batch_id
            )
            self._days.exchange(
                days.filter(isnotnull("known")).select("known.*"), days, batch_id
            )

    def _locate(self, fixes: DataFrame) -> DataFrame:
        """Add ``event_date`` and the sorted list of ``zones`` that contain each fix."""
        return (
            self._zones.locate(fixes, "left")
            .groupBy("event_time", "device_id", *POSITION, "arrived_on")
            .agg(sort_array(collect_list("zone_id")).alias("zones"))
            .withColumn("event_date", date_of("event_time"))
        )

    def _with_context(self, new_fixes: DataFrame, days: DataFrame) -> DataFrame:
        """Combine the new fixes with the stored fixes needed to recompute transitions.

        ``is_checked`` flags the fixes whose transitions may change.
        """
        reopened_days = days.filter("is_reopened")
        arrivals = reopened_days.select(explode("arrivals").alias("arrival"))
        affected_fixes = new_fixes
        if arrival_dates := arrivals.agg(collect_set("arrival")).first()[0]:
            stored_fixes = self._fixes.read(arrival_dates)
            day_keys = reopened_days.select(*_DAY_KEY)
            reopened_fixes = lookup_join(
                stored_fixes, day_keys, _DAY_KEY, "semi", ["event_time"]
            )
            affected_fixes = affected_fixes.unionByName(reopened_fixes)

        existing_days = days.filter(isnotnull("known")).withColumnRenamed(
            "follows_news", "is_checked"
        )
        first_fixes = existing_days.select("device_id", "known.first.*", "is_checked")
        last_fixes = existing_days.select(
            "device_id", "known.last.*", lit(False).alias("is_checked")
        )
        return (
            affected_fixes.select(
                "device_id", *_FIX_COLUMNS, lit(True).alias("is_checked")
            )
            .unionByName(first_fixes)
            .unionByName(last_fixes)
            .groupBy("event_time", "device_id")
            .agg(
                F.min(struct(*POSITION, "zones")).alias("place"),
                bool_or("is_checked").alias("is_checked"),
            )
            .select("device_id", "event_time", "place.*", "is_checked")
        )


def _detect_transitions(tracks: DataFrame) -> DataFrame:
    fix_pairs = KeySlices.fit(tracks, ["device_id"], "event_time").with_previous(
        tracks, ["zones"]
    )
    zones = col("zones")
    previous_zones = coalesce("previous.zones", array())
    changed_zones = concat(
        array_except(zones, previous_zones), array_except(previous_zones, zones)
    )
    transition = when(array_contains(zones, col("zone_id")), "enter").otherwise("exit")
    return (
        fix_pairs.filter("is_checked")
        .withColumn("zone_id", explode(changed_zones))
        .select("device_id", "zone_id", "event_time", transition.alias("transition"))
    )


def _merge_daily_state(existing_days: DataFrame, new_fixes: DataFrame) -> DataFrame:
    """Merge new fixes into each device's daily state, keeping the previous row in ``known``.

    ``is_reopened`` flags days where the time ranges of the new and existing fixes overlap.
    ``follows_news`` flags days that have new fixes or directly follow a day that does.
    """

    def aggregate_boundary_fixes(first: Column, last: Column) -> list[Column]:
        # Break timestamp ties by the smaller position, for both the first and the last fix.
        latest = F.min(struct(-epoch_micros(last["event_time"]), last.alias("fix")))
        return [F.min(first).alias("first"), latest["fix"].alias("last")]

    fix = struct(*_FIX_COLUMNS)
    time_range = struct(
        F.min("event_time").alias("start"), F.max("event_time").alias("end")
    )
    new_days = new_fixes.groupBy(*_DAY_KEY).agg(
        *aggregate_boundary_fixes(fix, fix),
        collect_set("arrived_on").alias("arrivals"),
        time_range.alias("news"),
    )
    combined = existing_days.withColumn("known", struct("*")).unionByName(
        new_days, True
    )
    merged_days = combined.groupBy(*_DAY_KEY).agg(
        *aggregate_boundary_fixes(col("first"), col("last")),
        sort_array(array_distinct(flatten(collect_list("arrivals")))).alias("arrivals"),
        F.max("known").alias("known"),
        F.max("news").alias("news"),
    )
    device_window = Window.partitionBy("device_id").orderBy("event_date")
    return merged_days.withColumns(
        {
            "day_before": greatest(
                lag("event_date").over(device_window), "known.day_before"
            ),
            "day_after": least(
                lead("event_date").over(device_window), "known.day_after"
            ),
            "is_reopened": (col("news.start") <= col("known.last.event_time"))
            & (col("news.end") >= col("known.first.event_time")),
            "follows_news": isnotnull("news")
            | isnotnull(lag("news").over(device_window)),
        }
    )


def start_zone_transitions(
    messages: DataFrame, geofences: DataFrame, settings: StreamSettings
) -> StreamJob:
    """Track every zone entry and exit. The geofences are read once, at startup."""
    tracker = TransitionTracker(geofences, settings.output)
    events = decode_events(
        messages, ["device_id", "timestamp", *POSITION], ["message_time"]
    )
    return StreamJob(
        start_foreach_batch("zones", events, tracker, settings),
        tracker.transitions.read,
    )


def stream_zone_transitions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update and return the table of zone entries and exits per device."""
    return start_zone_transitions(
        stream_messages(spark, data_dir),
        read_table(spark, data_dir, "geofences"),
        StreamSettings.catch_up(spark, work_dir),
    ).wait()
