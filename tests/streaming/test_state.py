"""Tests that stateful streams update stored results as later batches arrive."""

import math
from dataclasses import replace

from fleetwake.sources.tables import stream_table
from fleetwake.sources.topics import FolderTopic
from fleetwake.streaming.aggregates import (
    start_deduplicating_consumer,
    start_heavy_devices,
)
from fleetwake.streaming.consumer import start_consumer
from fleetwake.streaming.geofencing import start_zone_transitions
from fleetwake.streaming.publisher import start_publisher
from fleetwake.streaming.runner import StreamSettings
from fleetwake.streaming.sessions import start_device_sessions, start_silence_alerts
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    append_table_files,
    at,
    event,
    create_df,
    make_message,
    zone,
)

SECONDS_PER_DAY = 86_400


def test_late_event_merges_two_sessions(inbox, settings):
    inbox.add(make_message(0, event(0)), make_message(1, event(3600, speed=math.inf)))
    sessions_df = (
        start_device_sessions(inbox.stream(), settings).wait().drop("device_id")
    )
    assert_same_rows(
        sessions_df, [(at(0), at(0), 1, 30.0), (at(3600), at(3600), 1, None)]
    )
    inbox.add(make_message(2, event(1800, speed=55.0)))
    sessions_df = (
        start_device_sessions(inbox.stream(), settings).wait().drop("device_id")
    )
    assert_same_rows(sessions_df, [(at(0), at(3600), 3, 55.0)])


def test_silence_alert_opens_closes_and_is_retracted(inbox, settings):
    def process_message(payload, seconds):
        inbox.add(make_message(len(inbox.files), payload, seconds))
        return start_silence_alerts(inbox.stream(), settings).wait().drop("device_id")

    assert_same_rows(process_message(event(), 0), [])
    assert_same_rows(process_message(None, 3600), [])
    assert_same_rows(process_message(None, 3600.001), [(at(0), None)])
    assert_same_rows(process_message(event(), 5000), [(at(0), at(5000))])
    assert_same_rows(process_message(event(), 2000), [])


def test_late_fixes_update_transitions_within_and_across_days(spark, inbox, settings):
    zones_df = create_df(
        spark, "geofences", [zone(1, [(0, 19), (0, 21), (15, 21), (15, 19)])]
    )
    inside, north, south = 10.0, 50.0, -5.0

    def process_fixes(*fixes):
        inbox.add(
            *(
                make_message(seconds, event(seconds, latitude=lat))
                for seconds, lat in fixes
            )
        )
        df = start_zone_transitions(inbox.stream(), zones_df, settings).wait()
        return {
            (row.event_time - at(0)).total_seconds(): row.transition
            for row in df.collect()
        }

    initial_fixes = [
        (0, inside),
        (10, inside),
        (20, inside),
        (2 * SECONDS_PER_DAY, north),
        (2 * SECONDS_PER_DAY + 9, north),
    ]
    assert process_fixes(*initial_fixes) == {0: "enter", 2 * SECONDS_PER_DAY: "exit"}
    assert process_fixes((SECONDS_PER_DAY, north)) == {
        0: "enter",
        SECONDS_PER_DAY: "exit",
    }
    assert process_fixes((5, north)) == {
        0: "enter",
        5: "exit",
        10: "enter",
        SECONDS_PER_DAY: "exit",
    }
    assert process_fixes((5, inside), (20, south)) == {0: "enter", 20: "exit"}


def test_deduplicates_across_batches_despite_nan_signed_zero_and_field_order(
    inbox, settings
):
    original = event(speed=math.nan, elevation=0.0, direction=None)
    inbox.add(make_message(0, original), make_message(1, original))
    inbox.add(
        make_message(
            2, dict(reversed(original.items())) | {"elevation": -0.0, "extra": 1}
        )
    )
    inbox.add(make_message(3, original | {"speed": 1.0}), make_message(4, original))
    deduplicated_df = start_deduplicating_consumer(inbox.stream(), settings).wait()
    assert_same_rows(
        deduplicated_df.select("batch_id", "speed"), [(0, math.nan), (2, 1.0)]
    )


def test_detects_heavy_hitters_when_device_count_exceeds_sketch_capacity(
    inbox, settings
):
    counts = {"flood": 20_000, "": 301, "just below": 149}
    devices = [name for name, n in counts.items() for _ in range(n)]
    devices += [f"one-off-{i}" for i in range(60_000 - len(devices))]
    for batch_id in range(3):
        inbox.add(
            *(
                make_message(i, {"device_id": name})
                for i, name in enumerate(devices[batch_id::3])
            )
        )
    inbox.add(make_message(0, None))
    heavy_hitters = start_heavy_devices(inbox.stream(), settings).wait().collect()
    assert {(row.device_id, row.n_total) for row in heavy_hitters} == {
        ("flood", 60_000),
        ("", 60_000),
    }
    assert all(
        abs(row.est_messages - counts[row.device_id]) <= 150 for row in heavy_hitters
    )


def test_publisher_and_consumer_run_concurrently(spark, settings, tmp_path):
    data_dir = append_table_files(tmp_path / "data")
    topic = FolderTopic(str(tmp_path / "topic"))
    publisher_settings = StreamSettings(
        str(tmp_path / "rejected"), str(tmp_path / "sent"), 0.1
    )
    publisher = start_publisher(
        stream_table(spark, data_dir, "location_events"), topic, publisher_settings
    )
    consumer = start_consumer(
        topic.stream(spark), replace(settings, interval_seconds=0.1)
    )
    append_table_files(
        data_dir, location_events=[event(id="good"), event(id="bad", speed=-1.0)]
    )
    assert_same_rows(
        publisher.drain().select("id", "violations"), [("bad", "speed:range")]
    )
    assert_same_rows(consumer.drain().select("id"), [("good",)])
