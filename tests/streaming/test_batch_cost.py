"""Tests that a stateful micro-batch reads only the state it can affect, not the full history."""

import pytest

from fleetwake.sources.tables import stream_table
from fleetwake.sources.topics import stream_messages
from fleetwake.streaming.confirmations import start_delivery_confirmation
from fleetwake.streaming.geofencing import start_zone_transitions
from fleetwake.streaming.runner import StreamSettings
from fleetwake.streaming.sessions import start_device_sessions, start_silence_alerts
from tests.support.session import count_records_read
from tests.support.tables import (
    append_table_files,
    at,
    event,
    create_df,
    make_message,
    zone,
)

SECONDS_PER_DAY = 86_400


def start(kind, spark, data_dir, work_dir):
    messages_df = stream_messages(spark, data_dir)
    settings = StreamSettings.catch_up(spark, work_dir)
    if kind == "zones":
        zones_df = create_df(
            spark, "geofences", [zone(1, [(0, 19), (0, 21), (15, 21), (15, 19)])]
        )
        return start_zone_transitions(messages_df, zones_df, settings)
    if kind == "confirmations":
        reports_df = stream_table(spark, data_dir, "delivery_reports")
        return start_delivery_confirmation(reports_df, messages_df, settings)
    return {"sessions": start_device_sessions, "silence": start_silence_alerts}[kind](
        messages_df, settings
    )


def generate_history(n_days):
    """Generate ``n_days`` of messages and delivery reports, ending at ``at(0)``.

    Three devices report every six hours, alternating between inside and outside the zone.
    """
    messages, reports = [], []
    for step in range(-4 * n_days, 1):
        for device in ("device", "second", "third"):
            seconds = step * SECONDS_PER_DAY // 4
            offset = len(messages)
            payload = event(seconds, device_id=device, latitude=10.0 + 40 * (step % 2))
            messages.append(make_message(offset, payload, seconds))
            ack = {"event_id": "event", "reported_at": at(seconds), "offset": offset}
            reports += [ack | {"partition": 0}, ack | {"partition": 1}]
    return {"topic_messages": messages, "delivery_reports": reports}


@pytest.mark.parametrize("kind", ["sessions", "silence", "zones", "confirmations"])
def test_records_read_per_batch_do_not_grow_with_history(spark, tmp_path, kind):
    records_read = []
    for n_days in (3, 30):
        data_dir = tmp_path / f"data-{n_days}"
        work_dir = str(tmp_path / f"work-{n_days}")
        start(
            kind,
            spark,
            append_table_files(data_dir, **generate_history(n_days)),
            work_dir,
        ).wait()
        updated_dir = append_table_files(
            data_dir, topic_messages=[make_message(10**6, event(60), 60)]
        )
        query = start(kind, spark, updated_dir, work_dir).query
        query.awaitTermination()
        records_read.append(count_records_read(spark, job_group=query.runId))
    assert 0 < records_read[1] <= records_read[0]
