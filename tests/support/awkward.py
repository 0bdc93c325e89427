"""Generate small edge-case tables with ties, boundary values, nulls, duplicates and bad records.

All data is synthetic, including the deliberately corrupted payloads.
"""

import json
import math
import random

from fleetwake.schema import EVENT_FIELDS
from tests.support.tables import at, event, make_message, zone

# Covers the equator and prime meridian, the antimeridian, a pole, and a typical location.
BASE_COORDINATES = [(0.0, 0.0), (-16.75, 180.0), (90.0, 30.0), (47.25, 14.5)]
# Grid positions are exactly representable as floats, so they hit zone edges and tie on distance.
GRID_STEP_DEGREES = 2.0**-11
# Intervals between events, at and around every threshold used by the jobs.
EVENT_INTERVALS_SECONDS = [0, 0.000001, 1, 10, 29.999999, 30, 30, 30, 60, 60, 90, 180]
PAUSE_DURATIONS_SECONDS = [600, 600.000001, 1800, 1800.000001, 3600, 3600.001]
DELAYS_SECONDS = [0, 0, 0, 0.25, 5, 5, -300, -300.001, 600, 600.001, 90_000]

EDGE_CASE_VALUES = {
    "id": [
        None,
        "",
        "hot",
        "hot",
        "hot",
        "Hot",
        "é",
        "e\u0301",
        "\U0001f68c",
        'a"b\\c\n',
    ],
    "timestamp": [
        None,
        "",
        "no fix",
        "2025-02-30T00:00:00",
        "2025-03-09T24:00:00",
        "2025-03-09T23:59:60",
        "2025-03-09 02:30:00",
        "2025-03-09T02:30:00Z",
        "2025-03-09T02:30:00.5",
        "2025-03-09T02:30:00\n",
        "0000-01-01T00:00:00",
        "1500-03-01T00:00:00",
        "1969-12-31T23:59:59.999999",
        "2061-03-09T02:30:00",
    ],
    "latitude": [None, math.nan, math.inf, -90.0, 90.000001, 91.0, -0.0, 85.05],
    "longitude": [None, math.nan, 180.0, -180.0, -180.5, 180.000001, -0.0],
    "elevation": [None, math.nan, -math.inf, -0.0, 0.0, 1e-30],
    "speed": [None, math.nan, math.inf, -1.0, -1e-50, 1.0, 50.0, 0.0],
    "direction": [None, math.nan, 360.0, 359.999999, -0.5, 0.0],
    "device_id": [None, "", "Device-0", "device-0 ", "\uff5e", "\U0001f68c"],
    "vehicle_type": [None, "", "Car", "tram", "vélo"],
}

REQUEST_BODIES = [
    *(f'{{"num_messages": {count}}}' for count in (1, 7, 40.0, '" 25 "', "true", 5000)),
    *(
        f'{{"num_messages": {count}}}'
        for count in (0, -3, 5.5, '"ten"', "null", "false", "[3]")
    ),
    *("{}", "null", "[]", '""', "0", "false", '{"options": {"num_messages": 3}}'),
    *(
        None,
        "",
        "7",
        "[7]",
        '{"num_messages": 3',
        '{"num_messages": 3} ok',
        "{'num_messages': 3}",
    ),
    '{"num_messages": 0, "num_messages": 2}',
]


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    events = _generate_events(rng)
    messages = _generate_messages(rng, events)
    return {
        "location_events": [fields for _, fields in events],
        "stored_locations": _generate_stored_locations(rng, events),
        "topic_messages": messages,
        "delivery_reports": _generate_delivery_reports(rng, events, messages),
        "consumer_batches": _batches(rng, messages),
        "produce_requests": [
            {"request_id": request_id, "received_at": at(request_id), "body": body}
            for request_id, body in enumerate(REQUEST_BODIES)
        ],
        "producer_runs": _generate_producer_runs(rng),
        "geofences": _zones(rng),
    }


def _offset_coordinates(origin, north, east):
    longitude = origin[1] + east * GRID_STEP_DEGREES * (4096 if origin[0] == 90 else 1)
    wrapped = longitude if abs(longitude) <= 180 else (longitude + 180) % 360 - 180
    return min(origin[0] + north * GRID_STEP_DEGREES, 90.0), wrapped


def _generate_events(rng):
    """Return (true time in seconds, event) pairs, skewed so one device sends about a third."""
    events = []
    for device in range(20):
        seconds, north, east, speed = 0, 0, 0, 30.0
        for _ in range(400 if device == 0 else 40):
            seconds += rng.choice(
                PAUSE_DURATIONS_SECONDS
                if rng.random() < 0.1
                else EVENT_INTERVALS_SECONDS
            )
            speed = rng.choice([0.0, 0.5, 30.0, 70.0]) if rng.random() < 0.2 else speed
            max_step = rng.choice([1, 1, 12]) if speed >= 1 else 0
            north, east = (
                int(0.8 * n) + rng.randint(-max_step, max_step) for n in (north, east)
            )
            latitude, longitude = _offset_coordinates(
                BASE_COORDINATES[device % 4], north, east
            )
            fields = event(
                seconds,
                id=f"event-{len(events)}",
                latitude=latitude,
                longitude=longitude,
                elevation=rng.uniform(0, 900),
                speed=speed,
                device_id=f"device-{device}",
                vehicle_type=("car", "bus", "truck")[device % 3],
            )
            for _ in range(rng.choice([1] * 8 + [2, 3])):
                mutated_fields = rng.sample(
                    EVENT_FIELDS, rng.choice([0] * 7 + [1, 1, 2])
                )
                events.append(
                    (
                        seconds,
                        fields
                        | {n: rng.choice(EDGE_CASE_VALUES[n]) for n in mutated_fields},
                    )
                )
    return events + [(0, dict.fromkeys(EVENT_FIELDS))] * 3


def _generate_stored_locations(rng, events):
    rows = []
    for _, fields in rng.sample(events, len(events) * 9 // 10):
        batch_id = rng.choice([0, 1, 2, 4, 5, 7, 8, 99])
        for replay_delay in (0, 7) if batch_id == 4 else (0,):
            written_at = at(batch_id**3 * 1800 + replay_delay)
            rows.append(fields | {"batch_id": batch_id, "written_at": written_at})
    return rows


def _generate_payload(rng, fields):
    text = json.dumps(fields)
    if rng.random() < 0.8:
        return text.encode()
    valid_json = json.dumps(event(id="plain"))
    corrupted = [
        *(
            "",
            " \n",
            "null",
            "{}",
            "[]",
            "ping",
            "7",
            text[: rng.randrange(1, len(text))],
        ),
        *(
            f"[{text}]",
            f"[{text}, {text}]",
            json.dumps(text),
            json.dumps([text]),
            f"{text} ok",
        ),
        valid_json.replace('"', "'"),
        json.dumps(fields, indent=2, sort_keys=True),
        text.replace('"speed"', '"Speed"'),
        f'[{valid_json.replace("30.0", chr(34) + "-1.5" + chr(34)).replace("id", "ID")}]',
        *(
            f'{text[:-1]}, "speed": {value}}}'
            for value in ("2", "null", '"fast"', '"NaN"', "1e39")
        ),
        *(
            json.dumps(fields | {"elevation": value})
            for value in ("1.5", True, [1], {"m": 1})
        ),
        json.dumps(
            fields | {"device_id": 7, "unit": {"id": 1}, "flags": [], "on": False}
        ),
    ]
    invalid_utf8 = text.encode().replace(b"car", b"v\xe9lo")
    return rng.choice([None, invalid_utf8, *map(str.encode, corrupted)])


def _generate_messages(rng, events):
    messages, next_offset = [], [0, 2**32, 2**40, 5]
    for seconds, fields in sorted(
        rng.sample(events, len(events) * 4 // 5), key=lambda e: e[0]
    ):
        partition = rng.choice([0, 0, 1, 2, 3])
        next_offset[partition] += rng.choice([1] * 20 + [2, 9, 2**35])
        key = rng.choice([fields["id"]] * 20 + [None, "", "other"])
        messages.append(
            make_message(
                next_offset[partition],
                _generate_payload(rng, fields),
                seconds + rng.choice(DELAYS_SECONDS),
                partition=partition,
                key=None if key is None else key.encode(),
            )
        )
    return messages


def _generate_delivery_reports(rng, events, messages):
    reports = []
    for message in rng.sample(messages, len(messages) // 2):
        ack_delay = at(rng.choice([0, 0.2, 0.2, 600, 600.001, -0.001])) - at(0)
        reports.append(
            {
                "event_id": (message["key"] or b"").decode(),
                "reported_at": message["timestamp"] + ack_delay,
                "partition": rng.choice([message["partition"]] * 15 + [None]),
                "offset": rng.choice(
                    [message["offset"]] * 15 + [None, message["offset"] + 1]
                ),
            }
        )
    for _, fields in rng.sample(events, 300):
        for _ in range(rng.choice([1, 1, 3])):
            error = rng.choice(["timed out", "Timed out", "", None])
            reported_at = at(rng.choice([0, 3599.999999, 3600, 5400]))
            reports.append(
                {
                    "event_id": fields["id"] or "",
                    "reported_at": reported_at,
                    "error": error,
                }
            )
    return reports + rng.sample(reports, 50)


def _batches(rng, messages):
    """Generate consumer batches with overlapping, empty and very large offset ranges.

    Batches commit out of order, and partition 3 has no batches.
    """
    rows = []
    for partition in (0, 1, 2):
        offsets = sorted(m["offset"] for m in messages if m["partition"] == partition)
        for batch_id in range(12):
            start = batch_id * len(offsets) // 16
            end = start if batch_id == 10 else start + rng.choice([0, 5, 12, 30])
            is_committed = batch_id != 11 and (batch_id, partition) != (6, 1)
            committed_at = at(batch_id * 1800 + rng.choice([0, 1, 9000]))
            rows.append(
                {
                    "batch_id": batch_id,
                    "partition": partition,
                    "start_offset": offsets[start],
                    "end_offset": offsets[end],
                    "planned_at": at(batch_id * 1800),
                    "committed_at": committed_at if is_committed else None,
                }
            )
    return rows


def _generate_producer_runs(rng):
    rows = []
    for run in range(60):
        request_id = rng.choice([None, 999, *range(len(REQUEST_BODIES))])
        for worker in range(rng.choice([1, 1, 3])):
            seconds = rng.choice(
                [None, 0, -0.005, 0.005, 1.005, 2.675, 8, 40, 0.000003]
            )
            rows.append(
                {
                    "run_id": f"run-{run}",
                    "worker": worker,
                    "request_id": request_id,
                    "n_rows": rng.choice([None, 0, 1, 7, 10, 10**12]),
                    "started_at": at(run),
                    "ended_at": None if seconds is None else at(run + seconds),
                }
            )
    return rows + rng.sample(rows, 10)


def _zones(rng):
    """Generate random, often self-intersecting grid polygons, plus very large and invalid ones."""
    rings = [None, [], [(0, 0), (1, 1)], [(0, 0), (1, 1), (0, 0)]]
    rings += [[(-1, -1), (1, None), (1, 1), (-1, 1)]]
    rings += [[(-1, -1), None, (1, 0), (-1, 1)], [(0, 0), (0, 1), (0, 2)], [(0, 0)] * 4]
    rings += [
        [(-90, -180), (-90, 180), (90, 180), (90, -180)],
        [(-5, -5), (60, 10), (40, 30)],
    ]
    for y, x in BASE_COORDINATES * 4:
        size = rng.choice([2, 4, 20])
        vertices = [
            (
                y + rng.randint(-size, size) * GRID_STEP_DEGREES,
                x + rng.randint(-size, size) * GRID_STEP_DEGREES,
            )
            for _ in range(rng.choice([3, 4, 12]))
        ]
        rings.append(vertices + vertices[: rng.choice([0, 1])])
    return [
        zone(i, ring, rng.choice([None, 30.0, 50.0])) for i, ring in enumerate(rings)
    ]
