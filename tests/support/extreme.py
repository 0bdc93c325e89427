"""Small synthetic test tables with boundary values for each data type."""

import math
import random
from datetime import datetime

from tests.support.tables import make_message, zone

MAX_LONG = 2**63 - 1
EXTREME_OFFSETS = [-5, 0, 1, 2, 2**53 + 1, 2**53 + 2, 2**62, MAX_LONG - 1, MAX_LONG]
EXTREME_TIMESTAMPS = [
    datetime(1, 1, 2),
    datetime(1582, 10, 10),
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(1970, 1, 1),
    datetime(2025, 3, 11),
    datetime(9999, 12, 30),
]
EXTREME_VALUES = {
    "id": ["a", "b", "\0", "x" * 70_000, "_a/b=c%", None],
    "timestamp": [
        *("0001-01-01T00:10:00", "0001-01-01T00:11:00", "1582-10-10T00:00:00"),
        *("1969-12-31T23:59:50", "1970-01-01T00:00:10"),
        *("9999-12-31T23:45:00", "9999-12-31T23:49:59.999999"),
    ],
    "latitude": [90.0, -90.0, 0.0, 1e-40, -1e-40, 89.99999],
    "longitude": [180.0, -180.0, 0.0, -1e-40, 179.99999],
    "elevation": [5e-324],
    "speed": [0.0, 0.5, 1e-44],
    "direction": [0.0, 359.9999999999],
    "device_id": ["d", "\0", "e" * 70_000, "NULL", "'"],
    "vehicle_type": ["car", "bus", None],
}


def generate_extreme_tables():
    rng = random.Random(1)

    def random_event(max_value):
        options = EXTREME_VALUES | {
            "elevation": [5e-324, max_value, -max_value],
            "speed": [*EXTREME_VALUES["speed"], max_value],
        }
        return {name: rng.choice(values) for name, values in options.items()}

    def random_timestamps(*columns):
        return {name: rng.choice(EXTREME_TIMESTAMPS) for name in columns}

    keys = [b"\xff\xfe", b"\xff\xfd", b"a", b"\0"]
    offset_ranges = [
        (0, 0, MAX_LONG),
        (7, 5, 2),
        (7, 0, 2**53 + 2),
        (99, 0, 4),
        (10, -9, 1),
    ]
    request_bodies = {
        -MAX_LONG: "{}",
        0: "[" * 5000,
        MAX_LONG: '{"num_messages": "\\u0033"}',
    }
    return {
        "location_events": [random_event(1e300) for _ in range(60)],
        "stored_locations": [
            random_event(3e38)
            | {"batch_id": rng.choice([-1, 3, MAX_LONG])}
            | random_timestamps("written_at")
            for _ in range(200)
        ],
        "topic_messages": [
            make_message(
                offset, random_event(1e308), partition=partition, key=rng.choice(keys)
            )
            | random_timestamps("timestamp")
            for partition in (*range(12), 2**31 - 1)
            for offset in EXTREME_OFFSETS
        ],
        "delivery_reports": [
            {"event_id": event_id, "partition": 0, "offset": 1, "error": error}
            | random_timestamps("reported_at")
            for event_id, error in [("a", None), *[("b", "x" * 5000), ("\0", "")] * 5]
        ],
        "consumer_batches": [
            dict(
                zip(
                    ("batch_id", "partition", "start_offset", "end_offset"),
                    (batch_id, *offset_range),
                )
            )
            | random_timestamps("planned_at", "committed_at")
            for batch_id, offset_range in enumerate(offset_ranges)
        ],
        "produce_requests": [
            {"request_id": request_id, "body": body} | random_timestamps("received_at")
            for request_id, body in request_bodies.items()
        ],
        "producer_runs": [
            {
                "run_id": str(run),
                "worker": -1,
                "request_id": MAX_LONG,
                "n_rows": 2 ** (2 * run),
            }
            | random_timestamps("started_at", "ended_at")
            for run in range(27)
        ],
        "geofences": [
            zone(1, [(-1e6, -1e6), (1e6, 0), (0, 1e6)], math.nan),
            zone(2, [(0, 0), (math.nan, 1), (1, 1), (1, 0)]),
            zone(3, [(0, 0), (math.inf, 1), (1, 0)]),
            zone(4, [(100, 200), (101, 200), (100, 201)]),
            zone(-MAX_LONG, [(0, 0), (1e-12, 0), (0, 1e-12)], -1.0),
        ],
    }
