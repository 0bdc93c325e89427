from datetime import datetime, timedelta

import pytest

from fleetwake.functions import clock

pytestmark = pytest.mark.usefixtures("daylight_saving_zone")

TIMES = [
    datetime(2025, 3, 9, 2, 30, 7),
    datetime(2025, 11, 2, 1, 30, 0, 120000),
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(9999, 12, 31, 23, 59, 59, 1),
]


def evaluate(spark, column, values, value_type="timestamp_ntz"):
    df = spark.createDataFrame([(value,) for value in values], f"value {value_type}")
    return [row[0] for row in df.select(column).collect()]


def test_iso_timestamp_matches_python_and_round_trips(spark):
    assert evaluate(spark, clock.format_iso_timestamp("value"), TIMES) == [
        time.isoformat() for time in TIMES
    ]
    assert (
        evaluate(spark, clock.event_time(clock.format_iso_timestamp("value")), TIMES)
        == TIMES
    )


def test_event_time_is_null_for_invalid_or_malformed_timestamps(spark):
    invalid_values = [
        *(None, "", "no fix", "1741720774000", "2025-03-11", "11/03/2025 17:06"),
        *("2025-02-30T00:00:00", "2025-03-01T24:00:00", "2025-03-01T23:59:60"),
        *("2025-03-01 10:00:00", " 2025-03-01T10:00:00", "2025-03-01T10:00:00\n"),
        *(
            "2025-03-01T10:00:00Z",
            "2025-03-01T10:00:00+02:00",
            "2025-03-01T10:00:00.123",
        ),
        *("2025-3-1T10:00:00", "0000-01-01T00:00:00"),
    ]
    assert evaluate(spark, clock.event_time("value"), invalid_values, "string") == [
        None
    ] * len(invalid_values)


def test_path_timestamp_round_trips_at_second_precision(spark):
    path_timestamp = clock.format_path_timestamp("value")
    assert evaluate(spark, path_timestamp, TIMES) == [
        f"{time:%Y%m%d_%H%M%S}" for time in TIMES
    ]
    truncated_times = [time.replace(microsecond=0) for time in TIMES]
    assert (
        evaluate(spark, clock.parse_path_timestamp(path_timestamp), TIMES)
        == truncated_times
    )


def test_epoch_micros_round_trips_exactly(spark):
    micros = [
        (time - datetime(1970, 1, 1)) // timedelta(microseconds=1) for time in TIMES
    ]
    assert evaluate(spark, clock.epoch_micros("value"), TIMES) == micros
    assert evaluate(spark, clock.from_epoch_micros("value"), micros, "long") == TIMES


def test_timestamps_round_down_to_bucket_start(spark):
    hours = [time.replace(minute=0, second=0, microsecond=0) for time in TIMES]
    assert evaluate(spark, clock.hour_start("value"), TIMES) == hours
    assert (
        evaluate(
            spark, clock.slot_start(clock.time_bucket_index("value", 3600), 3600), TIMES
        )
        == hours
    )
