import math

import pytest
from pyspark.errors import SparkRuntimeException

from fleetwake.operators.validate import flag_events, require_valid, split_events
from fleetwake.sources.tables import read_table
from tests.support.tables import event, create_df, write_tables

VALIDATION_CASES = [
    (
        {"latitude": -90.0, "longitude": 180.0, "direction": 359.999999, "speed": -0.0},
        "",
    ),
    ({"speed": math.inf, "elevation": math.nan}, ""),
    ({"id": "", "timestamp": "no fix", "vehicle_type": "tram"}, ""),
    ({"latitude": 90.000001, "device_id": None}, "latitude:range,device_id:missing"),
    ({"longitude": math.nan, "speed": math.nan}, "longitude:range,speed:range"),
    ({"id": None, "elevation": None}, "id:missing,elevation:missing"),
    ({"speed": -0.01, "direction": 360.0}, "speed:range,direction:range"),
]


def test_flag_events_reports_all_violations(spark):
    events_df = create_df(
        spark,
        "location_events",
        [event(**overrides) for overrides, _ in VALIDATION_CASES],
    )
    actual = [
        (row.is_valid, row.violations) for row in flag_events(events_df).collect()
    ]
    assert actual == [
        (not violations, violations) for _, violations in VALIDATION_CASES
    ]


def test_strict_validation_fails_even_if_no_column_is_read(spark):
    assert require_valid(create_df(spark, "location_events", [event()])).count() == 1
    with pytest.raises(SparkRuntimeException, match="bad: speed:range"):
        require_valid(
            create_df(spark, "location_events", [event(id="bad", speed=-1.0)])
        ).count()


def test_rejects_nan_omitted_from_parquet_statistics(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, location_events=[event(), event(latitude=math.nan)]
    )
    valid_df, invalid_df = split_events(read_table(spark, data_dir, "location_events"))
    assert (valid_df.count(), invalid_df.count()) == (1, 1)
