import re
import uuid
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from fleetwake.operators.generate import (
    SAMPLING_RANGES,
    generate_events,
    explode_requests,
)
from fleetwake.schema import VEHICLE_TYPES
from tests.support.compare import assert_same_rows
from tests.support.session import session_settings


def create_requests_df(spark, *counts):
    return spark.createDataFrame(
        list(enumerate(counts)), "request_id long, num_messages long"
    )


def test_sequence_numbers_are_contiguous_from_zero_per_request(spark):
    counts = (1, None, 4096, 4097, 0)
    expected = [
        (request_id, seq)
        for request_id, n in enumerate(counts)
        for seq in range(n or 0)
    ]
    assert_same_rows(explode_requests(create_requests_df(spark, *counts)), expected)


def test_large_request_is_distributed_across_partitions(spark):
    partition_sizes = (
        explode_requests(create_requests_df(spark, 1_000_000))
        .groupBy(spark_partition_id())
        .count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] < 250_000


@pytest.mark.usefixtures("daylight_saving_zone")
def test_events_are_well_formed_uniform_and_independent(spark):
    events = generate_events(
        create_requests_df(spark, 15_000, 5_000), seed="fixed"
    ).toPandas()
    assert events["id"].is_unique
    assert all(
        str(uuid.UUID(event_id, version=4)) == event_id for event_id in events["id"]
    )
    assert all(
        re.fullmatch("device-[0-9a-f]{8}", device_id)
        for device_id in events["device_id"]
    )
    assert not (events["device_id"].str[-8:] == events["id"].str[:8]).any()
    generated_at = datetime.fromisoformat(events["timestamp"][0]).replace(tzinfo=UTC)
    assert abs(datetime.now(UTC) - generated_at) < timedelta(minutes=5)

    for name, (low, high) in SAMPLING_RANGES.items():
        normalized = (np.sort(events[name]) - low) / (high - low)
        assert 0 <= normalized[0] and normalized[-1] <= 1
        assert np.abs(normalized - np.linspace(0, 1, len(normalized))).max() < 0.015
    correlations = events[list(SAMPLING_RANGES)].corr().to_numpy() - np.eye(
        len(SAMPLING_RANGES)
    )
    assert np.abs(correlations).max() < 0.03
    type_frequencies = events["vehicle_type"].value_counts(normalize=True).to_dict()
    assert type_frequencies == pytest.approx(
        dict.fromkeys(VEHICLE_TYPES, 0.2), abs=0.015
    )


def test_seeded_events_are_deterministic_across_partition_counts(spark):
    def collect_events(seed):
        return set(
            generate_events(create_requests_df(spark, 50, 9), seed)
            .drop("timestamp")
            .collect()
        )

    expected = collect_events("fixed")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert collect_events("fixed") == expected
    assert collect_events(None).isdisjoint(collect_events(None))
