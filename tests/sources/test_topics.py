"""Tests for Kafka and folder topics. Broker addresses are fake; no test connects to Kafka."""

import json
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from fleetwake.operators.codec import encode_events
from fleetwake.sources.topics import (
    FolderTopic,
    KafkaTopic,
    normalize_kafka_messages,
    open_topic,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import event, create_df, make_message, write_table


def test_open_topic_resolves_address_to_kafka_or_folder_topic():
    assert open_topic("kafka://a:1,b:2") == KafkaTopic("a:1,b:2", "locations")
    assert open_topic("hdfs://host/topic", "other") == FolderTopic(
        "hdfs://host/topic", "other"
    )


def test_kafka_defaults_to_earliest_offsets_and_tolerates_data_loss():
    assert KafkaTopic("a:1").read_options() == {
        "kafka.bootstrap.servers": "a:1",
        "subscribe": "locations",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }


def test_kafka_options_are_passed_to_connector():
    topic = KafkaTopic(
        "a:1", "other", {"startingOffsets": "latest", "kafka.client.id": "me"}
    )
    read_opts = {
        "startingOffsets": "latest",
        "failOnDataLoss": "true",
        "maxOffsetsPerTrigger": "9",
    }
    assert read_opts.items() <= topic.read_options(True, 9).items()
    write_opts = {"topic": "other", "kafka.acks": "all", "kafka.client.id": "me"}
    assert write_opts.items() <= topic.write_options().items()


def test_kafka_uses_given_starting_offsets_and_falls_back_to_earliest():
    starting_offsets = KafkaTopic("a:1").read_options(positions={1: 2**40})[
        "startingOffsets"
    ]
    assert json.loads(starting_offsets) == {"locations": {"0": -2, "1": 2**40, "2": -2}}


def test_folder_topic_pushes_down_offset_filters(spark, tmp_path):
    rows = [
        make_message(offset, None, partition=n) for n in range(3) for offset in (76, 77)
    ]
    write_table(tmp_path / "messages.parquet", "topic_messages", rows)
    writer = (
        FolderTopic(str(tmp_path)).stream(spark, positions={0: 77, 1: 78}).writeStream
    )
    query = writer.trigger(availableNow=True).start(format="memory", queryName="unread")
    query.awaitTermination()
    unread_df = spark.table("unread").select("partition", "offset")
    assert_same_rows(unread_df, [(0, 77), (2, 76), (2, 77)])
    spark.catalog.dropTempView("unread")
    scan = (
        query._jsq.streamingQuery()
        .lastExecution()
        .executedPlan()
        .collectLeaves()
        .head()
    )
    assert "GreaterThanOrEqual(offset,77)" in scan.metadata().apply("PushedFilters")


def test_publish_passes_keys_and_values_to_connector(spark, monkeypatch):
    format_calls = []
    original_format = DataFrameWriter.format

    def use_noop_format(writer, name):
        format_calls.append((name, writer._df.dtypes))
        return original_format(writer, "noop").mode("append")

    monkeypatch.setattr(DataFrameWriter, "format", use_noop_format)
    df = encode_events(create_df(spark, "location_events", [event(), event()]))
    n_computed = spark.sparkContext.accumulator(0)
    df = df.mapInArrow(
        lambda batches: (n_computed.add(len(batch)) or batch for batch in batches),
        df.schema,
    )
    assert KafkaTopic("a:1").publish(df).n_messages == n_computed.value == 2
    assert format_calls == [("kafka", [("key", "binary"), ("value", "binary")])]


@pytest.mark.usefixtures("daylight_saving_zone")
def test_kafka_timestamps_are_normalized_to_utc(spark):
    df = spark.sql(
        "SELECT TIMESTAMP '2025-03-09 02:30:00Z' AS timestamp, 0 AS timestampType"
    )
    expected = {"timestamp": datetime(2025, 3, 9, 2, 30), "timestamptype": 0}
    assert normalize_kafka_messages(df).first().asDict() == expected


def test_folder_topic_publish_is_idempotent_per_delivery_id(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    messages_df = encode_events(
        create_df(spark, "location_events", [event(id=str(i)) for i in range(30)])
    )
    for delivery_id in ("first", "first", None):
        assert topic.publish(messages_df, delivery_id).n_messages == 30
    stored_df = topic.read(spark)
    assert stored_df.count() == 60
    assert stored_df.select("key", "partition").distinct().count() == 30
    assert {row.partition for row in stored_df.collect()} == {0, 1, 2}
