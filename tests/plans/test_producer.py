"""Producer tests. All request bodies, including the malformed ones, are synthetic."""

import json
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, count_distinct, isnull

from fleetwake.plans.producer import deliveries, publish
from fleetwake.plans.producer.requests import parse_requests
from fleetwake.sources.delivery_log import DeliveryLog
from fleetwake.sources.folders import Folder
from fleetwake.sources.tables import read_table
from fleetwake.sources.topics import FolderTopic
from fleetwake.sources.versions import VersionedTable
from fleetwake.sources.workspace import get_checkpoint_dir
from fleetwake.sqltext import load_sql
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.session import new_job_group, count_records_read
from tests.support.tables import at, event, create_df, write_tables

# Raw num_messages text mapped to the expected parsed count (None if rejected).
MESSAGE_COUNT_CASES = {
    "1e2": 100,
    "9223372036854775807": 2**63 - 1,
    "9007199254740993.0": 2**53 + 1,
    '"\\t007 "': 7,
    '"true"': None,
    '"1,000"': None,
    '"2 5"': None,
    '""': None,
    "9223372036854775808": None,
    '"9223372036854775808"': None,
    "1e999999999": None,
    "0.999": None,
    "0.9999999999999999999": None,
    "1.0000000000000000001": None,
    "1." + "0" * 60: 1,
    "1200e-2": 12,
    "0.025E+3": 25,
    "125e-2": None,
    "-3": None,
    "0e5": None,
    "NaN": None,
    "01": None,
    "3,": None,
    '{"num_messages": 3}': None,
    '3, "num_messages": null': None,
    '"x", "num_messages": 4': 4,
    '4, "other": {"a": 1, "a": 2}': 4,
}
REQUEST_BODY_CASES = {
    " [ ] ": 10,
    "0.0": 10,
    '{"Num_Messages": 3}': 10,
    '"{}"': None,
    '"s"': None,
}
REQUEST_BODY_CASES |= dict.fromkeys(
    [" ", "true", "{}, {}", "{}]", "{} {}", "null null", "nul", "1e-400"]
)


def test_parse_requests_handles_edge_cases(spark):
    cases = {
        f'{{"num_messages": {text}}}': n for text, n in MESSAGE_COUNT_CASES.items()
    } | REQUEST_BODY_CASES
    rows = [{"request_id": i, "body": body} for i, body in enumerate(cases)]
    parsed_rows = parse_requests(create_df(spark, "produce_requests", rows)).collect()
    assert {body: row.num_messages for body, row in zip(cases, parsed_rows)} == cases
    assert [row.accepted for row in parsed_rows] == [
        n is not None for n in cases.values()
    ]
    assert [row.used_default for row in parsed_rows] == [
        n == 10 for n in cases.values()
    ]


@pytest.mark.parametrize(
    "job", [publish.produce_requested_events, publish.generate_requested_events]
)
def test_each_accepted_request_produces_requested_event_count(spark, awkward_dir, job):
    events_df = job(spark, awkward_dir).dropna()
    first_run, second_run = (
        sorted(events_df.select("timestamp").collect()) for _ in range(2)
    )
    assert first_run == second_run and len(set(first_run)) == len(first_run)
    counts_df = events_df.groupBy("request_id").agg(
        F.count("*").alias("n_rows"),
        count_distinct("id").alias("n_ids"),
        (F.max("seq") + 1).alias("n_numbered"),
    )
    sql = f"""
        SELECT request_id, num_messages AS n_rows, n_rows AS n_ids, n_rows AS n_numbered
        FROM ({load_sql("request_decisions")}) WHERE accepted
    """
    assert assert_matches_sql(counts_df, sql, awkward_dir) > 10


def test_produce_defaults_to_ten_events_keyed_by_id(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    report = publish.produce(spark, topic)
    assert (report.n_published, publish.produce(spark, topic, 1).n_published) == (10, 1)
    assert report.messages_per_second == pytest.approx(10 / report.seconds)
    ids_by_key = {
        row.key.decode(): json.loads(row.value)["id"]
        for row in topic.read(spark).collect()
    }
    assert len(ids_by_key) == 11 and list(ids_by_key) == list(ids_by_key.values())


@pytest.mark.parametrize("count", [0, -1, 5.5, "3", True, None])
def test_produce_rejects_invalid_count(spark, count):
    with pytest.raises(ValueError, match="positive integer"):
        publish.produce(spark, Mock(), count)


def test_delivery_failure_is_logged_and_raised(spark, caplog):
    topic = Mock(**{"publish.side_effect": OSError("no broker")})
    with pytest.raises(OSError, match="no broker"):
        publish.produce(spark, topic)
    assert "failed" in caplog.text


def test_failed_send_is_persisted_for_retry(spark, tmp_path):
    failing_topic = Mock(**{"publish.side_effect": OSError("no broker")})
    with pytest.raises(OSError, match="no broker"):
        publish.produce(spark, failing_topic, 3, log=DeliveryLog(spark, str(tmp_path)))
    retried_df = deliveries.retry_failed_deliveries(spark, str(tmp_path))
    assert_same_rows(
        retried_df.select("n_failures", "last_error"), [(1, "OSError: no broker")] * 3
    )


def test_failed_send_does_not_block_others_and_is_republished_once(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    log = DeliveryLog(spark, f"{tmp_path}/log")

    def publish_or_fail_on_key(messages_df):
        return topic.publish(
            messages_df.filter(assert_true(col("key") != b"late").isNull())
        )

    rows = [
        event(0),
        event(3600, id="late"),
        event(3600, id="late"),
        event(timestamp="no fix"),
    ]
    events_df = create_df(spark, "location_events", [*rows, event(speed=-1.0)])
    report = publish.publish_events(
        events_df, Mock(publish=publish_or_fail_on_key), f"{tmp_path}/rejected", log
    )
    assert (report.n_published, report.n_failed, report.n_rejected) == (2, 2, 1)
    assert (log.reports().count(), topic.read(spark).count()) == (4, 2)
    unmatched_table = VersionedTable(spark, f"{tmp_path}/unmatched")
    for n_undelivered in (1, 0):
        retry_report = deliveries.republish_undelivered(
            log.failed_events(), log.reports(), topic, unmatched_table, log
        )
        assert retry_report.n_published == n_undelivered


def mock_failing_topic(topic, failing_key):
    def publish_or_fail_on_key(messages_df):
        return topic.publish(
            messages_df.filter(assert_true(col("key") != failing_key).isNull())
        )

    return Mock(**{"publish.side_effect": publish_or_fail_on_key})


def test_split_retry_reads_progressively_fewer_rows(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    log = DeliveryLog(spark, f"{tmp_path}/log")
    clock_skew_rows = [event(-3600 * hour) for hour in range(1, 17)]
    rows = [
        event(3600 * (n % 16), id=f"hour {n % 16}") for n in range(1600)
    ] + clock_skew_rows
    events_df = read_table(
        spark, write_tables(tmp_path, location_events=rows), "location_events"
    )
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    failing_topic = mock_failing_topic(topic, b"hour 5")
    checkpoints_before = checkpoint_dir.names()
    with new_job_group(spark) as job_group:
        report = publish.send_with_split_retry(events_df, failing_topic, log)
    assert (report.n_published, report.n_failed) == (1516, 100)
    assert count_records_read(spark, job_group) < 13 * len(rows)
    assert failing_topic.publish.call_count == 9
    assert checkpoint_dir.names() == checkpoints_before


@pytest.mark.parametrize("n_copies", [0, 1, 40])
def test_only_hours_with_undeliverable_message_are_marked_failed(
    spark, tmp_path, n_copies
):
    topic = FolderTopic(f"{tmp_path}/topic")
    log = DeliveryLog(spark, f"{tmp_path}/log")
    topic.prepare(spark)
    sent = [event(0, id=""), event(7200), event(7200)]
    failed = [event(3600), event(timestamp="", id="refused"), event(timestamp="no fix")]
    failed += [event(3600, id="refused")] * n_copies
    rejected = [event(id=None), event(timestamp=None)]
    if not n_copies:
        sent = failed = []
    events_df = create_df(spark, "location_events", sent + failed + rejected)
    report = publish.publish_events(
        events_df, mock_failing_topic(topic, b"refused"), f"{tmp_path}/bad", log
    )
    assert (report.n_published, report.n_failed, report.n_rejected) == (
        len(sent),
        len(failed),
        2,
    )
    expected_outcomes = [(row["id"], True) for row in sent] + [
        (row["id"], False) for row in failed
    ]
    assert_same_rows(
        log.reports().select("event_id", isnull("error")), expected_outcomes
    )
    assert_same_rows(log.failed_events(), [tuple(row.values()) for row in failed])
    keys_df = topic.read(spark).select(col("key").cast("string"))
    assert_same_rows(keys_df, [(row["id"],) for row in sent])


def test_incremental_report_read_skips_earlier_files(spark, tmp_path):
    log = DeliveryLog(spark, f"{tmp_path}/the log")
    log.record(
        create_df(spark, "location_events", [event(id="a")]), OSError("no broker")
    )
    earlier_files = log.reports().inputFiles()
    earlier_sends = log.sends()
    assert_same_rows(log.reports(after=earlier_sends), [])
    log.record(
        create_df(
            spark, "location_events", [event(id="a"), event(id="a"), event(id="")]
        )
    )
    new_reports_df = log.reports(after=earlier_sends)
    assert_same_rows(
        new_reports_df.select("event_id", "error"),
        [("a", None), ("a", None), ("", None)],
    )
    assert new_reports_df.schema == log.reports().schema
    assert set(new_reports_df.inputFiles()) == set(log.reports().inputFiles()) - set(
        earlier_files
    )


def test_retry_does_not_duplicate_rejected_rows(spark, tmp_path):
    events_df = create_df(
        spark, "location_events", [event(), event(speed=-1.0), event(speed=-1.0)]
    )
    with pytest.raises(OSError):
        publish.publish_events(
            events_df, Mock(**{"publish.side_effect": OSError}), f"{tmp_path}/bad"
        )
    publish.publish_events(
        events_df, FolderTopic(f"{tmp_path}/topic"), f"{tmp_path}/bad"
    )
    assert spark.read.parquet(f"{tmp_path}/bad").count() == 2


def test_valid_events_are_encoded_as_key_and_json_payload(spark, tmp_path):
    valid_rows = [event(id='é"', latitude=1e-5), event(id="", direction=359.999999)]
    data_dir = write_tables(
        tmp_path, location_events=[*valid_rows, event(device_id=None)]
    )
    encoded_rows = publish.encode_location_events(spark, data_dir).collect()
    actual = {row.key: list(json.loads(row.value).items()) for row in encoded_rows}
    assert actual == {row["id"]: list(row.items()) for row in valid_rows}


def test_published_and_rejected_counts_sum_to_input_count(spark, awkward_dir, tmp_path):
    events_df = read_table(spark, awkward_dir, "location_events")
    topic = FolderTopic(f"{tmp_path}/topic")
    report = publish.publish_events(events_df, topic, f"{tmp_path}/rejected")
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected").filter("violations <> ''")
    assert report.n_rejected == rejected_df.count() > 0
    assert (
        report.n_published == publish.encode_location_events(spark, awkward_dir).count()
    )
    assert report.n_published + report.n_rejected == events_df.count()


def test_undelivered_ids_without_valid_event_are_reported_as_unmatched(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        location_events=[event(id="valid"), event(id="invalid", speed=None)],
        delivery_reports=[
            {"event_id": event_id, "reported_at": at(0), "error": "timed out"}
            for event_id in ("valid", "invalid", "unknown")
        ],
    )
    retried_df = deliveries.retry_failed_deliveries(spark, data_dir, f"{tmp_path}/work")
    unmatched_df = spark.read.parquet(f"{tmp_path}/work/unmatched/version-1")
    assert_same_rows(retried_df.select("id"), [("valid",)])
    assert_same_rows(unmatched_df.select("id"), [("invalid",), ("unknown",)])
