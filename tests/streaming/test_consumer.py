import logging
import os
import time
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fleetwake.sources.batches import BatchTable
from fleetwake.sources.landed import read_landed_events
from fleetwake.sqltext import load_sql
from fleetwake.streaming.archive import ingest_from_archive
from fleetwake.streaming.consumer import start_consumer
from fleetwake.streaming.monitor import ProgressRecorder, stream_progress_report
from fleetwake.streaming.routing import start_validating_consumer
from fleetwake.streaming.runner import StreamSettings, subscribe
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.tables import append_table_files, event, make_message

THREE_BATCHES = [(0, "a"), (1, "b"), (2, "c")]


@pytest.fixture
def three_batches(inbox):
    for offset, event_id in THREE_BATCHES:
        inbox.add(make_message(offset, event(id=event_id)))
    return inbox


def select_batch_and_device_ids(df):
    return df.select("batch_id", "id")


def inject_write_failures(monkeypatch, should_fail):
    """Fail the n-th (zero-based) attempt to append batch 1 when ``should_fail(n)`` is true."""
    original_append, attempts = BatchTable.append, []

    def failing_append(table, df, batch_id):
        if batch_id == 1:
            attempts.append(table)
            if should_fail(len(attempts) - 1):
                raise OSError("disk full")
        return original_append(table, df, batch_id)

    monkeypatch.setattr(BatchTable, "append", failing_append)


def test_consumer_writes_backlog_and_new_messages_and_skips_empty_batches(
    inbox, settings
):
    default_settings = StreamSettings("output", "progress")
    assert (default_settings.interval_seconds, default_settings.files_per_batch) == (
        5,
        1,
    )
    batch_counts = {}
    inbox.add(make_message(0, event(id="a")), make_message(1, None))
    interval_settings = replace(settings, interval_seconds=0.1)
    job = start_consumer(
        inbox.stream(), interval_settings, report=batch_counts.__setitem__
    )
    job.query.processAllAvailable()
    assert job.query.isActive
    inbox.add()
    inbox.add(make_message(2, event(id="a")))
    assert_same_rows(
        select_batch_and_device_ids(job.drain()), [(0, "a"), (0, None), (2, "a")]
    )
    assert batch_counts == {0: {"table": 2}, 1: {"table": 0}, 2: {"table": 1}}
    partition_dirs = sorted(path.name for path in Path(settings.output).glob("[!_.]*"))
    assert partition_dirs == ["batch_id=0", "batch_id=2"]


def test_restart_resumes_from_checkpoint_without_rewriting_files(
    three_batches, settings
):
    initial_files = set(
        start_consumer(three_batches.stream(), settings).wait().inputFiles()
    )
    three_batches.add(make_message(3, event(id="d")))
    output_df = start_consumer(three_batches.stream(), settings).wait()
    assert initial_files < set(output_df.inputFiles())
    assert_same_rows(select_batch_and_device_ids(output_df), [*THREE_BATCHES, (3, "d")])


def test_reads_new_file_with_old_modification_time(three_batches, settings):
    os.utime(three_batches.files[-1])
    start_consumer(three_batches.stream(), settings).wait()
    three_batches.add(make_message(3, event(id="d")))
    output_df = start_consumer(three_batches.stream(), settings).wait()
    assert_same_rows(select_batch_and_device_ids(output_df), [*THREE_BATCHES, (3, "d")])


def test_rejects_output_written_with_different_checkpoint(
    three_batches, settings, tmp_path
):
    start_consumer(three_batches.stream(), settings).wait()
    other_settings = replace(settings, progress=str(tmp_path / "other progress"))
    with pytest.raises(ValueError, match="was not written with"):
        start_consumer(three_batches.stream(), other_settings)
    start_consumer(
        three_batches.stream(), replace(other_settings, output=str(tmp_path / "other"))
    ).wait()
    with pytest.raises(ValueError, match="was not written with"):
        start_consumer(three_batches.stream(), other_settings)


def test_rejects_directories_used_by_different_job_type(three_batches, settings):
    start_consumer(three_batches.stream(), settings).wait()
    with pytest.raises(ValueError, match="is for events, not for valid-events"):
        start_validating_consumer(three_batches.stream(), settings)


def test_crash_between_write_and_commit_writes_batch_exactly_once(
    three_batches, settings
):
    def crash(batch_id, counts):
        if batch_id == 1:
            raise RuntimeError("power cut")

    job = start_consumer(three_batches.stream(), settings, report=crash)
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.wait()
    assert_same_rows(select_batch_and_device_ids(job.read()), THREE_BATCHES[:2])
    batch_counts = {}
    output_df = start_consumer(
        three_batches.stream(), settings, report=batch_counts.__setitem__
    ).wait()
    assert list(batch_counts) == [1, 2]
    assert_same_rows(select_batch_and_device_ids(output_df), THREE_BATCHES)


def test_failed_batch_is_quarantined(
    spark, three_batches, settings, tmp_path, monkeypatch, caplog
):
    inject_write_failures(monkeypatch, lambda attempt: attempt == 0)
    quarantine_dir = str(tmp_path / "quarantine")
    with caplog.at_level(logging.ERROR):
        output_df = start_consumer(
            three_batches.stream(), settings, quarantine=quarantine_dir
        ).wait()
    assert_same_rows(select_batch_and_device_ids(output_df), [(0, "a"), (2, "c")])
    assert_same_rows(
        select_batch_and_device_ids(spark.read.parquet(quarantine_dir)), [(1, "b")]
    )
    assert "batch 1" in caplog.text and "disk full" in caplog.text


@pytest.mark.parametrize("has_quarantine", [False, True])
def test_batch_is_not_committed_when_all_writes_fail(
    three_batches, settings, tmp_path, monkeypatch, has_quarantine
):
    quarantine_dir = str(tmp_path / "quarantine") if has_quarantine else None
    inject_write_failures(monkeypatch, lambda attempt: True)
    with pytest.raises(StreamingQueryException, match="disk full"):
        start_consumer(
            three_batches.stream(), settings, quarantine=quarantine_dir
        ).wait()
    monkeypatch.undo()
    output_df = start_consumer(
        three_batches.stream(), settings, quarantine=quarantine_dir
    ).wait()
    assert_same_rows(select_batch_and_device_ids(output_df), THREE_BATCHES)


def test_stopping_query_mid_write_does_not_quarantine_batch(
    spark, inbox, settings, tmp_path
):
    inbox.add(make_message(0, event()))
    slow_df = inbox.stream().selectExpr(
        "*", "reflect('java.lang.Thread', 'sleep', 2000L) AS pause"
    )
    job = start_consumer(
        slow_df, settings, carry=["pause"], quarantine=str(tmp_path / "quarantine")
    )
    while (
        job.query.isActive
        and not spark.sparkContext.statusTracker().getActiveStageIds()
    ):
        time.sleep(0.01)
    job.query.stop()
    assert not list(tmp_path.glob("*/batch_id=*"))


@pytest.mark.parametrize("fail_on_data_loss", [False, True])
def test_input_file_deleted_after_listing(
    spark, three_batches, settings, fail_on_data_loss
):
    three_batches.add(make_message(3, event(id="d")))
    settings = replace(settings, fail_on_data_loss=fail_on_data_loss)
    stream_df = subscribe(spark, three_batches.topic, settings, max_per_batch=2)
    job = start_consumer(
        stream_df, settings, report=lambda *_: three_batches.files[2].unlink(True)
    )
    if fail_on_data_loss:
        with pytest.raises(StreamingQueryException, match="batch 1 has lost its input"):
            job.wait()
    else:
        assert_same_rows(
            select_batch_and_device_ids(job.wait()), [(0, "a"), (0, "b"), (1, "d")]
        )


def test_crash_between_sinks_causes_no_data_loss_or_duplicates(
    inbox, settings, monkeypatch
):
    # The malformed payload is synthetic test data.
    inbox.add(make_message(0, event(id="a")))
    inbox.add(
        make_message(1, event(id="b", direction=359.999999)),
        make_message(2, b"\xff junk"),
    )
    inject_write_failures(monkeypatch, lambda attempt: attempt == 1)
    with pytest.raises(StreamingQueryException, match="disk full"):
        start_validating_consumer(inbox.stream(), settings).wait()
    batch_counts = {}
    output_df = start_validating_consumer(
        inbox.stream(), settings, batch_counts.__setitem__
    ).wait()
    assert batch_counts == {1: {"table": 1, "dead_letter": 1}}
    assert_same_rows(
        output_df.select("offset", "destination", "key", "value"),
        [
            (0, "table", None, None),
            (1, "table", None, None),
            (2, "dead_letter", b"key", b"\xff junk"),
        ],
    )


def test_records_every_batch_and_flags_trigger_overruns(
    spark, three_batches, settings, tmp_path
):
    metrics_dir = str(tmp_path / "batches")
    short_interval_settings = replace(settings, interval_seconds=0.001)
    with ProgressRecorder(spark, short_interval_settings, metrics_dir) as recorder:
        start_consumer(three_batches.stream(), short_interval_settings).drain()
    report_df = recorder.report()
    expected = [(batch_id, 1, True) for batch_id in range(3)]
    assert_same_rows(report_df.select("batch_id", "n_rows", "overran"), expected)
    for batch in report_df.collect():
        assert (
            0
            < batch.write_seconds
            <= batch.seconds
            == pytest.approx(1 / batch.rows_per_second)
        )
    long_interval_recorder = ProgressRecorder(
        spark, replace(settings, interval_seconds=600), metrics_dir
    )
    assert long_interval_recorder.report().filter("overran").count() == 0


def test_report_raises_when_committed_batch_is_missing(
    spark, inbox, settings, tmp_path
):
    inbox.add(make_message(0, event()))
    start_consumer(inbox.stream(), settings).wait()
    inbox.add(make_message(1, event()))
    with ProgressRecorder(spark, settings, str(tmp_path / "batches")) as recorder:
        start_consumer(inbox.stream(), settings).wait()
    with pytest.raises(RuntimeError, match="1 committed batches have no record"):
        recorder.report()
    assert_same_rows(recorder.report(allow_gaps=True).select("batch_id"), [(1,)])


def test_progress_report_writes_one_file_per_run(spark, tmp_path):
    for n_messages in (1, 2):
        data_dir = append_table_files(
            tmp_path, topic_messages=[make_message(0, event())] * n_messages
        )
    report_df = stream_progress_report(
        spark, data_dir, str(tmp_path / "work"), max_per_batch=1
    )
    assert_same_rows(report_df.select("n_rows"), [(1,), (2,)])
    assert len(report_df.inputFiles()) == 1


def test_schema_evolution_allows_add_and_drop_but_rejects_type_changes(
    spark, inbox, settings
):
    extended_event = event(accuracy=2.5, charging=True)
    for added_fields, payload in (
        ("", extended_event),
        ("accuracy float, charging boolean", extended_event),
        ("", extended_event),
    ):
        inbox.add(
            make_message(0, payload),
            make_message(1, event(accuracy="2.5", charging="true")),
        )
        output_df = start_consumer(
            inbox.stream(), settings, added_fields=added_fields
        ).wait()
    expected = [
        (1, 2.5, True),
        *((batch_id, None, None) for batch_id in (0, 0, 1, 2, 2)),
    ]
    for df in (output_df, read_landed_events(spark, settings.output)):
        assert_same_rows(df.select("batch_id", "accuracy", "charging"), expected)
    assert "accuracy" not in spark.read.parquet(f"{settings.output}/batch_id=0").columns
    for invalid_ddl in (
        "accuracy string",
        "Accuracy float",
        "speed double",
        "tags array<string>",
    ):
        with pytest.raises(ValueError):
            start_consumer(inbox.stream(), settings, added_fields=invalid_ddl)


def test_archive_ingestion_matches_decoded_topic_messages(spark, awkward_dir, tmp_path):
    output_df = ingest_from_archive(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(output_df, load_sql("decoded_messages"), awkward_dir)
    assert (tmp_path / "output" / "message_date=2025-03-09").is_dir()
