"""Test the output file layout and idempotency of jobs that write tables."""

import pytest
from pyspark.sql.functions import col

from fleetwake.plans.store import audits, maintenance
from fleetwake.plans.topic import exports, health, progress
from fleetwake.sources import versions
from fleetwake.sources.parquet import write_parquet
from fleetwake.sources.tiers import TieredTable
from fleetwake.streaming import consumer
from tests.support.compare import to_tuples, assert_same_rows
from tests.support.tables import (
    at,
    event,
    create_df,
    make_message,
    make_stored_row,
    write_table,
    write_tables,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture
def data_dir(spark, tmp_path_factory):
    batch_defaults = {"partition": 0, "planned_at": at(0), "committed_at": at(1)}
    return write_tables(
        tmp_path_factory.mktemp("data"),
        stored_locations=[
            make_stored_row(id="a"),
            make_stored_row(7 * SECONDS_PER_DAY, id="b", timestamp="no fix"),
        ],
        topic_messages=[
            make_message(5, event(id="a", speed=1.0)),
            make_message(6, event(id="c"), 3600),
        ],
        consumer_batches=[
            batch_defaults | {"batch_id": 1, "start_offset": 3, "end_offset": 6},
            batch_defaults | {"batch_id": 2, "start_offset": 6, "end_offset": 7},
        ],
    )


def list_visible_paths(directory, pattern="*"):
    paths = (path for path in directory.glob(pattern) if not path.name.startswith("."))
    return sorted(str(path.relative_to(directory)) for path in paths)


@pytest.mark.parametrize(
    "job",
    [
        exports.backfill_hourly_files,
        exports.topic_snapshot_by_key,
        maintenance.compact_stored_locations,
        maintenance.expire_old_locations,
        maintenance.merge_topic_into_store,
        maintenance.repair_lost_and_doubled_batches,
    ],
)
def test_job_is_idempotent(spark, data_dir, tmp_path, job):
    first_run_rows = to_tuples(
        job(spark, data_dir, str(tmp_path)).drop("action").toArrow()
    )
    assert_same_rows(job(spark, data_dir, str(tmp_path)).drop("action"), first_run_rows)


def test_backfill_leaves_only_expected_hourly_files(spark, data_dir, tmp_path):
    for _ in range(2):
        exports.backfill_hourly_files(spark, data_dir, str(tmp_path))
    assert list_visible_paths(tmp_path / "hourly") == [
        "locations_20250309_010000_483745.parquet",
        "locations_20250309_020000_483746.parquet",
    ]


def test_compaction_partitions_by_event_date(spark, data_dir, tmp_path):
    maintenance.compact_stored_locations(spark, data_dir, str(tmp_path))
    partitions = list_visible_paths(
        tmp_path / "compacted" / "version-1", "event_date=*"
    )
    assert partitions == [
        "event_date=2025-03-09",
        "event_date=__HIVE_DEFAULT_PARTITION__",
    ]


def test_compaction_publishes_nothing_on_row_count_mismatch(
    spark, data_dir, tmp_path, monkeypatch
):
    def write_with_missing_row(df, *args):
        write_parquet(df.filter(col("id") != "a"), *args)

    monkeypatch.setattr(versions, "write_parquet", write_with_missing_row)
    with pytest.raises(RuntimeError, match="1 rows, not 2"):
        maintenance.compact_stored_locations(spark, data_dir, str(tmp_path))
    assert list_visible_paths(tmp_path / "compacted") == []


def test_retention_partitions_tiers_by_date_and_rerun_writes_nothing(
    spark, data_dir, tmp_path
):
    maintenance.expire_old_locations(spark, data_dir, str(tmp_path))
    partitions = list_visible_paths(tmp_path / "tiers", "tier=*/*")
    files = list_visible_paths(tmp_path, "**/*.parquet")
    assert partitions == [
        "tier=archive/written_date=2025-03-09",
        "tier=live/written_date=2025-03-16",
    ]
    maintenance.expire_old_locations(spark, data_dir, str(tmp_path))
    assert list_visible_paths(tmp_path, "**/*.parquet") == files


def test_daily_retention_of_live_tier_does_not_drop_or_duplicate_rows(spark, tmp_path):
    def create_df_for_days(*days):
        rows = [
            make_stored_row(day * SECONDS_PER_DAY, id=str(day), batch_id=day)
            for day in days
        ]
        return create_df(spark, "stored_locations", rows * 2)

    stored_df = create_df_for_days(0, 1)
    target = TieredTable(spark, str(tmp_path), stored_df.schema)
    for day in (2, 3, 4):
        tiered_df = maintenance.apply_retention(
            stored_df.union(create_df_for_days(day)), target, retention_days=2
        )
        stored_df = tiered_df.filter("tier = 'live'").select(*stored_df.columns)
    expected = [(str(day), "live" if day >= 3 else "archive") for day in range(5)]
    assert_same_rows(tiered_df.select("id", "tier"), expected * 2)
    assert len(list_visible_paths(tmp_path, "**/*.parquet")) == 5


def test_backfill_splits_hour_into_requested_parts_and_replaces_old_files(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path, topic_messages=[make_message(n, event()) for n in range(300)]
    )
    for n_parts, suffixes in (
        (1, [""]),
        (3, [".part0", ".part1", ".part2"]),
        (1, [""]),
    ):
        files = exports.backfill_hourly_files(
            spark, data_dir, str(tmp_path), n_parts
        ).collect()
        expected_names = [
            f"locations_20250309_010000_483745{suffix}.parquet" for suffix in suffixes
        ]
        assert (
            sorted(file.file_name for file in files)
            == list_visible_paths(tmp_path / "hourly")
            == expected_names
        )
        assert sum(file.n_rows for file in files) == 300
        assert max(file.n_rows for file in files) < 1.3 * 300 / n_parts


@pytest.mark.parametrize(
    "job",
    [
        audits.reconcile_topic_and_store,
        consumer.ingest_on_request,
        exports.topic_snapshot_by_key,
        health.topic_offset_gaps,
        maintenance.repair_lost_and_doubled_batches,
        progress.consumer_lag,
    ],
)
def test_offset_dependent_jobs_fail_on_null_offsets(spark, data_dir, job):
    write_table(
        f"{data_dir}/topic_messages.parquet",
        "topic_messages",
        [make_message(None, event())],
    )
    with pytest.raises(Exception, match="needs offsets"):
        job(spark, data_dir).collect()


def test_repair_reports_messages_missing_from_topic(spark, data_dir, tmp_path):
    maintenance.repair_lost_and_doubled_batches(spark, data_dir, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/shortfalls/version-1"), [(1, 3, 1)]
    )
