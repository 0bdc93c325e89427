import pytest

from fleetwake.plans.store.erasure import ErasableTable, ErasureReport, deleted_ids
from fleetwake.sources.folders import Folder
from tests.support.compare import assert_same_rows
from tests.support.session import (
    LARGE_SCALE_CONF,
    new_job_group,
    get_physical_plan,
    get_last_write_plan,
    session_settings,
)
from tests.support.tables import create_df, make_message, make_stored_row

RETAINED_IDS = [None, None, *"cdefgh"]


@pytest.fixture
def stored(spark):
    return create_df(
        spark,
        "stored_locations",
        [make_stored_row(id=event_id) for event_id in [*"aab", *RETAINED_IDS]],
    )


@pytest.fixture
def table(spark, stored, tmp_path):
    table = ErasableTable(spark, f"{tmp_path}/events", stored.schema)
    table.create(stored, n_parts=8)
    return table


@pytest.fixture
def doomed(spark):
    return spark.createDataFrame([("a",), ("b",), ("absent",)], "id string")


def read_stored_ids(spark, directory):
    return spark.read.parquet(*map(str, directory.rglob("*.parquet"))).select("id")


def test_key_is_deleted_only_if_latest_message_is_tombstone(spark):
    rows = [
        make_message(0, None, 5, key=b"gone", partition=1),
        make_message(9, "{}", 4, key=b"gone"),
        make_message(1, None, key=b"back"),
        make_message(2, "", key=b"back"),
        make_message(3, None, key=b""),
        make_message(4, None, key=None),
    ]
    assert_same_rows(
        deleted_ids(create_df(spark, "topic_messages", rows)), [("gone",), ("",)]
    )


def test_payload_column_is_pruned_before_aggregation(spark):
    plan = get_physical_plan(
        deleted_ids(create_df(spark, "topic_messages", [make_message(0, "{}")]))
    )
    aggregates = [line for line in plan.splitlines() if "Aggregate" in line]
    assert aggregates and not any("value#" in line for line in aggregates)


def test_erase_deletes_rows_from_disk_and_preserves_unaffected_files(
    spark, table, doomed, tmp_path
):
    files_before = set(table.read().inputFiles())
    assert table.erase(doomed) == ErasureReport(3, 3, None)
    files_after = set(table.read().inputFiles())
    assert len(files_before - files_after) <= 2 < len(files_before)
    assert_same_rows(
        read_stored_ids(spark, tmp_path), [(event_id,) for event_id in RETAINED_IDS]
    )
    assert (
        table.erase(doomed).n_erased_rows == 0
        and set(table.read().inputFiles()) == files_after
    )


def test_erase_rewrites_partitions_without_shuffle_or_sort(spark, table, doomed):
    table.erase(doomed)
    plan = get_last_write_plan(spark)
    assert "BroadcastHashJoin LeftAnti" in plan
    assert "hashpartitioning" not in plan and "Sort" not in plan
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_erase_counts_deleted_keys_without_extra_spark_job(spark, table, doomed):
    with new_job_group(spark) as job_group:
        assert table.erase(doomed).n_deleted_keys == 3
    max_jobs_by_step = {"save the keys": 1, "search the parts": 3, "rewrite them": 2}
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)) <= sum(
        max_jobs_by_step.values()
    )


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_CONF])
@pytest.mark.parametrize("kept", [[], [None, None, "A", "a ", "", "c", "c"]])
def test_erase_deletes_all_matching_rows_and_retains_others(
    spark, doomed, tmp_path, settings, kept
):
    stored_df = create_df(
        spark,
        "stored_locations",
        [make_stored_row(id=event_id) for event_id in [*"aaab", *kept]],
    )
    table = ErasableTable(spark, f"{tmp_path}/the events", stored_df.schema)
    table.create(stored_df, n_parts=2)
    with session_settings(spark, settings):
        assert table.erase(doomed.limit(0)) == ErasureReport(0, 0, None)
        assert table.erase(doomed) == ErasureReport(3, 4, None)
        assert table.erase(doomed) == ErasureReport(3, 0, None)
    assert_same_rows(
        table.read(),
        [tuple(make_stored_row(id=event_id).values()) for event_id in kept],
    )


def test_rerun_completes_interrupted_erasure(
    spark, stored, table, doomed, tmp_path, monkeypatch
):
    original_publish_as = Folder.publish_as

    def publish_then_crash(folder, target):
        original_publish_as(folder, target)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Folder, "publish_as", publish_then_crash)
        table.erase(doomed)
    report = ErasableTable(spark, f"{tmp_path}/events", stored.schema).erase(doomed)
    assert_same_rows(
        read_stored_ids(spark, tmp_path / "events"),
        [(event_id,) for event_id in RETAINED_IDS],
    )
    assert report.left_to_delete == f"{tmp_path}/events.erased"
