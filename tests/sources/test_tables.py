"""Tests for the storage layouts of output tables."""

import re
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col
from pyspark.sql.types import StructType

from fleetwake.sources.batches import BatchTable, DatedTable
from fleetwake.sources.parquet import export_parquet
from fleetwake.sources.upserts import UpsertTable
from fleetwake.sources.versions import VersionedTable
from tests.support.compare import assert_same_rows


def list_parquet_files(directory):
    return sorted(
        str(file.relative_to(directory)) for file in directory.rglob("*.parquet")
    )


def create_failing_df(spark):
    fails_on_last_rows = assert_true(col("id") < 90, "broken").isNull()
    return spark.range(100, numPartitions=4).filter(fails_on_last_rows)


def test_batch_writes_one_snappy_file_partitioned_by_id_and_time(spark, tmp_path):
    df = spark.range(100, numPartitions=4)
    assert (
        BatchTable(spark, tmp_path, df.schema, files_per_batch=1).append(df, 7) == 100
    )
    (file,) = list_parquet_files(tmp_path)
    assert re.match(r"batch_id=7/written_at=\d{8}_\d{6}/part-", file)
    assert (
        pq.read_metadata(tmp_path / file).row_group(0).column(0).compression == "SNAPPY"
    )


@pytest.mark.parametrize("n_rows", [100, 1_000_001])
@pytest.mark.parametrize(("files_per_batch", "n_files"), [(1, 1), (3, 3), (None, 4)])
def test_files_per_batch_controls_file_count(
    spark, tmp_path, n_rows, files_per_batch, n_files
):
    df = spark.range(n_rows, numPartitions=4)
    assert (
        BatchTable(spark, tmp_path, df.schema, files_per_batch).append(df, 0) == n_rows
    )
    assert len(list_parquet_files(tmp_path)) == n_files


def test_empty_failed_and_replayed_batches_append_no_rows(spark, tmp_path):
    df = spark.range(3)
    table = BatchTable(spark, tmp_path, df.schema)
    assert table.append(df.filter("id < 0"), 0) == 0
    with pytest.raises(Exception, match="broken"):
        table.append(create_failing_df(spark), 1)
    assert table.read().count() == 0 and not table.has_batch(1)
    table.append(df, 2)
    table.append(df, 2)
    assert_same_rows(table.read().drop("written_at"), [(0, 2), (1, 2), (2, 2)])


def test_dated_table_prunes_partitions_by_date(spark, tmp_path):
    days = [date(2025, 3, 1), date(2025, 3, 2)]
    df = spark.createDataFrame(list(enumerate(days)), "id int, day date")
    table = DatedTable(spark, tmp_path, df.schema, "day")
    for batch_id in (0, 0, 1):
        table.append(df, batch_id)
    pruned_df = table.read([days[1], date(1999, 1, 1)])
    assert all("day=2025-03-02" in file for file in pruned_df.inputFiles())
    assert_same_rows(pruned_df, [(1, days[1])] * 2)
    assert (table.read().count(), table.read([]).count()) == (4, 0)


def test_version_is_visible_only_after_write_and_validation(spark, tmp_path):
    def fail_validation(written_df):
        raise ValueError(f"{written_df.count()} rows")

    table = VersionedTable(spark, tmp_path)
    schema = spark.range(0).schema
    previous_df = table.replace(spark.range(2))
    with pytest.raises(Exception, match="broken"):
        table.replace(create_failing_df(spark))
    with pytest.raises(ValueError, match="5 rows"):
        table.replace(spark.range(5), check=fail_validation)
    assert table.read(schema).count() == 2
    table.replace(spark.range(7))
    assert (table.version(), table.read(schema).count(), previous_df.count()) == (
        2,
        7,
        2,
    )


def test_upserts_deletes_and_replays_across_snapshots(spark, tmp_path):
    schema = StructType.fromDDL("key string, value int")
    table = UpsertTable(spark, tmp_path, schema, ["key"], snapshot_every=3)
    states = [
        {"a": 1, None: 1},
        {"a": 2, None: 1, "b": 1},
        {"b": 1},
        {"b": None},
        {},
        {None: 3},
    ]
    for batch_id, state in enumerate(states):
        new_df = spark.createDataFrame(list(state.items()), schema)
        for _ in ("first attempt", "replay"):
            table.exchange(table.read(before=batch_id), new_df, batch_id)
        assert_same_rows(table.read(), list(state.items()))
    assert_same_rows(table.read(before=2), list(states[1].items()))
    input_dirs = {file.split("/")[-2].lstrip("0") for file in table.read().inputFiles()}
    assert input_dirs == {"3-snapshot", "4-changes", "5-changes"}


def test_run_deletes_only_its_own_superseded_directories(spark, tmp_path):
    schema = spark.range(0).schema
    previous_run, current_run = (
        UpsertTable(spark, tmp_path, schema, ["id"], 2) for _ in range(2)
    )
    for batch_id in range(7):
        table = current_run if batch_id else previous_run
        table.upsert(spark.range(batch_id, batch_id + 1), batch_id)
    remaining = sorted(directory.name[11:] for directory in tmp_path.glob("0*"))
    assert remaining == [
        "0-changes",
        "4-snapshot",
        "5-changes",
        "6-changes",
        "6-snapshot",
    ]
    assert (current_run.read().count(), current_run.read(before=6).count()) == (7, 6)


def test_rows_move_between_partitions_without_rewriting_other_partitions(
    spark, tmp_path
):
    def to_date(epoch_day):
        return epoch_day and date(1970, 1, 1) + timedelta(epoch_day)

    schema = StructType.fromDDL("key string, start date, end date")
    table = UpsertTable(spark, tmp_path, schema, ["key"], 2, period=("start", "end"))
    periods = [(50, 50), (50, None), (50, 50), (50, 70), (None, 50), (50, 50)]
    for batch_id, (start, end) in enumerate(periods):
        rows = [
            ("old", to_date(-3), to_date(-2)),
            ("moving", to_date(start), to_date(end)),
        ]
        table.exchange(
            table.read(before=batch_id), spark.createDataFrame(rows, schema), batch_id
        )
        assert_same_rows(table.read(days=[50]), rows[1:])
    assert_same_rows(table.read(), rows)
    assert len(list_parquet_files(tmp_path / "days=-3_-2")) == 1


def test_export_replaces_previous_output_but_never_its_input(spark, tmp_path):
    target = str(tmp_path / "my export")
    export_parquet(spark.range(9), target)
    exported_df = export_parquet(spark.range(2), target)
    for overlapping_path in (target, str(tmp_path)):
        with pytest.raises(ValueError, match="holds the input"):
            export_parquet(exported_df, overlapping_path)
    with pytest.raises(Exception, match="broken"):
        export_parquet(create_failing_df(spark), target)
    assert spark.read.parquet(target).count() == 2
    assert spark.read.parquet(f"{target}.replaced/*").count() == 9
