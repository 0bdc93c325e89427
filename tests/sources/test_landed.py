import json
import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from fleetwake.schema import EVENT_FIELDS
from fleetwake.sources.batches import BatchTable
from fleetwake.sources.landed import read_consumer_progress, read_landed_events
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df, make_stored_row

pytestmark = pytest.mark.usefixtures("daylight_saving_zone")


def test_reads_both_layouts_and_ignores_temp_directories(spark, tmp_path):
    events_df = create_df(spark, "stored_locations", [make_stored_row()]).select(
        *EVENT_FIELDS
    )
    BatchTable(spark, tmp_path, events_df.schema).append(events_df, 5)
    pq.write_table(
        events_df.toArrow(), tmp_path / "locations_20250309_023000_3.parquet"
    )
    temp_dir = tmp_path / "locations_20250309_023005_4_temp"
    temp_dir.mkdir()
    pq.write_table(events_df.toArrow(), temp_dir / "part-0.parquet")
    landed_rows = read_landed_events(spark, str(tmp_path)).orderBy("batch_id").collect()
    assert [(row.batch_id, row.id) for row in landed_rows] == [
        (3, "event"),
        (5, "event"),
    ]
    assert landed_rows[0].written_at == datetime(2025, 3, 9, 2, 30)


def test_converts_checkpointed_kafka_offsets_to_ranges(spark, tmp_path):
    """Use a synthetic checkpoint directory that follows Spark's layout."""

    def write_checkpoint_file(name, *entries):
        file = tmp_path / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text("\n".join(["v1", *map(json.dumps, entries)]))
        os.utime(file, (60, 60))

    write_checkpoint_file("sources/0/0", {"locations": {"0": 2**33}})
    write_checkpoint_file(
        "offsets/0", {"batchTimestampMs": 1000}, {"locations": {"0": 2**33 + 4}}
    )
    write_checkpoint_file(
        "offsets/1", {"batchTimestampMs": 6000}, {"locations": {"0": 2**33 + 4, "1": 2}}
    )
    write_checkpoint_file("commits/0", {"nextBatchWatermarkMs": 0})
    batch_0_time = datetime(1970, 1, 1, 0, 0, 1)
    batch_1_time = datetime(1970, 1, 1, 0, 0, 6)
    expected = [
        (0, 0, 2**33, 2**33 + 4, batch_0_time, datetime(1970, 1, 1, 0, 1)),
        (1, 0, 2**33 + 4, 2**33 + 4, batch_1_time, None),
        (1, 1, 0, 2, batch_1_time, None),
    ]
    assert_same_rows(read_consumer_progress(spark, str(tmp_path)), expected)
