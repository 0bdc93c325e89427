"""Builders for small test input tables. All IDs, devices and positions are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetwake.sources.tables import TABLE_SCHEMAS, table_path

# One hour before DST starts in New York, to expose arithmetic done in the session time zone.
START_TIME = datetime(2025, 3, 9, 1, 0)


def at(seconds):
    return START_TIME + timedelta(seconds=seconds)


def event(seconds=0, **overrides):
    defaults = {
        "id": "event",
        "timestamp": at(seconds).isoformat(),
        "latitude": 10.0,
        "longitude": 20.0,
        "elevation": 100.0,
        "speed": 30.0,
        "direction": 90.0,
        "device_id": "device",
        "vehicle_type": "car",
    }
    return defaults | overrides


def make_stored_row(seconds=0, **overrides):
    return (
        event(seconds) | {"batch_id": 0, "written_at": at(int(seconds) + 5)} | overrides
    )


def make_message(offset, value, seconds=0, **overrides):
    """Build a topic message from an event dict, string, bytes or None."""
    key = value.get("id") if isinstance(value, dict) else "key"
    payload = json.dumps(value) if isinstance(value, dict) else value
    return {
        "key": None if key is None else str(key).encode(),
        "value": payload.encode() if isinstance(payload, str) else payload,
        "topic": "locations",
        "partition": 0,
        "offset": offset,
        "timestamp": at(seconds),
        "timestamptype": 0,
    } | overrides


def zone(zone_id, corners, speed_limit=None):
    ring = corners and [
        yx and {"latitude": yx[0], "longitude": yx[1]} for yx in corners
    ]
    return {
        "zone_id": zone_id,
        "zone_name": None,
        "speed_limit": speed_limit,
        "ring": ring,
    }


def _schema(name):
    schema = TABLE_SCHEMAS[name]
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _to_arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(_schema(name)))


def create_df(spark, name, rows):
    return spark.createDataFrame(_to_arrow_table(name, rows), _schema(name))


def write_table(path, name, rows):
    """Write one Parquet file atomically so a running stream never reads a partial file."""
    temp_path = Path(path).with_name(f".{Path(path).name}.partial")
    pq.write_table(_to_arrow_table(name, rows), temp_path)
    temp_path.rename(path)


def write_tables(folder, **tables):
    """Write each input table as one file (empty if not provided) and return the directory."""
    for name in TABLE_SCHEMAS:
        write_table(table_path(folder, name), name, tables.get(name, []))
    return str(folder)


def append_table_files(folder, **tables):
    """Add one file to each input table's directory to simulate newly arrived data."""
    for name in TABLE_SCHEMAS:
        table_dir = Path(table_path(folder, name))
        table_dir.mkdir(parents=True, exist_ok=True)
        path = table_dir / f"arrival-{len(list(table_dir.iterdir()))}.parquet"
        write_table(path, name, tables.get(name, []))
    return str(folder)
