"""Input tables, each stored as a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, TimestampNTZType

from fleetwake.schema import MESSAGE_SCHEMA, PRODUCED_NUMBER, event_schema
from fleetwake.sources.parquet import stream_parquet

TABLE_SCHEMAS = {
    "topic_messages": MESSAGE_SCHEMA,
    "location_events": event_schema(PRODUCED_NUMBER),
    "stored_locations": (
        event_schema().add("batch_id", LongType()).add("written_at", TimestampNTZType())
    ),
    "delivery_reports": (
        "event_id string, reported_at timestamp_ntz, partition int, offset bigint, error string"
    ),
    "consumer_batches": (
        "batch_id bigint, partition int, start_offset bigint, end_offset bigint,"
        " planned_at timestamp_ntz, committed_at timestamp_ntz"
    ),
    "produce_requests": "request_id bigint, received_at timestamp_ntz, body string",
    "producer_runs": (
        "run_id string, worker int, request_id bigint, n_rows bigint,"
        " started_at timestamp_ntz, ended_at timestamp_ntz"
    ),
    "geofences": (
        "zone_id bigint, zone_name string, speed_limit double,"
        " ring array<struct<latitude: double, longitude: double>>"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream: existing files first, then new files as they arrive."""
    return stream_parquet(spark, TABLE_SCHEMAS[name], table_path(data_dir, name))
