"""Read a consumer's output and checkpoint files as input tables for the audits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    element_at,
    explode,
    format_string,
    from_json,
    get,
    get_json_object,
    lit,
    regexp_extract,
    split,
    try_element_at,
)
from pyspark.sql.types import StructType

from fleetwake.functions.clock import (
    from_epoch_micros,
    parse_path_timestamp,
    to_utc_ntz,
    format_path_timestamp,
)
from fleetwake.functions.columns import ColumnOrName, or_zero
from fleetwake.schema import DEFAULT_TOPIC, event_schema
from fleetwake.sources.evolution import get_extra_columns

# A batch is stored either as a named file in a flat directory or as a BatchTable partition.
_FLAT_FILE = r"_(\d{8}_\d{6})_(-?\d+)(?:\.part\d+)?\.parquet$"
_BATCH_FOLDER = r"/batch_id=(\d+)/written_at=(\d{8}_\d{6})/"


def batch_file_name(
    timestamp: ColumnOrName, batch_id: ColumnOrName, part: Column | None = None
) -> Column:
    """Build a batch's flat-layout file name: ``locations_<yyyyMMdd_HHmmss>_<batch id>.parquet``.

    Multi-file batches have ``.part<n>`` before the extension.
    """
    stem = concat_ws(
        "_", lit(DEFAULT_TOPIC), format_path_timestamp(timestamp), batch_id
    )
    suffix = lit(".parquet") if part is None else format_string(".part%d.parquet", part)
    return concat(stem, suffix)


def read_landed_events(spark: SparkSession, path: str) -> DataFrame:
    """Read events from an output directory, adding ``batch_id``, ``written_at`` and ``file_name``.

    Files that belong to no batch, such as those from an interrupted write, are skipped. Columns
    added through schema evolution are null for older files.
    """

    def extract_from_path(flat_group: int, folder_group: int) -> Column:
        return concat(
            regexp_extract("_metadata.file_path", _FLAT_FILE, flat_group),
            regexp_extract("_metadata.file_path", _BATCH_FOLDER, folder_group),
        )

    path_timestamp = extract_from_path(1, 2)
    batch_id = extract_from_path(2, 1)
    schema = StructType([*event_schema(), *get_extra_columns(spark, path)])
    events_df = (
        spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)
    )
    return events_df.filter(path_timestamp != "").select(
        "*",
        batch_id.try_cast("long").alias("batch_id"),
        parse_path_timestamp(path_timestamp).alias("written_at"),
        "_metadata.file_name",
    )


def read_consumer_progress(
    spark: SparkSession, path: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Read the offset range of each batch and partition from a Kafka consumer's checkpoint.

    Each batch starts at the previous batch's end offsets. Spark retains only recent batches (100
    by default), so the oldest one is omitted if its start offsets are no longer available.
    """

    def read_log(name: str) -> DataFrame:
        entries_df = spark.read.text(
            f"{path}/{name}", wholetext=True, pathGlobFilter="[0-9]*"
        )
        return entries_df.select(
            col("_metadata.file_name").try_cast("long").alias("batch_id"),
            split("value", "\n").alias("lines"),
            to_utc_ntz("_metadata.file_modification_time").alias("saved_at"),
        )

    offsets_by_topic = from_json(
        element_at("lines", -1), "map<string, map<string, bigint>>"
    )
    offsets = try_element_at(offsets_by_topic, lit(topic))
    planned_millis = get_json_object(get("lines", 1), "$.batchTimestampMs").cast("long")
    offset_log_df = read_log("offsets")
    start_offsets_df = read_log("sources/0").select("batch_id", offsets.alias("starts"))
    start_offsets_df = start_offsets_df.union(
        offset_log_df.select(col("batch_id") + 1, offsets)
    )
    commits_df = read_log("commits").select(
        "batch_id", col("saved_at").alias("committed_at")
    )
    return (
        offset_log_df.join(start_offsets_df, "batch_id")
        .join(commits_df, "batch_id", "left")
        .select("*", explode(offsets).alias("partition", "end_offset"))
        .select(
            "batch_id",
            col("partition").cast("int"),
            or_zero(try_element_at("starts", "partition")).alias("start_offset"),
            "end_offset",
            from_epoch_micros(planned_millis * 1000).alias("planned_at"),
            "committed_at",
        )
    )
