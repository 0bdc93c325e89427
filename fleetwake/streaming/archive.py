"""Archives the topic byte for byte to preserve messages beyond its retention period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, octet_length, translate

from fleetwake.functions.clock import date_of
from fleetwake.schema import EVENT_FIELDS, MESSAGE_POSITION_COLUMNS
from fleetwake.sources.topics import FolderTopic, stream_messages
from fleetwake.sources.workspace import resolve_work_dir
from fleetwake.streaming.consumer import start_consumer
from fleetwake.streaming.runner import StreamJob, StreamSettings, start_writer


def start_archiver(messages: DataFrame, settings: StreamSettings) -> StreamJob:
    """Write raw messages partitioned by ``message_date``, exactly once and without a shuffle.

    Use ``FolderTopic(settings.output)`` to replay the archive to any consumer.
    """
    spark = messages.sparkSession
    dated_messages = messages.withColumn("message_date", date_of("timestamp"))
    writer = (
        dated_messages.writeStream.format("parquet")
        .partitionBy("message_date")
        .options(path=settings.output, compression="snappy")
    )
    query = start_writer("archive", spark, writer, settings)
    return StreamJob(
        query, lambda: spark.read.schema(dated_messages.schema).parquet(settings.output)
    )


def archive_raw_topic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Archive the topic and return each archived message's metadata, key and value checksum."""
    settings = StreamSettings.catch_up(spark, work_dir)
    archived = start_archiver(stream_messages(spark, data_dir), settings).wait()
    return archived.select(
        "topic",
        "partition",
        "offset",
        col("timestamp").alias("message_time"),
        "message_date",
        translate(F.hex("key"), "ABCDEF", "abcdef").alias("key_hex"),
        octet_length("value").cast("long").alias("value_bytes"),
        md5("value").alias("value_md5"),
    )


def ingest_from_archive(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update the archive, then rebuild the event table from the archive alone."""
    base_dir = resolve_work_dir(spark, work_dir)
    archive_settings = StreamSettings.catch_up(spark, base_dir)
    start_archiver(stream_messages(spark, data_dir), archive_settings).wait()
    replay_settings = StreamSettings.catch_up(spark, f"{base_dir}/replay")
    job = start_consumer(
        FolderTopic(archive_settings.output).stream(spark),
        replay_settings,
        carry=MESSAGE_POSITION_COLUMNS,
    )
    return job.wait().select(*MESSAGE_POSITION_COLUMNS, *EVENT_FIELDS)
