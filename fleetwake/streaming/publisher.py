"""The streaming producer and the end-to-end pipeline from incoming events to the output table."""

from pyspark.sql import DataFrame, SparkSession

from fleetwake.operators.validate import split_events
from fleetwake.plans.producer.publish import send_events
from fleetwake.schema import EVENT_FIELDS
from fleetwake.sources.batches import BatchTable
from fleetwake.sources.tables import stream_table
from fleetwake.sources.topics import FolderTopic, Topic
from fleetwake.sources.workspace import cached, resolve_work_dir
from fleetwake.streaming.consumer import BatchReporter, log_batch, start_consumer
from fleetwake.streaming.runner import (
    StreamJob,
    StreamSettings,
    claim_output,
    start_foreach_batch,
)


def start_publisher(
    events: DataFrame,
    topic: Topic,
    settings: StreamSettings,
    report: BatchReporter = log_batch,
) -> StreamJob:
    """Publish a stream's valid events and write rejected events to the job's output table."""
    spark = events.sparkSession
    rejects_table = BatchTable(spark, settings.output, split_events(events)[1].schema)
    stream_id = claim_output(spark, settings)
    topic.prepare(spark)

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            valid_events, invalid_events = split_events(batch)
            n_rejected = rejects_table.append(invalid_events, batch_id)
            result = send_events(
                valid_events, topic, delivery_id=f"{stream_id}-{batch_id}"
            )
        report(batch_id, {topic.name: result.n_published, "rejected": n_rejected})

    return StreamJob(
        start_foreach_batch("publishing", events, publish_batch, settings),
        rejects_table.read,
    )


def publish_and_ingest_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish events to ``<work_dir>/topic``, ingest them into a table and return that table.

    The producer and consumer queries share only the topic, and each has its own checkpoint.
    """
    base_dir = resolve_work_dir(spark, work_dir)
    topic = FolderTopic(f"{base_dir}/topic")
    events = stream_table(spark, data_dir, "location_events")
    start_publisher(
        events, topic, StreamSettings.catch_up(spark, f"{base_dir}/producer")
    ).wait()
    settings = StreamSettings.catch_up(spark, f"{base_dir}/consumer")
    return start_consumer(topic.stream(spark), settings).wait().select(*EVENT_FIELDS)
