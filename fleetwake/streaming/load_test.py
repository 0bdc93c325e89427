"""Replays a request log end to end, from producer to output table, on a simulated clock."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from fleetwake.functions.clock import time_bucket_index, slot_start
from fleetwake.operators.arrivals import with_event_time
from fleetwake.operators.generate import generate_events
from fleetwake.operators.validate import require_valid
from fleetwake.plans.producer.publish import send_events
from fleetwake.plans.producer.requests import parse_requests
from fleetwake.sources.tables import read_table
from fleetwake.sources.topics import FolderTopic
from fleetwake.sources.workspace import resolve_work_dir
from fleetwake.streaming.consumer import start_consumer
from fleetwake.streaming.runner import StreamSettings

EVENT_STEP = timedelta(milliseconds=1)
SLOT_SECONDS = 5


def load_per_slot(events: DataFrame, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """Count events, distinct ids and distinct timestamps per event-time bucket.

    Each row also includes the bucket's first and last timestamp.
    """
    bucket_start = slot_start(
        time_bucket_index("event_time", slot_seconds), slot_seconds
    )
    return (
        with_event_time(events)
        .groupBy(bucket_start.alias("slot_start"))
        .agg(
            count("*").alias("n_events"),
            count_distinct("id").alias("n_ids"),
            count_distinct("timestamp").alias("n_times"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
    )


def load_test_from_requests(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    step: timedelta = EVENT_STEP,
) -> DataFrame:
    """Publish and ingest events starting at each request's time, and return the load per bucket."""
    base_dir = resolve_work_dir(spark, work_dir)
    topic = FolderTopic(f"{base_dir}/topic")
    topic.prepare(spark)
    requests = parse_requests(read_table(spark, data_dir, "produce_requests"))
    events = generate_events(requests, starts_at="received_at", step=step)
    send_events(require_valid(events), topic, delivery_id="rehearsal")
    settings = StreamSettings.catch_up(spark, base_dir)
    return load_per_slot(start_consumer(topic.stream(spark), settings).wait())
