"""Topics backed by Kafka or by a Parquet directory with the same message schema."""

import json
import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from fleetwake.functions.clock import to_utc_ntz, utc_now
from fleetwake.operators.validate import require_offsets
from fleetwake.schema import DEFAULT_TOPIC, HEADERS_FIELD, MESSAGE_SCHEMA
from fleetwake.sources.folders import Folder
from fleetwake.sources.parquet import RowCounter, stream_parquet, write_parquet
from fleetwake.sources.tables import table_path
from fleetwake.sources.workspace import save

KAFKA_SCHEME = "kafka://"
DEFAULT_PARTITIONS = 3

# Starting offset per partition. Unlisted partitions are read from the earliest offset.
PartitionOffsets = Mapping[int, int]

# Kafka's sentinel value for the earliest retained offset.
_EARLIEST = -2


class DeliveryStats(NamedTuple):
    """The number of messages sent and the elapsed time until the last acknowledgement."""

    n_messages: int
    seconds: float


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed through to the connector, e.g. ``minPartitions`` to increase read
    parallelism, or ``kafka.*`` client settings. The ``partitions`` count is only used with
    explicit starting offsets, where the connector requires an offset for every partition.
    """

    servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int = DEFAULT_PARTITIONS

    def read_options(
        self,
        fail_on_data_loss: bool = False,
        max_per_batch: int | None = None,
        positions: PartitionOffsets | None = None,
    ) -> dict[str, str]:
        """Build source options that start each partition at its given or earliest offset."""
        rate_limit = (
            {"maxOffsetsPerTrigger": str(max_per_batch)} if max_per_batch else {}
        )
        starting_offsets = "earliest"
        if positions:
            partitions = range(max(self.partitions, max(positions) + 1))
            starting_offsets = json.dumps(
                {self.name: {p: positions.get(p, _EARLIEST) for p in partitions}}
            )
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "failOnDataLoss": str(fail_on_data_loss).lower(),
            **rate_limit,
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        """Build sink options that require acknowledgement from all in-sync replicas."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            **self.options,
        }

    def prepare(self, spark: SparkSession) -> None:
        """Do nothing: Kafka topics are created by the brokers or by an administrator."""

    def stream(
        self,
        spark: SparkSession,
        fail_on_data_loss: bool = False,
        max_per_batch: int | None = None,
        positions: PartitionOffsets | None = None,
    ) -> DataFrame:
        """Stream the topic, with at most ``max_per_batch`` messages per micro-batch."""
        options = self.read_options(fail_on_data_loss, max_per_batch, positions)
        return normalize_kafka_messages(
            spark.readStream.format("kafka").options(**options).load()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages, including headers."""
        reader = spark.read.format("kafka").options(**self.read_options())
        return normalize_kafka_messages(reader.option("includeHeaders", True).load())

    def publish(
        self, messages_df: DataFrame, delivery_id: str | None = None
    ) -> DeliveryStats:
        """Send ``key``, ``value`` and optional ``headers`` to Kafka.

        Blocks until all messages are acknowledged and raises if a delivery fails. ``delivery_id``
        is ignored, so a rerun sends duplicates.
        """
        # The connector reports no row count, so materialize and count the messages before sending.
        materialized = save(messages_df)
        try:
            start_time = time.perf_counter()
            materialized.rows.write.format("kafka").options(
                **self.write_options()
            ).save()
            return DeliveryStats(materialized.n_rows, time.perf_counter() - start_time)
        finally:
            materialized.discard()


def normalize_kafka_messages(messages_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the message schema, with a timezone-naive UTC timestamp."""
    renamed_df = messages_df.withColumnRenamed("timestampType", "timestamptype")
    return renamed_df.withColumn("timestamp", to_utc_ntz("timestamp"))


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet, for use as an export, an archive or a substitute for Kafka.

    Published messages are assigned a partition by key hash and have a null offset.
    """

    path: str
    name: str = DEFAULT_TOPIC
    partitions: int = DEFAULT_PARTITIONS

    def prepare(self, spark: SparkSession) -> None:
        """Ensure the directory exists, so consumers can start before the first message."""
        (Folder(spark, self.path) / "_topic").touch()

    def stream(
        self,
        spark: SparkSession,
        fail_on_data_loss: bool = False,
        max_per_batch: int | None = None,
        positions: PartitionOffsets | None = None,
    ) -> DataFrame:
        """Stream the topic oldest first, with at most ``max_per_batch`` files per micro-batch."""
        options = {
            "recursiveFileLookup": True,
            "ignoreMissingFiles": not fail_on_data_loss,
        }
        if max_per_batch:
            options["maxFilesPerTrigger"] = max_per_batch
        messages_df = stream_parquet(spark, MESSAGE_SCHEMA, self.path, **options)
        if positions:
            messages_df = require_offsets(
                messages_df.filter(_starting_offsets_filter(positions))
            )
        return messages_df.select(*MESSAGE_SCHEMA.names)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages in the directory, including headers."""
        schema = StructType([*MESSAGE_SCHEMA, HEADERS_FIELD])
        return (
            spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def publish(
        self, messages_df: DataFrame, delivery_id: str | None = None
    ) -> DeliveryStats:
        """Atomically append ``key``, ``value`` and optional ``headers``.

        Publishing is idempotent for a given ``delivery_id``.
        """
        start_time = time.perf_counter()
        counter = RowCounter(
            messages_df.withColumns(
                {
                    "topic": lit(self.name),
                    "partition": pmod(F.hash("key"), lit(self.partitions)),
                    "offset": lit(None).cast("long"),
                    "timestamp": utc_now(),
                    "timestamptype": lit(0),
                }
            )
        )
        topic_dir = Folder(messages_df.sparkSession, self.path)
        with topic_dir.staging() as staged:
            write_parquet(counter.rows, staged.path)
            if counter.count:
                staged.publish_as(
                    topic_dir / f"delivery-{delivery_id or uuid.uuid4().hex}"
                )
        return DeliveryStats(counter.count, time.perf_counter() - start_time)


def _starting_offsets_filter(positions: PartitionOffsets) -> Column:
    """Build a starting-offset filter, using only literals to allow Parquet predicate pushdown."""
    partition = col("partition")
    offset = col("offset")
    conditions = [
        (partition == p) & (offset >= start) for p, start in positions.items()
    ]
    return _any_of([offset.isNull(), ~partition.isin(*positions), *conditions])


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions into a balanced OR tree, which stays shallow for thousands of them."""
    mid = len(conditions) // 2
    return (
        _any_of(conditions[:mid]) | _any_of(conditions[mid:]) if mid else conditions[0]
    )


Topic = KafkaTopic | FolderTopic


def open_topic(
    address: str,
    name: str = DEFAULT_TOPIC,
    kafka_options: Mapping[str, str] | None = None,
    partitions: int = DEFAULT_PARTITIONS,
) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port[,host:port]``, else a ``FolderTopic``."""
    if address.startswith(KAFKA_SCHEME):
        return KafkaTopic(
            address.removeprefix(KAFKA_SCHEME), name, kafka_options or {}, partitions
        )
    return FolderTopic(address, name, partitions)


def stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``topic_messages`` table as a message stream."""
    return FolderTopic(table_path(data_dir, "topic_messages")).stream(spark)
