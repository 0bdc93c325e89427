"""Generate reproducible synthetic location events in parallel."""

import time
import uuid
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, explode, least, lit, sequence

from fleetwake.functions.clock import (
    epoch_micros,
    from_epoch_micros,
    format_iso_timestamp,
)
from fleetwake.functions.columns import pushdown_barrier
from fleetwake.functions.draws import SeededRandom, format_uuid4
from fleetwake.operators.slices import KeySlices
from fleetwake.schema import VEHICLE_TYPES
from fleetwake.session import parallelism
from fleetwake.sources.workspace import truncate_lineage

# Sampling bounds for the numeric fields of a synthetic event.
SAMPLING_RANGES = {
    "latitude": (-90.0, 90.0),
    "longitude": (-180.0, 180.0),
    "elevation": (0.0, 2000.0),
    "speed": (0.0, 120.0),
    "direction": (0.0, 359.99),
}
DEVICE_PREFIX = "device-"
DEVICE_DIGITS = 8
MICROSECOND = timedelta(microseconds=1)

# Requests are split into successively smaller chunks to bound the size of each exploded array.
_CHUNK_SIZES = (2**31, 2**12)


def explode_requests(requests: DataFrame) -> DataFrame:
    """Explode each request into ``num_messages`` rows with its other columns and a ``seq`` index.

    Chunks are repartitioned before being exploded, so a large request is spread across all tasks.
    """
    n_tasks = parallelism(requests.sparkSession)
    first, last = col("first"), col("last")
    passthrough_cols = requests.drop("num_messages").columns
    chunks = requests.filter(col("num_messages") > 0).select(
        *passthrough_cols,
        lit(0).cast("long").alias("first"),
        (col("num_messages") - 1).alias("last"),
    )
    for chunk_size in _CHUNK_SIZES:
        chunks = (
            chunks.withColumn("first", explode(sequence(first, last, lit(chunk_size))))
            .withColumn("last", first + least(last - first, lit(chunk_size - 1)))
            .repartition(n_tasks, "request_id", "first")
        )
    return chunks.select(*passthrough_cols, explode(sequence(first, last)).alias("seq"))


def generate_events(
    requests: DataFrame,
    seed: str | None = None,
    starts_at: str | None = None,
    step: timedelta = MICROSECOND,
) -> DataFrame:
    """Generate events for each ``(request_id, num_messages)`` row, spaced ``step`` apart.

    ``starts_at`` names the column holding each request's start time. If omitted, requests are
    scheduled sequentially from the current time, so timestamps are unique. The same seed produces
    the same ids and values; without one, each call uses a new random seed. Retried tasks produce
    identical events.
    """
    step_micros = step // MICROSECOND
    if starts_at:
        start_micros = epoch_micros(starts_at).alias("start_micros")
        requests = requests.select("request_id", "num_messages", start_micros)
    else:
        requests = _assign_sequential_start_times(requests, step_micros)
    rng = SeededRandom(seed or uuid.uuid4().hex, ["request_id", "seq"])
    event_columns = pushdown_barrier(
        id=format_uuid4("id_digits"),
        timestamp=format_iso_timestamp("made_at"),
        **{
            name: rng.uniform(name, *bounds) for name, bounds in SAMPLING_RANGES.items()
        },
        device_id=concat(
            lit(DEVICE_PREFIX), rng.hex_digits("device_id", DEVICE_DIGITS)
        ),
        vehicle_type=rng.choice("vehicle_type", VEHICLE_TYPES),
    )
    exploded = explode_requests(requests).withColumns(
        {
            "id_digits": rng.hex_digits("id", 32),
            "made_at": from_epoch_micros(
                col("start_micros") + col("seq") * step_micros
            ),
        }
    )
    return exploded.select("request_id", "seq", event_columns)


def _assign_sequential_start_times(requests: DataFrame, step_micros: int) -> DataFrame:
    """Assign ``start_micros`` so that each request starts when the previous one ends."""
    non_empty = requests.filter(col("num_messages") > 0)
    queued = truncate_lineage(
        non_empty.select("request_id", "num_messages", pushdown_barrier(queue=lit(0)))
    )
    running_totals = KeySlices.fit(queued, ["queue"], "request_id").with_running_sum(
        queued, "num_messages"
    )
    start_micros = (
        time.time_ns() // 1000
        + (col("running_sum") - col("num_messages")) * step_micros
    )
    return running_totals.select(
        "request_id", "num_messages", start_micros.alias("start_micros")
    )
