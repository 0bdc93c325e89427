"""Join helpers that broadcast based on measured table size and handle skewed keys."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_set,
    explode,
    floor,
    least,
    lit,
    log2,
    map_keys,
    map_values,
    octet_length,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from fleetwake.functions.columns import or_zero
from fleetwake.operators.slices import SLICE, KeySlices, Transform, unchanged
from fleetwake.sources.workspace import truncate_lineage

# Session config key and default for the broadcast threshold, in bytes.
BROADCAST_LIMIT_SETTING = "spark.fleetwake.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

_BITS_PER_LEVEL = 6


class SizedTable(NamedTuple):
    """A materialized DataFrame and whether it is small enough to broadcast."""

    rows: DataFrame
    is_small: bool


def materialize_with_size(df: DataFrame) -> SizedTable:
    """Materialize a DataFrame and estimate its size in bytes in the same pass."""
    observation = Observation()
    total_bytes = F.sum(_estimate_bytes(struct("*"), df.schema)).alias("n_bytes")
    materialized = truncate_lineage(df.observe(observation, total_bytes))
    limit = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    return SizedTable(materialized, (observation.get["n_bytes"] or 0) <= int(limit))


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in a row: one 8-byte word plus any variable-length or nested data."""
    word_size = lit(8).cast("long")
    match data_type:
        case StringType() | BinaryType():
            return word_size + or_zero(octet_length(value))
        case StructType():
            return sum(
                (
                    _estimate_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                word_size,
            )
        case ArrayType(elementType=item_type):
            return or_zero(
                aggregate(
                    value, word_size, lambda acc, x: acc + _estimate_bytes(x, item_type)
                )
            )
        case MapType(keyType=key_type, valueType=item_type):
            key_bytes = _estimate_bytes(map_keys(value), ArrayType(key_type))
            return key_bytes + _estimate_bytes(map_values(value), ArrayType(item_type))
    return word_size


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size is within the limit; otherwise joins shuffle."""
    df, is_small = materialize_with_size(df)
    return broadcast(df) if is_small else df


def lookup_join(
    source: DataFrame,
    lookup: DataFrame | SizedTable,
    join_keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    prepare: Transform = unchanged,
) -> DataFrame:
    """Join ``prepare(source)``, whose keys may be skewed, to a lookup table with unique keys.

    A small lookup table is broadcast. Otherwise, hot keys detected in a sample of the source are
    salted with a hash of the ``spread_by`` columns, and only the lookup rows for those keys are
    replicated across salts.
    """
    prepared = prepare(source)
    lookup, is_small = (
        lookup if isinstance(lookup, SizedTable) else materialize_with_size(lookup)
    )
    if is_small:
        if how == "inner":
            # Spark can push a semi join below an aggregate on the left side, but not an inner join.
            prepared = prepared.join(
                broadcast(lookup.select(*join_keys)), list(join_keys), "semi"
            )
        return prepared.join(broadcast(lookup), list(join_keys), how)

    def add_salt(df: DataFrame) -> DataFrame:
        return df.withColumn("_salt", xxhash64(*spread_by))

    slices = KeySlices.fit(
        source, join_keys, "_salt", lambda sample: add_salt(prepare(sample))
    )
    salted = slices.label(add_salt(prepared)).drop("_salt")
    return salted.join(slices.replicate(lookup), [*join_keys, SLICE], how).drop(SLICE)


def range_join(
    points: DataFrame,
    ranges: DataFrame,
    join_keys: Sequence[str],
    position: str,
    start: str,
    end: str,
) -> DataFrame:
    """Join each point to every range with matching keys where ``start <= position < end``.

    Each range is assigned to buckets at least as wide as itself, so it spans at most two regardless
    of its length. Each point probes one bucket per width in use, of which there are at most 11.
    """
    ranges, is_small = materialize_with_size(ranges.filter(col(start) < col(end)))
    length = col(end).cast("decimal(20, 0)") - col(start)
    level = floor(log2(length) / _BITS_PER_LEVEL) + 1
    ranges = ranges.withColumn(
        "_bits", least(level * _BITS_PER_LEVEL, lit(63)).cast("int")
    )
    bit_widths = ranges.agg(collect_set("_bits")).first()[0]

    buckets = sequence(_bucket(col(start)), _bucket(col(end) - 1))
    bucketed_ranges = ranges.withColumn("_bucket", explode(buckets))
    probes = points.withColumn("_bits", explode(lit(bit_widths).cast("array<int>")))
    candidates = probes.withColumn("_bucket", _bucket(col(position))).join(
        broadcast(bucketed_ranges) if is_small else bucketed_ranges,
        [*join_keys, "_bits", "_bucket"],
    )
    in_range = (col(position) >= col(start)) & (col(position) < col(end))
    return candidates.filter(in_range).drop("_bits", "_bucket")


def _bucket(position: Column) -> Column:
    return call_function("shiftright", position, col("_bits"))
