"""Schemas and constants for the two core record types: location events and topic messages."""

from collections.abc import Sequence

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DEFAULT_TOPIC = "locations"

# Location event fields, in serialization and storage order.
EVENT_FIELDS = (
    "id",
    "timestamp",
    "latitude",
    "longitude",
    "elevation",
    "speed",
    "direction",
    "device_id",
    "vehicle_type",
)
NUMBER_FIELDS = ("latitude", "longitude", "elevation", "speed", "direction")

# Common values of vehicle_type. The field itself accepts any string.
VEHICLE_TYPES = ("car", "truck", "motorcycle", "bicycle", "bus")

# Numeric fields are produced and validated as 64-bit doubles, and stored as 32-bit floats.
PRODUCED_NUMBER = DoubleType()
STORED_NUMBER = FloatType()

# The columns that identify a message within its topic.
MESSAGE_POSITION_COLUMNS = ("partition", "offset")

MESSAGE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampNTZType()),
        StructField("timestamptype", IntegerType()),
    ]
)
HEADERS_FIELD = StructField(
    "headers",
    ArrayType(StructType().add("key", StringType()).add("value", BinaryType())),
)


def event_schema(
    number_type: DataType = STORED_NUMBER, fields: Sequence[str] = EVENT_FIELDS
) -> StructType:
    """Build the schema for the given event fields, using ``number_type`` for numeric fields."""
    return StructType(
        [
            StructField(name, number_type if name in NUMBER_FIELDS else StringType())
            for name in fields
        ]
    )
