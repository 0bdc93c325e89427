"""Schema evolution for landed tables: track added columns so that old files stay readable."""

from urllib.parse import quote, unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from fleetwake.schema import EVENT_FIELDS
from fleetwake.sources.folders import Folder

# Prefix of the empty marker files whose names encode a column's position, name and type.
_COLUMN_MARKER_PREFIX = "_column-"


def get_extra_columns(spark: SparkSession, path: str) -> list[StructField]:
    """Return all columns registered for the table beyond the nine standard event fields."""
    markers = (
        name.split(",") for name in Folder(spark, path).names(_COLUMN_MARKER_PREFIX)
    )
    return [
        StructField(unquote(name), DataType.fromDDL(unquote(ddl)))
        for _, name, ddl in markers
    ]


def evolve_schema(spark: SparkSession, path: str, schema: StructType) -> StructType:
    """Register new columns and return ``schema`` followed by any registered columns it lacks.

    Columns may be added or dropped. Changing a column's type, or only the case of its name,
    raises ``ValueError`` because old and new files could no longer be read together.
    """
    existing_fields = {
        field.name.lower(): field for field in get_extra_columns(spark, path)
    }
    for field in schema:
        existing = existing_fields.get(field.name.lower(), field)
        if existing.simpleString() != field.simpleString():
            raise ValueError(
                f"{path} holds {existing.simpleString()}, not {field.simpleString()}"
            )
    known_names = [*EVENT_FIELDS, *existing_fields]
    new_fields = (field for field in schema if field.name.lower() not in known_names)
    for position, field in enumerate(new_fields, len(existing_fields)):
        name, ddl = (
            quote(text, safe="") for text in (field.name, field.dataType.simpleString())
        )
        (
            Folder(spark, path) / f"{_COLUMN_MARKER_PREFIX}{position:04d},{name},{ddl}"
        ).touch()
    dropped_fields = (
        field for field in existing_fields.values() if field.name not in schema.names
    )
    return StructType([*schema, *dropped_fields])
