"""Detection of devices that were close to each other in both space and time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from fleetwake.functions.clock import from_epoch_micros
from fleetwake.operators.proximity import find_contacts
from fleetwake.plans.tracks.fixes import device_fixes
from fleetwake.sources.tables import read_table

CONTACT_METRES = 100
CONTACT_SECONDS = 30


def encounters(
    stored: DataFrame,
    max_metres: float = CONTACT_METRES,
    max_seconds: int = CONTACT_SECONDS,
) -> DataFrame:
    """Return the contact count and the first and last contact time for each device pair.

    A contact is a pair of fixes within ``max_metres`` and ``max_seconds`` of each other.
    """
    device_cols = ("device_id", "other_device_id")
    return (
        find_contacts(device_fixes(stored), max_metres, max_seconds)
        .groupBy(
            least(*device_cols).alias("device_a"),
            greatest(*device_cols).alias("device_b"),
        )
        .agg(
            count("*").alias("n_contacts"),
            from_epoch_micros(F.min("micros")).alias("first_time"),
            from_epoch_micros(F.max("other_micros")).alias("last_time"),
        )
    )


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of devices that came within 100 metres and 30 seconds of each other."""
    return encounters(read_table(spark, data_dir, "stored_locations"))
