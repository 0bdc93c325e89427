"""Finds candidate service sites by k-means clustering of stationary vehicle positions."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, get, lit

from fleetwake.functions.geo import unit_vector
from fleetwake.functions.rules import has_valid_position, usable_speed
from fleetwake.operators.kmeans import fit_centres, nearest_centre
from fleetwake.plans.tracks.fixes import MOVING_KMH, POSITION
from fleetwake.sources.tables import read_table
from fleetwake.sources.workspace import truncate_lineage

N_CLUSTERS = 20


def compute_standstill_clusters(
    locations: DataFrame, n_clusters: int = N_CLUSTERS
) -> DataFrame:
    """Return each distinct stationary position with its row count and nearest cluster centre."""
    points = truncate_lineage(
        locations.filter(has_valid_position() & (usable_speed() < MOVING_KMH))
        .groupBy(*POSITION)
        .agg(count("*").alias("weight"))
        .withColumns(unit_vector(*POSITION))
    )
    centres = fit_centres(points, n_clusters)
    x, y, z = centres.T
    latitudes, longitudes = np.degrees(
        [np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)]
    ).tolist()
    return points.withColumn("cluster_id", nearest_centre(centres).cluster_id).select(
        *POSITION,
        col("weight").alias("n_rows"),
        "cluster_id",
        get(lit(latitudes), "cluster_id").alias("centre_latitude"),
        get(lit(longitudes), "cluster_id").alias("centre_longitude"),
    )


def cluster_standstill_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stationary vehicle positions into 20 clusters."""
    return compute_standstill_clusters(read_table(spark, data_dir, "stored_locations"))
