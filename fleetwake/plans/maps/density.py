"""Fleet density: position counts per map tile and geofence zone, and hotspot regions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
)

from fleetwake.functions.clock import date_of
from fleetwake.functions.columns import is_finite
from fleetwake.functions.geo import grid_cell, tile_x, tile_y
from fleetwake.functions.rules import has_valid_position, in_range
from fleetwake.operators.arrivals import with_event_time
from fleetwake.operators.joins import lookup_join
from fleetwake.operators.regions import GRID, label_regions
from fleetwake.operators.zones import ZoneIndex
from fleetwake.schema import EVENT_FIELDS
from fleetwake.sources.tables import read_table
from fleetwake.sources.workspace import truncate_lineage

ZOOMS = (4, 8, 12, 16)
# Latitude limit of the Web Mercator projection.
MAX_MAP_LATITUDE = 85.05
BUSY_CELL_DEVICES = 3


def tile_density(locations: DataFrame, zooms: Sequence[int] = ZOOMS) -> DataFrame:
    """Count distinct events and devices per Web Mercator tile at each zoom level.

    Tiles are computed once, at the maximum zoom. Coarser tiles are derived by bit shifting.
    """
    max_zoom = max(zooms)
    on_map = (F.abs(col("latitude").cast("double")) <= MAX_MAP_LATITUDE) & in_range(
        "longitude"
    )
    event_counts = (
        locations.filter(on_map)
        .select(*EVENT_FIELDS)
        .distinct()
        .groupBy(
            tile_x("longitude", max_zoom).alias("tile_x"),
            tile_y("latitude", max_zoom).alias("tile_y"),
            "device_id",
        )
        .agg(count("*").alias("n_events"))
    )
    tile_cols = (
        call_function("shiftright", col(name), max_zoom - col("zoom")).alias(name)
        for name in ("tile_x", "tile_y")
    )
    return (
        event_counts.withColumn("zoom", explode(lit(list(zooms))))
        .groupBy("zoom", *tile_cols)
        .agg(
            F.sum("n_events").alias("n_events"),
            count_distinct("device_id").alias("n_devices"),
        )
    )


def zone_traffic(locations: DataFrame, geofences: DataFrame) -> DataFrame:
    """Count distinct events, devices and speeding events per zone and event date."""
    zones = ZoneIndex.build(geofences.select("zone_id", "speed_limit", "ring"))
    candidates = with_event_time(zones.near(locations.filter(has_valid_position())))
    positions = (
        candidates.filter(isnotnull("event_time"))
        .select(*EVENT_FIELDS, date_of("event_time").alias("event_date"))
        .distinct()
        .select("event_date", "device_id", "latitude", "longitude", "speed")
    )
    is_speeding = is_finite("speed") & (col("speed") > col("speed_limit"))
    return (
        zones.locate(positions)
        .groupBy("zone_id", "event_date")
        .agg(
            count("*").alias("n_events"),
            count_distinct("device_id").alias("n_devices"),
            count_if(is_speeding).alias("n_speeding"),
        )
    )


def busy_regions(
    locations: DataFrame, min_devices: int = BUSY_CELL_DEVICES
) -> DataFrame:
    """Label each busy grid cell with the first cell and size of its connected component."""
    busy_cells = truncate_lineage(
        locations.filter(isnotnull("device_id") & has_valid_position())
        .groupBy(GRID.cell(grid_cell("latitude"), grid_cell("longitude")).alias("cell"))
        .agg(count_distinct("device_id").alias("n_devices"))
        .filter(col("n_devices") >= min_devices)
    )
    cells = truncate_lineage(busy_cells.join(label_regions(busy_cells), "cell"))
    region_sizes = cells.groupBy("label").agg(count("*").alias("region_cells"))
    return lookup_join(
        cells, region_sizes, ["label"], "inner", spread_by=["cell"]
    ).select(
        GRID.lat_cell("cell").alias("lat_cell"),
        GRID.lon_cell("cell").alias("lon_cell"),
        "n_devices",
        GRID.lat_cell("label").alias("region_lat_cell"),
        GRID.lon_cell("label").alias("region_lon_cell"),
        "region_cells",
    )


def map_tile_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positions and devices per map tile, for a heat map."""
    return tile_density(read_table(spark, data_dir, "stored_locations"))


def zone_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positions, devices and speeding events per geofence zone and day."""
    return zone_traffic(
        read_table(spark, data_dir, "stored_locations"),
        read_table(spark, data_dir, "geofences"),
    )


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent busy cells into the regions where the fleet operates."""
    return busy_regions(read_table(spark, data_dir, "stored_locations"))
