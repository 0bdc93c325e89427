"""Travel times between grid cells, estimated from observed vehicle movements."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from fleetwake.functions.clock import MICROS_PER_SECOND, micros_between
from fleetwake.functions.columns import floor_div
from fleetwake.functions.geo import CELLS_PER_DEGREE, grid_cell
from fleetwake.operators.paths import GRID, compute_shortest_path_costs
from fleetwake.operators.quantiles import lower_median_position, rank_values, values_at
from fleetwake.plans.tracks.fixes import (
    POSITION,
    build_device_tracks,
    is_within_max_gap,
)
from fleetwake.sources.tables import read_table
from fleetwake.sources.workspace import truncate_lineage


def extract_cell_transitions(locations: DataFrame) -> DataFrame:
    """Return each transition within a trip from a ``source`` cell to an adjacent ``target`` cell.

    ``micros`` is the time from entering the source to entering the target.
    """
    fixes, slices = build_device_tracks(locations)
    cell, previous = col("cell"), col("previous")
    cell_fixes = fixes.withColumn("cell", GRID.cell(*map(grid_cell, POSITION))).drop(
        *POSITION
    )
    cell_entries = truncate_lineage(
        slices.with_previous(cell_fixes, ["cell"])
        .withColumn(
            "continues", is_within_max_gap(previous.event_time, col("event_time"))
        )
        .filter(~col("continues") | (cell != previous.cell))
        .drop("previous")
    )

    def is_adjacent(get_index: Callable[[Column], Column]) -> Column:
        return F.abs(get_index(cell) - get_index(previous.cell)) <= 1

    return (
        slices.with_previous(cell_entries, ["cell"])
        .filter(col("continues") & is_adjacent(GRID.row) & is_adjacent(GRID.column))
        .select(
            previous.cell.alias("source"),
            cell.alias("target"),
            micros_between(previous.event_time, "event_time").alias("micros"),
        )
    )


def build_transition_edges(transitions: DataFrame) -> DataFrame:
    """Build one edge per source and target, with ``n_moves`` and lower median time as ``cost``."""
    edge_keys = ["source", "target"]
    cost = values_at("micros", {"cost": lower_median_position})
    ranked = rank_values(transitions, edge_keys, "micros")
    return ranked.groupBy(*edge_keys).agg(F.sum("n_rows").alias("n_moves"), *cost)


def find_busiest_cells(edges: DataFrame) -> DataFrame:
    """Return the ``cell`` with the most departures per one-degree square (lowest ID on ties)."""
    departures = edges.groupBy("source").agg(F.sum("n_moves").alias("n_moves"))
    square = (
        floor_div(index("source"), CELLS_PER_DEGREE)
        for index in (GRID.row, GRID.column)
    )
    busiest = F.min(struct(-col("n_moves"), "source"))["source"]
    return departures.groupBy(*square).agg(busiest.alias("cell")).select("cell")


def travel_times(locations: DataFrame) -> DataFrame:
    """Compute the shortest travel time to each cell from any of the busiest cells."""
    edges = truncate_lineage(
        build_transition_edges(truncate_lineage(extract_cell_transitions(locations)))
    )
    return compute_shortest_path_costs(edges, find_busiest_cells(edges)).select(
        GRID.lat_cell("cell").alias("lat_cell"),
        GRID.lon_cell("cell").alias("lon_cell"),
        (col("cost") / MICROS_PER_SECOND).alias("travel_seconds"),
    )


def travel_time_from_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the travel time to each grid cell from the busiest cells."""
    return travel_times(read_table(spark, data_dir, "stored_locations"))
