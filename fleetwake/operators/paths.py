"""Multi-source shortest paths on a grid.

Relaxing one edge per Spark job would take as many jobs as the longest path has edges. Instead,
each iteration solves whole tiles, which overlap by a margin, and another iteration is needed only
where a path leaves a tile and its margin. Iteration continues until no cost improves.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lit, sequence

from fleetwake.functions.columns import floor_div
from fleetwake.kernels.grids import relax_tile
from fleetwake.operators.grid import Grid
from fleetwake.sources.workspace import truncate_lineage, save

GRID = Grid(wraps=False)
TILE_SIDE = 256
TILE_MARGIN = 32


def compute_shortest_path_costs(
    edges: DataFrame,
    start_cells: DataFrame,
    tile_side: int = TILE_SIDE,
    margin: int = TILE_MARGIN,
) -> DataFrame:
    """Return the minimum ``cost`` to every ``cell`` reachable from any of ``start_cells``.

    ``edges`` has one row ``(source, target, cost)`` per pair of adjacent ``GRID`` cells, with
    non-negative integer costs. A tile therefore holds at most eight edges per cell.
    The edges are scanned once per iteration, so they should be a checkpoint or a table.
    """

    def explode_tiles(df: DataFrame, cell_col: str) -> DataFrame:
        return (
            df.withColumn(
                "tile", explode(_covering_tiles(GRID.row(cell_col), tile_side, margin))
            )
            .withColumn(
                "across",
                explode(_covering_tiles(GRID.column(cell_col), tile_side, margin)),
            )
            .withColumn("tile", col("tile") * (2 * GRID.n_columns) + col("across"))
            .drop("across")
        )

    tiled_edges = explode_tiles(edges.select("source", "target", "cost"), "source")
    costs = truncate_lineage(
        start_cells.select("cell", lit(0).cast("long").alias("cost"))
    )
    active_tiles = explode_tiles(costs, "cell").select("tile").distinct()
    checkpoints = []
    while True:
        tile_costs = truncate_lineage(
            tiled_edges.join(active_tiles, "tile", "semi")
            .groupBy("tile")
            .cogroup(
                explode_tiles(costs, "cell")
                .join(active_tiles, "tile", "semi")
                .groupBy("tile")
            )
            .applyInArrow(relax_tile, "cell long, cost long, tile long")
        )
        # A tile also emits cells just outside its margin, without knowing their current costs.
        improved = (
            _min_cost_per_cell(tile_costs)
            .join(costs.withColumnRenamed("cost", "known"), "cell", "left")
            .filter(isnull("known") | (col("cost") < col("known")))
        )
        costs = _min_cost_per_cell(costs.unionByName(tile_costs.drop("tile")))
        # Reprocess a tile if it covers a cell whose improved cost it did not compute itself.
        updates = explode_tiles(improved, "cell").join(
            tile_costs, ["tile", "cell", "cost"], "anti"
        )
        stale, checkpoints = checkpoints, [
            save(updates.select("tile").distinct()),
            save(costs),
        ]
        for checkpoint in stale:
            checkpoint.discard()
        active_tiles, costs = (checkpoint.rows for checkpoint in checkpoints)
        if not checkpoints[0].n_rows:
            return costs


def _covering_tiles(index: Column, tile_side: int, margin: int) -> Column:
    return sequence(
        floor_div(index - margin, tile_side), floor_div(index + margin, tile_side)
    )


def _min_cost_per_cell(costs: DataFrame) -> DataFrame:
    return costs.groupBy("cell").agg(F.min("cost").alias("cost"))
