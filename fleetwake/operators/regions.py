"""Connected-component labelling of grid cells, in a fixed number of passes for any region size.

Cells are first merged within small tiles. Only cells on a tile's boundary can touch another tile,
so only they enter the next pass, which uses larger tiles. Geometry bounds the group size: with
the default sizes and every cell on earth present, the largest group has under a million rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from fleetwake.functions.columns import floor_div
from fleetwake.kernels.grids import merge_labels
from fleetwake.operators.grid import Grid
from fleetwake.sources.workspace import truncate_lineage

GRID = Grid(wraps=True)
# Each tile size divides the next. A final pass covers the whole grid.
TILE_SIDES = (256, 4096)


def label_regions(
    cells: DataFrame, tile_sides: Sequence[int] = TILE_SIDES
) -> DataFrame:
    """Return each distinct ``GRID`` ``cell`` with the smallest cell in its region as ``label``."""
    n_columns = GRID.n_columns
    active_cells = cells.select("cell", col("cell").alias("label"))
    passes = []
    for side in (*tile_sides, n_columns):
        tiles = active_cells.groupBy(
            floor_div(GRID.row("cell"), side).alias("tile_row"),
            floor_div(GRID.column("cell"), side).alias("tile_column"),
        )
        merged = tiles.applyInArrow(
            lambda tile: merge_labels(tile, n_columns),
            "cell long, label long, merged long",
        )
        passes.append(truncate_lineage(merged))
        active_cells = (
            passes[-1]
            .filter(_is_on_tile_boundary(side))
            .select("cell", col("merged").alias("label"))
        )

    labels = passes[0].select("cell", col("merged").alias("label"))
    for pass_df in passes[1:]:
        label_mapping = (
            pass_df.filter(col("label") != col("merged")).drop("cell").distinct()
        )
        labels = labels.join(label_mapping, "label", "left").select(
            "cell", coalesce("merged", "label").alias("label")
        )
    return labels


def _is_on_tile_boundary(side: int) -> Column:
    row = GRID.row("cell")
    column = GRID.column("cell")
    return (
        (row % side).isin(0, side - 1)
        | (column % side).isin(0, side - 1)
        | (column == GRID.n_columns - 1)
    )
