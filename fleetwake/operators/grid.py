"""Cell ids for the 0.01-degree grid, in row-major order from the southwest corner."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod

from fleetwake.functions.columns import ColumnOrName, as_column, floor_div
from fleetwake.functions.geo import CELLS_PER_DEGREE

_SOUTH = -90 * CELLS_PER_DEGREE
_WEST = -180 * CELLS_PER_DEGREE


class Grid:
    """A grid index whose cell ids preserve the sort order of ``(lat_cell, lon_cell)``.

    If ``wraps`` is true, longitude 180 maps to -180; otherwise it has its own grid column.
    """

    def __init__(self, wraps: bool):
        self.n_columns = 360 * CELLS_PER_DEGREE + (0 if wraps else 1)

    def cell(self, lat_cell: ColumnOrName, lon_cell: ColumnOrName) -> Column:
        """Return the cell id for the given latitude and longitude indices."""
        row = as_column(lat_cell).cast("long") - _SOUTH
        return row * self.n_columns + (as_column(lon_cell) - _WEST) % self.n_columns

    def row(self, cell_id: ColumnOrName) -> Column:
        """Return the cell's grid row, starting from 0 at the south pole."""
        return floor_div(cell_id, self.n_columns)

    def column(self, cell_id: ColumnOrName) -> Column:
        """Return the cell's grid column, starting from 0 at longitude -180."""
        return pmod(cell_id, lit(self.n_columns))

    def lat_cell(self, cell_id: ColumnOrName) -> Column:
        """Return the cell's latitude index."""
        return (self.row(cell_id) + _SOUTH).cast("int")

    def lon_cell(self, cell_id: ColumnOrName) -> Column:
        """Return the cell's longitude index."""
        return (self.column(cell_id) + _WEST).cast("int")
