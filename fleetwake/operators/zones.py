"""Point-in-polygon join of positions to geofence zones, as an equi-join on grid cells.

Each zone is rasterized at a resolution that suits its size. A cell that no edge touches is
classified once as fully inside or outside. Boundary cells keep only the edges that an eastward
ray can intersect, so a position is tested against a few edges even in a very detailed zone.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    col,
    collect_set,
    exists,
    explode,
    floor,
    forall,
    get,
    greatest,
    isnull,
    least,
    lit,
    log,
    sequence,
    struct,
    transform,
    when,
)

from fleetwake.functions.columns import is_finite
from fleetwake.operators.joins import broadcast_if_small

# Cells are 4 ** level degrees wide. Dividing by a power of two is exact, so no position falls
# into the wrong cell.
_MIN_LEVEL, _MAX_LEVEL = -8, 3
_MAX_CELLS_ACROSS = 16
_AXES = ("latitude", "longitude")
_CELL = ["_level", "_row", "_column"]


@dataclass(frozen=True)
class ZoneIndex:
    """Spatial index holding the grid cells of all valid zones and their distinct grid levels."""

    cells: DataFrame
    levels: list[int]

    @classmethod
    def build(cls, geofences: DataFrame) -> "ZoneIndex":
        """Index geofences by their ``ring``. All other columns are included in every match.

        Rings that are null, have a missing coordinate or have under three vertices are skipped.
        """
        attributes = [name for name in geofences.columns if name != "ring"]
        cells = _rasterize_polygons(_prepare_polygons(geofences)).select(
            *attributes, *_CELL, "_edges"
        )
        cells = broadcast_if_small(cells)
        return cls(cells, sorted(cells.agg(collect_set("_level")).first()[0]))

    def locate(self, positions: DataFrame, how: str = "inner") -> DataFrame:
        """Return one row per position and containing zone (even-odd rule, boundary included).

        With ``how="left"`` every position is kept, and may also have rows with no zone.
        """
        y = col("latitude").cast("double")
        x = col("longitude").cast("double")
        level = explode(lit(self.levels or [_MAX_LEVEL]))
        probes = positions.withColumn("_level", level).withColumns(
            {"_row": floor(y / _cell_size()), "_column": floor(x / _cell_size())}
        )
        aliases = {name: f"_zone{name}" for name in _CELL}
        same_cell = [col(name) == col(alias) for name, alias in aliases.items()]
        is_inside = isnull("_edges") | _contains_point(col("_edges"), y, x)
        matches = probes.join(
            self.cells.withColumnsRenamed(aliases), [*same_cell, is_inside], how
        )
        return matches.drop(*_CELL, *aliases.values(), "_edges")

    def near(self, positions: DataFrame) -> DataFrame:
        """Prefilter positions with a cheap semi-join on zone cells. May keep false positives."""
        level = self.levels[-1] if self.levels else _MAX_LEVEL
        coarse_keys = (
            floor(col(name) * _cell_size() / 4.0**level) for name in _CELL[1:]
        )
        cells = broadcast_if_small(
            self.cells.select(*coarse_keys).toDF(*_CELL[1:]).distinct()
        )
        position_keys = (floor(col(axis).cast("double") / 4.0**level) for axis in _AXES)
        same_cell = [key == col(name) for key, name in zip(position_keys, _CELL[1:])]
        return positions.join(cells, same_cell, "semi")


def has_valid_ring() -> Column:
    """Check that ``ring`` is finite and has at least three vertices, excluding a closing repeat."""
    ring = col("ring")
    is_closed = get(ring, 0) == get(ring, F.size(ring) - 1)
    all_finite = forall(
        ring, lambda pt: is_finite(pt.latitude) & is_finite(pt.longitude)
    )
    return all_finite & (F.size(ring) - is_closed.cast("int") >= 3)


def _cell_size() -> Column:
    return F.pow(4.0, "_level")


def _prepare_polygons(geofences: DataFrame) -> DataFrame:
    """Filter to valid zones and add their ``_edges`` and grid ``_level``."""
    ring = col("ring")

    def build_edge(vertex: Column, index: Column) -> Column:
        next_vertex = get(ring, (index + 1) % F.size(ring))
        return struct(
            vertex.latitude.alias("y1"),
            vertex.longitude.alias("x1"),
            next_vertex.latitude.alias("y2"),
            next_vertex.longitude.alias("x2"),
        )

    extent = greatest(
        *(array_max(ring[axis]) - array_min(ring[axis]) for axis in _AXES)
    )
    level = ceil(least(log(4.0, extent / _MAX_CELLS_ACROSS), lit(_MAX_LEVEL)))
    return geofences.filter(has_valid_ring()).withColumns(
        {
            "_edges": transform(ring, build_edge),
            "_level": greatest(level, lit(_MIN_LEVEL)).cast("int"),
        }
    )


def _rasterize_polygons(polygons: DataFrame) -> DataFrame:
    """Return the grid cells covering each zone. ``_edges`` is null for interior cells."""
    size, edges = _cell_size(), col("_edges")
    south = col("_row") * size
    west = col("_column") * size

    def cell_indexes(axis: str, limit: float) -> Column:
        low, high = (
            floor(
                least(greatest(bound(f"ring.{axis}"), lit(-limit)), lit(limit)) / size
            )
            for bound in (array_min, array_max)
        )
        return sequence(low, high)

    def intersects_row(edge: Column) -> Column:
        return (greatest(edge.y1, edge.y2) >= south) & (
            least(edge.y1, edge.y2) <= south + size
        )

    cells = (
        polygons.withColumn("_columns", cell_indexes("longitude", 180.0))
        .withColumn("_row", explode(cell_indexes("latitude", 90.0)))
        .withColumn("_edges", F.filter(edges, intersects_row))
        .withColumn("_column", explode("_columns"))
        .withColumn(
            "_edges", F.filter(edges, lambda edge: greatest(edge.x1, edge.x2) >= west)
        )
    )
    is_boundary = exists(edges, lambda edge: least(edge.x1, edge.x2) <= west + size)
    covering = cells.filter(
        is_boundary | _contains_point(edges, south + size / 2, west + size / 2)
    )
    return covering.withColumn("_edges", when(is_boundary, edges))


def _contains_point(edges: Column, y: Column, x: Column) -> Column:
    """Check whether a point is on an edge or its eastward ray crosses an odd number of edges."""

    def cross_product(edge: Column) -> Column:
        return (edge.x2 - edge.x1) * (y - edge.y1) - (edge.y2 - edge.y1) * (x - edge.x1)

    def crosses_ray(edge: Column) -> Column:
        return ((edge.y1 > y) != (edge.y2 > y)) & (
            (cross_product(edge) > 0) == (edge.y2 > edge.y1)
        )

    def is_on_edge(edge: Column) -> Column:
        return (
            y.between(least(edge.y1, edge.y2), greatest(edge.y1, edge.y2))
            & x.between(least(edge.x1, edge.x2), greatest(edge.x1, edge.x2))
            & (cross_product(edge) == 0)
        )

    return (F.size(F.filter(edges, crosses_ray)) % 2 == 1) | exists(edges, is_on_edge)
