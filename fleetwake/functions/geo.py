"""Spherical distance and grid expressions, computed in double precision from degrees."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    asinh,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    tan,
    when,
)

from fleetwake.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000.0
KMH_PER_METRE_PER_SECOND = 3.6
CELLS_PER_DEGREE = 100


def _as_double(value: ColumnOrName) -> Column:
    return as_column(value).cast("double")


def great_circle_m(
    latitude_a: ColumnOrName,
    longitude_a: ColumnOrName,
    latitude_b: ColumnOrName,
    longitude_b: ColumnOrName,
) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    lat_a = _as_double(latitude_a)
    lat_b = _as_double(latitude_b)
    dlat = radians(lat_b - lat_a)
    dlon = radians(_as_double(longitude_b) - _as_double(longitude_a))
    cos_lat_product = cos(radians(lat_a)) * cos(radians(lat_b))
    haversine = sin(dlat / 2) ** 2 + cos_lat_product * sin(dlon / 2) ** 2
    # Clamp to 1, since rounding error can push the sum slightly higher near the antipode.
    central_angle = 2 * asin(sqrt(least(haversine, lit(1.0))))
    return when((dlat + dlon).isNotNull(), EARTH_RADIUS_M * central_angle)


def wrap_longitude(degrees: Column) -> Column:
    """Wrap a longitude or longitude difference from [-360, 360] into [-180, 180]."""
    return (
        when(degrees > 180, degrees - 360)
        .when(degrees < -180, degrees + 360)
        .otherwise(degrees)
    )


def grid_cell(degrees: ColumnOrName) -> Column:
    """Return the index of the 0.01-degree grid cell containing the coordinate."""
    return floor(_as_double(degrees) * CELLS_PER_DEGREE).cast("int")


def tile_x(longitude: ColumnOrName, zoom: int) -> Column:
    """Return the Web Mercator tile column. Longitude 180 maps to the last column."""
    n_tiles = 2**zoom
    tile_index = floor(n_tiles * (_as_double(longitude) + 180) / 360)
    return least(tile_index, lit(n_tiles - 1)).cast("int")


def tile_y(latitude: ColumnOrName, zoom: int) -> Column:
    """Return the Web Mercator tile row, numbered from north to south."""
    northing = asinh(tan(radians(_as_double(latitude)))) / math.pi
    return floor(2**zoom * (1 - northing) / 2).cast("int")


def unit_vector(latitude: ColumnOrName, longitude: ColumnOrName) -> dict[str, Column]:
    """Convert latitude and longitude to ``x``, ``y`` and ``z`` columns on the unit sphere."""
    phi = radians(_as_double(latitude))
    lam = radians(_as_double(longitude))
    return {"x": cos(phi) * cos(lam), "y": cos(phi) * sin(lam), "z": sin(phi)}
