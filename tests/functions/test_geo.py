import pytest

from fleetwake.functions import geo
from tests.support.geometry import great_circle_distance_metres


def test_great_circle_distance_handles_antimeridian_pole_and_antipodes(spark):
    pairs = [
        (47.0, 14.0, 47.001, 14.001),
        (-16.0, 179.9999, -16.0, -179.9999),
        (89.9999, 0.0, 89.9999, 180.0),
        (12.0, 20.0, -12.0, -160.0),
        (5.0, 5.0, 5.0, 5.0),
    ]
    pair_with_null = (None, 0.0, 1.0, 1.0)
    df = spark.createDataFrame(
        [*pairs, pair_with_null], "a double, b double, c double, d double"
    )
    distances = [
        row[0] for row in df.select(geo.great_circle_m("a", "b", "c", "d")).collect()
    ]
    assert distances[:-1] == pytest.approx(
        [great_circle_distance_metres(pair[:2], pair[2:]) for pair in pairs]
    )
    assert distances[-1] is None


def test_grid_cells_and_tiles_at_boundary_coordinates(spark):
    coordinates = [(85.05, -180.0), (-0.001, 0.0), (-85.05, 180.0)]
    df = spark.createDataFrame(coordinates, "y double, x double")
    result_df = df.select(geo.grid_cell("y"), geo.tile_x("x", 4), geo.tile_y("y", 4))
    assert [tuple(row) for row in result_df.collect()] == [
        (8505, 0, 0),
        (-1, 8, 8),
        (-8505, 15, 15),
    ]
