"""Test the spatial operators against brute-force reference implementations."""

import heapq
import itertools
import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import sqrt

from fleetwake.operators import paths, polylines, regions
from fleetwake.operators.polylines import simplify_lines
from fleetwake.operators.proximity import find_contacts
from fleetwake.operators.zones import ZoneIndex
from tests.support.compare import to_tuples, assert_same_rows
from tests.support.geometry import (
    douglas_peucker_indexes,
    great_circle_distance_metres,
    squared_distance_to_segment,
)
from tests.support.session import session_settings
from tests.support.tables import at, create_df, zone

NEIGHBOR_OFFSETS = [
    step for step in itertools.product((-1, 0, 1), repeat=2) if any(step)
]
CIRCLE_POINTS = [
    (9 * math.cos(i % 200 / 32), 9 * math.sin(i % 200 / 32)) for i in range(201)
]


def contains(vertices, y, x):
    is_inside = False
    for (y1, x1), (y2, x2) in itertools.pairwise([*vertices, vertices[0]]):
        in_bbox = min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2)
        if in_bbox and (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1):
            return True
        if (y1 > y) != (y2 > y) and x < x1 + Fraction((y - y1) * (x2 - x1)) / Fraction(
            y2 - y1
        ):
            is_inside = not is_inside
    return is_inside


def test_zone_lookup_uses_even_odd_rule_and_includes_boundaries(spark):
    rng = random.Random(5)
    rings = [
        [(rng.randint(-n, n), rng.randint(-n, n)) for _ in range(7)]
        for n in (2, 9, 9, 40)
    ]
    star = [(512 + 192 * (i % 2), i * math.tau / 400) for i in range(400)]
    rings.append(
        [(int(r * math.sin(a)) / 64, int(r * math.cos(a)) / 64) for r, a in star]
    )
    points = [(y / 2, x / 2) for y in range(-24, 25) for x in range(-24, 25)]
    index = ZoneIndex.build(
        create_df(spark, "geofences", itertools.starmap(zone, enumerate(rings)))
    )
    result = index.locate(
        spark.createDataFrame(points, "latitude float, longitude float")
    )
    expected = [
        (*point, i)
        for point in points
        for i, ring in enumerate(rings)
        if contains(ring, *point)
    ]
    assert_same_rows(result.select("latitude", "longitude", "zone_id"), expected)


def test_contacts_match_brute_force_including_poles_and_antimeridian(spark):
    rng = random.Random(6)
    areas = [(0, 0, 0.002), (60, 180, 0.004)]
    areas += [(89.999, 0, 180), (-89.99, 179, 12), (-89.996, 0, 180)]
    positions = {}
    for base_latitude, base_longitude, spread in areas * 130:
        latitude = min(90.0, base_latitude + rng.uniform(-0.002, 0.002))
        longitude = (base_longitude + rng.uniform(-spread, spread) + 180) % 360 - 180
        positions[rng.choice("aaabcdefgh"), rng.randint(-90, 90)] = (
            latitude,
            longitude,
        )
    positions_df = spark.createDataFrame(
        [
            (device, at(seconds), *position)
            for (device, seconds), position in positions.items()
        ],
        "device_id string, event_time timestamp_ntz, latitude double, longitude double",
    )
    sorted_events = sorted((seconds, device) for device, seconds in positions)
    expected = [
        (a, b, (later - earlier) * 10**6)
        for (earlier, a), (later, b) in itertools.combinations(sorted_events, 2)
        if a != b and later - earlier <= 30
        if great_circle_distance_metres(positions[a, earlier], positions[b, later])
        <= 100
    ]
    contacts = find_contacts(positions_df, 100, 30, bundle_rows=2, lane_pairs=100)
    assert len(expected) > 500
    time_deltas = contacts.selectExpr(
        "device_id", "other_device_id", "other_micros - micros"
    )
    assert_same_rows(time_deltas, expected)


@pytest.mark.parametrize("tile_sides", [regions.TILE_SIDES, (4, 16)])
def test_labels_regions_in_random_grid_long_chain_and_across_antimeridian(
    spark, tile_sides
):
    width = regions.GRID.n_columns
    rng = random.Random(7)
    cells = {
        (y, x % width)
        for y in range(240, 280)
        for x in range(-20, 20)
        if rng.random() < 0.4
    }
    cells |= {(1000 + i, 3000 + i) for i in range(4000) if i != 77}
    expected, unvisited = [], set(cells)
    for root in sorted(cells):
        region = [root] if root in unvisited else []
        unvisited.discard(root)
        for y, x in region:
            neighbors = unvisited & {
                (y + dy, (x + dx) % width) for dy, dx in NEIGHBOR_OFFSETS
            }
            unvisited -= neighbors
            region.extend(neighbors)
        expected += [(y * width + x, root[0] * width + root[1]) for y, x in region]
    cells_df = spark.createDataFrame([(y * width + x,) for y, x in cells], "cell long")
    assert_same_rows(regions.label_regions(cells_df, tile_sides), expected)


@pytest.mark.parametrize(("side", "margin"), [(256, 32), (8, 2), (10, 0)])
def test_shortest_path_costs_match_dijkstra_for_any_tiling(spark, side, margin):
    width = paths.GRID.n_columns
    rng = random.Random(8)
    edges = [
        (y * width + x, (y + dy) * width + x + dx, rng.choice([0, 1, 5, 400]))
        for y, x in itertools.product(range(1, 25), repeat=2)
        for dy, dx in rng.sample(NEIGHBOR_OFFSETS, 3)
    ]
    source_cells = [2 * width + 2, 20 * width + 3, 9000 * width]
    min_costs = {}
    queue = [(0, cell) for cell in source_cells]
    while queue:
        cost, cell = heapq.heappop(queue)
        if cell not in min_costs:
            min_costs[cell] = cost
            for _, target, edge_cost in (edge for edge in edges if edge[0] == cell):
                heapq.heappush(queue, (cost + edge_cost, target))
    result = paths.compute_shortest_path_costs(
        spark.createDataFrame(edges, "source long, target long, cost long"),
        spark.createDataFrame([(cell,) for cell in source_cells], "cell long"),
        side,
        margin,
    )
    assert_same_rows(result, list(min_costs.items()))


def create_line_points_df(spark, lines):
    return spark.createDataFrame(
        [
            (name, i * i, *point, i == 0, i == len(line) - 1)
            for name, line in lines.items()
            for i, point in enumerate(line)
        ],
        "line string, step long, x double, y double, opens boolean, closes boolean",
    )


@pytest.mark.parametrize("max_task_points", [10_000, 60])
def test_single_task_and_distributed_simplification_match_douglas_peucker(
    spark, max_task_points
):
    rng = random.Random(9)
    random_walk = [
        list(itertools.accumulate(rng.choices((-1.0, 0.0, 1.0), k=400))) for _ in "xy"
    ]
    lines = {
        "walk with ties": list(zip(*random_walk)),
        "loop": np.float32(CIRCLE_POINTS).tolist(),
        "straight": [(float(i), 0.0) for i in range(150)],
        "there and back": [(float(70 - abs(70 - i)), 0.0) for i in range(130)],
        "parked": [(3.0, 3.0)] * 100,
        "pair": [(0.0, 0.0), (1.0, 1.0)],
    }
    expected = [
        (name, i * i)
        for name, line in lines.items()
        for i in douglas_peucker_indexes(line, 1.0)
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}
    ):
        simplified_df = simplify_lines(
            create_line_points_df(spark, lines), ["line"], 1.0, max_task_points
        )
        assert_same_rows(simplified_df.select("line", "step"), expected)


def test_periodic_lines_simplify_in_bounded_number_of_passes(spark, monkeypatch):
    rng = random.Random(10)
    lap = [(float(rng.randint(-9, 9)), float(rng.randint(-9, 9))) for _ in range(12)]
    lap[::3] = [(90.0, 0.0), (0.0, 90.0), (-90.0, 0.0), (0.0, -90.0)]
    lines = {
        "laps": lap * 200,
        "wave": [(float(i), 20 * math.sin(i / 3)) for i in range(2400)],
        "spiral": [(i * math.cos(i / 3), i * math.sin(i / 3)) for i in range(2400)],
    }
    points = create_line_points_df(spark, lines).withColumn(
        "step", sqrt("step").cast("long")
    )
    expected = to_tuples(simplify_lines(points, ["line"], 6.0).toArrow())
    rows_per_pass = []
    original_split = polylines._Lots._split

    def split_spy(self, reduced_df, *args):
        rows_per_pass.append(reduced_df.count())
        assert len(rows_per_pass) <= 5
        return original_split(self, reduced_df, *args)

    monkeypatch.setattr(polylines._Lots, "_split", split_spy)
    assert_same_rows(
        simplify_lines(points, ["line"], 6.0, max_task_points=1000), expected
    )
    assert rows_per_pass[0] <= 1000 * len(lines)


def test_spark_and_numpy_agree_on_floating_point_near_ties(spark):
    points = create_line_points_df(spark, {"loop": CIRCLE_POINTS})
    single_task_indexes, distributed_indexes = (
        sorted(
            math.isqrt(row.step)
            for row in simplify_lines(points, ["line"], 1.0, n).collect()
        )
        for n in (10_000, 20)
    )
    assert single_task_indexes == distributed_indexes and len(
        distributed_indexes
    ) == len(douglas_peucker_indexes(CIRCLE_POINTS, 1.0))
    for start, end in itertools.pairwise(distributed_indexes):
        endpoints = CIRCLE_POINTS[start], CIRCLE_POINTS[end]
        assert all(
            squared_distance_to_segment(point, *endpoints) <= 1
            for point in CIRCLE_POINTS[start:end]
        )
