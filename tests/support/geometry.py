"""Unoptimised reference implementations of the geometry routines, used to verify job output."""

import math
from fractions import Fraction


def great_circle_distance_metres(a, b):
    """Compute the great-circle distance between (latitude, longitude) pairs via chord length."""
    return (
        2
        * 6_371_000
        * math.asin(min(1.0, math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2))
    )


def to_unit_vector(latitude, longitude):
    phi = math.radians(latitude)
    lam = math.radians(longitude)
    return math.cos(phi) * math.cos(lam), math.cos(phi) * math.sin(lam), math.sin(phi)


def squared_distance_to_segment(point, start, end):
    px = point[0] - start[0]
    py = point[1] - start[1]
    dx = end[0] - start[0]
    dy = end[1] - start[1]
    fraction = (
        min(1, max(0, (px * dx + py * dy) / (dx * dx + dy * dy))) if dx or dy else 0
    )
    return (px - fraction * dx) ** 2 + (py - fraction * dy) ** 2


def douglas_peucker_indexes(polyline, tolerance):
    """Return the indexes of the points Douglas-Peucker retains, using exact arithmetic."""
    points = [(Fraction(x), Fraction(y)) for x, y in polyline]
    retained_indexes = {0, len(points) - 1}
    segments = [(0, len(points) - 1)]
    while segments:
        start, end = segments.pop()
        endpoints, interior = (points[start], points[end]), points[start + 1 : end]
        squared_distances = [
            squared_distance_to_segment(point, *endpoints) for point in interior
        ]
        if squared_distances and max(squared_distances) > Fraction(tolerance) ** 2:
            split_index = start + 1 + squared_distances.index(max(squared_distances))
            retained_indexes.add(split_index)
            segments += [(start, split_index), (split_index, end)]
    return sorted(retained_indexes)
