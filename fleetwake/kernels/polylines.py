"""Vectorized Douglas-Peucker simplification for batches of short polylines, and convex hulls."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def segment_distance(x, y, start_x, start_y, end_x, end_y) -> np.ndarray:
    """Return each point's distance to its segment, or to the start of a zero-length segment.

    Uses the cross product, which is exact for nearby 32-bit coordinates, so equidistant points
    get identical distances.
    """
    dx = end_x - start_x
    dy = end_y - start_y
    px = x - start_x
    py = y - start_y
    length_sq = dx * dx + dy * dy
    dot = px * dx + py * dy
    cross = px * dy - py * dx
    distance_sq = np.where(dot <= 0, px**2 + py**2, (x - end_x) ** 2 + (y - end_y) ** 2)
    projects_onto_segment = (dot > 0) & (dot < length_sq)
    return np.sqrt(
        np.divide(cross**2, length_sq, out=distance_sq, where=projects_onto_segment)
    )


def douglas_peucker(
    x: np.ndarray,
    y: np.ndarray,
    keep_mask: np.ndarray,
    is_placeholder: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Return a mask of points to retain, given the concatenated lines' endpoints in ``keep_mask``.

    A segment is not split if its farthest point is a placeholder for points absent from the input.
    """
    keep_mask = keep_mask.copy()
    anchors = np.flatnonzero(keep_mask)
    points = np.flatnonzero(~keep_mask)
    next_anchor = np.searchsorted(anchors, points)
    start = anchors[next_anchor - 1]
    end = anchors[next_anchor]
    while len(points):
        dist = segment_distance(
            x[points], y[points], x[start], y[start], x[end], y[end]
        )
        is_new_segment = np.diff(start, prepend=-1) != 0
        offsets = np.flatnonzero(is_new_segment)
        segment = np.cumsum(is_new_segment) - 1
        max_dist = np.maximum.reduceat(dist, offsets)[segment]
        split = np.minimum.reduceat(
            np.where(dist == max_dist, points, len(x)), offsets
        )[segment]
        should_split = (max_dist > tolerance) & ~is_placeholder[split]
        keep_mask[split[should_split]] = True
        start = np.where(points > split, split, start)
        end = np.where(points < split, split, end)
        is_active = should_split & (points != split)
        points = points[is_active]
        start = start[is_active]
        end = end[is_active]
    return keep_mask


def simplify_batches(
    batches: Iterator[pa.RecordBatch], tolerance: float
) -> Iterator[pa.RecordBatch]:
    """Simplify polylines given as sorted points, delimited by the ``opens`` and ``closes`` flags.

    A polyline that spans batches is buffered until it is complete.
    """
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        end_indices = np.flatnonzero(batch["closes"].to_numpy(zero_copy_only=False))
        if not len(end_indices):
            buffered.append(batch)
            continue
        lines = pa.Table.from_batches([*buffered, batch.slice(0, end_indices[-1] + 1)])
        buffered = [batch.slice(end_indices[-1] + 1)]
        x, y, is_start, is_end = (
            lines[name].to_numpy() for name in ("x", "y", "opens", "closes")
        )
        mask = douglas_peucker(
            x, y, is_start | is_end, lines["is_stand_in"].to_numpy(), tolerance
        )
        yield from lines.filter(mask).to_batches()


def hull_corners(points: pa.Table) -> pa.Table:
    """Return the rows that are vertices of the convex hull, using Quickhull."""
    x = points["x"].to_numpy()
    y = points["y"].to_numpy()
    order = np.lexsort((y, x))
    vertices = {order[0], order[-1]}
    edges = [(order[0], order[-1], order), (order[-1], order[0], order)]
    while edges:
        start, end, candidates = edges.pop()
        dx, dy = x[end] - x[start], y[end] - y[start]
        cross = dx * (y[candidates] - y[start]) - dy * (x[candidates] - x[start])
        if cross.max() > 0:
            vertex = candidates[cross.argmax()]
            outside = candidates[cross > 0]
            vertices.add(vertex)
            edges += [(start, vertex, outside), (vertex, end, outside)]
    return points.take(sorted(vertices))
