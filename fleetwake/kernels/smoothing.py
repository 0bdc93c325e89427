"""Smooth GPS tracks using a small window of neighbouring fixes.

A fix is flagged as an outlier if it is unreachable from most of its neighbours in time. Each
inlier neighbour is then dead-reckoned to the fix's timestamp using the reported velocities, and
these predictions are averaged with the fix itself using inverse-variance weights. Positions are
Earth-centred Cartesian vectors in metres, so the poles and the antimeridian need no special
handling.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Number of fixes on each side that contribute to an estimate.
NEIGHBOURS = 3
# Outlier detection and averaging run in sequence, each needing NEIGHBOURS rows of context.
CONTEXT_ROWS = 2 * NEIGHBOURS

# Standard errors for position (m), reported velocity (m/s) and unknown velocity (m/s).
POSITION_ERROR = 8.0
VELOCITY_ERROR = 0.7
UNKNOWN_VELOCITY_ERROR = 10.0
# Typical acceleration of a vehicle away from its reported course, in m/s^2.
COURSE_DRIFT = 0.02
# The plausible speed limit is 2 * reported speed + SPEED_TOLERANCE, capped at MAX_SPEED, in m/s.
SPEED_TOLERANCE = 10.0
MAX_SPEED = 85.0
# Two fixes within this distance, in metres, are always considered consistent.
DISTANCE_TOLERANCE = 60.0


class _Fixes(NamedTuple):
    """GPS fixes as parallel arrays in metres and seconds. Unknown speeds and velocities are NaN."""

    track: np.ndarray
    micros: np.ndarray
    speed: np.ndarray
    position: np.ndarray
    velocity: np.ndarray


def smooth_batches(
    batches: Iterator[pa.RecordBatch],
    track_columns: list[str],
    radius: float,
    max_gap: float,
) -> Iterator[pa.RecordBatch]:
    """Add smoothed coordinates and the ``is_stray`` outlier flag to fixes sorted by track and time.

    Each batch's trailing rows are buffered until the next batch, with preceding rows as context.
    """
    buffered, n_emitted = None, 0
    for batch in batches:
        rows = batch if buffered is None else pa.concat_batches([buffered, batch])
        n_ready = max(len(rows) - CONTEXT_ROWS, n_emitted)
        yield _smooth(rows, track_columns, radius, max_gap)[n_emitted:n_ready]
        n_emitted = min(n_ready, CONTEXT_ROWS)
        buffered = rows[n_ready - n_emitted :]
    if buffered is not None:
        yield _smooth(buffered, track_columns, radius, max_gap)[n_emitted:]


def _smooth(
    rows: pa.RecordBatch, track_columns: list[str], radius: float, max_gap: float
) -> pa.RecordBatch:
    fixes = _to_vectors(rows, track_columns, radius)
    is_outlier = _find_outliers(fixes, max_gap)
    x, y, z = _estimate_positions(fixes, is_outlier, max_gap)
    return (
        rows.append_column(
            "smoothed_latitude", pa.array(np.degrees(np.arctan2(z, np.hypot(x, y))))
        )
        .append_column("smoothed_longitude", pa.array(np.degrees(np.arctan2(y, x))))
        .append_column("is_stray", pa.array(is_outlier))
    )


def _to_vectors(
    rows: pa.RecordBatch, track_columns: list[str], radius: float
) -> _Fixes:
    def to_float_array(name: str) -> np.ndarray:
        return rows[name].to_numpy(zero_copy_only=False).astype(float)

    phi, lam, heading = (
        np.radians(to_float_array(name))
        for name in ("latitude", "longitude", "heading")
    )
    up = np.stack([np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)])
    east = np.stack([-np.sin(lam), np.cos(lam), np.zeros_like(lam)])
    course = np.cos(heading) * np.cross(up, east, axis=0) + np.sin(heading) * east
    speed = to_float_array("metres_per_second")
    key_codes = np.stack(
        [rows[name].dictionary_encode().indices for name in track_columns]
    )
    track_ids = np.diff(key_codes, prepend=-1).any(axis=0).cumsum()
    return _Fixes(
        track_ids, rows["micros"].to_numpy(), speed, up * radius, speed * course
    )


def _iter_neighbour_pairs(
    fixes: _Fixes, max_gap: float
) -> Iterator[tuple[slice, slice, np.ndarray, np.ndarray]]:
    """Yield earlier and later slices, time gaps in seconds and a neighbour mask per row offset."""
    for offset in range(1, NEIGHBOURS + 1):
        earlier = slice(None, -offset)
        later = slice(offset, None)
        dt = (fixes.micros[later] - fixes.micros[earlier]) / 1e6
        yield earlier, later, dt, (fixes.track[earlier] == fixes.track[later]) & (
            dt <= max_gap
        )


def _find_outliers(fixes: _Fixes, max_gap: float) -> np.ndarray:
    # Start each fix with one vote so a single neighbour cannot mark it as an outlier.
    votes = np.ones(len(fixes.track))
    for earlier, later, dt, are_neighbours in _iter_neighbour_pairs(fixes, max_gap):
        speed = np.fmax(fixes.speed[earlier], fixes.speed[later])
        max_distance = DISTANCE_TOLERANCE + dt * np.fmin(
            2 * speed + SPEED_TOLERANCE, MAX_SPEED
        )
        distance = np.linalg.norm(
            fixes.position[:, later] - fixes.position[:, earlier], axis=0
        )
        vote = are_neighbours * np.where(distance <= max_distance, 1, -1)
        votes[earlier] += vote
        votes[later] += vote
    return votes < 0


def _estimate_positions(
    fixes: _Fixes, is_outlier: np.ndarray, max_gap: float
) -> np.ndarray:
    """Estimate unnormalized position vectors. Outliers with no inlier neighbours are unchanged."""
    is_inlier = ~is_outlier
    total = fixes.position * is_inlier / POSITION_ERROR**2
    for earlier, later, dt, are_neighbours in _iter_neighbour_pairs(fixes, max_gap):
        v_start = fixes.velocity[:, earlier]
        v_end = fixes.velocity[:, later]
        displacement = np.nan_to_num((v_start + v_end) / 2) * dt
        # The velocity change could have occurred at any time between the two fixes.
        velocity_variance = (
            VELOCITY_ERROR**2 + ((v_end - v_start) ** 2).sum(axis=0) / 12
        )
        velocity_variance = np.nan_to_num(
            velocity_variance, nan=UNKNOWN_VELOCITY_ERROR**2
        )
        variance = (
            POSITION_ERROR**2 + velocity_variance * dt**2 + (COURSE_DRIFT * dt**2) ** 2
        )
        weight = are_neighbours / variance
        total[:, later] += (
            weight * is_inlier[earlier] * (fixes.position[:, earlier] + displacement)
        )
        total[:, earlier] += (
            weight * is_inlier[later] * (fixes.position[:, later] - displacement)
        )
    return np.where(total.any(axis=0), total, fixes.position)
