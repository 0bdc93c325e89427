"""Weighted k-means on the unit sphere.

MLlib's k-means ignores weights during initialization, and a single location may hold a third of
the total weight. This module instead samples initial centres in weighted rounds over all points
(Bahmani et al., 2012), each favouring points far from the candidates sampled so far. Lloyd
iterations then run until convergence.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, log, xxhash64

from fleetwake.functions.columns import pushdown_barrier

AXES = ("x", "y", "z")
# Iteration stops when updating the centres would lower the cost by less than this fraction.
MIN_RELATIVE_IMPROVEMENT = 0.005

_SAMPLING_ROUNDS = 5
_N_INIT = 4
_INIT_ITERATIONS = 15
# Squared distances below this, about a micrometre on earth, are floating-point noise.
_EPSILON = 1e-26


class _ClusterStats(NamedTuple):
    """The weighted vector sum of each cluster, and the total weight and cost of all points."""

    vectors: np.ndarray
    weight: float
    cost: float


def fit_centres(points: DataFrame, k: int, seed: int = 0) -> np.ndarray:
    """Fit at most ``k`` cluster centres and return them as unit vectors.

    ``points`` needs the columns ``x``, ``y``, ``z`` and ``weight``. It is scanned once per
    iteration, so it should be a checkpoint or a table.
    """
    candidates = _sample_candidates(points, k, seed)
    if not len(candidates):
        return np.array([[1.0, 0.0, 0.0]])
    # Aggregate every point into its nearest candidate.
    sums = _aggregate_clusters(points, candidates).vectors
    vectors = _normalize_vectors(sums, candidates)
    weights = np.linalg.norm(sums, axis=1)
    rng = np.random.default_rng(seed)
    centres = min(
        (_init_centres(vectors, weights, k, rng) for _ in range(_N_INIT)),
        key=lambda init_centres: weights
        @ _squared_distances(vectors, init_centres).min(axis=1),
    )
    while True:
        stats = _aggregate_clusters(points, centres)
        new_centres = _normalize_vectors(stats.vectors, centres)
        gain = np.linalg.norm(stats.vectors, axis=1) @ (
            (new_centres - centres) ** 2
        ).sum(axis=1)
        if gain <= MIN_RELATIVE_IMPROVEMENT * stats.cost + _EPSILON * stats.weight:
            return centres
        centres = new_centres


def nearest_centre(centres: np.ndarray) -> Column:
    """Return a ``(squared_distance, cluster_id)`` struct for each point's nearest centre."""
    candidates = [
        f"named_struct('squared_distance', {_squared_distance_sql(centre)}, 'cluster_id', {index})"
        for index, centre in enumerate(centres)
    ]
    return expr(f"array_min(array({', '.join(candidates)}))")


def _squared_distance_sql(centre: np.ndarray) -> str:
    return " + ".join(
        f"pow({axis} - ({coord:.17e}), 2)" for axis, coord in zip(AXES, centre)
    )


def _aggregate_clusters(points: DataFrame, centres: np.ndarray) -> _ClusterStats:
    weight = col("weight")
    clusters = (
        points.withColumn("nearest", nearest_centre(centres))
        .groupBy("nearest.cluster_id")
        .agg(
            array(*(F.sum(weight * col(axis)) for axis in AXES)).alias("vector"),
            F.sum(weight).alias("weight"),
            F.sum(weight * col("nearest.squared_distance")).alias("cost"),
        )
        .collect()
    )
    vectors = np.zeros_like(centres)
    for cluster in clusters:
        vectors[cluster.cluster_id] = cluster.vector
    return _ClusterStats(
        vectors, sum(c.weight for c in clusters), sum(c.cost for c in clusters)
    )


def _sample_candidates(points: DataFrame, k: int, seed: int) -> np.ndarray:
    """Sample up to ``k`` points per round, by weight times squared distance to earlier samples."""
    candidates = np.empty((0, len(AXES)))
    for round_index in range(_SAMPLING_ROUNDS):
        sq_dist = (
            nearest_centre(candidates)["squared_distance"] if round_index else lit(1.0)
        )
        uniform = xxhash64(lit(seed), lit(round_index), *AXES) / 2.0**64 + 0.5
        # The k smallest independent exponential keys form a weighted sample without replacement.
        sort_key = -log(uniform) / (col("weight") * col("apart"))
        eligible = points.select("*", pushdown_barrier(apart=sq_dist)).filter(
            col("apart") > _EPSILON
        )
        sample = (
            eligible.select(sort_key.alias("clock"), *AXES)
            .orderBy("clock")
            .limit(k)
            .collect()
        )
        candidates = np.vstack([candidates, *(row[1:] for row in sample)])
        if len(sample) < k:
            break
    return candidates


def _init_centres(
    vectors: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run weighted k-means++ and a few Lloyd iterations on the candidates."""
    chosen, scores = [], weights
    while len(chosen) < k and scores.any():
        chosen.append(rng.choice(len(vectors), p=scores / scores.sum()))
        sq_dist = _squared_distances(vectors, vectors[chosen]).min(axis=1)
        scores = np.where(sq_dist > _EPSILON, weights * sq_dist, 0.0)
    centres = vectors[chosen]
    for _ in range(_INIT_ITERATIONS):
        sums = np.zeros_like(centres)
        nearest = _squared_distances(vectors, centres).argmin(axis=1)
        np.add.at(sums, nearest, vectors * weights[:, None])
        centres = _normalize_vectors(sums, centres)
    return centres


def _squared_distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum((vectors[:, [axis]] - centres[:, axis]) ** 2 for axis in range(3))


def _normalize_vectors(vectors: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length, using ``fallback`` for zero vectors."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=fallback.copy(), where=norms > 0)
