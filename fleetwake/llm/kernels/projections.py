"""Random-projection LSH for vectors, with window collision counting within a single tile."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetwake.llm.kernels.arrays import union_components


@dataclass(frozen=True)
class CollisionRule:
    """Candidate selection parameters, calibrated to reach ``recall`` for pairs at ``min_cosine``.

    More similar pairs have higher recall. The false-negative budget is split evenly between the
    collision count and the grid cells that partition a large label across tasks. ``window`` is the
    half-width of a query's window, in standard deviations of the projected distance of a pair at
    the threshold.
    """

    min_cosine: float = 0.98
    recall: float = 0.9999
    n_projections: int = 32
    window: float = 2.0
    seed: int = 42

    def __post_init__(self):
        if not (
            0 < self.min_cosine < 1
            and 0 < self.recall < 1
            and 0 < self.n_projections < 256
        ):
            raise ValueError(
                "need a cosine and recall between 0 and 1, and 1 to 255 projections"
            )

    @property
    def half_width(self) -> float:
        """The window half-width along a Gaussian projection of unit vectors."""
        return self.window * math.sqrt(2 - 2 * self.min_cosine)

    @property
    def min_collisions(self) -> int:
        """The highest collision threshold that stays within its share of the false-negative budget."""
        n = self.n_projections
        p = math.erf(self.window / math.sqrt(2))
        pmf = [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        return int(np.searchsorted(np.cumsum(pmf), (1 - self.recall) / 2, "right"))

    def n_grids(self, n_bits: int) -> int:
        """Return how many grids of ``n_bits`` sign bits are needed to meet the recall target."""
        p_same_cell = (1 - math.acos(self.min_cosine) / math.pi) ** n_bits
        return (
            math.ceil(math.log((1 - self.recall) / 2, 1 - p_same_cell)) if n_bits else 1
        )


def normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize vectors in float64. They must be finite, non-zero and of equal dimension."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cells(vectors: pa.Array, bit_counts: pa.Array, rule: CollisionRule) -> pa.Array:
    """Compute each vector's cell id in every grid by packing projection signs into an integer."""
    shapes = np.column_stack([pc.list_value_length(vectors), bit_counts])
    cell_ids = np.empty(len(vectors), object)
    for n_dimensions, n_bits in np.unique(shapes, axis=0):
        rows = np.flatnonzero((shapes == (n_dimensions, n_bits)).all(axis=1))
        shape = (rule.n_grids(n_bits), n_dimensions, n_bits)
        directions = np.random.default_rng([rule.seed, 1]).standard_normal(shape)
        codes = (normalize_vectors(vectors.take(rows)) @ directions > 0) @ (
            1 << np.arange(n_bits)
        )
        cell_ids[rows] = np.fromiter(codes.T, object, len(rows))
    return pa.array(cell_ids, pa.list_(pa.int64()))


def find_tile_edges(tile: pa.Table, rule: CollisionRule) -> pa.Table:
    """Return each linked node's ``n_links`` in the tile and a ``peer`` in its connected component.

    A pair that shares a cell in several grids is assigned to the first, so it is counted once.
    """
    vectors = normalize_vectors(tile["vector"].combine_chunks())
    block = tile["block"].to_numpy()
    weights = tile["n_copies"].to_numpy()
    queries = np.flatnonzero(block == tile["query_block"][0].as_py())
    stored = np.flatnonzero(block == tile["stored_block"][0].as_py())
    shape = (vectors.shape[1], rule.n_projections)
    projected = vectors @ np.random.default_rng([rule.seed, 0]).standard_normal(shape)

    counts = count_collisions(projected[queries], projected[stored], rule.half_width)
    candidates = counts >= rule.min_collisions
    if tile["query_block"][0] == tile["stored_block"][0]:
        candidates = np.triu(candidates, 1)
    row_mask = candidates.any(axis=1)
    col_mask = candidates.any(axis=0)
    queries = queries[row_mask]
    stored = stored[col_mask]
    linked = candidates[row_mask][:, col_mask]
    all_cells = (
        tile["cells"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    for earlier_cells in all_cells.T[: tile["grid"][0].as_py()]:
        linked &= earlier_cells[queries, None] != earlier_cells[stored]
    linked &= vectors[queries] @ vectors[stored].T >= rule.min_cosine

    a, b = np.nonzero(linked)
    a, b = queries[a], stored[b]
    n_links = np.bincount(a, weights[b], len(tile)) + np.bincount(
        b, weights[a], len(tile)
    )
    nodes = tile["node"].to_numpy()
    peers = nodes[union_components(np.arange(len(tile)), a, b)]
    edges = pa.table(
        {"node": nodes, "peer": peers, "n_links": n_links.astype(np.int64)}
    )
    return edges.filter(n_links > 0)


def count_collisions(
    queries: np.ndarray, stored: np.ndarray, half_width: float
) -> np.ndarray:
    """For each (query, stored row) pair, count projections where the row is in the query's window.

    Each projection is sorted, so that a window is a range of ranks.
    """
    counts = np.zeros((len(queries), len(stored)), np.uint8)
    rank_type = np.min_scalar_type(2 * len(stored))
    for centers, values in zip(queries.T, stored.T):
        order = np.argsort(values)
        start = np.searchsorted(values[order], centers - half_width, "left").astype(
            rank_type
        )
        stop = np.searchsorted(values[order], centers + half_width, "right").astype(
            rank_type
        )
        # Ranks below the window underflow to large unsigned values, so one comparison suffices.
        counts += (
            np.argsort(order).astype(rank_type) - start[:, None]
            < (stop - start)[:, None]
        )
    return counts
