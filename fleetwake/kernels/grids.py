"""Graph algorithms for a single grid tile. Cells are indexed in row-major order."""

import heapq
from collections import defaultdict

import numpy as np
import pyarrow as pa

# These offsets and their negations cover a cell's 8-connected neighbourhood.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def merge_labels(tile: pa.Table, n_columns: int) -> pa.Table:
    """Add ``merged``: the minimum ``label`` in each ``cell``'s connected component in this tile.

    Two labels are connected if they occur in adjacent cells. Grid columns wrap at ``n_columns``.
    """
    tile = tile.sort_by("cell")
    cells = tile["cell"].to_numpy()
    rows, columns = np.divmod(cells, n_columns)
    labels, node_ids = np.unique(tile["label"].to_numpy(), return_inverse=True)
    edge_chunks = []
    for row_offset, column_offset in _NEIGHBOUR_OFFSETS:
        neighbours = (rows + row_offset) * n_columns + (
            columns + column_offset
        ) % n_columns
        indices = np.searchsorted(cells, neighbours) % len(cells)
        edge_chunks.append(
            np.stack([node_ids, node_ids[indices]])[:, cells[indices] == neighbours]
        )
    edges = np.concatenate(edge_chunks, axis=1)

    root = np.arange(len(labels))
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    return tile.append_column("merged", pa.array(labels[root[node_ids]]))


def relax_tile(
    key: tuple[pa.Scalar, ...], edges: pa.Table, known: pa.Table
) -> pa.Table:
    """Run Dijkstra's algorithm from the ``known`` costs; return cells with a new or lower cost."""
    adjacency = defaultdict(list)
    for source, target, cost in _iter_rows(edges, "source", "target", "cost"):
        adjacency[source].append((target, cost))
    queue = sorted(_iter_rows(known, "cost", "cell"))
    best_costs = {cell: cost for cost, cell in queue}
    updated_costs = {}
    while queue:
        path_cost, cell = heapq.heappop(queue)
        if path_cost > best_costs[cell]:
            continue
        for target, cost in adjacency[cell]:
            if target not in best_costs or path_cost + cost < best_costs[target]:
                best_costs[target] = updated_costs[target] = path_cost + cost
                heapq.heappush(queue, (path_cost + cost, target))
    cells, costs = (
        np.array(list(updated_costs.items()), dtype=np.int64).reshape(-1, 2).T
    )
    return pa.table(
        {"cell": cells, "cost": costs, "tile": np.full_like(cells, key[0].as_py())}
    )


def _iter_rows(table: pa.Table, *column_names: str) -> zip:
    return zip(*(table[name].to_numpy().tolist() for name in column_names))
