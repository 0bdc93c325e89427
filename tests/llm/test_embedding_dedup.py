import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetwake.llm.embedding_dedup import cluster_embeddings
from fleetwake.llm.kernels.projections import CollisionRule, cells, count_collisions
from fleetwake.llm.queries import near_copy_embeddings
from tests.llm.corpora import make_dataframe, collect_row_counts
from tests.llm.graphs import min_reachable_labels
from tests.support.compare import to_tuples


def embeddings(spark, rows):
    column_types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float64()),
        "label": pa.int32(),
    }
    return make_dataframe(
        spark,
        [(*row, 0, 0) for row in rows],
        **column_types,
        vector=pa.int8(),
        node=pa.int8(),
    )


def brute_force(rows):
    unit_vectors = {
        n: np.array(vector) / math.hypot(*vector)
        for n, (_, vector, label) in enumerate(rows)
        if label is not None and vector and None not in vector
        if 0 < math.hypot(*vector) < math.inf
    }
    edges = [
        (a, b)
        for a in unit_vectors
        for b in unit_vectors
        if a != b
        and rows[a][2] == rows[b][2]
        and len(unit_vectors[a]) == len(unit_vectors[b])
        if unit_vectors[a] @ unit_vectors[b] >= 0.98
    ]
    ids = [row[0] for row in rows]
    degrees = Counter(a for a, _ in edges)
    cluster_ids = min_reachable_labels(ids, edges)
    return Counter(
        (ids[n], degrees[n], cluster_id, cluster_id == ids[n])
        for n, cluster_id in enumerate(cluster_ids)
    )


def test_sample_vectors_match_brute_force(spark, sample_dir):
    rows = to_tuples(pq.read_table(f"{sample_dir}/embeddings.parquet"))
    assert collect_row_counts(near_copy_embeddings(spark, sample_dir)) == brute_force(
        rows
    )


@pytest.mark.parametrize("block_rows", [24, 2048])
def test_clusters_and_edge_case_rows_match_brute_force(
    spark, large_scale_paths, block_rows
):
    rng = np.random.default_rng(3)
    centroids = rng.standard_normal((40, 16))
    # A third of the vectors cluster around one centroid, at distances above and below the threshold.
    vectors = centroids[np.maximum(0, rng.integers(-20, 40, 400))] + rng.normal(
        0, 0.14, (400, 16)
    )
    rows = [(n, vector.tolist(), n % 2) for n, vector in enumerate(vectors)]
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1e300, 1e300],
    ]
    rows += [(500 + n, vector, 1) for n, vector in enumerate(edge_cases * 2)]
    rows += [
        rows[0],
        (None, *rows[1][1:]),
        (600, [1e-300, 1e-300], 1),
        (None, [5.0], 7),
    ]
    rows += [(700, [1.0, 2.0], None), (701, [1.0, 2.0], None)]
    rows += [(702, [1.0, 0.0], 3), (703, [1.0, -0.0], 3)]
    result_df = cluster_embeddings(embeddings(spark, rows), block_rows=block_rows)
    assert collect_row_counts(result_df) == brute_force(rows)


def test_counts_collisions_within_query_centred_windows():
    rng = np.random.default_rng(1)
    queries = rng.standard_normal((50, 8))
    candidates = rng.standard_normal((300, 8))
    expected = (np.abs(queries[:, None] - candidates) <= 0.4).sum(axis=2)
    assert np.array_equal(count_collisions(queries, candidates, 0.4), expected)


def test_meets_target_recall_at_similarity_threshold():
    angle = math.acos(0.98)
    n_matches = 0
    n_trials = 1000
    pair = np.array([[1, 0], [math.cos(angle), math.sin(angle)]])
    for seed in range(n_trials):
        rule = CollisionRule(recall=0.9, seed=seed)
        left_cells, right_cells = np.array(
            cells(pa.array(list(pair)), pa.array([12, 12]), rule).to_pylist()
        )
        projected = pair @ np.random.default_rng(seed).standard_normal(
            (2, rule.n_projections)
        )
        n_collisions = count_collisions(
            projected[:1], projected[1:], rule.half_width
        ).item()
        n_matches += (
            left_cells == right_cells
        ).any() and n_collisions >= rule.min_collisions
    assert 0.9 <= n_matches / n_trials < 1


def test_handles_empty_input(spark):
    assert cluster_embeddings(embeddings(spark, [])).collect() == []
