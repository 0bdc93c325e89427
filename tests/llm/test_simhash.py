import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from fleetwake.llm.components import find_component_roots
from fleetwake.llm.kernels.hamming import BITS, find_near_key_pairs
from fleetwake.llm.queries import near_copy_groups
from fleetwake.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_edges,
    cluster_by_simhash,
)
from fleetwake.sources.workspace import save
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    make_dataframe,
    make_edge_case_documents,
    random_text,
    collect_row_counts,
)
from tests.llm.graphs import min_reachable_labels


def simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowercased)
    shingles = [
        words[start : start + 4]
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(BITS) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def near_pairs(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    within_distance = np.triu(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance, 1
    )
    return set(map(tuple, np.argwhere(within_distance).tolist()))


def brute_force(rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [simhash(text) for _, text in rows]
    return list(
        zip(ids, fingerprints, min_reachable_labels(ids, near_pairs(fingerprints, 4)))
    )


def make_similar_fingerprints(rng, n):
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(BITS) for _ in range(n // 10))]
    while len(fingerprints) < n:
        flip_mask = sum(1 << bit for bit in rng.sample(range(BITS), rng.randint(1, 6)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return np.unique(np.array(fingerprints, np.uint64))


def test_sample_documents_match_brute_force(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = brute_force(list(zip(docs["doc_id"], docs["text"])))
    expected = Counter(
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in expected
    )
    assert collect_row_counts(near_copy_groups(spark, sample_dir)) == expected


def test_edge_case_documents_match_brute_force(spark, rng, large_scale_paths):
    long_text = random_text(rng, 70_000)
    texts = [
        "One",
        "oNE",
        "É a",
        "é a",
        "a b c d e",
        "a\x1cb\xa0c",
        long_text,
        f"{long_text} more",
    ]
    rows = [*enumerate(texts), *make_edge_case_documents(rng)]
    actual = cluster_by_simhash(documents(spark, rows)).collect()
    assert Counter(
        (doc_id, fingerprint % 2**BITS, cluster_id)
        for doc_id, fingerprint, cluster_id in actual
    ) == Counter(brute_force(rows))


def test_keeps_exactly_one_row_per_cluster(spark, rng):
    text = random_text(rng, 3000)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (None, text),
        *make_edge_case_documents(rng),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    expected_ids = [3, 9001, None, 9004, 9005, 9005, -(2**63)]
    assert collect_row_counts(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in expected_ids
    )


@pytest.mark.parametrize("distance", [0, 1, 4, 9])
def test_trie_search_finds_all_pairs_within_hamming_distance(distance):
    fingerprints = make_similar_fingerprints(random.Random(distance), 1500)
    pair_batches = find_near_key_pairs(
        fingerprints, fingerprints, [distance] * (BITS + 1)
    )
    pairs = [
        pair
        for left, right in pair_batches
        for pair in zip(left.tolist(), right.tolist())
    ]
    assert sorted(pairs) == sorted(near_pairs(fingerprints, distance))


@pytest.mark.parametrize(("distance", "node_rows"), [(4, 60), (6, 10**6)])
def test_splitting_skewed_trie_nodes_preserves_connectivity(
    spark, rng, distance, node_rows
):
    # Clearing the leading bits puts all fingerprints under a single node of the first trie.
    fingerprints = np.unique(make_similar_fingerprints(rng, 500) >> 13).tolist()
    nodes = save(
        make_dataframe(
            spark, [(fingerprint,) for fingerprint in fingerprints], node=pa.int64()
        )
    )
    edges = find_near_duplicate_edges(nodes, distance, node_rows).collect()
    edges = {tuple(sorted(map(fingerprints.index, edge))) for edge in edges}
    expected = near_pairs(fingerprints, distance)
    assert min_reachable_labels(fingerprints, edges) == min_reachable_labels(
        fingerprints, expected
    )


def test_finds_connected_components_of_path_and_star_graphs(spark, rng):
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((299, leaf) for leaf in range(200, 299)),
        (400, 400),
    ]
    result = find_component_roots(
        make_dataframe(spark, edges, a=pa.int64(), b=pa.int64())
    )
    expected = [
        *((node, 0) for node in range(1, 100)),
        *((node, 200) for node in range(201, 300)),
    ]
    assert collect_row_counts(result) == Counter(expected)


def test_handles_empty_input(spark):
    assert cluster_by_simhash(documents(spark, [])).collect() == []
