"""SimHash fingerprints and a Hamming distance join over binary tries."""

from collections.abc import Iterator, Sequence
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash

from fleetwake.llm.kernels.arrays import union_components

BITS = 64
_HASH_SEED = 42
_SHINGLES_PER_CHUNK = 2**15
_PAIRS_PER_CHUNK = 2**15


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute the SimHash fingerprint of each text in a binary array."""
    packed = b"".join(
        _compute_fingerprint(text.as_py(), shingle_words) for text in texts
    )
    return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    # bytes.lower() and bytes.split() only handle ASCII letters and ASCII whitespace.
    words = text.lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while chunk := b"".join(islice(hashes, _SHINGLES_PER_CHUNK)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def find_spanning_edges(bucket: pa.Table, max_distances: Sequence[int]) -> pa.Table:
    """Join a bucket's ``is_resident`` rows to all its rows and return a spanning forest's edges."""
    keys, first_indices = np.unique(
        bucket["key"].to_numpy().view(np.uint64), return_index=True
    )
    resident_keys = np.unique(
        bucket["key"].filter(bucket["is_resident"]).to_numpy().view(np.uint64)
    )
    resident_indices = np.searchsorted(keys, resident_keys)
    roots = np.arange(len(keys))
    for left, right in find_near_key_pairs(resident_keys, keys, max_distances):
        roots = union_components(roots, resident_indices[left], right)
    nodes = bucket["node"].to_numpy()[first_indices]
    has_parent = roots != np.arange(len(keys))
    return pa.table({"a": nodes[has_parent], "b": nodes[roots[has_parent]]})


def find_near_key_pairs(
    left: np.ndarray, right: np.ndarray, max_distances: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse the tries of two sorted arrays and yield indices of near keys, left key < right key.

    A trie node is the range of keys that share a prefix. A node pair at depth ``d`` is pruned once
    its prefixes differ in more than ``max_distances[d]`` bits. The traversal is depth-first over
    bounded chunks of pairs, so memory usage does not depend on the number of matches.
    """
    if not len(left):
        return
    stack = [(0, np.array([[0], [len(left)], [0], [len(right)], [0]]))]
    while stack:
        depth, pairs = stack.pop()
        left_start, left_stop, right_start, right_stop, _ = pairs
        in_order = left[left_start] < right[right_stop - 1]
        is_leaf_pair = (left_stop - left_start == 1) & (right_stop - right_start == 1)
        a = left_start[in_order & is_leaf_pair]
        b = right_start[in_order & is_leaf_pair]
        is_match = np.bitwise_count(left[a] ^ right[b]) <= max_distances[BITS]
        if is_match.any():
            yield a[is_match], b[is_match]
        pairs = pairs[:, in_order & ~is_leaf_pair]
        if pairs.size:
            children = _expand_node_pairs(
                left, right, pairs, depth, max_distances[depth + 1]
            )
            for start in range(0, children.shape[1], _PAIRS_PER_CHUNK):
                stack.append((depth + 1, children[:, start : start + _PAIRS_PER_CHUNK]))


def _expand_node_pairs(
    left: np.ndarray,
    right: np.ndarray,
    pairs: np.ndarray,
    depth: int,
    max_distance: int,
) -> np.ndarray:
    right_children = _split_nodes(right, pairs[2], pairs[3], depth)
    child_pairs = []
    for left_bit, (left_start, left_stop) in enumerate(
        _split_nodes(left, pairs[0], pairs[1], depth)
    ):
        for right_bit, (right_start, right_stop) in enumerate(right_children):
            distances = pairs[4] + (left_bit != right_bit)
            is_candidate = (
                (distances <= max_distance)
                & (left_start < left_stop)
                & (right_start < right_stop)
            )
            child_pairs.append(
                np.stack([left_start, left_stop, right_start, right_stop, distances])[
                    :, is_candidate
                ]
            )
    return np.concatenate(child_pairs, axis=1)


def _split_nodes(
    keys: np.ndarray, start: np.ndarray, stop: np.ndarray, depth: int
) -> list[tuple]:
    shift = np.uint64(BITS - 1 - depth)
    split = np.searchsorted(keys, (keys[start] >> shift | np.uint64(1)) << shift)
    return [(start, split), (split, stop)]
