"""Detects near-duplicate documents using SimHash fingerprints and a binary trie self-join.

The join traverses pairs of trie nodes, accumulates the Hamming distance between their prefixes, and
prunes pairs that exceed a distance limit. The limit grows with depth: if fingerprints are split
into ``k + 1`` blocks, any two that differ in at most ``k`` bits have a cyclic rotation in which
the first ``j`` blocks differ in fewer than ``j`` bits. One trie per rotation therefore finds every
edge, while almost all pairs are pruned near the root.

Spark expands the top trie levels until each node fits in a task; tasks traverse the rest locally.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    col,
    isnull,
    lit,
    pmod,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from fleetwake.llm.components import label_components
from fleetwake.llm.frames import (
    document_key,
    key_by_document,
    limit_arrow_batches,
    compute_bucket_count,
    union_all,
    utf8_bytes,
)
from fleetwake.llm.kernels import hamming
from fleetwake.llm.kernels.hamming import BITS
from fleetwake.sources.workspace import MaterializedTable, save

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Maximum fingerprints per trie node in a task. Affects the query plan, not the result.
NODE_ROWS = 100_000

_BITS_PER_DESCENT = 4
_TRIE_NODE_KEYS = ["rotation", "prefix"]


def fingerprint(text_col: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text column as a signed long.

    Text is split on ASCII whitespace, with A-Z lowercased. Each shingle of ``shingle_words`` words
    (or all words, if there are fewer) is hashed by XXH64 with seed 42, and a bit is set if it is
    set in more than half of the hashes. Returns 0 for null text or text with no words.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return arrow_udf(
        lambda texts: hamming.compute_fingerprints(texts, shingle_words), "long"
    )(utf8_bytes(text_col))


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    node_rows: int = NODE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are connected. A component's id is its
    smallest ``doc_id``, and is null only if all its ids are null. Null and empty texts are matched
    like any others. Duplicate rows are preserved, and other columns are ignored.
    """
    clustered = _assign_components(docs, shingle_words, max_distance, node_rows)
    return clustered.select(
        "doc.doc_id",
        col("node").alias("fingerprint"),
        col("component.doc.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``cluster_by_simhash`` component, choosing the smallest id."""
    clustered = _assign_components(docs, shingle_words, max_distance, NODE_ROWS)
    canonical_keys = clustered.filter(col("doc") == col("component.doc")).select("doc")
    return (
        key_by_document(docs)
        .join(canonical_keys, "doc", "semi")
        .dropDuplicates(["doc"])
        .select("row.*")
    )


def find_near_duplicate_edges(
    nodes: MaterializedTable, max_distance: int, node_rows: int = NODE_ROWS
) -> DataFrame:
    """Return spanning edges ``(a, b)`` between the distinct fingerprints in column ``node``.

    The edges give the same connected components as the full set of near-duplicate pairs. Each row
    is replicated to every trie node within the distance limit of its prefix; ``is_resident`` marks
    the copy whose prefix matches the node exactly.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1} bits")
    depth = block_bits = BITS // (max_distance + 1)
    distance_limits = [
        0,
        *(min(max_distance, bit // block_bits) for bit in range(BITS)),
    ]
    rotations = array(
        *(_rotate_left("node", i * block_bits) for i in range(max_distance + 1))
    )
    candidates = nodes.rows.select(
        "node", posexplode(rotations).alias("rotation", "key")
    )
    candidates = candidates.withColumn("prefix", _prefix(depth))
    n_candidates = nodes.n_rows

    unskewed_dfs = []
    while True:
        n_buckets = compute_bucket_count(
            candidates.sparkSession, n_candidates, node_rows
        )
        bucketed = candidates.withColumns(
            {
                "is_resident": _prefix(depth) == col("prefix"),
                "depth": lit(depth),
                "lot": pmod(xxhash64("prefix"), lit(n_buckets)),
            }
        )
        hot_keys = save(
            candidates.groupBy(*_TRIE_NODE_KEYS)
            .count()
            .filter(col("count") > node_rows)
        )
        if not hot_keys.n_rows or depth == BITS:
            break
        unskewed_dfs.append(bucketed.join(hot_keys.rows, _TRIE_NODE_KEYS, "anti"))
        depth = min(BITS, depth + _BITS_PER_DESCENT)
        children = save(
            _descend_trie(
                bucketed.join(hot_keys.rows, _TRIE_NODE_KEYS, "semi"),
                depth,
                distance_limits[depth],
            )
        )
        candidates = children.rows
        n_candidates = children.n_rows

    by_bucket = (
        union_all([*unskewed_dfs, bucketed])
        .drop("prefix")
        .groupBy("rotation", "depth", "lot")
    )
    return by_bucket.applyInArrow(
        lambda bucket: hamming.find_spanning_edges(bucket, distance_limits),
        "a long, b long",
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, node_rows: int
) -> DataFrame:
    limit_arrow_batches(docs.sparkSession)
    fingerprints = save(
        docs.select(
            document_key().alias("doc"),
            fingerprint("text", shingle_words).alias("node"),
        )
    ).rows
    sort_key = struct(isnull("doc.doc_id").alias("lacks_id"), "doc")
    nodes = save(fingerprints.groupBy("node").agg(F.min(sort_key).alias("first")))
    components = label_components(
        nodes.rows, find_near_duplicate_edges(nodes, max_distance, node_rows), "first"
    )
    return fingerprints.join(components, "node")


def _descend_trie(candidates: DataFrame, depth: int, distance_limit: int) -> DataFrame:
    children = candidates.filter("is_resident").select(
        *_TRIE_NODE_KEYS, _prefix(depth).alias("child")
    )
    return (
        candidates.join(children.distinct(), _TRIE_NODE_KEYS)
        .filter(bit_count(_prefix(depth).bitwiseXOR(col("child"))) <= distance_limit)
        .select("node", "rotation", "key", col("child").alias("prefix"))
    )


def _rotate_left(col_name: str, bits: int) -> Column:
    return shiftleft(col_name, bits).bitwiseOR(
        shiftrightunsigned(col_name, (BITS - bits) % BITS)
    )


def _prefix(depth: int) -> Column:
    return shiftrightunsigned("key", BITS - depth)
