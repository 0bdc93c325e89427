import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetwake.llm.frames import union_all
from fleetwake.llm.kernels import suffixes
from fleetwake.llm.queries import repeated_passages
from fleetwake.llm.suffix_dedup import remove_matches, remove_repeated_passages
from fleetwake.llm.suffix_index import SuffixIndex
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    random_text,
    collect_row_counts,
)
from tests.support.session import get_physical_plan


def brute_force(rows, min_bytes):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[start : start + min_bytes])
        for text in texts
        for start in range(len(text) - min_bytes + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - min_bytes + 1):
            if window_counts[hash(text[start : start + min_bytes])] > 1:
                duplicate_mask[start : start + min_bytes] = b"x" * min_bytes
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def make_overlapping_texts(rng, n_texts):
    """Yield texts containing substrings of a shared source, some just under or over 200 bytes."""
    source = "".join(rng.choices("abcdefgh ", k=3000))
    for _ in range(n_texts):
        start = rng.randrange(2500)
        length = rng.choice([100, 199, 200, 201, 260, 450])
        yield random_text(rng, rng.choice([0, 30])) + source[
            start : start + length
        ] + random_text(rng, 20)


def test_sample_documents_match_brute_force(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = Counter(
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force(
            list(zip(docs["doc_id"], docs["text"])), 200
        )
    )
    assert collect_row_counts(repeated_passages(spark, sample_dir)) == expected


def test_incremental_index_with_skewed_groups_matches_brute_force(
    spark, rng, large_scale_paths
):
    frequent_passage = random_text(rng, 40)
    texts = [
        *make_overlapping_texts(rng, 30),
        *(
            random_text(rng, 30) + frequent_passage + random_text(rng, 30)
            for _ in range(30)
        ),
        *(
            "z" * 200,
            "y" * 201,
            "xw" * 40_000,
            random_text(rng, 30_000) + frequent_passage,
        ),
    ]
    rows = [*enumerate(texts), *make_edge_case_documents(rng)]
    regions, level_sizes = [], []
    with SuffixIndex(spark) as index:
        for batch_id in range(5):
            regions.append(index.add(documents(spark, rows[batch_id::5])))
            level_sizes.append(index.level_sizes)
        older_level, newer_level = (
            spark.table(table.name) for table in spark.catalog.listTables()
        )
        assert "Exchange" not in get_physical_plan(
            older_level.join(newer_level, "prefix")
        )
    assert level_sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1]]
    assert not spark.catalog.listTables()
    deduplicated_df = remove_matches(
        documents(spark, rows), union_all(regions), group_rows=3
    )
    assert collect_row_counts(deduplicated_df) == Counter(brute_force(rows, 200))


@pytest.mark.parametrize("seed", range(25))
def test_segment_comparison_matches_brute_force(seed):
    rng = random.Random(seed)
    min_bytes = rng.randint(8, 24)
    rows = [
        (i, "".join(rng.choices("a\0", k=rng.choice([min_bytes, 70, 300]))))
        for i in range(8)
    ]
    texts = pa.array([text.encode() for _, text in rows])
    full_text_regions = [[{"start": 0, "stop": len(text)}] for _, text in rows]
    batch = pa.record_batch(
        {"doc": range(len(rows)), "text": texts, "regions": full_text_regions}
    )
    distinct_segments, known_duplicates = suffixes.extract_segments(
        [batch], min_bytes, depth=rng.randint(8, min_bytes)
    )
    matches = (
        suffixes.find_repeated_windows(
            pa.table(distinct_segments), min_bytes
        ).to_pylist()
        + known_duplicates.to_pylist()
    )
    spans = [
        [(match["start"], match["stop"]) for match in matches if match["doc"] == i]
        for i, _ in rows
    ]
    spans = pa.array(
        spans, pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
    )
    deduplicated = suffixes.remove_spans(texts, spans).field("kept").to_pylist()
    assert deduplicated == [row[-1] for row in brute_force(rows, min_bytes)]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, []), n_batches=2).collect() == []


def test_rejects_depth_greater_than_min_bytes(spark):
    with pytest.raises(ValueError, match="depth"):
        SuffixIndex(spark, min_bytes=20, depth=32)
