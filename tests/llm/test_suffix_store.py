import shutil
from collections import Counter

import pytest
from pyspark.sql.functions import isnull, raise_error

from fleetwake.llm.suffix_store import SuffixStore
from tests.llm.corpora import documents, make_edge_case_documents, collect_row_counts
from tests.llm.test_suffix_dedup import brute_force, make_overlapping_texts


def test_store_matches_brute_force_after_reopen_retry_and_prune(spark, rng, tmp_path):
    index_dir = tmp_path / "it's an index"
    rows = [*enumerate(make_overlapping_texts(rng, 40)), *make_edge_case_documents(rng)]
    for batch_id, batch in enumerate([rows[0::3], [], rows[1::3], rows[2::3]]):
        store = SuffixStore(spark, str(index_dir), n_buckets=2 + batch_id)
        docs = documents(spark, batch)
        if batch_id == 2:
            paths_before = set(index_dir.rglob("*"))
            with pytest.raises(Exception, match="made-up failure"):
                store.add(docs.filter(isnull(raise_error("made-up failure"))), batch_id)
            assert set(index_dir.rglob("*")) == paths_before
        store.add(docs, batch_id)
        store.add(docs, batch_id)
        superseded = store.superseded_levels()
        assert len(superseded) == (2 if batch_id == 2 else 0)
        for level in superseded:
            shutil.rmtree(level)
    assert store.n_batches == 4 and not spark.catalog.listTables()
    deduplicated_df = store.remove_repeated_passages(documents(spark, rows))
    assert collect_row_counts(deduplicated_df) == Counter(brute_force(rows, 200))
    with pytest.raises(ValueError, match="stored index"):
        SuffixStore(spark, str(index_dir), min_bytes=100).add(docs, 4)


def test_new_store_is_empty_and_rejects_out_of_order_batch(spark, tmp_path):
    store = SuffixStore(spark, str(tmp_path / "index"))
    assert store.remove_repeated_passages(documents(spark, [])).collect() == []
    assert store.superseded_levels() == []
    with pytest.raises(ValueError, match="next batch is 0"):
        store.add(documents(spark, []), 1)
