import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetwake.llm.decontamination import (
    MatchRule,
    drop_contaminated,
    find_contamination,
)
from fleetwake.llm.kernels.qgrams import PassageIndex
from fleetwake.llm.queries import benchmark_contamination
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    make_dataframe,
    make_edge_case_documents,
    random_text,
    collect_row_counts,
)


def points(text):
    return np.array([ord(char) for char in text], np.uint32)


def fewest_edits(passage, text):
    """Return the minimum edit distance to any substring of ``text`` by full dynamic programming."""
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for prefix_len, char in enumerate(passage, 1):
        candidate_costs = np.append(
            prefix_len, np.minimum(costs[:-1] + (text != char), costs[1:] + 1)
        )
        costs = np.minimum.accumulate(candidate_costs - offsets) + offsets
    return costs.min()


def corrupt_text(rng, text, n_edits):
    """Return a synthetic near-duplicate of ``text`` with ``n_edits`` random character edits."""
    operations = rng.choice([["insert"], ["delete"], ["insert", "delete", "replace"]])
    for _ in range(n_edits):
        offset = rng.randrange(len(text))
        operation = rng.choice(operations)
        text = (
            text[:offset]
            + "q" * (operation != "delete")
            + text[offset + (operation != "insert") :]
        )
    return text


def benchmark(spark, rows):
    return make_dataframe(spark, rows, item_id=pa.int64(), text=pa.string())


@pytest.mark.parametrize("seed", range(12))
def test_qgram_search_finds_all_matches_with_exact_edit_distances(seed):
    rng = random.Random(seed)

    def random_string(length):
        return "".join(rng.choices("abcd" if seed % 2 else "abcdefghijkl", k=length))

    passages = [random_string(length) for length in (24, 31, 40, 63, 80, 80)]
    texts = [
        random_string(rng.choice([0, 1, 90]))
        + corrupt_text(rng, passage, rng.randint(0, len(passage) // 10 + 2))
        + random_string(rng.choice([0, 1, 90]))
        for passage in rng.choices(passages, k=60)
    ]
    passages, texts = list(map(points, passages)), list(map(points, ["", *texts]))
    index = PassageIndex(passages, q=rng.choice([4, 8]), error_rate=0.1)
    actual = {}
    for batch in index.search(texts):
        for text_idx, passage_idx, edits in zip(*batch):
            actual[text_idx, passage_idx] = min(
                edits, actual.get((text_idx, passage_idx), edits)
            )
    assert actual == {
        (text_idx, passage_idx): edits
        for text_idx, text in enumerate(texts)
        for passage_idx, passage in enumerate(passages)
        if (edits := fewest_edits(passage, text)) <= index.budgets[passage_idx]
    }


@pytest.mark.parametrize("seed", range(6))
def test_edit_distance_is_exact_for_every_passage_of_long_item(seed):
    rng = random.Random(seed)

    def random_string(length):
        return "".join(rng.choices("ab" if seed % 2 else "abcdefghijkl", k=length))

    items = [random_string(length) for length in (30, 40, 41, 75, 130)]
    texts = [
        random_string(rng.choice([0, 1, 50]))
        + corrupt_text(
            rng, item[rng.randrange(len(item) // 2) :][:60], rng.randint(0, 6)
        )
        + random_string(rng.choice([0, 1, 50]))
        for item in rng.choices([*items, items[1] + items[2], items[4]], k=20)
    ]
    items, texts = list(map(points, items)), list(map(points, texts))
    actual = {}
    for batch in PassageIndex(items, rng.choice([4, 8]), 0.1, passage_chars=40).search(
        texts
    ):
        for text_idx, passage_idx, edits in zip(*batch):
            actual[text_idx, passage_idx] = min(
                edits, actual.get((text_idx, passage_idx), edits)
            )
    passages = [
        item[offset : offset + 40]
        for item in items
        for offset in range(max(1, len(item) - 39))
    ]
    assert actual and actual == {
        (text_idx, passage_idx): edits
        for text_idx, text in enumerate(texts)
        for passage_idx, passage in enumerate(passages)
        if (edits := fewest_edits(passage, text)) <= len(passage) // 10
    }


def test_detects_excerpts_at_every_offset_regardless_of_block_size(spark, rng):
    item = "".join(rng.choices("abcdefghijkl", k=186))
    excerpts = [item[offset : offset + 80] for offset in range(107)]
    excerpts += [corrupt_text(rng, excerpt, 8) for excerpt in excerpts]
    short_excerpts = [item[offset : offset + 71] for offset in range(116)]
    rows = [
        (doc_id, "x" * 30 + text + "y" * 30)
        for doc_id, text in enumerate(excerpts + short_excerpts)
    ]
    default_result, small_block_result = (
        collect_row_counts(
            find_contamination(
                documents(spark, rows), benchmark(spark, [(1, item)]), rule
            )
        )
        for rule in (MatchRule(), MatchRule(block_chars=120))
    )
    assert sorted(row[0] for row in default_result if row[1]) == list(
        range(len(excerpts))
    )
    assert small_block_result == default_result


def test_sample_contamination_matches_substring_search(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    items = pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    items = sorted((item["item_id"], item["text"].casefold()) for item in items)
    expected = Counter(
        (
            doc["doc_id"],
            tuple(
                item_id
                for item_id, item_text in items
                if item_text in doc["text"].casefold()
            ),
        )
        for doc in docs
    )
    assert (
        collect_row_counts(
            benchmark_contamination(spark, sample_dir), "doc_id", "item_ids"
        )
        == expected
    )


@pytest.mark.parametrize("rule", [MatchRule(), MatchRule(block_chars=800)])
def test_detects_fuzzy_partial_and_long_document_matches(spark, rng, rule):
    first_text, second_text, null_id_text = (random_text(rng, 50) for _ in range(3))
    items = [
        (1, first_text),
        (2, second_text),
        (None, null_id_text),
        (3, None),
        (4, "ka"),
        (5, "z" * 90),
    ]
    contaminated_rows = [
        (1, first_text.upper().replace(" ", "!!\n")),
        (2, random_text(rng, 100_000) + corrupt_text(rng, second_text, 12)),
        (3, f"{first_text[100:280]} {second_text}"),
        (4, null_id_text),
        (5, "z" * 40_000),
    ]
    clean_rows = [(6, first_text[:50]), *make_edge_case_documents(rng)]
    docs = documents(spark, contaminated_rows + clean_rows)
    expected = [
        (1, True, (1,)),
        (2, True, (2,)),
        (3, True, (1, 2)),
        (4, True, ()),
        (5, True, (5,)),
    ]
    expected += [(doc_id, False, ()) for doc_id, _ in clean_rows]
    result_df = find_contamination(docs, benchmark(spark, items), rule)
    assert collect_row_counts(
        result_df, "doc_id", "contaminated", "item_ids"
    ) == Counter(expected)
    decontaminated_df = drop_contaminated(docs, benchmark(spark, items), rule)
    assert collect_row_counts(decontaminated_df) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in clean_rows
    )


def test_handles_empty_documents_or_benchmark(spark, rng):
    rows = [(1, random_text(rng, 50))]
    assert (
        find_contamination(documents(spark, []), benchmark(spark, rows)).collect() == []
    )
    result_df = find_contamination(documents(spark, rows), benchmark(spark, []))
    assert collect_row_counts(result_df) == Counter([(1, False, (), 0, None)])
