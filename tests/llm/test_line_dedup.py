from collections import Counter
from itertools import product

import pyarrow.parquet as pq
import pytest

from fleetwake.llm.line_dedup import drop_repeated_lines
from fleetwake.llm.queries import lines_deduplicated
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_documents,
    random_text,
    collect_row_counts,
)
from tests.support.session import get_physical_plan


def brute_force(rows, min_lines, min_chars=200):
    """Deduplicate lines by brute force. Rows must have unique ids and be sorted by id."""
    seen = set()
    for doc_id, text in rows:
        lines = text.split("\n")
        non_blank_indexes = [
            index for index, line in enumerate(lines) if line.strip(" \t\r")
        ]
        removed = set()
        for start, n_lines in product(
            range(len(non_blank_indexes)), range(1, min_lines + 1)
        ):
            indexes = non_blank_indexes[start : start + n_lines]
            window = tuple(lines[index].strip(" \t\r") for index in indexes)
            if len(window) < n_lines or (
                n_lines < min_lines and sum(map(len, window)) < min_chars
            ):
                continue
            if window in seen:
                removed.update(range(indexes[0], indexes[-1] + 1))
            seen.add(window)
        yield doc_id, "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        ), len(removed)


def test_sample_documents_match_brute_force(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    result = lines_deduplicated(spark, sample_dir)
    assert collect_row_counts(result) == Counter(
        brute_force(sorted(zip(docs["doc_id"], docs["text"])), 3)
    )
    assert "Python" not in get_physical_plan(result)


@pytest.mark.parametrize(
    ("min_lines", "min_chars"), [(1, 200), (3, 200), (6, 200), (3, 2), (6, 4)]
)
def test_random_lines_match_brute_force(
    spark, rng, large_scale_paths, min_lines, min_chars
):
    lines = ["a", " a\r", "b", "c", "é", "", "\t"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 30))) for _ in range(80)]
    rows = list(enumerate([*texts, "\n".join(str(n % 15_000) for n in range(20_000))]))
    result = drop_repeated_lines(documents(spark, rows), min_lines, "count", min_chars)
    expected = Counter(brute_force(rows, min_lines, min_chars))
    assert collect_row_counts(result, "doc_id", "text", "count") == expected


def test_keeps_first_occurrence_and_short_duplicates(spark):
    rows = [
        (2, "x\na\n\nb\nc\nd\ny"),
        (1, "a\nb\nc\nd"),
        (3, "a\nb\nz"),
        (4, "b\nc\nd"),
    ]
    expected = [(1, "a\nb\nc\nd"), (2, "x\ny"), (3, "a\nb\nz"), (4, "")]
    result = drop_repeated_lines(documents(spark, rows))
    assert collect_row_counts(result, "doc_id", "text") == Counter(expected)


def test_removes_one_or_two_line_duplicates_of_at_least_200_chars(spark, rng):
    long_passages = [random_text(rng, 60), "é" * 200, "a" * 199 + "\n\nb"]
    short_passages = [" " + "ü" * 199 + "\t", "c" * 100 + "\n" + "d" * 99]
    rows = [
        (n, f"above {n}\n{passage}\nbelow {n}")
        for n, passage in enumerate((long_passages + short_passages) * 2)
    ]
    deduplicated_texts = {n: f"above {n}\nbelow {n}" for n in (5, 6, 7)}
    docs = documents(spark, rows)
    expected = Counter((dict(rows) | deduplicated_texts).items())
    assert collect_row_counts(drop_repeated_lines(docs), "doc_id", "text") == expected
    assert collect_row_counts(
        drop_repeated_lines(docs, min_chars=None), "doc_id", "text"
    ) == Counter(rows)


def test_edge_case_rows_are_unchanged(spark, rng):
    rows = make_edge_case_documents(rng)
    result = drop_repeated_lines(documents(spark, rows))
    assert collect_row_counts(result) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in rows
    )


def test_keeps_one_occurrence_when_documents_share_an_id(spark):
    result = drop_repeated_lines(
        documents(spark, [(1, "a\nb\nc\nx"), (1, "a\nb\nc\ny")])
    )
    assert sorted(len(row.text) for row in result.collect()) == [1, 7]


def test_handles_empty_input(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []
