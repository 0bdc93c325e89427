"""Detect benchmark contamination by approximate string matching with a q-gram lemma filter.

Each task counts the character q-grams that its texts share with the benchmark, using a sliding
window over overlapping diagonal bands, and aligns only the windows that could contain a match
within the edit budget (Rasmussen, Stoye and Myers, 2006). The filter has no false negatives,
regardless of where a match starts in an item, and no text is shuffled.

The benchmark is shipped to tasks in size-bounded blocks, with one corpus scan per block. Each
block's matches are materialized before the next block is built, so memory usage does not grow with
the benchmark.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    count,
    isnotnull,
    lit,
    sort_array,
)

from fleetwake.llm.frames import (
    document_key,
    key_by_document,
    limit_arrow_batches,
    union_all,
    utf8_bytes,
)
from fleetwake.llm.kernels import qgrams
from fleetwake.operators.joins import broadcast_if_small
from fleetwake.sources.workspace import materialize

_MATCH_SCHEMA = (
    "doc struct<doc_id: long, hash: long>, item_id long, passage long, edits int"
)


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching a document against a benchmark item.

    Matching is case-insensitive and compares only alphanumeric characters. Every substring of
    ``passage_chars`` characters in an item is a passage. An item matches if any passage occurs with
    at most ``error_rate`` edits per character and fewer edits than it has non-overlapping q-grams.
    A shorter item is a single passage; items below ``min_chars`` are skipped to avoid chance matches.
    ``block_chars`` limits the amount of item text per block and does not affect the result.
    """

    passage_chars: int = 80
    error_rate: float = 0.1
    q: int = 8
    min_chars: int = 24
    block_chars: int = 4_000_000

    def __post_init__(self):
        if not 1 <= self.q <= self.min_chars <= self.passage_chars:
            raise ValueError("need 1 <= q <= min_chars <= passage_chars")
        if not 0 <= self.error_rate < 0.5:
            raise ValueError("the error rate must be at least 0 and below 0.5")

    def pieces(self, item: np.ndarray) -> list[np.ndarray]:
        """Split an item into chunks that fit a block. Exactly one chunk contains each passage."""
        if len(item) < self.min_chars:
            return []
        chunk_size = max(self.block_chars, self.passage_chars)
        last_start = max(0, len(item) - self.passage_chars)
        starts = range(0, last_start + 1, chunk_size - self.passage_chars + 1)
        return [item[start : start + chunk_size] for start in starts]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Report matches against the benchmark's ``(item_id, text)`` for every row of ``docs``.

    The output columns are ``doc_id``, ``contaminated``, the sorted ``item_ids``, the ``n_passages``
    matched and ``fewest_edits``, the minimum edit distance (null for a clean document). Null and
    empty texts never match on either side. An item with a null id counts as contamination but is
    omitted from ``item_ids``. Duplicate documents are each returned, duplicate items are counted
    separately, and other columns are ignored. Passages overlap, so each additional matching
    character adds one to ``n_passages``.
    """
    matches = _find_passage_matches(docs, benchmark, rule).groupBy(
        "doc", "block", "passage", "item_id"
    )
    matches = matches.agg(F.min("edits").alias("edits")).groupBy("doc")
    matches = matches.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        count("*").alias("n_passages"),
        F.min("edits").alias("fewest_edits"),
    )
    return (
        docs.select(document_key().alias("doc"))
        .join(matches, "doc", "left")
        .select(
            "doc.doc_id",
            isnotnull("n_passages").alias("contaminated"),
            coalesce("item_ids", array().cast("array<long>")).alias("item_ids"),
            coalesce("n_passages", lit(0)).alias("n_passages"),
            "fewest_edits",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return the rows of ``docs`` not flagged by ``find_contamination``, with all their columns."""
    contaminated_keys = broadcast_if_small(
        _find_passage_matches(docs, benchmark, rule).select("doc").distinct()
    )
    return key_by_document(docs).join(contaminated_keys, "doc", "anti").select("row.*")


def _find_passage_matches(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule
) -> DataFrame:
    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(document_key().alias("doc"), utf8_bytes("text").alias("text"))
    settings = rule.q, rule.error_rate, rule.passage_chars

    def scan_corpus(block: list[tuple]) -> DataFrame:
        chunks, item_ids = zip(*block)
        return texts.mapInArrow(
            lambda batches: qgrams.find_passages(batches, chunks, item_ids, *settings),
            _MATCH_SCHEMA,
        )

    results = [
        materialize(scan_corpus(block))
        for block in _iter_benchmark_blocks(benchmark, rule)
    ]
    results = results or [docs.sparkSession.createDataFrame([], _MATCH_SCHEMA)]
    return union_all(
        [matches.withColumn("block", lit(i)) for i, matches in enumerate(results)]
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, rule: MatchRule
) -> Iterator[list[tuple]]:
    """Yield the benchmark as lists of ``(chunk, item_id)``, each bounded by the block size."""
    alphanumeric = qgrams.alphanumeric_table()
    block, n_chars = [], 0
    for item_id, text in benchmark.select(
        "item_id", utf8_bytes("text")
    ).toLocalIterator():
        for chunk in rule.pieces(qgrams.normalize_code_points(text, alphanumeric)):
            if block and n_chars + len(chunk) > rule.block_chars:
                yield block
                block, n_chars = [], 0
            block.append((chunk, item_id))
            n_chars += len(chunk)
    if block:
        yield block
