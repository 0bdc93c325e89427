"""Small synthetic corpora for testing the corpus operators."""

import random
from collections import Counter

import pyarrow as pa

from tests.support.compare import to_tuples

SYLLABLES = "ka lo mi ré su tan vo ße ñu the and ing 水 🙂".split()
# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "node",
    "start",
    "block",
    "count",
    "evidence",
    "deleted",
    "odd.name",
)


def random_text(rng: random.Random, n_words: int) -> str:
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def make_edge_case_documents(rng: random.Random) -> list[tuple]:
    """Return documents with nulls, empty text, duplicate rows and IDs, and control characters."""
    duplicate_text = "\n".join(random_text(rng, 20) for _ in range(4))
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t\r\n"),
        (None, None),
        (None, random_text(rng, 60)),
        (9004, duplicate_text),
        (9004, duplicate_text),
        (9005, random_text(rng, 50)),
        (9005, random_text(rng, 50)),
        (-(2**63), "nul \0\0 byte\x0b\x85  " + random_text(rng, 5)),
    ]


def make_dataframe(spark, rows, **column_types):
    columns = list(zip(*rows)) or [[] for _ in column_types]
    return spark.createDataFrame(pa.table(columns, schema=pa.schema(column_types)))


def documents(spark, rows):
    """Build a ``(doc_id, text)`` DataFrame with extra columns to test for name collisions."""
    padded_rows = [(*row, *CONFLICTING_COLUMNS) for row in rows]
    extra_types = dict.fromkeys(CONFLICTING_COLUMNS, pa.string())
    return make_dataframe(
        spark, padded_rows, doc_id=pa.int64(), text=pa.string(), **extra_types
    ).coalesce(2)


def collect_row_counts(df, *columns) -> Counter:
    return Counter(
        map(_hashable, to_tuples((df.select(*columns) if columns else df).toArrow()))
    )


def _hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_hashable, value)) if isinstance(value, list | tuple) else value
