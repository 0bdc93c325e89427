"""DataFrame helpers shared by the corpus operators.

A document table has at least ``doc_id`` and ``text``. Ids may be null or duplicated, so the
operators identify documents by a composite key, ``doc``, that includes a hash of the text.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    first,
    lit,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetwake.session import parallelism
from fleetwake.sources.tables import table_path

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit.

    Spark's default suits short rows. With documents, the JVM and every worker would each hold
    several off-heap buffers of tens of megabytes.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full Parquet table without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def document_key() -> Column:
    """Build a non-null key that sorts by ``doc_id`` (nulls first) and is equal for duplicates."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("hash")
    )


def utf8_bytes(col_name: str) -> Column:
    """Cast a text column to binary, replacing null with empty bytes."""
    return coalesce(col(col_name).cast("binary"), lit(b""))


def key_by_document(docs: DataFrame) -> DataFrame:
    """Add the key ``doc`` and nest all columns under ``row`` to avoid name collisions in joins."""
    return docs.select(document_key().alias("doc"), struct("*").alias("row"))


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys`` for a join back to rows whose keys may be skewed.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    Returning the keys as aggregates forces the join to reshuffle the aggregated side.
    """
    grouped = df.groupBy(*(col(key).alias(f"_by_{key}") for key in keys))
    columns = {key: first(key) for key in keys} | aggregates
    return grouped.agg(*(value.alias(name) for name, value in columns.items())).select(
        *columns
    )


def compute_bucket_count(spark: SparkSession, n_rows: int, rows_per_bucket: int) -> int:
    """Return the number of hash buckets needed for each to fit a task and no task to be idle."""
    return max(math.ceil(n_rows / rows_per_bucket), 2 * parallelism(spark))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the array ``0, ..., count - 1``, or an empty array if ``count`` is not positive."""
    empty = array().cast("array<int>")
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(empty)
