"""Exact byte-level substring deduplication: removes every passage that occurs more than once.

``SuffixIndex`` finds candidate regions where sampled suffixes match. Only the text of those regions
is shuffled by suffix and compared in full, so hash collisions cannot cause false matches.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from fleetwake.llm.frames import (
    document_key,
    compute_bucket_count,
    union_all,
    aggregate_for_skew_join,
    utf8_bytes,
)
from fleetwake.llm.kernels import suffixes
from fleetwake.llm.suffix_index import MIN_BYTES, SPAN_SCHEMA, SORT_DEPTH, SuffixIndex
from fleetwake.operators.joins import broadcast_if_small
from fleetwake.sources.workspace import MaterializedTable, save

N_BATCHES = 4
# Maximum segments per suffix compared in a task. Affects the query plan, not the result.
GROUP_ROWS = 20_000

_SPAN_COLUMNS = ["doc", "start", "stop"]
_RESULT_SCHEMA = "removed_spans array<struct<start: int, stop: int>>, kept binary"


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    depth: int = SORT_DEPTH,
    n_batches: int = N_BATCHES,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``removed_spans`` and the ``kept`` bytes for every row.

    A UTF-8 byte is removed if it lies in a substring of ``min_bytes`` bytes that also occurs at
    another position in any document. All occurrences are removed, including overlapping ones. Spans
    are maximal, sorted and half-open; they may split a multibyte character, so ``kept`` is binary.

    Null text is treated as empty. Each row is a separate document regardless of its id, so
    duplicate rows match each other. Other columns are ignored. The corpus is indexed in
    ``n_batches`` batches; neither ``n_batches`` nor ``depth`` affects the result.
    """
    batch_id = pmod(xxhash64("doc_id"), lit(n_batches))
    with SuffixIndex(docs.sparkSession, min_bytes, depth) as index:
        regions = [index.add(docs.filter(batch_id == i)) for i in range(n_batches)]
    return remove_matches(docs, union_all(regions), min_bytes, depth, group_rows)


def remove_matches(
    docs: DataFrame,
    regions: DataFrame,
    min_bytes: int = MIN_BYTES,
    depth: int = SORT_DEPTH,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Like ``remove_repeated_passages``, given all regions a ``SuffixIndex`` found in ``docs``."""
    texts = docs.select(document_key().alias("doc"), utf8_bytes("text").alias("text"))
    segments = texts.join(
        _collect_spans_by_document(regions, "regions"), "doc"
    ).mapInArrow(
        lambda batches: suffixes.extract_segments(batches, min_bytes, depth),
        f"{SPAN_SCHEMA}, text binary, lead int",
    )
    spans = _find_repeated_spans(save(segments), min_bytes, depth, group_rows)
    remove_spans_udf = arrow_udf(
        lambda text, doc_spans: suffixes.remove_spans(text, doc_spans), _RESULT_SCHEMA
    )
    return (
        texts.join(_collect_spans_by_document(spans, "spans"), "doc", "left")
        .select(
            "doc.doc_id",
            F.length("text").cast("long").alias("n_bytes"),
            remove_spans_udf("text", "spans").alias("outcome"),
        )
        .select("doc_id", "n_bytes", "outcome.*")
    )


def _collect_spans_by_document(spans: DataFrame, output_col: str) -> DataFrame:
    return spans.groupBy("doc").agg(
        collect_set(struct("start", "stop")).alias(output_col)
    )


def _find_repeated_spans(
    candidates: MaterializedTable, min_bytes: int, depth: int, group_rows: int
) -> DataFrame:
    """Compare segments grouped by a shared substring (``core``), splitting skewed groups.

    The initial grouping key is the indexed prefix. Skewed groups are split into bands of windows
    with similar anchor offsets, which share a longer substring. Groups that are still skewed are
    split into individual windows, where a count is enough to find duplicates.
    """
    spans = [candidates.rows.filter(isnull("text")).select(*_SPAN_COLUMNS)]
    segments = candidates.rows.filter(isnotnull("text"))
    n_rows = candidates.n_rows
    n_offsets = min_bytes - depth + 1
    for band_width, next_width in (
        (n_offsets, math.isqrt(n_offsets)),
        (math.isqrt(n_offsets), 1),
    ):
        core = substring(
            "text", col("lead") % band_width + 1, min_bytes - band_width + 1
        )
        segments = segments.withColumn("core", xxhash64(core))
        skewed_groups = save(
            segments.groupBy("core").count().filter(col("count") > group_rows)
        )
        n_buckets = compute_bucket_count(segments.sparkSession, n_rows, group_rows)
        if not skewed_groups.n_rows:
            return union_all(
                [*spans, _compare_segments(segments, min_bytes, n_buckets)]
            )
        hot_keys = broadcast_if_small(skewed_groups.rows.select("core"))
        spans.append(
            _compare_segments(
                segments.join(hot_keys, "core", "anti"), min_bytes, n_buckets
            )
        )
        banded = save(
            _split_into_bands(
                segments.join(hot_keys, "core", "semi"), min_bytes, next_width
            )
        )
        segments, n_rows = banded.rows, banded.n_rows
    duplicates = aggregate_for_skew_join(segments, ["text"], n=count("*")).filter(
        "n > 1"
    )
    return union_all(
        [*spans, segments.join(duplicates, "text", "semi").select(*_SPAN_COLUMNS)]
    )


def _compare_segments(segments: DataFrame, min_bytes: int, n_buckets: int) -> DataFrame:
    by_bucket = (
        segments.withColumn("lot", pmod("core", lit(n_buckets)))
        .drop("core")
        .groupBy("lot")
    )
    return by_bucket.applyInArrow(
        lambda bucket: suffixes.find_repeated_windows(bucket, min_bytes), SPAN_SCHEMA
    )


def _split_into_bands(
    segments: DataFrame, min_bytes: int, band_width: int
) -> DataFrame:
    """Split segments so that all windows in a segment have anchor offsets in the same band."""

    def band_start(offset: Column) -> Column:
        return offset - offset % band_width

    anchor_offset = col("lead")
    min_offset = anchor_offset - (F.length("text") - min_bytes)
    bands = sequence(band_start(min_offset), band_start(anchor_offset), lit(band_width))
    band_max = least(col("band") + band_width - 1, anchor_offset)
    shift = anchor_offset - band_max
    length = band_max - greatest("band", min_offset) + min_bytes
    return segments.withColumn("band", explode(bands)).select(
        "doc",
        (col("start") + shift).alias("start"),
        (col("start") + shift + length).alias("stop"),
        substring("text", shift + 1, length).alias("text"),
        band_max.alias("lead"),
    )
