"""Parallel reader and writer for web archives (WARC 1.1, one gzip member per record).

The reader needs no index. Files are split into byte ranges. Each task scans its range for the gzip
magic bytes, accepts a candidate only if it decodes to a valid record followed by others, and reads
the records that start inside the range. Tasks access files through PyArrow, so the file system
must be supported by both PyArrow and Spark, such as HDFS or a shared mount.
"""

from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    explode,
    format_string,
    isnotnull,
    least,
    length,
    lit,
    md5,
    regexp_replace,
    replace,
    sequence,
    sha1,
    struct,
    try_element_at,
    when,
)

from fleetwake.llm.frames import aggregate_for_skew_join, utf8_bytes
from fleetwake.llm.kernels import warc_files
from fleetwake.operators.joins import broadcast_if_small
from fleetwake.session import parallelism
from fleetwake.sources.folders import Folder
from fleetwake.sources.workspace import save

MIN_REVISIT_BYTES = 1000
SPLIT_BYTES = 32 * 2**20

# The WARC profile for a revisit record that refers to a payload with an identical digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per ``(page_id, url, html)`` to a new directory and return the count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    stored as a response and the others as revisits of it. Null ids sort lowest, and rows tied for
    the largest id are all responses. Null html becomes an empty payload, a null url or id omits
    its header, line breaks in a url are percent-encoded, and other columns are ignored.

    The directory is published only once complete. Raises ``FileExistsError`` if it already exists.
    """
    target = Folder(pages.sparkSession, path)
    if not target.is_empty():
        raise FileExistsError(path)
    payloads = pages.select(
        col("page_id").cast("long"), "url", utf8_bytes("html").alias("payload")
    )
    payloads = payloads.withColumn("digest", sha1("payload"))
    large_payloads = payloads.filter(length("payload") >= min_revisit_bytes)
    originals = aggregate_for_skew_join(
        large_payloads, ["digest"], original=F.max("page_id"), n=count("*")
    )
    originals = broadcast_if_small(originals.filter("n > 1").drop("n"))
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = payloads.join(originals, "digest", "left").select(
        _build_record(warc_date).alias("record")
    )

    with target.parent().staging() as staging_dir:
        (staging_dir / "_SUCCESS").touch()
        staging_path = staging_dir.qualified()

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
            yield pa.record_batch(
                {"n": [warc_files.write_file(batches, staging_path, file_name)]}
            )

        n_records = (
            records.mapInArrow(write_partition, "n long").agg(F.sum("n")).first()[0]
        )
        if not staging_dir.publish_as(target):
            raise FileExistsError(path)
    return n_records or 0


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read each record of the ``*.warc.gz`` files at a path exactly once, for any split size.

    The columns are ``path``, ``offset``, ``headers`` (a map with lowercase keys), ``http_head``
    (null unless the record contains an HTTP message), ``payload``, ``record_type`` and ``url``. A
    corrupt or truncated file fails the job instead of silently dropping records.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    starts = sequence(lit(0).cast("long"), col("length") - 1, lit(split_bytes))
    ranges = files.filter("length > 0").select(
        "path", "length", explode(starts).alias("start")
    )
    stop = least(col("start") + split_bytes, "length")
    records = (
        ranges.select("path", "start", stop.alias("stop"))
        .repartition(parallelism(spark), "path", "start")
        .mapInArrow(
            warc_files.scan_ranges,
            "path string, offset long, headers map<string, string>,"
            " http_head string, payload binary",
        )
    )
    return records.withColumns(
        {"record_type": _header("warc-type"), "url": _header("warc-target-uri")}
    )


def list_captures(records: DataFrame) -> DataFrame:
    """List the responses and revisits from ``read_warc``, resolving revisits to their payloads.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest`` (hex SHA-1), ``record_type``,
    ``refers_to`` (the response's page id) and ``url``. Sizes and digests are computed from the
    stored bytes; they are null for a revisit whose response is missing from ``records``.
    """
    captures = records.filter(col("record_type").isin("response", "revisit")).select(
        "record_type",
        "url",
        _header("warc-record-id").alias("record_id"),
        _header("warc-refers-to").alias("revisited"),
        struct(
            _header("page-id").try_cast("long").alias("page_id"),
            length("payload").cast("long").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
        ).alias("own"),
    )
    captures = save(captures).rows
    responses = captures.filter(col("record_type") == "response")
    sources = aggregate_for_skew_join(
        responses, ["record_id"], source=F.max("own")
    ).toDF("revisited", "source")
    revisits = captures.filter(col("record_type") == "revisit").join(
        sources, "revisited", "left"
    )
    return revisits.unionByName(responses.withColumn("source", col("own"))).select(
        "own.page_id",
        "source.payload_bytes",
        "source.payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("source.page_id")).alias("refers_to"),
        "url",
    )


def _header(name: str) -> Column:
    return try_element_at("headers", lit(name))


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID, so a revisit can reference its response without a lookup."""
    md5_hex = md5(concat_ws(" ", "digest", col(page_id_col).cast("string")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5_hex, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _build_record(warc_date: str) -> Column:
    is_revisit = isnotnull("original") & ~col("page_id").eqNullSafe(col("original"))
    http_header = format_string(_HTTP_HEADER_TEMPLATE, length("payload")).cast("binary")
    content_block = when(is_revisit, http_header).otherwise(
        concat(http_header, "payload")
    )
    url = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    header_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": lit(warc_date),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original")),
        "Page-ID": col("page_id").cast("string"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(content_block).cast("string"),
    }
    header_lines = (
        concat(lit(f"{name}: "), value) for name, value in header_fields.items()
    )
    warc_header = concat_ws("\r\n", lit("WARC/1.1"), *header_lines).cast("binary")
    return concat(warc_header, lit(b"\r\n\r\n"), content_block, lit(b"\r\n\r\n"))
