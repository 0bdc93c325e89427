import gzip
import hashlib
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetwake.llm.kernels.warc_files import GZIP_MAGIC, WarcReader
from fleetwake.llm.queries import archived_pages
from fleetwake.llm.warc import list_captures, read_warc, write_warc
from tests.llm.corpora import make_dataframe, random_text, collect_row_counts
from tests.support.compare import to_tuples

CAPTURE_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def pages(spark, rows):
    column_types = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    return make_dataframe(
        spark, [(*row, 0) for row in rows], **column_types, digest=pa.int8()
    )


def expected_captures(rows):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            {other_id for other_id, _, other_html in rows if other_html == html}
            - {None},
            default=None,
        )
        is_revisit = len(payload) >= 1000 and page_id != canonical_id
        type_and_reference = (
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha1(
            payload
        ).hexdigest(), *type_and_reference


def make_gzip_member(block, level=6):
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % len(
        block
    )
    return gzip.compress(header + block + b"\r\n\r\n", level)


def scan(data, split_bytes):
    reader = WarcReader(pa.BufferReader(data), "archive")
    byte_ranges = (
        (start, min(start + split_bytes, len(data)))
        for start in range(0, len(data), split_bytes)
    )
    entries = (
        entry
        for byte_range in byte_ranges
        for entry in reader.records_starting_in(*byte_range)
    )
    return [(offset, record.block) for offset, record in entries]


def test_sample_pages_round_trip(spark, sample_dir):
    rows = to_tuples(pq.read_table(f"{sample_dir}/pages.parquet"))
    assert collect_row_counts(
        archived_pages(spark, sample_dir), *CAPTURE_COLUMNS
    ) == Counter(expected_captures(rows))


def test_duplicate_and_edge_case_pages_round_trip_for_any_split_size(
    spark, rng, tmp_path, large_scale_paths
):
    htmls = [
        None,
        "",
        "é" * 500,
        "x" * 999,
        "WARC/1.1\r\n\r\n\0",
        random_text(rng, 200_000),
    ] * 3
    rows = [(n, f"http://example.com/{n}", html) for n, html in enumerate(htmls)]
    rows += [
        rows[-1],
        rows[2],
        (None, None, "é" * 500),
        (None, "a\r\nWARC-Type: b", "y" * 1000),
    ]
    path = tmp_path / "an archive 100%"
    assert write_warc(pages(spark, rows), str(path)) == len(rows)
    for split_bytes in (1000, 2**30):
        captures = list_captures(read_warc(spark, str(path), split_bytes))
        assert collect_row_counts(captures, *CAPTURE_COLUMNS) == Counter(
            expected_captures(rows)
        )
    assert ("a%0D%0AWARC-Type: b",) in collect_row_counts(captures, "url")
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in path.glob("*.warc.gz")
    )
    assert decompressed.count("é".encode() * 500) == 1
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, rows), str(path))


@pytest.mark.parametrize("split", [1, 97, 5000, 10**6])
def test_nested_gzip_members_are_not_parsed_as_records(rng, split):
    nested_members = b"".join(make_gzip_member(rng.randbytes(3000)) for _ in range(40))
    blocks = [
        b"first",
        GZIP_MAGIC * 50,
        nested_members,
        gzip.compress(b"other"),
        b"",
        make_gzip_member(b"last"),
    ]
    members = [make_gzip_member(block, level=0) for block in blocks]
    offsets = accumulate(map(len, members), initial=0)
    assert scan(b"".join(members), split) == list(zip(offsets, blocks))


@pytest.mark.parametrize("split", [1500, 70_000, 10**6])
@pytest.mark.parametrize("damaged_at", [0, 71_000, 150_000, -6])
def test_corrupt_archive_raises_error(rng, split, damaged_at):
    # Deliberately corrupted for the test.
    data = bytearray(
        b"".join(make_gzip_member(rng.randbytes(1000)) for _ in range(200))
    )
    data[damaged_at] ^= 0xFF
    with pytest.raises(ValueError, match="damaged"):
        scan(bytes(data), split)


def test_handles_empty_input(spark, tmp_path):
    assert write_warc(pages(spark, []), str(tmp_path / "none")) == 0
    assert list_captures(read_warc(spark, str(tmp_path / "none"))).collect() == []
