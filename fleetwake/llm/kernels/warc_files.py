"""Writes and scans WARC files in which each record is a separate gzip member."""

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

GZIP_MAGIC = b"\x1f\x8b\x08"

_GZIP_FORMAT = 31
_COMPRESSION_LEVEL = 3
_BLANK_LINE = b"\r\n\r\n"
# Deflate stores incompressible data verbatim in blocks of at most this size, so an archive nested
# in a payload may expose its own gzip members. A contiguous run of them cannot exceed one block.
_STORED_BLOCK_BYTES = 2**16
_READ_BYTES = 2**22
_INFLATE_BYTES = 2**13
_BATCH_BYTES = 2**23


class WarcRecord(NamedTuple):
    """A record's headers, its content block, and the end offset of its gzip member."""

    headers: dict[str, str]
    block: bytes
    end: int


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(path, safe="/:@"))


def write_file(
    batches: Iterable[pa.RecordBatch], output_dir: str, filename: str
) -> int:
    """Write the ``record`` column to a temporary file, then move it into place once complete.

    Returns the number of records. Empty input writes no file, and a task retry overwrites the file.
    """
    batches = iter(batches)
    first_batch = next(batches, None)
    if first_batch is None:
        return 0
    file_system, base_path = _locate(output_dir)
    file_system.create_dir(base_path)
    temp_path = f"{base_path}/_attempt-{uuid.uuid4().hex}"
    n_records = 0
    with file_system.open_output_stream(temp_path, None, _READ_BYTES) as output:
        for batch in chain([first_batch], batches):
            for record in batch["record"]:
                output.write(
                    zlib.compress(record.as_buffer(), _COMPRESSION_LEVEL, _GZIP_FORMAT)
                )
            n_records += len(batch)
    file_system.move(temp_path, f"{base_path}/{filename}")
    return n_records


class WarcReader:
    """Random-access reader for the records of an open WARC file."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def records_starting_in(
        self, start: int, stop: int
    ) -> Iterator[tuple[int, WarcRecord]]:
        """Yield ``(offset, record)`` for each record starting in a byte range, wherever it ends.

        A range validates as far past its last record as the next range does to accept its first, so
        corruption that makes one range skip a record always makes another raise ``ValueError``.
        """
        offset = self._first_start(start, stop) if start else 0
        if offset is None:
            return
        while offset < stop and (record := self._record_at(offset)):
            yield offset, record
            offset = record.end
        if not self._starts_chain(offset):
            raise ValueError(f"{self._name} is damaged at or soon after byte {offset}")

    def _first_start(self, start: int, stop: int) -> int | None:
        for base in range(start, stop, _STORED_BLOCK_BYTES):
            chunk = self._read(
                base, min(_STORED_BLOCK_BYTES, stop - base) + len(GZIP_MAGIC) - 1
            )
            for match in re.finditer(re.escape(GZIP_MAGIC), chunk):
                if self._starts_chain(base + match.start()):
                    return base + match.start()
        return None

    def _starts_chain(self, offset: int) -> bool:
        """Check that valid records run from ``offset`` to EOF, or for more than a stored block."""
        lookahead_end = min(self._size, offset + _STORED_BLOCK_BYTES)
        while offset < lookahead_end:
            if not (record := self._record_at(offset)):
                return False
            offset = record.end
        return True

    def _record_at(self, offset: int) -> WarcRecord | None:
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        content = bytearray()
        while not decompressor.eof:
            compressed = self._read(offset, _INFLATE_BYTES)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not b"WARC/".startswith(content[:5]):
                return None
            offset += len(compressed)
        return _parse_record(bytes(content), offset - len(decompressor.unused_data))

    def _read(self, offset: int, n_bytes: int) -> bytes:
        buffer_pos = offset - self._buffer_start
        n_bytes = min(n_bytes, self._size - offset)
        if buffer_pos < 0 or buffer_pos + n_bytes > len(self._buffer):
            self._buffer = self._file.read_at(
                min(_READ_BYTES, self._size - offset), offset
            )
            self._buffer_start, buffer_pos = offset, 0
        return self._buffer[buffer_pos : buffer_pos + n_bytes]


def _parse_record(content: bytes, end: int) -> WarcRecord | None:
    head, _, body = content.partition(_BLANK_LINE)
    _, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    length = headers.get("content-length", "")
    if (
        "warc-type" not in headers
        or not length.isdecimal()
        or body[int(length) :] != _BLANK_LINE
    ):
        return None
    return WarcRecord(headers, body[: int(length)], end)


def scan_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read ``(path, start, stop)`` splits into rows of location, headers, HTTP head and payload."""
    schema = pa.schema(
        {
            "path": pa.string(),
            "offset": pa.int64(),
            "headers": pa.map_(pa.string(), pa.string()),
            "http_head": pa.string(),
            "payload": pa.binary(),
        }
    )
    rows, n_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        file_system, path = _locate(split["path"])
        with file_system.open_input_file(path) as file:
            records = WarcReader(file, path).records_starting_in(
                split["start"], split["stop"]
            )
            for offset, (headers, payload, end) in records:
                http_head = None
                if headers.get("content-type", "").startswith("application/http"):
                    http_head, _, payload = payload.partition(_BLANK_LINE)
                    http_head = http_head.decode("latin-1")
                rows.append(
                    (split["path"], offset, list(headers.items()), http_head, payload)
                )
                n_bytes += len(payload) + end - offset
                if n_bytes >= _BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema=schema)
                    rows, n_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=schema)
