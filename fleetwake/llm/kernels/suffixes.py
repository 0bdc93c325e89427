"""Finds duplicate substrings by sampling suffixes and comparing the bytes around matching ones.

A *window* is ``min_bytes`` consecutive bytes of one text. Its *anchor* (minimizer) is the position
with the smallest hash among those at least ``depth`` bytes from the window's end, so equal windows
have their anchors at the same offset. Consecutive windows usually share an anchor; the text that
they cover is the anchor's *segment*.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from fleetwake.llm.kernels.arrays import lengths_to_offsets, unflatten_bytes, flat_bytes

HASHED_BYTES = 8
MAX_WINDOW_BYTES = 2**14

# A hash and a position are packed into 32 bits, which also keeps each step within the CPU cache.
_POSITION_BITS = 16
_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_ANCHORS_PER_CHUNK = 2**16


def sample_suffixes(
    batches: Iterable[pa.RecordBatch], min_bytes: int, depth: int
) -> Iterator[pa.RecordBatch]:
    """From ``(doc, text)``, yield the ``depth``-byte prefix at each anchor and its segment's span.

    Prefixes are deduplicated within each chunk. The segments of all duplicates are merged into
    regions and emitted with a null prefix, which avoids shuffling the copies.
    """
    for batch in batches:
        data, offsets = flat_bytes(batch["text"])
        for row, anchor, start, stop in _iter_segments(data, offsets, min_bytes, depth):
            prefixes = _gather(data, anchor, np.full(len(anchor), depth))
            start = start - offsets[row]
            stop = stop - offsets[row]
            yield from _deduplicate_values(
                batch["doc"], row, start, stop, prefix=prefixes
            )


def extract_segments(
    batches: Iterable[pa.RecordBatch], min_bytes: int, depth: int
) -> Iterator[pa.RecordBatch]:
    """From ``(doc, text, regions)``, yield the segments in each region and their anchor offsets.

    Segments that are identical within a chunk are known duplicates. They are merged into spans
    with a null text, and only one copy of each distinct segment is emitted.
    """
    for batch in batches:
        data, offsets = flat_bytes(batch["text"])
        row, region_start, region_stop = _merged(*_flatten_spans(batch["regions"]))
        if not len(row):
            continue
        base = offsets[row]
        data = np.concatenate(
            [data[a:b] for a, b in zip(base + region_start, base + region_stop)]
        )
        offsets = lengths_to_offsets(region_stop - region_start)
        for region, anchor, start, stop in _iter_segments(
            data, offsets, min_bytes, depth
        ):
            shift = region_start[region] - offsets[region]
            yield from _deduplicate_values(
                batch["doc"],
                row[region],
                start + shift,
                stop + shift,
                text=_gather(data, start, stop - start),
                lead=pa.array(anchor - start, pa.int32()),
            )


def find_repeated_windows(segments: pa.Table, min_bytes: int) -> pa.Table:
    """Return the spans covered by windows that occur more than once in a group of segments.

    Segments are sorted twice: by the bytes after their anchors, and by the bytes before them. Two
    windows with anchors at ``offset`` are equal if they share ``offset`` bytes before the anchor
    and the remaining ``min_bytes - offset`` bytes from the anchor onward.
    """
    data, offsets = flat_bytes(segments["text"].combine_chunks())
    lead = segments["lead"].to_numpy()
    min_offset = lead - (np.diff(offsets) - min_bytes)
    windows = sliding_window_view(np.pad(data, min_bytes), min_bytes)
    anchors = offsets[:-1] + lead
    rank_after, lcp_after = _compute_ranks_and_lcp(windows[anchors + min_bytes])
    rank_before, lcp_before = _compute_ranks_and_lcp(windows[anchors][:, ::-1])

    is_duplicate = np.zeros((len(segments), lead.max() + 3), np.int8)
    for offset in range(min_offset.min(), lead.max() + 1):
        rows = np.flatnonzero((min_offset <= offset) & (offset <= lead))
        after = np.cumsum(lcp_after < min_bytes - offset)[rank_after[rows]]
        before = np.cumsum(lcp_before < offset)[rank_before[rows]]
        codes = (
            pa.array(after * (len(segments) + 1) + before)
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_duplicate[rows, offset + 1] = np.bincount(codes)[codes] > 1

    transitions = np.diff(is_duplicate, axis=1)
    (row, run_start), (_, run_stop) = np.nonzero(transitions > 0), np.nonzero(
        transitions < 0
    )
    anchor = (segments["start"].to_numpy() + lead)[row]
    docs = segments["doc"].combine_chunks()
    return pa.table(
        _build_span_columns(
            docs, row, anchor - run_stop + 1, anchor - run_start + min_bytes
        )
    )


def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the spans from each text, and return the merged spans and the remaining bytes."""
    data, offsets = flat_bytes(texts)
    row, start, stop = _merged(*_flatten_spans(spans))
    boundaries = np.column_stack([offsets[row] + start, offsets[row] + stop]).ravel()
    lengths = np.diff(boundaries, prepend=0, append=len(data))
    remaining = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
    n_removed = np.bincount(row, stop - start, len(texts)).astype(np.int64)
    merged_spans = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(row, minlength=len(texts))),
        pa.StructArray.from_arrays(
            [start.astype("i4"), stop.astype("i4")], ["start", "stop"]
        ),
    )
    remaining = unflatten_bytes(remaining, offsets - lengths_to_offsets(n_removed))
    return pa.StructArray.from_arrays(
        [merged_spans, remaining], ["removed_spans", "kept"]
    )


def _iter_segments(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int, depth: int
) -> Iterator:
    """Yield chunks of ``(row, anchor, start, stop)``, with positions relative to the flat data."""
    step = 2**_POSITION_BITS - min_bytes
    buffered = []
    for base in range(0, len(data) - min_bytes + 1, step):
        anchors = _find_anchors(
            data[base : base + step + min_bytes - 1], min_bytes, depth
        )
        is_first = np.concatenate([[True], anchors[1:] != anchors[:-1]])
        in_range = slice(*np.searchsorted(offsets, [base, base + len(anchors)]))
        is_first[offsets[in_range] - base] = True
        first = np.flatnonzero(is_first)
        start = base + first
        row = np.searchsorted(offsets, start, "right") - 1
        next_start = np.append(start[1:], base + len(anchors))
        stop = np.minimum(next_start - 1 + min_bytes, offsets[row + 1])
        segments = np.stack([row, base + anchors[first].astype(np.int64), start, stop])
        buffered.append(segments[:, stop - start >= min_bytes])
        n_buffered = sum(part.shape[1] for part in buffered)
        if n_buffered >= _ANCHORS_PER_CHUNK or (
            n_buffered and base + step > len(data) - min_bytes
        ):
            yield np.concatenate(buffered, axis=1)
            buffered = []


def _find_anchors(data: np.ndarray, min_bytes: int, depth: int) -> np.ndarray:
    """Find each window's anchor with a sliding minimum, computed by repeatedly doubling its width."""
    n_positions = len(data) - depth + 1
    n_candidates = min_bytes - depth + 1
    words = np.ndarray(n_positions, "<u8", data, strides=1)
    hashes = (
        words * np.uint64(_GOLDEN_RATIO) >> np.uint64(32 + _POSITION_BITS)
    ).astype(np.uint32)
    keys = hashes << _POSITION_BITS | np.arange(n_positions, dtype=np.uint32)
    width = 1
    while width < n_candidates:
        shift = min(width, n_candidates - width)
        keys = np.minimum(keys[:-shift], keys[shift:])
        width += shift
    return keys & (2**_POSITION_BITS - 1)


def _gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    max_len, base = lengths.max(), starts.min()
    padded = np.pad(data[base : starts.max() + max_len], (0, max_len))
    rows = sliding_window_view(padded, max_len)[starts - base]
    return unflatten_bytes(
        rows[np.arange(max_len) < lengths[:, None]], lengths_to_offsets(lengths)
    )


def _deduplicate_values(
    docs: pa.Array,
    row: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
    **columns: pa.Array,
) -> Iterator[pa.RecordBatch]:
    """Yield rows deduplicated on the first column, then merged duplicate spans with null values."""
    codes = next(iter(columns.values())).dictionary_encode().indices.to_numpy()
    _, first, counts = np.unique(codes, return_index=True, return_counts=True)
    values = {name: column.take(first) for name, column in columns.items()}
    yield pa.record_batch(
        _build_span_columns(docs, row[first], start[first], stop[first]) | values
    )
    is_duplicate = counts[codes] > 1
    row, start, stop = _merged(
        row[is_duplicate], start[is_duplicate], stop[is_duplicate]
    )
    nulls = {name: pa.nulls(len(row), column.type) for name, column in columns.items()}
    yield pa.record_batch(_build_span_columns(docs, row, start, stop) | nulls)


def _build_span_columns(
    docs: pa.Array, row: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> dict:
    return {
        "doc": docs.take(row),
        "start": start.astype(np.int32),
        "stop": stop.astype(np.int32),
    }


def _flatten_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    start, stop = spans.flatten().flatten()
    return pc.list_parent_indices(spans).to_numpy(), start.to_numpy(), stop.to_numpy()


def _merged(
    row: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort each row's spans and merge overlapping or adjacent ones."""
    if not len(row):
        return row, start, stop
    starts = np.sort(row << 32 | start)
    stops = np.sort(row << 32 | stop)
    has_gap = starts[1:] > stops[:-1]
    starts = starts[np.append(True, has_gap)]
    stops = stops[np.append(has_gap, True)]
    return starts >> 32, starts & 0xFFFFFFFF, stops & 0xFFFFFFFF


def _compute_ranks_and_lcp(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte row's sort rank and the longest common prefix (LCP) array in rank order."""
    width = rows.shape[1]
    rows = np.ascontiguousarray(rows)
    order = np.argsort(rows.view(f"S{width}").ravel())
    rows = rows[order]
    differs = rows[1:] != rows[:-1]
    lcp = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
    return np.argsort(order), np.append(0, lcp)
