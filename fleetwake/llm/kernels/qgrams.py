"""Approximate search for every passage of a bounded set of items in a batch of texts."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from fleetwake.llm.kernels.arrays import (
    lengths_to_offsets,
    chunk_by_size,
    concat_ranges,
    chunk_texts,
)

_HASH_MULTIPLIER = 0x9E3779B1
_TEXT_BYTES_PER_CHUNK = 2**21
_CHARS_PER_CHUNK = 2**17
_HITS_PER_CHUNK = 2**21
_BANDS_PER_CHUNK = 2**13
_POSITION_MASK = 2**32 - 1


def alphanumeric_table() -> np.ndarray:
    """Build a lookup table of whether each code point is alphanumeric."""
    return np.strings.isalnum(np.arange(0x110000, dtype=np.uint32).view("U1"))


def normalize_code_points(text: bytes, alphanumeric: np.ndarray) -> np.ndarray:
    """Case-fold a text and return its alphanumeric code points."""
    code_points = np.frombuffer(
        text.decode(errors="replace").casefold().encode("utf-32-le"), "<u4"
    )
    return code_points[alphanumeric.take(code_points)]


def hash_qgrams(code_points: np.ndarray, q: int) -> np.ndarray:
    """Compute a polynomial hash of every ``q`` consecutive code points."""
    n_grams = max(0, len(code_points) - q + 1)
    hashes = np.zeros(n_grams, np.uint32)
    for shift in range(q):
        hashes += code_points[shift : shift + n_grams]
        hashes *= np.uint32(_HASH_MULTIPLIER)
    return hashes


class PassageIndex:
    """A q-gram index over items, with the minimum number of q-grams a passage match must share.

    Every substring of ``passage_chars`` characters in an item is a passage. A shorter item is one
    passage, as is any item if no length is given. Passages are numbered by item and then by offset.

    By the q-gram lemma, an edit destroys at most ``q`` of a passage's q-grams and shifts the rest
    by at most one diagonal. A match with ``e`` edits therefore keeps ``length + 1 - q * (e + 1)``
    shared q-grams on ``e + 1`` adjacent diagonals. Bands are twice that wide and overlap by half,
    so one of them always contains the match.

    Items are concatenated into one array. An *item offset* indexes that array, and a *diagonal* is
    a text position minus the item offset it is compared with.
    """

    def __init__(
        self,
        items: Sequence[np.ndarray],
        q: int,
        error_rate: float,
        passage_chars: int | None = None,
    ):
        self.q = q
        sizes = np.array([len(item) for item in items])
        self.points = np.concat(items)
        self.starts = lengths_to_offsets(sizes)[:-1]
        self.item_at = np.repeat(np.arange(len(items), dtype=np.int32), sizes)
        self.lengths = np.minimum(sizes, passage_chars or sizes)
        self.last_starts = self.starts + sizes - self.lengths
        self.first_passages = lengths_to_offsets(sizes - self.lengths + 1)
        # The second bound keeps the q-gram lemma's threshold positive for short passages.
        self.budgets = np.minimum(
            self.lengths * error_rate, self.lengths // q - 1
        ).astype(int)
        self.needed = self.lengths + 1 - q * (self.budgets + 1)
        self.stride = int(self.budgets.max()) + 1
        self.reach = int(self.lengths.max()) + 2 * self.stride

        offsets = concat_ranges(self.starts, sizes - q + 1)
        hashes = hash_qgrams(self.points, q)[offsets]
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.place_of = offsets[order]
        slot_bits = min(len(hashes).bit_length() + 4, 24)
        self.shift = np.uint32(32 - slot_bits)
        slots = np.arange(2**slot_bits + 1, dtype=np.uint32)
        self.slot_starts = np.searchsorted(self.hashes >> self.shift, slots).astype(
            np.int32
        )
        self.slot_is_used = self.slot_starts[1:] > self.slot_starts[:-1]

    def search(self, texts: Sequence[np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield matches as ``(text, passage, edits)`` arrays, possibly with duplicates."""
        padding = np.zeros(self.reach, np.uint32)
        joined = np.concatenate(
            [padding, *(part for text in texts for part in (text, padding))]
        )
        starts = (
            lengths_to_offsets([len(text) + len(padding) for text in texts])
            + len(padding) // 2
        )
        for runs in self._promising_runs(joined):
            for offset, diagonal in self._promising_passages(joined, *runs):
                item = self.item_at[offset]
                edits = self._align(joined, offset, diagonal, self.lengths[item])
                matched = edits <= self.budgets[item]
                middle = offset + diagonal + self.stride + self.lengths[item] // 2
                passage = self.first_passages[item] + offset - self.starts[item]
                yield np.searchsorted(starts, middle[matched]) - 1, passage[
                    matched
                ], edits[matched]

    def item_of(self, passage: np.ndarray) -> np.ndarray:
        """Return the index of the item that each passage belongs to."""
        return np.searchsorted(self.first_passages, passage, "right") - 1

    def _promising_runs(self, text: np.ndarray) -> Iterator[np.ndarray]:
        buffered = np.empty((3, 0), np.int64)
        for start in range(0, len(text), _CHARS_PER_CHUNK):
            for hits in self._shared_grams(text, start, start + _CHARS_PER_CHUNK):
                buffered = np.concatenate([buffered, self._count_grams(*hits)], axis=1)
                while buffered.shape[1] >= _BANDS_PER_CHUNK:
                    yield buffered[:, :_BANDS_PER_CHUNK]
                    buffered = buffered[:, _BANDS_PER_CHUNK:]
        if buffered.size:
            yield buffered

    def _shared_grams(self, text: np.ndarray, start: int, stop: int) -> Iterator[tuple]:
        """Yield the item offsets and text positions of q-grams shared with one chunk of a text.

        Chunks overlap by the maximum match span. A chunk with too many hits is split in half.
        """
        hashes = hash_qgrams(text[start : stop + self.reach], self.q)
        slots = hashes >> self.shift
        positions = np.flatnonzero(self.slot_is_used.take(slots))
        first = self.slot_starts[slots[positions]]
        counts = self.slot_starts[slots[positions] + 1] - first
        if counts.sum() > _HITS_PER_CHUNK and stop - start > self.reach:
            yield from self._shared_grams(text, start, (start + stop) // 2)
            yield from self._shared_grams(text, (start + stop) // 2, stop)
            return
        grams = concat_ranges(first, counts)
        positions = np.repeat(positions, counts)
        same_hash = self.hashes[grams] == hashes[positions]
        yield self.place_of[grams[same_hash]], start + positions[same_hash]

    def _count_grams(self, offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Find the runs of consecutive passages in each band that pass the q-gram count filter.

        Each run is given by its first item offset, the band's lowest diagonal and a passage count.
        """
        band_ids = (positions - offsets) // self.stride
        hits = np.sort(
            np.concat([band_ids << 32 | offsets, (band_ids - 1) << 32 | offsets])
        )
        item = self.item_at[hits & _POSITION_MASK]
        # A passage must start at or before a hit and cover the later hit that meets the threshold.
        last_hit = np.arange(len(hits)) + self.needed[item] - 1
        low = hits.take(last_hit, mode="clip") + self.q - self.lengths[item]
        is_candidate = (low <= hits) & (last_hit < len(hits))
        low, high, item = low[is_candidate], hits[is_candidate], item[is_candidate]
        band = high & ~_POSITION_MASK
        low = np.maximum(low, band | self.starts[item])
        high = np.minimum(high, band | self.last_starts[item])
        low, high = low[low <= high], high[low <= high]

        is_start = np.ones(len(low), bool)
        is_start[1:] = (low[1:] > high[:-1]) | (
            np.diff(self.item_at[low & _POSITION_MASK]) != 0
        )
        low, high = low[is_start], high[np.roll(is_start, -1)]
        # Split long runs so that all passages in a run overlap by at least half their length.
        step = (self.lengths[self.item_at[low & _POSITION_MASK]] + 1) // 2
        n_runs = (high - low) // step + 1
        low, high, step = (np.repeat(values, n_runs) for values in (low, high, step))
        low += step * concat_ranges(np.zeros_like(n_runs), n_runs)
        n_passages = np.minimum(step, high - low + 1)
        return np.stack([low & _POSITION_MASK, (low >> 32) * self.stride, n_passages])

    def _promising_passages(
        self,
        text: np.ndarray,
        first: np.ndarray,
        diagonal: np.ndarray,
        n_passages: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the item offset and diagonal of each passage in runs whose shared substring aligns.

        A passage needs at least as many edits as any of its substrings, so other runs cannot match.
        """
        item = self.item_at[first]
        last = first + n_passages - 1
        edits = self._align(text, last, diagonal, first + self.lengths[item] - last)
        candidates = np.flatnonzero(edits <= self.budgets[item])
        for chunk in chunk_by_size(n_passages[candidates], _BANDS_PER_CHUNK):
            runs = candidates[chunk]
            yield concat_ranges(first[runs], n_passages[runs]), np.repeat(
                diagonal[runs], n_passages[runs]
            )

    def _align(
        self,
        text: np.ndarray,
        offset: np.ndarray,
        diagonal: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Compute each item substring's minimum edit distance to any text substring in its band."""
        width = 2 * self.stride
        band_idx = np.arange(width, dtype=np.int32)[:, None]
        char_idx = np.arange(lengths.max() + width)[:, None]
        text_chars = text.take(offset + diagonal + char_idx, mode="clip")
        item_chars = self.points.take(offset + char_idx[:-width], mode="clip")
        costs = np.zeros((width, len(offset)), np.int32)
        edits = np.zeros(len(offset), np.int32)
        for i in range(lengths.max()):
            next_costs = costs + (text_chars[i : i + width] != item_chars[i])
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.minimum.accumulate(next_costs - band_idx) + band_idx
            if (complete := lengths == i + 1).any():
                edits[complete] = costs[:, complete].min(axis=0)
        return edits


def find_passages(
    batches: Iterable[pa.RecordBatch],
    items: Sequence[np.ndarray],
    item_ids: Sequence[int | None],
    q: int,
    error_rate: float,
    passage_chars: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each ``passage`` found in ``(doc, text)``, with ``item_id`` and minimum ``edits``."""
    index = PassageIndex(items, q, error_rate, passage_chars)
    alphanumeric = alphanumeric_table()
    ids = pa.array(item_ids, pa.int64())
    for batch in batches:
        for rows in chunk_texts(batch["text"], _TEXT_BYTES_PER_CHUNK):
            texts = [
                normalize_code_points(text, alphanumeric)
                for text in batch["text"][rows].to_pylist()
            ]
            for row, passage, edits in index.search(texts):
                by_edits = np.argsort(edits)
                best = by_edits[
                    np.unique((row << 32 | passage)[by_edits], return_index=True)[1]
                ]
                yield pa.record_batch(
                    {
                        "doc": batch["doc"][rows].take(row[best]),
                        "item_id": ids.take(index.item_of(passage[best])),
                        "passage": passage[best],
                        "edits": edits[best],
                    }
                )
