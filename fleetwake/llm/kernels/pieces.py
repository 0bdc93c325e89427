"""Cuts blocks of texts into words for the lattice, and puts the ids of the words back together.

A *word* ends wherever no piece of the vocabulary could cross, so words are encoded independently.
"""

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from fleetwake.llm.kernels.arrays import (
    unflatten_bytes,
    flat_bytes,
    chunk_by_size,
    release_memory,
    chunk_texts,
)

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# No piece holds this character, so it is always a word of its own and can separate the others.
SEPARATOR = "\0"
# The fold over a word's lattice takes time in the square of its length.
MAX_LATTICE_BYTES = 256

_BLOCK_BYTES = 2**23
_BYTES_PER_CHUNK = 2**20
_ITEMS_PER_CHUNK = 2**18


@dataclass(frozen=True)
class TokenizerSpec:
    """The parts of a model that tasks need."""

    joinable: np.ndarray
    leading_space: bool
    first_byte_id: int | None
    normalizing_model: bytes | None
    verbatim_model: bytes


def joinable_bytes(pieces: Iterable[str]) -> np.ndarray:
    """For each pair of bytes, whether they follow one another in some piece or character."""
    data = np.frombuffer(SEPARATOR.join(pieces).encode(), np.uint8)
    joinable = np.zeros((256, 256), bool)
    joinable[data[:-1], data[1:]] = True
    joinable[:, 0x80:0xC0] = True
    joinable[0, :] = joinable[:, 0] = False
    return joinable.ravel()


def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress rows into blocks. A block is named by its content, which a retry cannot change."""
    held = []
    for batch in batches:
        for rows in chunk_texts(batch["text"], _BYTES_PER_CHUNK):
            held.append(batch[rows])
            if sum(part.nbytes for part in held) >= _BLOCK_BYTES:
                yield _to_keyed_batch(_serialize_table(pa.Table.from_batches(held)))
                held = []
    if held:
        yield _to_keyed_batch(_serialize_table(pa.Table.from_batches(held)))


def request_words(
    batches: Iterable[pa.RecordBatch], spelling: TokenizerSpec, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """For each block and shard of the vocabulary, the distinct words that the block needs."""
    for batch in batches:
        for block, packed in zip(batch["block"], batch["rows"]):
            shards, words = _build_shard_requests(
                _deserialize_table(packed)["text"], spelling, n_shards
            )
            yield pa.record_batch(
                {
                    "block": pa.repeat(block, len(shards)),
                    "shard": shards,
                    "words": words,
                }
            )
    release_memory()


def _build_shard_requests(
    texts: pa.ChunkedArray, spelling: TokenizerSpec, n_shards: int
) -> tuple:
    words, _ = _split(texts, spelling)
    _, shards, listed = _group_by_shard(pc.unique(words), n_shards)
    return shards, pc.binary_join(listed, SEPARATOR.encode()).cast(pa.string())


def answer_requests(requests: pa.Table, lexicon: pa.Table) -> pa.Table:
    """Look up the words of each request among the encoded words of its shard."""
    asked = pc.split_pattern(requests["words"].combine_chunks(), SEPARATOR)
    ids = lexicon["ids"].take(pc.index_in(asked.flatten(), lexicon["word"]))
    bounds = asked.offsets.to_numpy()
    answers = [
        _serialize_table(pa.table({"ids": ids[a:b]}))
        for a, b in zip(bounds, bounds[1:])
    ]
    return requests.select(["block", "shard"]).append_column(
        "ids", pa.array(answers, pa.binary())
    )


def assemble_token_ids(
    blocks: pa.Table, answers: pa.Table, spelling: TokenizerSpec, n_shards: int
) -> pa.Table:
    """The rows of a block, as often as it occurs, with the ``token_ids`` of their texts."""
    release_memory()
    rows = _deserialize_table(blocks["rows"][0])
    words, firsts = _split(rows["text"], spelling)
    words = words.dictionary_encode().combine_chunks()
    order, shards, listed = _group_by_shard(words.dictionary, n_shards)
    answer_of = dict(zip(answers["shard"].to_pylist(), answers["ids"]))
    parts = [
        _deserialize_table(answer_of[shard])["ids"].combine_chunks() for shard in shards
    ]
    parts.append(
        _encode_directly(words.dictionary.take(order[len(listed.values) :]), spelling)
    )
    lexicon = pa.concat_arrays([part.cast(pa.list_(pa.int32())) for part in parts])
    lexicon = lexicon.take(np.argsort(order))
    release_memory()

    token_ids = []
    for texts in chunk_by_size(np.diff(firsts), _ITEMS_PER_CHUNK):
        bounds = firsts[texts.start : texts.stop + 1]
        ids = lexicon.take(words.indices[bounds[0] : bounds[-1]])
        token_ids.append(
            pa.ListArray.from_arrays(ids.offsets.take(bounds - bounds[0]), ids.values)
        )
    rows = rows.append_column("token_ids", pa.chunked_array(token_ids))
    return pa.concat_tables([rows] * len(blocks))


def _split(
    texts: pa.ChunkedArray, spelling: TokenizerSpec
) -> tuple[pa.ChunkedArray, np.ndarray]:
    """The words of all texts, and the number of each text's first word, then that of all."""
    words, firsts, n_words = [], [], 0
    for data, bounds in map(flat_bytes, _normalize_texts(texts, spelling)):
        is_cut = np.ones(len(data) + 1, bool)
        is_cut[1:-1] = ~spelling.joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut)
        words.append(unflatten_bytes(data, cuts))
        firsts.append(n_words + np.searchsorted(cuts, bounds[:-1]))
        n_words += len(cuts) - 1
    return pa.chunked_array(words), np.concatenate([*firsts, [n_words]])


def _normalize_texts(
    texts: pa.ChunkedArray, spelling: TokenizerSpec
) -> Iterator[pa.Array]:
    model = spelling.normalizing_model
    normalizer = SentencePieceProcessor(model_proto=model) if model else None
    for chunk in texts.chunks:
        chunk = chunk.cast(pa.string()).fill_null("")
        if normalizer:
            marked = pa.array(normalizer.normalize(chunk.to_pylist()), pa.string())
            chunk = pc.replace_substring(marked, SPACE_MARKER, " ")
        elif spelling.leading_space:
            chunk = pc.if_else(
                pc.equal(chunk, ""), "", pc.binary_replace_slice(chunk, 0, 0, " ")
            )
        yield chunk


def _group_by_shard(
    words: pa.Array, n_shards: int
) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """The words' order by shard, with those not for the lattice last; the shards; their words."""
    shard = (
        np.fromiter(map(zlib.crc32, words.to_numpy(False)), np.int64, len(words))
        % n_shards
    )
    is_long = pc.greater(pc.binary_length(words), MAX_LATTICE_BYTES)
    shard[pc.or_(is_long, pc.equal(words, SEPARATOR.encode())).to_numpy(False)] = (
        n_shards
    )
    order = np.argsort(shard, kind="stable")
    shards, starts = np.unique(np.append(shard[order], n_shards), return_index=True)
    return (
        order,
        shards[:-1],
        pa.ListArray.from_arrays(starts, words.take(order[: starts[-1]])),
    )


def _encode_directly(words: pa.Array, spelling: TokenizerSpec) -> pa.Array:
    if not len(words):
        return pa.array([], pa.list_(pa.int32()))
    model = SentencePieceProcessor(model_proto=spelling.verbatim_model)
    if spelling.first_byte_id is None:
        mark = [model.unk_id()]
    else:
        mark = [spelling.first_byte_id + byte for byte in SPACE_MARKER.encode()]
    encoded = []
    for word in words.to_pylist():
        first, *others = model.encode(word.decode().split(SPACE_MARKER), num_threads=1)
        encoded.append(first + [piece for part in others for piece in mark + part])
    return pa.array(encoded, pa.list_(pa.int32()))


def _to_keyed_batch(packed: bytes) -> pa.RecordBatch:
    return pa.record_batch(
        {"block": [hashlib.sha256(packed).digest()[:16]], "rows": [packed]}
    )


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_table(packed: pa.Scalar) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(packed.as_buffer(), options=options).read_all()
