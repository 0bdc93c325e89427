"""Counts terms in texts. A term is a lowercased word or a fixed-length prefix (stem) of one."""

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetwake.llm.kernels.arrays import (
    lengths_to_offsets,
    unflatten_bytes,
    flat_bytes,
    chunk_texts,
)

STEM_LENGTHS = (4, 5, 6, 7)
STEM_MARKER = "*"
# A term is dense in a text if it accounts for at least this fraction of the words.
DENSITY_THRESHOLD = 0.004

_BYTES_PER_CHUNK = 2**22
# Lowercases ASCII letters and maps non-alphanumeric ASCII to spaces.
_ASCII_FOLD = np.frombuffer(
    re.sub(rb"[^a-z0-9\x80-\xff]", b" ", bytes(range(256)).lower()), "u1"
)


def count_by_label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From ``(text, toxic)``, yield per-chunk document frequencies, overall and in toxic texts.

    Benign and toxic words can share a stem, so a stem only counts where it is repeated and dense.
    """
    for batch in batches:
        for rows in chunk_texts(batch["text"], _BYTES_PER_CHUNK):
            row, word_id, vocabulary = _tokenize_words(batch["text"][rows])
            is_toxic = batch["toxic"][rows].to_numpy(False)
            min_stem_hits = np.maximum(2, DENSITY_THRESHOLD * np.bincount(row))
            for variant, terms in enumerate(_iter_terms(vocabulary)):
                encoded = terms.dictionary_encode(null_encoding="encode")
                text_idx, term_id, n_hits = _count_distinct_pairs(
                    row, encoded.indices.to_numpy()[word_id]
                )
                is_counted = n_hits >= (min_stem_hits[text_idx] if variant else 1)
                n_texts, n_toxic = (
                    np.bincount(term_id[mask], minlength=len(encoded.dictionary))
                    for mask in (is_counted, is_counted & is_toxic[text_idx])
                )
                counts = {
                    "term": encoded.dictionary,
                    "n_texts": n_texts,
                    "n_toxic": n_toxic,
                }
                yield pa.record_batch(counts).filter(n_texts > 0).drop_null()


def extract_term_features(
    texts: pa.Array, terms: Sequence[str], patterns: Sequence[str]
) -> pa.Array:
    """Return each text's ``n_words``, its term ``hits``, and a ``matched`` flag per pattern."""
    target_terms = pa.array(terms, pa.string())
    chunks = chunk_texts(texts, _BYTES_PER_CHUNK)
    return pa.concat_arrays(
        [
            _extract_chunk_features(texts[rows], target_terms, patterns)
            for rows in chunks
        ]
    )


def _extract_chunk_features(
    texts: pa.Array, target_terms: pa.Array, patterns: Sequence[str]
) -> pa.Array:
    row, word_id, vocabulary = _tokenize_words(texts)
    term_ids = np.stack(
        [
            pc.index_in(terms, target_terms).fill_null(-1)
            for terms in _iter_terms(vocabulary)
        ]
    )
    is_hit = (term_ids >= 0).any(axis=0)[word_id]
    variant, hit = np.nonzero(term_ids[:, word_id[is_hit]] >= 0)
    text_idx, term_id, count = _count_distinct_pairs(
        row[is_hit][hit], term_ids[variant, word_id[is_hit][hit]]
    )
    hits = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(text_idx, minlength=len(texts))),
        pa.StructArray.from_arrays(
            [target_terms.take(term_id), term_id.astype(np.int32), count],
            ["term", "number", "count"],
        ),
    )
    matched = np.array(
        [pc.match_substring_regex(texts, pattern) for pattern in patterns], bool
    )
    matched = pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * len(patterns), matched.T.ravel()
    )
    n_words = np.bincount(row, minlength=len(texts))
    return pa.StructArray.from_arrays(
        [n_words, hits, matched], ["n_words", "hits", "matched"]
    )


def _tokenize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Tokenize texts and return each word's row index, its vocabulary id, and the vocabulary.

    Words are dictionary-encoded so that expensive steps run only once per distinct word.
    """
    data, offsets = flat_bytes(texts)
    normalized = unflatten_bytes(_ASCII_FOLD.take(data), offsets).view(pa.string())
    word_lists = pc.ascii_split_whitespace(normalized)
    encoded = word_lists.flatten().dictionary_encode()
    vocabulary = pc.utf8_lower(encoded.dictionary)
    has_non_alnum = pc.invert(pc.utf8_is_alnum(vocabulary))
    stripped = pc.replace_substring_regex(
        vocabulary.filter(has_non_alnum), r"[^\pL\pM\pN]+", ""
    )
    vocabulary = pc.replace_with_mask(vocabulary, has_non_alnum, stripped)
    word_id = encoded.indices.to_numpy()
    is_word = pc.not_equal(vocabulary, "").to_numpy(False)[word_id]
    return (
        pc.list_parent_indices(word_lists).to_numpy()[is_word],
        word_id[is_word],
        vocabulary,
    )


def _iter_terms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems of each length (null unless the word is longer)."""
    yield words
    lengths = pc.utf8_length(words)
    for length in STEM_LENGTHS:
        longer = pc.if_else(pc.greater(lengths, length), words, None)
        yield pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(longer, 0, length), STEM_MARKER, ""
        )


def _count_distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, ...]:
    pairs, counts = np.unique(first << 32 | second, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
