"""Vectorized word splitting and shingling, with words and shingles represented as 64-bit hashes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from showtally.llm.batches import RaggedArray

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


class HashedWords(NamedTuple):
    """One row of word hashes per text, with each word's byte offsets in ``text.values``."""

    text: RaggedArray
    starts: np.ndarray
    ends: np.ndarray
    hashes: RaggedArray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection whose output bits depend on every input bit."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def word_bounds(text: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word in ``text.values``."""
    data = text.values
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[text.offsets] = True
    return np.flatnonzero(is_boundary & next_in_word), np.flatnonzero(
        is_boundary & prev_in_word
    )


def split_words(texts: pa.Array, fold_case: bool = False) -> HashedWords:
    """Split texts into hashed words, optionally lowercasing A-Z. A null text has no words."""
    text = RaggedArray.from_bytes(pc.ascii_lower(texts) if fold_case else texts)
    starts, ends = word_bounds(text)
    hashes = RaggedArray(
        _hash_words(text.values, starts, ends), np.searchsorted(starts, text.offsets)
    )
    return HashedWords(text, starts, ends, hashes)


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash all words in vectorized 8-byte steps; rare long words are hashed individually."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.view(np.uint64) * _HASH_MULTIPLIER
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        chunks = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunks)
        pending = pending[remaining_bytes > 8]
    for word_index in pending:
        hashes[word_index] = xxhash.xxh3_64_intdigest(
            data[starts[word_index] : ends[word_index]]
        )
    return hashes


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` consecutive values by repeatedly doubling the n-gram size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * _HASH_MULTIPLIER + hashes[step:])
        current_width += step
    return hashes


def shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Return the hashes of each row's ``width``-word shingles, in order. Shorter rows have none."""
    hashes = ngram_hashes(words.values, width)
    within_row = np.ones(len(words.values), bool)
    for offset_from_end in range(1, width):
        within_row[
            words.offsets[1:][words.lengths >= offset_from_end] - offset_from_end
        ] = False
    counts = np.maximum(words.lengths - width + 1, 0)
    return RaggedArray.from_lengths(hashes[within_row[: len(hashes)]], counts)


def shingle_sets(words: RaggedArray, width: int) -> RaggedArray:
    """Return each row's sorted distinct shingles, padding short non-empty rows to one shingle."""
    pad_lengths = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
    return shingles(
        RaggedArray.from_lengths(padded, words.lengths + pad_lengths), width
    ).distinct()
