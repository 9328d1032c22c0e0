"""Batch text encoding with a cache, so that each distinct word is tokenized only once."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa

from showtally.llm.batches import RaggedArray

# Use larger slices than usual, because a larger fraction of each slice's words are then duplicates.
ENCODING_SLICE_BYTES = 4 * 2**20

_CACHE_BYTES = 24 * 2**20
_ENCODE_BATCH_SIZE = 1024


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder of {name}, or set TOKENIZER_DIR")
    return str(Path(folder) / name)


def set_tokenizer_threads(num_threads: int) -> None:
    """Set the tokenizers library's thread pool size; by default it uses every core on the host."""
    os.environ["RAYON_NUM_THREADS"] = str(num_threads)
    os.environ["TOKENIZERS_PARALLELISM"] = str(num_threads > 1).lower()


def follows_non_whitespace(text: RaggedArray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the positions known to follow a non-whitespace character in the same text.

    Only printable ASCII and characters from U+00C0 to U+07FF are recognized as non-whitespace.
    """
    prev_byte = text.values[positions - 1]
    lead_byte = text.values[np.maximum(positions - 2, 0)]
    is_start = np.zeros(len(text.values) + 1, bool)
    is_start[text.offsets] = True
    return (
        ((prev_byte > 0x20) & (prev_byte < 0x7F))
        | ((lead_byte >= 0xC3) & (lead_byte <= 0xDF))
    ) & ~is_start[positions]


def encode_in_batches(
    texts: pa.Array, encode_batch: Callable[[list[str]], list[list[int]]]
) -> RaggedArray:
    """Encode texts to token ids, holding only one small batch at a time as Python objects."""
    ids, lengths = [np.empty(0, np.int32)], []
    for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
        batch = texts[start : start + _ENCODE_BATCH_SIZE].view(pa.string())
        id_lists = encode_batch(batch.to_numpy(zero_copy_only=False).tolist())
        ids.append(np.fromiter(chain.from_iterable(id_lists), np.int32))
        lengths += map(len, id_lists)
    return RaggedArray.from_lengths(np.concatenate(ids), lengths)


class TokenCache:
    """Size-bounded cache of the token ids of text segments."""

    def __init__(self, encode_segments: Callable[[pa.Array], RaggedArray]) -> None:
        self._encode_segments = encode_segments
        self._segments = self._ids = pa.array([], pa.binary())

    def encode(self, text: RaggedArray, split_positions: np.ndarray) -> RaggedArray:
        """Return each text's token ids, given byte positions the tokenizer never merges across."""
        if self._segments.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._segments = self._ids = pa.array([], pa.binary())
        boundaries = np.zeros(len(text.values) + 1, bool)
        boundaries[text.offsets] = boundaries[split_positions] = True
        boundaries = np.flatnonzero(boundaries)

        # Put cached segments first so they keep their dictionary indices and new ones are appended.
        num_cached = len(self._segments)
        segments = RaggedArray(text.values, boundaries).to_binary()
        dict_array = pa.concat_arrays([self._segments, segments]).dictionary_encode()
        new_ids = self._encode_segments(dict_array.dictionary[num_cached:]).to_binary()
        self._segments, self._ids = dict_array.dictionary, pa.concat_arrays(
            [self._ids, new_ids]
        )
        ids = RaggedArray.from_bytes(
            self._ids.take(dict_array.indices[num_cached:]), np.int32
        )
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(boundaries, text.offsets)]
        )
