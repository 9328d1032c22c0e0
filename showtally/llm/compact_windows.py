"""Compact windows (Peng, Wang and Deng, 2023): one row for all subsequences sharing a min-hash.

In the Cartesian tree of a sequence of hashes, each node is the minimum of the range spanned by its
subtree. Every subsequence of that range that contains the node therefore has the node's hash as its
min-hash. Only nodes that span at least ``width`` tokens are needed, about two per ``width`` tokens.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from showtally.llm.batches import RaggedArray
from showtally.llm.words import mix64

_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)


class Windows(NamedTuple):
    """Subsequences of ``row`` starting in [``first``, ``last``] share the min-hash ``signature``."""

    row: np.ndarray
    first: np.ndarray
    last: np.ndarray
    signature: np.ndarray


def compact_windows(tokens: RaggedArray, width: int, num_hashes: int) -> Windows:
    """Compute the windows of each row of hashed tokens for ``num_hashes`` hash functions.

    Windows are ordered by row. For each hash function, every subsequence of ``width`` tokens
    belongs to exactly one window.
    """
    # Break ties between equal tokens with an invertible hash of the position. This keeps the tree
    # shallow for repetitive text and lets the position be recovered from the minimum key.
    position_hashes = np.arange(len(tokens.values), dtype=np.uint32) * np.uint32(
        _HASH_MULTIPLIER
    )
    windows = []
    for multiplier in mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)) | np.uint64(
        1
    ):
        keys = np.zeros(len(position_hashes) + 1, "<u8")
        np.multiply(tokens.values, multiplier, out=keys[:-1])
        keys.view("<u4")[:-2:2] = position_hashes
        starts, argmins, ends = _find_wide_subtrees(keys, tokens.offsets, width)
        first = np.maximum(starts, argmins - width + 1)
        last = np.minimum(argmins, ends - width)
        windows.append(
            [first, last, mix64(tokens.values[argmins] * multiplier).view(np.int64)]
        )
    first, last, signatures = np.concatenate(windows, axis=1)
    order = np.argsort(first)
    rows = np.searchsorted(tokens.offsets, first[order], side="right") - 1
    row_offsets = tokens.offsets[rows]
    return Windows(
        rows, first[order] - row_offsets, last[order] - row_offsets, signatures[order]
    )


def _find_wide_subtrees(
    keys: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return the start, argmin and end of each subtree that spans at least ``width`` tokens.

    The Cartesian trees of all rows are built together, one level at a time.
    """
    spans = np.column_stack([offsets[:-1], offsets[1:]])
    nodes = [np.empty((3, 0), np.int64)]
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= width]):
        starts, ends = spans.T
        minima = np.minimum.reduceat(keys[: ends[-1] + 1], spans.ravel())[::2]
        argmins = (
            minima.astype(np.uint32) * np.uint32(_HASH_MULTIPLIER_INVERSE)
        ).astype(np.int64)
        nodes.append([starts, argmins, ends])
        spans = np.column_stack([starts, argmins, argmins + 1, ends]).reshape(-1, 2)
    return np.concatenate(nodes, axis=1)
