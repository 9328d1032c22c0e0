"""Moving columns between Arrow and NumPy inside tasks, a bounded amount at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from showtally.operators.slices import SLICE_BYTES, slice_bounds


class RaggedArray(NamedTuple):
    """Rows of different lengths, stored end to end; row i ends where row i + 1 starts."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_bytes(
        cls, column: pa.Array | pa.ChunkedArray, dtype=np.uint8
    ) -> RaggedArray:
        """A string or binary column, read as numbers. A null is an empty row."""
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """The same rows with only the values that ``mask`` marks."""
        places = np.flatnonzero(mask)
        return RaggedArray(self.values[places], np.searchsorted(places, self.offsets))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """How many values of each row ``mask`` marks."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def take(self, indices: np.ndarray) -> RaggedArray:
        return gather_slices(
            self.values, self.offsets[indices], self.offsets[indices + 1]
        )

    def sorted(self) -> RaggedArray:
        """Each row in ascending order."""
        ordered = RaggedArray(self.values.copy(), self.offsets)
        for row in ordered.rows():
            row.sort()
        return ordered

    def changes(self) -> np.ndarray:
        """Marks the values that start a row or differ from the one before."""
        changed = np.ones(len(self.values) + 1, bool)
        changed[1:-1] = self.values[1:] != self.values[:-1]
        changed[self.offsets] = True
        return changed[:-1]

    def distinct(self) -> RaggedArray:
        """Each row as a sorted set."""
        ordered = self.sorted()
        return ordered.where(ordered.changes())

    def to_binary(self) -> pa.Array:
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def gather_slices(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> RaggedArray:
    """``values[start:end]`` for every start and end."""
    lengths = ends - starts
    shifts = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return RaggedArray.from_lengths(values[shifts + np.arange(len(shifts))], lengths)


def find_sorted_indices(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The index of each value in a sorted array, or -1."""
    if not len(ordered):
        return np.full(len(values), -1)
    places = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return np.where(ordered[places] == values, places, -1)


def matrix_to_ragged(matrix: np.ndarray) -> RaggedArray:
    return RaggedArray(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that are not empty and hold about ``size`` bytes of ``column``."""
    for batch in batches:
        for start, end in slice_bounds(batch[column], size):
            yield batch[start:end]
    # An idle worker would otherwise keep the most that any of its tasks needed.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
