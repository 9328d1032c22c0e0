"""Split a batch of texts into size-bounded slices within a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from showtally.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Text processing allocates about 20x the input size in arrays; at this size they fit a CPU cache.
SLICE_BYTES = 2**20


def slice_bounds(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield (start, end) row ranges of about ``target_bytes`` each; long texts are never split."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    slice_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // target_bytes
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    )
