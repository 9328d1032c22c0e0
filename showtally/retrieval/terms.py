"""Token counts for a batch of texts, inside a task.

Tokens are the same as those of ``functions.text.tokens``. Working on a whole Arrow batch lets each
distinct token be hashed or looked up once, instead of once per occurrence.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from showtally.operators.neighbours import ScoreBatches, iter_row_slices
from showtally.operators.slices import slice_bounds
from showtally.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Maps ASCII letters and digits to lower case, and every other byte to a space.
_TOKEN_BYTES = bytes(
    byte if bytes([byte]).isalnum() else ord(" ") for byte in range(256)
).lower()

TextArray = pa.Array | pa.ChunkedArray


class TokenOccurrences(NamedTuple):
    """Tokens as two parallel arrays: the number of the text, and the place in the vocabulary."""

    texts: np.ndarray
    terms: np.ndarray
    vocabulary: pa.Array


def tokenize(texts: TextArray) -> TokenOccurrences:
    """Every token of every text, repeats included."""
    raw = texts.cast(pa.large_binary()).to_pylist()
    cleaned = [(text or b"").translate(_TOKEN_BYTES).strip() or None for text in raw]
    token_lists = pc.ascii_split_whitespace(pa.array(cleaned, pa.large_string()))
    encoded = token_lists.flatten().dictionary_encode()
    owners = token_lists.value_parent_indices()
    return TokenOccurrences(
        owners.to_numpy(), encoded.indices.to_numpy(), encoded.dictionary
    )


def build_postings(texts: TextArray) -> tuple[TokenOccurrences, np.ndarray]:
    """Each text's distinct tokens, sorted by term, and their counts scaled to length one."""
    found = tokenize(texts)
    pairs = found.terms.astype(np.int64) * len(texts) + found.texts
    distinct, counts = np.unique(pairs, return_counts=True)
    terms, owners = np.divmod(distinct, len(texts))
    lengths = np.sqrt(np.bincount(owners, counts.astype(np.float64) ** 2))
    return TokenOccurrences(owners, terms, found.vocabulary), counts / lengths[owners]


def compute_hashed_counts(texts: TextArray, buckets: int) -> np.ndarray:
    """Per text, its tokens counted by the first 32 bits of their MD5 digest, modulo ``buckets``.

    Texts are tokenized a slice at a time, so the room for tokens does not grow with the batch.
    """
    texts, counts = texts.cast(pa.large_binary()), np.zeros(
        (len(texts), buckets), np.int64
    )
    for start, end in slice_bounds(texts):
        counts[start:end] = _compute_slice_hashed_counts(texts[start:end], buckets)
    return counts


def _compute_slice_hashed_counts(texts: TextArray, buckets: int) -> np.ndarray:
    found = tokenize(texts)
    digests = b"".join(
        hashlib.md5(term, usedforsecurity=False).digest()[:4]
        for term in found.vocabulary.cast(pa.large_binary()).to_pylist()
    )
    bucket_of = np.frombuffer(digests, ">u4") % buckets
    cells = found.texts * buckets + bucket_of[found.terms]
    return np.bincount(cells, minlength=len(texts) * buckets).reshape(
        len(texts), buckets
    )


def text_cosines(queries: TextArray, documents: TextArray) -> ScoreBatches:
    """The cosine similarity of the token counts, through an inverted index of the documents."""
    stored, stored_weights = build_postings(documents)
    asked, asked_weights = build_postings(queries)
    # A token that no document has points to the empty postings behind the last real ones.
    unknown = len(stored.vocabulary)
    starts = np.searchsorted(stored.terms, np.arange(unknown + 2))
    places = (
        pc.index_in(asked.vocabulary, stored.vocabulary).fill_null(unknown).to_numpy()
    )
    terms = places[asked.terms]

    for slab in iter_row_slices(len(queries), len(documents)):
        scores = np.zeros((slab.stop - slab.start, len(documents)))
        inside = (asked.texts >= slab.start) & (asked.texts < slab.stop)
        for query, term, weight in zip(
            asked.texts[inside], terms[inside], asked_weights[inside]
        ):
            having = slice(starts[term], starts[term + 1])
            scores[query - slab.start, stored.texts[having]] += (
                weight * stored_weights[having]
            )
        yield slab, scores
