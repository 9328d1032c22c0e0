import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from showtally.llm.batches import split_batches
from showtally.llm.words import shingle_sets, split_words
from tests.llm.corpus import words_of

TEXT_FRAGMENTS = [
    "a",
    "b",
    "A",
    "é",
    "\0",
    "\xa0",
    "\x1c",
    " ",
    "\t",
    "\n",
    "\x0b",
    "longword" * 3,
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    actual = split_words(pa.array(["left out", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    spans = zip(actual.starts, actual.ends)
    assert [
        actual.text.values[start:end].tobytes().decode() for start, end in spans
    ] == expected
    assert actual.hashes.lengths.tolist() == [len(words_of(text)) for text in texts]
    word_hash_pairs = set(zip(expected, actual.hashes.values))
    assert (
        len(word_hash_pairs)
        == len(set(expected))
        == len(np.unique(actual.hashes.values))
    )


@given(TEXTS_STRATEGY, st.integers(1, 6))
@settings(deadline=None)
def test_shingle_set_size_matches_distinct_ngram_count(texts, width):
    shingles = shingle_sets(split_words(pa.array(texts, pa.string())).hashes, width)
    for words, size in zip(map(words_of, texts), shingles.lengths, strict=True):
        starts = range(max(len(words) - width + 1, bool(words)))
        assert size == len({tuple(words[start : start + width]) for start in starts})


def test_split_batches_preserves_rows_and_approximates_target_size():
    batch = pa.record_batch({"text": ["abcd", None, "abcd", "x" * 30, "", "abcd"]})
    chunks = [
        chunk["text"].to_pylist() for chunk in split_batches([batch, batch[:0]], size=8)
    ]
    assert chunks == [["abcd", None, "abcd"], ["x" * 30], ["", "abcd"]]
