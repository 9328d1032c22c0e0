import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from showtally.llm import rare_tokens, repeated_passages
from showtally.llm.batches import RaggedArray
from showtally.llm.compact_windows import compact_windows
from showtally.llm.queries import deduplicated_passages
from showtally.llm.repeated_passages import PassageRule, remove_repeated_passages
from showtally.llm.tables import load
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_prose,
    with_conflicting_columns,
    words_of,
)
from tests.support import make_df, get_join_row_counts, get_shuffle_file_sizes, tuples


def find_exact_repeat_positions(rows, width: int) -> dict[int, set[int]]:
    """Find by brute force the word positions in ``width``-grams that also occur in a lower doc_id."""
    first_doc_ids, covered = {}, {}
    for doc_id, text in sorted(rows):
        words, covered[doc_id] = words_of(text), set()
        for start in range(len(words) - width + 1):
            if (
                first_doc_ids.setdefault(
                    hash(tuple(words[start : start + width])), doc_id
                )
                < doc_id
            ):
                covered[doc_id].update(range(start, start + width))
    return covered


def find_near_repeat_positions(rows) -> dict[int, set[int]]:
    """Find by brute force the positions in 50+ word spans whose windows match a lower doc_id at Jaccard >= 0.8."""
    inverted_index, covered = defaultdict(list), {}
    for doc_id, text in sorted(rows):
        words = words_of(text)
        shingles = [hash(tuple(words[i : i + 5])) for i in range(len(words) - 4)]
        windows = [frozenset(shingles[i : i + 46]) for i in range(len(words) - 49)]
        matched = set()
        for source_shingles, source_windows in {
            entry for shingle in shingles for entry in inverted_index[shingle]
        }:
            for i, window in enumerate(windows):
                if len(window & source_shingles) / len(window) < 0.8:
                    continue
                if any(
                    len(window & other) / len(window | other) >= 0.8
                    for other in source_windows
                ):
                    shared_positions = [
                        n for n in range(i, i + 46) if shingles[n] in source_shingles
                    ]
                    matched.update(range(shared_positions[0], shared_positions[-1] + 5))
        spans = (set(range(i, i + 50)) for i in matched)
        covered[doc_id] = set().union(*(span for span in spans if span <= matched))
        entry = frozenset(shingles), frozenset(windows)
        for shingle in entry[0]:
            inverted_index[shingle].append(entry)
    return covered


def removed_words(result_df, rows) -> dict[int, set[int]]:
    """Assert that texts and counts match the removed spans and return removed positions by doc_id."""
    texts, removed = dict(rows), {}
    for row in result_df.collect():
        positions = removed[row.doc_id] = {
            n for span in row.removed_spans for n in range(*span)
        }
        original_words = words_of(texts[row.doc_id])
        assert words_of(row.text) == [
            word for n, word in enumerate(original_words) if n not in positions
        ]
        assert row.removed_words == len(positions) and (
            positions or row.text == texts[row.doc_id]
        )
    return removed


@given(
    st.lists(st.lists(st.integers(1, 30), max_size=40), max_size=4), st.integers(1, 8)
)
@settings(deadline=None)
def test_windows_cover_each_subsequence_once_and_equal_sets_get_equal_signatures(
    rows, width
):
    tokens = np.array([token for row in rows for token in row], np.uint64)
    windows = compact_windows(
        RaggedArray.from_lengths(tokens, list(map(len, rows))), width, 1
    )
    covered, signatures = [], {}
    for row, first, last, signature in zip(*windows):
        for start in range(first, last + 1):
            covered.append((row, start))
            token_set = frozenset(rows[row][start : start + width])
            assert signatures.setdefault(token_set, signature) == signature
    assert covered == [
        (n, start)
        for n, row in enumerate(rows)
        for start in range(len(row) - width + 1)
    ]


@pytest.mark.parametrize("distinct", [1, 2**64])
def test_window_count_is_bounded_even_for_repetitive_text(distinct):
    tokens = np.random.default_rng(0).integers(distinct, size=100_000, dtype=np.uint64)
    assert (
        len(compact_windows(RaggedArray.from_lengths(tokens, [100_000]), 46, 1).row)
        < 4600
    )


def test_query_removes_all_exact_repeats_and_otherwise_only_near_repeats(
    spark, datasets
):
    rows = tuples(load(spark, datasets["sf0.01"], "documents"), "doc_id", "text")
    removed = removed_words(deduplicated_passages(spark, datasets["sf0.01"]), rows)
    exact_repeats = find_exact_repeat_positions(rows, 50)
    shingle_repeats = find_exact_repeat_positions(rows, 5)
    assert removed.keys() == exact_repeats.keys() and any(exact_repeats.values())
    for doc_id, positions in removed.items():
        assert (
            exact_repeats[doc_id] <= positions
            and len(positions - shingle_repeats[doc_id]) <= len(positions) / 20
        )


def test_full_similarity_matches_exact_deduplication_despite_earlier_fragments(spark):
    rng = random.Random(1)
    texts = []
    for _ in range(12):
        passage = generate_prose(rng, rng.randint(50, 70))
        # Earlier documents contain overlapping fragments, making them the source of every signature.
        for start in range(-8, len(passage), 8):
            texts.append(
                [
                    *generate_prose(rng, 50),
                    *passage[max(start, 0) : start + 14],
                    *generate_prose(rng, 50),
                ]
            )
        texts += [
            [*generate_prose(rng, rng.randrange(30)), *passage, *generate_prose(rng, 9)]
            for _ in range(3)
        ]
    common_passage = generate_prose(rng, 55)
    texts += [[*generate_prose(rng, 5), *common_passage] for _ in range(300)]
    rows = list(enumerate(map(" ".join, texts)))
    result_df = remove_repeated_passages(
        documents(spark, rows), PassageRule(similarity=1)
    )
    assert removed_words(result_df, rows) == find_exact_repeat_positions(rows, 50)


def test_detects_near_repeats_when_an_edit_breaks_every_exact_match(spark):
    rng = random.Random(2)
    passages = [generate_prose(rng, 70) for _ in range(300)]
    copies = [
        [*generate_prose(rng, 20), *words[:35], "changed", *words[36:]]
        for words in passages
    ]
    rows = list(enumerate(map(" ".join, passages + copies)))
    removed = removed_words(remove_repeated_passages(documents(spark, rows)), rows)
    assert not any(removed[n] for n in range(300))
    assert sum(removed[n] == set(range(20, 90)) for n in range(300, 600)) >= 0.97 * 300


def test_detects_near_repeats_despite_earlier_fragments_and_variants(spark):
    rng = random.Random(3)
    texts, copy_ids = [], []
    for trial in range(200):
        words = generate_prose(rng, 70)
        if trial % 2:
            texts.append([*words[:25], "variant", *words[26:]])
        else:
            for start in range(0, 60, 10):
                texts.append(
                    [
                        *generate_prose(rng, 25),
                        *words[start : start + 20],
                        *generate_prose(rng, 25),
                    ]
                )
        texts += [
            words,
            [*generate_prose(rng, 20), *words[:35], "changed", *words[36:]],
        ]
        copy_ids.append(len(texts) - 1)
    rows = list(enumerate(map(" ".join, texts)))
    removed = removed_words(remove_repeated_passages(documents(spark, rows)), rows)
    expected = find_near_repeat_positions(rows)
    assert all(removed[n] <= expected[n] for n in expected) and all(
        expected[n] for n in copy_ids
    )
    assert sum(removed[n] == expected[n] for n in copy_ids) >= 0.97 * len(copy_ids)


def test_large_group_of_variants_matches_brute_force(spark):
    rng = random.Random(5)
    words = generate_prose(rng, 70)
    rows = [
        (n, " ".join(apply_random_edits(rng, words, 3 if n < 40 else 1)))
        for n in range(100)
    ]
    removed = removed_words(remove_repeated_passages(documents(spark, rows)), rows)
    expected = find_near_repeat_positions(rows)
    assert all(removed[n] <= expected[n] for n in expected)
    assert sum(removed[n] == expected[n] for n in expected) >= 0.97 * len(rows)


def test_detects_near_repeat_when_source_contains_earlier_partial_match(spark):
    rng = random.Random(4)
    passages = [generate_prose(rng, 70) for _ in range(100)]
    sources = [[*words[20:50], *generate_prose(rng, 60), *words] for words in passages]
    copies = [[*words[:35], "changed", *words[36:]] for words in passages]
    rows = list(enumerate(map(" ".join, sources + copies)))
    removed = removed_words(remove_repeated_passages(documents(spark, rows)), rows)
    assert not any(removed[n] for n in range(100))
    assert sum(removed[n] == set(range(70)) for n in range(100, 200)) >= 0.97 * 100


def test_removes_near_repeats_and_leaves_edge_case_rows_unchanged(spark):
    def make_numbered_text(prefix: str, count: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(count))

    passage = make_numbered_text("é", 200)
    short = make_numbered_text("s", 49)
    long = make_numbered_text("l", 150_000)
    edited = (
        passage.replace("é45 ", "x ").replace("é94 ", "").replace("é140 ", "é140 y ")
    )
    rows = [
        (1, f"{passage} {short}"),
        (2, f"before\n{edited}\n\nafter "),
        (3, f"own {short} words"),
        (4, f"start  {passage}\n"),
        (5, long),
        (6, long),
        (7, f"{make_numbered_text('t', 60)} {make_numbered_text('t', 60)}"),
        (8, None),
        (9, ""),
        (None, passage),
    ]
    other_version = (4, make_numbered_text("v", 300))
    docs_df = documents(spark, [*rows, rows[3], other_version])
    docs_df = with_conflicting_columns(
        docs_df, "spans", "cut", "version", "removed_words"
    )
    result_df = remove_repeated_passages(docs_df)
    assert result_df.columns == [*docs_df.columns, "removed_spans"]
    expected = dict(rows) | {2: "before\nafter ", 4: "start", 6: ""}
    expected = documents(spark, [*expected.items(), (4, "start"), other_version])
    assert tuples(result_df, "doc_id", "text") == tuples(expected)


def test_frequent_passage_boundary_does_not_cause_quadratic_candidate_pairs(
    spark, monkeypatch
):
    rng = random.Random(7)
    common_passage = generate_prose(rng, 70)
    texts = []
    for n in range(60):
        # The word before the passage also precedes a partial copy of it in an earlier document.
        texts += [
            [f"lead{n}", *common_passage[:40], *(f"own{n}x{i}" for i in range(20))]
        ]
        texts += [[f"lead{n}", *common_passage]]
    rows = list(enumerate(map(" ".join, texts)))
    pair_counts = []
    original_verify = repeated_passages._verify

    def spy_verify(docs_df, ranges_df, rule):
        pair_counts.append(ranges_df.select("doc_id", "source").distinct().count())
        return original_verify(docs_df, ranges_df, rule)

    monkeypatch.setattr(repeated_passages, "_verify", spy_verify)
    removed = removed_words(remove_repeated_passages(documents(spark, rows)), rows)
    assert removed == {n: set(range(1, 71) if n % 2 and n > 1 else ()) for n, _ in rows}
    assert sum(pair_counts) < 5 * len(rows)


def test_hot_token_does_not_cause_join_explosion(spark, monkeypatch):
    # A synthetic two-word pattern that makes up nearly all of every document.
    repeated_words = ["tick", "tock"] * 500
    texts = [[*(f"own{n}x{i}" for i in range(10)), *repeated_words] for n in range(40)]
    rows = list(enumerate(map(" ".join, texts)))
    docs_df = documents(spark, rows)
    captured_dfs = []
    checkpoint = type(docs_df).checkpoint
    monkeypatch.setattr(
        type(docs_df),
        "checkpoint",
        lambda df: captured_dfs.append(df) or checkpoint(df),
    )
    assert removed_words(
        remove_repeated_passages(docs_df), rows
    ) == find_exact_repeat_positions(rows, 50)
    assert (
        0
        < max(n for df in captured_dfs for n in get_join_row_counts(df))
        < len(repeated_words) * len(rows) / 4
    )


def test_buckets_are_independent_of_hot_key_selection(spark, monkeypatch):
    # Exact copies, variants with one unique token, and a region with no shared tokens.
    base_tokens = list(range(-10, 10))
    token_lists = [
        base_tokens,
        *([*base_tokens[:i], 100 + i, *base_tokens[i + 1 :]] for i in (3, 9, 15)),
        base_tokens,
    ]
    rows = [
        (n, n, 0, 0, tokens) for n, tokens in enumerate([*token_lists, [200, 201] * 10])
    ]
    schema = (
        "region bigint, doc_id bigint, version bigint, first int, tokens array<bigint>"
    )
    regions_df = make_df(spark, schema, rows)
    schema = (
        "doc_id bigint, version bigint, settled array<struct<first: int, last: int>>"
    )
    covered_df = spark.createDataFrame([], schema)

    def collect_buckets(hot_keys: list[int]) -> list:
        monkeypatch.setattr(rare_tokens, "likely_hot_keys", lambda df, key: hot_keys)
        return list(
            map(
                tuples,
                rare_tokens.rare_token_buckets(
                    regions_df, covered_df, regions_df, 10, 0.8
                ),
            )
        )

    expected = collect_buckets([])
    assert all(expected)
    assert (
        collect_buckets(base_tokens[::-2])
        == collect_buckets([*base_tokens, 103, 200, 201])
        == expected
    )


def test_shuffle_files_are_cleaned_up_between_steps(spark, monkeypatch):
    rng = random.Random(6)
    passages = [generate_prose(rng, 400) for _ in range(100)]
    rows = list(
        enumerate(" ".join(apply_random_edits(rng, words, 6)) for words in passages * 3)
    )
    docs_df = documents(spark, rows)
    existing_files = get_shuffle_file_sizes(spark)
    # Keep references to the DataFrames so garbage collection cannot delete their shuffle files by chance.
    captured_dfs = []
    checkpoint = type(docs_df).checkpoint
    monkeypatch.setattr(
        type(docs_df),
        "checkpoint",
        lambda df: captured_dfs.append(df) or checkpoint(df),
    )
    assert any(removed_words(remove_repeated_passages(docs_df), rows).values())
    remaining_bytes = sum(
        size
        for path, size in get_shuffle_file_sizes(spark).items()
        if path not in existing_files
    )
    assert remaining_bytes < sum(len(text) for _, text in rows) / 2


def test_verify_reads_passages_and_sources_in_a_single_scan(spark):
    rng = random.Random(8)
    first_passage = generate_prose(rng, 60)
    second_passage = generate_prose(rng, 60)
    # The second document repeats the first and is the source of a group large enough to be split across tasks.
    rows = list(
        enumerate(
            map(
                " ".join,
                [
                    first_passage,
                    first_passage + second_passage,
                    *[second_passage] * 300,
                ],
            )
        )
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = documents(spark, rows)
    pairs = [(1, 0, 0, 10), *((n, 1, 0, 10) for n in range(2, len(rows)))]
    ranges_df = make_df(
        spark, "doc_id bigint, source bigint, first int, last int", pairs
    )
    result_df = repeated_passages._verify(
        docs_df.mapInArrow(count_rows, docs_df.schema), ranges_df, PassageRule()
    )
    assert tuples(result_df, "doc_id", "spans") == [
        (n, [(0, 60)]) for n in range(1, len(rows))
    ]
    assert rows_read.value == len(rows)


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
