import random
from itertools import combinations

import numpy as np
import pytest

from showtally.llm import hyperminhash
from showtally.llm.batches import RaggedArray
from showtally.llm.components import connected_components
from showtally.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from showtally.llm.queries import near_duplicates
from showtally.llm.tables import load
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_prose,
    text,
    with_conflicting_columns,
    words_of,
)
from tests.support import make_df, tuples


def shingle_set(text: str | None) -> set:
    words = [word.encode().lower() for word in words_of(text)]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(rows, threshold_pct: int) -> list[tuple]:
    shingles = {doc_id: shingle_set(text) for doc_id, text in rows}

    def meets_jaccard_threshold(left: set, right: set) -> bool:
        if not left or 100 * min(len(left), len(right)) < threshold_pct * max(
            len(left), len(right)
        ):
            return False
        overlap = len(left & right)
        return 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)

    edges = (
        pair
        for pair in combinations(shingles, 2)
        if meets_jaccard_threshold(*map(shingles.get, pair))
    )
    roots = reference_connected_components(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingles
    )


def collect_components(df) -> list[tuple]:
    return tuples(df, "doc_id", "n_shingles", "component_id", "kept")


def test_query_matches_brute_force(spark, datasets):
    rows = tuples(load(spark, datasets["sf0.01"], "documents"), "doc_id", "text")
    assert collect_components(
        near_duplicates(spark, datasets["sf0.01"])
    ) == brute_force_near_duplicates(rows, 85)


def test_splitting_large_group_into_blocks_preserves_edges_near_threshold(spark):
    rng = random.Random(1)
    original = generate_prose(rng, 200)
    edit_chain = [generate_prose(rng, 150)]
    texts = [
        apply_random_edits(rng, original, rng.choice([1, 2, 4, 5])) for _ in range(150)
    ]
    texts += [apply_random_edits(rng, words, 1) for words in texts[:40]]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [*map(" ".join, texts + edit_chain), *[text(rng, 30)] * 200]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))

    result_df = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(0.85), block_size=24
    )
    expected = brute_force_near_duplicates(rows, 85)
    assert collect_components(result_df) == expected
    assert 20 < sum(is_kept for *_, is_kept in expected) < 150


def test_handles_edge_case_rows_and_pair_exactly_at_threshold(spark):
    rng = random.Random(2)
    long_words = generate_prose(rng, 120_000)
    words = [f"w{n}" for n in range(24)]
    texts = [None, "", " \n", "One two", "one\tTWO ", "one two three", "É", "é"]
    texts += [
        " ".join(doc_words)
        for doc_words in (words, words[:21], words[4:], long_words, long_words[5:])
    ]
    rows = list(enumerate(texts))
    docs_df = documents(spark, [*rows, rows[3], (None, "one two")])
    result_df = find_near_duplicate_groups(
        with_conflicting_columns(docs_df, "kept", "component", "digest"),
        SimilarityConfig(0.85),
    )
    assert collect_components(result_df) == brute_force_near_duplicates(rows, 85)
    assert [doc_id for (doc_id,) in tuples(result_df.where("NOT kept"), "doc_id")] == [
        4,
        9,
        12,
    ]


def test_drop_near_duplicates_preserves_columns_and_deduplicates_repeated_rows(spark):
    rows = [(2, "a b"), (1, "A B"), (1, "A B"), (3, None), (4, None), (None, "a b")]
    docs_df = with_conflicting_columns(documents(spark, rows), "kept")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert tuples(deduplicated_df, "doc_id", "text") == [
        (None, "a b"),
        (1, "A B"),
        (3, None),
        (4, None),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_connected_components_of_path_and_star_graphs_across_many_tasks(spark, cramped):
    path_nodes = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((5000, n) for n in range(1000, 1300)),
        (7000, 7000),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(make_df(spark, "a bigint, b bigint", edges))
    assert tuples(result_df) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def make_sketch_pairs(
    set_size: int, overlap: int, num_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.random.default_rng(0).integers(
        2**64, size=(2 * num_pairs, set_size), dtype=np.uint64
    )
    hashes[1::2, :overlap] = hashes[::2, :overlap]
    sets = RaggedArray.from_lengths(
        np.sort(hashes).ravel(), np.full(2 * num_pairs, set_size)
    )
    return hyperminhash.compute_registers(
        sets
    ), hyperminhash.leading_zero_probabilities(sets.lengths)


@pytest.mark.parametrize(("size", "shared"), [(9, 8), (90, 80), (2700, 2400)])
def test_sets_at_threshold_share_lsh_band_and_have_unbiased_jaccard_estimate(
    size, shared
):
    registers, probabilities = make_sketch_pairs(size, shared, 300)
    keys = hyperminhash.band_keys(registers, hyperminhash.choose_band_width(0.8))
    assert (keys[::2] == keys[1::2]).any(axis=1).all() and not (
        keys[2::2] == keys[:-2:2]
    ).any()
    estimates = [
        hyperminhash.estimate_jaccard(registers, probabilities, n, [n + 1])[0]
        for n in range(0, 600, 2)
    ]
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)


def test_jaccard_estimate_corrects_for_random_collisions_between_disjoint_sets():
    registers, probabilities = make_sketch_pairs(3000, 0, 100)
    candidates = np.arange(100, 200)
    collision_rate = np.mean(registers[:100, None] == registers[candidates])
    estimates = [
        hyperminhash.estimate_jaccard(registers, probabilities, n, candidates)[0]
        for n in range(100)
    ]
    assert abs(np.mean(estimates)) < collision_rate / 5
