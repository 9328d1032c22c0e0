import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from showtally.operators.cooccurrence import top_cooccurring_items
from showtally.operators.graphs import page_rank, shortest_paths, topological_levels
from tests.support import make_df, tuples

_RANDOM = random.Random(1)
GRAPHS = {
    "long chain": [(n, n + 1) for n in range(150)],
    "chain behind a loop": [
        (2, 0),
        *((n, n + 1) for n in range(20)),
        (30, 31),
        (31, 5),
    ],
    "hub": [
        *((n, 40) for n in range(40)),
        *((40, n) for n in range(41, 80)),
        (79, 80),
        (80, 81),
    ],
    "tangle": sorted({tuple(_RANDOM.sample(range(40), 2)) for _ in range(55)}),
}


def make_graph_dfs(spark, edges):
    num_nodes = max(map(max, edges)) + 2
    adjacency = np.zeros((num_nodes, num_nodes))
    adjacency[tuple(zip(*edges))] = 1
    weighted_edges = [(*edge, 1) for edge in edges]
    edges_df = make_df(
        spark, "source bigint, target bigint, weight int", weighted_edges
    )
    return spark.range(num_nodes).toDF("node"), edges_df, adjacency


@pytest.mark.parametrize("name", GRAPHS)
def test_shortest_paths_and_topological_levels_match_matrix_powers(spark, name):
    nodes_df, edges_df, adjacency = make_graph_dfs(spark, GRAPHS[name])
    distances = {}
    depths = np.zeros(len(adjacency), int)
    walks = adjacency
    for length in range(1, len(adjacency) + 1):
        for pair in np.argwhere(walks).tolist():
            distances.setdefault(tuple(pair), length)
        depths[walks.any(axis=0)] = length
        walks = np.minimum(walks @ adjacency, 1)

    expected_paths = sorted(
        (a, b, length) for (a, b), length in distances.items() if a != b
    )
    assert tuples(shortest_paths(edges_df)) == expected_paths
    expected_levels = [
        None if length == len(adjacency) else length for length in depths.tolist()
    ]
    assert tuples(topological_levels(nodes_df, edges_df)) == list(
        enumerate(expected_levels)
    )


@pytest.mark.parametrize("edges", [GRAPHS["hub"], [(0, 1), (1, 0), (2, 0)]])
def test_page_rank_matches_linear_system_solution(spark, edges):
    nodes_df, edges_df, adjacency = make_graph_dfs(spark, edges)
    adjacency[~adjacency.any(axis=1)] = 1
    transition_matrix = (adjacency / adjacency.sum(axis=1, keepdims=True)).T
    n = len(adjacency)
    expected = np.linalg.solve(
        np.eye(n) - 0.85 * transition_matrix, np.full(n, 0.15 / n)
    )
    scores = [score for _, score in tuples(page_rank(nodes_df, edges_df))]
    assert scores == pytest.approx(expected, rel=1e-6)


@pytest.mark.parametrize("large_basket", [0, 6, 1000])
def test_top_cooccurring_items_match_brute_force_pair_counts(
    spark, any_limits, large_basket
):
    rng = random.Random(2)
    rows = [(f"b{rng.randrange(120)}", rng.randrange(-5, 60)) for _ in range(700)]
    rows += [("busy", item) for item in range(60)] + [
        ("alone", 99),
        (None, 1),
        ("b1", None),
    ]
    baskets = defaultdict(set)
    for basket, item in rows[:-2]:
        baskets[basket].add(item)
    pair_counts = Counter(
        pair for items in baskets.values() for pair in permutations(items, 2)
    )
    expected, row_nums = [], Counter()
    for item, partner in sorted(
        pair_counts, key=lambda pair: (pair[0], -pair_counts[pair], pair[1])
    ):
        row_nums[item] += 1
        if row_nums[item] <= 4:
            expected.append((item, row_nums[item], partner, pair_counts[item, partner]))

    df = make_df(spark, "who string, what bigint", rows)
    actual_df = top_cooccurring_items(df, "who", "what", 4, large_basket)
    assert tuples(actual_df, "item", "row_num", "partner", "shared") == expected
