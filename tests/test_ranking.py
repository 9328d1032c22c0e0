import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from showtally.operators import ranking
from showtally.operators.aggregates import latest_per_key
from showtally.operators.joins import join_lookup
from showtally.operators.ordered import with_preceding_max
from showtally.operators.skew import find_hot_keys
from tests.support import make_df, get_executed_plan, tuples

SCORES = [(1, 50), (2, 50), (3, 30), (4, 30), (5, 10)]

nullable_small_ints = st.none() | st.integers(0, 3)
tables = st.lists(
    st.tuples(nullable_small_ints, nullable_small_ints, nullable_small_ints),
    min_size=30,
    max_size=60,
)
fast_hypothesis_settings = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)


@pytest.fixture
def scores(spark):
    return make_df(spark, "id int, score int", SCORES)


@pytest.mark.parametrize("n", [3, 5000])
def test_top_n_exact_breaks_ties_at_limit(scores, n):
    top_df = ranking.top_n_exact(scores, "score", ["id"], n)
    expected = [(1, 1, 1), (2, 1, 2), (3, 2, 3), (4, 2, 4), (5, 3, 5)]
    assert tuples(top_df, "id", "rank", "row_num") == expected[:n]


def test_top_n_with_ties_keeps_all_tied_rows(scores):
    assert (
        tuples(ranking.top_n_with_ties(scores, "score", ["id"], 2), "id", "score")
        == SCORES[:4]
    )


@fast_hypothesis_settings
@given(rows=tables, by=st.sampled_from([[], ["team"]]))
def test_distributed_ranks_match_single_window(spark, cramped, rows, by):
    df = make_df(spark, "team int, score int, id int", rows)
    window = Window.partitionBy(*by)
    expected_df = df.select(
        "*",
        F.dense_rank().over(window.orderBy(F.desc("score"))),
        F.row_number().over(window.orderBy(F.desc("score"), "id")),
    )
    assert tuples(ranking.rank_all(df, "score", ["id"], by)) == tuples(expected_df)


@fast_hypothesis_settings
@given(rows=tables)
def test_distributed_running_max_matches_single_window(spark, cramped, rows):
    df = make_df(
        spark,
        "at int, key int, value int",
        [(n, *row[:2]) for n, row in enumerate(rows)],
    )
    window = (
        Window.partitionBy("key")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    actual_df = with_preceding_max(df.union(df), "key", ["at"], F.col("value"), "best")
    assert tuples(actual_df) == tuples(df.select("*", F.max("value").over(window)))


def test_hot_keys_are_capped_and_sorted_by_descending_frequency(spark, cramped):
    df = make_df(
        spark,
        "key int",
        [(key,) for key in range(30) for _ in range(key)] + [(None,)] * 99,
    )
    assert find_hot_keys(df, "key") == [None, *range(29, 22, -1)]
    assert find_hot_keys(df.where("key < 5"), "key") == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_matches_plain_join(spark, any_limits, how):
    facts_df = make_df(
        spark, "key int, n int", [(key, 0) for key in [1, 9, None] * 9 + [2, 8]]
    )
    lookup_df = make_df(
        spark, "key int, label string", [(key, "x") for key in (1, 2, 3, 4, None)]
    )
    assert tuples(join_lookup(facts_df, lookup_df, "key", how)) == tuples(
        facts_df.join(lookup_df, "key", how)
    )


def test_large_lookup_is_not_broadcast(spark, cramped):
    assert "Broadcast" not in get_executed_plan(
        join_lookup(spark.range(50), spark.range(20), "id")
    )


def test_latest_per_key_applies_window_group_limit_before_shuffle(scores):
    latest_df = latest_per_key(scores.repartition(2), ["score"], ["id"])
    assert "Partial" in get_executed_plan(
        latest_df
    ) and "WindowGroupLimit" in get_executed_plan(latest_df)
    assert tuples(latest_df) == [(2, 50), (4, 30), (5, 10)]
