import pytest
from pyspark.sql import functions as F

from showtally.operators.joins import join_lookup
from showtally.operators.sizes import fits_broadcast
from showtally.operators.skew import SALT_COLUMN, join_summary, salt_frequent_keys
from showtally.settings import BROADCAST_BYTES, overridden
from tests.support import make_df, get_executed_plan, tuples


@pytest.mark.parametrize(
    "wide", ["text", "array(text)", "struct(text)", "map(key, text)"]
)
def test_lookup_over_byte_limit_is_not_broadcast(spark, wide):
    df = make_df(spark, "key int, text string", [(1, "x" * 2000), (2, None)])
    lookup_df = df.selectExpr("key", f"{wide} AS value")
    conf = {BROADCAST_BYTES.key: "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with overridden(spark, conf):
        assert fits_broadcast(lookup_df.select("key")) and not fits_broadcast(lookup_df)
        assert "Broadcast" not in get_executed_plan(
            join_lookup(df.select("key"), lookup_df, "key")
        )


def test_salting_spreads_hot_key_and_joins_each_row_exactly_once(spark):
    facts_df = make_df(
        spark, "id int, key int", [(n, n if n % 3 else 0) for n in range(3000)]
    )
    counts_df = facts_df.groupBy("key").agg(
        F.count("*").alias("rows"), F.max("id").alias("last")
    )
    salted_df, _ = salt_frequent_keys(facts_df, counts_df, counts_df, "key", "id")
    assert max(tuples(salted_df.groupBy("key", SALT_COLUMN).count(), "count")) < (200,)
    joined_df = join_summary(facts_df, counts_df, "key", "id")
    assert tuples(joined_df, "id", "last") == [
        (n, n if n % 3 else 2997) for n in range(3000)
    ]
