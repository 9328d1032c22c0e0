"""Check that the corpus queries match DuckDB on the columns that can be expressed in SQL."""

import pytest

from showtally.llm import duckdb_sql, queries
from tests.support import run_sql, tuples


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.quality_verdicts, duckdb_sql.QUALITY_BASE_COUNTS),
        (queries.url_verdicts, duckdb_sql.URL_RULE_MATCHES),
        (queries.nearest_vectors, duckdb_sql.NEAREST_VECTORS),
    ],
    ids=["quality", "urls", "vectors"],
)
def test_query_matches_duckdb_sql(spark, datasets, query, sql):
    expected_df = spark.createDataFrame(run_sql(sql, datasets["sf0.01"]))
    result_df = query(spark, datasets["sf0.01"])
    assert result_df.dtypes[: len(expected_df.columns)] == expected_df.dtypes
    assert tuples(result_df, *expected_df.columns) == tuples(expected_df)
