"""Check that every registered query with a deterministic result matches its DuckDB reference SQL."""

import re
from pathlib import Path

import pyarrow.compute as pc
import pytest

from showtally.assistant.duckdb_sql import JOB_FAULTS
from showtally.maintenance.duckdb_sql import TITLES_PER_MONTH
from showtally.quality.checks import QualityError
from showtally.registry import discover_queries
from showtally.retrieval.duckdb_sql import UPSERTED_ENTRIES
from tests.support import assert_matches_sql, get_reference_sql

SQL_BY_QUERY = {
    name: sql
    for name, query in discover_queries().items()
    if (sql := get_reference_sql(query))
}
QUALITY_GATED_QUERIES = {
    "top_subscribers_daily",
    "most_watched_weekly",
    "top_premium_content_monthly",
}

parametrize_datasets = pytest.mark.parametrize("dataset", ["sf0.01", "odd", "empty"])


def test_every_query_has_reference_sql_or_dedicated_test():
    test_sources = "".join(
        path.read_text() for path in Path(__file__).parent.glob("test_*.py")
    )
    query_decorators = " ".join(
        re.findall(r'parametrize\(\s*\(?"query".*?\ndef ', test_sources, re.DOTALL)
    )
    queries_without_sql = discover_queries().keys() - SQL_BY_QUERY.keys()
    assert not [
        name for name in queries_without_sql if f'"{name}"' not in query_decorators
    ]


@parametrize_datasets
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(query, dataset, datasets, outcome):
    if query in QUALITY_GATED_QUERIES and dataset == "empty":
        assert isinstance(outcome.exception(), QualityError)
    else:
        assert_matches_sql(outcome.result(), SQL_BY_QUERY[query], datasets[dataset])


@parametrize_datasets
@pytest.mark.parametrize("query", ["cluster_sessions_by_content"])
def test_clustering_preserves_rows_and_splits_titles_across_files(
    dataset, datasets, outcome, ask
):
    actual = outcome.result().drop_columns("file_count")
    assert_matches_sql(actual, TITLES_PER_MONTH, datasets[dataset])
    assert not ask("FROM result WHERE distinct_titles >= 100 AND file_count < 2")


@parametrize_datasets
@pytest.mark.parametrize("query", ["index_knowledge_base"])
def test_index_contains_upserted_entries_with_one_embedding_per_document(
    dataset, datasets, outcome, ask
):
    entries = outcome.result().drop_columns("embedding")
    assert_matches_sql(entries, UPSERTED_ENTRIES, datasets[dataset])
    assert not ask(
        "FROM result WHERE len(list_filter(embedding, lambda x: isfinite(x))) <> 64"
    )
    assert not ask(
        "SELECT document FROM result GROUP BY 1 HAVING count(DISTINCT embedding) <> 1"
    )
    assert not ask("SELECT 1 FROM result HAVING count(DISTINCT embedding) = 1")


@parametrize_datasets
@pytest.mark.parametrize("query", ["inspect_saved_jobs"])
def test_job_inspection_matches_reference_sql_excluding_syntax_errors(
    dataset, datasets, outcome
):
    violations = outcome.result().filter(pc.field("rule") != "syntax_error")
    assert_matches_sql(violations, JOB_FAULTS, datasets[dataset])
