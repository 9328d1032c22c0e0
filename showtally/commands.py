"""Jobs exposed by the CLI. They write to persistent targets instead of workspace folders.

Each job takes the viewing tables or the SparkSession as its first argument. Its remaining
parameters become command-line options.
"""

from __future__ import annotations

from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from showtally.assistant.agents import ModelAgents
from showtally.assistant.workflow import handle_requests, job_files
from showtally.maintenance.loads import store_sessions
from showtally.maintenance.merges import ActivityTable, CurrentSessionsTable
from showtally.operators.filters import filter_period
from showtally.parameters import Period, parse_date
from showtally.plans import churn, daily, monthly, triggers, weekly
from showtally.plans.declared import validate_and_publish
from showtally.quality.suite import read_check_specs
from showtally.retrieval.embedding import HashingEmbedder, SentenceModel
from showtally.retrieval.index import (
    KnowledgeIndex,
    summarize_indexed_files,
    get_latest_saves,
)
from showtally.sinks import upkeep
from showtally.sinks.partitioned import open_table
from showtally.sinks.whole import replace_table
from showtally.sources.schemas import (
    JOB_RUNS,
    REPLIES,
    REQUESTS,
    SAVED_FILES,
    SCHEMAS,
    SEARCHES,
    SESSIONS,
)
from showtally.sources.tables import ViewingTables, scan_table
from showtally.streaming import assistant, viewing
from showtally.streaming.runner import read_parquet_stream

# Stream name -> (job class, source table, viewing tables used in stream-static joins).
_STREAMS = {
    "top-subscribers": (viewing.TopSubscribers, SESSIONS, ["profiles"]),
    "weekly-view-counts": (viewing.WeeklyViewCounts, SESSIONS, []),
    "premium-totals": (viewing.PremiumContentTotals, SESSIONS, ["profiles", "catalog"]),
    "churned-subscribers": (viewing.ChurnedSubscribers, SESSIONS, ["profiles"]),
    "hourly-watch-time": (viewing.HourlyWatchTime, SESSIONS, []),
    "index-upserts": (assistant.IndexUpserts, SAVED_FILES, []),
    "build-review-pairs": (assistant.BuildReviewPairs, REPLIES, []),
}


def run_triggers(
    tables: ViewingTables, job_runs: str, target: str, checks: str | None = None
) -> DataFrame:
    """Run a table of triggers, writing the four reports and the run log under ``target``."""
    check_specs = read_check_specs(tables.spark, checks) if checks else None
    triggers_df = scan_table(tables.spark, job_runs, SCHEMAS[JOB_RUNS])
    targets = triggers.build_target_paths(target)
    return triggers.run_triggers(
        tables, triggers_df, targets, f"{target}/run_log", check_specs
    )


def backfill_checked(
    tables: ViewingTables,
    report: str,
    checks: str,
    target: str,
    results: str,
    first_day: str,
    last_day: str,
) -> DataFrame:
    """Backfill a report, skipping periods that fail a quality check in the ``checks`` file."""
    check_specs = read_check_specs(tables.spark, checks).get(report, ())
    date_range = Period.through(first_day, last_day)
    return validate_and_publish(
        tables, report, target, results, check_specs, date_range
    )


def load_sessions(
    tables: ViewingTables, target: str, since: str | None = None
) -> DataFrame:
    """Load sessions partitioned by start date, optionally only days with data ingested ``since``."""
    table = store_sessions(
        tables.sessions(), target, parse_date(since, "since") if since else None
    )
    return upkeep.get_partition_sizes(table)


def merge_month(tables: ViewingTables, target: str, month: str) -> DataFrame:
    """Merge a complete month of ingested rows into ``activity`` and ``sessions`` in ``target``."""
    load_period = Period.month_of(parse_date(month, "month"))
    batch_df = filter_period(tables.sessions(), "ingested_at", load_period)
    sessions_table = CurrentSessionsTable(
        tables.spark, f"{target}/sessions", f"{target}/quarantine"
    )
    activity_table = ActivityTable(tables.spark, f"{target}/activity")
    for table in (sessions_table, activity_table):
        table.merge(load_period.start, batch_df)
    return activity_table.read()


def tidy(
    spark: SparkSession,
    target: str,
    partition_column: str,
    partition: str | None = None,
    cluster_by: str | None = None,
) -> DataFrame:
    """Compact or cluster a single date partition of a table, or all of its partitions."""
    table = open_table(spark, target, partition_column)
    partition_values = [parse_date(partition, "partition")] if partition else None
    if cluster_by:
        upkeep.cluster_partitions(table, cluster_by, partition_values)
    else:
        upkeep.compact_partitions(table, partition_values)
    return upkeep.get_partition_sizes(table, partition_values)


def index_files(
    spark: SparkSession, saves: str, index: str, model: str | None = None
) -> DataFrame:
    """Update a knowledge index with the latest saved version of each file."""
    knowledge_index = _open_knowledge_index(spark, index, model)
    knowledge_index.replace_files(
        get_latest_saves(scan_table(spark, saves, SCHEMAS[SAVED_FILES]))
    )
    return summarize_indexed_files(knowledge_index.read())


def search_index(
    spark: SparkSession,
    index: str,
    searches: str,
    target: str,
    model: str | None = None,
) -> DataFrame:
    """Embed a table of search queries and write the context retrieved from the index for each."""
    knowledge_index = _open_knowledge_index(spark, index, model)
    queries_df = scan_table(spark, searches, SCHEMAS[SEARCHES]).select(
        "query_id", "query_text"
    )
    return replace_table(knowledge_index.answer(queries_df), target)


def build_requests(
    spark: SparkSession,
    requests: str,
    agents: str,
    index: str,
    files: str,
    target: str,
    saves: str | None = None,
    model: str | None = None,
    max_fixes: int = 2,
) -> DataFrame:
    """Specify, build, review and fix a job for each request, and write the results.

    ``agents`` is the ``module:function`` path of a function that maps a list of prompts to language
    model replies. An empty ``files`` table is seeded with the latest versions from ``saves``.
    """
    model_agents = ModelAgents(resolve_name(agents))
    files_table = job_files(spark, files)
    if saves and files_table.read().isEmpty():
        latest_df = get_latest_saves(scan_table(spark, saves, SCHEMAS[SAVED_FILES]))
        files_table.upsert(latest_df.select(*files_table.schema.names), ["filename"])
    requests_df = scan_table(spark, requests, SCHEMAS[REQUESTS])
    knowledge_index = _open_knowledge_index(spark, index, model)
    return replace_table(
        handle_requests(
            requests_df, model_agents, knowledge_index, files_table, max_fixes
        ),
        target,
    )


def stream(
    tables: ViewingTables,
    job: str,
    feed: str,
    target: str,
    files_per_batch: int = 1000,
    every: str | None = None,
) -> DataFrame:
    """Run a streaming job on the files in ``feed``, on a trigger interval or until caught up."""
    if job not in _STREAMS:
        raise ValueError(f"job must be one of {', '.join(_STREAMS)}, not {job!r}")
    job_cls, source_table, static_tables = _STREAMS[job]
    stream_job = job_cls(
        tables.spark, target, *(getattr(tables, name)() for name in static_tables)
    )
    stream_df = read_parquet_stream(
        tables.spark, feed, SCHEMAS[source_table], files_per_batch
    )
    stream_job.start(stream_df, every).awaitTermination()
    return stream_job.read()


def _open_knowledge_index(
    spark: SparkSession, path: str, model: str | None
) -> KnowledgeIndex:
    embedder = SentenceModel.from_folder(spark, model) if model else HashingEmbedder()
    return KnowledgeIndex(spark, path, embedder)


JOBS = {
    "churn": churn.publish,
    "daily": daily.publish,
    "weekly": weekly.publish,
    "monthly": monthly.publish,
    "backfill-daily": daily.backfill,
    "backfill-weekly": weekly.backfill,
    "backfill-monthly": monthly.backfill,
    "backfill-checked": backfill_checked,
    "triggers": run_triggers,
    "load-sessions": load_sessions,
    "merge": merge_month,
    "tidy": tidy,
    "index": index_files,
    "search": search_index,
    "requests": build_requests,
    "stream": stream,
}
