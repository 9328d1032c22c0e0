"""Weekly ranking of titles by view count."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame

from showtally.functions.dates import week_start
from showtally.operators.aggregates import distinct_view_counts
from showtally.operators.filters import drop_null_keys, filter_period
from showtally.operators.joins import enrich_left
from showtally.operators.ranking import top_n_with_ties
from showtally.parameters import Period, parse_date, require_positive
from showtally.plans.publishing import BackfillResult, Report
from showtally.quality import checks
from showtally.quality.suite import CheckSpec
from showtally.sinks.drift import SchemaDriftPolicy
from showtally.sinks.partitioned import FileLayout, open_table
from showtally.sources.sql import sql_over_views
from showtally.sources.tables import ViewingTables

log = logging.getLogger(__name__)

PARTITION = "week_start_date"
TITLE_DETAILS = ("title", "genre", "content_type", "release_year")

# Spark SQL version of the ranking. It ranks the few distinct view counts and then numbers titles
# within each count, which avoids sorting all titles in a single task.
TOP_RANKS_SPARK_SQL = """
WITH views AS (
    SELECT content_id, count(DISTINCT session_id) AS view_count
    FROM IDENTIFIER(:sessions)
    WHERE session_date >= :week_start AND session_date < :week_end
      AND session_id IS NOT NULL AND content_id IS NOT NULL
    GROUP BY content_id
), titled AS (
    SELECT content_id, title, view_count
    FROM views LEFT JOIN IDENTIFIER(:catalog) USING (content_id)
), ranks AS (
    SELECT view_count,
           row_number() OVER best_first AS view_count_rank,
           sum(count(*)) OVER best_first - count(*) AS rows_above
    FROM titled
    GROUP BY view_count
    WINDOW best_first AS (ORDER BY view_count DESC)
)
SELECT :week_start AS week_start_date,
       CAST(rows_above + row_number() OVER (PARTITION BY view_count ORDER BY content_id, title)
            AS INT) AS row_num,
       view_count_rank, content_id, title, view_count
FROM titled JOIN ranks USING (view_count)
WHERE :top_n IS NULL OR view_count_rank <= :top_n
"""


def counted_sessions(sessions: DataFrame) -> DataFrame:
    """Drop sessions with null keys and add the week start, based on the player-reported date."""
    valid_sessions = drop_null_keys(
        sessions, ["session_date", "session_id", "content_id"]
    )
    return valid_sessions.withColumn(PARTITION, week_start("session_date"))


def view_counts(sessions: DataFrame) -> DataFrame:
    """Count distinct sessions per week and title, regardless of duration."""
    return distinct_view_counts(counted_sessions(sessions), [PARTITION, "content_id"])


def most_watched(
    sessions: DataFrame, catalog: DataFrame, top_n: int | None = None
) -> DataFrame:
    """Rank titles for every week in ``sessions``, with one output row per matching catalog row.

    Titles missing from the catalog are still ranked, with null metadata. ``top_n`` limits the
    rank, so ties can produce more than ``top_n`` rows.
    """
    enriched = enrich_left(view_counts(sessions), catalog, "content_id", TITLE_DETAILS)
    title_columns = ["content_id", *TITLE_DETAILS]
    ranked = top_n_with_ties(
        enriched, "view_count", title_columns, top_n, by=[PARTITION]
    )
    return ranked.withColumnRenamed("rank", "view_count_rank").select(
        *title_columns, "view_count", "view_count_rank", "row_num", PARTITION
    )


def gate(top_n: Column | int | None = None) -> list[checks.Check]:
    """Return the quality checks a week must pass to be published, regardless of ``top_n``."""
    return [
        checks.row_count(fail_below=1),
        checks.not_null("content_id"),
        checks.not_null("view_count", severity=checks.WARN),
    ]


REPORT = Report(
    "ranking",
    PARTITION,
    gate,
    SchemaDriftPolicy.MERGE,
    FileLayout(cluster_by="content_id"),
)


def publish(
    tables: ViewingTables,
    target: str,
    execution_date: date | str,
    top_n: int | None = None,
    declared: Sequence[CheckSpec] = (),
) -> DataFrame:
    """Overwrite the ranking for the week before ``execution_date`` and return the stored rows.

    The job fails without writing if the week is empty. New columns are merged into the table
    schema. The write deletes the files it replaces, so there are none to expire later.
    """
    week = _resolve_reporting_week(execution_date, top_n)
    table = open_table(tables.spark, target, PARTITION)

    sessions = filter_period(tables.sessions(), "session_date", week)
    ranking = most_watched(sessions, tables.catalog(), top_n)
    return REPORT.publish(table, ranking, week.start, top_n, declared)


def backfill(tables: ViewingTables, target: str) -> BackfillResult:
    """Rebuild the ranking of every week that has sessions, in one pass. Other weeks are kept."""
    table = open_table(tables.spark, target, PARTITION)
    rankings = most_watched(tables.sessions(), tables.catalog())
    table.overwrite_partitions(rankings, REPORT.drift, REPORT.layout)
    return BackfillResult(table.read())


def rank_with_sql(
    tables: ViewingTables,
    execution_date: date | str,
    top_n: int | None = None,
    text: str = TOP_RANKS_SPARK_SQL,
) -> DataFrame:
    """Run the SQL query ``text`` for the week before ``execution_date``.

    The query may reference the tables ``:sessions`` and ``:catalog`` and the parameters
    ``:week_start``, ``:week_end`` (the next Monday) and ``:top_n`` (null for no limit).
    """
    week = _resolve_reporting_week(execution_date, top_n)
    return sql_over_views(
        tables.spark,
        text,
        {"sessions": tables.sessions(), "catalog": tables.catalog()},
        {"week_start": week.start, "week_end": week.end, "top_n": top_n},
    )


def _resolve_reporting_week(execution_date: date | str, top_n: int | None) -> Period:
    run_date = parse_date(execution_date, "execution_date")
    if top_n is not None:
        require_positive(top_n, "top_n")
    week = Period.week_before(run_date)
    if run_date != week.end:
        log.warning(
            "%s is not a Monday; reporting on the week of %s", run_date, week.start
        )
    return week
