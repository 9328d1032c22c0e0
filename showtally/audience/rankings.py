"""Watch time rankings and breakdowns that supplement the published reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showtally.functions.dates import start_of_day, minutes
from showtally.operators.aggregates import (
    min_label_per_key,
    watch_time_and_reach,
    watch_time_totals,
)
from showtally.operators.filters import drop_null_keys, filter_valid_measure
from showtally.operators.joins import join_lookup, restrict_to_cohort
from showtally.operators.ranking import (
    first_n_per_group,
    ordered_preview,
    rank_all,
    rank_dense,
    top_n_exact,
)
from showtally.operators.tasks import bounded_task_count
from showtally.plans import daily, monthly, weekly

WATCH_MINUTES_COL = "total_watch_time_minutes"
UNKNOWN = "unknown"

# The daily leaderboard is scheduled for this hour of the following day.
DAILY_RUN_HOUR = 7


def rank_subscribers(sessions: DataFrame) -> DataFrame:
    """Return every subscriber's dense rank and row number by total watch time."""
    valid_sessions = filter_valid_measure(
        drop_null_keys(sessions, ["subscriber_id"]), allow_zero=True
    )
    totals = watch_time_totals(valid_sessions, ["subscriber_id"])
    return rank_all(totals, WATCH_MINUTES_COL, ["subscriber_id"]).withColumnRenamed(
        "rank", "watch_time_rank"
    )


def get_longest_sessions(sessions: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` longest sessions, breaking ties by earliest start. Nulls sort last."""
    tiebreakers = ["session_start", "session_id", "subscriber_id", "content_id"]
    order_by = [
        F.desc_nulls_last("duration_minutes"),
        *map(F.asc_nulls_last, tiebreakers),
    ]
    return ordered_preview(sessions, order_by, n).select(
        "row_num", "duration_minutes", *tiebreakers
    )


def rank_titles_by_genre(
    sessions: DataFrame, catalog: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top titles by watch time per month and genre, excluding those with no genre."""
    totals = watch_time_and_reach(
        monthly.counted_sessions(sessions), [monthly.PARTITION, "content_id"]
    )
    with_genre = totals.join(
        min_label_per_key(catalog, "content_id", "genre"), "content_id"
    )
    group_cols = [monthly.PARTITION, "genre"]
    return top_n_exact(
        with_genre, WATCH_MINUTES_COL, ["content_id"], top_n, by=group_cols
    ).select(
        *group_cols,
        F.col("row_num").alias("rank_position"),
        F.col("rank").alias("watch_time_dense_rank"),
        "content_id",
        WATCH_MINUTES_COL,
        "unique_viewers",
    )


def compute_rank_changes(sessions: DataFrame) -> DataFrame:
    """Compare each title's view count and rank week over week."""
    week_col = weekly.PARTITION
    ranked = rank_dense(
        weekly.view_counts(sessions), "view_count", ["content_id"], by=[week_col]
    )
    title_window = Window.partitionBy("content_id").orderBy(week_col)
    with_previous = ranked.withColumn("rank", F.col("rank").cast("int")).withColumn(
        "before", F.lag(F.struct(week_col, "view_count", "rank")).over(title_window)
    )
    is_consecutive = F.col(f"before.{week_col}") == F.date_sub(week_col, 7)
    rank_gain = F.when(is_consecutive, F.col("before.rank") - F.col("rank"))
    movement = (
        F.when(F.col("before").isNull(), "new")
        .when(~is_consecutive, "back")
        .when(rank_gain > 0, "up")
        .when(rank_gain < 0, "down")
        .otherwise("same")
    )
    return with_previous.select(
        week_col,
        "content_id",
        "view_count",
        F.col("rank").alias("view_count_rank"),
        F.when(is_consecutive, F.col("before.view_count")).alias("previous_view_count"),
        F.when(is_consecutive, F.col("before.rank")).alias("previous_rank"),
        rank_gain.alias("rank_gain"),
        movement.alias("movement"),
    )


def find_restatements(
    profiles: DataFrame,
    sessions: DataFrame,
    top_n: int = daily.TOP_N,
    hour: int = DAILY_RUN_HOUR,
) -> DataFrame:
    """Find leaderboard entries that change when rows ingested after the scheduled run are included.

    Both leaderboards are computed from a single aggregation of the sessions.
    """
    ingestion_cutoff = start_of_day(F.date_add("run_date", 1)) + minutes(60 * hour)
    on_time_minutes = F.when(
        F.col("ingested_at") < ingestion_cutoff, F.col("duration_minutes")
    )
    keys = ["run_date", "subscriber_id"]
    num_partitions = bounded_task_count(sessions)
    totals = (
        daily.filter_eligible_sessions(sessions)
        .repartition(num_partitions, *keys)
        .groupBy(*keys)
        .agg(
            F.sum(on_time_minutes).alias("first"),
            F.sum("duration_minutes").alias("final"),
        )
        .repartition(num_partitions, "subscriber_id")
    )
    entries = (
        restrict_to_cohort(
            totals,
            profiles.repartition(num_partitions, "subscriber_id"),
            "subscriber_id",
        )
        .unpivot(keys, ["first", "final"], "board", "minutes")
        .where(F.col("minutes").isNotNull())
    )
    order_by = [F.desc("minutes"), "subscriber_id"]
    leaderboards = first_n_per_group(entries, order_by, top_n, by=["run_date", "board"])
    pivoted = leaderboards.groupBy(*keys).agg(
        *(
            F.max(F.when(F.col("board") == board, F.col(column))).alias(
                f"{board}_{suffix}"
            )
            for board in ("first", "final")
            for column, suffix in (("row_num", "position"), ("minutes", "minutes"))
        )
    )
    return pivoted.where(
        "NOT (first_position <=> final_position AND first_minutes <=> final_minutes)"
    )


def build_watch_time_cube(
    profiles: DataFrame, sessions: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Aggregate sessions, minutes and exact viewers by month, plan and genre, with all subtotals.

    Each subscriber has one plan, so distinct viewer counts are additive across plans. Only month
    and genre need to be rolled up per subscriber, which shuffles half the rows of a plain cube.
    """
    month_col = monthly.PARTITION
    plan_col = "subscription_plan"
    genres = min_label_per_key(catalog, "content_id", "genre")
    with_genre = join_lookup(
        monthly.counted_sessions(sessions), genres, "content_id", "left"
    )
    per_viewer = (
        with_genre.fillna({"genre": UNKNOWN})
        .groupingSets(
            [
                ["subscriber_id", *dims]
                for dims in ([month_col, "genre"], [month_col], ["genre"], [])
            ],
            "subscriber_id",
            month_col,
            "genre",
        )
        .agg(F.count("*").alias("sessions"), F.sum("duration_minutes").alias("minutes"))
    )
    per_plan = (
        per_viewer.join(
            min_label_per_key(profiles, "subscriber_id", plan_col),
            "subscriber_id",
            "left",
        )
        .fillna({plan_col: UNKNOWN})
        .groupingSets(
            [[month_col, plan_col, "genre"], [month_col, "genre"]],
            month_col,
            plan_col,
            "genre",
        )
    )
    return per_plan.agg(
        F.sum("sessions").alias("session_count"),
        F.sum("minutes").alias(WATCH_MINUTES_COL),
        F.count("subscriber_id").alias("unique_viewers"),
    )
