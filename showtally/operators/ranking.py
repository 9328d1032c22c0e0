"""Ranking operators that avoid sorting a whole table or group in one task.

Rows are ordered by a metric, descending, and then by tie-break columns, ascending with nulls
first. ``rank`` is the dense rank of the metric; ``row_num`` is unique. With ``by``, both are
computed per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showtally.operators.ordered import (
    SLICE_COLUMN,
    preceding_rows_window,
    assign_range_slices,
)
from showtally.parameters import require_positive
from showtally.settings import Setting

# Up to this many rows per group, Spark applies a window's limit in each task before the shuffle.
_WINDOW_GROUP_LIMIT_THRESHOLD = Setting(
    "spark.sql.optimizer.windowGroupLimitThreshold", 1000
)


def rank_all(
    df: DataFrame,
    metric: Column | str,
    tiebreak_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``rank`` and ``row_num``, as bigint, to every row.

    Each slice of the sort order is ranked locally and then offset by the row count and distinct
    metric count of the preceding slices. The range partitioning includes the tie-break columns, so
    even a metric value that most rows share is spread over many tasks.
    """
    # Structs compare null fields as equal, so null groups and null metrics need no special case.
    keyed = df.withColumns(
        {"_group": F.struct(F.lit(0), *by), "_metric": F.struct(metric)}
    )
    order_by = [F.desc("_metric"), *tiebreak_cols]
    sliced = assign_range_slices(keyed, ["_group", *order_by])
    slice_window = Window.partitionBy("_group", SLICE_COLUMN)
    rank = F.dense_rank().over(slice_window.orderBy(order_by[0])) + F.coalesce(
        "_ranks_before", F.lit(0)
    )
    row_num = F.row_number().over(slice_window.orderBy(*order_by)) + F.coalesce(
        "_rows_before", F.lit(0)
    )
    # Only a slice's first group can start in an earlier slice, so each has at most one offset.
    with_offsets = sliced.join(
        F.broadcast(_slice_offsets(sliced)), ["_group", SLICE_COLUMN], "left"
    )
    return with_offsets.select(
        *df.columns, rank.alias("rank"), row_num.alias("row_num")
    )


def _slice_offsets(sliced: DataFrame) -> DataFrame:
    slice_stats = sliced.groupBy("_group", SLICE_COLUMN).agg(
        F.count("*").alias("rows"),
        F.count_distinct("_metric").alias("metrics"),
        F.max("_metric").alias("highest"),
        F.min("_metric").alias("lowest"),
    )
    next_slice_max = F.lead("highest").over(
        Window.partitionBy("_group").orderBy(SLICE_COLUMN)
    )
    tie_spans_boundary = next_slice_max.eqNullSafe(F.col("lowest")).cast("int")
    preceding_slices = preceding_rows_window(["_group"], [SLICE_COLUMN])
    return (
        slice_stats.withColumn(
            "finished_metrics", F.col("metrics") - tie_spans_boundary
        )
        .select(
            "_group",
            SLICE_COLUMN,
            F.sum("rows").over(preceding_slices).alias("_rows_before"),
            F.sum("finished_metrics").over(preceding_slices).alias("_ranks_before"),
        )
        .where(F.col("_rows_before").isNotNull())
    )


def rank_dense(
    df: DataFrame, metric: str, tiebreak_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add only ``rank``. ``tiebreak_cols`` spread large ties over tasks without affecting it."""
    return rank_all(df, metric, tiebreak_cols, by).drop("row_num")


def rank_position(
    df: DataFrame,
    metric: str | None,
    tiebreak_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add only ``row_num``. Without a metric, rows are numbered in ``tiebreak_cols`` order."""
    return rank_all(df, metric or F.lit(0), tiebreak_cols, by).drop("rank")


def first_n_per_group(
    df: DataFrame, order_by: Sequence[Column | str], n: int, by: Sequence[str]
) -> DataFrame:
    """Return the first ``n`` rows of each group with ``row_num``.

    Each task shuffles at most ``n`` rows per group.
    """
    row_num = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("row_num", row_num).where(
        F.col("row_num") <= require_positive(n, "n")
    )


def ordered_preview(
    df: DataFrame, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows with ``row_num``. Each task keeps ``n``, avoiding a full sort."""
    top_rows = df.orderBy(*order_by).limit(require_positive(n, "n"))
    return top_rows.withColumn(
        "row_num", F.row_number().over(Window.orderBy(*order_by))
    )


def top_n_exact(
    df: DataFrame,
    metric: str,
    tiebreak_cols: Sequence[str],
    n: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return at most ``n`` rows per group with ``rank`` and ``row_num``; ties may be truncated.

    A row's ranks depend only on the preceding rows, so the limit is applied before ranking.
    """
    if n > _WINDOW_GROUP_LIMIT_THRESHOLD.of(df.sparkSession):
        return _with_int_ranks(
            rank_all(df, metric, tiebreak_cols, by).where(F.col("row_num") <= n)
        )
    order_by = [F.desc(metric), *tiebreak_cols]
    top_rows = (
        first_n_per_group(df, order_by, n, by)
        if by
        else ordered_preview(df, order_by, n)
    )
    rank = F.dense_rank().over(Window.partitionBy(*by).orderBy(F.desc(metric)))
    return top_rows.select(*df.columns, rank.alias("rank"), "row_num")


def top_n_with_ties(
    df: DataFrame,
    metric: str,
    tiebreak_cols: Sequence[str],
    n: int | None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return all rows with one of their group's top ``n`` metric values; ``None`` keeps all rows.

    The rank filter precedes row numbering so that each task can apply the limit locally.
    """
    if n is not None and require_positive(n, "n") <= _WINDOW_GROUP_LIMIT_THRESHOLD.of(
        df.sparkSession
    ):
        group_window = Window.partitionBy(*by)
        with_rank = df.withColumn(
            "rank", F.dense_rank().over(group_window.orderBy(F.desc(metric)))
        )
        row_num = F.row_number().over(
            group_window.orderBy(F.desc(metric), *tiebreak_cols)
        )
        return with_rank.where(F.col("rank") <= n).withColumn("row_num", row_num)
    ranked = rank_all(df, metric, tiebreak_cols, by)
    if n is not None:
        ranked = ranked.where(F.col("rank") <= n)
    return _with_int_ranks(ranked)


def _with_int_ranks(ranked: DataFrame) -> DataFrame:
    return ranked.withColumns(
        {name: F.col(name).cast("int") for name in ("rank", "row_num")}
    )
