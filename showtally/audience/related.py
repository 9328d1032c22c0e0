"""Related-title metrics based on co-viewing and title-to-title transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtally.operators.cooccurrence import top_cooccurring_items
from showtally.operators.filters import drop_null_keys, filter_valid_measure
from showtally.operators.graphs import page_rank
from showtally.operators.ordered import with_preceding_max
from showtally.workspace import materialize


def find_co_viewed_titles(sessions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each title's ``top_n`` co-viewed titles by shared viewer count.

    Accounts are not sampled or capped. ``overlap`` is the Jaccard similarity of the two titles'
    audiences.
    """
    valid_sessions = filter_valid_measure(sessions, allow_zero=False)
    union_size = F.col("baskets") + F.col("partner_baskets") - F.col("shared")
    return top_cooccurring_items(
        valid_sessions, "subscriber_id", "content_id", top_n
    ).select(
        F.col("item").alias("content_id"),
        "row_num",
        F.col("partner").alias("other_content_id"),
        F.col("shared").alias("shared_viewers"),
        (F.col("shared") / union_size).alias("overlap"),
    )


def count_title_transitions(sessions: DataFrame) -> DataFrame:
    """Count ``source`` to ``target`` transitions, with a null source for a viewer's first title."""
    order_cols = ["session_start", "content_id"]
    session_starts = drop_null_keys(sessions, ["subscriber_id", *order_cols]).select(
        "subscriber_id", *order_cols
    )
    with_previous = with_preceding_max(
        session_starts, "subscriber_id", order_cols, F.struct(*order_cols), "previous"
    )
    return with_previous.groupBy(
        F.col("previous.content_id").alias("source"),
        F.col("content_id").alias("target"),
    ).agg(F.count("*").alias("weight"))


def compute_title_pagerank(sessions: DataFrame) -> DataFrame:
    """Compute each title's PageRank over the transition graph, excluding self-loops."""
    transitions = materialize(count_title_transitions(sessions))
    is_title_change = F.col("source") != F.col("target")
    nodes = transitions.groupBy(F.col("target").alias("node")).agg(
        F.sum(F.when(is_title_change, F.col("weight")).otherwise(0)).alias("moves_in")
    )
    scored = nodes.join(page_rank(nodes, transitions.where(is_title_change)), "node")
    return scored.withColumnRenamed("node", "content_id")
