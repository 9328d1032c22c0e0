"""Iterative algorithms on a directed graph, given as an edge list of ``source`` and ``target``.

Each iteration runs a few joins and materializes the result in the shared workspace. This truncates
the lineage, so query plans stay small and losing an executor costs at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtally.operators.skew import SALT_COLUMN, salt_frequent_keys
from showtally.operators.tasks import estimate_partition_count
from showtally.settings import BROADCAST_ROWS
from showtally.workspace import materialize

_ITERATIONS_PER_CHECK = 6

# Double the walk length only while the resulting row count is at most this multiple of the edge count.
_MAX_WALK_GROWTH = 8


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest path length, as ``hops``, for every reachable pair of distinct nodes.

    Uses path doubling: any new shortest path of up to twice the current maximum length starts with
    one of exactly that length, so the maximum doubles each iteration. A chain of 1,000 nodes takes
    ten iterations. Each iteration materializes only the newly discovered pairs.
    """
    not_self_loop = F.col("source") != F.col("target")
    new_paths = materialize(
        edges.where(not_self_loop).select("source", "target", F.lit(1).alias("hops"))
    )
    paths, max_hops = new_paths, 1
    while not (frontier := new_paths.where(F.col("hops") == max_hops)).isEmpty():
        candidates = (
            _join_paths(frontier, paths)
            .where(not_self_loop)
            .groupBy("source", "target")
        )
        shortest = candidates.agg((F.min("hops") + max_hops).alias("hops"))
        new_paths = materialize(shortest.join(paths, ["source", "target"], "left_anti"))
        paths = paths.unionByName(new_paths)
        max_hops = 2 * max_hops
    return paths


def topological_levels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the longest path length into each ``node``, or null if in or downstream of a cycle.

    Levels are capped, and each iteration raises the cap by the current walk length. Once the number
    of capped nodes stops changing, those nodes are the ones reachable from a cycle. The walk length
    doubles only while the walk count stays within a limit, so long chains converge in few
    iterations and high-degree nodes do not cause a row explosion.
    """
    walks = edges.select("source", "target")
    walk_length = 1
    max_walks = _MAX_WALK_GROWTH * walks.count()
    target_levels = walks.select(F.col("target").alias("node"), F.lit(1).alias("level"))
    levels = _max_level_per_node(
        nodes.select("node", F.lit(0).alias("level")), target_levels
    )
    level_cap = 1
    capped_count = levels.where(F.col("level") == level_cap).count()
    previous_count = None
    while capped_count and capped_count != previous_count:
        if level_cap >= 2 * walk_length and _count_joined_paths(walks) <= max_walks:
            walks = materialize(_join_paths(walks, walks).distinct())
            walk_length = 2 * walk_length
        propagated_levels = walks.join(
            levels.withColumnRenamed("node", "source"), "source"
        ).select(
            F.col("target").alias("node"), (F.col("level") + walk_length).alias("level")
        )
        levels = _max_level_per_node(levels, propagated_levels)
        level_cap = level_cap + walk_length
        capped_count, previous_count = (
            levels.where(F.col("level") == level_cap).count(),
            capped_count,
        )
    return levels.withColumn(
        "level", F.when(F.col("level") < level_cap, F.col("level"))
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, weighting edges by ``weight``.

    Dangling nodes (those with no outgoing edges) distribute their score evenly across all nodes.
    Iteration stops when the L1 change in scores over one step is within ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transitions = edges.join(out_weights, "source").select(
        "source", "target", (F.col("weight") / F.col("outflow")).alias("share")
    )
    # Zero-weight self-loops keep nodes with no incoming edges in each iteration's result.
    self_loops = nodes.select(
        F.col("node").alias("source"), F.col("node").alias("target")
    )
    self_loops = self_loops.join(out_weights, "source", "left").select(
        "source",
        "target",
        F.lit(0.0).alias("share"),
        F.col("outflow").isNull().alias("dead_end"),
    )
    links = materialize(transitions.unionByName(self_loops, allowMissingColumns=True))
    # Cache the links partitioned by target to avoid shuffling them when the scores are broadcast.
    links = links.repartition(estimate_partition_count(links), "target").persist()
    try:
        return _power_iteration(links, damping, tolerance)
    finally:
        links.unpersist()


def _power_iteration(links: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Run power iteration, batching several steps into one query between convergence checks.

    Each check measures the change over the last step. The uniform base score (teleportation plus
    dangling mass) is only updated at a check, which does not change the fixed point.
    """
    is_added_self_loop = F.col("dead_end").isNotNull()
    scores = links.where(is_added_self_loop).select(
        "target", "dead_end", F.lit(1.0).alias("score")
    )
    node_count, dangling_mass = scores.agg(F.count("*"), F.count_if("dead_end")).first()
    can_broadcast = node_count <= BROADCAST_ROWS.of(links.sparkSession)
    incoming_score = damping * F.sum(F.col("score") * F.col("share"))
    state_columns = [
        F.max("dead_end").alias("dead_end"),
        F.max(F.when(is_added_self_loop, F.col("score"))).alias("before"),
    ]

    total_score, delta = node_count, node_count
    while delta > tolerance * total_score:
        base_score = (
            (1 - damping) * total_score + damping * dangling_mass
        ) / node_count
        for _ in range(_ITERATIONS_PER_CHECK):
            source_scores = scores.select(F.col("target").alias("source"), "score")
            contributions = links.join(
                F.broadcast(source_scores) if can_broadcast else source_scores, "source"
            )
            scores = contributions.groupBy("target").agg(
                (base_score + incoming_score).alias("score"), *state_columns
            )
        scores = materialize(scores)
        total_score, dangling_mass, delta = scores.agg(
            F.sum("score"),
            F.sum(F.col("score") * F.col("dead_end").cast("int")),
            F.sum(F.abs(F.col("score") - F.col("before"))),
        ).first()
    normalized = F.col("score") / (total_score or 1)
    return scores.select(F.col("target").alias("node"), normalized.alias("score"))


def _join_paths(left: DataFrame, right: DataFrame) -> DataFrame:
    """Prepend each path in ``left`` to the paths in ``right`` that start at its target.

    The join key is salted to spread the paths out of high-degree nodes across tasks.
    """
    prefixes = left.select("source", F.col("target").alias("via"))
    suffixes = right.withColumnRenamed("source", "via")
    key_counts = suffixes.groupBy("via").agg(F.count("*").alias("rows"))
    suffixes, prefixes = salt_frequent_keys(
        suffixes, prefixes, key_counts, "via", "target"
    )
    return prefixes.join(suffixes, ["via", SALT_COLUMN]).drop("via", SALT_COLUMN)


def _count_joined_paths(walks: DataFrame) -> int:
    """Compute the row count of a self-join of ``walks`` from node degrees, without running it."""
    endpoints = walks.select(
        F.posexplode(F.array("source", "target")).alias("is_target", "node")
    )
    degree_product = F.count_if(F.col("is_target") == 1) * F.count_if(
        F.col("is_target") == 0
    )
    return (
        endpoints.groupBy("node")
        .agg(degree_product.alias("chains"))
        .agg(F.sum("chains"))
        .first()[0]
        or 0
    )


def _max_level_per_node(levels: DataFrame, new_levels: DataFrame) -> DataFrame:
    max_levels = (
        levels.unionByName(new_levels)
        .groupBy("node")
        .agg(F.max("level").alias("level"))
    )
    return materialize(max_levels)
