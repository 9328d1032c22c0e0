"""Table lineage derived from the latest specification of each output table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtally.assistant.replies import ANALYST, REPLY_ORDER, parse_replies
from showtally.functions.json_values import get_string_array_field, get_string_field
from showtally.operators.aggregates import latest_per_key
from showtally.operators.graphs import shortest_paths, topological_levels
from showtally.workspace import materialize


def get_table_inputs(replies: DataFrame) -> DataFrame:
    """Return each output table as ``target`` with its distinct input tables, excluding itself."""
    specs = parse_replies(replies, ANALYST).select(
        get_string_field("object", "output_table").alias("target"),
        get_string_array_field("object", "input_tables").alias("inputs"),
        *REPLY_ORDER,
    )
    latest_specs = latest_per_key(
        specs.where(F.col("target").isNotNull()), ["target"], REPLY_ORDER
    )
    inputs = F.array_except(
        F.coalesce("inputs", F.array()), F.array("target", F.lit(None))
    )
    return latest_specs.select("target", inputs.alias("inputs"))


def compute_transitive_closure(replies: DataFrame) -> DataFrame:
    """Return each table's direct and transitive downstream tables with the minimum hop count."""
    paths = shortest_paths(_build_edges(get_table_inputs(replies)))
    return paths.withColumnsRenamed(
        {"source": "upstream_table", "target": "downstream_table"}
    )


def compute_refresh_order(replies: DataFrame) -> DataFrame:
    """Return each table's topological level as its refresh ``wave``.

    Tables in or downstream of a cycle are flagged as ``blocked``.
    """
    specs = materialize(get_table_inputs(replies))
    edges = _build_edges(specs)
    tables = (
        specs.select(
            F.col("target").alias("node"), F.array_size("inputs").alias("input_count")
        )
        .union(edges.select("source", F.lit(0)))
        .groupBy("node")
        .agg(F.max("input_count").alias("input_count"))
    )
    return tables.join(topological_levels(tables, edges), "node").select(
        F.col("node").alias("table_name"),
        "input_count",
        F.col("level").alias("wave"),
        F.col("level").isNull().alias("blocked"),
    )


def _build_edges(specs: DataFrame) -> DataFrame:
    return specs.select(F.explode("inputs").alias("source"), "target")
