"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtally.operators.skew import join_summary
from showtally.workspace import materialize

_BATCHES_PER_MERGE = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest id in its ``component``, omitting that root node itself.

    ``edges`` has two id columns. Each edge becomes a parent pointer from the larger id to the
    smaller. Each iteration runs union-find locally within tasks and then jumps every pointer to its
    grandparent, so long chains converge in few iterations. The children of a high-degree node are
    never collected into one group.
    """
    src, dst = (F.col(name) for name in edges.columns)
    pointers = edges.select(F.greatest(src, dst), F.least(src, dst)).toDF(
        "node", "parent"
    )
    while True:
        parent_sets = pointers.groupBy("node").agg(
            F.collect_set("parent").alias("parents")
        )
        pointers = materialize(
            parent_sets.mapInArrow(_merge_locally, "node long, parent long")
        )
        unconverged = _find_unconverged_nodes(pointers)
        if unconverged.isEmpty():
            return pointers.withColumnRenamed("parent", "component")
        pointers = join_summary(pointers, unconverged, "parent", "node", "left").select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )


def _find_unconverged_nodes(pointers: DataFrame) -> DataFrame:
    """Return the nodes that have multiple parents, or both a parent and children."""
    out_edges = pointers.select(
        F.col("node").alias("parent"), F.col("parent").alias("above")
    )
    endpoints = out_edges.unionByName(
        pointers.select("parent"), allowMissingColumns=True
    )
    degrees = endpoints.groupBy("parent").agg(
        F.min("above").alias("grandparent"),
        F.count("above").alias("parents"),
        F.count_if(F.col("above").isNull()).alias("rows"),
    )
    return degrees.where("parents > 1 OR parents = 1 AND rows > 0").drop("parents")


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_MERGE):
        table = pa.Table.from_batches(chunk)
        children = np.repeat(
            table["node"].to_numpy(), pc.list_value_length(table["parents"])
        )
        endpoints = np.concatenate(
            [children, pc.list_flatten(table["parents"]).to_numpy()]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[_find_roots(len(nodes), *node_indices.reshape(2, -1))]
        is_non_root = nodes != roots
        yield pa.record_batch(
            {"node": nodes[is_non_root], "parent": roots[is_non_root]}
        )


def _find_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's component, using vectorized union-find."""
    roots = np.arange(num_nodes)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
    return roots
