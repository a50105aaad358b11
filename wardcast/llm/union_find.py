"""Distributed union-find (connected components) over edges between binary node ids."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from wardcast.llm.execution import Workspace, look_up

EDGES_PER_TASK = 500_000


def find_roots(
    edges: DataFrame,
    workspace: Workspace,
    edges_per_task: int = EDGES_PER_TASK,
    level: int = 0,
) -> DataFrame:
    """Return each ``node`` connected to another by the edges ``(a, b)``, with the ``root`` of its component.

    Each task runs union-find on up to roughly ``edges_per_task`` edges. If several tasks are needed, each node is
    contracted into the lowest-weight root any task assigned it, and the remaining edges between roots are processed
    recursively. Weights are rehashed at each level, so a constant fraction of nodes is eliminated for any topology.
    """
    normalized = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    edges = workspace.materialize(normalized.filter(col("a") != col("b")).distinct())
    n_tasks = max(math.ceil(edges.count() / edges_per_task), 1)
    weighted = edges.withColumns(
        {f"{endpoint}_weight": xxhash64(lit(level), endpoint) for endpoint in "ab"}
    )
    forest = weighted.repartition(n_tasks).mapInArrow(
        _union_partition_edges, "node binary, root binary, weight long"
    )
    if n_tasks == 1:
        return workspace.materialize(forest.drop("weight"))

    parents = workspace.materialize(
        forest.groupBy("node").agg(min_by("root", "weight").alias("parent"))
    )
    partly_contracted = workspace.materialize(
        look_up(edges.toDF("node", "b"), parents, ["node"]).select("b", "parent")
    )
    contracted_edges = look_up(
        partly_contracted.toDF("node", "a"), parents.toDF("node", "b"), ["node"]
    )
    parent_roots = find_roots(contracted_edges, workspace, edges_per_task, level + 1)
    return workspace.materialize(
        remap_roots(parents.toDF("node", "root"), parent_roots)
    )


def remap_roots(nodes: DataFrame, root_mapping: DataFrame) -> DataFrame:
    """Replace each node's ``root`` with its entry, if any, in the materialized table ``root_mapping``."""
    joined = look_up(nodes, root_mapping.toDF("root", "new_root"), ["root"])
    return joined.select("node", coalesce("new_root", "root").alias("root"))


def _union_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    edges = pa.concat_batches(batches)
    encoded = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    weights = np.empty(len(encoded.dictionary), np.int64)
    weights[encoded.indices] = np.concatenate([edges["a_weight"], edges["b_weight"]])
    weight_order = np.argsort(weights)
    parents = list(range(len(weights)))

    def find(node: int) -> int:
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for a, b in zip(*np.argsort(weight_order)[encoded.indices].reshape(2, -1).tolist()):
        a, b = find(a), find(b)
        parents[max(a, b)] = min(a, b)

    roots = weight_order[[find(node) for node in range(len(parents))]]
    nodes = encoded.dictionary
    yield pa.record_batch(
        {
            "node": nodes.take(weight_order),
            "root": nodes.take(roots),
            "weight": weights[roots],
        }
    )
