"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from wardcast.sources.scratch import Scratch, materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, given undirected edges between string IDs ``a`` and ``b``.

    Each iteration merges every node into the lowest-hash node it is known to be connected to.
    The graph shrinks by a constant fraction regardless of its shape, so even a long chain takes a
    logarithmic number of iterations. Each iteration is written to shared storage, which also lets
    AQE split the skewed join partition of a high-degree node. Nodes with only self-loops are omitted.
    """
    with Scratch(edges_df.sparkSession, "components") as scratch:
        return materialize(_contract_graph(edges_df, scratch))


def _contract_graph(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    mappings = []
    edges_df = scratch.materialize(_deduplicate_edges(edges_df))
    nodes_df = edges_df.toDF("node", "component").limit(0)
    while not edges_df.isEmpty():
        mapping_df = scratch.materialize(
            _find_merge_targets(edges_df, seed=len(mappings))
        )
        for endpoint in ("a", "b"):
            targets_df = mapping_df.withColumnRenamed("target", endpoint)
            edges_df = (
                edges_df.withColumnRenamed(endpoint, "node")
                .join(targets_df, "node")
                .drop("node")
            )
        edges_df = scratch.materialize(_deduplicate_edges(edges_df))
        mappings.append(mapping_df)

    # A node ID can represent different groups in different iterations, so labels include the iteration.
    for iteration, mapping_df in reversed(list(enumerate(mappings))):
        labelled_df = mapping_df.join(
            nodes_df.withColumnRenamed("node", "target"), "target", "left"
        )
        label = coalesce("component", concat(lit(f"{iteration}/"), "target"))
        nodes_df = labelled_df.select("node", label.alias("component"))
        nodes_df = scratch.materialize(nodes_df) if iteration else nodes_df
    return nodes_df


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    canonical_df = edges_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return canonical_df.filter(col("a") != col("b")).distinct()


def _find_merge_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its merge ``target``. Running union-find within each Arrow batch saves iterations."""

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node_ids = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
            hashes = np.empty(len(node_ids.dictionary), dtype=np.int64)
            hashes[node_ids.indices] = np.concatenate(
                [batch["a_hash"], batch["b_hash"]]
            )
            hash_order = np.argsort(hashes)
            endpoints = np.argsort(hash_order)[node_ids.indices].reshape(2, -1)

            root = np.arange(len(hash_order))
            while (root[endpoints[0]] != root[endpoints[1]]).any():
                np.minimum.at(
                    root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
                )
                while (root[root] != root).any():
                    root = root[root]
            nodes = node_ids.dictionary.take(hash_order)
            yield pa.record_batch({"node": nodes, "root": nodes.take(root)})

    hashed_df = edges_df.withColumns(
        {f"{endpoint}_hash": xxhash64(lit(seed), endpoint) for endpoint in ("a", "b")}
    )
    roots_df = hashed_df.mapInArrow(find_local_roots, "node string, root string")
    return roots_df.groupBy("node").agg(
        min_by("root", xxhash64(lit(seed), "root")).alias("target")
    )
