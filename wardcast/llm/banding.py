"""Cluster similar texts with locality-sensitive hashing (LSH), exact verification and union-find.

Two texts are joined by an edge if they share a bucket and pass verification. Clusters are the connected components
of this graph, but the full edge list is never materialized: verifying a set of texts yields a spanning forest, and
pairs that are already connected are skipped.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from wardcast.llm.arrays import binary_array, bytes_of, list_array, run_offsets
from wardcast.llm.execution import (
    Workspace,
    batch_by_size,
    look_up,
    map_groups,
    map_texts,
    slices,
)
from wardcast.llm.union_find import find_roots, remap_roots
from wardcast.operators.skew import get_shuffle_parallelism

TILE_TEXTS = 128

# One bucket membership record; ``shared`` marks buckets already known to contain another text.
_ENTRY = np.dtype([("bucket", "<i8"), ("node", "<u8", 2), ("shared", "?")])
_BUFFER_BYTES = 8 * 2**20
_SIGNING_BYTES = 2**16
_VERIFYING_BYTES = 2**14


class Similarity(Protocol):
    """A text similarity measure with LSH bucketing and exact verification."""

    bands: int
    threshold: float

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes and per-text offsets. Similar texts share at least ``threshold`` of each one's unique hashes."""

    def buckets(self, texts: pa.Array) -> np.ndarray:
        """Return a 64-bit bucket per band (row) and text (column). Similar texts collide in at least one band."""

    def verifier(self, texts: pa.Array) -> Callable[[int, int], bool]:
        """Return an exact similarity predicate that takes two indices into ``texts``."""


def cluster_similar_texts(
    texts: DataFrame,
    similarity: Similarity,
    workspace: Workspace,
    tile_texts: int = TILE_TEXTS,
) -> DataFrame:
    """Return the ``node`` and cluster ``root`` of each text that is similar to another.

    ``texts`` is a materialized table of distinct texts, each with its digest as ``node``. No task compares more than
    a small multiple of ``tile_texts`` texts at once. Larger buckets are first salted into random tiles, which across
    all bands is enough to connect a large set of near-duplicates. Any outliers, the texts left outside a bucket's
    largest cluster, are then compared with the rest of the bucket tile by tile, so no edge is missed. If the outliers
    fill a tile, those that provably cannot match any other text are pruned first.
    """
    members = workspace.materialize(
        _find_candidate_members(texts.select("node", "text"), similarity)
    )
    texts = workspace.materialize(
        texts.select("node", "text").join(
            members.select("node").distinct(), "node", "left_semi"
        )
    )
    bucket_sizes = members.groupBy("bucket").agg(count("*").alias("size"))
    skewed_buckets = workspace.materialize(
        bucket_sizes.filter(col("size") > tile_texts)
    )

    salted = look_up(members, skewed_buckets, ["bucket"], "size").groupBy(
        "bucket", _random_salt("size", tile_texts)
    )
    # The same texts often collide in many bands, so deduplicate the candidate sets to verify each only once.
    node_sets = (
        salted.agg(sort_array(collect_list("node")).alias("nodes"))
        .select("nodes")
        .distinct()
    )
    tiles = node_sets.select(xxhash64("nodes").alias("tile"), "nodes").select(
        "tile", explode("nodes").alias("node")
    )
    clusters = find_roots(
        _verify(tiles.withColumn("root", col("node")), texts, similarity), workspace
    )
    if skewed_buckets.isEmpty():
        return clusters

    labelled = look_up(members, skewed_buckets, ["bucket"], "size", "inner").join(
        clusters, "node", "left"
    )
    labelled = workspace.materialize(
        labelled.select("bucket", "node", coalesce("root", "node").alias("root"))
    )
    unresolved = workspace.materialize(_find_unresolved_buckets(labelled))
    buckets_to_prune = unresolved.filter(col("size") - col("n_core") >= tile_texts)
    if not buckets_to_prune.isEmpty():
        labelled = workspace.materialize(
            _prune_unmatchable_texts(labelled, buckets_to_prune, texts, similarity)
        )
        unresolved = workspace.materialize(_find_unresolved_buckets(labelled))
    edges = workspace.materialize(
        _verify(
            _build_comparison_tiles(labelled, unresolved, tile_texts), texts, similarity
        )
    )
    if edges.isEmpty():
        return clusters
    merged = find_roots(edges, workspace)
    return remap_roots(clusters, merged).union(
        merged.join(clusters, "node", "left_anti")
    )


def _find_candidate_members(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``bucket`` and ``node`` rows for buckets that contain at least two texts.

    Nearly all buckets are singletons, so entries are shuffled as packed arrays and only collisions are expanded into
    rows. At most two entries per bucket and buffer go to the bucket's shard; any further entries are already known
    to collide and are distributed evenly to avoid skew.
    """
    n_bytes = texts.count() * similarity.bands * _ENTRY.itemsize
    n_shards = max(
        math.ceil(n_bytes / _BUFFER_BYTES),
        4 * get_shuffle_parallelism(texts.sparkSession),
    )

    def build_entries(batch: pa.RecordBatch) -> np.ndarray:
        entries = np.zeros((similarity.bands, batch.num_rows), _ENTRY)
        entries["bucket"] = similarity.buckets(batch["text"]).view(np.int64)
        entries["node"] = np.frombuffer(bytes_of(batch["node"])[0], "<u8").reshape(
            -1, 2
        )
        return entries.ravel()

    def shard_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in batch_by_size(
            map(build_entries, slices(batches, _SIGNING_BYTES)), _BUFFER_BYTES
        ):
            entries = _sort_by_bucket(chunks)
            entries["shared"][2:] = entries["bucket"][2:] == entries["bucket"][:-2]
            shards = (
                np.where(
                    entries["shared"],
                    entries["node"][:, 0].view(np.int64),
                    entries["bucket"],
                )
                % n_shards
            )
            order = np.argsort(shards)
            offsets = run_offsets(shards[order])
            packed = binary_array(
                entries.take(order).view(np.uint8), offsets * _ENTRY.itemsize
            )
            yield pa.record_batch(
                {"shard": shards[order[offsets[:-1]]], "entries": packed}
            )

    sharded = texts.mapInArrow(shard_entries, "shard long, entries binary")
    return sharded.groupBy("shard").applyInArrow(
        _filter_colliding_entries, "bucket long, node binary"
    )


def _filter_colliding_entries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's entries that share a bucket with another, holding one entry of state per bucket."""
    singletons = np.empty(0, _ENTRY)
    colliding_buckets = np.empty(0, np.int64)
    arrays = (np.frombuffer(bytes_of(batch["entries"])[0], _ENTRY) for batch in batches)
    for chunks in batch_by_size(arrays, 2 * _BUFFER_BYTES):
        entries = _sort_by_bucket([singletons, *chunks])
        sizes = np.diff(run_offsets(entries["bucket"]))
        is_colliding = (
            np.repeat(sizes > 1, sizes)
            | entries["shared"]
            | np.isin(entries["bucket"], colliding_buckets)
        )
        singletons = entries.compress(~is_colliding)
        colliding = entries.compress(is_colliding)
        colliding_buckets = np.union1d(colliding_buckets, colliding["bucket"])
        nodes = binary_array(
            colliding["node"].ravel(), 16 * np.arange(len(colliding) + 1)
        )
        yield pa.record_batch({"bucket": colliding["bucket"].copy(), "node": nodes})


def _sort_by_bucket(chunks: list[np.ndarray]) -> np.ndarray:
    entries = np.frombuffer(b"".join(chunk.tobytes() for chunk in chunks), _ENTRY)
    return entries.take(np.argsort(entries["bucket"]))


def _random_salt(size: Column | str, tile_texts: int) -> Column:
    """Return a hash-based salt that splits ``size`` texts of a bucket into groups of about ``tile_texts``."""
    return pmod(xxhash64("bucket", "node"), ceil(coalesce(size, lit(1)) / tile_texts))


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return each multi-cluster ``bucket``, its ``size``, and its largest cluster's root ``core`` and size ``n_core``."""
    cluster_sizes = members.groupBy("bucket", "root").count().groupBy("bucket")
    buckets = cluster_sizes.agg(
        max_by("root", "count").alias("core"),
        F.max("count").alias("n_core"),
        F.sum("count").alias("size"),
    )
    return buckets.filter(col("size") > col("n_core"))


def _prune_unmatchable_texts(
    members: DataFrame, buckets: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Drop members of ``buckets`` that have too many unique features to match any other text in those buckets.

    Shared boilerplate or templates can fill a bucket with such texts. Counting features finds them in linear time.
    """

    def extract_features(batch: pa.RecordBatch) -> list[pa.Array]:
        hashes, offsets = similarity.features(batch["text"])
        return [list_array(hashes.view(np.int64), offsets)]

    candidates = look_up(members, buckets, ["bucket"], "size", "inner").select(
        "bucket", "node"
    )
    candidate_texts = texts.join(
        candidates.select("node").distinct(), "node", "left_semi"
    )
    unmatchable = (
        map_texts(candidate_texts, extract_features, "features array<long>", ["node"])
        .withColumn("features", array_distinct("features"))
        .withColumn("share", 1 / F.size("features"))
        .select("node", "share", explode("features").alias("feature"))
        .groupBy("feature")
        .agg(
            count("*").alias("n_texts"),
            any_value("node").alias("node"),
            any_value("share").alias("share"),
        )
        .filter(col("n_texts") == 1)
        .groupBy("node")
        .agg(F.sum("share").alias("own_share"))
        .filter(col("own_share") > 1 - similarity.threshold + 1e-6)
    )
    return members.join(
        candidates.join(unmatchable, "node", "left_semi"),
        ["bucket", "node"],
        "left_anti",
    )


def _build_comparison_tiles(
    members: DataFrame, unresolved: DataFrame, tile_texts: int
) -> DataFrame:
    """Build tiles that pair each text outside its bucket's largest cluster with every other text in the bucket."""
    is_outlier = col("root") != col("core")
    n_outliers = col("size") - col("n_core")
    n_outlier_salts = ceil(n_outliers / tile_texts)
    n_core_salts = ceil(col("n_core") / tile_texts)
    salt = when(is_outlier, _random_salt(n_outliers, tile_texts)).otherwise(
        n_outlier_salts + _random_salt("n_core", tile_texts)
    )
    other_salts = sequence(
        lit(0), n_outlier_salts + when(is_outlier, n_core_salts).otherwise(0) - 1
    )
    salted = look_up(members, unresolved, ["bucket"], "size", "inner").withColumn(
        "own", salt
    )
    replicated = salted.withColumn("other", explode(other_salts)).filter(
        col("own") != col("other")
    )
    tile = xxhash64("bucket", least("own", "other"), greatest("own", "other"))
    return replicated.select(tile.alias("tile"), "node", "root")


def _verify(tiles: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return edges ``(a, b)`` between cluster roots that connect all similar texts within each tile."""

    def find_edges(batch: pa.RecordBatch) -> pa.RecordBatch:
        roots = batch["root"].to_pylist()
        tile_offsets = run_offsets(batch["tile"].to_numpy()).tolist()
        byte_offsets = bytes_of(batch["text"])[1]
        edges = set()
        for spans in batch_by_size(
            zip(tile_offsets, tile_offsets[1:]),
            _VERIFYING_BYTES,
            lambda span: byte_offsets[span[1]] - byte_offsets[span[0]],
        ):
            chunk_start, chunk_end = spans[0][0], spans[-1][1]
            is_similar = similarity.verifier(batch["text"][chunk_start:chunk_end])
            for start, end in spans:
                edges.update(
                    _find_spanning_edges(
                        {i - chunk_start: roots[i] for i in range(start, end)},
                        is_similar,
                    )
                )
        endpoints = [
            pa.array([edge[side] for edge in edges], pa.binary()) for side in (0, 1)
        ]
        return pa.record_batch(endpoints, names=["a", "b"])

    return map_groups(
        tiles.join(texts, "node").select("tile", "root", "text"),
        "tile",
        find_edges,
        "a binary, b binary",
    )


def _find_spanning_edges(
    roots: dict[int, bytes], is_similar: Callable[[int, int], bool]
) -> Iterator[tuple[bytes, bytes]]:
    indices_by_root = defaultdict(list)
    components = {}
    for index, root in roots.items():
        indices_by_root[root].append(index)
    for root, indices in indices_by_root.items():
        matches = [
            other
            for other, members in components.items()
            if any(is_similar(a, b) for b in members for a in indices)
        ]
        components[root] = [
            index for other in matches for index in components.pop(other)
        ] + indices
        yield from ((root, other) for other in matches)
