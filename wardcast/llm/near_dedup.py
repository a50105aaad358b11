"""Near-duplicate document detection with Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019)."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, coalesce, col, count, min_by, struct

from wardcast.llm.alignment import is_within_edit_distance
from wardcast.llm.arrays import (
    RowSets,
    mix64,
    odd_multipliers,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)
from wardcast.llm.banding import TILE_TEXTS, cluster_similar_texts
from wardcast.llm.documents import (
    pack_documents,
    digest,
    restore_documents,
    select_texts,
)
from wardcast.llm.execution import Workspace, materialize_for_application, look_up
from wardcast.llm.words import TokenizedTexts, hash_shingles

_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class EditSimilarity:
    """Matches texts whose shingle sequences have an edit similarity of at least ``threshold``.

    A shingle is ``shingle_words`` consecutive ASCII-lowercased words, or the whole text if it is shorter. Edit
    similarity is ``1 - edit_distance / max_length``. Each of the ``bands`` sketches holds the ``picks`` shingles
    with the smallest hashes, in text order. With the defaults, similar texts share at least two thirds of their
    shingles, so at least 99.9% of such pairs collide on some sketch.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    picks: int = 4

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        hashes, offsets = self._shingles(texts)
        return _hash_shingle_occurrences(hashes, offsets), offsets

    def buckets(self, texts: pa.Array) -> np.ndarray:
        hashes, offsets = self._shingles(texts)
        # The high 32 bits of a sort key rank the shingle; the low 32 bits hold its position, so min gives the argmin.
        occurrence_hashes = _hash_shingle_occurrences(hashes, offsets) << 32
        positions = np.arange(len(hashes), dtype=np.uint64)
        sketch_positions = np.empty((self.bands, self.picks, len(texts)), np.uint64)
        for band_positions, multiplier in zip(
            sketch_positions, odd_multipliers(self.bands, seed=6)
        ):
            sort_keys = occurrence_hashes * multiplier
            sort_keys |= positions
            for min_positions in band_positions:
                min_positions[:] = (
                    np.minimum.reduceat(sort_keys, offsets[:-1]) & _LOW_32_BITS_MASK
                )
                sort_keys[min_positions.view(np.int64)] = (
                    min_positions | ~_LOW_32_BITS_MASK
                )
        weights = odd_multipliers(self.bands * self.picks, seed=7).reshape(
            self.bands, self.picks, 1
        )
        return mix64((hashes[np.sort(sketch_positions, axis=1)] * weights).sum(axis=1))

    def verifier(self, texts: pa.Array) -> Callable[[int, int], bool]:
        hashes, offsets = self._shingles(texts)
        sequences = np.split(hashes, offsets[1:-1])
        occurrences = RowSets(_hash_shingle_occurrences(hashes, offsets), offsets)

        def is_similar(a: int, b: int) -> bool:
            max_length = max(len(sequences[a]), len(sequences[b]))
            min_matches = math.ceil(max_length * self.threshold - 1e-9)
            # An alignment cannot match more shingles than the texts share.
            if occurrences.n_common(a, b) < min_matches:
                return False
            return is_within_edit_distance(
                sequences[a].tolist(), sequences[b].tolist(), max_length - min_matches
            )

        return is_similar

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts(texts, lower=True)
        return hash_shingles(words.hashes(), words.offsets, self.shingle_words)


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: EditSimilarity = EditSimilarity(),
    tile_texts: int = TILE_TEXTS,
) -> DataFrame:
    """Assign each row to a near-duplicate cluster, a connected component of the text similarity graph.

    Returns ``doc_id``, ``class_id`` (the cluster's smallest ID), ``class_size`` (its row count) and ``kept`` (true
    for the document with that ID). Null, empty and blank texts form one cluster. Duplicate rows share a cluster
    and get the same result. Null IDs sort last, so ``class_id`` is null only if every ID in the cluster is null.
    If different texts share the smallest ID, the one with the smallest digest is kept.
    """
    hashed_docs = select_texts(docs).withColumn("node", digest("text"))
    with Workspace(docs.sparkSession, "near-copies") as workspace:
        clustered_texts = _cluster_distinct_texts(
            hashed_docs, similarity, workspace, tile_texts
        )
        clusters = workspace.materialize(_aggregate_clusters(clustered_texts))
        clustered_texts = materialize_for_application(
            look_up(
                clustered_texts.select("node", "root", "copies"),
                clusters,
                ["root"],
                "class_size",
            )
        )
    assignments = look_up(
        materialize_for_application(hashed_docs.select("doc_id", "rank", "node")),
        clustered_texts,
        ["node"],
        "copies",
    )
    is_representative = (col("rank") == col("first.rank")) & (
        col("node") == col("first.node")
    )
    return assignments.select(
        "doc_id",
        col("first.doc_id").alias("class_id"),
        "class_size",
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: EditSimilarity = EditSimilarity()
) -> DataFrame:
    """Return the representative document of each ``cluster_near_duplicates`` cluster, once even if it is duplicated."""
    hashed_docs = pack_documents(docs).withColumn("node", digest("text"))
    with Workspace(docs.sparkSession, "near-copies") as workspace:
        representatives = materialize_for_application(
            _aggregate_clusters(
                _cluster_distinct_texts(hashed_docs, similarity, workspace, TILE_TEXTS)
            ).select("first.node")
        )
    sort_key = struct("rank", col("carried").cast("string"))
    distinct_docs = hashed_docs.groupBy("node").agg(
        min_by(struct("carried", "text"), sort_key).alias("row")
    )
    return restore_documents(
        distinct_docs.join(representatives, "node", "left_semi").select("row.*"), docs
    )


def _cluster_distinct_texts(
    hashed_docs: DataFrame,
    similarity: EditSimilarity,
    workspace: Workspace,
    tile_texts: int,
) -> DataFrame:
    """Return each distinct text's ``node``, minimum ``rank`` and ``doc_id``, ``copies`` count and cluster ``root``."""
    min_exprs = (F.min(name).alias(name) for name in ("rank", "doc_id"))
    distinct_texts = hashed_docs.groupBy("node").agg(
        *min_exprs, count("*").alias("copies"), any_value("text").alias("text")
    )
    distinct_texts = workspace.materialize(distinct_texts)
    clustered_texts = distinct_texts.drop("text").join(
        cluster_similar_texts(distinct_texts, similarity, workspace, tile_texts),
        "node",
        "left",
    )
    return workspace.materialize(
        clustered_texts.withColumn("root", coalesce("root", "node"))
    )


def _aggregate_clusters(clustered_texts: DataFrame) -> DataFrame:
    representative = F.min(struct("rank", "node", "doc_id"))
    return clustered_texts.groupBy("root").agg(
        representative.alias("first"), F.sum("copies").alias("class_size")
    )


def _hash_shingle_occurrences(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each shingle together with its zero-based occurrence number within its text."""
    text_shingle_keys = hashes + mix64(offsets_to_row_indices(offsets))
    sort_indices = np.argsort(text_shingle_keys, kind="stable")
    occurrence_numbers = np.empty(len(hashes), np.uint64)
    occurrence_numbers[sort_indices] = concat_ranges(
        0, np.diff(run_offsets(text_shingle_keys[sort_indices]))
    )
    return mix64(hashes + occurrence_numbers)
