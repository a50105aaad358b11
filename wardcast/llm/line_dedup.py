"""Corpus-wide deduplication of exact and near-duplicate lines."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    lit,
    make_valid_utf8,
    nullif,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from wardcast.functions.conditions import any_of
from wardcast.llm.arrays import (
    RowSets,
    bytes_of,
    mix64,
    odd_multipliers,
    lengths_to_offsets,
)
from wardcast.llm.banding import TILE_TEXTS, cluster_similar_texts
from wardcast.llm.documents import (
    DOCUMENT_KEY,
    pack_documents,
    digest,
    restore_documents,
    select_texts,
)
from wardcast.llm.execution import Workspace, materialize_for_application
from wardcast.llm.words import hash_shingles

_WHITESPACE = " \t\v\f\r"


@dataclass(frozen=True)
class LineSimilarity:
    """Matches lines whose ``shingle_chars``-character shingles have a Jaccard similarity of at least ``threshold``.

    A shorter line is a single shingle. The MinHash signature has ``bands`` LSH bands of ``rows`` values, so a pair
    with similarity ``s`` is detected with probability ``1 - (1 - s**rows)**bands``: by default 99.8% at the threshold.
    """

    shingle_chars: int = 8
    threshold: float = 0.8
    bands: int = 16
    rows: int = 5

    def buckets(self, texts: pa.Array) -> np.ndarray:
        hashes, offsets = self.features(texts)
        hashes = hashes.astype(np.uint32)
        permuted = np.empty_like(hashes)
        signatures = np.empty((self.bands * self.rows, len(texts)), np.uint32)
        for signature, multiplier in zip(
            signatures, odd_multipliers(len(signatures), seed=4).astype(np.uint32)
        ):
            np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted),
                offsets[:-1],
                out=signature,
            )
        weighted = signatures * odd_multipliers(len(signatures), seed=5)[:, None]
        return mix64(weighted.reshape(self.bands, self.rows, -1).sum(axis=1))

    def verifier(self, texts: pa.Array) -> Callable[[int, int], bool]:
        shingle_sets = RowSets(*self.features(texts))

        def is_similar(a: int, b: int) -> bool:
            n_common = shingle_sets.n_common(a, b)
            return (
                n_common / (shingle_sets.sizes[a] + shingle_sets.sizes[b] - n_common)
                >= self.threshold
            )

        return is_similar

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        code_points = np.frombuffer(
            str(bytes_of(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
        )
        return hash_shingles(
            code_points + np.uint64(1),
            lengths_to_offsets(pc.utf8_length(texts)),
            self.shingle_chars,
        )


def dedup_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    tile_texts: int = TILE_TEXTS,
) -> DataFrame:
    """Keep the first line, ordered by ``doc_id`` and then position, of each connected component of similar lines.

    Lines are split on ``\\n`` and trimmed for comparison. Blank lines are always kept. Returns ``doc_id``,
    ``n_lines`` (non-blank lines), ``n_removed``, ``removed_lines`` (zero-based indices) and ``kept_text`` for each
    row. A null or empty text has no lines. Rows with the same ID and text are treated as one document and get the
    same result. Different texts with the same ID are ordered by hash, and null IDs sort last.
    """
    deduped = _apply_line_dedup(select_texts(docs), similarity, tile_texts)
    return deduped.select(
        "doc_id", "n_lines", "n_removed", "removed_lines", "kept_text"
    )


def drop_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Replace each text with its ``dedup_lines`` result, dropping documents that lose all their non-blank lines."""
    deduped = _apply_line_dedup(pack_documents(docs), similarity, TILE_TEXTS)
    retained_docs = deduped.filter(
        col("first_lines").isNotNull() | ~col("text").rlike(r"\S")
    )
    return restore_documents(
        retained_docs.withColumn("new_text", nullif("kept_text", "text")),
        docs,
        "new_text",
    )


def _apply_line_dedup(
    docs: DataFrame, similarity: LineSimilarity, tile_texts: int
) -> DataFrame:
    joined = docs.join(
        _find_first_occurrences(docs, similarity, tile_texts), DOCUMENT_KEY, "left"
    )
    lines = col("lines")
    non_blank_indices = array_compact(
        transform(lines, lambda line, index: when(_trim_line(line) != "", index))
    )
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), "removed_lines")
    return (
        joined.withColumn("lines", split("text", "\n"))
        .withColumn("filled", non_blank_indices)
        .withColumn(
            "removed_lines", array_except("filled", coalesce("first_lines", array()))
        )
        .withColumn("n_lines", size("filled").cast("long"))
        .withColumn("n_removed", size("removed_lines").cast("long"))
        .withColumn(
            "kept_text",
            array_join(transform(retained_indices, lambda index: lines[index]), "\n"),
        )
    )


def _find_first_occurrences(
    docs: DataFrame, similarity: LineSimilarity, tile_texts: int
) -> DataFrame:
    """Return document keys with ``first_lines``, the indices of the lines that occur first in their cluster."""
    lines = docs.select(
        *DOCUMENT_KEY, posexplode(split("text", "\n")).alias("number", "line")
    )
    lines = lines.select(
        struct(*DOCUMENT_KEY, "number").alias("place"),
        _trim_line(col("line")).alias("text"),
    )
    lines_by_digest = lines.filter(col("text") != "").groupBy(
        digest("text").alias("node")
    )
    with Workspace(docs.sparkSession, "lines") as workspace:
        text = make_valid_utf8(any_value("text"))
        distinct_lines = workspace.materialize(
            lines_by_digest.agg(F.min("place").alias("place"), text.alias("text"))
        )
        clustered = distinct_lines.join(
            cluster_similar_texts(distinct_lines, similarity, workspace, tile_texts),
            "node",
            "left",
        )
        first_occurrences = (
            clustered.groupBy(coalesce("root", "node"))
            .agg(F.min("place").alias("place"))
            .select("place.*")
        )
        return materialize_for_application(
            first_occurrences.groupBy(*DOCUMENT_KEY).agg(
                collect_list("number").alias("first_lines")
            )
        )


def _trim_line(line: Column) -> Column:
    """Strip leading and trailing whitespace. Spark's trim scans the whole line, so it is applied only when needed."""
    is_padded = any_of(
        line.startswith(char) | line.endswith(char) for char in _WHITESPACE
    )
    return when(is_padded, btrim(line, lit(_WHITESPACE))).otherwise(line)
