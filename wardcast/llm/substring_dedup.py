"""Substring deduplication: remove word n-grams (windows) that already occur in an earlier document."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, monotonically_increasing_id, struct

from wardcast.llm.arrays import binary_array, ranges_to_mask, row_sums, span_array
from wardcast.llm.count_min import MAX_SHARD_CELLS, SKETCH_SCHEMA, CountMinConfig
from wardcast.llm.documents import NULL_RANK, select_texts
from wardcast.llm.execution import (
    Workspace,
    batch_by_size,
    materialize_for_application,
    slices,
)
from wardcast.llm.words import TokenizedTexts, hash_windows
from wardcast.operators.skew import get_shuffle_parallelism

_CANDIDATE_SCHEMA = (
    "high long, low long, block long, place int, first_rank long, again boolean"
)
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>, kept_text string"


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 13,
    cells_per_byte: float = 1.0,
    depth: int = 2,
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller ID.

    The first pass counts all windows in a count-min sketch of ``depth`` rows, each with ``cells_per_byte`` cells per
    byte of the corpus. The second pass groups only the candidate duplicates, by 128-bit fingerprint. The sketch never
    underestimates, so no duplicates are missed. A narrow sketch increases run time but does not change the result.

    Words are split on ASCII whitespace and compared in the original texts, without normalization. Returns ``doc_id``,
    ``n_words``, ``n_removed``, the removed word ``spans`` and ``kept_text`` (the remaining words joined by spaces)
    for each row. Nothing is removed from null, empty or short texts. Repeats within a text or between rows with the
    same ID do not count as duplicates. Null IDs sort last.
    """
    spark = docs.sparkSession
    blocks_df = materialize_for_application(
        _build_blocks(select_texts(docs).select("doc_id", "rank", "text"), block_bytes)
    )
    width = math.ceil(
        (blocks_df.agg(F.sum("n_bytes")).first()[0] or 1) * cells_per_byte
    )
    count_min = CountMinConfig(
        width,
        depth,
        min(
            MAX_SHARD_CELLS,
            math.ceil(width * depth / (4 * get_shuffle_parallelism(spark))),
        ),
    )
    blocks_df = blocks_df.select("block", "content")

    def build_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            count_min.sketch(block.number, block.hashes(seed=1))
            for block in _decode_blocks(batches, window)
        )

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (block.suspects(count_min) for block in _decode_blocks(batches, window))

    def remove_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (block.without_repeats() for block in _decode_blocks(batches, window))

    with Workspace(spark, "windows") as workspace:
        repeated_cells_df = workspace.materialize(
            count_min.merge(blocks_df.mapInArrow(build_sketches, SKETCH_SCHEMA))
        )
        candidates_df = _join_block_results(
            blocks_df, repeated_cells_df, "inner"
        ).mapInArrow(find_candidates, _CANDIDATE_SCHEMA)
        # Each block emits a window only once, so groups stay small even for the most frequent windows.
        ranked_df = candidates_df.withColumn(
            "owner", F.min("first_rank").over(Window.partitionBy("high", "low"))
        )
        duplicates_df = ranked_df.filter(
            col("again") | (col("owner") < col("first_rank"))
        )
        duplicates_df = duplicates_df.select("block", "place", "owner").repartition(
            "block"
        )
        duplicates_df = materialize_for_application(
            duplicates_df.groupBy("block").agg(
                collect_list(struct("place", "owner")).alias("repeats")
            )
        )
    return _join_block_results(blocks_df, duplicates_df, "left").mapInArrow(
        remove_duplicates, _RESULT_SCHEMA
    )


class _DocumentBlock:
    """The documents in one row from ``_build_blocks`` and their windows, each identified by its index in the block."""

    def __init__(self, row: pa.RecordBatch, width: int):
        self.number = row["block"][0].as_py()
        self._row, self._width = row, width
        self._docs = pa.ipc.open_stream(row["content"][0].as_buffer()).read_next_batch()
        self._words = TokenizedTexts(self._docs["text"])
        self._starts = self._words.window_starts(width)

    def hashes(self, seed: int) -> np.ndarray:
        return hash_windows(self._words.hashes(seed), self._width, seed)[self._starts]

    def suspects(self, count_min: CountMinConfig) -> pa.RecordBatch:
        """Return the distinct windows that are candidate duplicates.

        Each row has the window's minimum rank in this block and whether it also occurs here with a larger rank.
        """
        high = self.hashes(seed=1)
        low = self.hashes(seed=2)
        positions = count_min.maybe_repeated(high, self._row["crowded"].flatten())
        encoded = _pack_fingerprints(
            high[positions], low[positions]
        ).dictionary_encode()
        group_ids = encoded.indices.to_numpy()
        ranks = self._ranks()[positions]

        min_ranks = np.full(len(encoded.dictionary), NULL_RANK)
        np.minimum.at(min_ranks, group_ids, ranks)
        has_duplicate = np.zeros(len(min_ranks), bool)
        representatives = np.empty(len(min_ranks), np.int32)
        has_duplicate[group_ids[ranks > min_ranks[group_ids]]] = True
        representatives[group_ids] = positions
        return pa.record_batch(
            {
                "high": high[representatives].view(np.int64),
                "low": low[representatives].view(np.int64),
                "block": np.full(len(representatives), self.number),
                "place": representatives,
                "first_rank": min_ranks,
                "again": has_duplicate,
            }
        )

    def without_repeats(self) -> pa.RecordBatch:
        positions, min_ranks = (
            column.to_numpy() for column in self._row["repeats"].flatten().flatten()
        )
        fingerprints = _pack_fingerprints(self.hashes(seed=1), self.hashes(seed=2))
        match_indices = (
            pc.index_in(fingerprints, fingerprints.take(positions))
            .fill_null(-1)
            .to_numpy()
        )
        starts = self._starts[
            np.append(min_ranks, NULL_RANK)[match_indices] < self._ranks()
        ]
        words = self._words
        is_removed = ranges_to_mask(starts, starts + self._width, len(words))
        return pa.record_batch(
            {
                "doc_id": self._docs["doc_id"],
                "n_words": words.counts,
                "n_removed": row_sums(is_removed, words.offsets),
                "spans": span_array(is_removed, words.offsets),
                "kept_text": words.joined(~is_removed),
            }
        )

    def _ranks(self) -> np.ndarray:
        return np.repeat(
            self._docs["rank"].to_numpy(),
            np.maximum(self._words.counts - self._width + 1, 0),
        )


def _build_blocks(texts_df: DataFrame, block_bytes: int) -> DataFrame:
    """Pack rows into numbered, compressed blocks of bounded size, so window positions are stable across passes.

    Blocks follow the input order, so skew in ID, source or text cannot overload a block.
    """

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for chunks in batch_by_size(
            slices(batches, math.ceil(block_bytes / 8)), block_bytes
        ):
            block = pa.concat_batches(chunks)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
                writer.write_batch(block)
            yield pa.record_batch(
                {
                    "n_bytes": [block["text"].nbytes],
                    "content": [sink.getvalue().to_pybytes()],
                }
            )

    blocks_df = texts_df.mapInArrow(compress, "n_bytes long, content binary")
    return blocks_df.withColumn("block", monotonically_increasing_id())


def _join_block_results(
    blocks_df: DataFrame, results_df: DataFrame, how: str
) -> DataFrame:
    """Sort-merge join each block to its result row. Result rows are few but wide, so they are never broadcast."""
    return blocks_df.join(results_df.hint("merge"), "block", how)


def _decode_blocks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[_DocumentBlock]:
    return (
        _DocumentBlock(batch.slice(row_index, 1), width)
        for batch in batches
        for row_index in range(batch.num_rows)
    )


def _pack_fingerprints(high: np.ndarray, low: np.ndarray) -> pa.Array:
    return binary_array(
        np.stack([high, low], axis=1).ravel(), 16 * np.arange(len(high) + 1)
    )
