"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005) that scales with the corpus.

Each block of the corpus sketches its own items. These sketches are sparse, so only their nonzero cells are stored.
The table is range-partitioned into shards and the block sketches are summed per shard, so the full table is never
collected. Each block then receives the indices of its cells whose total exceeds one. Counts saturate at two, since
the sketch only tests whether an item may occur more than once.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list

from wardcast.llm.arrays import (
    SortedHashes,
    mix64,
    odd_multipliers,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_offsets,
)
from wardcast.llm.packing import pack_sorted, unpack_sorted

SKETCH_SCHEMA = "shard long, block long, first long, cells binary"

MAX_SHARD_CELLS = 2**22


@dataclass(frozen=True)
class CountMinConfig:
    """Sketch dimensions: ``depth`` rows of ``width`` cells, split into shards of ``shard_cells`` cells."""

    width: int
    depth: int
    shard_cells: int = MAX_SHARD_CELLS

    def sketch(self, block_id: int, hashes: np.ndarray) -> pa.RecordBatch:
        """Sketch one block as a row per shard, with its ``cells`` and their offset ``first`` in the block's cell list."""
        cells = self._listed_cells(hashes)
        shards = cells // self.shard_cells
        offsets = run_offsets(shards)
        starts = offsets[:-1]
        packed = pack_sorted(cells, offsets)
        block_ids = np.full(len(starts), block_id)
        return pa.record_batch(
            {
                "shard": shards[starts],
                "block": block_ids,
                "first": starts,
                "cells": packed,
            }
        )

    def merge(self, sketches: DataFrame) -> DataFrame:
        """Sum the sketches. For each ``block``, ``crowded`` holds the indices of its cells with a total above one."""

        def merge_shard(shard: pa.Table) -> pa.Table:
            cells, offsets = unpack_sorted(shard["cells"].combine_chunks())
            cells -= shard["shard"][0].as_py() * self.shard_cells
            counts = np.zeros(self.shard_cells, np.int32)
            np.add.at(counts, cells, np.int32(1))
            is_repeated = counts[cells] > 1
            indices = concat_ranges(shard["first"].to_numpy(), np.diff(offsets))
            sizes = row_sums(is_repeated, offsets)
            packed_indices = pack_sorted(
                indices[is_repeated], lengths_to_offsets(sizes[sizes > 0])
            )
            return pa.table(
                {"block": shard["block"].filter(sizes > 0), "places": packed_indices}
            )

        merged = sketches.groupBy("shard").applyInArrow(
            merge_shard, "block long, places binary"
        )
        return merged.groupBy("block").agg(collect_list("places").alias("crowded"))

    def maybe_repeated(
        self, hashes: np.ndarray, repeated_cell_indices: pa.Array
    ) -> np.ndarray:
        """Return the indices of a block's items whose estimated count (the minimum across rows) exceeds one."""
        cells = self._listed_cells(hashes)[
            np.sort(unpack_sorted(repeated_cell_indices)[0])
        ]
        repeated_cells = SortedHashes(cells[run_offsets(cells)[:-1]])
        indices = np.arange(len(hashes))
        for row in range(self.depth):
            indices = indices[
                repeated_cells.find(self._cells(hashes[indices], row)) >= 0
            ]
        return indices

    def _listed_cells(self, hashes: np.ndarray) -> np.ndarray:
        """Return the cells the items hash to, in ascending order. A cell hit more than once appears twice."""
        cells = np.concatenate(
            [np.sort(self._cells(hashes, row)) for row in range(self.depth)]
        )
        return np.delete(cells, np.flatnonzero(cells[2:] == cells[:-2]))

    def _cells(self, hashes: np.ndarray, row: int) -> np.ndarray:
        columns = mix64(hashes + odd_multipliers(self.depth, seed=3)[row]) % self.width
        return columns.view(np.int64) + row * self.width
