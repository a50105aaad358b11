import numpy as np
import pyarrow as pa
import pytest

from tests.checking import sort_rows, to_sorted_rows
from tests.llm import plain
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wardcast.llm.count_min import CountMinConfig
from wardcast.llm.substring_dedup import remove_repeated_windows


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"block_bytes": 2000},
        {"block_bytes": 2000, "cells_per_byte": 1e-4, "depth": 3, "window": 2},
    ],
)
def test_removed_words_match_brute_force_across_sketch_configs(spark, options):
    rows = [
        (
            50 - n,
            f"{generate_text(n, n)}\n{apply_random_edits(generate_text(500, 60), n % 5, n)}\t{generate_text(600, n % 16)}",
        )
        for n in range(60)
    ]
    rows += make_edge_case_rows()
    deduped_df = remove_repeated_windows(
        with_conflicting_columns(documents(spark, rows)), **options
    )
    assert to_sorted_rows(deduped_df) == sort_rows(
        plain.without_repeated_windows(rows, options.get("window", 13))
    )


def test_merged_sketches_flag_all_duplicates_with_few_false_positives(spark):
    config = CountMinConfig(width=40_000, depth=2, shard_cells=7_000)
    blocks = [
        np.array([*range(start, start + 3000), *[start + 1500] * 3], np.uint64)
        for start in (0, 2900)
    ]
    sketches = pa.Table.from_batches(
        [config.sketch(block_id, hashes) for block_id, hashes in enumerate(blocks)]
    )
    for block_id, repeated_cells in to_sorted_rows(
        config.merge(spark.createDataFrame(sketches))
    ):
        hashes = blocks[block_id]
        candidates = set(
            hashes[config.maybe_repeated(hashes, pa.array(repeated_cells))].tolist()
        )
        assert candidates >= {*range(2900, 3000), hashes[-1]}
        assert len(candidates) < 250
