"""Run-length encoding for keys that may have too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    equal_null,
    isnull,
    lag,
    last,
    lead,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from wardcast.operators.blocks import split_hot_keys


def run_length_encode(
    df: DataFrame, key: Sequence[str], order: str, value_col: str
) -> DataFrame:
    """Return the first row of each run of consecutive rows with the same ``value_col`` within a key.

    ``order`` must be unique within a key. Adds the 1-based ``run_no``, the run length ``n_rows``, and
    ``next_start``, the ``order`` value at which the next run starts. Runs are computed per block. For
    split keys, they are then merged across block boundaries using one summary row per block.
    """
    blocks = split_hot_keys(df, key, order)
    runs = _find_runs_within_blocks(blocks.rows, key, order, value_col)
    if blocks.any_split:
        split_key_runs = _find_runs_within_blocks(
            blocks.rows.filter(col("last_block") > 0), key, order, value_col
        )
        # Small enough to broadcast: one row per block of a split key, so a few per shuffle partition.
        boundaries = broadcast(
            _resolve_block_boundaries(split_key_runs, key, order, value_col)
        )
        n_continuation_rows = when(isnull("next_start"), col("rows_beyond"))
        runs = (
            runs.join(boundaries, [*key, "block"], "left")
            .filter((col("run_no") > 1) | ~col("continues").eqNullSafe(True))
            .withColumns(
                {
                    "run_no": col("run_no") + zeroifnull("renumber_by"),
                    "n_rows": col("n_rows") + zeroifnull(n_continuation_rows),
                    "next_start": coalesce("next_start", "start_beyond"),
                }
            )
        )
    return runs.select(*df.columns, "run_no", "n_rows", "next_start")


def _find_runs_within_blocks(
    df: DataFrame, key: Sequence[str], order: str, value_col: str
) -> DataFrame:
    block_window = Window.partitionBy(*key, "block").orderBy(order)
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_number = col("place")
    numbered_df = df.withColumns(
        {
            "place": F.row_number().over(block_window),
            "past_end": count("*").over(full_block_window) + 1,
            "repeats": equal_null(lag(value_col).over(block_window), value_col),
        }
    )
    return numbered_df.filter((row_number == 1) | ~col("repeats")).withColumns(
        {
            "run_no": F.row_number().over(block_window).cast("long"),
            "n_rows": coalesce(lead(row_number).over(block_window), "past_end")
            - row_number,
            "next_start": lead(order).over(block_window),
        }
    )


def _resolve_block_boundaries(
    runs: DataFrame, key: Sequence[str], order: str, value_col: str
) -> DataFrame:
    """Determine whether each block's first run ``continues`` the previous run, and how far its last run extends."""
    block_summaries = runs.groupBy(*key, "block").agg(
        min_by(struct(value_col, order, "n_rows", "next_start"), "run_no").alias(
            "head"
        ),
        max_by(value_col, "run_no").alias("tail"),
        count("*").alias("n_runs"),
        F.sum("n_rows").alias("n_rows"),
    )
    key_window = Window.partitionBy(*key).orderBy("block")
    head, continues, n_runs, cumulative_rows = map(
        col, ("head", "continues", "n_runs", "rows_so_far")
    )
    flagged_blocks = block_summaries.withColumns(
        {
            "continues": (F.row_number().over(key_window) > 1)
            & lag("tail").over(key_window).eqNullSafe(head[value_col]),
            "rows_so_far": F.sum("n_rows").over(key_window),
        }
    )

    # For the first run that starts in each block, find its start value and its row offset within the key.
    block_offset = cumulative_rows - col("n_rows")
    first_run = struct(head[order].alias("start"), block_offset.alias("after"))
    second_run = struct(
        head.next_start.alias("start"), (block_offset + head.n_rows).alias("after")
    )
    first_new_run = when(~continues, first_run).when(n_runs > 1, second_run)
    following_window = key_window.orderBy(desc("block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    next_run = last(first_new_run, ignorenulls=True).over(following_window)
    return flagged_blocks.select(
        *key,
        "block",
        "continues",
        (F.sum(n_runs - continues.cast("int")).over(key_window) - n_runs).alias(
            "renumber_by"
        ),
        next_run.start.alias("start_beyond"),
        (
            coalesce(next_run.after, F.max(cumulative_rows).over(following_window))
            - cumulative_rows
        ).alias("rows_beyond"),
    )
