"""Range partitioning for hot keys whose rows must be processed in order."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    when,
)

from wardcast.operators.shaping import evaluate_once
from wardcast.operators.skew import (
    SAMPLES_PER_PARTITION,
    get_hot_key_threshold,
    get_shuffle_parallelism,
)

_BLOCKS_PER_PARTITION = 4


@dataclass(frozen=True)
class BlockPartitioning:
    """Rows with their ``block`` and the ``last_block`` of their key, both zero-based.

    ``last_tie`` is the last block that can hold rows with the same ordering value as the row.
    """

    rows: DataFrame
    any_split: bool


def split_hot_keys(df: DataFrame, key: Sequence[str], order: str) -> BlockPartitioning:
    """Split each hot key into blocks by ranges of ``order``.

    Rows with equal ``order`` share a block, unless there are enough to fill several. In that case they
    are hash-distributed across dedicated blocks. ``df`` is read more than once.
    """
    bounds = _sample_range_bounds(df, key, order)
    if not bounds:
        return BlockPartitioning(
            df.withColumns(dict.fromkeys(["block", "last_tie", "last_block"], lit(0))),
            any_split=False,
        )

    # Binary search for the number of range bounds at or below the row, one projection per bit.
    n_below = col("n_below")
    indexed_df = df.join(
        broadcast(df.sparkSession.createDataFrame(bounds)), list(key), "left"
    )
    indexed_df = indexed_df.withColumn("n_below", lit(0))
    for bit in reversed(range(max(map(len, bounds["cuts"])).bit_length())):
        reaches_bound = get("cuts", n_below + (2**bit - 1)) <= col(order)
        indexed_df = indexed_df.withColumn(
            "n_below", n_below + when(reaches_bound, 2**bit).otherwise(0)
        )

    # When a value repeats in the bounds, the blocks between those bounds hold only that value.
    is_tie = get("cuts", n_below - 2) == col(order)
    first_tie = array_position("cuts", col(order)).cast("int")
    assigned_df = evaluate_once(
        indexed_df,
        block=when(
            is_tie, first_tie + pmod(F.hash(*df.columns), n_below - first_tie)
        ).otherwise(n_below),
        last_tie=when(is_tie, n_below - 1).otherwise(n_below),
        last_block=coalesce(array_size("cuts"), lit(0)),
    )
    return BlockPartitioning(assigned_df.drop("cuts", "n_below"), any_split=True)


def split_with_lookback(
    df: DataFrame, order: str, rank: Sequence[str], depth: int
) -> DataFrame:
    """Split hot regions by ``order`` and replicate lookback rows from earlier blocks into each block.

    The lookback covers at least the top ``depth`` rows by ``rank`` for every day. Replicas have
    ``is_context`` set, so a block holds its own rows plus a few per calendar day. Among blocks
    with equal ``order``, only the last (``last_tie``) receives replicas from the others.
    """
    blocks = split_hot_keys(df, ["region"], order)
    if not blocks.any_split:
        return blocks.rows.drop("last_block")

    block = col("block")
    last_block = col("last_block")
    rank_window = Window.orderBy(*map(desc, rank))
    top_ranked_df = (
        blocks.rows.filter(block < last_block)
        .withColumn(
            "place",
            row_number().over(
                rank_window.partitionBy("region", "report_date", "block")
            ),
        )
        .filter(col("place") <= depth)
    )
    # A row expires after the block by which ``depth`` higher-ranked rows for its day have arrived.
    preceding = rank_window.partitionBy("region", "report_date").rowsBetween(-depth, -1)
    expiry_block = when(
        count("*").over(preceding) == depth, F.max("last_tie").over(preceding)
    ).otherwise(last_block)
    context_df = (
        top_ranked_df.withColumn("until", greatest(expiry_block, "last_tie"))
        .filter(col("until") > block)
        .withColumn(
            "block", explode(sequence(greatest(block + 1, "last_tie"), "until"))
        )
        .withColumn("is_context", lit(True))
    )
    return blocks.rows.unionByName(context_df.drop("place", "until")).drop("last_block")


def _sample_range_bounds(
    df: DataFrame, key: Sequence[str], order: str
) -> pa.Table | None:
    """Return the hot keys with their sorted range bounds (``cuts``), sampled as in a range partitioner.

    The sample and bounds scale with the number of shuffle partitions rather than the data size, so the
    bounds are safe to collect and broadcast.
    """
    spark, n_rows = df.sparkSession, df.count()
    rows_per_block = max(
        get_hot_key_threshold(spark),
        n_rows // (_BLOCKS_PER_PARTITION * get_shuffle_parallelism(spark)),
    )
    if n_rows < 2 * rows_per_block:
        return None
    samples_per_block = min(SAMPLES_PER_PARTITION, rows_per_block)
    bounds = F.filter(
        "seen", lambda _, index: (index > 0) & (index % samples_per_block == 0)
    )
    return (
        df.select(*key, order)
        .sample(samples_per_block / rows_per_block, seed=0)
        .groupBy(*key)
        .agg(sort_array(collect_list(order)).alias("seen"))
        .filter(array_size("seen") >= 2 * samples_per_block)
        .select(*key, bounds.alias("cuts"))
        .toArrow()
    )
