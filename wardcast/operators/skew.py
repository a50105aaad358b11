"""Mitigate data skew so that a hot key does not overload a single task.

``spark.wardcast.hotKeyRows`` is the row count below which a key is never split,
``spark.wardcast.hotRegions`` optionally lists the hot regions, and ``spark.wardcast.broadcastRows`` is the
maximum number of region codes to broadcast. These settings affect how work is distributed, never the results.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

HOT_KEY_ROWS_CONF = "spark.wardcast.hotKeyRows"
HOT_REGIONS_CONF = "spark.wardcast.hotRegions"
BROADCAST_ROWS_CONF = "spark.wardcast.broadcastRows"

# Number of sampled rows that represent one task's worth of a key. A key with twice as many is hot.
SAMPLES_PER_PARTITION = 32

_MAX_LISTED_REGIONS = 1_000
_MAX_SALTED_KEYS = 10_000


def preaggregate_hot_regions(
    df: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate`` to the rows of hot regions to avoid skew in a later shuffle by region.

    ``aggregate`` must reduce its input to a few rows per region and day. It costs an extra shuffle, which
    the other regions skip. Hot regions are detected by sampling unless they are configured explicitly.
    If there are too many to list, all rows are aggregated.
    """
    hot_regions = _detect_hot_regions(df)
    if not hot_regions:
        return df
    if len(hot_regions) > _MAX_LISTED_REGIONS:
        return aggregate(df)
    is_hot = col("region").isin(hot_regions)
    return df.filter(~is_hot).unionByName(aggregate(df.filter(is_hot)))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    *,
    left_id: str,
    right_id: str | None = None,
    condition: Column | None = None,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting the keys with the most row pairs to spread them across tasks.

    A hot key's left rows are salted by a hash of ``left_id`` and its right rows are replicated for every
    salt. In an inner join with a ``right_id``, the key's larger side is salted instead. A capped list
    of the hottest keys is broadcast; all other keys join unsalted. Building that list takes an extra
    scan of the join keys on both sides.
    """
    spark, join_key = left.sparkSession, list(key)
    salt_counts = _compute_salt_counts(
        left, right, key, may_salt_right=bool(right_id) and how == "inner"
    ).toArrow()
    if salt_counts.num_rows:
        hot_keys = broadcast(spark.createDataFrame(salt_counts))
        left = _with_salt(
            left.join(hot_keys, join_key, "left"), col("salts_left"), left_id
        )
        right = _with_salt(
            right.join(hot_keys, join_key, "left"),
            ~col("salts_left"),
            right_id or key[0],
        )
        join_key.append("salt")

    right_aliases = {name: f"right_{name}" for name in join_key}
    join_conditions = [col(name) == col(alias) for name, alias in right_aliases.items()]
    if condition is not None:
        join_conditions.append(condition)
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop("salt", *right_aliases.values())


def join_regions(df: DataFrame, regions: DataFrame, n_regions: int) -> DataFrame:
    """Join stored rows to ``regions``, using a broadcast join if it is small and a salted join otherwise.

    ``regions`` must be narrow, with one row per region and at most ``n_regions`` rows.
    """
    if n_regions <= get_broadcast_threshold(df.sparkSession):
        return df.join(broadcast(regions), "region")
    id_col = "origin_id" if "origin_id" in df.columns else "report_date"
    return salted_join(df, regions, ["region"], left_id=id_col)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows to broadcast."""
    return int(spark.conf.get(BROADCAST_ROWS_CONF, "1000000"))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the number of rows per key that a task can process without becoming a straggler."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, "50000"))


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks a shuffle can be distributed across."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def _detect_hot_regions(df: DataFrame) -> list[str]:
    if (
        configured_regions := df.sparkSession.conf.get(HOT_REGIONS_CONF, None)
    ) is not None:
        return configured_regions.replace(",", " ").split()
    threshold = get_hot_key_threshold(df.sparkSession)
    expected_samples = min(SAMPLES_PER_PARTITION, threshold)
    sample_counts = (
        df.select("region")
        .sample(expected_samples / threshold, seed=0)
        .groupBy("region")
        .count()
    )
    return [
        region
        for region, _ in sample_counts.filter(
            col("count") >= 2 * expected_samples
        ).take(_MAX_LISTED_REGIONS + 1)
    ]


def _compute_salt_counts(
    left: DataFrame, right: DataFrame, key: Sequence[str], may_salt_right: bool
) -> DataFrame:
    spark = left.sparkSession
    tagged_keys = left.select(*key, lit(True).alias("is_left")).union(
        right.select(*key, lit(False))
    )
    n_left = count_if("is_left")
    n_right = count_if(~col("is_left"))
    n_pairs = greatest(n_left, lit(1.0)) * greatest(n_right, lit(1.0))
    should_salt_left = n_left >= n_right if may_salt_right else lit(True)
    n_salted_rows = when(should_salt_left, n_left).otherwise(n_right)
    n_salts = least(
        ceil(n_pairs / get_hot_key_threshold(spark)),
        n_salted_rows,
        lit(get_shuffle_parallelism(spark)),
    )
    return (
        tagged_keys.groupBy(*key)
        .agg(
            n_salts.cast("int").alias("n_salts"),
            should_salt_left.alias("salts_left"),
            n_pairs.alias("n_pairs"),
        )
        .filter(col("n_salts") > 1)
        .orderBy(desc("n_pairs"))
        .drop("n_pairs")
        .limit(_MAX_SALTED_KEYS)
    )


def _with_salt(df: DataFrame, is_salted: Column, id_col: str) -> DataFrame:
    n_salts = coalesce("n_salts", lit(1))
    row_salt = array(pmod(F.hash(id_col), n_salts))
    all_salts = sequence(lit(0), n_salts - 1)
    return df.withColumn(
        "salt", explode(when(is_salted, row_salt).otherwise(all_salts))
    ).drop("n_salts", "salts_left")
