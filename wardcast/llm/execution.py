"""Execution helpers for operators: size-bounded batches, intermediate tables and skew-aware joins."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import broadcast, desc
from pyspark.sql.types import StructType

from wardcast.llm.arrays import run_offsets
from wardcast.operators.skew import get_broadcast_threshold, get_shuffle_parallelism
from wardcast.session import changed_settings
from wardcast.sources.folders import Folder
from wardcast.sources.scratch import Scratch

# Process texts in slices of this size so that the derived arrays fit in the CPU cache.
SLICE_BYTES = 2**19

_MAX_BROADCAST_KEYS = 100_000
_WRITE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Once a table is written, its upstream shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


class Workspace(Scratch):
    """Scratch space for corpus-sized steps that cleans up shuffle files as soon as each step completes."""

    def materialize(self, df: DataFrame) -> DataFrame:
        with changed_settings(df.sparkSession, _WRITE_CONF):
            return super().materialize(df)

    def write(self, writer: DataFrameWriter, name: str) -> Folder:
        """Write like ``materialize``, but with the writer's custom layout, and return the output folder."""
        with changed_settings(self._spark, _WRITE_CONF):
            writer.parquet(self.path(name))
        return Folder(self._spark, self.path(name))


def materialize_for_application(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that an operator's result depends on, keeping its files until the application ends."""
    return Workspace(df.sparkSession, "result").materialize(df)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size together with its class definitions."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    frequency_col: str | None = None,
    how: str = "left",
) -> DataFrame:
    """Join a possibly skewed DataFrame to a materialized lookup table with one row per key.

    A small lookup table is broadcast in full. For a larger one, only the hot keys are broadcast, so the remaining
    shuffle join has no significant skew. ``frequency_col`` names a lookup column with the approximate number of
    rows in ``df`` for each key. If it is omitted, the counts are computed from ``df``.
    """
    key = list(key)
    broadcast_limit = min(get_broadcast_threshold(df.sparkSession), _MAX_BROADCAST_KEYS)
    if lookup_df.count() <= broadcast_limit:
        return df.join(broadcast(lookup_df), key, how)
    key_counts_df = lookup_df if frequency_col else df.groupBy(*key).count()
    hot_keys_df = broadcast(
        key_counts_df.orderBy(desc(frequency_col or "count"), *key)
        .select(*key)
        .limit(max(broadcast_limit // 10, 1))
    )
    hot_joined_df = df.join(hot_keys_df, key, "left_semi").join(
        broadcast(lookup_df.join(hot_keys_df, key, "left_semi")), key, how
    )
    return hot_joined_df.unionByName(
        df.join(hot_keys_df, key, "left_anti").join(lookup_df, key, how)
    )


def map_texts(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Sequence],
    added_schema: str,
    keep: Sequence[str] = ("doc_id",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to each slice of rows and return the ``keep`` columns plus its ``added_schema`` columns."""
    schema = StructType(
        [df.schema[name] for name in keep] + StructType.fromDDL(added_schema).fields
    )
    names = schema.names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, slice_bytes):
            yield pa.record_batch(
                [*(batch[name] for name in keep), *batch_fn(batch)], names=names
            )

    return df.mapInArrow(process_partition, schema)


def slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with roughly ``slice_bytes`` bytes of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 16
        offsets = run_offsets((np.cumsum(sizes) - sizes) // slice_bytes)
        for start, end in zip(offsets, offsets[1:]):
            yield batch.slice(start, end - start)


def batch_by_size[T](
    items: Iterable[T],
    target_size: int,
    size_fn: Callable[[T], int] = lambda item: item.nbytes,
) -> Iterator[list[T]]:
    """Group items into lists, yielding each list as soon as its total size reaches ``target_size``."""
    batch, total_size = [], 0
    for item in items:
        batch.append(item)
        total_size += size_fn(item)
        if total_size >= target_size:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def map_groups(
    df: DataFrame,
    key: str,
    batch_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``batch_fn`` to batches of complete groups, sorted by an integer ``key``. Group sizes must be bounded.

    With many small groups, this is much cheaper than one call per group.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            last_group_start = run_offsets(batch[key].to_numpy())[-2]
            if last_group_start:
                yield batch_fn(batch.slice(0, last_group_start))
            pending = [batch.slice(last_group_start)]
        yield from map(batch_fn, pending)

    # This stage is compute-heavy for its data size, so set the partition count instead of leaving it to AQE.
    return (
        df.repartition(get_shuffle_parallelism(df.sparkSession), key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


class _CloudpickleWrapper:
    def __init__(self, model: object):
        self._model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._model),)
