"""Multi-stage shuffle of Arrow records from many map tasks to many numbered targets.

With one shuffle row per map task and target, the row count would grow quadratically with the input. Instead, each
task bundles its records into one row per bucket (``lane``) of consecutive targets, and the number of buckets is
bounded. When a bucket is too large for one task, an additional shuffle splits it into smaller buckets.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, floor, spark_partition_id

from wardcast.llm.arrays import bytes_of, run_offsets
from wardcast.llm.execution import batch_by_size

BUNDLE_SCHEMA = "part int, lane int, parcels binary"

_MAX_LANES = 512
_TARGETS_PER_TASK = 6
_BUNDLE_BUFFER_BYTES = 2**23


class ShuffleRouter:
    """Routes records by the target ID in column ``key``. Each range of ``n_targets`` consecutive IDs forms a part."""

    def __init__(self, spark: SparkSession, key: str, n_targets: int):
        self.key, self.n_targets = key, n_targets
        self.n_tasks = max(
            math.ceil(n_targets / _TARGETS_PER_TASK),
            min(n_targets, spark.sparkContext.defaultParallelism),
        )
        # Number of tasks per bucket at each shuffle stage.
        self._spans = [math.ceil(self.n_tasks / _MAX_LANES)]
        while self._spans[-1] > 1:
            self._spans.append(math.ceil(self._spans[-1] / _MAX_LANES))

    def bundled(
        self, batches: Iterable[pa.RecordBatch], hop: int = 0
    ) -> Iterator[pa.RecordBatch]:
        """Group records by part and bucket, and serialize them into ``BUNDLE_SCHEMA`` rows."""
        for buffered in batch_by_size(filter(len, batches), _BUNDLE_BUFFER_BYTES):
            batch = pa.concat_batches(buffered).sort_by(self.key)
            parts, targets = np.divmod(
                batch[self.key].to_numpy().astype(np.int64), self.n_targets
            )
            buckets = targets * self.n_tasks // self.n_targets // self._spans[hop]
            boundaries = run_offsets(parts * self.n_tasks + buckets)
            yield pa.record_batch(
                {
                    "part": parts[boundaries[:-1]].astype(np.int32),
                    "lane": buckets[boundaries[:-1]].astype(np.int32),
                    "parcels": [
                        _serialize_ipc(batch[start:end])
                        for start, end in pairwise(boundaries.tolist())
                    ],
                }
            )

    def delivered(
        self, bundles_df: DataFrame, part: int, beside: DataFrame | None = None
    ) -> DataFrame:
        """Repartition one part's bundles so that each target's records and ``beside`` rows share a partition."""
        bundles_df = bundles_df.filter(col("part") == part)
        for hop, tasks_per_bucket in enumerate(self._spans[:-1], 1):
            salted_df = bundles_df.withColumn(
                "lane",
                col("lane") * tasks_per_bucket
                + spark_partition_id() % tasks_per_bucket,
            )
            salted_df = salted_df.repartitionById(
                math.ceil(self.n_tasks / tasks_per_bucket) * tasks_per_bucket, "lane"
            )
            bundles_df = salted_df.mapInArrow(
                partial(self._split, hop=hop), BUNDLE_SCHEMA
            )
        if beside is not None:
            bucket = expr(
                f"int(bigint({self.key}) % {self.n_targets} * {self.n_tasks} div {self.n_targets})"
            )
            beside = beside.filter(
                floor(col(self.key) / self.n_targets) == part
            ).withColumn("lane", bucket)
            bundles_df = bundles_df.unionByName(beside, allowMissingColumns=True)
        return bundles_df.repartitionById(self.n_tasks, "lane")

    def by_target(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one batch per target from a partition of the ``delivered`` output, ordered by target ID."""
        if records := list(_deserialize_bundles(batches)):
            records = pa.Table.from_batches(records)
            targets = records[self.key].to_numpy()
            for target in np.unique(targets):
                yield pa.concat_batches(records.filter(targets == target).to_batches())

    def _split(
        self, batches: Iterator[pa.RecordBatch], hop: int
    ) -> Iterator[pa.RecordBatch]:
        return self.bundled(_deserialize_bundles(batches), hop)


def _serialize_ipc(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_bundles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = bytes_of(batch["parcels"].drop_null())
        for start, end in pairwise(offsets.tolist()):
            yield from pa.ipc.open_stream(pa.py_buffer(data[start:end]))
