"""Process a stream's rows in id order, regardless of file order.

File order is unreliable, so each micro-batch reads all new files and is then split into id ranges.
The range boundaries and high-water mark are persisted alongside the checkpoint.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile_approx

from wardcast.sources.folders import Folder
from wardcast.sources.scratch import Scratch

ACCEPT_OUT_OF_ORDER = "spark.wardcast.acceptOutOfOrder"


class OutOfOrderError(RuntimeError):
    """Raised when rows arrive with ids at or below the job's committed high-water mark."""


@dataclass(frozen=True)
class _HighWaterMark:
    """The highest id so far per partition, the highest id emitted, and this batch's id shift and range boundaries."""

    highest: dict[str, int] = field(default_factory=dict)
    last: int | None = None
    shift: int = 0
    cuts: list[int] = field(default_factory=list)


@dataclass(frozen=True)
class StreamOrdering:
    """Ordering settings for a stream: its id ``column`` and an approximate ``limit`` on rows per step.

    A ``strict`` job fails on rows whose ids do not exceed all earlier ones. If rows have a ``partition``
    column, ids only need to increase within a partition, and are shifted to increase across batches.
    """

    column: str
    limit: int | None = None
    strict: bool = False

    def steps(
        self, rows: DataFrame, batch_id: int, marks_dir: Folder, scratch: Scratch
    ) -> Iterator[DataFrame]:
        """Yield a micro-batch in consecutive id ranges that are stable across retries."""
        if not (marks_dir / str(batch_id)).exists():
            marks_dir.write_text(
                str(batch_id),
                json.dumps(
                    asdict(
                        self._mark(rows, _read_high_water_mark(marks_dir, batch_id - 1))
                    )
                ),
            )
        mark = _read_high_water_mark(marks_dir, batch_id)
        id_col = col(self.column)
        if "partition" in rows.columns:
            rows = rows.withColumn(self.column, id_col + mark.shift).drop("partition")
        if not mark.cuts:
            yield rows
            return
        rows = scratch.materialize(rows.orderBy(id_col))
        yield rows.filter(id_col <= mark.cuts[0])
        yield from (
            rows.filter((id_col > low) & (id_col <= high))
            for low, high in zip(mark.cuts, mark.cuts[1:])
        )

    def _mark(self, rows: DataFrame, previous: _HighWaterMark) -> _HighWaterMark:
        is_partitioned = "partition" in rows.columns
        if not (self.strict or self.limit or is_partitioned):
            return _HighWaterMark(previous.highest, previous.last)
        partition = col("partition").cast("string") if is_partitioned else lit("0")
        partition_stats = (
            rows.groupBy(partition)
            .agg(F.min(self.column), F.max(self.column), count("*"))
            .collect()
        )
        if not partition_stats:
            return _HighWaterMark(previous.highest, previous.last)

        partitions, min_ids, max_ids, counts = zip(*partition_stats)
        if (
            self.strict
            and rows.sparkSession.conf.get(ACCEPT_OUT_OF_ORDER, "false") != "true"
        ):
            for min_id, previous_max in zip(
                min_ids, map(previous.highest.get, partitions)
            ):
                if previous_max is not None and min_id <= previous_max:
                    hint = f"set {ACCEPT_OUT_OF_ORDER} to true to take it as a later arrival"
                    raise OutOfOrderError(
                        f"{self.column} {min_id} arrived after {previous_max} was handled; {hint}"
                    )

        shift = (
            max(previous.last + 1 - min(min_ids), 0)
            if is_partitioned and previous.last is not None
            else 0
        )
        bounds, n_steps = [], math.ceil(sum(counts) / (self.limit or math.inf))
        if n_steps > 1:
            percentiles = [
                (step - 0.5 / self.limit) / n_steps for step in range(1, n_steps)
            ]
            bounds = [
                *rows.agg(
                    percentile_approx(self.column, percentiles, 100 * n_steps)
                ).first()[0],
                max(max_ids),
            ]
        highest = {
            name: max(max_id, previous.highest.get(name, max_id))
            for name, max_id in zip(partitions, max_ids)
        }
        return _HighWaterMark(
            previous.highest | highest,
            max(max_ids) + shift,
            shift,
            sorted({bound + shift for bound in bounds}),
        )


def _read_high_water_mark(marks_dir: Folder, batch_id: int) -> _HighWaterMark:
    return _HighWaterMark(**json.loads(marks_dir.read_text(str(batch_id)) or "{}"))
