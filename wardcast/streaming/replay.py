"""Replay a table from a data directory through a streaming job."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from wardcast.sources.inputs import read_input, stream_input, stream_folder
from wardcast.sources.scratch import Scratch


def replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    order: str,
    runs: int,
    start: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Run the streaming query created by ``start`` over the whole table.

    A single run streams the table in place. Otherwise the rows are written to a landing directory in up to
    ``runs`` consecutive ranges of ``order``, and the job resumes from its checkpoint after each. This keeps
    batches small for an archive whose files are not in arrival order. Rows with the same ``order`` value
    fall in the same range.
    """
    if runs == 1:
        start(stream_input(spark, data_dir, table)).awaitTermination()
        return
    with Scratch(spark, "replay") as scratch:
        landing_dir = scratch.path("landing")
        for chunk in _split_into_ranges(
            read_input(spark, data_dir, table), order, runs
        ):
            chunk.write.mode("append").parquet(landing_dir)
            start(stream_folder(spark, landing_dir, table)).awaitTermination()


def _split_into_ranges(rows: DataFrame, order: str, n_ranges: int) -> list[DataFrame]:
    (bounds,) = rows.select(
        percentile_approx(
            order, [step / n_ranges for step in range(1, n_ranges)], 10 * n_ranges
        )
    ).first()
    chunks = []
    for bound in sorted(set(bounds or ())):
        chunks.append(rows.filter(col(order) <= bound))
        rows = rows.filter(col(order) > bound)
    return [*chunks, rows]
