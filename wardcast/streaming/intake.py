"""Shared ingestion logic for report streams: parse, quarantine, write and report stats for each batch."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardcast.operators.reports import (
    line_count_aggregates,
    get_rejected_lines,
    get_valid_lines,
)
from wardcast.operators.shaping import ensure_min_partitions
from wardcast.sources.logs import AppendLog
from wardcast.streaming.batches import MicroBatch, start_foreach_batch
from wardcast.streaming.ordering import StreamOrdering

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchStats:
    """Record and line counts for one batch. Valid lines are stored and everything else is quarantined."""

    batch: int
    n_records: int
    n_rejected_records: int
    n_valid_lines: int
    n_invalid_lines: int


BatchStatsCallback = Callable[[BatchStats], None]


def log_report(report: BatchStats) -> None:
    log.info("%s", report)


def start_ingestion(
    stream_df: DataFrame,
    order: StreamOrdering,
    parse_lines: Callable[[DataFrame], DataFrame],
    store: Callable[[DataFrame, MicroBatch], None],
    quarantine: AppendLog,
    checkpoint: str,
    every: str | None,
    report: BatchStatsCallback,
) -> StreamingQuery:
    """Parse each batch once and call ``store`` with its valid lines, if any.

    ``parse_lines`` takes the stream's rows and returns the output of ``parse_report_lines``.
    """
    quarantine.create()

    def process_batch(batch: MicroBatch) -> None:
        lines_df = batch.scratch.materialize(
            parse_lines(ensure_min_partitions(batch.rows))
        )
        stats = BatchStats(
            batch.number, **lines_df.agg(*line_count_aggregates()).first().asDict()
        )
        if stats.n_rejected_records or stats.n_invalid_lines:
            quarantine.append(get_rejected_lines(lines_df), batch.token)
        if stats.n_valid_lines:
            store(get_valid_lines(lines_df), batch)
        report(stats)

    return start_foreach_batch(stream_df, process_batch, checkpoint, every, order=order)
