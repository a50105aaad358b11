"""A stream that fails after its writes, but before Spark commits the batch, must not produce duplicates."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.builders import (
    NOON,
    event,
    make_daily_file_row,
    make_report_line,
    poll,
    make_topic_record,
    make_report,
    make_history_row,
    write_table,
)
from tests.checking import assert_matches_sql, to_sorted_rows, get_reference_sql
from wardcast.streaming import fitting, landing, monitoring, publishing, replay

# (day, count) pairs, including a late arrival, a duplicate and a correction.
ARRIVALS = [(1, 10), (3, 60), (4, 70), (2, 20), (3, 60), (3, 9)]
TEXTS = [
    make_report(("1", day_offset, count), ("2", day_offset, "bad"))
    for day_offset, count in ARRIVALS
]
HISTORY = [
    make_history_row(0, "01", 1, 10, message_seq=0),
    make_history_row(1, "02", 3, 60, message_seq=1),
    make_history_row(2, "01", 4, 70, message_seq=60),
    make_history_row(3, "01", 2, 20, message_seq=61),
    make_history_row(4, "01", 1, 11, message_seq=62),
    make_history_row(5, "02", 2, 9, message_seq=130),
]


@pytest.fixture(scope="module")
def few_rows(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("few-rows")
    write_table(
        folder,
        "topic_records",
        [make_topic_record(offset, text) for offset, text in enumerate(TEXTS)],
    )
    write_table(
        folder,
        "shipper_events",
        [*(event(n, text) for n, text in enumerate(TEXTS)), (9, NOON, None)],
    )
    write_table(
        folder,
        "weekly_polls",
        [poll(1, *TEXTS[:3]), poll(2, *TEXTS[3:]), (3, "north", NOON, None)],
    )
    write_table(
        folder,
        "daily_files",
        [make_daily_file_row(n, 1, text) for n, text in enumerate(TEXTS)],
    )
    write_table(
        folder, "report_lines", [make_report_line(n // 2, "1", 1, 5) for n in range(8)]
    )
    write_table(folder, "region_features", [])
    return write_table(folder, "stats_history", HISTORY)


@pytest.fixture(autouse=True)
def second_batch_dies_once(monkeypatch):
    """Fail the second micro-batch once after its writes complete, then restart the query."""
    failed_batches = []
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_failure(writer, process_batch):
        def process_then_fail_once(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1 and not failed_batches:
                failed_batches.append(batch_id)
                raise ConnectionError

        return original_foreach_batch(writer, process_then_fail_once)

    def replay_with_restart(spark, data_dir, table, order, runs, start):
        def start_with_retry(stream):
            try:
                (query := start(stream)).awaitTermination()
                return query
            except StreamingQueryException:
                return start(stream)

        replay.replay(spark, data_dir, table, order, runs, start_with_retry)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_failure)
    for module in (fitting, landing, monitoring, publishing):
        monkeypatch.setattr(module, "replay", replay_with_restart)
    yield
    assert failed_batches


@pytest.mark.parametrize(
    "job",
    [
        fitting.stream_trend_append,
        fitting.resume_trend_append,
        fitting.weekly_incremental_run,
        fitting.events_to_dashboard,
        fitting.stream_event_time_fit,
        fitting.stream_stateful_fit,
        landing.stream_file_ingest,
        landing.stream_label_reports,
        monitoring.stream_dashboard_sums,
        monitoring.stream_late_rows,
        monitoring.stream_silent_regions,
        monitoring.stream_ingest_counters,
        publishing.stream_dedup_messages,
    ],
)
def test_batch_retry_is_idempotent(spark, few_rows, job):
    assert_matches_sql(job(spark, few_rows, runs=2), get_reference_sql(job), few_rows)


def test_batch_retry_does_not_publish_duplicates(spark, few_rows):
    outcomes = publishing.publish_weekly_polls(spark, few_rows, runs=3).select(
        "poll_id", "element_no", "outcome"
    )
    published = [
        (poll_id, element_no, "published")
        for poll_id in (1, 2)
        for element_no in (1, 2, 3)
    ]
    assert to_sorted_rows(outcomes) == [*published, (3, 0, "malformed")]
