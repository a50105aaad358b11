import os

import pytest

from tests.builders import (
    HEADER,
    NOON,
    day,
    write_landing_file,
    poll,
    make_topic_record,
    make_report,
    make_history_row,
)
from tests.checking import list_data_files, to_sorted_rows
from wardcast.schema import SchemaMismatch
from wardcast.sources import stores
from wardcast.sources.inputs import stream_folder
from wardcast.streaming import fitting
from wardcast.streaming.intake import BatchStats


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def start(spark, tmp_path, landing):
    """Return a function that starts a fitting job on the landing folder, reusing the same checkpoint."""

    def start_job(
        job, store, table_name="topic_records", files_per_batch=None, **options
    ):
        stream_df = stream_folder(spark, str(landing), table_name, files_per_batch)
        return job(
            stream_df,
            store,
            stores.text_quarantine(spark, f"{tmp_path}/bad"),
            f"{tmp_path}/checkpoint",
            **options,
        )

    return start_job


def trends(store) -> list[tuple]:
    return sorted(
        store.read()
        .select("report_date", "hospitalized", "predicted_hospitalized")
        .collect()
    )


def test_processes_and_counts_all_records_in_batch(spark, tmp_path, landing, start):
    store = stores.fitted_log(spark, f"{tmp_path}/store")
    batch_stats = []
    payloads = [
        make_report(("1", 1, 10)),
        make_report(("1", 2, 20), ("1", 2, "x")),
        "no header",
        make_report(("1", 3, 60)),
    ]
    write_landing_file(
        landing,
        "topic_records",
        [
            *(
                make_topic_record(offset, payload)
                for offset, payload in enumerate(payloads)
            ),
            (9, None, None, NOON),
        ],
    )
    start(
        fitting.start_trend_append, store, report=batch_stats.append
    ).awaitTermination()
    assert trends(store) == [(day(1), 10, 10), (day(2), 20, 20), (day(3), 60, 55)]
    assert batch_stats == [
        BatchStats(
            0, n_records=5, n_rejected_records=2, n_valid_lines=3, n_invalid_lines=1
        )
    ]


def test_parses_freeform_dates_when_enabled(spark, tmp_path, landing, start):
    store = stores.fitted_log(spark, f"{tmp_path}/store")
    date_strings = ["2024-01-01", '"Tue, Jan 2 5pm"', "3 January 2024", "pending"]
    payloads = [
        f"{HEADER}\n{date_string},1,Name,{count},1,1"
        for date_string, count in zip(date_strings, (10, 20, 60, 0))
    ]
    write_landing_file(
        landing,
        "topic_records",
        [make_topic_record(offset, payload) for offset, payload in enumerate(payloads)],
    )
    start(fitting.start_trend_append, store, freeform_dates=True).awaitTermination()
    assert trends(store) == [(day(1), 10, 10), (day(2), 20, 20), (day(3), 60, 55)]
    quarantined_df = stores.text_quarantine(spark, f"{tmp_path}/bad").read()
    assert to_sorted_rows(quarantined_df.select("reason", "raw")) == [
        ("date", payloads[-1].encode())
    ]


def test_empty_batch_writes_no_data_files(spark, tmp_path, landing, start):
    store = stores.fitted_log(spark, f"{tmp_path}/store")
    batch_stats = []
    write_landing_file(landing, "topic_records", [])
    start(
        fitting.start_trend_append, store, report=batch_stats.append
    ).awaitTermination()
    assert batch_stats == [BatchStats(0, 0, 0, 0, 0)]
    assert list_data_files(tmp_path) == list_data_files(landing)


@pytest.mark.parametrize(
    ("job", "table", "last_trend"),
    [
        pytest.param(
            fitting.start_trend_append,
            stores.fitted_log,
            60,
            id="appended rows are never revised",
        ),
        pytest.param(
            fitting.start_event_time_fit,
            stores.fitted_table,
            55,
            id="upserts refit the later days",
        ),
    ],
)
def test_handles_late_data_with_one_file_per_trigger(
    spark, tmp_path, landing, start, job, table, last_trend
):
    store = table(spark, f"{tmp_path}/store")
    batch_stats = []
    for offset, (day_num, count) in enumerate([(1, 10), (3, 60), (2, 20)]):
        os.utime(
            write_landing_file(
                landing,
                "topic_records",
                [make_topic_record(offset, make_report(("1", day_num, count)))],
            ),
            (1 + offset, 1 + offset),
        )
    query = start(
        job,
        store,
        files_per_batch=1,
        every="100 milliseconds",
        report=batch_stats.append,
    )
    query.processAllAvailable()
    query.stop()
    assert [stats.n_records for stats in batch_stats] == [1, 1, 1]
    assert trends(store) == [
        (day(1), 10, 10),
        (day(2), 20, 20),
        (day(3), 60, last_trend),
    ]


def test_out_of_order_record_does_not_overwrite_correction(
    spark, tmp_path, landing, start
):
    store = stores.fitted_table(spark, f"{tmp_path}/store")
    for offset, count in [(1, 11), (3, 11), (2, 99)]:
        write_landing_file(
            landing,
            "topic_records",
            [make_topic_record(offset, make_report(("1", 1, count)))],
        )
        start(fitting.start_event_time_fit, store).awaitTermination()
    assert trends(store) == [(day(1), 11, 11)]


def test_long_running_job_tracks_first_days_and_finds_region_history_after_gap(
    spark, tmp_path, landing, start
):
    store = stores.fitted_log(spark, f"{tmp_path}/store")
    batches = [
        [],
        [],
        [],
        [("2", 1, 5)],
        [("1", 1, 10), ("1", 101, 20)],
        [("1", 201, 60)],
    ]
    for offset, lines in enumerate(batches):
        write_landing_file(
            landing, "topic_records", [make_topic_record(offset, make_report(*lines))]
        )
        start(fitting.start_trend_append, store).awaitTermination()
    assert store.knows_first_days()
    assert trends(store)[-1] == (day(201), 60, 55)


def test_trend_append_rejects_store_with_mismatched_schema(spark, tmp_path, start):
    stores.report_log(spark, f"{tmp_path}/store").create()
    with pytest.raises(SchemaMismatch):
        start(fitting.start_trend_append, stores.fitted_log(spark, f"{tmp_path}/store"))


def test_weekly_run_without_new_data_is_noop(spark, tmp_path, landing, start):
    store = stores.fitted_table(spark, f"{tmp_path}/store")
    write_landing_file(
        landing,
        "weekly_polls",
        [poll(1, make_report(("1", 1, 10)), make_report(("1", 2, 20)))],
    )
    start(fitting.start_weekly_run, store, "weekly_polls").awaitTermination()
    first_run_files = list_data_files(tmp_path)
    start(fitting.start_weekly_run, store, "weekly_polls").awaitTermination()
    assert trends(store) == [(day(1), 10, 10), (day(2), 20, 20)]
    assert list_data_files(tmp_path) == first_run_files


def test_stateful_fit_retains_fifteen_days_per_region(spark, tmp_path, landing):
    trend_log = fitting.current_trend_log(spark, f"{tmp_path}/trends")
    for rows in (
        [
            make_history_row(day_num, "01", day_num, day_num, message_seq=1)
            for day_num in range(1, 41)
        ],
        [make_history_row(99, "01", 25, 900)],
    ):
        write_landing_file(landing, "stats_history", rows)
        stream_df = stream_folder(spark, str(landing), "stats_history")
        fitting.start_stateful_fit(
            stream_df, trend_log, f"{tmp_path}/checkpoint"
        ).awaitTermination()
    assert to_sorted_rows(trend_log.read().drop("load")) == [
        (message_seq, "01", day(40), 15, 40, 40, 40) for message_seq in (1, 99)
    ]
    assert {
        spark.read.parquet(str(state_dir)).count()
        for state_dir in tmp_path.glob("checkpoint/state/*/data")
    } == {15}
