from datetime import datetime, timedelta

import pytest

from tests.builders import (
    NOON,
    day,
    event,
    make_daily_file_row,
    make_df,
    write_landing_file,
    make_report_line,
    poll,
    make_topic_record,
    make_report,
    make_history_row,
)
from tests.checking import to_sorted_rows
from wardcast.cli import main
from wardcast.plans.consolidation import consolidate_sources
from wardcast.sources import stores
from wardcast.sources.inputs import stream_folder
from wardcast.streaming.fitting import start_weekly_run


def at(hours: int, row: tuple) -> tuple:
    """Return the row with its timestamps set to the given number of hours after NOON."""
    return tuple(
        NOON + timedelta(hours=hours) if isinstance(value, datetime) else value
        for value in row
    )


@pytest.fixture
def store(spark, tmp_path):
    return stores.fitted_table(spark, f"{tmp_path}/store")


@pytest.fixture
def quarantine(spark, tmp_path):
    return stores.text_quarantine(spark, f"{tmp_path}/bad")


def test_keeps_latest_record_across_sources_and_quarantines_invalid_input_once(
    store, quarantine
):
    # The malformed inputs are synthetic.
    bad_date_line = (8, NOON, "4 Jan 2024", *make_report_line(8, "1", 4, 40)[3:])
    rows_by_source = {
        # Within a source the highest id takes precedence, even if a lower id arrived later.
        "stats_history": [
            at(9, make_history_row(1, "01", 1, 99)),
            at(-1, make_history_row(2, "01", 1, 98)),
        ],
        "report_lines": [make_report_line(7, "1", 1, 10), bad_date_line, bad_date_line],
        "daily_files": [
            make_daily_file_row(1, 2, make_report(("1", 2, 97))),
            at(9, make_daily_file_row(2, 2, make_report(("1", 2, 96)), status=404)),
        ],
        "topic_records": [
            make_topic_record(5, make_report(("1", 2, 95), ("1", 2, 20), ("1", 2, "x")))
        ],
        "shipper_events": [at(1, event(3, make_report(("1", 3, 30)))), (4, NOON, "{")],
        "weekly_polls": [
            poll(
                6,
                make_report(("1", 3, 94)),
                make_report(("1", 5, 50)).replace(str(day(5)), "5 Jan 2024"),
            )
        ],
    }
    inputs = {name: make_df(name, rows) for name, rows in rows_by_source.items()}
    fitted_df = consolidate_sources(inputs, store, quarantine)
    assert to_sorted_rows(
        fitted_df.select(
            "report_date", "origin", "origin_id", "n_sources", "predicted_hospitalized"
        )
    ) == [
        (day(1), "new", 7, 2, 10),
        (day(2), "topic", 5, 2, 20),
        (day(3), "event", 3, 2, 30),
    ]

    del inputs["shipper_events"], inputs["stats_history"]
    consolidate_sources(inputs, store, quarantine, freeform_dates=True)
    expected_counts = [10, 20, 94, 40, 50]
    assert to_sorted_rows(store.read().select("report_date", "hospitalized")) == list(
        zip(map(day, range(1, 6)), expected_counts)
    )
    expected_quarantined = [
        ("event", 4, "envelope"),
        ("new", 8, "date"),
        ("poll", 6, "date"),
        ("topic", 5, "count"),
    ]
    assert (
        to_sorted_rows(quarantine.read().select("origin", "origin_id", "reason"))
        == expected_quarantined
    )


def test_weekly_run_after_consolidation_does_not_restore_superseded_report(
    spark, tmp_path, store, quarantine
):
    write_landing_file(
        tmp_path / "polls",
        "weekly_polls",
        [poll(1, make_report(("1", 1, 99), ("1", 2, 98)))],
    )
    write_landing_file(
        tmp_path / "events",
        "shipper_events",
        [at(1, event(0, make_report(("1", 1, 10), ("1", 2, 97))))],
    )
    options = {
        "weekly-polls": "polls",
        "shipper-events": "events",
        "store": "store",
        "quarantine": "bad",
    }
    main(
        [
            "join-sources",
            *(f"--{option}={tmp_path / name}" for option, name in options.items()),
        ],
        spark,
    )

    write_landing_file(
        tmp_path / "polls",
        "weekly_polls",
        [at(2, poll(2, make_report(("1", 2, 20), ("1", 3, 60))))],
    )
    polls_df = stream_folder(spark, f"{tmp_path}/polls", "weekly_polls")
    start_weekly_run(
        polls_df, store, quarantine, f"{tmp_path}/checkpoint"
    ).awaitTermination()
    expected = [(day(1), "event", 10), (day(2), "poll", 20), (day(3), "poll", 55)]
    assert (
        to_sorted_rows(
            store.read().select("report_date", "origin", "predicted_hospitalized")
        )
        == expected
    )


def test_raises_when_no_sources_are_given(store, quarantine):
    with pytest.raises(ValueError, match="one or more"):
        consolidate_sources({}, store, quarantine)
