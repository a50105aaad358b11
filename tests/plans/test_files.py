from tests.builders import (
    day,
    make_daily_file_row,
    make_df,
    make_topic_record,
    make_report,
    write_table,
)
from tests.checking import to_sorted_rows
from wardcast.plans.files import backfill, skipped_days_table, trailing_week_answers
from wardcast.plans.ingest import quarantine_records
from wardcast.sources import stores

# A Wednesday, whose backfill window covers days -4 to 15.
AS_OF = day(24)


def test_backfill_skips_bad_files_and_rerun_overwrites_same_days(spark, tmp_path):
    store = stores.fitted_table(spark, f"{tmp_path}/store")
    quarantine = stores.text_quarantine(spark, f"{tmp_path}/bad")
    skipped_days = skipped_days_table(spark, f"{tmp_path}/skipped")

    def run_backfill(as_of, *fetches) -> list[tuple]:
        backfill(
            make_df("daily_files", fetches), as_of, store, quarantine, skipped_days
        )
        return sorted(
            store.read().select("report_date", "region", "hospitalized").collect()
        )

    before_window = make_daily_file_row(1, -5, make_report(("1", -5, 1)))
    after_window = make_daily_file_row(2, 16, make_report(("1", 16, 1)))
    bad_files = make_daily_file_row(3, 2, "no header"), make_daily_file_row(
        4, 3, None, status=404
    )
    run_backfill(day(10), before_window)
    stored_rows = run_backfill(
        AS_OF,
        before_window,
        after_window,
        *bad_files,
        make_daily_file_row(
            5, 1, make_report(("1", 1, 10), ("2", 1, 20), ("x", 1, 30))
        ),
    )
    assert stored_rows == [(day(-5), "01", 1), (day(1), "01", 10), (day(1), "02", 20)]
    assert run_backfill(
        AS_OF, *bad_files, make_daily_file_row(6, 1, make_report(("1", 1, 11)))
    ) == [(day(-5), "01", 1), (day(1), "01", 11)]

    reasons = dict(skipped_days.read().select("file_date", "reason").collect())
    assert reasons == {
        day(day_num): "not_fetched" for day_num in range(-4, 16) if day_num != 1
    } | {day(2): "unusable"}
    assert to_sorted_rows(
        quarantine.read().select("origin_id", "line_no", "reason")
    ) == [(3, 0, "text"), (5, 3, "code")]


def test_backfill_rerun_clears_day_whose_file_became_unusable(spark, tmp_path):
    store = stores.fitted_table(spark, f"{tmp_path}/store")
    error_tables = stores.text_quarantine(spark, f"{tmp_path}/bad"), skipped_days_table(
        spark, f"{tmp_path}/skipped"
    )
    fetches = [
        make_daily_file_row(day_num, day_num, make_report(("1", day_num, 10 * day_num)))
        for day_num in (1, 2, 3)
    ]
    for file_rows in (fetches, [*fetches, make_daily_file_row(4, 2, "no header")]):
        backfill(make_df("daily_files", file_rows), AS_OF, store, *error_tables)
    assert to_sorted_rows(store.read().select("report_date", "hospitalized")) == [
        (day(1), 10),
        (day(3), 30),
    ]


def test_feed_with_no_files_in_trailing_week_returns_empty_response(spark, tmp_path):
    fetches = [
        make_daily_file_row(1, 17, "stale"),
        make_daily_file_row(2, 17, "a"),
        make_daily_file_row(3, 23, "b"),
        make_daily_file_row(4, 24, "c"),
    ]
    fetches += [make_daily_file_row(5, 1, "d", feed="south")]
    assert to_sorted_rows(
        trailing_week_answers(spark, write_table(tmp_path, "daily_files", fetches))
    ) == [
        ("north", AS_OF, ["a", "b"], [day(day_num) for day_num in range(18, 23)]),
        ("south", AS_OF, [], [day(day_num) for day_num in range(17, 24)]),
    ]


def test_quarantine_retains_raw_payload_for_replay(spark, tmp_path):
    quarantine = stores.text_quarantine(spark, str(tmp_path))
    # The undecodable value is synthetic.
    records = [
        make_topic_record(1, make_report(("1", 1, 5), ("x", 1, 5))),
        make_topic_record(2, "no header"),
        (3, None, b"\xff", None),
    ]
    for _ in range(2):
        quarantine_records(make_df("topic_records", records), quarantine)
    assert to_sorted_rows(
        quarantine.read().select("origin_id", "line_no", "reason", "raw")
    ) == [
        (1, 2, "code", make_report(("x", 1, 5)).encode()),
        (2, 0, "text", b"no header"),
        (3, 0, "envelope", b"\xff"),
    ]
