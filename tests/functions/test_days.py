from datetime import UTC, date, datetime, timedelta

from pyspark.sql.functions import array, col

from tests.builders import day, evaluate_expression
from wardcast.functions import days

SATURDAY = day(6)
ONE_MICROSECOND = timedelta(microseconds=1)


def test_to_epoch_seconds_handles_dates_before_1970_and_after_2038():
    epoch_seconds = evaluate_expression(
        days.to_epoch_seconds("d"), "d date", [date(1969, 12, 31), date(2040, 1, 1)]
    )
    assert epoch_seconds == [-86400, 2208988800]


def test_weeks_start_on_saturday():
    week_starts = evaluate_expression(
        days.week_start("d"), "d date", [day(5), day(6), day(12), date(1969, 12, 26)]
    )
    assert week_starts == [day(-1), SATURDAY, SATURDAY, date(1969, 12, 20)]


def test_saturday_noon_run_cutoff_is_inclusive():
    noon = datetime(2024, 1, 6, 12, tzinfo=UTC)
    run_dates = array(days.last_run_date("t"), days.next_run_date("t"))
    actual = evaluate_expression(
        run_dates, "t timestamp", [noon - ONE_MICROSECOND, noon, noon + ONE_MICROSECOND]
    )
    assert actual == [[day(-1), SATURDAY], [SATURDAY, SATURDAY], [SATURDAY, day(13)]]


def test_hour_and_date_truncation_use_utc():
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    assert evaluate_expression(
        days.hour_start("t"), "t timestamp", [epoch, epoch - ONE_MICROSECOND]
    ) == [epoch, epoch - timedelta(hours=1)]
    assert evaluate_expression(
        days.to_utc_date("t"), "t timestamp", [epoch, epoch - ONE_MICROSECOND]
    ) == [epoch.date(), date(1969, 12, 31)]


def test_file_names_round_trip():
    dates = [date(1, 1, 1), date(2024, 2, 29), date(9999, 12, 31)]
    names = evaluate_expression(days.file_name(col("d")), "d date", dates)
    assert names[1] == "regions-20240229.csv"
    assert (
        evaluate_expression(days.parse_file_date(col("name")), "name string", names)
        == dates
    )


def test_invalid_file_names_parse_to_null():
    names = [
        "regions-20230229.csv",
        "regions-20240101.CSV",
        "regions-20240101.csv\n",
        "old/regions-20240101.csv",
    ]
    assert set(
        evaluate_expression(days.parse_file_date(col("name")), "name string", names)
    ) == {None}


def test_catch_up_range_for_each_day_of_week():
    expected_ends = {22: 11, 23: 13, 24: 15, 25: 17, 26: 19, 27: 21, 28: 23}
    for as_of, end in expected_ends.items():
        assert days.catch_up_range(day(as_of)) == (day(as_of - 28), day(end))


def test_trailing_week_excludes_as_of_date():
    assert days.trailing_week(day(24)) == (day(17), day(23))
