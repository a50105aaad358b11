"""Test the contents of the monitoring tables after each micro-batch."""

from datetime import timedelta

import pytest

from tests.builders import NOON, day, write_landing_file, make_history_row
from tests.checking import to_sorted_rows
from wardcast.sources.inputs import stream_folder
from wardcast.streaming import monitoring


@pytest.fixture
def deliver(spark, tmp_path):
    """Write history rows to the landing folder, run a job from its checkpoint, and read its output table."""

    def run_job(start_job, table_factory, *rows):
        write_landing_file(tmp_path / "landing", "stats_history", rows)
        stream_df = stream_folder(spark, f"{tmp_path}/landing", "stats_history")
        table = table_factory(spark, f"{tmp_path}/out")
        start_job(stream_df, table, f"{tmp_path}/checkpoint").awaitTermination()
        return table.read()

    return run_job


def test_daily_totals_sum_latest_rows_and_count_all_rows(deliver):
    def update_totals(*rows) -> list[tuple]:
        totals_df = deliver(
            monitoring.start_daily_totals, monitoring.daily_total_table, *rows
        )
        return to_sorted_rows(
            totals_df.select("report_date", "n_regions", "n_rows", "hospitalized")
        )

    second_day_totals = (day(2), 1, 1, 7)
    assert update_totals(
        make_history_row(5, "01", 1, 10), make_history_row(6, "01", 2, 7)
    ) == [(day(1), 1, 1, 10), second_day_totals]
    assert update_totals(make_history_row(1, "01", 1, 99)) == [
        (day(1), 1, 2, 10),
        second_day_totals,
    ]
    assert update_totals() == [(day(1), 1, 2, 10), second_day_totals]
    assert update_totals(make_history_row(8, "01", 1, None)) == [
        (day(1), 1, 3, None),
        second_day_totals,
    ]
    assert update_totals(make_history_row(9, "02", 1, 0)) == [
        (day(1), 2, 4, 0),
        second_day_totals,
    ]


def test_silence_alert_opens_after_two_days_and_closes_when_region_resumes(deliver):
    def update_alerts(*arrivals: tuple[str, int]) -> list[tuple]:
        rows = [make_history_row(hour, region, 1, 5) for region, hour in arrivals]
        return to_sorted_rows(
            deliver(
                monitoring.start_silence_alerts, monitoring.silence_table, *rows
            ).drop("month")
        )

    assert update_alerts(("01", 0), ("02", 48)) == []
    assert update_alerts(("02", 49)) == [("01", NOON, None, 49 * 3600)]
    assert update_alerts(("01", 60)) == [
        ("01", NOON, NOON + timedelta(hours=60), 60 * 3600)
    ]
