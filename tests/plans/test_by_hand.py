"""Hand-computed expected results for jobs otherwise checked against SQL that could contain the same bugs."""

import pytest

from tests.builders import (
    HEADER,
    NOON,
    day,
    make_daily_file_row,
    make_report_line,
    polygon,
    rectangle,
    make_report,
    make_history_row,
    make_feature_row,
)
from tests.builders import write_table
from tests.checking import sort_rows, to_sorted_rows
from wardcast.catalog import discover_dataset_jobs
from wardcast.schema import REPORT_FIELDS

SQUARE = polygon(rectangle(0, 0, 1, 1))


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given tables. All three metrics have equal counts, so only one metric's rows are returned."""

    def run_job(job_name: str, **tables: list[tuple]) -> list[tuple]:
        for table, rows in tables.items():
            write_table(tmp_path, table, rows)
        result_df = discover_dataset_jobs()[job_name](spark, str(tmp_path))
        return to_sorted_rows(
            result_df.filter("metric = 'hospitalized'").drop("metric")
            if "metric" in result_df.columns
            else result_df
        )

    return run_job


def history(*reports: tuple[str, int, int | None]) -> list[tuple]:
    return [make_history_row(row_id, *fields) for row_id, fields in enumerate(reports)]


def view(
    view_id: int, regions=None, first=None, last=None, extent=(1.0, 1.0, 2.0, 2.0)
) -> tuple:
    return view_id, NOON, extent, regions, first and day(first), last and day(last)


def test_header_drift(run):
    bodies = [
        make_report(("1", 1, 5)),
        f'{HEADER},"note"\n',
        "no header",
        make_report(("1", 1, 5), ("x", 1, 5)),
    ]
    assert run(
        "csv_header_drift",
        daily_files=[make_daily_file_row(n, 1, body) for n, body in enumerate(bodies)],
    ) == [
        ("north", 0, 3, [*REPORT_FIELDS], [], 2, 3),
        ("north", 1, 1, [*REPORT_FIELDS, "note"], ["note"], 1, 0),
    ]


def test_column_types(run):
    body = f'{HEADER}\nsoon, 1 ,"7",1.5,,1.\nlater,-2,8,2,,\nragged,x'
    profiles = [
        ("text", 2, 0),
        ("integer", 2, 0),
        ("integer", 2, 0),
        ("decimal", 2, 0),
        ("empty", 0, 2),
        ("text", 1, 1),
    ]
    expected = [
        (1, position, name, *profile)
        for position, (name, profile) in enumerate(zip(REPORT_FIELDS, profiles), 1)
    ]
    assert (
        run("csv_column_types", daily_files=[make_daily_file_row(1, 1, body)])
        == expected
    )


def test_reconciliation(run):
    files = [
        make_daily_file_row(
            1, 1, make_report(("1", 1, 9), ("2", 1, 6), ("3", 1, 7), ("1", 9, 1))
        ),
        make_daily_file_row(2, 1, make_report(("1", 1, 5))),
    ]
    history_rows = history(("01", 1, 5), ("02", 1, None), ("04", 1, 8), ("01", 2, 1))
    assert run(
        "reconcile_files_with_store", daily_files=files, stats_history=history_rows
    ) == [
        ("02", day(1), "different", 6, 6, 6, None, None, None),
        ("03", day(1), "missing_in_store", 7, 7, 7, None, None, None),
        ("04", day(1), "missing_in_files", None, None, None, 8, 8, 8),
    ]


def test_missing_files(run):
    files = [
        make_daily_file_row(1, 1, "x"),
        make_daily_file_row(2, 2, None, 500),
        make_daily_file_row(3, 2, "x", 404),
        make_daily_file_row(4, 2, "", feed="south"),
    ]
    assert run("missing_daily_files", daily_files=files) == [
        ("north", day(2), "regions-20240102.csv", 2, 404),
        ("south", day(1), "regions-20240101.csv", 0, None),
    ]


def test_history_lookup(run):
    history_rows = history(
        *(("01", day_num, day_num) for day_num in range(1, 21)), ("01", 1, None)
    )
    lines = [
        make_report_line(n, code, day_num, 0)
        for n, (code, day_num) in enumerate([("1", 18), ("1", 3), ("2", 3), ("2", 3)])
    ]
    latest_days = list(range(17, 3, -1))
    assert run(
        "history_asof_top14", stats_history=history_rows, report_lines=lines
    ) == [
        (
            "01",
            day(18),
            14,
            [day(day_num) for day_num in latest_days],
            latest_days,
            latest_days,
            latest_days,
        ),
        ("01", day(3), 2, [day(2), day(1)], [2, None], [2, None], [2, None]),
        ("02", day(3), 0, [], [], [], []),
    ]


def test_weekly_summary(run):
    # Days 6, 13 and 27 are Saturdays.
    history_rows = history(
        ("01", 6, 30), ("01", 11, 10), ("01", 12, None), ("01", 13, 25), ("01", 27, 1)
    )
    expected = [
        ("01", day(6), 2, 20.0, 30, 10, None),
        ("01", day(13), 1, 25.0, 25, 25, 15),
    ]
    expected += [("01", day(27), 1, 1.0, 1, 1, None)]
    assert run("weekly_region_summary", stats_history=history_rows) == sort_rows(
        expected
    )


def test_backtest(run):
    # The forecast made on day 1 is a constant 10; the one made on day 2 rises by 10 a day, reaching 90 on day 9.
    actual = run(
        "forecast_backtest",
        stats_history=history(("01", 1, 10), ("01", 2, 20), ("01", 9, 33)),
    )
    assert actual == [
        ("01", 0, 3, 0.0, 0.0, 0.0),
        ("01", 1, 1, 10.0, -10.0, 10.0),
        ("01", 7, 1, 57.0, 57.0, 13.0),
    ]


def test_lookback_selection(run):
    # Day 5 is the only forecast origin. A 3-day fit is flat; a 5-day fit (40 on day 3, slope 10) predicts 130.
    history_rows = history(
        ("01", 1, 0), *(("01", day_num, 50) for day_num in (2, 3, 4, 5)), ("01", 12, 52)
    )
    assert run("lookback_selection", stats_history=history_rows) == [
        ("01", 1, 3, 2, 78)
    ]


def test_arrival_drift(run):
    # Day 3 arrived before day 2, so its prediction was 60 on arrival but is 55 after a rebuild.
    history_rows = history(("01", 1, 10), ("01", 3, 60), ("01", 2, 20), ("02", 1, None))
    assert run("arrival_order_drift", stats_history=history_rows) == [
        ("01", 3, 1, 5, 5),
        ("02", 0, 0, 0, 0),
    ]


def test_weekly_vintages(run):
    # Each row is stored row_id hours after noon on day 1. The weekly runs are at hours 120 and 288.
    arrivals = [(0, "01", 10), (120, "02", 5), (121, "01", 20), (289, "03", 9)]
    history_rows = [
        make_history_row(hour, region, 1, count) for hour, region, count in arrivals
    ]
    expected = [(day(6), day(1), 2, 15, 15, 15), (day(13), day(1), 2, 25, 25, 25)]
    assert run("dashboard_weekly_vintages", stats_history=history_rows) == sort_rows(
        expected
    )


def test_filtered_sums(run):
    history_rows = history(("01", 1, 10), ("01", 2, 20), ("01", 3, 60), ("02", 3, 7))
    views = [
        view(1, ["01", "01", None], first=3),
        view(2, [], 3, 3),
        view(3, ["1"]),
        view(4, None, 3, 2),
    ]
    assert run(
        "dashboard_filtered_sums", stats_history=history_rows, dashboard_views=views
    ) == [
        (1, day(3), 60, 60, 60, 55, 55, 55),
        (2, day(3), 67, 67, 67, 62, 62, 62),
    ]


def test_viewport_counts(run):
    history_rows = history(("01", 1, 0), ("01", 3, 0), ("01", 3, 0), ("01", 8, 0))
    views = [
        view(1),
        view(2, ["01"], 2, 3),
        view(3, first=8),
        view(4, last=7),
        view(5, ["02"]),
        view(6, None, 8, 1),
    ]
    views += [view(7, None, 4, 7), view(8, extent=(5.0, 5.0, 6.0, 6.0))]
    tables = {
        "stats_history": history_rows,
        "dashboard_views": views,
        "region_features": [make_feature_row(1, "01", SQUARE)],
    }
    expected_counts = enumerate([4, 2, 1, 3, 0, 0, 0], 1)
    assert run("viewport_region_counts", **tables) == [
        (view_id, "01", "Regione 01", n) for view_id, n in expected_counts
    ]


def test_unmatched_regions(run):
    history_rows = history(("01", 1, 0), ("02", 1, 0), ("02", 1, 0), ("03", 1, 0))
    shapes = [("01", SQUARE), ("01", None), ("03", None), ("2", None), (None, SQUARE)]
    feature_rows = [
        make_feature_row(feature_id, *shape) for feature_id, shape in enumerate(shapes)
    ]
    expected = [
        ("02", "no_feature", 2, 0),
        ("03", "no_valid_geometry", 1, 1),
        ("2", "no_rows", 0, 1),
    ]
    assert (
        run(
            "unmatched_regions",
            stats_history=history_rows,
            region_features=feature_rows,
        )
        == expected
    )
