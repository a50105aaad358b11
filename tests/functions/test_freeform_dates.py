from datetime import date, datetime

import pyarrow.parquet as pq
from dateutil import parser

from tests.builders import NOON, make_df, write_table
from tests.checking import assert_matches_sql, to_sorted_rows
from wardcast.operators.date_recovery import recover_dates
from wardcast.plans.ingest import parse_freeform_dates, readmit_report_lines
from wardcast.plans.shared_sql import LANDED_CTE, REPORT_SELECT_LIST

DATE_FORMATS = [
    "%Y-%m-%d",
    "%Y.%m.%d",
    "%Y%m%d",
    "%m-%d-%Y",
    "%d/%m/%Y",
    "%d.%m.%y",
    "%d %B %Y",
    "%d-%b-%y",
    "%d%b%Y",
    "%B %d, %Y",
    "%a, %d %b %Y",
    "%A %b. %dth %Y",
    "%dth of %B %Y",
    "%Y %b %d",
    "%b %d",
]
TIME_SUFFIXES = [
    "",
    " 17:00",
    " 23:59:59.5",
    " 5 PM",
    " at 11:30 p.m.",
    " 00:10:00 +0100",
    " 17:00:00 UTC",
]


def read(texts: list[str | None]) -> list[tuple]:
    lines_df = make_df(
        "line_id bigint, received_at timestamp, data string",
        [(line_id, NOON, text) for line_id, text in enumerate(texts)],
    )
    return [
        (row.report_date, row.reading)
        for row in sorted(recover_dates(lines_df).collect())
    ]


def parse_with_dateutil(text: str) -> date:
    return parser.parse(text, default=datetime(NOON.year, 1, 1), ignoretz=True).date()


def test_common_date_formats_match_dateutil():
    dates = [date(2023, 12, 5), date(2024, 2, 29), date(1999, 5, 31), date(2024, 9, 13)]
    texts = [
        report_date.strftime(date_format) + suffix
        for report_date in dates
        for date_format in DATE_FORMATS
        for suffix in TIME_SUFFIXES
    ]
    texts += [
        "Tue Dec  5 17:00:00 2023",
        "20231205T170000Z",
        "2023-12-5T17:00",
        "5 Sept 2023",
        "MAY 1ST, 2024",
    ]
    texts += [
        "20240105170000",
        "202401051700",
        "Fri, 05 Jan 2024 17:00:00 +0100 (CET)",
        "5 Jan 2024 17:00 SGT",
    ]
    texts += ["5 Jan 2024 17h30", "17:00 DEC 5 2023"]
    assert dict(zip(texts, (parsed_date for parsed_date, _ in read(texts)))) == {
        text: parse_with_dateutil(text) for text in texts
    }


def test_incomplete_or_invalid_dates_are_marked_unreadable():
    texts = [
        "yesterday",
        "17:00",
        "2024",
        "Jan 2024",
        "30 February 2024",
        "13/13/2024",
        "1704067200",
        "5 Janx 2024",
    ]
    assert set(read(texts)) == {(None, "unreadable")}


def test_reading_column_reports_parse_status():
    statuses = [status for _, status in read(["2024-01-05", "5 Jan 2024", " ", None])]
    assert statuses == ["standard", "recovered", "empty", "empty"]


def test_lines_are_deduplicated_and_recovered_dates_match_dateutil(spark, sample_dir):
    lines = parse_freeform_dates(spark, sample_dir).collect()
    input_ids = pq.read_table(f"{sample_dir}/report_lines.parquet")["line_id"].unique()
    assert sorted(line.line_id for line in lines) == sorted(input_ids.to_pylist())
    recovered_dates = {
        line.data: line.report_date for line in lines if line.reading == "recovered"
    }
    assert recovered_dates and recovered_dates == {
        text: parse_with_dateutil(text) for text in recovered_dates
    }


def test_line_is_readmitted_iff_valid_after_date_normalization(
    spark, data_dir, tmp_path
):
    recovered_ids = {
        row.line_id
        for row in parse_freeform_dates(spark, data_dir).collect()
        if row.reading == "recovered"
    }
    input_lines = to_sorted_rows(pq.read_table(f"{data_dir}/report_lines.parquet"))
    normalized_lines = [
        (*line[:2], str(parse_with_dateutil(line[2])), *line[3:])
        for line in input_lines
        if line[0] in recovered_ids
    ]
    sql = f"WITH {LANDED_CTE} SELECT line_id, {REPORT_SELECT_LIST} FROM landed"
    assert normalized_lines
    assert_matches_sql(
        readmit_report_lines(spark, data_dir),
        sql,
        write_table(tmp_path, "report_lines", normalized_lines),
    )
