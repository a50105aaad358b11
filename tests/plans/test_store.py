import gzip
import json

from tests.builders import (
    day,
    make_df,
    make_report_line,
    to_epoch_seconds,
    make_history_row,
    write_table,
)
from tests.checking import list_data_files, to_sorted_rows, count_shuffled_rows
from wardcast.operators.current import get_current_facts
from wardcast.operators.rolling import with_predictions
from wardcast.plans import store as jobs
from wardcast.plans.ingest import normalize_lines
from wardcast.schema import FITTED_COLUMNS, METRICS, PREDICTIONS
from wardcast.sources import search_index, stores
from wardcast.sources.tables import JsonLines


def make_history_df(reports: list[tuple]):
    return make_df(
        "stats_history",
        [make_history_row(row_id, *report) for row_id, report in enumerate(reports)],
    )


def make_report_lines_df(reports: list[tuple]):
    return make_df(
        "report_lines",
        [make_report_line(line_id, *report) for line_id, report in enumerate(reports)],
    )


def test_appending_same_lines_is_idempotent(spark, tmp_path):
    store = stores.report_log(spark, f"{tmp_path}/store")
    quarantine = stores.line_quarantine(spark, f"{tmp_path}/bad")
    lines_df = make_report_lines_df([("1", 1, 5), ("1", 1, 5), ("1", 2, "five")])
    for _ in range(2):
        jobs.import_history(make_history_df([("01", 1, 5)]), store)
        normalize_lines(lines_df.union(lines_df), store, quarantine)
    assert to_sorted_rows(store.read().select("origin", "origin_id")) == [
        ("history", 0),
        ("new", 0),
        ("new", 1),
    ]
    assert to_sorted_rows(quarantine.read().drop("load")) == [
        (*make_report_line(2, "1", 2, "five"), "count")
    ]


def test_merge_does_not_rewrite_unchanged_partitions(spark, tmp_path):
    store = stores.report_table(spark, f"{tmp_path}/store").create()
    quarantine = stores.line_quarantine(spark, f"{tmp_path}/bad")
    store.replace(
        get_current_facts(make_history_df([("01", 1, 5), ("01", 2, 6), ("02", 2, 7)]))
    )
    first_day_files = list_data_files(
        tmp_path / "store" / "data" / f"report_date={day(1)}"
    )
    lines_df = make_report_lines_df([("1", 1, 5), ("1", 2, ""), ("1", 3, 8)])

    changes_df = jobs.merge_lines(lines_df, store, quarantine)
    assert to_sorted_rows(changes_df.select("report_date", "change")) == [
        (day(2), "updated"),
        (day(3), "inserted"),
    ]
    files_after_merge = list_data_files(tmp_path)
    assert first_day_files < files_after_merge
    assert jobs.merge_lines(lines_df, store, quarantine).isEmpty()
    assert list_data_files(tmp_path) == files_after_merge


def test_merge_shuffles_few_unaffected_rows(spark, tmp_path, no_broadcasts):
    existing_reports = [(str(region), 1, 5) for region in range(10, 3010)]
    write_table(
        tmp_path,
        "stats_history",
        [
            make_history_row(row_id, *report)
            for row_id, report in enumerate(existing_reports)
        ],
    )
    write_table(
        tmp_path,
        "report_lines",
        [make_report_line(1, "10", 1, 6), make_report_line(2, "10", 2, 7)],
    )
    merged_rows = []
    shuffled_row_count = count_shuffled_rows(
        spark,
        lambda: merged_rows.extend(
            jobs.merge_report_lines(spark, str(tmp_path)).collect()
        ),
    )

    assert sorted(row.change for row in merged_rows) == [
        "inserted",
        *["unchanged"] * (len(existing_reports) - 1),
        "updated",
    ]
    # Building the store takes two shuffles: by region and by day.
    assert shuffled_row_count < 2.2 * len(existing_reports)


def test_repair_refits_late_row_and_next_fourteen_and_matches_rebuild(spark, tmp_path):
    store, rebuilt_store = (
        stores.fitted_table(spark, f"{tmp_path}/{name}")
        for name in ("store", "rebuilt")
    )
    existing_reports = [
        ("01", day_num, 100 + day_num) for day_num in range(1, 41) if day_num != 20
    ] + [("02", day_num, day_num**2) for day_num in range(-90, 9, 30)]
    late_reports = [("01", 20, 90_000), ("02", 40, 1)]
    jobs.rebuild(make_history_df(existing_reports), store)
    changes_df = jobs.repair(
        make_report_lines_df(late_reports),
        store,
        stores.line_quarantine(spark, f"{tmp_path}/bad"),
    )

    changed_dates = [
        row.report_date for row in changes_df.filter("region = '01'").collect()
    ]
    assert (min(changed_dates), max(changed_dates)) == (day(20), day(34))
    jobs.rebuild(make_history_df(existing_reports + late_reports), rebuilt_store)
    assert to_sorted_rows(store.read().select(*FITTED_COLUMNS)) == to_sorted_rows(
        rebuilt_store.read().select(*FITTED_COLUMNS)
    )


def test_export_overwrites_previous_output_and_reports_invalid_fields(spark, tmp_path):
    documents = JsonLines(spark, f"{tmp_path}/documents")
    rejected_table = jobs.rejected_documents_table(spark, f"{tmp_path}/rejected")
    history_df = make_history_df([("01", 1, 5), ("02", 1, None)])
    after_2038_df = history_df.filter("region = '01'").withColumn(
        "report_date", history_df.report_date + 6000
    )
    for _ in range(2):
        jobs.export_documents(
            with_predictions(get_current_facts(history_df.union(after_2038_df))),
            documents,
            rejected_table,
        )

    (document,) = (json.loads(line) for (line,) in documents.read().collect())
    dimensions = {
        "date": "2024-01-01",
        "timestamp": to_epoch_seconds(day(1)),
        "region": "01",
        "region_name": "Name",
    }
    assert document == dimensions | dict.fromkeys([*METRICS, *PREDICTIONS], 5)
    assert (
        document.keys()
        == search_index.index_definition()["mappings"]["properties"].keys()
    )
    assert [row.reason for row in sorted(rejected_table.read().collect())] == [
        "timestamp is out of range",
        "home_isolation is missing",
    ]


def test_export_writes_all_documents_compressed(spark, tmp_path):
    documents = jobs.documents_folder(spark, f"{tmp_path}/documents")
    fitted_df = with_predictions(
        get_current_facts(
            make_history_df([("01", day_num, day_num) for day_num in range(500)])
        )
    )
    results_df = jobs.export_documents(
        fitted_df,
        documents,
        jobs.rejected_documents_table(spark, f"{tmp_path}/rejected"),
    )

    compressed = b"".join(
        file.read_bytes() for file in (tmp_path / "documents" / "data").glob("part-*")
    )
    lines = gzip.decompress(compressed).decode().splitlines()
    assert sorted(lines) == sorted(row.document for row in results_df.collect())
    assert len(compressed) < sum(map(len, lines)) / 5
