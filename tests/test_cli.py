"""End-to-end tests that chain CLI commands into typical workflows."""

import json
import shlex

import pytest

from tests.builders import (
    day,
    write_landing_file,
    make_report_line,
    polygon,
    make_topic_record,
    rectangle,
    make_report,
    make_history_row,
)
from tests.checking import to_sorted_rows
from tests.plain import predict_trend
from wardcast.cli import main
from wardcast.schema import FITTED_COLUMNS

REPORTS = [
    make_report(("1", day_offset, count))
    for day_offset, count in [(1, 10), (2, 20), (3, 60)]
]
EXPECTED_CHART = [(day(1), 10, 10), (day(2), 20, 20), (day(3), 60, 55)]


@pytest.fixture
def run(spark, tmp_path):
    """Run a command line, expanding ``@`` to the test's temporary directory."""
    return lambda command: main(
        shlex.split(command.replace("@", f"{tmp_path}/")), spark
    )


@pytest.fixture
def written(spark, tmp_path):
    return lambda folder, *columns: to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/{folder}").select(*columns)
    )


def test_log_events_to_chart_and_search_index(spark, tmp_path, run, written):
    (tmp_path / "events").mkdir()
    (tmp_path / "events" / "today.jsonl").write_text(
        "\n".join(json.dumps({"message": text}) for text in REPORTS)
    )
    run(
        "publish-events --source @events --raw --topic @topic --quarantine @bad --checkpoint @publish"
    )
    run("deduplicate --topic @topic --target @distinct --checkpoint @deduplicate")
    run(
        "append-trend --topic @distinct --store @log --quarantine @bad --checkpoint @append"
    )
    run(
        "upsert-trend --topic @distinct --store @table --quarantine @bad --checkpoint @upsert"
    )
    run(
        "events-to-store --source @events --raw --topic @topic2 --store @log2 --checkpoint @both"
    )
    for n, store in enumerate(["@log", "@table", "@log2"]):
        run(f"line-chart --store {store} --target @chart{n}")
        assert (
            written(
                f"chart{n}", "report_date", "hospitalized", "predicted_hospitalized"
            )
            == EXPECTED_CHART
        )

    run("ingest-counters --topic @topic --target @counters --checkpoint @count")
    assert written("counters/data", "n_records", "n_valid_lines") == [(3, 3)]

    # Use a directory of JSON files as a fake search index.
    index_args = """--connector json --options '{"path": "@index"}'"""
    for _ in range(2):
        run(
            f"index-store --store @log {index_args} --quarantine @refused --checkpoint @send"
        )
    documents = spark.read.json(f"{tmp_path}/index", recursiveFileLookup=True)
    assert to_sorted_rows(documents.select("date", "predicted_hospitalized")) == [
        (str(report_date), trend) for report_date, _, trend in EXPECTED_CHART
    ]
    assert documents.select("document_id").distinct().count() == 3


def test_daily_files_to_weekly_responses_to_map(tmp_path, run, written):
    (tmp_path / "files" / "north").mkdir(parents=True)
    for day_offset, text in enumerate(REPORTS, 1):
        (
            tmp_path / "files" / "north" / f"regions-{day(day_offset):%Y%m%d}.csv"
        ).write_text(text)
    run(
        "backfill --source @files --raw --as-of 2024-01-24 --store @caught-up --quarantine @bad --skipped @skipped"
    )
    run("weekly-answers --source @files --raw --target @answers")
    run(
        "weekly-run --source @answers/data --raw --store @store --quarantine @bad --checkpoint @weekly"
    )
    for store in ("caught-up", "store"):
        assert (
            written(
                f"{store}/data", "report_date", "hospitalized", "predicted_hospitalized"
            )
            == EXPECTED_CHART
        )
    run(
        "publish-polls --source @answers/data --raw --topic @topic --quarantine @bad --checkpoint @publish"
    )
    assert written("topic/data", "part_no") == [(1,), (2,), (3,)]

    feature = {
        "properties": {"istat_id": "01"},
        "geometry": json.loads(polygon(rectangle(10, 45, 10.1, 45.01))),
    }
    (tmp_path / "regions.geojson").write_text(json.dumps({"features": [feature]}))
    run(
        "load-features --source @regions.geojson --raw --features @features --quarantine @bad-features"
    )
    run(
        "region-map --store @store --features @features --where 'hospitalized > 10' --target @map"
    )
    assert written("map", "istat_id", "n_rows") == [("01", 2)]
    run("vector-tiles --features @features --target @tiles --zooms 0 4 7 10")
    run(
        "tile-index --store @store --features @features --target @tile-index --zooms 0 4 7 10"
    )
    assert {zoom for (zoom,) in written("tile-index/data", "zoom")} == {0, 4, 7, 10}
    assert written("tiles/data", "zoom", "tile_x", "tile_y") == written(
        "tile-index/data", "zoom", "tile_x", "tile_y"
    )


@pytest.mark.parametrize(
    ("command", "n_rows"),
    [
        ("rebuild --source @history --store @out", 40),
        ("import-history --source @history --store @out", 41),
        ("compact --source @history --target @out", 40),
        ("outlook --source @history --target @out", 14),
        ("train-lead-models --source @history --target @out", 1),
        ("cluster-curves --source @history --centres @out --target @clusters", 1),
        ("current-trends --source @history --target @out --checkpoint @checkpoint", 41),
        ("daily-totals --source @history --target @out --checkpoint @checkpoint", 40),
        ("late-notices --source @history --target @out --checkpoint @checkpoint", 1),
        ("silence-alerts --source @history --target @out --checkpoint @checkpoint", 1),
        ("append-lines --source @lines --store @out --quarantine @bad", 2),
        ("merge-lines --source @lines --store @out --quarantine @bad", 1),
        ("repair --source @lines --store @out --quarantine @bad", 1),
    ],
)
def test_command_writes_expected_row_count(tmp_path, run, written, command, n_rows):
    history = [
        *(
            make_history_row(day_offset, "01", day_offset, day_offset**2)
            for day_offset in range(40)
        ),
        make_history_row(500, "01", 5, 1),
    ]
    write_landing_file(tmp_path / "history", "stats_history", history)
    write_landing_file(
        tmp_path / "lines",
        "report_lines",
        [make_report_line(n, "1", 1, count) for n, count in enumerate([5, 6, "x"])],
    )
    run(command)
    assert len(written("out/data", "*")) == n_rows


def test_append_trend_resumes_on_consolidated_store(tmp_path, run, written):
    # The history IDs exceed the topic offsets, and the duplicates fill the whole 14-row window.
    write_landing_file(
        tmp_path / "history",
        "stats_history",
        [make_history_row(100 + n, "01", 2, 0) for n in range(14)],
    )
    run("import-history --source @history --store @original")
    write_landing_file(
        tmp_path / "topic",
        "topic_records",
        [make_topic_record(1, make_report(("1", 2, 1300), ("1", 3, 500)))],
    )
    run(
        "append-trend --topic @topic --store @original --quarantine @bad --checkpoint @checkpoint"
    )
    run("consolidate --store @original --target @copy")
    assert written("copy/data", *FITTED_COLUMNS) == written(
        "original/data", *FITTED_COLUMNS
    )
    assert len(list(tmp_path.glob("copy/data/load=*"))) == 1

    write_landing_file(
        tmp_path / "topic",
        "topic_records",
        [make_topic_record(2, make_report(("1", 4, 900)))],
    )
    run(
        "append-trend --topic @topic --store @copy --quarantine @bad --checkpoint @checkpoint"
    )
    expected = predict_trend([*[(2, 0)] * 12, (2, 1300), (3, 500), (4, 900)], 4)
    assert written("copy/data", "report_date", "predicted_hospitalized")[-1] == (
        day(4),
        expected,
    )
    with pytest.raises(SystemExit, match="already holds rows"):
        run("consolidate --store @original --target @copy")


def test_rebuild_rejects_schema_mismatch_and_leaves_store_unchanged(
    tmp_path, run, written
):
    write_landing_file(
        tmp_path / "history", "stats_history", [make_history_row(1, "01", 1, 5)]
    )
    write_landing_file(
        tmp_path / "lines", "report_lines", [make_report_line(1, "2", 1, 6)]
    )
    run("rebuild --source @history --store @store")
    with pytest.raises(SystemExit, match="is not a stats_history table"):
        run("rebuild --source @lines --store @store")
    assert written("store/data", "region", "hospitalized") == [("01", 5)]


def test_listed_job_runs_by_name(run, written, sample_dir, capsys):
    run("jobs")
    assert "history_point_lookup" in capsys.readouterr().out
    run(f"run --name history_point_lookup --data-dir {sample_dir} --target @out")
    assert len(written("out", "recency")) == 14


def test_line_chart_prints_without_truncation(tmp_path, run, capsys):
    write_landing_file(
        tmp_path / "history",
        "stats_history",
        [
            make_history_row(day_offset, "01", day_offset, day_offset)
            for day_offset in range(30)
        ],
    )
    run("import-history --source @history --store @store")
    run("line-chart --store @store")
    stdout = capsys.readouterr().out
    assert all(str(day(day_offset)) in stdout for day_offset in range(30))


@pytest.mark.parametrize(
    "command",
    [
        "backfill --source @files --as-of 2024-01-24 --store @out --quarantine @bad --skipped @skipped",
        "ingest-files --source @files --target @out --quarantine @bad --checkpoint @checkpoint --batch-limit 1",
        "weekly-run --source @polls --store @out --quarantine @bad --checkpoint @checkpoint",
        "events-to-store --source @events --topic @topic --store @out --checkpoint @checkpoint --target @chart",
    ],
)
def test_ingest_commands_accept_freeform_dates(tmp_path, run, written, command):
    text = make_report(("1", 5, 10)).replace(str(day(5)), "5 Jan 2024 17h30")
    contents = {
        "files": text,
        "polls": json.dumps({"message": [text]}),
        "events": json.dumps({"message": text}),
    }
    for folder, content in contents.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "regions-20240105.csv").write_text(content)
    run(f"{command} --raw --freeform-dates")
    assert written("out/data", "report_date") == [(day(5),)]
