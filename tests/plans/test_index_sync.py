import json

import pytest

from tests.builders import day, make_df, make_report_line, make_history_row
from tests.checking import to_sorted_rows, collect_stage_metrics
from wardcast.cli import main
from wardcast.plans.index_sync import IndexSync
from wardcast.plans.store import rebuild, repair
from wardcast.sources import stores
from wardcast.sources.search_index import FIELD_TYPES, DocumentTable, with_index_fields

HISTORY = [
    make_history_row(10 * int(region) + day_num, region, day_num, 10 * day_num)
    for region in ("01", "02")
    for day_num in (1, 2, 3)
]


@pytest.fixture
def store(spark, tmp_path):
    table = stores.fitted_table(spark, f"{tmp_path}/store")
    rebuild(make_df("stats_history", HISTORY), table)
    return table


@pytest.fixture
def rejected(spark, tmp_path):
    return stores.index_quarantine(spark, f"{tmp_path}/quarantine")


@pytest.fixture
def sync(spark, tmp_path, store, rejected):
    """Run a sync, assert that the index matches a full export, and return the changes sent."""

    def run_sync() -> list[tuple]:
        index = DocumentTable(spark, f"{tmp_path}/index")
        changes_df = IndexSync(store, index, rejected, f"{tmp_path}/checkpoint").run()
        full_export_df = with_index_fields(store.read()).filter("reason IS NULL")
        assert to_sorted_rows(index.read().select(*FIELD_TYPES)) == to_sorted_rows(
            full_export_df.select(*FIELD_TYPES)
        )
        return to_sorted_rows(changes_df.select("document_id", "action"))

    return run_sync


@pytest.fixture
def correct(spark, tmp_path, store):
    return lambda *lines: repair(
        make_df("report_lines", lines),
        store,
        stores.line_quarantine(spark, f"{tmp_path}/bad"),
    )


def test_sync_sends_only_changes(
    spark, tmp_path, store, rejected, sync, correct, capsys
):
    path_args = (
        f"--{name}={tmp_path / name}" for name in ("store", "quarantine", "checkpoint")
    )
    main(
        [
            "sync-index",
            *path_args,
            "--connector=json",
            "--options",
            json.dumps({"path": f"{tmp_path}/index"}),
        ],
        spark,
    )
    assert capsys.readouterr().out.split() == ["action", "count", "create", "6"]
    assert sync() == []

    # The last line matches the stored value, so it produces no change.
    correct(
        *(
            make_report_line(n, *line)
            for n, line in enumerate(
                [("1", 2, 50), ("1", 3, ""), ("1", 4, 5), ("2", 2, 20)]
            )
        )
    )
    assert sync() == [
        (f"01/{day(2)}", "replace"),
        (f"01/{day(3)}", "delete"),
        (f"01/{day(4)}", "create"),
    ]
    assert to_sorted_rows(rejected.read().select("report_date", "reason")) == [
        (day(3), "home_isolation is missing")
    ]

    rebuild(make_df("stats_history", HISTORY[:-1]), store)
    revert_actions = [(f"01/{day(2)}", "replace"), (f"01/{day(3)}", "create")]
    assert sync() == [
        *revert_actions,
        (f"01/{day(4)}", "delete"),
        (f"02/{day(3)}", "delete"),
    ]


@pytest.mark.parametrize("delivered", [False, True])
def test_interrupted_sync_recovers_after_source_table_changes(
    store, sync, monkeypatch, delivered
):
    original_apply = DocumentTable.apply

    def failing_apply(*args):
        if delivered:
            original_apply(*args)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(DocumentTable, "apply", failing_apply)
        sync()
    rebuild(make_df("stats_history", HISTORY[:-1]), store)
    assert sync() == [(f"02/{day(3)}", "delete")]


@pytest.mark.parametrize("joins", ["setting", "no_broadcasts"])
def test_fully_deleted_day_is_cleared_and_can_be_repopulated(
    store, sync, request, joins
):
    request.getfixturevalue(joins)
    sync()
    rebuild(make_df("stats_history", HISTORY[:2] + HISTORY[3:5]), store)
    assert sync() == [(f"01/{day(3)}", "delete"), (f"02/{day(3)}", "delete")]
    rebuild(make_df("stats_history", HISTORY[:-1]), store)
    assert sync() == [(f"01/{day(3)}", "create")]


def test_sync_shuffle_records_and_output_size_are_bounded(
    spark, tmp_path, store, rejected, no_broadcasts
):
    history = [make_history_row(n, str(n), 1, n) for n in range(5000)]
    index_sync = IndexSync(
        store,
        DocumentTable(spark, f"{tmp_path}/index"),
        rejected,
        f"{tmp_path}/checkpoint",
    )
    for rows in (history, [*history, make_history_row(5000, "1", 1, 9)]):
        rebuild(make_df("stats_history", rows), store)
        stages = collect_stage_metrics(spark, index_sync.run)
        assert sum(stage.shuffleWriteRecords() for stage in stages) < len(rows) / 2
        assert sum(stage.outputBytes() for stage in stages) < 100 * len(rows)
