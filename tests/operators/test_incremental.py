import pytest
from pyspark.sql.functions import count

from tests.builders import day, make_df, make_report_line, make_history_row
from tests.checking import list_data_files
from wardcast.operators.incremental import read_affected_history
from wardcast.operators.skew import BROADCAST_ROWS_CONF
from wardcast.plans.store import import_history, rebuild, repair
from wardcast.sources import stores
from wardcast.sources.scratch import Scratch
from wardcast.sources.tables import BUCKETS_CONF_KEY


@pytest.fixture(scope="module")
def log(spark, tmp_path_factory):
    days_by_region = {
        "on time": range(200),
        "late": range(200),
        "paused": range(20),
        "absent": range(200),
    }
    rows = [
        (region, day_num) for region, days in days_by_region.items() for day_num in days
    ]
    store = stores.fitted_log(spark, str(tmp_path_factory.mktemp("log")))
    for batch in (rows[:400], rows):
        import_history(
            make_df(
                "stats_history",
                [make_history_row(n, *row, 1) for n, row in enumerate(batch)],
            ),
            store,
        )
    return store


def fetched(store, first_days: dict[str, int]) -> dict[str, int]:
    incoming_df = make_df(
        "region string, report_date date",
        [(region, day(day_num)) for region, day_num in first_days.items()],
    )
    with Scratch(store.spark, "test") as scratch:
        return dict(
            read_affected_history(store, incoming_df, scratch)
            .groupBy("region")
            .agg(count("*"))
            .collect()
        )


@pytest.mark.parametrize(
    ("broadcast_limit", "n_new"), [(100, 1), (2, 1), (0, 1), (100, 1500)]
)
def test_reads_older_history_only_for_regions_that_need_it(
    log, setting, broadcast_limit, n_new
):
    setting(BROADCAST_ROWS_CONF, broadcast_limit)
    first_days = {"on time": 200, "late": 150, "paused": 200} | {
        f"new {n}": 200 for n in range(n_new)
    }
    assert fetched(log, first_days) == {"on time": 28, "late": 28 + 50, "paused": 20}


def test_older_history_scan_is_limited_to_late_regions(log, monkeypatch):
    scans, original_look_up = [], log.look_up
    monkeypatch.setattr(
        log, "look_up", lambda *args: scans.append(args) or original_look_up(*args)
    )
    fetched(log, {"on time": 200, "new": 200, "late": 150})
    base_epoch_day = (day(0) - day(0).replace(1970, 1, 1)).days
    assert [(set(regions), since - base_epoch_day) for regions, since in scans] == [
        ({"on time", "new", "late"}, 200 - 28),
        ({"late"}, 150 - 28),
    ]


@pytest.mark.parametrize("n_regions", [40, 160])
def test_late_line_repair_reads_and_rewrites_only_its_bucket(
    spark, tmp_path, setting, n_regions
):
    setting(BUCKETS_CONF_KEY, n_regions // 20)
    store = stores.fitted_table(spark, f"{tmp_path}/store")
    regions = [f"{n:02}" for n in range(n_regions)]
    rebuild(
        make_df(
            "stats_history",
            [
                make_history_row(day_num, region, day_num, 9)
                for region in regions
                for day_num in range(20)
            ],
        ),
        store,
    )
    files_before = list_data_files(tmp_path / "store")
    late_line_df = make_df("report_lines", [make_report_line(1, "7", 2, 9000)])
    repair(late_line_df, store, stores.line_quarantine(spark, f"{tmp_path}/bad"))

    written_files = [
        file for file, _ in list_data_files(tmp_path / "store") - files_before
    ]
    assert (
        len(written_files) <= 15
        and len({file.parent.name for file in written_files}) == 1
    )
    assert spark.read.parquet(*map(str, written_files)).count() <= 15 * 30
    plan = store.look_up(["07"])._jdf.queryExecution().executedPlan().toString()
    assert (
        "EqualTo(region,07)" in plan and "PartitionFilters: [isnotnull(bucket" in plan
    )
