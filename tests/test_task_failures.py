"""Tasks that fail partway and are retried must produce the same tables as a run without failures."""

import pytest
from pyspark.sql import DataFrame

from tests.builders import fail_first_attempt
from tests.checking import to_sorted_rows
from wardcast.plans import ingest, maps, store, trends
from wardcast.sources import stores
from wardcast.sources.inputs import read_input

pytestmark = pytest.mark.usefixtures("everything_hot")


def rebuilt(history: DataFrame, folder: str) -> DataFrame:
    table = stores.fitted_table(history.sparkSession, folder)
    store.rebuild(history, table)
    return table.read()


def fitted_on_arrival(history: DataFrame, _folder: str) -> DataFrame:
    return trends.compute_live_trends(history)


def normalized(lines: DataFrame, folder: str) -> DataFrame:
    log = stores.report_log(lines.sparkSession, f"{folder}/store")
    ingest.normalize_lines(
        lines, log, stores.line_quarantine(lines.sparkSession, f"{folder}/bad")
    )
    return log.read()


def loaded(uploads: DataFrame, folder: str) -> DataFrame:
    table = maps.feature_table(uploads.sparkSession, f"{folder}/store")
    maps.load_features(
        uploads,
        table,
        maps.feature_quarantine_log(uploads.sparkSession, f"{folder}/bad"),
    )
    return table.read()


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (rebuilt, "stats_history"),
        (fitted_on_arrival, "stats_history"),
        (normalized, "report_lines"),
        (loaded, "region_features"),
    ],
)
def test_task_retries_do_not_change_results(spark, awkward_dir, tmp_path, job, table):
    df = read_input(spark, awkward_dir, table)
    assert to_sorted_rows(
        job(fail_first_attempt(df), f"{tmp_path}/retried")
    ) == to_sorted_rows(job(df, f"{tmp_path}/smooth"))
