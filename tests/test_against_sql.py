"""Every job with a reference SQL query must match DuckDB's result for that query."""

import inspect

import pytest

from tests.checking import assert_matches_sql, get_reference_sql
from wardcast.catalog import discover_dataset_jobs

JOBS = discover_dataset_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]
STREAMING_JOBS = [
    name for name in JOBS_WITH_SQL if "runs" in inspect.signature(JOBS[name]).parameters
]
JOBS_WITH_SKEW_HANDLING = [
    "trend_fit_daily",
    "arrival_order_fit",
    "revision_history",
    "late_row_repair",
    "dashboard_filtered_sums",
    "dashboard_weekly_vintages",
    "viewport_region_counts",
    "viewport_shape_hits",
    "rising_region_clusters",
    "consolidate_all_sources",
    "map_tiles_on_demand",
]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        JOBS[name](spark, data_dir), get_reference_sql(JOBS[name]), data_dir
    )


@pytest.mark.parametrize("name", JOBS_WITH_SKEW_HANDLING)
def test_hot_key_splitting_does_not_change_results(
    spark, awkward_dir, everything_hot, name
):
    assert_matches_sql(
        JOBS[name](spark, awkward_dir), get_reference_sql(JOBS[name]), awkward_dir
    )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_restarts_do_not_change_results(spark, awkward_dir, everything_hot, name):
    assert_matches_sql(
        JOBS[name](spark, awkward_dir, runs=3),
        get_reference_sql(JOBS[name]),
        awkward_dir,
    )


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
