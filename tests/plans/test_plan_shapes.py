"""Check physical plans for the optimizations that keep jobs fast on large tables."""

import re

import pytest

from tests.builders import day
from wardcast.catalog import discover_dataset_jobs
from wardcast.operators.envelopes import topic_texts
from wardcast.operators.reports import parse_report_lines, get_valid_lines
from wardcast.operators.skew import HOT_REGIONS_CONF
from wardcast.plans.files import filter_files_between
from wardcast.sources.inputs import read_input


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(job_or_df, mode: str = "formatted") -> str:
        (
            discover_dataset_jobs()[job_or_df](spark, sample_dir)
            if isinstance(job_or_df, str)
            else job_or_df
        ).explain(mode)
        return capsys.readouterr().out

    return explain


def steps(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_point_lookup_pushes_down_region_and_date_filters(plan_of):
    assert "EqualTo(region,07), LessThan(report_date,2023-12-01)" in plan_of(
        "history_point_lookup"
    )


def test_backfill_pushes_down_file_name_filters(spark, sample_dir, plan_of):
    plan = plan_of(
        filter_files_between(
            read_input(spark, sample_dir, "daily_files"), day(1), day(9)
        )
    )
    assert (
        "GreaterThanOrEqual(file_name,regions-20240101.csv), LessThanOrEqual(file_name,regions-20240109.csv)"
        in plan
    )


def test_region_map_prunes_scan_to_region_column(plan_of):
    assert "ReadSchema: struct<region:string>" in plan_of("dashboard_region_map")


def test_parsing_avoids_shuffles_and_python_udfs(spark, sample_dir, plan_of):
    plan = plan_of(
        get_valid_lines(
            parse_report_lines(
                topic_texts(read_input(spark, sample_dir, "topic_records"))
            )
        )
    )
    assert set(steps(plan)) <= {
        "Scan",
        "ColumnarToRow",
        "Project",
        "Generate",
        "Filter",
    }


@pytest.mark.parametrize(
    "job",
    [
        "trend_forecast_h7",
        "trend_phases",
        "trend_outliers",
        "forecast_backtest",
        "lookback_selection",
    ],
)
def test_rolling_job_uses_single_shuffle_and_sort(plan_of, job):
    plan = plan_of(job)
    assert steps(plan).count("Exchange") == steps(plan).count("Sort") == 1
    assert "region_name" not in plan
    assert "Python" not in plan


def test_configured_hot_regions_are_aggregated_separately(setting, plan_of):
    setting(HOT_REGIONS_CONF, "07, 11")
    assert "In(region, [07,11])" in plan_of("trend_forecast_h7")


def test_ranking_applies_partial_top_n_before_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of("fastest_rising_regions")


@pytest.mark.parametrize(
    "job",
    [
        "trend_forecast_h7",
        "trend_outliers",
        "rolling_trend_coefficients",
        "arrival_order_fit",
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(setting, plan_of, job):
    setting("spark.sql.adaptive.enabled", False)
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan_of(job, "codegen"))))
        < 8000
    )
