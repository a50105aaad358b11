from collections import defaultdict
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from tests.builders import day, to_epoch_seconds
from tests.checking import connect_duckdb
from wardcast.plans import estimates
from wardcast.plans.trends_sql import METRIC_SERIES_LONG


def assert_quantiles(quantiles_df, values_by_key: dict) -> None:
    rows = quantiles_df.collect()
    assert {row[0]: row.n_values for row in rows} == {
        key: len(values) for key, values in values_by_key.items()
    }
    for row in rows:
        values = np.array(values_by_key[row[0]])
        for probability, estimate in {
            0.5: row.p50,
            0.9: row.p90,
            0.99: row.p99,
        }.items():
            assert estimate in values
            assert (
                np.mean(values < estimate) - 0.001
                <= probability
                <= np.mean(values <= estimate) + 0.001
            )


def test_fit_error_quantiles_are_within_rank_tolerance(spark, data_dir):
    sql = f"SELECT metric, list(abs(residual)) FROM ({METRIC_SERIES_LONG}) WHERE residual IS NOT NULL GROUP BY ALL"
    errors = dict(connect_duckdb(data_dir).sql(sql).fetchall())
    assert_quantiles(estimates.approx_fit_error_quantiles(spark, data_dir), errors)


def test_arrival_delay_quantiles_are_within_rank_tolerance(spark, data_dir):
    stored_at = defaultdict(list)
    delays = defaultdict(list)
    for row in pq.read_table(f"{data_dir}/stats_history.parquet").to_pylist():
        stored_at[row["region"], row["report_date"]].append(
            row["stored_at"].timestamp()
        )
    for (_, report_date), timestamps in stored_at.items():
        delays[report_date - timedelta((report_date.weekday() - 5) % 7)].append(
            int(min(timestamps)) - to_epoch_seconds(report_date)
        )
    quantiles_df = estimates.approx_arrival_delay_quantiles(spark, data_dir)
    assert_quantiles(quantiles_df, delays)
    assert all(
        row.max_seconds == max(delays[row.week_start]) for row in quantiles_df.collect()
    )


def test_region_counts_are_exact_at_low_cardinality(spark, data_dir):
    sql = "SELECT report_date, list(region) FROM stats_history GROUP BY ALL"
    regions_by_date = dict(connect_duckdb(data_dir).sql(sql).fetchall())
    expected = [
        (
            report_date,
            len(codes),
            len(set(codes)),
            len(
                {
                    c
                    for lag in range(14)
                    for c in regions_by_date.get(report_date - timedelta(lag), [])
                }
            ),
        )
        for report_date, codes in regions_by_date.items()
    ]
    assert sorted(
        estimates.approx_reporting_regions(spark, data_dir).collect()
    ) == sorted(expected)


def test_region_counts_are_within_three_percent_at_high_cardinality(spark):
    report_date = when(col("id") < 300_000, day(1)).otherwise(day(14))
    history_df = spark.range(500_000).withColumns(
        {"report_date": report_date, "region": (col("id") % 400_000).cast("string")}
    )
    actual = [
        count
        for row in sorted(estimates.estimate_reporting_regions(history_df).collect())
        for count in row[2:]
    ]
    assert actual == pytest.approx([300_000, 300_000, 200_000, 400_000], rel=0.03)
