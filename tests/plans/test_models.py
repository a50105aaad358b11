"""Test model jobs that have no unique solution against brute-force reference optima."""

from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest

from tests.builders import make_df, make_history_row
from tests.checking import get_current_counts
from wardcast.operators.current import get_current_facts
from wardcast.plans import models
from wardcast.plans.trends import robust_trend_fit
from wardcast.schema import METRICS


def with_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features])


def make_facts_df(counts: list[tuple]):
    return get_current_facts(
        make_df(
            "stats_history",
            [make_history_row(row_id, *report) for row_id, report in enumerate(counts)],
        )
    )


def test_robust_fit_minimizes_absolute_error(spark, data_dir):
    fits = {
        (row.region, row.metric): row
        for row in robust_trend_fit(spark, data_dir).collect()
    }
    for region, daily_counts in get_current_counts(data_dir).items():
        for metric in METRICS:
            points = [
                ((day - max(daily_counts)).days, daily_counts[day][metric])
                for day in sorted(daily_counts)[-15:]
            ]
            points = [(x, y) for x, y in points if y is not None]
            if len(points) < 2:
                continue
            min_error = min(
                sum(abs(y - y1 - (y2 - y1) / (x2 - x1) * (x - x1)) for x, y in points)
                for (x1, y1), (x2, y2) in combinations(points, 2)
            )
            fit = fits.pop((region, metric))
            assert (fit.last_date, fit.n_points) == (max(daily_counts), len(points))
            actual_error = sum(abs(y - fit.level - fit.slope * x) for x, y in points)
            assert [fit.abs_error, actual_error] == pytest.approx(
                [min_error, min_error], rel=1e-9, abs=1e-5
            )
    assert not fits


def assert_lead_models_are_optimal(fitted_df, counts) -> None:
    fits = {row.region: row for row in fitted_df.collect()}
    for region, daily_counts in counts.items():
        samples = [
            [
                *daily_counts[day].values(),
                daily_counts.get(day + timedelta(7), {}).get("intensive_care"),
            ]
            for day in daily_counts
        ]
        samples = np.array(
            [sample for sample in samples if None not in sample], dtype=float
        )
        if len(samples) >= 30:
            features, label, fit = (
                with_intercept(samples[:, :3]),
                samples[:, 3],
                fits.pop(region),
            )
            ols_weights = np.linalg.lstsq(features, label)[0]
            min_rmse, actual_rmse = (
                np.sqrt(np.mean((features @ weights - label) ** 2))
                for weights in (ols_weights, fit[2:6])
            )
            assert fit.n_cases == len(samples)
            assert [fit.rmse, actual_rmse] == pytest.approx(
                [min_rmse, min_rmse], rel=1e-6, abs=1e-5
            )
    assert not fits


def test_lead_models_minimize_squared_error(spark, data_dir):
    assert_lead_models_are_optimal(
        models.intensive_care_lead_model(spark, data_dir), get_current_counts(data_dir)
    )


def test_lead_models_are_finite_for_constant_and_collinear_counts(spark, tmp_path):
    counts = [
        (region, day_num, count)
        for day_num in range(40)
        for region, count in [("constant", 10**9), ("same", day_num**2 % 17)]
    ]
    history_df = make_df(
        "stats_history",
        [make_history_row(row_id, *report) for row_id, report in enumerate(counts)],
    )
    history_df.write.parquet(f"{tmp_path}/stats_history.parquet")
    fitted_df = models.intensive_care_lead_model(spark, str(tmp_path))
    assert fitted_df.count() == 2
    assert_lead_models_are_optimal(fitted_df, get_current_counts(tmp_path))


def test_pooled_model_holdout_error_is_no_worse_than_least_squares(spark, data_dir):
    forecasts = {
        row[:3]: row for row in models.pooled_forecast_model(spark, data_dir).collect()
    }
    for metric in METRICS:
        samples = {
            (region, day, metric): [
                daily_counts.get(day - timedelta(lag), {}).get(metric)
                for lag in (0, 7, 8, 14, 21)
            ]
            for region, daily_counts in get_current_counts(data_dir).items()
            for day in daily_counts
        }
        samples = {
            key: counts
            for key, counts in samples.items()
            if None not in counts and min(counts) >= 0
        }
        holdout = {
            key: samples.pop(key)
            for key in list(samples)
            if key[1] >= date(2023, 12, 1)
        }
        train = np.log1p(list(samples.values()))
        test = np.log1p(list(holdout.values()))
        weights = np.linalg.lstsq(with_intercept(train[:, 1:]), train[:, 0])[0]

        rows = [forecasts.pop(key) for key in holdout]
        assert [row.actual for row in rows] == [
            counts[0] for counts in holdout.values()
        ]
        msle = np.mean((np.log1p([row.forecast for row in rows]) - test[:, 0]) ** 2)
        assert msle <= 1.0001 * np.mean(
            (with_intercept(test[:, 1:]) @ weights - test[:, 0]) ** 2
        )
    assert not forecasts


def test_regions_are_assigned_to_nearest_centroid(spark, data_dir):
    counts = get_current_counts(data_dir)
    months = sorted(
        {day.replace(day=1) for daily_counts in counts.values() for day in daily_counts}
    )
    means, profiles = {}, {}
    for region, daily_counts in counts.items():
        by_month = defaultdict(list)
        for day in (
            day for day in daily_counts if daily_counts[day]["hospitalized"] is not None
        ):
            by_month[day.replace(day=1)].append(daily_counts[day]["hospitalized"])
        if sum(map(sum, by_month.values())) > 0:
            means[region] = np.mean(np.concatenate(list(by_month.values())))
            profiles[region] = [
                np.mean(by_month[m]) / means[region] if m in by_month else 1
                for m in months
            ]

    rows = models.curve_shape_clusters(spark, data_dir).collect()
    assert {row.region: row.mean_hospitalized for row in rows} == pytest.approx(means)
    assert {row.cluster_no for row in rows} == {0, 1, 2, 3}
    centroids = np.array(
        [
            np.mean([profiles[r.region] for r in rows if r.cluster_no == n], axis=0)
            for n in range(4)
        ]
    )
    distances = [
        np.linalg.norm(centroids - profiles[row.region], axis=1) for row in rows
    ]
    assigned_distances = [
        centroid_distances[row.cluster_no]
        for row, centroid_distances in zip(rows, distances)
    ]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-9)
    assert np.mean(np.isclose(assigned_distances, np.min(distances, axis=1))) >= 0.99


def test_clustering_is_scale_invariant_and_stores_centroids(spark, tmp_path):
    curves = {
        "rising": (1, 3),
        "rising large": (700, 2100),
        "falling": (3, 1),
        "zero": (0, 0),
    }
    facts_df = make_facts_df(
        [
            (region, day_num, count)
            for region, curve in curves.items()
            for day_num, count in zip((1, 40), curve)
        ]
    )
    centroids = models.centroid_table(spark, str(tmp_path))
    clustered_df = models.cluster_curves(facts_df, centroids).join(
        centroids.read(), "cluster_no"
    )
    assert dict(clustered_df.select("region", "profile").collect()) == {
        "rising": [0.5, 1.5],
        "rising large": [0.5, 1.5],
        "falling": [1.5, 0.5],
    }
    assert centroids.read().count() == 2
