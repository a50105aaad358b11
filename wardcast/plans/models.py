"""Regression and clustering models beyond the rolling trend. ``facts`` has one row per region and day."""

import logging
import math
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    covar_pop,
    explode,
    expm1,
    get,
    greatest,
    least,
    lit,
    log1p,
    map_from_entries,
    sort_array,
    struct,
    trunc,
    try_divide,
    try_element_at,
)

from wardcast.functions.conditions import all_of
from wardcast.operators.clustering import fit_kmeans
from wardcast.operators.current import get_current_facts
from wardcast.operators.regression import fit_regression_per_group
from wardcast.operators.rolling import count_at_day_offset
from wardcast.operators.shaping import unpivot_metrics, sum_aggregates
from wardcast.plans.datasets import load_current_facts, load_history
from wardcast.schema import FACT_KEY, METRICS
from wardcast.sources.scratch import Scratch, materialize
from wardcast.sources.tables import Table

log = logging.getLogger(__name__)

# Lags, in days, of the counts that the pooled model uses as features.
POOLED_LAGS = (7, 8, 14, 21)
_LAG_COLUMNS = tuple(f"lag_{days}" for days in POOLED_LAGS)


def build_lag_features(facts: DataFrame) -> DataFrame:
    """Return each ``actual`` count with its ``lag_<days>`` features, dropping rows where any is null or negative."""
    lags = {
        f"{metric}_lag_{days}": count_at_day_offset(metric, -days)
        for metric in METRICS
        for days in POOLED_LAGS
    }
    templates = {
        "actual": "{metric}",
        **{name: "{metric}_" + name for name in _LAG_COLUMNS},
    }
    samples = unpivot_metrics(
        facts.withColumns(lags), FACT_KEY, **templates
    ).withColumnRenamed("report_date", "target_date")
    return samples.filter(all_of(col(name) >= 0 for name in templates))


def pooled_model_table(spark: SparkSession, path: str) -> Table:
    """Return the table of pooled models: one per metric, with a weight for each of ``POOLED_LAGS``."""
    return Table(
        spark,
        path,
        "metric string, n_cases bigint, intercept double, weights array<double>",
    )


def pooled_error_table(spark: SparkSession, path: str) -> Table:
    """Return the table of holdout errors per metric, for the model and a naive last-value baseline."""
    return Table(
        spark,
        path,
        "metric string, n_cases bigint, log_mse double, naive_log_mse double",
    )


def train_pooled_models(history: DataFrame, before: date, models: Table) -> None:
    """Fit one linear model per metric on ln(1 + count), pooling all regions' rows dated before ``before``.

    The log scale gives large and small regions similar weight. A single aggregation computes the means and
    covariances of all three metrics, leaving three systems of four equations to solve on the driver.
    """
    columns = (*_LAG_COLUMNS, "actual")
    samples = build_lag_features(
        get_current_facts(history.filter(col("report_date") < before))
    )
    moments = (
        samples.withColumns({name: log1p(name) for name in columns})
        .groupBy("metric")
        .agg(
            count("*"),
            array(*map(avg, columns)),
            array(
                *(
                    array(*(covar_pop(lag, other) for other in columns))
                    for lag in _LAG_COLUMNS
                )
            ),
        )
    )
    model_rows = []
    for metric, n_samples, means, covariances in moments.collect():
        cov_matrix = np.array(covariances)
        weights = np.linalg.lstsq(cov_matrix[:, :-1], cov_matrix[:, -1], rcond=1e-12)[0]
        model_rows.append(
            (
                metric,
                n_samples,
                float(means[-1] - weights @ means[:-1]),
                weights.tolist(),
            )
        )
    models.create().replace(models.literal_rows(model_rows))


def score_pooled_models(
    history: DataFrame, start_date: date, models: Table, errors: Table
) -> DataFrame:
    """Forecast from ``start_date`` onward with the stored models, and write the evaluation to ``errors``.

    The error is the log-scale MSE, reported for both the model and a naive last-value baseline.
    """

    def log_mse(prediction_col: str) -> Column:
        return avg(F.pow(log1p(prediction_col) - log1p("actual"), 2))

    log_forecast = col("intercept") + sum(
        get("weights", i) * log1p(lag) for i, lag in enumerate(_LAG_COLUMNS)
    )
    forecast = expm1(greatest(lit(0.0), least(log_forecast, lit(math.log(2**63)))))
    scored = materialize(
        build_lag_features(
            get_current_facts(
                history.filter(
                    col("report_date") >= start_date - timedelta(max(POOLED_LAGS))
                )
            )
        )
        .filter(col("target_date") >= start_date)
        # Broadcast the model table, which has only one row per metric.
        .join(broadcast(models.open().read()), "metric")
        .select(
            "region",
            "target_date",
            "metric",
            "actual",
            forecast.alias("forecast"),
            _LAG_COLUMNS[0],
        )
    )
    summary = scored.groupBy("metric").agg(
        count("*"), log_mse("forecast"), log_mse(_LAG_COLUMNS[0])
    )
    errors.create().replace(summary.toDF(*errors.columns))
    for row in errors.read().collect():
        log.info(
            "%s: %d cases, error %.5f against %.5f for repeating the last count", *row
        )
    return scored.drop(_LAG_COLUMNS[0])


def pooled_forecast_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 12, 1)
) -> DataFrame:
    """Return week-ahead forecasts from ``cutoff`` onward, using models trained on earlier dates."""
    scratch = Scratch(spark, "pooled-model")
    history = load_history(spark, data_dir)
    models = pooled_model_table(spark, scratch.path("models"))
    train_pooled_models(history, cutoff, models)
    return score_pooled_models(
        history, cutoff, models, pooled_error_table(spark, scratch.path("errors"))
    )


def lead_model_table(spark: SparkSession, path: str) -> Table:
    """Return the table of lead models: one per region, with its in-sample RMSE."""
    weights_ddl = ", ".join(f"weight_{metric} double" for metric in METRICS)
    return Table(
        spark,
        path,
        f"region string, n_cases bigint, intercept double, {weights_ddl}, rmse double",
    )


def train_lead_models(
    facts: DataFrame, models: Table, lead_days: int = 7, min_samples: int = 30
) -> None:
    """Per region, regress the intensive care count ``lead_days`` ahead on the current day's three counts."""
    samples = facts.withColumn(
        "label", count_at_day_offset("intensive_care", lead_days)
    ).dropna(subset=[*METRICS, "label"])
    fitted = fit_regression_per_group(samples, "region", METRICS, "label")
    models.create().replace(fitted.filter(col("n_cases") >= min_samples))


def intensive_care_lead_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-region models that predict the intensive care count a week ahead from the current counts."""
    models = lead_model_table(spark, Scratch(spark, "lead-model").path("models"))
    train_lead_models(load_current_facts(spark, data_dir), models)
    return models.read()


def centroid_table(spark: SparkSession, path: str) -> Table:
    """Return the table of cluster centroids, each a mean profile with one value per month."""
    return Table(
        spark, path, "cluster_no int, months array<date>, profile array<double>"
    )


def cluster_curves(facts: DataFrame, centres: Table, k: int = 4) -> DataFrame:
    """Run k-means on region profiles: monthly mean hospitalizations divided by the region's overall mean."""
    by_month = map_from_entries(
        collect_list(struct("month", struct("total", "n_days")))
    )
    regions = materialize(
        facts.groupBy("region", trunc("report_date", "month").alias("month"))
        .agg(
            F.sum("hospitalized").cast("double").alias("total"),
            count("hospitalized").alias("n_days"),
        )
        .groupBy("region")
        .agg(by_month.alias("by_month"), *sum_aggregates(["total", "n_days"]))
    )
    (months,) = (
        regions.select(explode("by_month"))
        .select(sort_array(collect_set("key")))
        .first()
    )
    total, n_days = col("total"), col("n_days")

    def normalized_monthly_mean(month: date) -> Column:
        sums = try_element_at("by_month", lit(month))
        # Use a single division so that curves differing only in scale get exactly the same profile.
        return coalesce(try_divide(sums.total * n_days, sums.n_days * total), lit(1.0))

    profile = (
        array(*map(normalized_monthly_mean, months))
        .cast("array<double>")
        .alias("profile")
    )
    profiles = regions.filter(total > 0).select(
        "region", (total / n_days).alias("mean_hospitalized"), profile
    )
    clustered, centroids = fit_kmeans(materialize(profiles), "profile", k)
    centres.create().replace(
        centres.literal_rows(
            [(i, months, centroid) for i, centroid in enumerate(centroids)]
        )
    )
    return clustered.drop("profile")


def curve_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regions by the shape of their hospitalization curves, regardless of scale."""
    centroids = centroid_table(spark, Scratch(spark, "curve-shapes").path("centres"))
    return cluster_curves(load_current_facts(spark, data_dir), centroids)
