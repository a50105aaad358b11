"""Low-cost approximate aggregations for monitoring, based on mergeable sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_seconds,
    when,
    xxhash64,
)

from wardcast.functions.days import to_epoch_seconds, week_start
from wardcast.operators.rolling import with_predictions
from wardcast.operators.shaping import unpivot_metrics
from wardcast.plans.datasets import load_current_facts, load_history
from wardcast.schema import FACT_KEY, METRICS

# A theta sketch of 2**14 entries is exact up to that size and within 0.8% (one sigma) beyond it.
_SKETCH_BITS = 14

# The relative rank error of each quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_reporting_regions(history: DataFrame) -> DataFrame:
    """Return each day's row count and its approximate daily and trailing 14-day distinct region counts.

    The history is scanned once; each 14-day estimate is the union of the daily sketches.
    """
    is_current_day = col("age") == 0
    return (
        history.groupBy("report_date")
        .agg(
            count("*").alias("n_rows"),
            theta_sketch_agg(xxhash64("region"), _SKETCH_BITS).alias("sketch"),
        )
        .withColumn("age", explode(lit(list(range(14)))))
        .groupBy(date_add("report_date", "age").alias("report_date"))
        .agg(
            F.max(when(is_current_day, col("n_rows"))).alias("n_rows"),
            F.max(when(is_current_day, theta_sketch_estimate("sketch"))).alias(
                "regions_day"
            ),
            theta_sketch_estimate(theta_union_agg("sketch", _SKETCH_BITS)).alias(
                "regions_14d"
            ),
        )
        .filter(isnotnull("n_rows"))
    )


def approx_reporting_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many regions reported on each day and in its trailing 14-day window."""
    return estimate_reporting_regions(load_history(spark, data_dir))


def estimate_fit_error_quantiles(fitted: DataFrame) -> DataFrame:
    """Estimate quantiles of the absolute error between actual and predicted counts, per metric."""
    errors = fitted.select(
        *(
            F.abs(col(metric) - col(f"predicted_{metric}")).alias(metric)
            for metric in METRICS
        )
    )
    summaries = errors.select(
        *(
            struct(
                count(metric).alias("n_values"), *_quantile_aggregates(metric)
            ).alias(metric)
            for metric in METRICS
        )
    )
    return (
        unpivot_metrics(summaries, [], summary="{metric}")
        .select("metric", "summary.*")
        .filter(col("n_values") > 0)
    )


def approx_fit_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the trend's absolute fit error."""
    return estimate_fit_error_quantiles(
        with_predictions(load_current_facts(spark, data_dir))
    )


def estimate_arrival_delay_quantiles(history: DataFrame) -> DataFrame:
    """Estimate weekly quantiles of the delay in seconds from the start of a day to a region's first report for it."""
    delay = unix_seconds(F.min("stored_at")) - to_epoch_seconds("report_date")
    return (
        history.groupBy(*FACT_KEY)
        .agg(delay.alias("delay"))
        .groupBy(week_start("report_date").alias("week_start"))
        .agg(
            count("*").alias("n_values"),
            F.max("delay").alias("max_seconds"),
            *_quantile_aggregates("delay"),
        )
    )


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ingestion latency of first reports, to help choose a late-data threshold."""
    return estimate_arrival_delay_quantiles(load_history(spark, data_dir))


def _quantile_aggregates(column: str) -> list[Column]:
    estimates = percentile_approx(column, list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(_QUANTILES)]
