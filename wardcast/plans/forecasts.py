"""Rolling-trend forecasts and backtests. ``facts`` has one row per region and day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    collect_list,
    concat,
    count,
    date_add,
    explode,
    inline,
    isnotnull,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from wardcast.functions.days import to_epoch_days
from wardcast.functions.least_squares import LinearFit, fit_line_to_array
from wardcast.operators.current import get_current_facts
from wardcast.operators.rolling import (
    LOOKBACK,
    count_at_day_offset,
    get_latest_rows,
    get_latest_trend_lines,
    evaluate_trend_lines,
    with_predictions,
    with_trend_lines,
)
from wardcast.operators.shaping import unpivot_metrics, with_long_counts
from wardcast.plans.datasets import load_current_facts, load_history
from wardcast.schema import FACT_KEY, METRICS, PREDICTIONS, PREDICTIONS_DDL
from wardcast.sources.scratch import Scratch
from wardcast.sources.tables import Table


def forecast_ahead(facts: DataFrame, horizon: int) -> DataFrame:
    """Forecast counts ``horizon`` days ahead from each row's trend."""
    target_date = date_add("report_date", horizon).alias("target_date")
    return with_predictions(facts, horizon=horizon).select(
        *FACT_KEY, target_date, *PREDICTIONS
    )


def trend_forecast_h7(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast counts seven days ahead for every region and day."""
    return forecast_ahead(load_current_facts(spark, data_dir), horizon=7)


def forecast_table(spark: SparkSession, path: str) -> Table:
    """Return the table holding the latest forecast for each region and horizon."""
    return Table(
        spark,
        path,
        f"region string, horizon int, target_date date, last_date date, {PREDICTIONS_DDL}",
    )


def publish_forecast(history: DataFrame, output_table: Table, days: int = 14) -> None:
    """Overwrite ``output_table`` with each region's latest trend, extrapolated past the latest date in the history."""
    forecast_inputs = (
        get_latest_trend_lines(get_current_facts(history))
        .withColumnRenamed("report_date", "last_date")
        .withColumn("as_of", history.select(F.max("report_date")).scalar())
        .withColumn("horizon", explode(sequence(lit(1), lit(days))))
        .withColumn("target_date", date_add("as_of", "horizon"))
    )
    output_table.create().replace(evaluate_trend_lines(forecast_inputs, "target_date"))


def forecast_next_14_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each region for the 14 days after the latest stored date."""
    output_table = forecast_table(spark, Scratch(spark, "outlook").path("outlook"))
    publish_forecast(load_history(spark, data_dir), output_table)
    return output_table.read()


def backtest(facts: DataFrame, horizons: Sequence[int] = (0, 1, 7, 14)) -> DataFrame:
    """Compute the trend's MAE and bias, and a naive last-value baseline's MAE, per region, metric and horizon."""

    def build_actuals_by_horizon(metric: str) -> Column:
        pairs = (
            (
                lit(days).alias("horizon"),
                count_at_day_offset(metric, days).alias("actual"),
            )
            for days in horizons
        )
        return array(*(struct(*pair) for pair in pairs))

    fitted = with_trend_lines(
        facts.withColumns(
            {
                f"{metric}_outcomes": build_actuals_by_horizon(metric)
                for metric in METRICS
            }
        )
    )
    forecast = LinearFit("line").predict(to_epoch_days("report_date") + col("horizon"))
    actual = col("actual")
    return (
        unpivot_metrics(
            fitted,
            FACT_KEY,
            known="{metric}",
            line="{metric}_line",
            outcomes="{metric}_outcomes",
        )
        .select("*", inline("outcomes"))
        .filter(isnotnull("known") & actual.isNotNull())
        .withColumn("error", forecast - actual)
        .groupBy("region", "metric", "horizon")
        .agg(
            count("*").alias("n_cases"),
            avg(F.abs("error")).alias("mae"),
            avg("error").alias("bias"),
            avg(F.abs(col("known") - actual)).alias("naive_mae"),
        )
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each region's rolling-trend forecast at horizons of up to 14 days."""
    return backtest(load_current_facts(spark, data_dir))


def select_best_lookbacks(
    facts: DataFrame, candidates: Sequence[int] = (3, 7, 28), horizon: int = 7
) -> DataFrame:
    """Select the lookback with the lowest total absolute error per region and metric.

    The default lookback is evaluated along with ``candidates``, and ties go to the shorter lookback.
    All lookbacks share one shuffle and one sort.
    """
    lookbacks = sorted({*candidates, LOOKBACK})
    actuals = {
        f"{metric}_outcome": when(
            isnotnull(metric), count_at_day_offset(metric, horizon)
        )
        for metric in METRICS
    }
    errors = {
        metric: F.abs(col(f"predicted_{metric}") - col(f"{metric}_outcome"))
        for metric in METRICS
    }
    scored = facts.withColumns(actuals)
    for lookback in lookbacks:
        scored = with_predictions(scored, lookback, horizon)
        scored = scored.withColumns(
            {f"{metric}_error_{lookback}": error for metric, error in errors.items()}
        )

    def summarize_best_lookback(metric: str) -> Column:
        total_errors = {
            lookback: F.sum(f"{metric}_error_{lookback}") for lookback in lookbacks
        }
        scores = (
            struct(total.alias("error"), lit(lookback).alias("lookback"))
            for lookback, total in total_errors.items()
        )
        best = array_min(array(*scores))
        return struct(
            count(f"{metric}_outcome").alias("n_cases"),
            best.lookback.alias("best_lookback"),
            best.error.alias("best_error"),
            total_errors[LOOKBACK].alias("default_error"),
        )

    region_summaries = scored.groupBy("region").agg(
        *(summarize_best_lookback(metric).alias(metric) for metric in METRICS)
    )
    best_lookbacks = unpivot_metrics(
        region_summaries, ["region"], choice="{metric}"
    ).select("region", "metric", "choice.*")
    return best_lookbacks.filter(col("n_cases") > 0)


def lookback_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lookback with the lowest seven-day-ahead forecast error per region and metric."""
    return select_best_lookbacks(load_current_facts(spark, data_dir))


def forecast_recursively(facts: DataFrame, steps: int = 7) -> DataFrame:
    """Forecast each region one day at a time, treating earlier forecasts as observations.

    A region's latest rows are collected into a small array, newest first, and each step prepends one day.
    """

    def prepend_forecast(series: Column, _step: Column) -> Column:
        target_date = date_add(series[0].report_date, 1)

        def forecast_metric(metric: str) -> Column:
            return fit_line_to_array(
                F.slice(series, 1, LOOKBACK + 1),
                point=lambda row: (to_epoch_days(row.report_date), row[metric]),
                result=lambda line: line.predict(to_epoch_days(target_date)),
            ).alias(metric)

        return concat(
            array(
                struct(target_date.alias("report_date"), *map(forecast_metric, METRICS))
            ),
            series,
        )

    observed_series = sort_array(
        collect_list(struct("report_date", *METRICS)), asc=False
    )
    extended_series = aggregate(
        sequence(lit(1), lit(steps)), "reported", prepend_forecast
    )
    return (
        get_latest_rows(with_long_counts(facts))
        .groupBy("region")
        .agg(observed_series.alias("reported"))
        .select(
            "region",
            posexplode(F.slice(extended_series, 1, steps)).alias("index", "forecast"),
        )
        .select("region", steps - col("index"), "forecast.*")
        .toDF("region", "step_no", "target_date", *PREDICTIONS)
    )


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each region's next seven days, feeding each day's forecast into the next."""
    return forecast_recursively(load_current_facts(spark, data_dir))
