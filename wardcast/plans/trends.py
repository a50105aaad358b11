"""Trend fitting and analysis jobs. ``facts`` always has one row per region and day."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    isnotnull,
    lag,
    row_number,
    signum,
    sort_array,
    struct,
    when,
)

from wardcast.functions.conditions import first_match
from wardcast.functions.days import to_epoch_days
from wardcast.functions.integers import wide
from wardcast.functions.least_squares import LinearFit, fit_line
from wardcast.operators.arrival import fit_on_arrival
from wardcast.operators.regression import fit_lad_line
from wardcast.operators.rolling import (
    daily_window,
    get_latest_rows,
    with_predictions,
    with_trend_lines,
)
from wardcast.operators.shaping import (
    unpivot_metrics,
    evaluate_once,
    latest,
    with_long_counts,
)
from wardcast.plans.datasets import load_current_facts, load_history
from wardcast.schema import FACT_KEY, METRICS


def compute_live_trends(history: DataFrame) -> DataFrame:
    """Return every history row with the predictions that the live job computed when it arrived."""
    reports = history.select("row_id", "message_seq", *FACT_KEY, *METRICS)
    return with_long_counts(fit_on_arrival(reports, "message_seq", ["row_id"])).drop(
        "message_seq"
    )


def arrival_order_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the live job's predictions in a single batch."""
    return compute_live_trends(load_history(spark, data_dir))


def compute_live_drift(history: DataFrame) -> DataFrame:
    """Measure how far the current rows' live predictions drift from a full rebuild, per region and metric."""
    live = compute_live_trends(history).withColumnsRenamed(
        {f"predicted_{metric}": f"live_{metric}" for metric in METRICS}
    )
    comparison = with_predictions(latest(live, FACT_KEY, ["row_id"]))
    drift = when(isnotnull("actual"), F.abs(col("live") - col("clean")))
    return (
        unpivot_metrics(
            comparison,
            ["region"],
            actual="{metric}",
            live="live_{metric}",
            clean="predicted_{metric}",
        )
        .groupBy("region", "metric")
        .agg(
            count(drift).alias("n_rows"),
            count_if(drift > 0).alias("n_different"),
            F.sum(drift).alias("total_drift"),
            F.max(drift).alias("max_drift"),
        )
        .fillna(0)
    )


def arrival_order_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in live predictions caused by late-arriving and redelivered rows."""
    return compute_live_drift(load_history(spark, data_dir))


def to_long_series(fitted: DataFrame) -> DataFrame:
    """Unpivot fitted facts to one row per metric, with ``actual``, ``predicted`` and ``residual``."""
    series = unpivot_metrics(
        fitted, FACT_KEY, actual="{metric}", predicted="predicted_{metric}"
    )
    return series.withColumn("residual", col("actual") - col("predicted"))


def metric_series_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one time series per region and metric, with predictions and residuals."""
    return to_long_series(with_predictions(load_current_facts(spark, data_dir)))


def fit_full_history(facts: DataFrame) -> DataFrame:
    """Fit a line to all counts per region and metric; ``intercept`` is the fitted value at ``first_date``."""
    observed_date = when(isnotnull("actual"), col("report_date"))
    # The number of points is unbounded, so products of the sums can overflow 64 bits.
    sums = fit_line(
        to_epoch_days("report_date"),
        col("actual"),
        with_scatter=True,
        total=lambda term: wide(F.sum(term)),
    )
    fit = LinearFit("line")
    return (
        unpivot_metrics(facts, FACT_KEY, actual="{metric}")
        .groupBy("region", "metric")
        .agg(
            F.min(observed_date).alias("first_date"),
            F.max(observed_date).alias("last_date"),
            sums.alias("line"),
        )
        .select(
            "region",
            "metric",
            fit.n.cast("long").alias("n_points"),
            "first_date",
            "last_date",
            fit.slope().alias("slope"),
            fit.level(to_epoch_days("first_date")).alias("intercept"),
            fit.r_squared().alias("r2"),
        )
    )


def fit_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's long-term slope, intercept and goodness of fit."""
    return fit_full_history(load_current_facts(spark, data_dir))


def compute_trend_coefficients(facts: DataFrame) -> DataFrame:
    """Compute the slope, unrounded level and slope standard error of each rolling fit."""
    fit = LinearFit("line")
    return unpivot_metrics(
        with_trend_lines(facts, with_scatter=True), FACT_KEY, line="{metric}_line"
    ).select(
        *FACT_KEY,
        "metric",
        fit.n.cast("int").alias("n_points"),
        fit.slope().alias("slope"),
        fit.level(to_epoch_days("report_date")).alias("level"),
        fit.slope_error().alias("slope_error"),
    )


def rolling_trend_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regression coefficients for each prediction."""
    return compute_trend_coefficients(load_current_facts(spark, data_dir))


def fit_daily_totals(facts: DataFrame) -> DataFrame:
    """Fit a rolling trend to the daily totals, with a same-day prediction and a 7-day forecast.

    The window processes only the aggregated totals, one row per day and metric.
    """
    daily = facts.groupBy("report_date").agg(
        *(count(metric).alias(f"{metric}_regions") for metric in METRICS),
        *(wide(F.sum(metric)).alias(f"{metric}_total") for metric in METRICS),
    )
    totals = unpivot_metrics(
        daily, ["report_date"], n_regions="{metric}_regions", total="{metric}_total"
    )
    fit = LinearFit("total_line")
    epoch_day = to_epoch_days("report_date")
    return with_trend_lines(totals, ["total"], series="metric").select(
        "report_date",
        "metric",
        "n_regions",
        col("total").cast("long"),
        fit.predict(epoch_day).alias("predicted"),
        fit.predict(epoch_day + 7).alias("forecast_7"),
    )


def overall_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the trend of the totals across all regions."""
    return fit_daily_totals(load_current_facts(spark, data_dir))


def detect_outliers(
    facts: DataFrame, n_sigmas: int = 4, min_points: int = 7
) -> DataFrame:
    """Return counts more than ``n_sigmas`` residual standard deviations from the trend of the preceding rows.

    The standard deviation has a floor of 1, so a perfectly linear history does not flag every small change.
    """
    fitted = with_trend_lines(facts, include_row=False, with_scatter=True)
    fit = LinearFit("line")
    actual = col("actual")
    expected = col("expected")
    candidates = unpivot_metrics(
        fitted, FACT_KEY, actual="{metric}", line="{metric}_line"
    ).filter(fit.n >= min_points)
    abs_error = F.abs(actual - expected)
    flagged = evaluate_once(
        candidates.withColumn("expected", fit.predict(to_epoch_days("report_date"))),
        strays=fit.exceeds_spreads(abs_error, n_sigmas) & (abs_error > n_sigmas),
    )
    direction = when(actual > expected, "high").otherwise("low")
    outliers = flagged.filter("strays").withColumns(
        {"n_points": fit.n.cast("int"), "direction": direction}
    )
    return outliers.drop("line", "strays")


def trend_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely data entry errors and sudden spikes."""
    return detect_outliers(load_current_facts(spark, data_dir))


def segment_trend_phases(facts: DataFrame) -> DataFrame:
    """Segment each series into maximal runs of rows with a rising, falling or flat trend."""

    def get_sign_change_date(metric: str) -> Column:
        sign = col(f"{metric}_sign")
        return when(
            ~sign.eqNullSafe(lag(sign).over(daily_window())), col("report_date")
        )

    segmented = (
        with_trend_lines(facts)
        .withColumns(
            {
                f"{metric}_sign": signum(LinearFit(f"{metric}_line").rise)
                for metric in METRICS
            }
        )
        .withColumns(
            {f"{metric}_turn": get_sign_change_date(metric) for metric in METRICS}
        )
        .withColumns(
            {
                f"{metric}_start": F.max(f"{metric}_turn").over(daily_window())
                for metric in METRICS
            }
        )
    )
    direction = first_match(
        {"rising": F.max("sign") > 0, "falling": F.max("sign") < 0}
    ).otherwise("flat")
    return (
        unpivot_metrics(
            segmented,
            FACT_KEY,
            actual="{metric}",
            sign="{metric}_sign",
            start_date="{metric}_start",
        )
        .groupBy("region", "metric", "start_date")
        .agg(
            F.max("report_date").alias("end_date"),
            direction.alias("direction"),
            count("*").alias("n_rows"),
            F.max("actual").alias("peak"),
        )
    )


def trend_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range, direction and peak of each trend phase."""
    return segment_trend_phases(load_current_facts(spark, data_dir))


def rank_rising_regions(facts: DataFrame, places: int = 10) -> DataFrame:
    """Rank the regions with the steepest positive slope for each day and metric.

    Spark keeps only each task's top ``places`` rows per day and metric before the shuffle.
    """
    fit = LinearFit("line")
    rank_window = Window.partitionBy("report_date", "metric").orderBy(
        *map(desc, fit.slope_order()), "region"
    )
    return (
        unpivot_metrics(
            with_trend_lines(facts), FACT_KEY, actual="{metric}", line="{metric}_line"
        )
        .filter(fit.rise > 0)
        .withColumns({"place": row_number().over(rank_window), "slope": fit.slope()})
        .filter(col("place") <= places)
        .select("report_date", "metric", "place", "region", "slope", "actual")
    )


def fastest_rising_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten regions with the fastest-rising trend for each day and metric."""
    return rank_rising_regions(load_current_facts(spark, data_dir))


def fit_least_absolute_deviations(facts: DataFrame) -> DataFrame:
    """Fit a least absolute deviations line to the latest 15 rows of each region, per metric."""
    recent = get_latest_rows(facts).withColumn(
        "last_date", F.max("report_date").over(Window.partitionBy("region"))
    )
    point = struct(
        datediff("report_date", "last_date").alias("x"), col("actual").alias("y")
    )
    return (
        unpivot_metrics(recent, [*FACT_KEY, "last_date"], actual="{metric}")
        .filter(isnotnull("actual"))
        .groupBy("region", "metric", "last_date")
        .agg(
            count("*").cast("int").alias("n_points"),
            sort_array(collect_list(point)).alias("points"),
        )
        .filter(col("n_points") >= 2)
        .withColumn("best", fit_lad_line(col("points.x"), col("points.y")))
        .select("region", "metric", "last_date", "n_points", "best.*")
    )


def robust_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each region's current trend with robust regression, so one mistyped count does not distort it."""
    return fit_least_absolute_deviations(load_current_facts(spark, data_dir))
