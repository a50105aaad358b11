"""Aggregations for the dashboard's line chart."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from wardcast.functions.days import date_sequence, last_run_date, next_run_date
from wardcast.functions.views import has_no_region_filter, matches_date_filter
from wardcast.operators.current import get_current_facts
from wardcast.operators.rolling import with_predictions
from wardcast.operators.shaping import unpivot_metrics, latest, sum_aggregates
from wardcast.operators.skew import salted_join, preaggregate_hot_regions
from wardcast.plans.datasets import load_current_facts, load_history
from wardcast.plans.store import rebuild_store
from wardcast.plans.trends import compute_live_trends
from wardcast.schema import FACT_KEY, METRICS, PREDICTIONS
from wardcast.sources.inputs import read_input
from wardcast.sources.scratch import materialize

CHART_SERIES = (*METRICS, *PREDICTIONS)


def compute_daily_sums(fitted_df: DataFrame, where: Column | str = "true") -> DataFrame:
    """Sum counts and predictions by report date for rows matching ``where``. Dates without rows are omitted."""
    return (
        fitted_df.filter(where)
        .groupBy("report_date")
        .agg(*sum_aggregates(CHART_SERIES))
    )


def dashboard_daily_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line chart's daily totals from the fitted fact table."""
    return compute_daily_sums(rebuild_store(spark, data_dir).read())


def dashboard_live_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals for an append-only store, including duplicates and using each row's prediction on arrival."""
    return compute_daily_sums(compute_live_trends(load_history(spark, data_dir)))


def compute_sums_per_view(views: DataFrame, fitted_df: DataFrame) -> DataFrame:
    """Compute daily totals for each view with its filters applied. ``fitted_df`` is read more than once.

    Views without a region filter select their dates from a shared array of daily totals, whose size is bounded
    by the date range. The other views join to the facts of their regions, with frequently used regions salted.
    """
    daily_totals = (
        compute_daily_sums(fitted_df).select(collect_list(struct("*"))).scalar()
    )
    all_region_sums = (
        views.filter(has_no_region_filter())
        .withColumn("totals", daily_totals)
        .select(
            "view_id",
            inline(
                F.filter("totals", lambda day: matches_date_filter(day.report_date))
            ),
        )
    )
    view_regions = views.withColumn("region", explode(array_distinct("region_filter")))
    view_facts = salted_join(
        view_regions,
        fitted_df,
        ["region"],
        left_id="view_id",
        condition=matches_date_filter(col("report_date")),
    )
    return (
        view_facts.groupBy("view_id", "report_date")
        .agg(*sum_aggregates(CHART_SERIES))
        .unionByName(all_region_sums)
    )


def dashboard_filtered_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily totals shown in each dashboard view."""
    fitted_df = materialize(
        with_predictions(load_current_facts(spark, data_dir)).select(
            *FACT_KEY, *CHART_SERIES
        )
    )
    return compute_sums_per_view(
        read_input(spark, data_dir, "dashboard_views"), fitted_df
    )


def compute_weekly_snapshots(history: DataFrame) -> DataFrame:
    """Compute the daily totals as of each weekly run.

    Each row is valid for an interval of runs. Rows are aggregated per interval first, so only the
    aggregates are exploded across runs.
    """
    first_run = col("first_run")
    last_run = col("last_run")
    version_window = Window.partitionBy(*FACT_KEY).orderBy(first_run)
    versions = history.select(
        *FACT_KEY, next_run_date("stored_at").alias("first_run"), "row_id", *METRICS
    )
    validity_intervals = (
        preaggregate_hot_regions(
            versions, lambda df: latest(df, [*FACT_KEY, "first_run"], ["row_id"])
        )
        .withColumn(
            "last_run", history.select(last_run_date(F.max("stored_at"))).scalar()
        )
        .filter(first_run <= last_run)
        .withColumn("highest_so_far", F.max("row_id").over(version_window))
        .filter(col("row_id") == col("highest_so_far"))
        .withColumn(
            "last_run",
            coalesce(date_sub(lead(first_run).over(version_window), 7), last_run),
        )
    )
    return (
        validity_intervals.groupBy("report_date", first_run, last_run)
        .agg(count("*").alias("n_regions"), *sum_aggregates(METRICS))
        .withColumn("run_date", explode(date_sequence(first_run, last_run, step=7)))
        .groupBy("run_date", "report_date")
        .agg(*sum_aggregates(["n_regions", *METRICS]))
    )


def dashboard_weekly_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Saturday's snapshot of the daily totals, showing the effect of late and corrected reports."""
    return compute_weekly_snapshots(load_history(spark, data_dir))


def compute_duplicate_inflation(history: DataFrame) -> DataFrame:
    """Compare the sum of all stored rows with the deduplicated sum, per day and metric."""
    region_day_totals = history.groupBy(*FACT_KEY).agg(
        count("*").alias("n_rows"),
        *(F.sum(metric).alias(f"stored_{metric}") for metric in METRICS),
        *(max_by(metric, "row_id").alias(f"clean_{metric}") for metric in METRICS),
    )
    aggregates = sum_aggregates(
        name for name in region_day_totals.columns if name not in FACT_KEY
    )
    daily_totals = region_day_totals.groupBy("report_date").agg(
        count("*").alias("n_regions"), *aggregates
    )
    metric_sums = unpivot_metrics(
        daily_totals,
        ["report_date"],
        n_rows="n_rows",
        n_regions="n_regions",
        stored_sum="stored_{metric}",
        clean_sum="clean_{metric}",
    )
    return metric_sums.withColumn(
        "excess", zeroifnull("stored_sum") - zeroifnull("clean_sum")
    )


def dashboard_duplicate_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much redelivered and corrected rows inflate the daily totals."""
    return compute_duplicate_inflation(load_history(spark, data_dir))


def compute_forward_filled_sums(
    history: DataFrame, max_fill_days: int = 14
) -> DataFrame:
    """Compute daily totals, forward-filling each region's last known count for up to ``max_fill_days`` days.

    Counts are aggregated by report date and fill length first, so only the aggregates are exploded
    across dates.
    """

    def count_fill_days(metric: str) -> Column:
        following_window = (
            Window.partitionBy("region")
            .orderBy(desc("report_date"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        next_reported_date = F.min(when(isnotnull(metric), col("report_date"))).over(
            following_window
        )
        return least(
            datediff(next_reported_date, "report_date") - 1, lit(max_fill_days)
        )

    facts = get_current_facts(history).withColumns(
        {f"{metric}_stands": count_fill_days(metric) for metric in METRICS}
    )
    age, n_regions = col("age"), col("n_regions")
    metric_sums = (
        unpivot_metrics(
            facts, ["report_date"], value="{metric}", stands="{metric}_stands"
        )
        .groupBy("report_date", "metric", "stands")
        .agg(F.sum("value").alias("total"), count("value").alias("n_regions"))
        .withColumn("age", explode(sequence(lit(0), "stands")))
        .groupBy(date_add("report_date", age).alias("report_date"), "metric")
        .agg(
            F.sum("total").alias("total"),
            F.sum(when(age == 0, n_regions)).alias("n_reported"),
            F.sum(when(age > 0, n_regions)).alias("n_carried"),
        )
    )
    date_spine = history.select(
        explode(date_sequence(F.min("report_date"), F.max("report_date"))).alias(
            "report_date"
        )
    )
    filled_df = unpivot_metrics(date_spine, ["report_date"]).join(
        metric_sums, ["report_date", "metric"], "left"
    )
    return filled_df.fillna(0, ["n_reported", "n_carried"])


def dashboard_carry_forward_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals, forward-filled to avoid dips caused by missing reports."""
    return compute_forward_filled_sums(load_history(spark, data_dir))
