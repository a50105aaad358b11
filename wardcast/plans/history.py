"""Queries over the stored history: lookups, revisions, gaps and data quality."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    max_by,
    sort_array,
    struct,
    when,
)

from wardcast.functions.conditions import any_of
from wardcast.functions.days import to_epoch_seconds, week_start
from wardcast.operators.current import get_current_facts
from wardcast.operators.reports import to_report_rows, with_typed_fields
from wardcast.operators.rolling import LOOKBACK, daily_window, get_latest_rows
from wardcast.operators.runs import run_length_encode
from wardcast.operators.shaping import (
    unpivot_metrics,
    latest,
    sum_aggregates,
    with_long_counts,
)
from wardcast.plans.datasets import load_current_facts, load_history
from wardcast.schema import FACT_KEY, VALUE_COLUMNS, METRICS, REPORT_COLUMNS
from wardcast.sources.inputs import check_input_schema, input_path, read_input


def get_days_before(
    history: DataFrame, region: str, cutoff: date, count: int = LOOKBACK
) -> DataFrame:
    """Return a region's latest ``count`` reports strictly before ``cutoff``. Both filters are pushed down."""
    prior_history = history.filter(
        (col("region") == region) & (col("report_date") < cutoff)
    )
    current_facts = latest(
        prior_history.select(*FACT_KEY, "row_id", *VALUE_COLUMNS), FACT_KEY, ["row_id"]
    )
    return get_latest_rows(
        to_report_rows(current_facts, "history", "row_id"), count
    ).select("recency", *REPORT_COLUMNS)


def history_point_lookup(
    spark: SparkSession,
    data_dir: str,
    region: str = "07",
    cutoff: date = date(2023, 12, 1),
) -> DataFrame:
    """Look up the 14 prior reports used to fit the trend for ``region`` on ``cutoff``."""
    return get_days_before(load_history(spark, data_dir), region, cutoff)


def asof_join_history(
    requests: DataFrame, facts: DataFrame, count: int = LOOKBACK
) -> DataFrame:
    """Return the latest ``count`` facts before each distinct requested region and day, as arrays.

    A fact matches request dates after its own, up to and including that of the fact ``count`` rows later.
    Both sides of this range join have at most one row per region and day, and one shuffle by region is enough.
    """
    report_date = col("report_date")
    fact = col("fact")
    request_keys = requests.groupBy("region").agg(
        explode(collect_set(report_date)).alias("report_date")
    )
    fact_ranges = facts.select(
        col("region").alias("of_region"),
        struct(report_date, *METRICS).alias("fact"),
        lead(report_date, count).over(daily_window()).alias("until"),
    )
    join_conditions = [
        col("of_region") == col("region"),
        fact.report_date < report_date,
        report_date <= coalesce("until", report_date),
    ]
    array_fields = {
        "history_dates": "report_date",
        **{f"history_{metric}": metric for metric in METRICS},
    }
    return (
        request_keys.join(fact_ranges, join_conditions, "left")
        .groupBy(*FACT_KEY)
        .agg(sort_array(collect_list(fact), asc=False).alias("found"))
        .select(
            *FACT_KEY,
            array_size("found").alias("n_history"),
            *(col("found")[field].alias(name) for name, field in array_fields.items()),
        )
    )


def history_asof_top14(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the 14 prior reports for every region and day in the valid landed lines."""
    lines = with_typed_fields(read_input(spark, data_dir, "report_lines")).filter(
        isnull("reason")
    )
    return asof_join_history(lines, load_current_facts(spark, data_dir))


def compute_audit_counts(history: DataFrame) -> DataFrame:
    """Count rows, days, distinct names and each type of data quality violation per region."""

    def has_conflicting_values(metric: str) -> Column:
        return (F.min(metric) != F.max(metric)) | F.count(metric).between(
            1, F.count("*") - 1
        )

    violations = {
        "n_null": any_of(isnull(metric) for metric in METRICS),
        "n_negative": least(*METRICS) < 0,
        "n_bad_epoch": col("epoch_seconds") != to_epoch_seconds("report_date"),
    }
    daily_counts = history.groupBy(*FACT_KEY).agg(
        F.count("*").alias("n_rows"),
        any_of(map(has_conflicting_values, METRICS)).alias("has_conflict"),
        *(count_if(condition).alias(name) for name, condition in violations.items()),
    )
    region_counts = daily_counts.groupBy("region").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_days"),
        *sum_aggregates(violations),
        count_if("has_conflict").alias("n_conflict_days"),
    )
    return region_counts.join(
        history.groupBy("region").agg(count_distinct("region_name").alias("n_names")),
        "region",
    )


def audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the history's schema, then count duplicates, conflicts and invalid values per region."""
    check_input_schema(spark, input_path(data_dir, "stats_history"), "stats_history")
    return compute_audit_counts(load_history(spark, data_dir))


def build_revision_history(history: DataFrame) -> DataFrame:
    """Build the version history of the counts per region and day. Consecutive duplicates share a version."""
    stored_counts = with_long_counts(history).select(
        *FACT_KEY, "row_id", struct(*METRICS).alias("counts")
    )
    return run_length_encode(stored_counts, FACT_KEY, "row_id", "counts").select(
        *FACT_KEY,
        col("run_no").cast("int").alias("version_no"),
        "counts.*",
        col("row_id").alias("from_row_id"),
        col("next_start").alias("to_row_id"),
        "n_rows",
    )


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each report, with the row ID range over which it was current."""
    return build_revision_history(load_history(spark, data_dir))


def find_reporting_gaps(history: DataFrame) -> DataFrame:
    """Find date ranges without a report between each region's first date and the latest date in the history."""
    max_report_date = history.select(F.max("report_date")).scalar()
    return (
        get_current_facts(history)
        .select(*FACT_KEY)
        .withColumn("resumed", lead("report_date").over(daily_window()))
        .withColumn("gap_start", date_add("report_date", 1))
        .withColumn("gap_end", coalesce(date_sub("resumed", 1), max_report_date))
        .withColumns(
            {"n_days": datediff("gap_end", "report_date"), "ongoing": isnull("resumed")}
        )
        .filter(col("n_days") > 0)
        .drop("report_date", "resumed")
    )


def region_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each region's reporting gaps, which widen its trend window's date span and understate the totals."""
    return find_reporting_gaps(load_history(spark, data_dir))


def compute_weekly_summary(facts: DataFrame) -> DataFrame:
    """Compute the mean, peak, last count and week-over-week change per region, week and metric."""
    weekly_window = Window.partitionBy("region", "metric").orderBy("week_start")
    is_consecutive_week = (
        datediff("week_start", lag("week_start").over(weekly_window)) == 7
    )
    weekly_change = when(
        is_consecutive_week, col("last_count") - lag("last_count").over(weekly_window)
    )
    facts_with_week = facts.withColumn("week_start", week_start("report_date"))
    return (
        unpivot_metrics(facts_with_week, [*FACT_KEY, "week_start"], value="{metric}")
        .filter(isnotnull("value"))
        .groupBy("region", "week_start", "metric")
        .agg(
            F.count("*").cast("int").alias("n_days"),
            avg("value").alias("mean_count"),
            F.max("value").alias("peak"),
            max_by("value", "report_date").alias("last_count"),
        )
        .withColumn("weekly_change", weekly_change)
    )


def weekly_region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each region by production week (Saturday to Friday)."""
    return compute_weekly_summary(load_current_facts(spark, data_dir))
