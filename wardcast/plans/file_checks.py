"""Data quality checks on fetched daily files: header drift, type inference and reconciliation with the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    count,
    count_if,
    equal_null,
    get,
    isnull,
    lit,
    posexplode,
    struct,
    trim,
    when,
)

from wardcast.functions import csv_text
from wardcast.functions.conditions import first_match
from wardcast.functions.days import is_in_dates
from wardcast.operators.envelopes import extract_file_texts
from wardcast.operators.reports import (
    parse_report_lines,
    get_valid_lines,
    with_csv_layout,
)
from wardcast.operators.shaping import (
    evaluate_once,
    latest,
    ensure_min_partitions,
    with_long_counts,
)
from wardcast.plans.datasets import load_history
from wardcast.plans.files import is_fetch_successful
from wardcast.schema import FACT_KEY, METRICS, POSITION_COLUMNS, REPORT_FIELDS
from wardcast.sources.inputs import read_input
from wardcast.sources.scratch import materialize

# Column types from narrowest to widest, each with a regex matching the values it accepts.
_TYPE_PATTERNS = {
    "empty": r"\A\z",
    "integer": r"\A-?[0-9]++\z",
    "decimal": r"\A-?[0-9]++\.[0-9]++\z",
    "text": "",
}


def summarize_header_layouts(files: DataFrame) -> DataFrame:
    """Return each feed's distinct headers with their fetch ID range, file count and line count."""
    layouts = (
        _get_usable_files(files)
        .groupBy("feed", "header")
        .agg(
            F.min("fetch_id").alias("first_fetch_id"),
            F.max("fetch_id").alias("last_fetch_id"),
            count("*").alias("n_files"),
            F.sum(array_size("lines") - 1).alias("n_lines"),
        )
    )
    extra_columns = F.filter("header", lambda name: ~name.isin(*REPORT_FIELDS)).alias(
        "extra_columns"
    )
    return layouts.select(
        "feed",
        "first_fetch_id",
        "last_fetch_id",
        "header",
        extra_columns,
        "n_files",
        "n_lines",
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the CSV headers each feed has used and any columns beyond the six required ones."""
    return summarize_header_layouts(read_input(spark, data_dir, "daily_files"))


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type (``empty``, ``integer``, ``decimal`` or ``text``) of each column in each file.

    Lines whose field count differs from the header's are ignored. The header row is retained so that
    columns without values still appear in the result.
    """
    value = col("value")
    lines = _get_usable_files(files).select(
        "fetch_id", "header", posexplode("lines").alias("line_no", "line")
    )
    cells = (
        evaluate_once(lines, fields=csv_text.split_raw_fields(col("line")))
        .filter(array_size("fields") == array_size("header"))
        .select("*", posexplode("fields").alias("index", "field"))
        .withColumn(
            "value", when(col("line_no") > 0, trim(csv_text.unquote(col("field"))))
        )
        .withColumns(
            {"column_no": col("index") + 1, "column_name": get("header", "index")}
        )
    )
    type_rank = first_match(
        {
            rank: value.rlike(pattern)
            for rank, pattern in enumerate(_TYPE_PATTERNS.values())
        }
    )
    return cells.groupBy("fetch_id", "column_no", "column_name").agg(
        get(lit(list(_TYPE_PATTERNS)), F.max(type_rank.otherwise(0))).alias(
            "inferred_type"
        ),
        count_if(value != "").alias("n_values"),
        count_if(value == "").alias("n_empty"),
    )


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from its values, to detect counts that are no longer integers."""
    return infer_column_types(read_input(spark, data_dir, "daily_files"))


def reconcile(files: DataFrame, history: DataFrame) -> DataFrame:
    """Return mismatches between the files and the store by region and day, for dates present in both."""
    lines = get_valid_lines(
        parse_report_lines(
            extract_file_texts(
                ensure_min_partitions(files.filter(is_fetch_successful()))
            )
        )
    )
    reports = latest(
        lines.select(*FACT_KEY, *POSITION_COLUMNS, *METRICS), FACT_KEY, POSITION_COLUMNS
    )
    file_facts = materialize(reports.select(*FACT_KEY, struct(*METRICS).alias("file")))
    # Distinct dates are few enough to collect; passing them as literals prunes the scan of the store.
    (file_dates,) = file_facts.select(collect_set("report_date")).first()
    filtered_history = history.filter(is_in_dates("report_date", file_dates))
    (common_dates,) = filtered_history.select(collect_set("report_date")).first()
    current_facts = with_long_counts(latest(filtered_history, FACT_KEY, ["row_id"]))
    stored_facts = current_facts.select(*FACT_KEY, struct(*METRICS).alias("stored"))

    finding = first_match(
        {"missing_in_store": isnull("stored"), "missing_in_files": isnull("file")}
    )
    metric_columns = [
        col(side)[metric].alias(f"{side}_{metric}")
        for side in ("file", "stored")
        for metric in METRICS
    ]
    return (
        file_facts.filter(is_in_dates("report_date", common_dates))
        .join(stored_facts, list(FACT_KEY), "full")
        .filter(~equal_null("file", "stored"))
        .select(
            *FACT_KEY, finding.otherwise("different").alias("finding"), *metric_columns
        )
    )


def reconcile_files_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports that are missing from the store, have no source file, or were stored with different values."""
    return reconcile(
        read_input(spark, data_dir, "daily_files"), load_history(spark, data_dir)
    )


def _get_usable_files(files: DataFrame) -> DataFrame:
    return with_csv_layout(
        ensure_min_partitions(files.filter(is_fetch_successful())).withColumnRenamed(
            "body", "text"
        )
    ).filter("usable")
