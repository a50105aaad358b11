"""Deduplicate redeliveries and corrections to the current report for each region and day.

After deduplication a region has at most one row per calendar day, however often it was delivered.
That bound makes it safe to apply a window or collect a list over a region's rows.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, equal_null, lag

from wardcast.operators.reports import to_report_rows
from wardcast.operators.shaping import latest
from wardcast.operators.skew import preaggregate_hot_regions
from wardcast.schema import (
    FACT_KEY,
    VALUE_COLUMNS,
    POSITION_COLUMNS,
    PROVENANCE_COLUMNS,
    REPORT_COLUMNS,
)


def get_latest_per_day(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return the latest row by ``order`` for each region and day. ``df`` is read more than once.

    The result is partitioned by region and sorted by day, so downstream windows and per-region
    aggregations need no additional shuffle or sort.
    """
    dedup_window = Window.partitionBy("region").orderBy(
        "report_date", *map(desc, order)
    )
    return (
        preaggregate_hot_regions(df, partial(latest, key=FACT_KEY, order=order))
        .withColumn(
            "superseded",
            equal_null(lag("report_date").over(dedup_window), "report_date"),
        )
        .filter(~col("superseded"))
        .drop("superseded")
    )


def get_current_facts(history_df: DataFrame) -> DataFrame:
    """Return the most recently stored report for each region and day of an append-only history."""
    stored_df = history_df.select(*FACT_KEY, "row_id", *VALUE_COLUMNS)
    return to_report_rows(
        get_latest_per_day(stored_df, ["row_id"]), "history", "row_id"
    )


def get_latest_reports(reports_df: DataFrame) -> DataFrame:
    """Return the latest report by arrival order for each region and day."""
    return get_latest_per_day(
        reports_df.select(*REPORT_COLUMNS, *PROVENANCE_COLUMNS), POSITION_COLUMNS
    )
