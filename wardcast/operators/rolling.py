"""Rolling linear trends over facts with one row per series and day.

At this grain, the date range bounds the size of a series regardless of table size, so each series
fits in one window partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, desc, expr, lag, row_number

from wardcast.functions.days import to_epoch_days
from wardcast.functions.least_squares import LinearFit, fit_line, line_sums, point_terms
from wardcast.operators.shaping import max_by_aggregates
from wardcast.schema import METRICS

# Number of preceding rows fitted along with the current row. Counted in rows, so gaps widen the date range.
LOOKBACK = 14


def daily_window(series: str = "region") -> WindowSpec:
    """Return a window partitioned by ``series`` and ordered by report date."""
    return Window.partitionBy(series).orderBy("report_date")


def with_trend_lines(
    facts: DataFrame,
    metrics: Sequence[str] = METRICS,
    *,
    series: str = "region",
    lookback: int = LOOKBACK,
    include_row: bool = True,
    with_scatter: bool = False,
) -> DataFrame:
    """Add ``<metric>_line``, the least-squares fit over each row and the ``lookback`` preceding rows.

    A null count occupies a row in the frame but is excluded from the fit. Spark recomputes a sliding
    frame for every row, so each sum is instead a running sum of the point entering the frame minus
    the point leaving it.
    """
    series_window = daily_window(series)
    running_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    input_columns = ("report_date", *metrics)
    boundary_columns = {
        f"leaving_{name}": lag(name, lookback + 1).over(series_window)
        for name in input_columns
    }
    if not include_row:
        boundary_columns |= {
            f"entering_{name}": lag(name).over(series_window) for name in input_columns
        }

    def fit_trend_line(metric: str) -> Column:
        entering, leaving = (
            point_terms(
                to_epoch_days(f"{prefix}report_date"),
                col(f"{prefix}{metric}"),
                with_scatter,
            )
            for prefix in ("" if include_row else "entering_", "leaving_")
        )
        return line_sums(
            {
                name: F.sum(entering[name] - leaving[name]).over(running_window)
                for name in entering
            }
        )

    return (
        facts.withColumns(boundary_columns)
        .withColumns({f"{metric}_line": fit_trend_line(metric) for metric in metrics})
        .drop(*boundary_columns)
    )


def evaluate_trend_lines(
    df: DataFrame, target_date: Column | str = "report_date"
) -> DataFrame:
    """Replace each ``<metric>_line`` with ``predicted_<metric>``, its value at ``target_date``."""
    x = to_epoch_days(target_date)
    predictions = {
        f"predicted_{metric}": LinearFit(f"{metric}_line").predict(x)
        for metric in METRICS
    }
    return df.withColumns(predictions).drop(*(f"{metric}_line" for metric in METRICS))


def with_predictions(
    facts: DataFrame, lookback: int = LOOKBACK, horizon: int = 0
) -> DataFrame:
    """Add a trend prediction for each metric, evaluated ``horizon`` days after the row's report date."""
    return evaluate_trend_lines(
        with_trend_lines(facts, lookback=lookback), date_add("report_date", horizon)
    )


def count_at_day_offset(metric: str, offset_days: int) -> Column:
    """Return the region's count exactly ``offset_days`` days after the current row, or before it if negative."""
    # Only SQL supports a range frame on a date column, which lets this window reuse the other windows' sort.
    frame = f"RANGE BETWEEN {offset_days} FOLLOWING AND {offset_days} FOLLOWING"
    return expr(
        f"max({metric}) OVER (PARTITION BY region ORDER BY report_date {frame})"
    )


def get_latest_rows(facts: DataFrame, n_rows: int = LOOKBACK + 1) -> DataFrame:
    """Return the latest ``n_rows`` rows per region, ranked in ``recency`` with 1 as the most recent."""
    recency_window = Window.partitionBy("region").orderBy(desc("report_date"))
    return facts.withColumn("recency", row_number().over(recency_window)).filter(
        col("recency") <= n_rows
    )


def get_latest_trend_lines(facts: DataFrame) -> DataFrame:
    """Return each region's latest report date, with its counts and ``<metric>_line`` fits as of that date."""
    trend_lines = [
        fit_line(to_epoch_days("report_date"), col(metric)).alias(f"{metric}_line")
        for metric in METRICS
    ]
    return (
        get_latest_rows(facts)
        .groupBy("region")
        .agg(*max_by_aggregates(["report_date", *METRICS], "report_date"), *trend_lines)
    )
