"""General DataFrame helpers for deduplicating rows, unpivoting metrics and controlling evaluation."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, max_by, struct

from wardcast.schema import METRICS


def sum_aggregates(column_names: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in column_names]


def max_by_aggregates(column_names: Iterable[str], order: str) -> list[Column]:
    """Return aggregates that take each column's value, even if null, from the row with the highest ``order``."""
    return [max_by(name, order).alias(name) for name in column_names]


def latest(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row per key. Distinct rows within a key must not tie on ``order``.

    Uses an aggregation, so duplicates of a hot key are combined map-side before the shuffle.
    """
    value_columns = [name for name in rows.columns if name not in key]
    if len(order) == 1:
        # One aggregate per column lets Catalyst prune the unused ones.
        return rows.groupBy(*key).agg(*max_by_aggregates(value_columns, order[0]))
    latest_values = max_by(struct(*value_columns), struct(*order))
    return rows.groupBy(*key).agg(latest_values.alias("last")).select(*key, "last.*")


def unpivot_metrics(rows: DataFrame, keep: Sequence[str], **columns: str) -> DataFrame:
    """Unpivot to one row per ``metric``. ``columns`` maps each output column to a source column name pattern.

    ``unpivot_metrics(rows, ["region"], trend="predicted_{metric}")`` returns region, metric and trend.
    """
    metric_structs = [
        struct(
            lit(metric).alias("metric"),
            *(
                col(pattern.format(metric=metric)).alias(name)
                for name, pattern in columns.items()
            ),
        )
        for metric in METRICS
    ]
    return rows.select(*keep, inline(array(*metric_structs)))


def with_long_counts(rows: DataFrame) -> DataFrame:
    """Cast the three count columns to long."""
    return rows.withColumns({metric: col(metric).cast("long") for metric in METRICS})


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns like ``withColumns``, but block predicate pushdown on them.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    reparse a text for every reference. It does not push a filter into a generator.
    """
    passthrough_columns = [name for name in rows.columns if name not in columns]
    return rows.withColumns(columns).select(
        *passthrough_columns, inline(array(struct(*columns)))
    )


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition a batch DataFrame that has too few partitions to use every core."""
    min_partitions = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or rows.rdd.getNumPartitions() >= min_partitions:
        return rows
    return rows.repartition(min_partitions)
