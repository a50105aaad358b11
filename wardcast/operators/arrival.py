"""Point-in-time trends as of each row's arrival, with late and redelivered rows processed in arrival order.

Rows are not deduplicated here, so the data can be arbitrarily skewed toward one region. A hot region is
split into arrival-time blocks that are fitted independently.
"""

from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, date_from_unix_date, equal_null, lead, lit
from pyspark.sql.types import LongType, StructField, StructType

from wardcast.functions.least_squares import line_sums
from wardcast.operators import arrival_search
from wardcast.operators.blocks import split_with_lookback
from wardcast.operators.rolling import LOOKBACK, evaluate_trend_lines
from wardcast.schema import METRICS, PREDICTIONS

# Serialize the search module with its tasks, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(arrival_search)

# One above the minimum int64, so that "arrived earlier" can be expressed as `arrival - 1` without overflow.
_MIN_ARRIVAL = -(2**63) + 1


def prepend_context_rows(
    df: DataFrame, arrival_col: str, history: DataFrame | None
) -> DataFrame:
    """Add ``arrival`` to ``df`` and union in any ``history`` rows as the earliest arrivals, flagged ``is_context``."""
    incoming = df.withColumns({"arrival": col(arrival_col), "is_context": lit(False)})
    if history is None:
        return incoming
    context = history.withColumns(
        {"arrival": lit(_MIN_ARRIVAL), "is_context": lit(True)}
    )
    return incoming.unionByName(context, allowMissingColumns=True)


def fit_on_arrival(
    df: DataFrame,
    arrival_col: str,
    rank: Sequence[str],
    history: DataFrame | None = None,
    lookback: int = LOOKBACK,
) -> DataFrame:
    """Add each row's trend predictions as of its arrival.

    Each fit uses the latest ``lookback`` rows, ordered by day and then ``rank``, from the same region
    with an earlier day and a smaller ``arrival_col``. Duplicates of a day each count toward the lookback.
    ``history`` rows are treated as arriving before all others; they are used for fitting but not returned.
    """
    blocks = split_with_lookback(
        prepend_context_rows(df, arrival_col, history), "arrival", rank, lookback
    )
    sorted_df = blocks.repartition("region", "block").sortWithinPartitions(
        "region", "block", "arrival"
    )
    trend_lines = _with_arrival_trend_lines(sorted_df, rank, lookback, whole_days=False)
    return evaluate_trend_lines(trend_lines).select(*df.columns, *PREDICTIONS)


def fit_after_each_message(
    df: DataFrame,
    arrival_col: str,
    rank: Sequence[str],
    history: DataFrame | None = None,
    lookback: int = LOOKBACK,
) -> DataFrame:
    """Return one row per message and region, with the region's trend after that message arrives.

    The trend is fitted to the latest ``lookback + 1`` days known at that point, using each day's highest
    ``rank`` row. ``n_days`` is the number of days used, and the trend is evaluated at the last, ``latest_date``.
    """
    blocks = split_with_lookback(
        prepend_context_rows(df, arrival_col, history), "arrival", rank, depth=1
    )
    next_arrival = lead("arrival").over(
        Window.partitionBy("region", "block").orderBy("arrival", *rank)
    )
    is_message_end = (col("block") == col("last_tie")) & ~equal_null(
        next_arrival, "arrival"
    )
    flagged_df = blocks.withColumn(
        "is_context", ~is_message_end | (col("arrival") == _MIN_ARRIVAL)
    )
    sorted_df = flagged_df.sortWithinPartitions("region", "block", "arrival", *rank)
    trend_lines = _with_arrival_trend_lines(
        sorted_df, rank, lookback + 1, whole_days=True
    ).withColumns(
        {
            "latest_date": date_from_unix_date(col("newest_day").cast("int")),
            "n_days": col("n_picked").cast("int"),
        }
    )
    return evaluate_trend_lines(trend_lines, "latest_date").select(
        arrival_col, "region", "latest_date", "n_days", *PREDICTIONS
    )


def _with_arrival_trend_lines(
    sorted_df: DataFrame, rank: Sequence[str], depth: int, whole_days: bool
) -> DataFrame:
    """Add ``<metric>_line``. Its sums pass through Arrow as flat columns, which Spark reads faster than structs."""
    sum_cols = {
        metric: {name: f"{metric}_{name}" for name in arrival_search.SUM_NAMES}
        for metric in METRICS
    }
    added_cols = [
        "n_picked",
        "newest_day",
        *(column for sums in sum_cols.values() for column in sums.values()),
    ]
    schema = StructType(
        [*sorted_df.schema, *(StructField(name, LongType()) for name in added_cols)]
    )
    search = partial(
        arrival_search.add_sums,
        rank=rank,
        metrics=METRICS,
        depth=depth,
        whole_days=whole_days,
    )
    return sorted_df.mapInArrow(search, schema).withColumns(
        {f"{metric}_line": line_sums(sums) for metric, sums in sum_cols.items()}
    )
