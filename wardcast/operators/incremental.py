"""Process new reports against only the affected part of a store, to avoid shuffling all of it.

New reports are read several times, so materialize them first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_from_unix_date,
    date_sub,
    desc,
    first,
    greatest,
    isnotnull,
    lit,
    negative,
    row_number,
    struct,
    unix_date,
    when,
)

from wardcast.functions.conditions import first_match
from wardcast.operators.rolling import LOOKBACK, daily_window, with_predictions
from wardcast.operators.shaping import evaluate_once
from wardcast.operators.skew import join_regions
from wardcast.schema import (
    FACT_KEY,
    VALUE_COLUMNS,
    FITTED_COLUMNS,
    METRICS,
    POSITION_COLUMNS,
    PREDICTIONS,
    PROVENANCE_COLUMNS,
)
from wardcast.sources.facts import FactLog, FactStore, FactTable
from wardcast.sources.scratch import Scratch

# Maximum number of region codes to push down to a scan for bucket and row group pruning.
_MAX_IN_LIST_SIZE = 1_000


class _AffectedRegions:
    """Each affected ``region`` and the ``first_day`` for which it has a new report. Integer days are epoch days."""

    def __init__(self, df: DataFrame):
        self.rows, day = df, unix_date("first_day")
        self._earliest = (
            df.select(day.alias("day"), "region")
            .orderBy("day")
            .take(_MAX_IN_LIST_SIZE + 1)
        )
        if len(self._earliest) > _MAX_IN_LIST_SIZE:
            self.listed, (self.count, self.latest) = (
                None,
                df.agg(count("*"), F.max(day)).first(),
            )
        else:
            self.listed = [row.region for row in self._earliest]
            self.count, self.latest = len(self.listed), max(
                (row.day for row in self._earliest), default=0
            )

    def stored_from(self, store: FactStore, days_before: int) -> DataFrame:
        """Read each region's stored rows, starting ``days_before`` days before its ``first_day``.

        The few regions with the earliest dates are read separately, so they do not widen the scan for the others.
        """
        cutoff_day = (
            self._earliest[min(self.count // 2, _MAX_IN_LIST_SIZE)].day
            if self.count
            else 0
        )
        stored_df = store.look_up(self.listed, cutoff_day - days_before)
        if late_regions := [
            row.region for row in self._earliest if row.day < cutoff_day
        ]:
            older_df = store.look_up(late_regions, self._earliest[0].day - days_before)
            stored_df = stored_df.unionByName(
                older_df.filter(_is_before(cutoff_day - days_before))
            )
        is_in_range = col("report_date") >= date_sub("first_day", days_before)
        return join_regions(stored_df, self.rows, self.count).filter(is_in_range)


def stored_since(store: FactStore, incoming_df: DataFrame) -> DataFrame:
    """Read each incoming region's stored rows from its earliest incoming report date onwards."""
    return (
        _get_affected_regions(incoming_df)
        .stored_from(store, days_before=0)
        .drop("first_day")
    )


def read_affected_history(
    store: FactStore, incoming_df: DataFrame, scratch: Scratch, lookback: int = LOOKBACK
) -> DataFrame:
    """Read the stored rows that incoming rows can depend on or affect.

    For each incoming region, returns its rows from its earliest incoming date (``first_day``) onwards and at
    least the ``lookback`` latest before that. For most regions these fall within the last few weeks. Older
    dates are scanned only for the remaining regions, unless the store's metadata shows they have none.
    """
    regions = _get_affected_regions(incoming_df)
    day = col("report_date")
    scan_days = 2 * lookback
    recent_df = regions.stored_from(store, scan_days)
    scan_start = date_sub("first_day", scan_days)
    if (
        not store.knows_first_days()
        and store.look_up().filter(_is_before(regions.latest - scan_days)).isEmpty()
    ):
        return recent_df

    complete_df = (
        recent_df.filter(day < col("first_day"))
        .groupBy("region")
        .count()
        .filter(col("count") >= lookback)
    )
    incomplete_df = regions.rows.join(complete_df, "region", "left_anti")
    if store.knows_first_days():
        first_days_df = incomplete_df.join(
            store.first_days().read(regions.listed), "region"
        )
        incomplete_df = first_days_df.filter(col("stored_since") < scan_start).drop(
            "stored_since"
        )
    sparse_regions = _AffectedRegions(scratch.materialize(incomplete_df))
    if not sparse_regions.count:
        return recent_df
    older_df = store.look_up(sparse_regions.listed).filter(
        _is_before(sparse_regions.latest - scan_days)
    )
    return recent_df.unionByName(
        join_regions(older_df, sparse_regions.rows, sparse_regions.count).filter(
            day < scan_start
        )
    )


def read_lookback_history(
    log: FactLog, incoming_df: DataFrame, scratch: Scratch, lookback: int = LOOKBACK
) -> DataFrame:
    """Read the rows of an append-only store that can fall within an incoming row's lookback.

    Returns at most ``lookback`` rows per region and day. Within a day, a higher ``line_no`` means stored later.
    """
    # All days before a region's first new day form one group, as only its latest rows can be selected.
    date_group = greatest("report_date", date_sub("first_day", 1))
    recency_window = Window.partitionBy("region", date_group).orderBy(
        *map(desc, ("report_date", "load", *PROVENANCE_COLUMNS))
    )
    return (
        read_affected_history(log, incoming_df, scratch, lookback)
        .withColumn("recency", row_number().over(recency_window))
        .filter(col("recency") <= lookback)
        .select(*FACT_KEY, *METRICS, negative("recency").alias("line_no"))
    )


def refit_changes(
    store: FactTable, updates_df: DataFrame, scratch: Scratch, lookback: int = LOOKBACK
) -> DataFrame:
    """Return the rows to upsert to keep a fitted table identical to a full rebuild.

    ``updates_df`` has one report per region and day. Each replaces the stored report unless that came from
    a later position in the same origin, or the store has already processed the update. ``change`` is
    ``inserted``, ``corrected`` (name or counts), ``refitted`` (trend values only) or ``confirmed`` (the
    same values from a newer report).
    """
    report = struct("epoch_seconds", *VALUE_COLUMNS, *PROVENANCE_COLUMNS)
    trend = array(*PREDICTIONS)
    history_df = read_affected_history(store, updates_df, scratch, lookback)
    existing_df = history_df.select(
        *FACT_KEY, report.alias("old"), trend.alias("old_trend")
    )
    # Repartition by region so the aggregation and all downstream windows share one shuffle.
    paired_df = (
        existing_df.unionByName(
            updates_df.select(*FACT_KEY, report.alias("new")), allowMissingColumns=True
        )
        .repartition("region")
        .groupBy(*FACT_KEY)
        .agg(
            *(
                first(name, ignorenulls=True).alias(name)
                for name in ("old", "old_trend", "new")
            )
        )
    )

    old, new, merged, is_replaced = map(col, ("old", "new", "kept", "replaced"))
    is_unprocessed = lit(True)
    for origin, high_watermark in store.weighed().items():
        is_unprocessed &= (new.origin != origin) | (new.origin_id > high_watermark)
    has_later_position = _select_struct_fields(
        new, POSITION_COLUMNS
    ) > _select_struct_fields(old, POSITION_COLUMNS)
    is_newer = old.isNull() | when(
        old.origin == new.origin, has_later_position
    ).otherwise(is_unprocessed)
    flagged_df = paired_df.withColumn(
        "replaced", new.isNotNull() & is_newer
    ).withColumns(
        {
            "affected": F.max(is_replaced).over(
                daily_window().rowsBetween(-lookback, 0)
            ),
            "needed": F.max(is_replaced).over(
                daily_window().rowsBetween(-lookback, lookback)
            ),
            "kept": when(is_replaced, new).otherwise(old),
        }
    )
    refitted_df = with_predictions(
        flagged_df.filter("needed").select("*", "kept.*"), lookback
    ).filter("affected")

    change_conditions = {
        "inserted": old.isNull(),
        "corrected": _select_struct_fields(merged, VALUE_COLUMNS)
        != _select_struct_fields(old, VALUE_COLUMNS),
        "refitted": trend != col("old_trend"),
        "confirmed": is_replaced,
    }
    classified_df = evaluate_once(refitted_df, change=first_match(change_conditions))
    return classified_df.filter(isnotnull("change")).select(
        *FITTED_COLUMNS, *PROVENANCE_COLUMNS, "change"
    )


def _get_affected_regions(incoming_df: DataFrame) -> _AffectedRegions:
    return _AffectedRegions(
        incoming_df.groupBy("region").agg(F.min("report_date").alias("first_day"))
    )


def _is_before(epoch_day: int) -> Column:
    return col("report_date") < date_from_unix_date(lit(epoch_day))


def _select_struct_fields(struct_col: Column, field_names: Sequence[str]) -> Column:
    """Project a struct onto the given fields for ordered, null-safe comparison."""
    return struct(*(struct_col[name].alias(name) for name in field_names))
