"""Ingest monitoring streams: running totals, counters, late rows and inactivity alerts.

None of them sets a watermark, because a report must be counted no matter how late it arrives.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    datediff,
    isnotnull,
    isnull,
    lead,
    length,
    lit,
    max_by,
    struct,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from wardcast.functions.conditions import first_match
from wardcast.functions.days import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    hour_start,
    to_utc_date,
)
from wardcast.functions.integers import floor_div
from wardcast.operators.arrival import prepend_context_rows
from wardcast.operators.blocks import split_with_lookback
from wardcast.operators.envelopes import topic_texts
from wardcast.operators.incremental import stored_since
from wardcast.operators.reports import line_count_aggregates, parse_report_lines
from wardcast.operators.shaping import (
    max_by_aggregates,
    sum_aggregates,
    with_long_counts,
)
from wardcast.schema import COUNTS_DDL, FACT_KEY, METRICS
from wardcast.sources.facts import FactTable
from wardcast.sources.logs import AppendLog
from wardcast.sources.scratch import Scratch
from wardcast.sources.tables import Table
from wardcast.streaming.batches import MicroBatch, start_foreach_batch
from wardcast.streaming.ordering import StreamOrdering
from wardcast.streaming.replay import replay

# Daily totals plus a non-null count per metric, so that a total with no values is null rather than 0.
_TALLIES = ("n_regions", "n_rows", *METRICS, *(f"n_{metric}" for metric in METRICS))
_TALLIES_DDL = "report_date date, touched boolean, " + ", ".join(
    f"{name} bigint" for name in _TALLIES
)


def daily_total_table(spark: SparkSession, path: str) -> Table:
    """Return the table of each day's region count, received row count and current totals."""
    return Table(
        spark, path, f"report_date date, n_regions bigint, n_rows bigint, {COUNTS_DDL}"
    )


def start_daily_totals(
    rows: DataFrame, totals: Table, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain daily totals over the latest row per region and day, regardless of arrival order.

    Each batch retracts its regions' previous contributions to the affected days and adds their current
    ones, which avoids re-aggregating the other regions.
    """
    totals.create()
    state_table = _state_table(rows.sparkSession, checkpoint)

    def process_batch(batch: MicroBatch) -> None:
        batch_state, previous_state = _update_state(batch, state_table)
        if previous_state is None:
            deltas = _daily_total_deltas(batch_state, +1)
        else:
            current_state = _aggregate_state(previous_state.unionByName(batch_state))
            deltas = _daily_total_deltas(current_state, +1).union(
                _daily_total_deltas(_aggregate_state(previous_state), -1)
            )
        combined = deltas.unionByName(
            batch.previous_state(_TALLIES_DDL).withColumn("touched", lit(False))
        )
        running_totals = combined.groupBy("report_date").agg(
            bool_or("touched").alias("touched"), *sum_aggregates(_TALLIES)
        )
        updated_totals = batch.save_state(running_totals, _TALLIES_DDL).filter(
            "touched"
        )
        sums = {metric: when(col(f"n_{metric}") > 0, col(metric)) for metric in METRICS}
        totals.upsert(updated_totals.withColumns(sums), ["report_date"])

    return start_foreach_batch(
        _to_state_rows(rows).drop("message_seq"), process_batch, checkpoint, every
    )


def stream_dashboard_sums(
    spark: SparkSession, data_dir: str, runs: int = 1
) -> DataFrame:
    """Return the actual daily totals for the line chart, with corrections replacing earlier values."""
    scratch = Scratch(spark, "daily-totals")
    totals = daily_total_table(spark, scratch.path("totals"))
    start = partial(
        start_daily_totals, totals=totals, checkpoint=scratch.path("checkpoint")
    )
    replay(spark, data_dir, "stats_history", "row_id", runs, start)
    return totals.read()


def late_notice_log(spark: SparkSession, path: str) -> AppendLog:
    """Return the log with one notice per late row, i.e. one dated before its region's latest report date."""
    ddl = "row_id bigint, region string, report_date date, newest_date date, days_behind int, kind string"
    return AppendLog(spark, path, ddl)


def start_late_notices(
    rows: DataFrame, notices: AppendLog, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append a notice for every late row. The job fails unless messages arrive complete and in order.

    A ``gap_fill`` is the first report for its day, a ``repeat`` matches the counts last stored for that day,
    and a ``correction`` differs from them. Rows in the same message are not compared with each other.
    """
    notices.create()
    state_table = _state_table(rows.sparkSession, checkpoint)

    def process_batch(batch: MicroBatch) -> None:
        _, previous_state = _update_state(batch, state_table)
        notices.append(_find_late_rows(batch.rows, previous_state), batch.token)

    return start_foreach_batch(
        _to_state_rows(rows),
        process_batch,
        checkpoint,
        every,
        order=StreamOrdering("message_seq", strict=True),
    )


def stream_late_rows(spark: SparkSession, data_dir: str, runs: int = 1) -> DataFrame:
    """Return a notice for each late row, which may have made stored trend values stale."""
    scratch = Scratch(spark, "late-rows")
    notices = late_notice_log(spark, scratch.path("notices"))
    start = partial(
        start_late_notices, notices=notices, checkpoint=scratch.path("checkpoint")
    )
    replay(spark, data_dir, "stats_history", "message_seq", runs, start)
    return notices.read().drop("load")


def silence_table(spark: SparkSession, path: str) -> Table:
    """Return the table with one alert per inactivity period, partitioned by start month."""
    ddl = "region string, silent_from timestamp, resumed_at timestamp, silent_seconds bigint, month date"
    return Table(spark, path, ddl, "month")


def start_silence_alerts(
    rows: DataFrame,
    alerts: Table,
    checkpoint: str,
    every: str | None = None,
    hours: int = 48,
) -> StreamingQuery:
    """Upsert an alert whenever a region is inactive for more than ``hours``.

    Uses event time (the latest ``stored_at`` seen), never processing time. An alert stays open, with a null
    ``resumed_at``, until the region's next row. Rows must arrive in ``stored_at`` order.
    """
    alerts.create()
    threshold_micros = hours * MICROS_PER_HOUR
    state_ddl = "region string, last_seen bigint, next_seen bigint"

    def process_batch(batch: MicroBatch) -> None:
        open_gaps = batch.previous_state(state_ddl).filter(isnull("next_seen"))
        events = batch.rows.union(open_gaps.select("region", "last_seen"))
        gaps = batch.save_state(
            _find_activity_gaps(events, threshold_micros), state_ddl
        )
        gap_micros = coalesce(
            "next_seen", gaps.select(F.max("last_seen")).scalar()
        ) - col("last_seen")
        alert_rows = gaps.filter(gap_micros > threshold_micros).select(
            "region",
            timestamp_micros("last_seen").alias("silent_from"),
            timestamp_micros("next_seen").alias("resumed_at"),
            floor_div(gap_micros, MICROS_PER_SECOND).alias("silent_seconds"),
        )
        alerts.upsert(
            alert_rows.withColumn("month", trunc(to_utc_date("silent_from"), "month")),
            ["region", "silent_from"],
        )

    return start_foreach_batch(
        rows.select("region", unix_micros("stored_at").alias("seen")),
        process_batch,
        checkpoint,
        every,
    )


def stream_silent_regions(
    spark: SparkSession, data_dir: str, runs: int = 1
) -> DataFrame:
    """Return every period in which a region was inactive for more than two days."""
    scratch = Scratch(spark, "silences")
    alerts = silence_table(spark, scratch.path("alerts"))
    start = partial(
        start_silence_alerts, alerts=alerts, checkpoint=scratch.path("checkpoint")
    )
    replay(spark, data_dir, "stats_history", "stored_at", runs, start)
    return alerts.read().drop("month")


def counter_table(spark: SparkSession, path: str) -> Table:
    """Return the table of ingest counters, with one row per hour in which records were produced."""
    ddl = """hour_start timestamp, n_records bigint, n_bytes bigint, n_rejected_records bigint,
             n_valid_lines bigint, n_invalid_lines bigint"""
    return Table(spark, path, ddl)


def start_ingest_counters(
    records: DataFrame, counters: Table, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the topic's record, byte, line and rejection counts per hour of ``produced_at``.

    The running sums are kept in Spark's state store; each batch upserts the hours it changed.
    """
    counters.create()
    passthrough_cols = [
        hour_start("produced_at").alias("hour_start"),
        length("record_value").alias("value_bytes"),
    ]
    lines = parse_report_lines(topic_texts(records, passthrough_cols))
    n_bytes = zeroifnull(F.sum(when(col("line_no") == 0, col("value_bytes"))))
    hourly_counts = lines.groupBy("hour_start").agg(
        n_bytes.alias("n_bytes"), *line_count_aggregates()
    )

    def process_batch(batch: MicroBatch) -> None:
        counters.upsert(batch.rows, ["hour_start"])

    return start_foreach_batch(
        hourly_counts, process_batch, checkpoint, every, output_mode="update"
    )


def stream_ingest_counters(
    spark: SparkSession, data_dir: str, runs: int = 1
) -> DataFrame:
    """Return the hourly counters after consuming the whole topic."""
    scratch = Scratch(spark, "counters")
    counters = counter_table(spark, scratch.path("counters"))
    start = partial(
        start_ingest_counters, counters=counters, checkpoint=scratch.path("checkpoint")
    )
    replay(spark, data_dir, "topic_records", "record_offset", runs, start)
    return counters.read()


def _state_table(spark: SparkSession, checkpoint: str) -> FactTable:
    """Return a job's state table: aggregates per region and day, ``now`` and ``before`` the last ``batch`` to update them."""
    state_type = f"struct<origin_id bigint, {COUNTS_DDL}, n_rows bigint>"
    ddl = f"region string, report_date date, batch bigint, now {state_type}, before {state_type}"
    return FactTable(spark, f"{checkpoint}/digests", ddl).create()


def _to_state_rows(history: DataFrame) -> DataFrame:
    """Convert history rows to unaggregated state rows, each with an ``n_rows`` of 1."""
    origin_id = col("row_id").alias("origin_id")
    return history.select(
        "message_seq", *FACT_KEY, origin_id, *METRICS, lit(1).alias("n_rows")
    )


def _aggregate_state(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*FACT_KEY).agg(
        *max_by_aggregates(["origin_id", *METRICS], "origin_id"),
        *sum_aggregates(["n_rows"]),
    )


def _update_state(
    batch: MicroBatch, state_table: FactTable
) -> tuple[DataFrame, DataFrame | None]:
    """Merge the batch's aggregates into the state table and return them with their regions' previous state, if any.

    Days before a region's earliest date in the batch are excluded: its rows can neither replace them nor be late relative to them.
    """
    batch_state = batch.scratch.materialize(
        with_long_counts(_aggregate_state(batch.rows))
    )
    incoming = struct("origin_id", *METRICS, "n_rows")
    before = col("before")
    updates = batch_state.withColumn("batch", lit(batch.number))
    if not batch.number:
        state_table.overwrite(
            updates.withColumns({"now": incoming, "before": when(lit(False), incoming)})
        )
        return batch_state, None

    # A retried batch may have already written its own state.
    previous_value = (
        when(col("batch") == batch.number, before).otherwise(col("now")).alias("before")
    )
    previous_state = batch.scratch.materialize(
        stored_since(state_table, batch_state)
        .select(*FACT_KEY, previous_value)
        .dropna(subset="before")
    )
    latest = when(before.origin_id > col("origin_id"), before).otherwise(incoming)
    merged = latest.withField("n_rows", col("n_rows") + zeroifnull(before.n_rows))
    state_table.upsert(
        updates.join(previous_state, list(FACT_KEY), "left").withColumn("now", merged),
        FACT_KEY,
    )
    return batch_state, previous_state.select(*FACT_KEY, "before.*")


def _daily_total_deltas(state: DataFrame, sign: int) -> DataFrame:
    """Return each row's contribution to its daily totals, or its retraction when ``sign`` is -1."""
    count_cols = {
        "n_regions": lit(1),
        **{f"n_{metric}": isnotnull(metric).cast("int") for metric in METRICS},
    }
    signed_cols = [(sign * col(name)).alias(name) for name in _TALLIES]
    return state.withColumns(count_cols).select(
        "report_date", lit(True).alias("touched"), *signed_cols
    )


def _find_late_rows(rows: DataFrame, previous_state: DataFrame | None) -> DataFrame:
    """Find and classify rows dated before the latest report date already received for their region."""
    preceding_window = Window.orderBy("arrival").rangeBetween(
        Window.unboundedPreceding, -1
    )
    counts = struct(*METRICS)
    newest_date = F.max("report_date").over(
        preceding_window.partitionBy("region", "block")
    )
    stored_counts = max_by(counts, "origin_id").over(
        preceding_window.partitionBy("region", "block", "report_date")
    )
    kind = first_match(
        {"gap_fill": isnull("stored"), "repeat": col("stored") == counts}
    ).otherwise("correction")
    return (
        split_with_lookback(
            prepend_context_rows(rows, "message_seq", previous_state),
            "arrival",
            ["origin_id"],
            depth=1,
        )
        .withColumn("newest_date", newest_date)
        .withColumn("stored", stored_counts)
        .withColumn("days_behind", datediff("newest_date", "report_date"))
        .filter(~col("is_context") & (col("days_behind") > 0))
        .select(
            col("origin_id").alias("row_id"),
            *FACT_KEY,
            "newest_date",
            "days_behind",
            kind.alias("kind"),
        )
    )


def _find_activity_gaps(events: DataFrame, threshold_micros: int) -> DataFrame:
    """Return each region's gaps longer than ``threshold_micros``, plus the open gap after its last event.

    No such gap fits inside a time bucket of that length, so only each bucket's first and last timestamps
    need sorting. This reduces a continuously active region to one row per bucket.
    """
    next_seen = col("next_seen")
    last_seen = col("last_seen")
    return (
        events.groupBy("region", floor_div(col("seen"), threshold_micros))
        .agg(F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))
        .withColumn(
            "next_seen",
            lead("first_seen").over(Window.partitionBy("region").orderBy("first_seen")),
        )
        .filter(next_seen.isNull() | (next_seen - last_seen > threshold_micros))
    )
