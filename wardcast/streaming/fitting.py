"""Streaming jobs that fit the rolling trend as reports arrive."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wardcast.operators.arrival import fit_after_each_message, fit_on_arrival
from wardcast.operators.current import get_latest_per_day, get_latest_reports
from wardcast.operators.envelopes import poll_texts, topic_texts
from wardcast.operators.incremental import read_lookback_history, refit_changes
from wardcast.operators.reports import parse_report_lines, received_time_columns
from wardcast.operators.rolling import get_latest_rows, with_predictions
from wardcast.plans.dashboard import compute_daily_sums
from wardcast.plans.datasets import load_history
from wardcast.plans.store import append_history
from wardcast.schema import (
    COUNTS_DDL,
    FACT_KEY,
    FITTED_COLUMNS,
    METRICS,
    PREDICTIONS_DDL,
)
from wardcast.sources import stores
from wardcast.sources.facts import FactLog, FactTable
from wardcast.sources.logs import AppendLog
from wardcast.sources.scratch import Scratch
from wardcast.sources.topics import FolderTopic, Topic
from wardcast.streaming.batches import MicroBatch, start_foreach_batch
from wardcast.streaming.intake import BatchStatsCallback, log_report, start_ingestion
from wardcast.streaming.ordering import StreamOrdering
from wardcast.streaming.publishing import start_event_publisher
from wardcast.streaming.replay import replay

_NEWEST_DAYS_DDL = f"region string, report_date date, row_id bigint, {COUNTS_DDL}"

# After this many batches the job is likely long-running, so tracking each region's first date is worth the cost.
_BATCHES_BEFORE_LISTING = 3


def start_trend_append(
    records: DataFrame,
    store: FactLog,
    quarantine: AppendLog,
    checkpoint: str,
    every: str | None = None,
    report: BatchStatsCallback = log_report,
    freeform_dates: bool = False,
    batch_limit: int | None = None,
) -> StreamingQuery:
    """Start the main job, which fits each topic line against previously stored rows and appends it.

    Stored rows are never updated. Each fit also includes earlier records from the same batch, so the
    result is independent of batch boundaries and of ``batch_limit``, the number of records processed
    at a time. The job fails if a record arrives after one with a higher offset has been stored. With
    ``freeform_dates``, dates such as ``5 Dec 2023`` are accepted instead of quarantined.
    """
    store.create()

    def fit_and_append(reports: DataFrame, batch: MicroBatch) -> None:
        if store.holds(batch.token):
            return
        history_df = None
        if not store.is_new():
            history_df = batch.scratch.materialize(
                read_lookback_history(store, reports, batch.scratch)
            )
        store.append(
            fit_on_arrival(reports, "origin_id", ["arrival", "line_no"], history_df),
            batch.token,
        )
        _maybe_track_first_days(store, batch)

    order = StreamOrdering("record_offset", batch_limit, strict=True)
    return start_ingestion(
        records,
        order,
        _topic_reader(freeform_dates),
        fit_and_append,
        quarantine,
        checkpoint,
        every,
        report,
    )


def append_topic(store: FactLog, data_dir: str, runs: int = 1) -> DataFrame:
    """Run the main job on the topic records in ``data_dir`` and return the appended rows."""
    replay(
        store.spark,
        data_dir,
        "topic_records",
        "record_offset",
        runs,
        _bind_store(store, start_trend_append),
    )
    appended_df = store.read().where(col("origin") == "topic")
    return appended_df.select(
        col("origin_id").alias("record_offset"), "line_no", *FITTED_COLUMNS
    )


def stream_trend_append(spark: SparkSession, data_dir: str, runs: int = 1) -> DataFrame:
    """Run the main job against an empty store and return the appended rows."""
    store = stores.fitted_log(spark, Scratch(spark, "trend-append").path("store"))
    return append_topic(store, data_dir, runs)


def resume_trend_append(spark: SparkSession, data_dir: str, runs: int = 1) -> DataFrame:
    """Run the main job against a store preloaded with history and return the appended rows."""
    store = stores.fitted_log(spark, Scratch(spark, "trend-append").path("store"))
    append_history(load_history(spark, data_dir), store)
    return append_topic(store, data_dir, runs)


def start_events_to_store(
    events: DataFrame,
    topic: Topic,
    store: FactLog,
    work_dir: str,
    every: str | None = None,
    freeform_dates: bool = False,
) -> list[StreamingQuery]:
    """Start both stages of the default mode: publish log events to the topic and run the main job on it.

    Checkpoints and quarantine tables are written under ``work_dir``. With a trigger interval the stages
    run concurrently; otherwise the second starts after the first terminates.
    """
    spark = events.sparkSession
    event_quarantine = stores.text_quarantine(spark, f"{work_dir}/publish/quarantine")
    publisher = start_event_publisher(
        events, topic, event_quarantine, f"{work_dir}/publish/checkpoint", every
    )
    if not every:
        publisher.awaitTermination()
    line_quarantine = stores.text_quarantine(spark, f"{work_dir}/fit/quarantine")
    sink_args = store, line_quarantine, f"{work_dir}/fit/checkpoint"
    return [
        publisher,
        start_trend_append(
            topic.read_stream(), *sink_args, every, freeform_dates=freeform_dates
        ),
    ]


def events_to_dashboard(spark: SparkSession, data_dir: str, runs: int = 1) -> DataFrame:
    """Replay log events through the topic and the main job, and return the line chart's daily totals."""
    scratch = Scratch(spark, "events")
    topic = FolderTopic(spark, scratch.path("topic"))
    store = stores.fitted_log(spark, scratch.path("store"))

    def start(events: DataFrame) -> StreamingQuery:
        return start_events_to_store(events, topic, store, scratch.path("work"))[-1]

    replay(spark, data_dir, "shipper_events", "event_seq", runs, start)
    return compute_daily_sums(store.read())


def start_event_time_fit(
    records: DataFrame,
    store: FactTable,
    quarantine: AppendLog,
    checkpoint: str,
    every: str | None = None,
    report: BatchStatsCallback = log_report,
    freeform_dates: bool = False,
    batch_limit: int | None = None,
) -> StreamingQuery:
    """Incrementally update a fitted table to match a full rebuild from the topic, regardless of arrival order."""
    upsert = partial(_upsert_and_refit, store.create())
    order = StreamOrdering("record_offset", batch_limit)
    return start_ingestion(
        records,
        order,
        _topic_reader(freeform_dates),
        upsert,
        quarantine,
        checkpoint,
        every,
        report,
    )


def stream_event_time_fit(
    spark: SparkSession, data_dir: str, runs: int = 1
) -> DataFrame:
    """Replay the entire topic, including late and corrected reports, and return the fitted table."""
    store = stores.fitted_table(spark, Scratch(spark, "event-time").path("store"))
    replay(
        spark,
        data_dir,
        "topic_records",
        "record_offset",
        runs,
        _bind_store(store, start_event_time_fit),
    )
    return store.read().select(*FITTED_COLUMNS)


def start_weekly_run(
    polls: DataFrame,
    store: FactTable,
    quarantine: AppendLog,
    checkpoint: str,
    every: str | None = None,
    report: BatchStatsCallback = log_report,
    freeform_dates: bool = False,
) -> StreamingQuery:
    """Update a fitted table with the weekly poll responses received since the last run."""
    upsert = partial(_upsert_and_refit, store.create())

    def parse_lines(polls_df: DataFrame) -> DataFrame:
        return parse_report_lines(
            poll_texts(polls_df, received_time_columns("polled_at", freeform_dates)),
            freeform_dates,
        )

    return start_ingestion(
        polls,
        StreamOrdering("poll_id"),
        parse_lines,
        upsert,
        quarantine,
        checkpoint,
        every,
        report,
    )


def weekly_incremental_run(
    spark: SparkSession, data_dir: str, runs: int = 2
) -> DataFrame:
    """Ingest the weekly poll responses over several runs and return the fitted table."""
    store = stores.fitted_table(spark, Scratch(spark, "weekly").path("store"))
    replay(
        spark,
        data_dir,
        "weekly_polls",
        "poll_id",
        runs,
        _bind_store(store, start_weekly_run),
    )
    return store.read().select(*FITTED_COLUMNS)


def current_trend_log(spark: SparkSession, path: str) -> AppendLog:
    """Return the log of trend snapshots, with one row per region and message."""
    return AppendLog(
        spark,
        path,
        f"message_seq bigint, region string, latest_date date, n_days int, {PREDICTIONS_DDL}",
    )


def start_stateful_fit(
    rows: DataFrame, trends: AppendLog, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Emit a region's trend after every message, keeping only its 15 latest report dates in state.

    State is stored in a table because ``applyInPandasWithState`` would send all of a region's rows in
    a batch to a single task. The query fails unless messages arrive complete and in order.
    """
    trends.create()

    def process_batch(batch: MicroBatch) -> None:
        state_df = batch.previous_state(_NEWEST_DAYS_DDL)
        trends.append(
            fit_after_each_message(batch.rows, "message_seq", ["row_id"], state_df),
            batch.token,
        )
        merged_df = get_latest_per_day(
            state_df.unionByName(batch.rows.drop("message_seq")), ["row_id"]
        )
        batch.save_state(get_latest_rows(merged_df), _NEWEST_DAYS_DDL)

    rows = rows.select("message_seq", *FACT_KEY, "row_id", *METRICS)
    return start_foreach_batch(
        rows,
        process_batch,
        checkpoint,
        every,
        order=StreamOrdering("message_seq", strict=True),
    )


def stream_stateful_fit(spark: SparkSession, data_dir: str, runs: int = 1) -> DataFrame:
    """Replay the history and return each region's trend after every message, without any store lookups."""
    scratch = Scratch(spark, "stateful-fit")
    trends = current_trend_log(spark, scratch.path("trends"))
    start = partial(
        start_stateful_fit, trends=trends, checkpoint=scratch.path("checkpoint")
    )
    replay(spark, data_dir, "stats_history", "message_seq", runs, start)
    return trends.read().drop("load")


def _topic_reader(freeform_dates: bool) -> Callable[[DataFrame], DataFrame]:
    return lambda records: parse_report_lines(
        topic_texts(records, received_time_columns("produced_at", freeform_dates)),
        freeform_dates,
    )


def _upsert_and_refit(store: FactTable, reports: DataFrame, batch: MicroBatch) -> None:
    if store.is_new():
        store.replace(with_predictions(get_latest_reports(reports)))
    else:
        updates_df = batch.scratch.materialize(get_latest_reports(reports))
        store.upsert(refit_changes(store, updates_df, batch.scratch), FACT_KEY)
    _maybe_track_first_days(store, batch)


def _maybe_track_first_days(store: FactLog | FactTable, batch: MicroBatch) -> None:
    if batch.number >= _BATCHES_BEFORE_LISTING:
        store.first_days()


def _bind_store(
    store: FactLog | FactTable, start: Callable[..., StreamingQuery]
) -> Callable[..., StreamingQuery]:
    """Bind ``store``, a new quarantine table and a new checkpoint to a job's ``start`` function."""
    scratch = Scratch(store.spark, "intake")
    quarantine = stores.text_quarantine(store.spark, scratch.path("quarantine"))
    return partial(
        start, store=store, quarantine=quarantine, checkpoint=scratch.path("checkpoint")
    )
