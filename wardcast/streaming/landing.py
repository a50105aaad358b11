"""Streaming jobs that parse newly landed files and lines into typed rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from wardcast.operators.envelopes import extract_file_texts
from wardcast.operators.reports import (
    parse_report_lines,
    received_time_columns,
    with_typed_fields,
)
from wardcast.operators.skew import salted_join
from wardcast.plans.datasets import load_current_features
from wardcast.plans.files import filter_dated_files, is_fetch_successful
from wardcast.schema import LABEL_COLUMNS, LABELS_DDL, REPORT_DDL
from wardcast.sources import stores
from wardcast.sources.logs import AppendLog
from wardcast.sources.scratch import Scratch
from wardcast.streaming.batches import MicroBatch, start_foreach_batch
from wardcast.streaming.intake import BatchStatsCallback, log_report, start_ingestion
from wardcast.streaming.ordering import StreamOrdering
from wardcast.streaming.replay import replay


def file_row_log(spark: SparkSession, path: str) -> AppendLog:
    """Return the log of valid lines from all fetched files, including refetches."""
    return AppendLog(
        spark,
        path,
        f"fetch_id bigint, line_no int, feed string, file_date date, {REPORT_DDL}",
    )


def start_file_ingest(
    files: DataFrame,
    store: AppendLog,
    quarantine: AppendLog,
    checkpoint: str,
    every: str | None = None,
    report: BatchStatsCallback = log_report,
    freeform_dates: bool = False,
    batch_limit: int | None = None,
) -> StreamingQuery:
    """Append the valid lines of each fetched daily file, skipping unrecognized file names and failed fetches."""
    store.create()

    def append_reports(reports_df: DataFrame, batch: MicroBatch) -> None:
        store.append(reports_df, batch.token)

    def parse_lines(files_df: DataFrame) -> DataFrame:
        passthrough_cols = [
            "fetch_id",
            "feed",
            "file_date",
            *received_time_columns("fetched_at", freeform_dates),
        ]
        return parse_report_lines(
            extract_file_texts(files_df, passthrough_cols), freeform_dates
        )

    fetched_df = filter_dated_files(files).filter(is_fetch_successful())
    order = StreamOrdering("fetch_id", batch_limit)
    return start_ingestion(
        fetched_df,
        order,
        parse_lines,
        append_reports,
        quarantine,
        checkpoint,
        every,
        report,
    )


def stream_file_ingest(spark: SparkSession, data_dir: str, runs: int = 1) -> DataFrame:
    """Ingest each daily file exactly once and return the typed rows."""
    scratch = Scratch(spark, "file-ingest")
    store = file_row_log(spark, scratch.path("store"))
    quarantine = stores.text_quarantine(spark, scratch.path("quarantine"))
    start = partial(
        start_file_ingest,
        store=store,
        quarantine=quarantine,
        checkpoint=scratch.path("checkpoint"),
    )
    replay(spark, data_dir, "daily_files", "fetch_id", runs, start)
    return store.read().drop("load")


def labelled_line_log(spark: SparkSession, path: str) -> AppendLog:
    """Return the log of valid landed lines enriched with their region's map feature labels."""
    ddl = f"line_id bigint, region string, report_date date, region_name string, has_feature boolean, {LABELS_DDL}"
    return AppendLog(spark, path, ddl)


def start_labelling(
    lines: DataFrame,
    features: DataFrame,
    store: AppendLog,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each valid line once, enriched with its region's map feature labels where available.

    ``features`` has one row per region code and is read in every batch. The join runs per batch
    because a stream-static join cannot spread a skewed region key across tasks.
    """
    store.create()
    labels_df = features.select(
        col("istat_id").alias("region"), lit(True).alias("has_feature"), *LABEL_COLUMNS
    )
    valid_df = (
        with_typed_fields(lines)
        .filter(isnull("reason"))
        .select("line_id", "region", "report_date", "region_name")
    )

    def process_batch(batch: MicroBatch) -> None:
        deduplicated_df = batch.scratch.materialize(batch.rows.distinct())
        labelled_df = salted_join(
            deduplicated_df, labels_df, ["region"], left_id="line_id", how="left"
        )
        store.append_missing(labelled_df.fillna({"has_feature": False}), ["line_id"])

    return start_foreach_batch(valid_df, process_batch, checkpoint, every)


def stream_label_reports(
    spark: SparkSession, data_dir: str, runs: int = 1
) -> DataFrame:
    """Run the labelling job and return the valid landed lines with their map attributes."""
    scratch = Scratch(spark, "labelling")
    features = scratch.materialize(
        load_current_features(spark, data_dir).select("istat_id", *LABEL_COLUMNS)
    )
    store = labelled_line_log(spark, scratch.path("store"))
    start = partial(
        start_labelling,
        features=features,
        store=store,
        checkpoint=scratch.path("checkpoint"),
    )
    replay(spark, data_dir, "report_lines", "line_id", runs, start)
    return store.read().drop("load")
