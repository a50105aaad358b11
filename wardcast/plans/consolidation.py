"""Consolidate the legacy store and all reports received since, from any source, into one continuous fitted history."""

from collections.abc import Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    element_at,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    to_json,
    when,
)

from wardcast.functions.conditions import first_match
from wardcast.operators.date_recovery import normalize_dates
from wardcast.operators.envelopes import (
    event_texts,
    extract_file_texts,
    poll_texts,
    topic_texts,
)
from wardcast.operators.reports import (
    to_report_rows,
    parse_report_lines,
    get_rejected_lines,
    with_typed_fields,
)
from wardcast.operators.rolling import with_predictions
from wardcast.operators.shaping import latest, ensure_min_partitions
from wardcast.operators.skew import preaggregate_hot_regions
from wardcast.schema import (
    FACT_KEY,
    VALUE_COLUMNS,
    POSITION_COLUMNS,
    PREDICTIONS,
    PROVENANCE_COLUMNS,
)
from wardcast.sources import stores
from wardcast.sources.facts import FactTable
from wardcast.sources.inputs import read_input
from wardcast.sources.logs import AppendLog
from wardcast.sources.scratch import Scratch, materialize


class SourceSpec(NamedTuple):
    """A source table's ``origin`` label in the store and the name of its arrival timestamp column."""

    origin: str
    time: str


# Order matters: when two reports have the same arrival time, the source listed later takes precedence.
SOURCES = {
    "stats_history": SourceSpec("history", "stored_at"),
    "report_lines": SourceSpec("new", "received_at"),
    "daily_files": SourceSpec("file", "fetched_at"),
    "topic_records": SourceSpec("topic", "produced_at"),
    "shipper_events": SourceSpec("event", "received_at"),
    "weekly_polls": SourceSpec("poll", "polled_at"),
}

_TEXTS = {
    "daily_files": lambda files, keep: extract_file_texts(
        files.filter(col("http_status") == 200), keep
    ),
    "topic_records": topic_texts,
    "shipper_events": event_texts,
    "weekly_polls": poll_texts,
}
_JUDGED = ("received_at", "reason", "raw")


def consolidate_sources(
    inputs: Mapping[str, DataFrame],
    store: FactTable,
    quarantine: AppendLog,
    freeform_dates: bool = False,
) -> DataFrame:
    """Overwrite the store with the fitted history of ``inputs``, which are keyed by names from ``SOURCES``.

    For each region and day, each source's last valid line is a candidate, and the latest to arrive is kept.
    Returns the stored rows with their candidate count in ``n_sources``. Invalid input is quarantined
    idempotently. The weekly run and the streaming upsert can resume from the store, even if they start
    by replaying the same input.
    """
    if not inputs or inputs.keys() - SOURCES.keys():
        raise ValueError(
            f"expected one or more of {', '.join(SOURCES)}, got {sorted(inputs)}"
        )
    store.create()
    with Scratch(store.spark, "sources") as scratch:
        lines = reduce(
            DataFrame.unionByName,
            _parse_and_validate_sources(inputs, freeform_dates, scratch),
        )
        quarantine.create().append_missing(
            get_rejected_lines(lines).distinct(), PROVENANCE_COLUMNS
        )
        reports = lines.filter(isnull("reason") & isnotnull("region")).drop(
            "reason", "raw"
        )
        fitted_df = materialize(with_predictions(resolve_source_conflicts(reports)))
        store.replace(
            fitted_df,
            weighed=dict(reports.groupBy("origin").agg(F.max("origin_id")).collect()),
        )
    store.first_days()
    return fitted_df


def resolve_source_conflicts(reports: DataFrame) -> DataFrame:
    """Deduplicate reports to one row per region and day, adding the number of origins as ``n_sources``.

    Takes each origin's last report, then keeps the one with the latest ``received_at``.
    """
    get_latest_per_origin = partial(
        latest, key=[*FACT_KEY, "origin"], order=POSITION_COLUMNS
    )
    # A single shuffle by region serves both deduplication steps and the subsequent trend fit.
    candidates = get_latest_per_origin(
        preaggregate_hot_regions(reports, get_latest_per_origin).repartition("region")
    )
    latest_report = max_by(
        struct("epoch_seconds", *VALUE_COLUMNS, *PROVENANCE_COLUMNS),
        struct("received_at", _source_number()),
    )
    resolved_df = candidates.groupBy(*FACT_KEY).agg(
        latest_report.alias("winner"), count("*").cast("int").alias("n_sources")
    )
    return resolved_df.select(*FACT_KEY, "winner.*", "n_sources")


def consolidate_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted history of all six sources, with the source table and row ID of each record."""
    scratch = Scratch(spark, "consolidation")
    store = stores.fitted_table(spark, scratch.path("store"))
    quarantine = stores.text_quarantine(spark, scratch.path("quarantine"))
    fitted_df = consolidate_sources(
        {name: read_input(spark, data_dir, name) for name in SOURCES}, store, quarantine
    )
    source = element_at(lit(list(SOURCES)), _source_number()).alias("source")
    return fitted_df.select(
        *FACT_KEY,
        source,
        col("origin_id").alias("source_id"),
        "n_sources",
        *VALUE_COLUMNS,
        *PREDICTIONS,
    )


def _parse_and_validate_sources(
    inputs: Mapping[str, DataFrame], freeform_dates: bool, scratch: Scratch
) -> list[DataFrame]:
    """Convert the inputs to the output schema of ``parse_report_lines``.

    Inputs that need parsing are materialized once; the history is not copied.
    """
    line_dfs, text_dfs = [], []
    for name, df in inputs.items():
        df = df.withColumnRenamed(SOURCES[name].time, "received_at")
        if name == "stats_history":
            failure_conditions = {
                "date": isnull("report_date"),
                "code": isnull("region"),
            }
            line_dfs.append(
                _to_line_rows(
                    _with_raw(df).withColumn("reason", first_match(failure_conditions)),
                    name,
                    "row_id",
                )
            )
        elif name == "report_lines":
            ingested_df = (
                normalize_dates(_with_raw(df)) if freeform_dates else _with_raw(df)
            )
            line_dfs.append(
                scratch.materialize(
                    _to_line_rows(with_typed_fields(ingested_df), name, "line_id")
                )
            )
        else:
            text_dfs.append(_TEXTS[name](ensure_min_partitions(df), ["received_at"]))
    if text_dfs:
        line_dfs.append(
            scratch.materialize(
                parse_report_lines(
                    reduce(DataFrame.unionByName, text_dfs), freeform_dates
                )
            )
        )
    return line_dfs


def _with_raw(df: DataFrame) -> DataFrame:
    return df.withColumn("raw", struct("*"))


def _to_line_rows(df: DataFrame, name: str, id_col: str) -> DataFrame:
    raw_json = when(
        isnotnull("reason"), to_json("raw", {"timeZone": "UTC"}).cast("binary")
    )
    return to_report_rows(
        df.withColumn("raw", raw_json), SOURCES[name].origin, id_col, _JUDGED
    )


def _source_number() -> Column:
    """Return the 1-based position of a row's origin in ``SOURCES``."""
    return array_position(
        lit([source.origin for source in SOURCES.values()]), col("origin")
    ).cast("int")
