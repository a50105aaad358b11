"""Ingestion stages as batch jobs, for inspecting a topic or a batch of landed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when

from wardcast.operators.date_recovery import recover_dates, normalize_dates
from wardcast.operators.envelopes import decode_records, topic_texts
from wardcast.operators.reports import (
    to_report_rows,
    parse_report_lines,
    get_rejected_lines,
    split_lines,
    with_typed_fields,
)
from wardcast.operators.shaping import ensure_min_partitions
from wardcast.schema import (
    DATE_FIELD,
    PROVENANCE_COLUMNS,
    REPORT_COLUMNS,
    REPORT_FIELDS,
)
from wardcast.sources import stores
from wardcast.sources.inputs import read_input
from wardcast.sources.logs import AppendLog
from wardcast.sources.scratch import Scratch


def decode_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic record's message and UUID, or the reason decoding failed."""
    decoded = decode_records(read_input(spark, data_dir, "topic_records"))
    return decoded.select("record_offset", "status", "uuid", "message", "value_bytes")


def parse_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six report fields of every data line on the topic as raw strings."""
    records = ensure_min_partitions(read_input(spark, data_dir, "topic_records"))
    lines = split_lines(topic_texts(records, keep=["record_offset"]))
    return lines.filter(col("line_no") > 0).select(
        "record_offset", "line_no", *REPORT_FIELDS, "ragged"
    )


def quarantine_records(records: DataFrame, quarantine: AppendLog) -> None:
    """Quarantine every invalid record and line. Reruns do not add duplicates."""
    with Scratch(records.sparkSession, "rejected") as scratch:
        rejected = scratch.materialize(
            get_rejected_lines(
                parse_report_lines(topic_texts(ensure_min_partitions(records)))
            )
        )
        quarantine.create().append_missing(rejected, PROVENANCE_COLUMNS)


def quarantine_topic_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invalid topic record and line with its rejection reason."""
    quarantine = stores.text_quarantine(
        spark, Scratch(spark, "quarantine").path("quarantine")
    )
    quarantine_records(read_input(spark, data_dir, "topic_records"), quarantine)
    return quarantine.read().select(
        col("origin_id").alias("record_offset"), "line_no", "reason"
    )


def validate_and_quarantine_lines(
    lines: DataFrame, quarantine: AppendLog, scratch: Scratch
) -> DataFrame:
    """Quarantine invalid landed lines and return the valid ones as report rows, one per ``line_id``."""
    is_invalid = isnotnull("reason")
    # Only invalid lines need their raw fields, so null them out on valid lines before the shuffle.
    raw_fields = {
        name: when(is_invalid, col(name)) for name in lines.columns if name != "line_id"
    }
    validated = scratch.materialize(
        with_typed_fields(lines).withColumns(raw_fields).distinct()
    )
    quarantine.create().append_missing(validated.filter(is_invalid), ["line_id"])
    return to_report_rows(validated.filter(~is_invalid), "new", "line_id")


def normalize_lines(lines: DataFrame, store: AppendLog, quarantine: AppendLog) -> None:
    """Append valid lines that are not already in the store, and quarantine invalid ones."""
    with Scratch(lines.sparkSession, "lines") as scratch:
        store.create().append_missing(
            validate_and_quarantine_lines(lines, quarantine, scratch),
            ["origin", "origin_id"],
        )


def normalize_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed line as a typed row, or the first validation check it fails."""
    scratch = Scratch(spark, "normalize")
    store = stores.report_log(spark, scratch.path("store"))
    quarantine = stores.line_quarantine(spark, scratch.path("quarantine"))
    normalize_lines(read_input(spark, data_dir, "report_lines"), store, quarantine)
    valid = store.read().select(col("origin_id").alias("line_id"), *REPORT_COLUMNS)
    return (
        quarantine.read()
        .select("line_id", "reason")
        .unionByName(valid, allowMissingColumns=True)
    )


def parse_freeform_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date of each landed line, including free-form dates with month or weekday names."""
    lines = read_input(spark, data_dir, "report_lines").select(
        "line_id", "received_at", DATE_FIELD
    )
    return recover_dates(lines.distinct()).drop("received_at")


def reprocess_quarantined_lines(quarantine: AppendLog, store: AppendLog) -> None:
    """Idempotently append the quarantined lines that failed validation only because of a free-form date."""
    date_failures = quarantine.open().read().filter(col("reason") == "date")
    revalidated = with_typed_fields(normalize_dates(date_failures))
    with Scratch(store.spark, "readmitted") as scratch:
        reports = scratch.materialize(
            to_report_rows(revalidated.filter(isnull("reason")), "new", "line_id")
        )
        store.create().append_missing(reports, ["origin", "origin_id"])


def readmit_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed rows recovered from quarantine by parsing their free-form dates."""
    scratch = Scratch(spark, "readmit")
    store = stores.report_log(spark, scratch.path("store"))
    quarantine = stores.line_quarantine(spark, scratch.path("quarantine"))
    validate_and_quarantine_lines(
        read_input(spark, data_dir, "report_lines"), quarantine, scratch
    )
    reprocess_quarantined_lines(quarantine, store)
    return store.read().select(col("origin_id").alias("line_id"), *REPORT_COLUMNS)
