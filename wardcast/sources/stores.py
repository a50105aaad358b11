"""Tables shared by multiple jobs."""

from pyspark.sql import SparkSession

from wardcast.schema import (
    INPUT_SCHEMAS,
    PREDICTIONS_DDL,
    PROVENANCE_DDL,
    REPORT_DDL,
    SchemaMismatch,
)
from wardcast.sources.facts import FactLog, FactTable
from wardcast.sources.logs import AppendLog

_REPORTS = f"{REPORT_DDL}, {PROVENANCE_DDL}"
_FITTED = f"{REPORT_DDL}, {PREDICTIONS_DDL}, {PROVENANCE_DDL}"


def report_log(spark: SparkSession, path: str) -> FactLog:
    """Return the log of all parsed report lines, including duplicates and corrections."""
    return FactLog(spark, path, _REPORTS)


def report_table(spark: SparkSession, path: str) -> FactTable:
    """Return the table of current reports, one per region and day, partitioned by day."""
    return FactTable(spark, path, _REPORTS)


def fitted_log(spark: SparkSession, path: str) -> FactLog:
    """Return the log of all report lines with trend values computed at ingestion and never updated."""
    return FactLog(spark, path, _FITTED)


def fitted_table(spark: SparkSession, path: str) -> FactTable:
    """Return the table of current reports per region and day with up-to-date trend values, partitioned by day."""
    return FactTable(spark, path, _FITTED)


def open_fitted(spark: SparkSession, path: str) -> FactLog | FactTable:
    """Open the fitted log or fitted table stored at ``path``."""
    try:
        return fitted_log(spark, path).open()
    except SchemaMismatch:
        return fitted_table(spark, path).open()


def text_quarantine(spark: SparkSession, path: str) -> AppendLog:
    """Return the quarantine log for rejected messages, files and lines, with the raw bytes needed to replay them."""
    return AppendLog(spark, path, f"{PROVENANCE_DDL}, reason string, raw binary")


def index_quarantine(spark: SparkSession, path: str) -> AppendLog:
    """Return the quarantine log for stored rows that fail search index validation."""
    return AppendLog(spark, path, f"{_FITTED}, reason string")


def line_quarantine(spark: SparkSession, path: str) -> AppendLog:
    """Return the quarantine log for rejected ``report_lines`` rows, with all their raw fields."""
    return AppendLog(spark, path, f"{INPUT_SCHEMAS['report_lines']}, reason string")
