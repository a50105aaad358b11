"""Jobs that build and maintain the fact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from wardcast.operators.arrival import fit_on_arrival
from wardcast.operators.current import get_current_facts, get_latest_reports
from wardcast.operators.incremental import refit_changes
from wardcast.operators.reports import to_report_rows
from wardcast.operators.rolling import with_predictions
from wardcast.operators.shaping import max_by_aggregates
from wardcast.operators.sieve import BloomFilter, sparse_left_join
from wardcast.plans.datasets import load_current_facts, load_history
from wardcast.plans.ingest import validate_and_quarantine_lines, normalize_lines
from wardcast.schema import (
    COUNTS_DDL,
    FACT_KEY,
    VALUE_COLUMNS,
    FITTED_COLUMNS,
    METRICS,
    PREDICTIONS,
    REPORT_COLUMNS,
)
from wardcast.sources import search_index, stores
from wardcast.sources.facts import FactLog, FactTable
from wardcast.sources.inputs import read_input
from wardcast.sources.logs import AppendLog
from wardcast.sources.scratch import Scratch, materialize
from wardcast.sources.tables import JsonLines, Table


def rebuild(history: DataFrame, store: FactTable) -> None:
    """Overwrite the store with the current report and predictions for each region and day."""
    store.create().replace(with_predictions(get_current_facts(history)))
    store.first_days()


def rebuild_store(spark: SparkSession, data_dir: str) -> FactTable:
    """Build a new fitted table from the history in ``data_dir``."""
    store = stores.fitted_table(spark, Scratch(spark, "rebuild").path("store"))
    rebuild(load_history(spark, data_dir), store)
    return store


def trend_fit_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table and return one row per region and day with its three predictions."""
    return rebuild_store(spark, data_dir).read().select(*FITTED_COLUMNS)


def append_history(history: DataFrame, store: AppendLog) -> None:
    """Append the history rows missing from an append-only store, unchanged and with null predictions."""
    reports = to_report_rows(history, "history", "row_id").withColumns(
        dict.fromkeys(PREDICTIONS, lit(None))
    )
    store.create().append_missing(reports, ["origin", "origin_id"])


def import_history(history: DataFrame, store: FactLog) -> None:
    """Append the history rows missing from the store, with predictions as of each row's arrival."""
    reports = to_report_rows(history, "history", "row_id", keep=["message_seq"])
    with Scratch(history.sparkSession, "import") as scratch:
        fitted = scratch.materialize(
            fit_on_arrival(reports, "message_seq", ["origin_id"])
        )
        store.create().append_missing(fitted, ["origin", "origin_id"])
    store.first_days()


def append_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the stored history and newly landed lines into one typed table, without deduplicating."""
    scratch = Scratch(spark, "append")
    store = stores.report_log(spark, scratch.path("store"))
    quarantine = stores.line_quarantine(spark, scratch.path("quarantine"))
    append_history(load_history(spark, data_dir), store)
    normalize_lines(read_input(spark, data_dir, "report_lines"), store, quarantine)
    return store.read().select("origin", "origin_id", *REPORT_COLUMNS)


def merge_lines(lines: DataFrame, store: Table, quarantine: AppendLog) -> DataFrame:
    """Upsert landed lines by region and day, and return the ``inserted`` and ``updated`` rows.

    Date partitions with no changes are not rewritten.
    """
    store.create()
    with Scratch(lines.sparkSession, "merge") as scratch:
        reports = validate_and_quarantine_lines(lines, quarantine, scratch)
        existing = BloomFilter(reports.select(*FACT_KEY)).passing(
            store.partitions_of(reports)
        )
        existing = existing.select(*FACT_KEY, struct(*VALUE_COLUMNS).alias("stored"))
        changes = materialize(
            get_latest_reports(reports)
            .join(existing, list(FACT_KEY), "left")
            .filter(~equal_null("stored", struct(*VALUE_COLUMNS)))
            .withColumn(
                "change", when(isnull("stored"), "inserted").otherwise("updated")
            )
            .drop("stored")
        )
    store.upsert(changes, FACT_KEY)
    return changes


def merge_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed lines and return the current facts, each labeled with its change type."""
    scratch = Scratch(spark, "merge")
    store = stores.report_table(spark, scratch.path("store"))
    quarantine = stores.line_quarantine(spark, scratch.path("quarantine"))
    store.create().replace(load_current_facts(spark, data_dir))
    changes = merge_lines(
        read_input(spark, data_dir, "report_lines"), store, quarantine
    )
    merged = sparse_left_join(
        store.read(), changes.select(*FACT_KEY, "change"), FACT_KEY
    )
    return merged.select(*REPORT_COLUMNS, "change").fillna({"change": "unchanged"})


def repair(lines: DataFrame, store: FactTable, quarantine: AppendLog) -> DataFrame:
    """Upsert late-arriving and corrected lines into a fitted table, and return the new or changed rows."""
    store.create()
    with Scratch(lines.sparkSession, "updates") as scratch:
        updates = scratch.materialize(
            get_latest_reports(
                validate_and_quarantine_lines(lines, quarantine, scratch)
            )
        )
        changes = materialize(refit_changes(store, updates, scratch))
    store.upsert(changes, FACT_KEY)
    return changes.filter(col("change") != "confirmed")


def late_row_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the landed lines insert or correct, plus those whose predictions change."""
    quarantine = stores.line_quarantine(
        spark, Scratch(spark, "repair").path("quarantine")
    )
    changes = repair(
        read_input(spark, data_dir, "report_lines"),
        rebuild_store(spark, data_dir),
        quarantine,
    )
    return changes.select(*FACT_KEY, "change", *VALUE_COLUMNS, *PREDICTIONS)


def compacted_table(spark: SparkSession, path: str) -> Table:
    """Return the table holding the latest history row per region and day, partitioned by date."""
    ddl = f"""region string, report_date date, row_id bigint, region_name string, {COUNTS_DDL},
              n_rows bigint, n_variants bigint, first_row_id bigint"""
    return Table(spark, path, ddl, "report_date")


def compact(history: DataFrame, store: Table) -> None:
    """Write the latest row per region and day, with counts of its source rows and distinct metric variants."""
    variants = history.groupBy(*FACT_KEY, *METRICS).agg(
        *max_by_aggregates(["row_id", "region_name"], "row_id"),
        F.min("row_id").alias("first_row_id"),
        count("*").alias("n_rows"),
    )
    compacted = variants.groupBy(*FACT_KEY).agg(
        *max_by_aggregates(["row_id", *VALUE_COLUMNS], "row_id"),
        F.min("first_row_id").alias("first_row_id"),
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_variants"),
    )
    store.create().replace(compacted)


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history, dropping redelivered and superseded rows."""
    store = compacted_table(spark, Scratch(spark, "compact").path("store"))
    compact(load_history(spark, data_dir), store)
    return store.read()


def documents_folder(spark: SparkSession, path: str) -> JsonLines:
    """Return the latest export's document store, gzipped because field names make up most of each document."""
    return JsonLines(spark, path, compression="gzip")


def rejected_documents_table(spark: SparkSession, path: str) -> Table:
    """Return the table of facts rejected by the latest export."""
    return Table(spark, path, "region string, report_date date, reason string")


def export_documents(
    fitted: DataFrame, documents: JsonLines, rejected: Table
) -> DataFrame:
    """Write fitted facts that satisfy the index mapping as JSON Lines, and the rest to ``rejected``.

    Return every row with either its ``document`` or a ``reason`` naming the invalid field.
    """
    validated = materialize(search_index.with_index_fields(fitted)).withColumn(
        "document", search_index.document()
    )
    rejected.create().replace(validated.filter(isnotnull("reason")))
    documents.create().replace(validated.filter(isnull("reason")))
    return validated


def export_index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export fitted facts as search index documents, rejecting those that violate the index mapping."""
    scratch = Scratch(spark, "export")
    documents = documents_folder(spark, scratch.path("documents"))
    rejected = rejected_documents_table(spark, scratch.path("rejected"))
    fitted = with_predictions(load_current_facts(spark, data_dir)).select(
        *FITTED_COLUMNS
    )
    outcome = when(isnull("reason"), "exported").otherwise("rejected")
    return export_documents(fitted, documents, rejected).select(
        *FACT_KEY, outcome.alias("outcome"), "document"
    )
