"""Streaming job that keeps the search index in sync with a fitted store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery

from wardcast.schema import FACT_KEY, PROVENANCE_COLUMNS
from wardcast.sources import stores
from wardcast.sources.facts import FactLog, FactTable
from wardcast.sources.folders import Folder
from wardcast.sources.logs import AppendLog
from wardcast.sources.scratch import Scratch
from wardcast.sources.search_index import (
    DocumentFolder,
    Index,
    to_documents,
    with_index_fields,
)
from wardcast.streaming.batches import MicroBatch, start_foreach_batch
from wardcast.streaming.fitting import append_topic


def start_indexing(
    store: FactLog | FactTable,
    index: Index,
    quarantine: AppendLog,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Index each row written to the store, quarantining rows that the index would reject.

    Each ``FactLog`` row becomes a separate document. ``FactTable`` rows are keyed by region and date and
    reindexed whenever their directory is rewritten, so corrections replace the existing documents.

    The job reads from the store rather than the topic, so an index outage does not block fitting.
    """
    quarantine.create()
    key_cols = PROVENANCE_COLUMNS if isinstance(store, FactLog) else FACT_KEY

    def process_batch(batch: MicroBatch) -> None:
        quarantine.append(batch.rows.filter(isnotnull("reason")), batch.token)
        index.send(
            to_documents(batch.rows.filter(isnull("reason")), key_cols), batch.token
        )

    return start_foreach_batch(
        with_index_fields(store.open().read_stream()), process_batch, checkpoint, every
    )


def stream_index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the main job's output into a directory of JSON files and return the documents."""
    scratch = Scratch(spark, "indexing")
    store = stores.fitted_log(spark, scratch.path("store"))
    index = DocumentFolder(Folder(spark, scratch.path("index")))
    append_topic(store, data_dir)
    quarantine = stores.index_quarantine(spark, scratch.path("rejected"))
    start_indexing(
        store, index, quarantine, scratch.path("checkpoint")
    ).awaitTermination()
    return index.read()
