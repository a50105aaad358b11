"""Incremental sync of a current fact table to the search index, regardless of which job changed the table."""

import json
import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    equal_null,
    isnotnull,
    isnull,
    lit,
    md5,
    pmod,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from wardcast.functions.conditions import first_match
from wardcast.operators.sieve import BloomFilter
from wardcast.plans.store import rebuild_store, repair
from wardcast.schema import (
    FACT_KEY,
    FITTED_COLUMNS,
    PREDICTIONS_DDL,
    PROVENANCE_DDL,
    REPORT_DDL,
)
from wardcast.sources import stores
from wardcast.sources.facts import FactTable
from wardcast.sources.folders import Folder
from wardcast.sources.inputs import read_input
from wardcast.sources.logs import AppendLog
from wardcast.sources.scratch import Scratch
from wardcast.sources.search_index import (
    DocumentTable,
    SearchIndex,
    to_documents,
    with_index_fields,
)
from wardcast.sources.tables import Table

_SEEN_DDL = f"{REPORT_DDL}, {PREDICTIONS_DDL}, {PROVENANCE_DDL}, indexed boolean"
_OUTBOX_DDL = f"{_SEEN_DDL}, action string"

# Target rows per block for the checksum comparison that precedes the row-level diff of each day.
_BLOCK_ROWS = 8


class IndexSync:
    """Keeps an index consistent with a full export of a fact table, with one document per region and day.

    The ``checkpoint`` directory holds a snapshot of the last synced rows and the version of each date partition.
    The first run sends the full snapshot. Later runs diff only the partitions rewritten since. Changes are
    persisted to an outbox before they are sent, so the next run can complete an interrupted one, even if the
    table has changed in the meantime.
    """

    def __init__(
        self,
        store: FactTable,
        index: SearchIndex | DocumentTable,
        quarantine: AppendLog,
        checkpoint: str,
    ):
        self._store = store.open()
        self._index = index
        self._rejected = quarantine.create()
        folder = Folder(store.spark, checkpoint)
        self._begun = folder / "begun"
        self._finished = folder / "finished"
        self._seen = Table(
            store.spark, (folder / "seen").path, _SEEN_DDL, "report_date", "region"
        ).create()
        self._outbox = Table(
            store.spark, (folder / "outbox").path, _OUTBOX_DDL
        ).create()

    def run(self) -> DataFrame:
        """Sync the changes and return them as documents with an ``action``, readable until the next run.

        The action is ``create``, ``replace`` or ``delete``. A row that the index would reject is quarantined with
        the reason, and its document is deleted. A row removed from the table yields a delete with null values.
        """
        run_id = self._begun.count("[0-9]*")
        if run_id and not (self._finished / str(run_id - 1)).exists():
            self._deliver(run_id - 1)
        synced_versions = self._note(run_id - 1)["versions"] if run_id else {}
        versions = self._store.partition_versions()
        changed_days = {day for day, _ in synced_versions.items() ^ versions.items()}
        if not changed_days:
            return self._changes(run_id).limit(0)
        if run_id:
            with Scratch(self._store.spark, "differences") as scratch:
                self._outbox.overwrite(self._differences(changed_days, scratch))
        else:
            self._seen.copy_from(self._current())
        self._begun.write_text(
            str(run_id), json.dumps({"token": uuid.uuid4().hex, "versions": versions})
        )
        self._deliver(run_id)
        return self._changes(run_id)

    def _current(self) -> DataFrame:
        df = with_index_fields(self._store.read())
        return df.withColumn("indexed", isnull("reason")).select(self._seen.columns)

    def _differences(self, days: Collection[str], scratch: Scratch) -> DataFrame:
        partition_filter = col("report_date").cast("string").isin(*days)
        current = self._current().filter(partition_filter)
        previous = self._seen.read().filter(partition_filter)
        current, previous = _prune_unchanged_blocks(
            current, previous, len(days), scratch
        )
        indexed = col("indexed")
        was_indexed = col("was_indexed")
        previous = previous.select(
            *FACT_KEY, _row_digest().alias("old_digest"), indexed.alias("was_indexed")
        )
        action = first_match(
            {"replace": indexed & was_indexed, "create": indexed, "delete": was_indexed}
        )
        joined = current.join(previous, list(FACT_KEY), "full")
        return joined.filter(
            indexed.isNull() | ~equal_null(_row_digest(), "old_digest")
        ).withColumn("action", action)

    def _deliver(self, run_id: int) -> None:
        """Apply a run's persisted changes. Each step is idempotent."""
        pending = self._pending(run_id)
        changes = self._changes(run_id)
        if not changes.isEmpty():
            self._index.apply(changes)
        self._rejected.append(
            with_index_fields(pending.filter(~col("indexed"))),
            self._note(run_id)["token"],
        )
        if run_id:
            self._seen.upsert(pending, FACT_KEY, required=["indexed"])
        self._finished.write_text(str(run_id), "")

    def _pending(self, run_id: int) -> DataFrame:
        if run_id:
            return self._outbox.read()
        return self._seen.read().withColumn("action", when(col("indexed"), "create"))

    def _changes(self, run_id: int) -> DataFrame:
        return to_documents(
            with_index_fields(self._pending(run_id).filter(isnotnull("action"))),
            FACT_KEY,
            ["action"],
        )

    def _note(self, run_id: int) -> dict:
        return json.loads(self._begun.read_text(str(run_id)))


def sync_index_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that the landed lines create, replace or delete in an index of the history."""
    scratch = Scratch(spark, "sync")
    store = rebuild_store(spark, data_dir)
    index = DocumentTable(spark, scratch.path("index"))
    quarantine = stores.index_quarantine(spark, scratch.path("aside"))
    sync = IndexSync(store, index, quarantine, scratch.path("checkpoint"))
    sync.run()
    repair(
        read_input(spark, data_dir, "report_lines"),
        store,
        stores.line_quarantine(spark, scratch.path("bad-lines")),
    )
    return sync.run().withColumnRenamed("document_id", "doc_id")


def _prune_unchanged_blocks(
    now: DataFrame, before: DataFrame, n_days: int, scratch: Scratch
) -> list[DataFrame]:
    """Drop most unchanged row blocks from both DataFrames; the digests of identical rows cancel out under XOR."""
    n_blocks = now.count() // (n_days * _BLOCK_ROWS) + 1
    now, before = (
        df.withColumn("block", pmod(F.hash("region"), lit(n_blocks)))
        for df in (now, before)
    )
    digests = now.unionByName(before).select(
        "report_date", "block", _row_digest().alias("digest")
    )
    hash1_differs, hash2_differs = (
        bit_xor(xxhash64(lit(seed), "digest")) != 0 for seed in range(2)
    )
    blocks = digests.groupBy("report_date", "block").agg(
        (hash1_differs | hash2_differs).alias("differs")
    )
    bloom_filter = BloomFilter(
        scratch.materialize(blocks.filter("differs").drop("differs"))
    )
    return [bloom_filter.passing(df).drop("block") for df in (now, before)]


def _row_digest() -> Column:
    """Return a 16-byte MD5 digest of all columns that a row's document is built from."""
    return unhex(md5(to_json(struct(*FITTED_COLUMNS))))
