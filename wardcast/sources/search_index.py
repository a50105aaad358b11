"""Mapping, document validation and sinks for the dashboard's search index."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnull, struct, to_json, when

from wardcast.functions.conditions import first_match
from wardcast.schema import COUNTS_DDL, METRICS, PREDICTIONS, PREDICTIONS_DDL
from wardcast.sources.folders import StagingFolder, Folder
from wardcast.sources.tables import Table

# The index's fields and their types.
FIELD_TYPES = {
    "date": "date",
    "timestamp": "integer",
    "region": "keyword",
    "region_name": "keyword",
    **dict.fromkeys((*METRICS, *PREDICTIONS), "integer"),
}
DATE_FORMAT = "yyyy-MM-dd"

# The schema of the rows passed to the connector.
DOCUMENT_DDL = f"""document_id string, date string, timestamp bigint, region string, region_name string,
                   {COUNTS_DDL}, {PREDICTIONS_DDL}"""

# The data source name of the Elasticsearch connector for Spark.
CONNECTOR = "org.elasticsearch.spark.sql"


def index_definition() -> dict:
    """Return the request body for creating the index."""
    properties = {
        field: {"type": field_type} for field, field_type in FIELD_TYPES.items()
    }
    properties["date"]["format"] = DATE_FORMAT
    return {"mappings": {"properties": properties}}


def with_index_fields(fitted_df: DataFrame) -> DataFrame:
    """Add the index's ``date`` and ``timestamp`` fields, and a rejection ``reason`` for rows that fail validation."""
    rejection_rules = {}
    for field, field_type in FIELD_TYPES.items():
        if field not in PREDICTIONS:
            rejection_rules[f"{field} is missing"] = isnull(field)
        if field_type == "integer":
            rejection_rules[f"{field} is out of range"] = ~col(field).between(
                -(2**31), 2**31 - 1
            )
    fields = {
        "date": col("report_date").cast("string"),
        "timestamp": col("epoch_seconds"),
    }
    return fitted_df.withColumns(fields).withColumn(
        "reason", first_match(rejection_rules)
    )


def document() -> Column:
    """Serialize a ``with_index_fields`` row as one line of JSON, or null if it failed validation."""
    return when(isnull("reason"), to_json(struct(*FIELD_TYPES)))


@dataclass(frozen=True)
class SearchIndex:
    """A search index accessed through a Spark connector, whose package must be on the classpath.

    ``options`` are passed to the connector, for example ``es.nodes``, ``es.port`` and ``es.resource``.
    """

    options: Mapping[str, str]
    connector: str = CONNECTOR

    def send(self, documents_df: DataFrame, token: str = "") -> None:
        """Write ``to_documents`` rows. The index keeps one document per id, so retries are idempotent."""
        write_options = {
            "es.mapping.id": "document_id",
            "es.mapping.exclude": "document_id",
            **self.options,
        }
        documents_df.write.format(self.connector).options(**write_options).mode(
            "append"
        ).save()

    def apply(self, changes_df: DataFrame) -> None:
        """Apply ``to_documents`` rows as changes: delete those whose ``action`` is ``delete`` and upsert the rest."""
        delete_options = {**self.options, "es.write.operation": "delete"}
        is_delete = col("action") == "delete"
        self.send(changes_df.filter(~is_delete).drop("action"))
        SearchIndex(delete_options, self.connector).send(
            changes_df.filter(is_delete).select("document_id")
        )


@dataclass(frozen=True)
class DocumentFolder:
    """A file-based substitute for an index, with one subdirectory of JSON Lines files per batch."""

    folder: Folder

    def send(self, documents_df: DataFrame, token: str) -> None:
        """Write ``to_documents`` rows, unless a batch was already committed with ``token``."""
        if not (self.folder / token).exists():
            staging_dir = StagingFolder(self.folder)
            documents_df.write.json(staging_dir.path)
            staging_dir.publish_as(self.folder / token)

    def read(self) -> DataFrame:
        self.folder.make()
        return self.folder.spark.read.json(
            self.folder.path, DOCUMENT_DDL, recursiveFileLookup=True
        )


class DocumentTable(Table):
    """A substitute for a mutable index: gzipped JSON Lines partitioned by day and keyed by ``document_id``."""

    file_format = "json"
    file_options = {"compression": "gzip"}

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, f"{DOCUMENT_DDL}, day string", "day")

    def apply(self, changes_df: DataFrame) -> None:
        """Apply upserts and deletes like ``SearchIndex.apply``, rewriting only the affected day partitions."""
        changes_df = changes_df.withColumn("day", col("date"))
        is_upsert = col("action") != "delete"
        if self.create().is_new():
            self.copy_from(changes_df.filter(is_upsert))
        else:
            self.upsert(
                changes_df.withColumn("date", when(is_upsert, col("date"))),
                ["document_id"],
                required=["date"],
            )


Index = SearchIndex | DocumentFolder


def to_documents(
    valid_df: DataFrame, key: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Convert ``with_index_fields`` rows to documents, concatenating the ``key`` columns into ``document_id``."""
    return valid_df.select(
        concat_ws("/", *key).alias("document_id"), *keep, *FIELD_TYPES
    )


def open_index(
    spark: SparkSession, options: Mapping[str, str], connector: str = CONNECTOR
) -> Index:
    """Return a ``SearchIndex``, or a ``DocumentFolder`` at the ``path`` option if ``connector`` is ``json``."""
    return (
        DocumentFolder(Folder(spark, options["path"]))
        if connector == "json"
        else SearchIndex(options, connector)
    )
