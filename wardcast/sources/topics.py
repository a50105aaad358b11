"""Message topics backed by Kafka or a directory.

Both implementations return ``record_offset``, ``record_key``, ``record_value`` and ``produced_at``.
"""

from collections.abc import Sequence
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, raise_error, when

from wardcast.schema import INPUT_SCHEMAS
from wardcast.sources.inputs import stream_folder
from wardcast.sources.logs import AppendLog

# The largest record value that the topic accepts, in bytes.
MAX_RECORD_BYTES = 10_485_880

# Headroom for the key and Kafka's framing on top of a maximum-size value.
_REQUEST_OVERHEAD_BYTES = 1024


class FolderTopic:
    """A topic stored as Parquet files, with exactly-once publishing.

    Any directory of files with the record columns can be read. Published records also carry
    their source lineage in ``origin_id`` and ``part_no``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._log = AppendLog(
            spark,
            path,
            f"{INPUT_SCHEMAS['topic_records']}, origin_id bigint, part_no int",
        )

    def create(self) -> None:
        self._log.create()

    def read(self) -> DataFrame:
        return self._log.read().drop("load")

    def read_stream(self) -> DataFrame:
        """Stream the topic from the beginning. Each batch reads all new files, so a publish is never split."""
        return stream_folder(self.spark, self.path, "topic_records")

    def lacking(self, records_df: DataFrame) -> DataFrame:
        """Return the records whose keys are not yet in the topic. Evaluates ``records_df`` twice."""
        min_id, max_id = records_df.agg(F.min("origin_id"), F.max("origin_id")).first()
        return records_df.join(
            self.read().filter(col("origin_id").between(min_id, max_id)),
            "record_key",
            "left_anti",
        )

    def publish(
        self, records_df: DataFrame, token: str, order: Sequence[str] = ()
    ) -> None:
        """Append records once per ``token``. Offsets are assigned by ``order`` if given, else taken from the input."""
        if order:
            (last_offset,) = self._log.last_load().agg(F.max("record_offset")).first()
            offset = monotonically_increasing_id() + (
                0 if last_offset is None else last_offset + 1
            )
            records_df = records_df.orderBy(*order).withColumn("record_offset", offset)
        self._log.append(records_df, token)


class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` package.

    Spark's Kafka sink provides at-least-once delivery. A retried batch resends the same keys and
    values, and the deduplication job removes the duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        partitions: int = 1,
        **read_options: str,
    ):
        self.spark = spark
        self.servers = servers
        self.name = name
        self.partitions = partitions
        self.read_options = read_options

    def create(self) -> None:
        """Do nothing, since topics are created on the broker."""

    def read_stream(self) -> DataFrame:
        """Stream the topic from the earliest offsets."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": self.spark.sparkContext.defaultParallelism,
            **self.read_options,
        }
        return self.as_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def as_records(self, messages_df: DataFrame) -> DataFrame:
        """Rename the connector's columns and interleave per-partition offsets into one sequence.

        Partitions advance independently, so multi-partition topics also return the ``partition`` column.
        """
        partition = col("partition")
        offset = when(
            partition < self.partitions, col("offset") * self.partitions + partition
        )
        partition_count_error = raise_error(
            "the topic has more partitions than its address says"
        )
        return messages_df.select(
            offset.otherwise(partition_count_error).alias("record_offset"),
            col("key").alias("record_key"),
            col("value").alias("record_value"),
            col("timestamp").alias("produced_at"),
            *([partition] if self.partitions > 1 else []),
        )

    def lacking(self, records_df: DataFrame) -> DataFrame:
        """Return all records, since Kafka does not support lookups by key."""
        return records_df

    def publish(
        self, records_df: DataFrame, token: str, order: Sequence[str] = ()
    ) -> None:
        """Write records to Kafka. ``order`` is preserved within each task, but not across tasks."""
        if order:
            records_df = records_df.orderBy(*order)
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.max.request.size": MAX_RECORD_BYTES + _REQUEST_OVERHEAD_BYTES,
            "topic": self.name,
        }
        messages_df = records_df.select("record_key", "record_value").toDF(
            "key", "value"
        )
        messages_df.write.format("kafka").options(**options).save()


Topic = FolderTopic | KafkaTopic


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Open a Kafka topic for ``kafka://host:port/name[?partitions=N]``, otherwise treat ``uri`` as a directory.

    Other Kafka query parameters, such as ``maxOffsetsPerTrigger``, are passed to the connector as read options.
    """
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme != "kafka":
        return FolderTopic(spark, uri)
    options = dict(parse_qsl(parsed_uri.query))
    return KafkaTopic(
        spark,
        parsed_uri.netloc,
        parsed_uri.path.lstrip("/"),
        int(options.pop("partitions", 1)),
        **options,
    )
