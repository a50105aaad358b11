"""Streams that write to the topic."""

import logging
import uuid
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    sha2,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from wardcast.operators.envelopes import (
    decode_records,
    event_texts,
    extract_file_texts,
    poll_texts,
    encode_envelopes,
)
from wardcast.plans.files import DEFAULT_AS_OF, FILE_KEY, get_backfill_files
from wardcast.schema import PROVENANCE_COLUMNS
from wardcast.sources import stores
from wardcast.sources.inputs import read_input
from wardcast.sources.logs import AppendLog
from wardcast.sources.scratch import Scratch
from wardcast.sources.topics import MAX_RECORD_BYTES, FolderTopic, Topic
from wardcast.streaming.batches import MicroBatch, start_foreach_batch
from wardcast.streaming.ordering import StreamOrdering
from wardcast.streaming.replay import replay

log = logging.getLogger(__name__)


def start_event_publisher(
    events: DataFrame,
    topic: Topic,
    quarantine: AppendLog,
    checkpoint: str,
    every: str | None = None,
    batch_limit: int | None = None,
) -> StreamingQuery:
    """Publish each log event's message with a new id, and quarantine malformed or oversize messages."""
    passthrough_cols = [
        col("event_seq").alias("record_offset"),
        col("received_at").alias("produced_at"),
    ]
    process_batch = _make_publisher(
        partial(event_texts, keep=passthrough_cols), topic, quarantine
    )
    return start_foreach_batch(
        events,
        process_batch,
        checkpoint,
        every,
        order=StreamOrdering("event_seq", batch_limit),
    )


def publish_shipper_events(
    spark: SparkSession, data_dir: str, runs: int = 1
) -> DataFrame:
    """Publish the log events and return each one's topic record or quarantine reason."""
    return _run_publisher(
        spark, data_dir, "shipper_events", "event_seq", runs, start_event_publisher
    ).drop("part_no")


def start_poll_publisher(
    polls: DataFrame,
    topic: Topic,
    quarantine: AppendLog,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Publish each daily message in a weekly poll response as a separate record."""
    extract_texts = partial(poll_texts, keep=[col("polled_at").alias("produced_at")])
    process_batch = _make_publisher(
        extract_texts, topic, quarantine, order=["origin_id", "part_no"]
    )
    return start_foreach_batch(
        polls, process_batch, checkpoint, every, order=StreamOrdering("poll_id")
    )


def publish_weekly_polls(
    spark: SparkSession, data_dir: str, runs: int = 1
) -> DataFrame:
    """Publish the weekly poll responses and return each message's topic record or quarantine reason."""
    outcomes = _run_publisher(
        spark, data_dir, "weekly_polls", "poll_id", runs, start_poll_publisher
    )
    return outcomes.withColumnRenamed("part_no", "element_no")


def publish_catch_up(
    files: DataFrame, as_of: date, topic: Topic, quarantine: AppendLog
) -> None:
    """Publish a backfill's daily files so that the main job consumes each feed in date order.

    Each fetch has a deterministic key, so a rerun only publishes new or changed files.
    """
    topic.create()
    texts = extract_file_texts(
        get_backfill_files(files, as_of),
        keep=[*FILE_KEY, col("fetched_at").alias("produced_at")],
    )
    with Scratch(files.sparkSession, "sealed") as scratch:
        envelopes = scratch.materialize(
            encode_envelopes(texts, concat_ws("/", *FILE_KEY), MAX_RECORD_BYTES)
        )
        quarantine.create().append_missing(
            _rejected_messages(envelopes), PROVENANCE_COLUMNS
        )
        new_records = scratch.materialize(
            topic.lacking(envelopes.filter(isnull("reason")))
        )
        topic.publish(new_records, uuid.uuid4().hex, order=FILE_KEY)
        log.info(
            "published %d of the %d daily files in the range",
            new_records.count(),
            envelopes.count(),
        )


def publish_daily_files(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Run the backfill for ``as_of`` and return each daily file's topic record or quarantine reason."""
    scratch = Scratch(spark, "publish")
    topic = FolderTopic(spark, scratch.path("topic"))
    quarantine = stores.text_quarantine(spark, scratch.path("quarantine"))
    publish_catch_up(
        read_input(spark, data_dir, "daily_files"), as_of, topic, quarantine
    )
    return (
        read_publish_outcomes(topic, quarantine)
        .withColumnRenamed("origin_id", "fetch_id")
        .drop("part_no")
    )


def read_publish_outcomes(topic: FolderTopic, quarantine: AppendLog) -> DataFrame:
    """Read the outcome of every publisher input from the topic and the quarantine."""
    published = decode_records(topic.read()).select(
        "origin_id",
        "part_no",
        lit("published").alias("outcome"),
        octet_length("message").cast("long").alias("message_bytes"),
        "message",
        col("record_key").cast("string"),
        col("record_value").cast("string"),
    )
    reason = col("reason")
    oversize_bytes = when(reason == "oversize", length("raw")).alias("message_bytes")
    quarantined = quarantine.read().select(
        "origin_id", "part_no", reason.alias("outcome"), oversize_bytes
    )
    return published.unionByName(quarantined, allowMissingColumns=True)


def dedup_count_log(spark: SparkSession, path: str) -> AppendLog:
    """Return the log of forwarded, duplicate and unreadable record counts, with one row per batch."""
    return AppendLog(
        spark,
        path,
        "batch bigint, n_passed bigint, n_copies bigint, n_unreadable bigint",
    )


def start_deduplication(
    records: DataFrame,
    topic: Topic,
    counts: AppendLog,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Forward the first record of each distinct message, and count the records dropped per batch.

    Spark's state store keeps an occurrence count for every message's SHA-256 digest, with no expiry.
    An aggregation is used instead of ``dropDuplicates``, which keeps an arbitrary record and shuffles all
    duplicates of a message to one task. A message is forwarded only by the first batch that contains it,
    even if a duplicate with a lower offset arrives later.
    """
    topic.create()
    counts.create()
    hashed_records = decode_records(records).select(
        *records.columns, unhex(sha2("message", 256)).alias("digest")
    )
    digest_counts = (
        hashed_records.filter(isnotnull("digest"))
        .groupBy("digest")
        .agg(count("*").alias("n_seen"))
    )
    # The union gives each batch its records plus the running occurrence count of each of their messages.
    combined = hashed_records.unionByName(digest_counts, allowMissingColumns=True)
    # Offsets from multiple partitions are not monotonic across batches, so those records get new offsets.
    order = ["record_offset"] if "partition" in records.columns else []

    def process_batch(batch: MicroBatch) -> None:
        rows = batch.scratch.materialize(batch.rows)
        is_new = F.max("n_seen") == count("record_offset")
        first_offsets = rows.groupBy("digest").agg(
            when(is_new, F.min("record_offset")).alias("origin_id")
        )
        first_offsets = first_offsets.select("origin_id", lit(0).alias("part_no"))
        flagged_records = rows.filter(isnull("n_seen")).join(
            first_offsets, col("record_offset") == col("origin_id"), "left"
        )
        topic.publish(
            flagged_records.filter(isnotnull("origin_id")), batch.token, order
        )
        n_passed = count("origin_id")
        n_readable = count("digest")
        batch_counts = flagged_records.select(
            lit(batch.number), n_passed, n_readable - n_passed, count("*") - n_readable
        )
        counts.append(batch_counts.toDF(*counts.columns), batch.token)

    return start_foreach_batch(
        combined, process_batch, checkpoint, every, output_mode="update"
    )


def stream_dedup_messages(
    spark: SparkSession, data_dir: str, runs: int = 1
) -> DataFrame:
    """Return the topic's deduplicated report texts, each with the offset of its first delivery."""
    scratch = Scratch(spark, "dedup")
    topic = FolderTopic(spark, scratch.path("topic"))
    counts = dedup_count_log(spark, scratch.path("counts"))
    start = partial(
        start_deduplication,
        topic=topic,
        counts=counts,
        checkpoint=scratch.path("checkpoint"),
    )
    replay(spark, data_dir, "topic_records", "record_offset", runs, start)
    return decode_records(topic.read()).select("record_offset", "message")


def _make_publisher(
    extract_texts: Callable[[DataFrame], DataFrame],
    topic: Topic,
    quarantine: AppendLog,
    order: Sequence[str] = (),
) -> Callable[[MicroBatch], None]:
    topic.create()
    quarantine.create()

    def publish_batch(batch: MicroBatch) -> None:
        envelopes = batch.scratch.materialize(
            encode_envelopes(extract_texts(batch.rows), batch.token, MAX_RECORD_BYTES)
        )
        n_texts, n_rejected = envelopes.select(count("*"), count("reason")).first()
        if n_rejected:
            quarantine.append(_rejected_messages(envelopes), batch.token)
        topic.publish(envelopes.filter(isnull("reason")), batch.token, order)
        log.info(
            "%d messages are on the topic and %d in the quarantine",
            n_texts - n_rejected,
            n_rejected,
        )

    return publish_batch


def _rejected_messages(envelopes: DataFrame) -> DataFrame:
    return envelopes.filter(isnotnull("reason")).withColumn("line_no", lit(0))


def _run_publisher(
    spark: SparkSession,
    data_dir: str,
    table: str,
    order: str,
    runs: int,
    start: Callable[..., StreamingQuery],
) -> DataFrame:
    scratch = Scratch(spark, "publish")
    topic = FolderTopic(spark, scratch.path("topic"))
    quarantine = stores.text_quarantine(spark, scratch.path("quarantine"))
    publisher = partial(
        start, topic=topic, quarantine=quarantine, checkpoint=scratch.path("checkpoint")
    )
    replay(spark, data_dir, table, order, runs, publisher)
    return read_publish_outcomes(topic, quarantine).withColumnRenamed(
        "origin_id", order
    )
