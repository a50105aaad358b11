import json
from uuid import UUID

import pytest

from tests.builders import (
    NOON,
    day,
    event,
    make_daily_file_row,
    make_df,
    write_landing_file,
    poll,
    make_topic_record,
    write_table,
)
from tests.checking import connect_duckdb, to_sorted_rows
from wardcast.sources import stores
from wardcast.sources.inputs import stream_folder
from wardcast.sources.topics import MAX_RECORD_BYTES, FolderTopic
from wardcast.streaming import publishing
from wardcast.streaming.publishing_sql import (
    EVENT_MESSAGES,
    FILE_MESSAGES,
    WITHIN_RECORD_SIZE_LIMIT,
    POLL_MESSAGES,
)


def read_messages(topic: FolderTopic) -> list[str]:
    return [
        json.loads(row.record_value)["message"]
        for row in topic.read().orderBy("record_offset").collect()
    ]


@pytest.mark.parametrize(
    ("job", "key", "messages"),
    [
        pytest.param(
            publishing.publish_shipper_events, "id", EVENT_MESSAGES, id="events"
        ),
        pytest.param(publishing.publish_daily_files, "id", FILE_MESSAGES, id="files"),
        pytest.param(
            publishing.publish_weekly_polls, "id, part", POLL_MESSAGES, id="polls"
        ),
    ],
)
def test_publishes_each_message_unchanged_with_unique_id(
    spark, data_dir, job, key, messages
):
    sql = f"""
        SELECT {key},
               CASE WHEN text IS NULL THEN 'malformed' WHEN {WITHIN_RECORD_SIZE_LIMIT} THEN 'published' ELSE 'oversize' END,
               strlen(text), CASE WHEN {WITHIN_RECORD_SIZE_LIMIT} THEN text END
        FROM ({messages})"""
    outcomes = job(spark, data_dir).collect()
    assert sorted(row[:-2] for row in outcomes) == sorted(
        connect_duckdb(data_dir).sql(sql).fetchall()
    )

    published = [row for row in outcomes if row.outcome == "published"]
    assert all(
        json.loads(row.record_value) == {"message": row.message, "uuid": row.record_key}
        for row in published
    )
    assert sorted({str(UUID(row.record_key)) for row in published}) == sorted(
        row.record_key for row in published
    )
    assert all(
        row[-2:] == (None, None) for row in outcomes if row.outcome != "published"
    )


def test_record_size_limit_is_inclusive_and_measured_in_bytes(spark, tmp_path):
    max_message_bytes = MAX_RECORD_BYTES - len('{"message":"","uuid":""}') - 36
    write_table(
        tmp_path,
        "shipper_events",
        [
            event(1, "x" * max_message_bytes),
            event(2, "é" + "x" * (max_message_bytes - 1)),
        ],
    )
    outcomes = publishing.publish_shipper_events(spark, str(tmp_path)).select(
        "event_seq", "outcome", "message_bytes"
    )
    assert to_sorted_rows(outcomes) == [
        (1, "published", max_message_bytes),
        (2, "oversize", max_message_bytes + 1),
    ]


def test_topic_offsets_preserve_poll_order_across_runs(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    quarantine = stores.text_quarantine(spark, f"{tmp_path}/bad")
    for polls in ([poll(2, "c"), poll(1, "a", "b")], [poll(3, "d", "e")]):
        write_landing_file(tmp_path / "polls", "weekly_polls", polls)
        stream = stream_folder(spark, f"{tmp_path}/polls", "weekly_polls")
        publishing.start_poll_publisher(
            stream, topic, quarantine, f"{tmp_path}/checkpoint"
        ).awaitTermination()
    assert read_messages(topic) == list("abcde")


def test_backfill_publishes_in_date_order_and_is_idempotent(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    quarantine = stores.text_quarantine(spark, f"{tmp_path}/bad")
    files = make_df(
        "daily_files",
        [
            make_daily_file_row(1, 3, "c"),
            make_daily_file_row(2, 1, "stale"),
            make_daily_file_row(3, 2, "b"),
            make_daily_file_row(4, 1, "a"),
        ],
    )
    for _ in range(2):
        publishing.publish_catch_up(files, day(24), topic, quarantine)
    assert read_messages(topic) == list("abc")


def test_backfill_rerun_publishes_late_arriving_file(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    quarantine = stores.text_quarantine(spark, f"{tmp_path}/bad")
    fetches = [
        make_daily_file_row(1, 1, None, status=404),
        make_daily_file_row(2, 2, "b"),
        make_daily_file_row(3, 1, "a"),
    ]
    for n_fetches in (2, 3, 3):
        publishing.publish_catch_up(
            make_df("daily_files", fetches[:n_fetches]), day(24), topic, quarantine
        )
    assert read_messages(topic) == list("ba")


def test_duplicates_are_dropped_and_counted_across_restarts(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    count_log = publishing.dedup_count_log(spark, f"{tmp_path}/counts")
    first_batch = [
        make_topic_record(2, "a"),
        make_topic_record(1, "a"),
        make_topic_record(3, "A"),
        (4, None, None, NOON),
    ]
    for records in (
        first_batch,
        [
            make_topic_record(5, "a"),
            make_topic_record(6, "a "),
            make_topic_record(7, "A"),
        ],
    ):
        write_landing_file(tmp_path / "records", "topic_records", records)
        stream = stream_folder(spark, f"{tmp_path}/records", "topic_records")
        publishing.start_deduplication(
            stream, topic, count_log, f"{tmp_path}/checkpoint"
        ).awaitTermination()
    assert [row[:4] for row in to_sorted_rows(topic.read())] == [
        make_topic_record(1, "a"),
        make_topic_record(3, "A"),
        make_topic_record(6, "a "),
    ]
    batch_counts = count_log.read().select(
        "batch", "n_passed", "n_copies", "n_unreadable"
    )
    assert to_sorted_rows(batch_counts) == [(0, 2, 1, 1), (1, 1, 2, 0)]


def test_late_duplicate_with_lower_offset_is_dropped(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    count_log = publishing.dedup_count_log(spark, f"{tmp_path}/counts")
    for offset in (5, 2):
        write_landing_file(
            tmp_path / "records", "topic_records", [make_topic_record(offset, "a")]
        )
        stream = stream_folder(spark, f"{tmp_path}/records", "topic_records")
        publishing.start_deduplication(
            stream, topic, count_log, f"{tmp_path}/checkpoint"
        ).awaitTermination()
    assert read_messages(topic) == ["a"]
