import os

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    make_df,
    write_landing_file,
    poll,
    make_topic_record,
    make_report,
)
from tests.checking import to_sorted_rows
from wardcast.sources import stores
from wardcast.sources.folders import Folder
from wardcast.sources.inputs import stream_folder
from wardcast.sources.scratch import Scratch
from wardcast.sources.topics import FolderTopic
from wardcast.streaming import fitting, publishing
from wardcast.streaming.ordering import (
    ACCEPT_OUT_OF_ORDER,
    StreamOrdering,
    OutOfOrderError,
)


@pytest.fixture
def append_trend(spark, tmp_path):
    """Run the trend append job on the test topic and return its stored rows and batch sizes."""

    def run_job(name: str, **options) -> tuple[list, list[int]]:
        store = stores.fitted_log(spark, f"{tmp_path}/{name}/store")
        batch_stats = []
        sinks = (
            store,
            stores.text_quarantine(spark, f"{tmp_path}/{name}/bad"),
            f"{tmp_path}/{name}/checkpoint",
        )
        records_df = FolderTopic(spark, f"{tmp_path}/topic").read_stream()
        fitting.start_trend_append(
            records_df, *sinks, report=batch_stats.append, **options
        ).awaitTermination()
        return to_sorted_rows(store.read().drop("load")), [
            stats.n_records for stats in batch_stats
        ]

    return run_job


@pytest.fixture
def steps(spark, tmp_path):
    """Split a batch with the given ordering and return the sorted IDs in each sub-batch."""

    def split_batch(
        ordering: StreamOrdering, batch_id: int, ddl: str, rows
    ) -> list[list[int]]:
        with Scratch(spark, "test") as scratch:
            sub_batches = ordering.steps(
                make_df(ddl, rows), batch_id, Folder(spark, str(tmp_path)), scratch
            )
            return [
                sorted(row.id for row in sub_batch.collect())
                for sub_batch in sub_batches
            ]

    return split_batch


def test_output_is_independent_of_batch_limit_and_file_mtimes(
    spark, tmp_path, setting, append_trend
):
    setting("spark.sql.files.maxRecordsPerFile", 1)
    write_landing_file(
        tmp_path / "polls",
        "weekly_polls",
        [
            poll(day_num, make_report(("1", day_num, day_num**3)))
            for day_num in range(1, 5)
        ],
    )
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    quarantine = stores.text_quarantine(spark, f"{tmp_path}/bad")
    sinks = topic, quarantine, f"{tmp_path}/sent"
    publishing.start_poll_publisher(
        stream_folder(spark, f"{tmp_path}/polls", "weekly_polls"), *sinks
    ).awaitTermination()
    for age, file in enumerate(sorted(tmp_path.glob("topic/data/*/*.parquet"))):
        os.utime(file, (1000 - age, 1000 - age))

    expected_rows, _ = append_trend("whole")
    assert append_trend("singly", batch_limit=1) == (expected_rows, [1, 1, 1, 1])
    assert append_trend("in pairs", batch_limit=2) == (expected_rows, [2, 2])


def test_trend_append_fails_on_out_of_order_record_unless_allowed(
    tmp_path, setting, append_trend
):
    write_landing_file(
        tmp_path / "topic",
        "topic_records",
        [make_topic_record(5, make_report(("1", 1, 10)))],
    )
    append_trend("job")
    write_landing_file(
        tmp_path / "topic",
        "topic_records",
        [make_topic_record(2, make_report(("1", 2, 20)))],
    )
    with pytest.raises(
        StreamingQueryException, match="record_offset 2 arrived after 5"
    ):
        append_trend("job")
    setting(ACCEPT_OUT_OF_ORDER, "true")
    assert len(append_trend("job")[0]) == 2


def test_replayed_batch_keeps_original_splits_when_limit_changes(steps):
    for limit in (2, 5, None):
        assert steps(
            StreamOrdering("id", limit), 0, "id bigint", zip([9, 1, 40, 3, 7, 8])
        ) == [[1, 3], [7, 8], [9, 40]]


def test_multi_partition_ids_are_remapped_to_increase_across_batches(steps):
    ordering = StreamOrdering("id", strict=True)
    ddl = "id bigint, partition int"
    assert steps(ordering, 0, ddl, [(100, 0), (1, 1)]) == [[1, 100]]
    assert steps(ordering, 1, ddl, [(3, 1), (5, 1)]) == [[101, 103]]
    assert steps(ordering, 2, ddl, [(102, 0)]) == [[104]]
    with pytest.raises(OutOfOrderError):
        steps(ordering, 3, ddl, [(5, 1)])
