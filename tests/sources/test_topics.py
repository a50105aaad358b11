import pytest

from tests.builders import NOON, make_df
from wardcast.sources.topics import FolderTopic, open_topic

KAFKA_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def test_open_topic_accepts_kafka_url_or_folder_path(spark, tmp_path):
    kafka_topic = open_topic(
        spark, "kafka://one:9092,two:9092/reports?partitions=3&maxOffsetsPerTrigger=9"
    )
    assert kafka_topic.read_options == {"maxOffsetsPerTrigger": "9"}
    assert (kafka_topic.servers, kafka_topic.name, kafka_topic.partitions) == (
        "one:9092,two:9092",
        "reports",
        3,
    )
    assert isinstance(open_topic(spark, str(tmp_path)), FolderTopic)


def test_interleaves_kafka_partitions_into_single_offset_sequence(spark):
    partition_offsets = [(0, 0), (1, 0), (0, 1), (1, 5)]
    messages_df = make_df(
        KAFKA_SCHEMA,
        [
            (b"k", b"v", "reports", *partition_offset, NOON)
            for partition_offset in partition_offsets
        ],
    )
    records_df = open_topic(spark, "kafka://one:9092/reports?partitions=2").as_records(
        messages_df
    )
    assert records_df.drop("partition").dtypes == make_df("topic_records", []).dtypes
    assert [record.record_offset for record in records_df.collect()] == [0, 1, 2, 11]
    with pytest.raises(Exception, match="more partitions"):
        open_topic(spark, "kafka://one:9092/reports").as_records(messages_df).collect()
