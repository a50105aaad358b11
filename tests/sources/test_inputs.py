import json
import os

import pytest
from pyspark.sql.functions import lit

from tests.builders import (
    make_df,
    write_landing_file,
    multipolygon,
    polygon,
    rectangle,
    make_report,
    make_history_row,
)
from tests.checking import to_sorted_rows
from wardcast.operators.features import validate_features
from wardcast.plans.history import audit_history
from wardcast.schema import SchemaMismatch
from wardcast.sources.inputs import read_raw_files, stream_input, stream_folder
from wardcast.sources.raw_files import READERS
from wardcast.streaming.batches import start_foreach_batch


@pytest.mark.parametrize("name", READERS)
def test_raw_file_readers_return_declared_schema(spark, tmp_path, name):
    assert read_raw_files(spark, str(tmp_path), name).dtypes == make_df(name, []).dtypes


def test_daily_file_ids_increase_with_modification_time(spark, tmp_path):
    for feed, mtime in {"north": 2000, "south": 1000}.items():
        file = tmp_path / feed / "regions-20240101.csv"
        file.parent.mkdir()
        file.write_text(make_report(("1", 1, 5)))
        os.utime(file, (mtime, mtime))
    fetches = sorted(read_raw_files(spark, str(tmp_path), "daily_files").collect())
    assert [fetch.feed for fetch in fetches] == ["south", "north"]
    assert {(fetch.file_name, fetch.body) for fetch in fetches} == {
        ("regions-20240101.csv", make_report(("1", 1, 5)))
    }


def test_json_lines_order_is_preserved(spark, tmp_path):
    (tmp_path / "events.jsonl").write_bytes(b"first\r\n\nsecond\nthird")
    events = sorted(read_raw_files(spark, str(tmp_path), "shipper_events").collect())
    assert [event.payload for event in events] == ["first", "second", "third"]


def test_lines_are_numbered_by_mtime_path_and_position_regardless_of_file_splits(
    spark, tmp_path, setting
):
    def write_lines(name: str, count: int, mtime: int) -> list[str]:
        file = tmp_path / "events" / name
        lines = [f"{name} {i}" for i in range(count)]
        file.parent.mkdir(exist_ok=True)
        file.write_text("\n".join(lines))
        os.utime(file, (mtime, mtime))
        return lines

    def read_events() -> dict[int, str]:
        events_df = read_raw_files(
            spark, f"{tmp_path}/events", "shipper_events", f"{tmp_path}/register"
        )
        return dict(sorted(to_sorted_rows(events_df.select("event_seq", "payload"))))

    lines = write_lines("z", 20_000, 999) + [
        line for n in range(40) for line in write_lines(f"{n:02}", 500, 1000)
    ]
    first_read = read_events()
    assert list(first_read.values()) == lines

    setting("spark.sql.files.maxPartitionBytes", "32k")
    lines += write_lines("backdated", 3, 5)
    second_read = read_events()
    assert list(second_read.values()) == lines
    assert first_read.items() < second_read.items()


def test_reads_only_requested_files(spark, tmp_path):
    for name in ("regions-20200101.csv", "regions-20240101.csv"):
        (tmp_path / name).write_text(name)
    requested_files = ["regions-20240101.csv", "regions-20240102.csv"]
    fetches_df = read_raw_files(
        spark, str(tmp_path), "daily_files", file_names=requested_files
    )
    assert to_sorted_rows(fetches_df.select("body")) == [(requested_files[0],)]


def test_reads_feature_collection_with_polygons_and_multipolygons(spark, tmp_path):
    geometries = {
        "01": polygon(rectangle(0, 0, 1.5, 1)),
        "02": multipolygon([rectangle(0, 0, 1.5, 1)]),
    }
    features = [
        {"properties": {"istat_id": code}, "geometry": json.loads(geometry)}
        for code, geometry in geometries.items()
    ]
    (tmp_path / "regions.geojson").write_text(
        json.dumps({"type": "FeatureCollection", "features": features})
    )
    (tmp_path / "stray.txt").write_text("not a collection")
    validated_rows = validate_features(
        read_raw_files(spark, str(tmp_path), "region_features")
    ).collect()
    assert {row.istat_id: row.reason or row.polygons for row in validated_rows} == {
        "01": [[rectangle(0, 0, 1.5, 1)]],
        "02": [[rectangle(0, 0, 1.5, 1)]],
        None: "no_code",
    }


def test_stream_does_not_skip_new_file_with_old_mtime(spark, tmp_path):
    processed_rows = []
    for row_id, mtime in enumerate([1_700_000_000, 1_000]):
        file = write_landing_file(
            tmp_path / "landing",
            "stats_history",
            [make_history_row(row_id, "01", 1, 5)],
        )
        os.utime(file, (mtime, mtime))
        stream_df = stream_folder(spark, str(file.parent), "stats_history").select(
            "row_id"
        )
        start_foreach_batch(
            stream_df,
            lambda batch: processed_rows.extend(to_sorted_rows(batch.rows)),
            f"{tmp_path}/checkpoint",
        ).awaitTermination()
    assert processed_rows == [(0,), (1,)]


def test_stream_input_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(SchemaMismatch, match="has no topic_records table"):
        stream_input(spark, str(tmp_path), "topic_records")


def test_audit_rejects_history_with_mismatched_schema(spark, tmp_path):
    history_df = (
        make_df("stats_history", [make_history_row(1, "01", 1, 5)])
        .withColumn("region", lit(1))
        .drop("stored_at")
    )
    history_df.write.parquet(str(tmp_path / "stats_history.parquet"))
    with pytest.raises(
        SchemaMismatch, match="stored_at is missing.*region is int, expected string"
    ):
        audit_history(spark, str(tmp_path))
